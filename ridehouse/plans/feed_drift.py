"""New, missing and retyped fields in landed JSON, found without a declared schema.

A feed that changes its fields would break the staging, or fill its columns with NULL.  Each record's
shape (its fields with their types) is taken from Spark's VARIANT, and records are counted by shape.  There are few shapes, whatever the number of records, so one record of each is
then taken apart level by level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridehouse.plans.refresh import scratch_root
from ridehouse.plans.upkeep import FEEDS, landing_path
from ridehouse.sources import storage

#: JSON types by how the type of a VARIANT begins; anything else but VOID is a number.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean"}


def _shape(value: str):
    return F.schema_of_variant(value)


def record_shapes(lines: DataFrame) -> DataFrame:
    """Records (``n``) of each shape per feed and day, with the text of one of them.

    ``lines`` hold one record each: ``feed``, ``day``, ``value``.  Lines without a readable object are left out.
    Counting carries only a hash of the text, so that Spark need not sort all texts; a second look at the lines
    then finds the record with the smallest hash of each shape.
    """
    lines = lines.withColumn("mark", F.xxhash64("value"))
    # Other lines get no mark, so the join drops them: to filter them by shape, Spark would parse every line once more.
    marked = F.when(F.col("shape").startswith("OBJECT"), F.col("mark"))
    shapes = (
        lines.select("feed", "day", "mark", _shape(F.try_parse_json("value")).alias("shape"))
        .groupBy("feed", "day", "shape")
        .agg(F.count("*").alias("n"), F.min(marked).alias("mark"))
    )
    # Compared after the join: as a condition of it, Spark would parse every line again.
    same_shape = _shape(F.try_parse_json("value")) == F.col("shape")
    return (
        lines.join(F.broadcast(shapes), ["feed", "day", "mark"])
        .groupBy("feed", "day", "shape")
        .agg(F.max("n").alias("n"), F.min(F.when(same_shape, F.col("value"))).alias("example"))
    )


def shape_fields(shapes: DataFrame) -> DataFrame:
    """``records`` and JSON ``types`` of each field path per feed and day; a null counts as no field."""
    spark = shapes.sparkSession
    inside = shapes.select("feed", "day", "n", F.lit("").alias("prefix"), F.parse_json("example").alias("record"))
    levels = []
    while not levels or not inside.isEmpty():
        fields = inside.lateralJoin(spark.tvf.variant_explode(F.col("record").outer())).select(
            "feed", "day", "n", F.concat("prefix", "key").alias("path"), "value", _shape("value").alias("shape")
        )
        kind = F.coalesce(*[F.when(F.col("shape").startswith(s), name) for s, name in JSON_TYPES.items()], F.lit("number"))
        levels.append(fields.where("shape <> 'VOID'").select("feed", "day", "n", "path", kind.alias("type")))
        inside = fields.where(F.col("shape").startswith("OBJECT")).select(
            "feed", "day", "n", F.concat("path", F.lit(".")).alias("prefix"), F.col("value").alias("record")
        )
    return (
        reduce(DataFrame.union, levels)
        .groupBy("feed", "day", "path")
        .agg(F.sum("n").alias("records"), F.array_join(F.sort_array(F.collect_set("type")), ",").alias("types"))
    )


def field_changes(lines: DataFrame) -> DataFrame:
    """Each field path of a feed's day or of its preceding day with records, and what has ``change``d between them."""
    path = scratch_root(lines.sparkSession, "record-shapes")
    record_shapes(lines).write.parquet(path)
    shapes = lines.sparkSession.read.parquet(path)
    now = shape_fields(shapes)
    following = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    days = shapes.select("feed", "day").distinct().withColumn("next_day", following).where("next_day is not null")
    before = now.join(days, ["feed", "day"]).select("feed", F.col("next_day").alias("day"), "path", F.col("types").alias("old"))
    change = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("types").isNull(), "missing")
        .when(F.col("types") != F.col("old"), "retyped")
        .otherwise("same")
    )
    return now.join(before, ["feed", "day", "path"], "full_outer").select(
        "feed", "day", "path", F.coalesce("records", F.lit(0)).alias("records"), "types", change.alias("change")
    )


def landed_field_changes(spark, landing: str) -> DataFrame:
    """:func:`field_changes` of all JSON files under ``landing``, one record a line, by feed and ``day=`` folder."""
    feeds = [feed for feed in FEEDS if storage.exists(spark, landing_path(landing, feed))]
    lines = [
        spark.read.schema("value string, day date").text(landing_path(landing, feed)).select(F.lit(feed).alias("feed"), "day", "value")
        for feed in feeds
    ]
    return field_changes(reduce(DataFrame.union, lines, spark.createDataFrame([], "feed string, day date, value string")))
