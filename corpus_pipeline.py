"""A training corpus from raw documents, in five stages.

Each stage gets the documents that the stage before it kept, as stored Parquet.
All but the last return rows with the columns they were given, whatever their names are.
Null texts count as empty.  Documents are known by ``doc_id``: rows without one are dropped by the
first stage, and rows that repeat one share its fate, so repeated rows all stay if one does.
An empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridehouse.llm import copies, packing, quality, secrets, similar
from ridehouse.plans.refresh import scratch_root


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier selects."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    kept = quality.resample(docs, model).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return docs.join(copies.mark_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    kept = similar.similar_texts(docs).where("doc_id = group_id")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    spans = "_".join(["secrets", *docs.columns])  # no column has this name
    clean = secrets.redact(secrets.find_secrets(docs, spans), column=spans)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
