"""Jobs over a folder of text tables, each with its operator's production settings.

Every function takes ``(spark, folder)`` and returns a DataFrame.  Tokenizer files
come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridehouse.llm import (
    contamination,
    copies,
    divergence,
    language_model,
    neighbours,
    packing,
    pieces,
    quality,
    repeats,
    secrets,
    similar,
    token_files,
    vector_codes,
)
from ridehouse.plans.refresh import scratch_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of a document in sequences of 2048 tokens, with a checksum of its ids."""
    found = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat an earlier passage of 20 words, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of those of known form."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["kind"] < len(secrets.FORMS))
    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(secrets.FORMS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.describe(base).cast("binary"), 256).alias("base_sha256"),
        secrets.describe(F.col("secrets")).alias("spans"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a model of six sevenths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_table(spark, folder, "documents"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of each document, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    return quality.resample(docs, quality.fit(docs, _table(spark, folder, "labels")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(rows, rows.where("id % 50 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes, links and groups of documents that share at least 80 % of their five-word runs."""
    return similar.similar_texts(_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return copies.mark_copies(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from token files."""
    path = scratch_root(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and the ten terms most typical of each."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark items too, with a digest of those items."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    covered = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings with their errors, and a digest of the codebooks."""
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    found = vector_codes.compress(rows)
    digest = hashlib.sha256(",".join(map(str, found.entries.reshape(-1).tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(found.rows).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
