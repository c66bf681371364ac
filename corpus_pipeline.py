"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that its predecessor kept. ``run``
writes each result as Parquet to the shared checkpoint folder and reads it again for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.byte_bpe import default_tokenizer
from tessera.llm.fertility import quality_verdicts
from tessera.llm.hyperminhash import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.secret_scan import redact_secrets, scan_secrets
from tessera.llm.substring_dedup import remove_repeated_passages
from tessera.session import checkpoint_dir


def _only(docs: DataFrame, verdicts: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose key a verdict keeps; a null key is a key like others."""
    kept = verdicts.where("kept").select(F.col(key).alias("_kept")).distinct()
    return docs.join(kept, F.col(key).eqNullSafe(F.col("_kept")), "left_semi")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like prose of their language; all others go. Rows without an id are judged like others."""
    # The verdict follows from language and text, so rows that agree in these and the id may share it.
    keyed = docs.withColumn("_key", F.md5(F.concat_ws("\0", F.col("doc_id").cast("string"), "lang", "text")))
    return _only(keyed, quality_verdicts(keyed, default_tokenizer("piece_bpe_32k.model"), id_col="_key"), "_key").drop("_key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose runs of five words are at least 80 % alike, and one row per id and text.

    Of rows without an id, only exact copies of each other go.
    """
    kept = _only(docs, near_duplicates(docs)).withColumn("_text", F.md5("text"))
    return kept.dropDuplicates(["doc_id", "_text"]).drop("_text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the 50-word passages that an earlier one holds; those left empty go."""
    left = remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", F.col("text_md5").alias("_text"), F.col("text").alias("_left"))
    joined = docs.withColumn("_text", F.md5("text")).join(left.dropDuplicates(["doc_id", "_text"]), ["doc_id", "_text"], "left")
    cut = joined.withColumn("text", F.coalesce("_left", "text")).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where("_left is null or trim(text) <> ''").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_secrets(docs, scan_secrets(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
