"""One job per operator over the corpus tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.byte_bpe import default_tokenizer
from tessera.llm.fertility import quality_verdicts
from tessera.llm.hyperminhash import near_duplicates
from tessera.llm.language_id import fit_language_id, identify_language
from tessera.llm.order_minhash import edited_fingerprints
from tessera.llm.packing import pack_documents
from tessera.llm.secret_scan import scan_secrets
from tessera.llm.segmentations import sample_segmentations
from tessera.llm.sharding import shard_by_bytes
from tessera.llm.substring_dedup import remove_repeated_passages
from tessera.llm.token_counts import count_tokens


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 1024, one row per piece."""
    return pack_documents(_documents(spark, folder), default_tokenizer())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = count_tokens(_documents(spark, folder), default_tokenizer())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four successive words are at least 80 % alike."""
    return near_duplicates(_documents(spark, folder), shingle=4)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones: words before, words removed, hash of those left."""
    cut = remove_repeated_passages(_documents(spark, folder), window=50)
    left = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like value of the documents with its probability of being one; the value itself as a hash."""
    found = scan_secrets(_documents(spark, folder))
    return found.select("doc_id", "word_at", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"), "probability", "is_secret")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 24 contiguous shards of nearly equal bytes."""
    placed = shard_by_bytes(_documents(spark, folder), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents, and how near edited texts and neighbours come to them."""
    found = edited_fingerprints(_documents(spark, folder))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.array_join("fingerprint", "").alias("fingerprint"),
        F.array_join("edited_fingerprint", "").alias("edited_fingerprint"), "near_edited", "near_next")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of every document."""
    found = quality_verdicts(_documents(spark, folder), default_tokenizer("piece_bpe_32k.model"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "kind", "chars_per_token", "fallback_share", "token_entropy")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are marked as held out."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    learned = fit_language_id(docs.where(~held_out))
    return identify_language(docs, *learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Three different sampled segmentations of every document, their ids as a checksum."""
    found = sample_segmentations(_documents(spark, folder), default_tokenizer("piece_bpe_32k.model"), k=3)
    return found.select("doc_id", "sample", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "log_probability", "log_inclusion")
