"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.order import ordered_blocks

ROW_OVERHEAD = 8


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents are taken in the order of their ids. Each block of that order adds up its sizes, the
    blocks' totals give every block its start, and a running sum within the block gives every row its
    place among all bytes. The row goes to the shard in whose equal share its middle byte lies, so
    shards are contiguous and miss the target by at most one document. ``slot`` numbers a shard's rows
    from 0 without gaps.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has no bytes. Rows without an id come first,
    rows with equal ids are ordered by checksum. A document larger than a share can leave a neighbouring
    shard empty. Other columns are ignored. Only sizes and checksums are shuffled, never texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    light = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    order = ["id", "text_crc32", "row"]
    rows = ordered_blocks(light, *order)
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))  # one row per block
    blocks = totals.select(
        "block", F.coalesce(F.sum("bytes").over(earlier_blocks), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier_blocks), F.lit(0)).alias("rows_before"))
    total = totals.agg(F.sum("bytes")).first()[0] or 1
    within = Window.partitionBy("block").orderBy(*order)
    placed = rows.join(blocks, "block").select(
        "id", "size", "text_crc32",
        (F.col("bytes_before") + F.sum("size").over(within) - F.ceil(F.col("size") / 2)).alias("middle"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("number"))
    # Positions count in decimals, as bytes times shards can pass 64 bits.
    placed = placed.withColumn("shard", F.floor(F.col("middle").cast("decimal(30,0)") * shards / F.lit(total).cast("decimal(20,0)")).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))
