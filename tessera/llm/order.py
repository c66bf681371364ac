"""A global order of rows as numbered blocks, so that running totals need no single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import checkpoint_dir


def ordered_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows range-partitioned by ``keys``, with ``block`` numbering the ranges in ascending order.

    Range bounds come from a sample and may differ when a plan runs again, so the result is written
    to the shared checkpoint folder once.
    """
    checkpoint_dir(rows.sparkSession)
    return rows.repartitionByRange(*keys).withColumn("block", F.spark_partition_id()).checkpoint()
