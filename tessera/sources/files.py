"""Table scans and sinks: CSV and Parquet, run partitions and run lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import CSV_NA_TOKENS, null_if_tokens

RUN_COLUMN = "run_id"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str | Sequence[str], na_tokens: Sequence[str] = CSV_NA_TOKENS) -> DataFrame:
    """CSV with a header, every column as text; empty fields and the NA tokens become NULL.

    No schema inference: text such as ``00000023`` keeps its zeros, and coercion is a
    later, explicit step.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    return df.select(*[null_if_tokens(c, na_tokens).alias(c) for c in df.columns])


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row; fields with commas, quotes or line breaks are quoted.

    Values are written byte for byte (no trimming); NULL is an empty field.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').option("encoding", "UTF-8").csv(path))


def csv_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read back CSV written by ``csv_sink`` with every column as text, blanks kept."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def write_run_partition(df: DataFrame, path: str, run_id: str | None = None, run_column: str = RUN_COLUMN,
                        fmt: str = "parquet") -> int:
    """Write rows under their run id; a rerun replaces only the runs it writes. Returns the rows written.

    With ``run_id`` every row is stamped with it; otherwise ``run_column`` must exist.
    Dynamic partition overwrite leaves other runs' partitions untouched. Rows are counted
    while they are written, so nothing is read again.
    """
    out = df.withColumn(run_column, F.lit(run_id)) if run_id is not None else df
    written = Observation()
    (out.observe(written, F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_column).format(fmt).save(path))
    return written.get["n_rows"]


def read_runs(spark: SparkSession, path: str, schema: T.StructType, run_column: str = RUN_COLUMN) -> DataFrame:
    """Read a run-partitioned table with its run ids as text (no partition type inference)."""
    full = T.StructType([*schema.fields, T.StructField(run_column, T.StringType())])
    return spark.read.schema(full).parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def previous_run_id(df: DataFrame, current: str, run_column: str = RUN_COLUMN) -> str | None:
    """The greatest run id strictly below ``current`` (text comparison), or None."""
    return df.where(F.col(run_column) < F.lit(current)).agg(F.max(run_column)).first()[0]


def previous_snapshot(df: DataFrame, current: str, run_column: str = RUN_COLUMN) -> DataFrame:
    """Every row of the run just before ``current``; empty when there is none.

    The run id is found with one aggregate; the rows with a filter that prunes
    partitions when the table is partitioned by run.
    """
    prev = previous_run_id(df, current, run_column)
    if prev is None:
        return df.where(F.lit(False))
    return df.where(F.col(run_column) == F.lit(prev))


def string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
