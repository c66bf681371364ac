"""Landing files continuously, each exactly once.

Landing rows ``(file_path, modified_at, content)`` are read as a stream; every
micro-batch lands its eligible files with the batch ingest's manifest. The checkpoint
records which input files were consumed; batches are written under their batch id with
dynamic partition overwrite, so a replayed batch after a restart replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import landing
from tessera.streaming.scoring import file_stream


def ingest_stream(spark: SparkSession, source: str, raw_zone: str, manifest_table: str, checkpoint: str,
                  run_id: str, available_now: bool = True, fmt: str = "parquet"):
    """Stream a landing table (or, with ``fmt='binaryFile'``, a landing folder) into the raw zone."""
    if fmt == "binaryFile":
        stream = spark.readStream.format("binaryFile").load(source).select(
            F.concat(F.lit("landing/"), F.regexp_extract("path", r"([^/]+)$", 1)).alias("file_path"),
            F.col("modificationTime").alias("modified_at"), "content")
    else:
        stream = file_stream(spark, source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        chosen = landing.eligible_files(batch)
        (chosen.select(F.lit(run_id).alias("run_id"), F.lit(batch_id).alias("batch_id"), "file_name", "format",
                       "file_path", "modified_at", "content")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch_id")
         .parquet(raw_zone))
        (landing.manifest(chosen, run_id).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(manifest_table))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
