"""How long requests take to arrive, per model and minute, kept up to date as they arrive.

The minute's delays live in Spark's streaming state by value and count, so percentiles are exact and an
interrupted query goes on from its checkpoint without losing or repeating a request. Each micro-batch writes
the groups that it changed; the newest version of a group counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.streaming.scoring import file_stream

GROUP = ["window_start", "model_name"]


def delay_seconds(sent: str = "sent_at", received: str = "received_at") -> Column:
    """Seconds between two times, with their fraction; negative when clocks differ. No time zone is involved."""
    delay = F.col(received) - F.col(sent)
    part = lambda unit: F.date_part(F.lit(unit), delay).cast("double")
    return part("DAY") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60 + part("SECOND")


def latency_by_minute(requests: DataFrame) -> DataFrame:
    """Requests, mean, exact 95th percentile and maximum of the delay per minute of arrival and model.

    Works on tables and streams. A null model is a group of its own.
    """
    minute = F.window("received_at", "1 minute")["start"]
    delays = requests.select(minute.alias("window_start"), "model_name", delay_seconds().alias("delay"))
    return delays.groupBy(*GROUP).agg(
        F.count("*").alias("n_requests"), F.avg("delay").alias("mean_seconds"), F.percentile("delay", 0.95).alias("p95_seconds"),
        F.max("delay").alias("max_seconds"))


def latency_stream(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None):
    """Keeps ``output`` up to date with the requests that arrive in ``source``; read it with ``read_latency``.

    Requests may be late by any time, so no group is ever closed and state grows with the minutes and models seen.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))

    changed = latency_by_minute(file_stream(spark, source, max_files_per_trigger))
    writer = changed.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_latency(spark: SparkSession, output: str) -> DataFrame:
    """The newest version of every group."""
    rows = spark.read.parquet(output)
    rest = [c for c in rows.columns if c not in (*GROUP, "batch_id")]
    return rows.groupBy(*GROUP).agg(F.max_by(F.struct(*rest), "batch_id").alias("newest")).select(*GROUP, "newest.*")
