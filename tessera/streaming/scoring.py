"""Scoring requests as they arrive.

The request table is read as a file stream; every micro-batch goes through the same
``score_requests`` plan as a batch call, with the models loaded once before the query
starts. Progress lives in the checkpoint folder, and each batch is written under its
batch id with a dynamic partition overwrite, so a restarted query that replays a batch
replaces that batch's rows instead of duplicating them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import score as scoring
from tessera.session import is_folder


def file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of the files that its folder holds and gets.

    A source that is a single file is watched by name in its own folder.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, source):
        return reader.parquet(source)
    folder, name = source.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def score_stream(spark: SparkSession, source: str, models: Sequence[scoring.RegisteredModel],
                 feature_fields: Sequence[str], output: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Run the scoring stream until the files present are processed (``available_now``)."""
    stream = file_stream(spark, source, max_files_per_trigger)
    loaded = scoring.load_models(models)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = scoring.score_requests(batch, feature_fields, models, loaded)
        (scored.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
