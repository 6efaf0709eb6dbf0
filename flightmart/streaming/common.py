"""Stream sources and a runner that drains what has arrived, restartable from a checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.schemas import SOURCE_SCHEMAS


def read_stream(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of source ``table`` from ``location``.

    Like a batch read it takes ``<table>.parquet`` as a file or as a folder of
    files; further ones such as ``<table>_2.parquet`` are read as they arrive.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{location}/{{{table}.parquet,{table}[-.0-9]*.parquet,{table}_[0-9]*.parquet}}")


def event_time(col: str) -> F.Column:
    """A wall-clock ``timestamp_ntz`` as a ``timestamp`` for watermarks; the session zone must be UTC."""
    return F.col(col).cast("timestamp")


def drain(query_df: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> None:
    """Run ``query_df`` into a Parquet sink over everything that has arrived, then stop.

    The file sink's log and the checkpoint make each output row land exactly
    once across stops and restarts.
    """
    q = (
        query_df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def drain_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    """Feed every arrived micro-batch to ``handler(batch_df, batch_id)``, then stop."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
