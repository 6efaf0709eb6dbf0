"""Settings and shared tables of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.session import new_scratch_dir

# Texts reach Python workers in batches of at most this many rows and bytes, which
# bounds a worker's memory however long the texts are.
TEXT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def use_text_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of the session by rows and by bytes."""
    for key, value in TEXT_BATCH_CONF.items():
        spark.conf.set(key, value)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
