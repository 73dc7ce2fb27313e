"""Batch and streaming readers for the Parquet input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from txnrisk.schema import TABLE_SCHEMAS

BATCH_BYTES = 256 << 30


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the file or folder `<tables>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables}/{name}.parquet")


def read_feed(spark: SparkSession, tables: str, columns: Sequence[str]) -> DataFrame:
    """Read `txn_id` and the given columns from the payment feed, deduplicating payments.

    Redeliveries are exact duplicates, so `distinct` removes them, mostly before the shuffle.
    """
    return (
        read_table(spark, tables, "payment_feed").select("txn_id", *columns).distinct()
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in size-limited micro-batches."""
    # The default `maxFileAge` ignores files modified more than a week before the newest file.
    return spark.readStream.options(maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d")


def stream_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    # The file source treats a plain path as a folder; a glob can also match a single file.
    return (
        file_stream(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{tables}/{{{name}.parquet}}")
    )
