"""Helpers for materializing intermediate results, ordered from largest to smallest data size."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.storage.folders import scratch_path, shared_folder, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    actual data size instead of an estimate.
    """
    return _write_and_read(rows, scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    Within the context, Spark also cleans up each query's shuffle files as soon as it finishes, so
    a multi-step job needs disk space only for its largest step rather than for all steps combined.
    """
    table_ids = itertools.count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_folder(spark, purpose) as folder:
            yield lambda rows: _write_and_read(rows, f"{folder}/{next(table_ids)}")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage with a checkpoint in the shared folder; cheaper to scan than a table."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of metrics, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Materialize a small DataFrame on the driver so that later uses do not rescan its inputs."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
