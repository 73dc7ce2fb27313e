"""Input loaders shared across jobs."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnrisk.models.examples import Examples, cached_examples
from txnrisk.operators.partitioning import spread
from txnrisk.operators.splits import is_train, filter_trainable, with_split
from txnrisk.schema import FEATURES
from txnrisk.sources.exports import write_lines
from txnrisk.sources.tables import read_table
from txnrisk.storage.folders import scratch_path


def restore_exports(spark: SparkSession, tables: str, table_name: str) -> str:
    """Restore export files from a table of archived lines and return their directory."""
    export_dir = scratch_path(spark, "exports")
    write_lines(read_table(spark, tables, table_name), export_dir)
    return export_dir


def load_model_rows(spark: SparkSession, tables: str, *extra_columns: str) -> DataFrame:
    """Load trainable payments with their ID, features, `label`, `data_split` and extra columns."""
    payments = filter_trainable(read_table(spark, tables, "payments"))
    return with_split(
        spread(payments.select("txn_id", *FEATURES, "label", *extra_columns))
    )


def load_test_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the test split of `load_model_rows`."""
    return load_model_rows(spark, tables).filter(~is_train())


def cache_history_examples(
    spark: SparkSession, tables: str
) -> AbstractContextManager[Examples]:
    """Cache both splits of `load_model_rows` as one dataset for training a production model."""
    return cached_examples(load_model_rows(spark, tables))


def cache_training_examples(
    spark: SparkSession, tables: str
) -> AbstractContextManager[Examples]:
    """Cache the training split of `load_model_rows`."""
    return cached_examples(load_model_rows(spark, tables).filter(is_train()))


@contextmanager
def split_examples(
    spark: SparkSession, tables: str
) -> Iterator[tuple[Examples, Examples]]:
    """Cache the result of `load_model_rows` in one scan and yield the train and test examples."""
    with cached_examples(
        load_model_rows(spark, tables), keep=["data_split"]
    ) as examples:
        yield examples.sides()
