"""Training data selection and deterministic train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.fields import all_not_null, decode_account, is_binary
from txnrisk.functions.hashing import hash_bucket, md5_bucket
from txnrisk.schema import ACCOUNTS, FEATURES

TRAIN_PERCENT = 70

COPY_NO = "copy_no"

_COPIES_PER_CHUNK = 10_000


def with_decoded_accounts(payments: DataFrame) -> DataFrame:
    """Convert both account columns from hex to decimal strings. Malformed values become null."""
    return payments.withColumns(
        {name: decode_account(F.col(name)) for name in ACCOUNTS}
    )


def labelled(payments: DataFrame) -> DataFrame:
    """Keep payments labelled 0 or 1, replacing `is_laundering` with a double `label` column."""
    labelled_df = payments.filter(is_binary("is_laundering"))
    return labelled_df.withColumn("label", F.col("is_laundering").cast("double")).drop(
        "is_laundering"
    )


def filter_trainable(payments: DataFrame) -> DataFrame:
    """Return the `labelled` payments whose four features are all non-null."""
    return labelled(payments).filter(all_not_null(FEATURES))


def with_split(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, salt: str = "split"
) -> DataFrame:
    """Add `data_split` ("train" or "test"), assigned deterministically by hashing `txn_id`.

    A different `salt` produces an independent split.
    """
    bucket = md5_bucket(salt, F.col("txn_id"), 100)
    return df.withColumn("data_split", _assign_split(bucket, train_percent))


def with_content_hash_split(
    df: DataFrame, columns: Sequence[str], train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add `data_split` to rows without an ID by hashing their content.

    Duplicate records are assigned to the same split, which prevents train/test leakage.
    """
    return df.withColumn(
        "data_split",
        _assign_split(hash_bucket("split", list(columns), 100), train_percent),
    )


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add `COPY_NO`, a zero-based index that distinguishes duplicate rows.

    Duplicates are counted and then regenerated in chunks, so no task holds every copy of a heavily
    duplicated row.
    """
    chunk_size = _COPIES_PER_CHUNK
    duplicate_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = duplicate_counts.selectExpr(
        "*", f"explode(sequence(0, _copies - 1, {chunk_size})) AS _first"
    )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, _copies) - 1))"
    )
    return chunks.repartition(*chunks.columns).select(
        *df.columns, copy_numbers.alias(COPY_NO)
    )


def is_train() -> Column:
    """Return a predicate matching the rows whose `data_split` is "train"."""
    return F.col("data_split") == "train"


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on `data_split` into (train, test) DataFrames, dropping that column."""
    return df.filter(is_train()).drop("data_split"), df.filter(~is_train()).drop(
        "data_split"
    )


def count_split_rows(df: DataFrame) -> tuple[int, int]:
    """Count the training and test rows in a single scan."""
    return tuple(df.agg(F.count_if(is_train()), F.count_if(~is_train())).first())


def _assign_split(bucket: Column, train_percent: int) -> Column:
    return F.when(bucket < train_percent, "train").otherwise("test")
