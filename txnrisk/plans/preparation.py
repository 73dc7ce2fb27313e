"""Data preparation jobs: label updates, account decoding and train/test splits."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.concurrency import parallel_map
from txnrisk.operators.ordered import compute_range_boundaries, range_filters
from txnrisk.operators.partitioning import spread
from txnrisk.operators.splits import (
    count_split_rows,
    labelled,
    with_decoded_accounts,
    with_content_hash_split,
    with_split,
)
from txnrisk.operators.verdicts import LabelledHistory
from txnrisk.schema import INPUT_COLUMNS
from txnrisk.sources.exports import has_all_fields, extract_record_lines
from txnrisk.sources.tables import read_table
from txnrisk.storage.batches import replace_table
from txnrisk.storage.folders import new_folder

log = logging.getLogger(__name__)

# The test set uses a different label column to prevent accidentally fitting an estimator on it.
LABEL_NAMES = {"train": "label", "test": "trueLabel"}


def prepare_train_test(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split labelled payments 70/30 into train and test, with decoded accounts and a numeric label.

    Writes `<output>/train` (with `label`) and `<output>/test` (with `trueLabel`), logs their row
    counts, and returns their union with a `data_split` column.
    """
    output = output or new_folder(spark, "train-test")
    payments = labelled(read_table(spark, tables, "payments"))
    prepared = with_split(with_decoded_accounts(spread(payments)))

    def write_split(split: str) -> DataFrame:
        rows = prepared.filter(F.col("data_split") == split).select(
            "txn_id", *INPUT_COLUMNS, F.col("label").alias(LABEL_NAMES[split])
        )
        saved_rows = replace_table(rows, f"{output}/{split}")
        log.info("%s rows: %d", split, saved_rows.count())
        label = F.col(LABEL_NAMES[split]).alias("label")
        return saved_rows.select(
            "txn_id", F.lit(split).alias("data_split"), *INPUT_COLUMNS, label
        )

    train, test = parallel_map(spark, write_split, LABEL_NAMES)
    return train.unionByName(test)


def split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count payments and positive labels per split to compare class balance."""
    by_split = with_split(labelled(read_table(spark, tables, "payments"))).groupBy(
        "data_split"
    )
    return by_split.agg(
        F.expr("count(*) AS payment_count"),
        F.expr("count_if(label = 1) AS positives"),
        F.expr("avg(label) AS positive_rate"),
    )


def preview_rows(spark: SparkSession, tables: str, rows: int = 20) -> DataFrame:
    """Return the first `rows` payments by `txn_id`, with decoded accounts, for spot checks."""
    preview = read_table(spark, tables, "payments").orderBy("txn_id").limit(rows)
    return with_decoded_accounts(preview)


def keyless_random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split plain export records, which have no ID, roughly 70/30 by deterministic content hash.

    Returns each distinct record with its occurrence count in `copies`. Duplicates are always
    assigned to the same split and are included in the logged split sizes.
    """
    records = extract_record_lines(read_table(spark, tables, "csv_lines")).filter(
        has_all_fields()
    )
    split_sizes = count_split_rows(with_content_hash_split(records, ["record_text"]))
    log.info("train rows: %d, test rows: %d", *split_sizes)
    distinct_records = records.groupBy("record_text").agg(F.count("*").alias("copies"))
    return with_content_hash_split(distinct_records, ["record_text"])


def label_update_merge(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the payment history to `output` and merge investigator verdicts into its labels.

    Verdicts are applied in `batches` contiguous `update_id` ranges. The result is independent of
    the batching, and an interrupted job can safely be rerun.
    """
    history = LabelledHistory(spark, output or new_folder(spark, "history"))
    history.create(read_table(spark, tables, "payments"))
    updates = read_table(spark, tables, "label_updates")
    for batch_filter in range_filters(
        "update_id", compute_range_boundaries(updates, "update_id", batches)
    ):
        history.merge(updates.filter(batch_filter))
    return history.read().selectExpr(
        "txn_id",
        "original_label",
        "is_laundering",
        "update_id",
        "original_label IS DISTINCT FROM is_laundering AS changed",
    )
