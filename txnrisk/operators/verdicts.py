"""Merge investigator verdicts into the labelled payment history.

The latest verdict for a payment is determined by `decided_at`, with ties broken by the highest
`update_id`. Results are independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.fields import is_binary
from txnrisk.schema import TABLE_SCHEMAS
from txnrisk.storage.batches import KeyedTable
from txnrisk.storage.intermediate import materialize

VERDICT_COLUMNS = ("decided_at", "update_id", "is_laundering")

_HISTORY_SCHEMA = f"{TABLE_SCHEMAS['payments']}, original_label int, decided_at timestamp_ntz, update_id bigint"


def filter_conclusive(updates: DataFrame) -> DataFrame:
    """Keep updates whose label is 0 or 1. Other updates never change a label."""
    return updates.filter(is_binary("is_laundering"))


def latest_verdicts(updates: DataFrame) -> DataFrame:
    """Return the latest verdict's `VERDICT_COLUMNS` and a `verdicts` count for each `txn_id`.

    Redelivered updates increase the count but do not affect which verdict is the latest.
    """
    latest = F.max(F.struct(*VERDICT_COLUMNS)).alias("newest")
    per_payment = (
        filter_conclusive(updates)
        .groupBy("txn_id")
        .agg(latest, F.count("*").alias("verdicts"))
    )
    return per_payment.select("txn_id", "newest.*", "verdicts")


class LabelledHistory:
    """Persisted payment history whose labels reflect the latest verdicts.

    In addition to the payment columns, the table stores `original_label` and the `decided_at` and
    `update_id` of the current verdict. A merge writes only changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _HISTORY_SCHEMA, ["txn_id"])

    def create(self, payments: DataFrame) -> None:
        """Initialise the table from `payments` if it does not already exist."""
        initial_rows = payments.selectExpr(
            "*",
            "is_laundering AS original_label",
            "CAST(NULL AS timestamp_ntz) AS decided_at",
            "CAST(NULL AS bigint) AS update_id",
        )
        self.table.write(initial_rows, batch_no=0)

    def merge(self, updates: DataFrame) -> None:
        """Apply verdicts that are newer than the stored ones. This operation is idempotent."""
        verdict = F.struct(*VERDICT_COLUMNS)
        current_verdicts = self.table.read().filter("update_id IS NOT NULL")
        newer_verdicts = (
            latest_verdicts(updates)
            .join(
                current_verdicts.select("txn_id", verdict.alias("in_force")),
                "txn_id",
                "left",
            )
            .filter(F.isnull("in_force") | (verdict > F.col("in_force")))
            .select("txn_id", *VERDICT_COLUMNS)
        )
        # Payment attributes are immutable, so read them from the first batch to avoid a merge.
        payments = self.table.read(before=1).drop(*VERDICT_COLUMNS)
        self.table.write(
            payments.join(materialize(newer_verdicts, "newer-verdicts"), "txn_id")
        )

    def read(self) -> DataFrame:
        """Return one row per payment with its current label."""
        return self.table.read()
