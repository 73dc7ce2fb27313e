"""Features describing the recent activity of each payment's sender and receiver."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.activity import ACTIVITY_INPUTS, account_activity
from txnrisk.operators.partitioning import spread
from txnrisk.sources.tables import read_feed, read_table
from txnrisk.storage.batches import replace_table
from txnrisk.storage.folders import new_folder


def account_activity_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute trailing-week sender and receiver activity for historical and new payments.

    The window excludes the payment's own minute and anything later to prevent data leakage.
    If a `txn_id` is in both the feed and the history, the historical record takes precedence.
    Overwrites the table `<output>/activity`.
    """
    output = output or new_folder(spark, "account-activity")
    history = read_table(spark, tables, "payments").select("txn_id", *ACTIVITY_INPUTS)
    new_payments = read_feed(spark, tables, ACTIVITY_INPUTS).join(
        history, "txn_id", "left_anti"
    )
    return replace_table(
        account_activity(spread(history.unionByName(new_payments))),
        f"{output}/activity",
    )
