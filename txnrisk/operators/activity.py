"""Trailing-window activity features for each payment's sender and receiver.

Payments are shuffled once by sender and once by receiver. Within a partition, each payment becomes
two events in a running total: an increment when it enters the window and a decrement when it
leaves. This avoids a self-join. Hot accounts are pre-aggregated per minute, so even an account with
a third of all payments has only a few rows per minute to sort.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.concurrency import run_concurrently
from txnrisk.functions.fields import all_not_null, decode_account, parse_minute
from txnrisk.operators.joins import HOT_KEY_ROWS, build_hot_key_filter, lookup_join
from txnrisk.storage.intermediate import materialize

WEEK_MINUTES = 7 * 24 * 60

ACTIVITY_INPUTS = (
    "ts_text",
    "from_account",
    "to_account",
    "amount_paid",
    "payment_currency",
)

# The row count doubles after the shuffle, so Spark would pick too few partitions from shuffle size.
_ROWS_PER_TASK = 150_000


def account_activity(
    payments: DataFrame,
    window_minutes: int = WEEK_MINUTES,
    hot_account_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute sender and receiver activity from 1 to `window_minutes` minutes before each `txn_id`.

    Sender features are the payment count, distinct payees and amount paid in this payment's
    currency. Receiver features are the incoming payment count and distinct payers. A side's columns
    are null if its account or the timestamp cannot be parsed. Rows are not deduplicated, and
    `txn_id` must be unique. Accounts with roughly `hot_account_rows` payments or more are treated
    as hot keys, which affects only load balancing.
    """
    epoch_minute = F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', paid_at)")
    decoded = payments.withColumn("paid_at", parse_minute(F.col("ts_text"))).select(
        "txn_id",
        epoch_minute.alias("minute"),
        decode_account(F.col("from_account")).alias("sender"),
        decode_account(F.col("to_account")).alias("receiver"),
        "payment_currency",
        F.when(F.col("payment_currency").isNotNull(), F.col("amount_paid")).alias(
            "paid"
        ),
    )
    parsed = materialize(decoded, "timed-payments")
    row_count, is_hot_sender, is_hot_receiver = run_concurrently(
        parsed.sparkSession,
        parsed.count,
        lambda: build_hot_key_filter(
            parsed.dropna(subset="sender"), "sender", hot_account_rows
        ),
        lambda: build_hot_key_filter(
            parsed.dropna(subset="receiver"), "receiver", hot_account_rows
        ),
    )

    def split_and_repartition(
        df: DataFrame, account_col: str, is_hot: Column | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split into regular rows, repartitioned by account, and hot-key or unparseable rows."""
        is_regular = all_not_null((account_col, "minute"))
        if is_hot is not None:
            is_regular &= ~is_hot
        return df.filter(is_regular).repartition(
            row_count // _ROWS_PER_TASK + 1, account_col
        ), df.filter(~is_regular)

    by_sender, remaining = split_and_repartition(parsed, "sender", is_hot_sender)
    by_sender = _with_counterparty_activity(
        by_sender, "sender", "receiver", window_minutes
    )
    by_sender = _with_trailing_spend(by_sender, window_minutes)
    if is_hot_sender is not None:
        hot_df = remaining.dropna(subset=["sender", "minute"])
        spend_keys = ("sender", "payment_currency")
        spend_per_minute = hot_df.groupBy(*spend_keys, "minute").agg(
            F.sum("paid").alias("paid")
        )
        totals = {
            ("sender",): _counterparty_activity_per_minute(
                hot_df, "sender", "receiver", window_minutes
            ),
            spend_keys: _with_trailing_spend(spend_per_minute, window_minutes).drop(
                "paid"
            ),
        }
        remaining = _join_totals(remaining, totals)
    sender_activity = by_sender.unionByName(remaining, allowMissingColumns=True).drop(
        "payment_currency", "paid"
    )

    by_receiver, remaining = split_and_repartition(
        materialize(sender_activity, "sender-activity"), "receiver", is_hot_receiver
    )
    by_receiver = _with_counterparty_activity(
        by_receiver, "receiver", "sender", window_minutes
    )
    if is_hot_receiver is not None:
        hot_df = remaining.dropna(subset=["receiver", "minute"])
        totals = {
            ("receiver",): _counterparty_activity_per_minute(
                hot_df, "receiver", "sender", window_minutes
            )
        }
        remaining = _join_totals(remaining, totals)

    return by_receiver.unionByName(remaining, allowMissingColumns=True).select(
        "txn_id",
        "sender_payments",
        F.col("sender_partners").alias("sender_payees"),
        F.col("sender_paid").cast("decimal(38,2)"),
        "receiver_payments",
        F.col("receiver_partners").alias("receiver_payers"),
    )


def _with_counterparty_activity(
    payments: DataFrame, account_col: str, counterparty_col: str, window_minutes: int
) -> DataFrame:
    """Add trailing `<account_col>_payments` and `<account_col>_partners` counts to each payment."""
    flagged = _with_session_boundaries(
        payments, account_col, counterparty_col, window_minutes
    ).withColumn("count", F.lit(1))
    return _aggregate_counterparty_activity(flagged, account_col, window_minutes)


def _counterparty_activity_per_minute(
    payments: DataFrame, account_col: str, counterparty_col: str, window_minutes: int
) -> DataFrame:
    """Compute the `_with_counterparty_activity` columns per account and minute.

    Pre-aggregation avoids shuffling all of an account's payments to one task.
    """
    pairs = _with_session_boundaries(
        payments.groupBy(account_col, counterparty_col, "minute").count(),
        account_col,
        counterparty_col,
        window_minutes,
    )
    sums = [F.sum(name).alias(name) for name in ("count", "opens", "closes")]
    return _aggregate_counterparty_activity(
        pairs.groupBy(account_col, "minute").agg(*sums), account_col, window_minutes
    )


def _with_session_boundaries(
    df: DataFrame, account_col: str, counterparty_col: str, window_minutes: int
) -> DataFrame:
    """Flag the first (`opens`) and last (`closes`) row of each account-counterparty session.

    A session continues while the pair's consecutive payments are at most `window_minutes` apart.
    """
    pair_window = Window.partitionBy(account_col, counterparty_col).orderBy("minute")
    minute = F.col("minute")
    prev_minute = F.lag(minute).over(pair_window)
    next_minute = F.lead(minute).over(pair_window)
    gaps = {"opens": minute - prev_minute, "closes": next_minute - minute}
    counterparty_is_null = F.col(counterparty_col).isNull()
    return df.withColumns(
        {
            name: F.when(counterparty_is_null | (gap <= window_minutes), 0).otherwise(1)
            for name, gap in gaps.items()
        }
    )


def _aggregate_counterparty_activity(
    df: DataFrame, account_col: str, window_minutes: int
) -> DataFrame:
    delta_cols = {
        f"{account_col}_payments": ("count", "count"),
        f"{account_col}_partners": ("opens", "closes"),
    }
    return _with_trailing_totals(df, [account_col], delta_cols, window_minutes).drop(
        "count", "opens", "closes"
    )


def _with_trailing_spend(df: DataFrame, window_minutes: int) -> DataFrame:
    delta_cols = {"sender_paid": ("paid", "paid")}
    return _with_trailing_totals(
        df, ["sender", "payment_currency"], delta_cols, window_minutes
    )


def _with_trailing_totals(
    df: DataFrame,
    keys: list[str],
    delta_cols: Mapping[str, tuple[str, str]],
    window_minutes: int,
) -> DataFrame:
    """Add totals over the rows with the same keys from 1 to `window_minutes` minutes earlier.

    `delta_cols` maps each output column to two input columns: the one added when a row enters the
    window and the one subtracted when it leaves.
    """
    events = df.selectExpr("*", "explode(array(true, false)) AS enters").withColumn(
        "step_minute", F.expr(f"IF(enters, minute, minute + {window_minutes})")
    )
    ordered_window = Window.partitionBy(*keys).orderBy("step_minute")
    preceding_window = ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    totals = {
        name: F.zeroifnull(
            F.expr(f"sum(IF(enters, {add_col}, -{subtract_col}))").over(
                preceding_window
            )
        )
        for name, (add_col, subtract_col) in delta_cols.items()
    }
    return events.withColumns(totals).filter("enters").drop("enters", "step_minute")


def _join_totals(
    df: DataFrame, totals: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Left-join each table in `totals` on its keys and `minute`, which together must be unique."""
    enriched = df
    for keys, totals_df in totals.items():
        join_key = F.struct(*keys, "minute")
        lookup_df = materialize(
            totals_df.withColumn("moment", join_key).drop(*keys, "minute"), "totals"
        )
        keyed = enriched.withColumn("moment", join_key)
        key_source = df.select(join_key.alias("moment"))
        enriched = lookup_join(keyed, lookup_df, "moment", key_source=key_source)
    return enriched.drop("moment")
