"""DuckDB reference queries for the jobs in `txnrisk.plans.activity`."""

from txnrisk.plans.inputs_sql import FEED, decode_account_sql, parse_minute_sql

_TRAILING_WEEK_WINDOW = """ORDER BY paid_at
    RANGE BETWEEN INTERVAL 10080 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING"""

ACCOUNT_ACTIVITY_FEATURES = f"""
WITH used AS (
    SELECT txn_id, {parse_minute_sql("ts_text")} AS paid_at, {decode_account_sql("from_account")} AS sender,
        {decode_account_sql("to_account")} AS receiver, amount_paid, payment_currency,
        sender IS NOT NULL AND paid_at IS NOT NULL AS has_sender,
        receiver IS NOT NULL AND paid_at IS NOT NULL AS has_receiver
    FROM (FROM payments UNION ALL BY NAME FROM {FEED} ANTI JOIN payments USING (txn_id)))
SELECT txn_id,
    CASE WHEN has_sender THEN count(*) OVER sent END AS sender_payments,
    CASE WHEN has_sender THEN count(DISTINCT receiver) OVER sent END AS sender_payees,
    CASE WHEN has_sender THEN coalesce(
        sum(amount_paid) FILTER (payment_currency IS NOT NULL) OVER spent, 0) END AS sender_paid,
    CASE WHEN has_receiver THEN count(*) OVER received END AS receiver_payments,
    CASE WHEN has_receiver THEN count(DISTINCT sender) OVER received END AS receiver_payers
FROM used
WINDOW sent AS (PARTITION BY sender {_TRAILING_WEEK_WINDOW}),
    spent AS (PARTITION BY sender, payment_currency {_TRAILING_WEEK_WINDOW}),
    received AS (PARTITION BY receiver {_TRAILING_WEEK_WINDOW})"""
