"""DuckDB reference queries for the jobs in `txnrisk.plans.investigation`."""

from txnrisk.plans.inputs_sql import with_decoded_accounts_sql

MISJUDGED_PAYMENTS = """
SELECT m.*, from_bank, to_bank, amount_paid, payment_currency, payment_format
FROM (
    SELECT screener, txn_id, CASE prediction WHEN 1 THEN 'FP' ELSE 'FN' END AS outcome,
        count(*) AS judgements
    FROM screening_scores
    WHERE (prediction = 1 AND true_label = 0) OR (prediction = 0 AND true_label = 1)
    GROUP BY ALL) m
LEFT JOIN payments USING (txn_id)"""

ACCOUNT_ALERT_SUMMARY = f"""
WITH sent AS (
    SELECT from_account, is_laundering,
        txn_id IN (SELECT txn_id FROM screening_scores) AS was_screened,
        txn_id IN (SELECT txn_id FROM screening_scores WHERE prediction = 1) AS was_alerted
    FROM {with_decoded_accounts_sql("payments")} WHERE from_account IS NOT NULL)
SELECT from_account, count(*) AS payment_count, count(*) FILTER (was_screened) AS screened,
    count(*) FILTER (was_alerted) AS alerted,
    count(*) FILTER (was_alerted AND is_laundering = 1) AS confirmed,
    alerted / screened AS alert_share
FROM sent GROUP BY from_account HAVING alerted > 0"""

DAILY_ALERT_QUEUE = """
WITH best AS (
    SELECT screener, scored_at::DATE AS score_date, txn_id, max(score) + 0.0 AS score
    FROM screening_scores WHERE isfinite(score) GROUP BY ALL)
SELECT screener, score_date,
    (row_number() OVER (PARTITION BY screener, score_date ORDER BY score DESC, txn_id))::INT
        AS queue_rank,
    txn_id, score, from_account, to_account, amount_paid, payment_currency
FROM best LEFT JOIN payments USING (txn_id)
QUALIFY queue_rank <= 20"""

LAUNDERING_ACCOUNT_GROUPS = f"""
WITH RECURSIVE used AS (
    SELECT from_account::UBIGINT AS sender, to_account::UBIGINT AS receiver
    FROM {with_decoded_accounts_sql("payments")}
    WHERE is_laundering = 1 AND from_account IS NOT NULL AND to_account IS NOT NULL),
links AS (SELECT sender AS a, receiver AS b FROM used UNION SELECT receiver, sender FROM used),
lowest(account, root) USING KEY (account) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.root)
    FROM lowest changed
    JOIN links ON a = changed.account
    JOIN recurring.lowest known ON known.account = b
    WHERE changed.root < known.root GROUP BY b),
sizes AS (SELECT root, count(*) AS group_size FROM lowest GROUP BY root),
totals AS (
    SELECT root, count(*) AS group_payments FROM used JOIN lowest ON sender = account GROUP BY root)
SELECT account::VARCHAR AS account, root::VARCHAR AS group_account, group_size, group_payments
FROM lowest JOIN sizes USING (root) JOIN totals USING (root)"""
