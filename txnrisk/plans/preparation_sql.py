"""DuckDB reference queries for the jobs in `txnrisk.plans.preparation`."""

from txnrisk.plans.inputs_sql import (
    LABELLED,
    LATEST_VERDICTS,
    with_decoded_accounts_sql,
)

PREPARE_TRAIN_TEST = f"""
SELECT txn_id, data_split, * EXCLUDE (txn_id, data_split, is_laundering)
FROM {with_decoded_accounts_sql(LABELLED)}"""

SPLIT_COUNTS = f"""
SELECT data_split, count(*) AS payment_count, count(*) FILTER (label = 1) AS positives,
    positives / payment_count AS positive_rate
FROM {LABELLED} GROUP BY data_split"""

PREVIEW_ROWS = (
    f"SELECT * FROM {with_decoded_accounts_sql('payments')} ORDER BY txn_id LIMIT 20"
)

LABEL_UPDATE_MERGE = f"""
SELECT txn_id, p.is_laundering AS original_label,
    coalesce(v.is_laundering, p.is_laundering) AS is_laundering, update_id,
    coalesce(v.is_laundering, p.is_laundering) IS DISTINCT FROM p.is_laundering AS changed
FROM payments p LEFT JOIN {LATEST_VERDICTS} v USING (txn_id)"""
