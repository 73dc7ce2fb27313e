"""DuckDB SQL equivalents of the exact (non-approximate) profiling jobs."""

from txnrisk.plans.inputs_sql import (
    FEATURES,
    FEED,
    LABELLED,
    TRAINABLE,
    TEXT_COLUMNS,
    decode_account_sql,
    with_decoded_accounts_sql,
    unpivot_sql,
    parse_minute_sql,
    rank_auc,
)

_MALFORMED_PREDICATES = {
    "ts_text": f"{parse_minute_sql('ts_text')} IS NULL",
    "from_bank": "false",
    "from_account": f"{decode_account_sql('from_account')} IS NULL",
    "to_bank": "false",
    "to_account": f"{decode_account_sql('to_account')} IS NULL",
    "amount_received": "false",
    "receiving_currency": "receiving_currency = ''",
    "amount_paid": "false",
    "payment_currency": "payment_currency = ''",
    "payment_format": "payment_format = ''",
    "is_laundering": "is_laundering NOT IN (0, 1)",
}

PAYMENT_SCHEMA_VALIDATION = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({name}) AS null_rows, count({name}) FILTER ({predicate}) AS malformed_rows,
        null_rows + malformed_rows = 0 AS passed
    FROM payments""" for name, predicate in _MALFORMED_PREDICATES.items()
)

_DIMENSIONS = ("from_bank", "to_bank", *TEXT_COLUMNS[3:], "hour")

LAUNDERING_RATE_BY_CATEGORY = f"""
WITH used AS (
    SELECT * REPLACE (from_bank::VARCHAR AS from_bank, to_bank::VARCHAR AS to_bank),
        strftime({parse_minute_sql("ts_text")}, '%H') AS hour
    FROM {LABELLED})
SELECT name AS dimension, value AS category, count(*) AS payment_count,
    count(*) FILTER (label = 1) AS positives, avg(label) AS positive_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM used) AS lift
FROM {unpivot_sql("used", _DIMENSIONS, "label")} GROUP BY name, value"""

SINGLE_FEATURE_AUC = rank_auc(
    f"""(SELECT data_split, name AS feature, value AS score, label
    FROM {unpivot_sql(TRAINABLE, FEATURES, "data_split, label")})""",
    "data_split, feature",
)

UNSEEN_CATEGORY_RATES = f"""
WITH history AS {with_decoded_accounts_sql(LABELLED)}, feed AS {with_decoded_accounts_sql(FEED)}
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS feed_rows,
        count(*) - count({name}) AS null_rows,
        count({name}) FILTER (known IS NULL) AS unseen_rows,
        count(DISTINCT {name}) FILTER (known IS NULL) AS unseen_values,
        unseen_rows / nullif(feed_rows, 0) AS unseen_share
    FROM feed LEFT JOIN (SELECT DISTINCT {name} AS known FROM history) ON {name} = known"""
    for name in TEXT_COLUMNS
)

FEATURE_DRIFT_REPORT = f"""
WITH history AS (SELECT * FROM {unpivot_sql("payments", FEATURES)} WHERE value IS NOT NULL),
feed AS (SELECT * FROM {unpivot_sql(FEED, FEATURES)} WHERE value IS NOT NULL),
sorted AS (SELECT name, list(value ORDER BY value) AS v FROM history GROUP BY name),
deciles AS (SELECT name, [v[(i * len(v) + 9) // 10] FOR i IN range(1, 10)] AS edges FROM sorted),
binned AS (
    SELECT name, is_feed, len([e FOR e IN edges IF e < value]) AS bin_no
    FROM (SELECT *, false AS is_feed FROM history UNION ALL SELECT *, true FROM feed)
    JOIN deciles USING (name)),
counts AS (
    SELECT name, bin_no, any_value(edges[bin_no + 1])::DECIMAL(18, 2) AS upper_edge,
        count(*) FILTER (NOT is_feed) AS history_rows, count(*) FILTER (is_feed) AS feed_rows
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM deciles)
    LEFT JOIN binned USING (name, bin_no) GROUP BY name, bin_no),
shares AS (
    SELECT *,
        (history_rows + 0.5)::DOUBLE / (sum(history_rows) OVER (PARTITION BY name) + 5) AS p,
        (feed_rows + 0.5)::DOUBLE / (sum(feed_rows) OVER (PARTITION BY name) + 5) AS q
    FROM counts)
SELECT name AS feature, bin_no::INT AS bin_no, upper_edge, history_rows, feed_rows,
    (q - p) * ln(q / p) AS psi_term
FROM shares"""
