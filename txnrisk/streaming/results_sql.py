"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from txnrisk.plans.ingest_sql import TYPED_CSV_LOAD
from txnrisk.plans.inputs_sql import (
    FEATURES,
    FEED,
    LABELLED,
    LATEST_VERDICTS,
    parse_minute_sql,
)
from txnrisk.plans.screening_sql import CONFUSION_COUNTS, VALID_PREDICTIONS

DAILY_CURRENCY_TOTALS = f"""
SELECT ({parse_minute_sql("ts_text")})::DATE AS payment_date, payment_currency, count(*) AS payment_count,
    count(*) FILTER (is_laundering = 1) AS positives, sum(amount_paid) AS total_paid
FROM ({TYPED_CSV_LOAD}) GROUP BY ALL"""

DAILY_CONFUSION_COUNTS = f"""
SELECT screener, scored_at::DATE AS score_date, {CONFUSION_COUNTS},
    tp / nullif(tp + fp, 0) AS alert_precision, tp / nullif(tp + fn, 0) AS recall
FROM {VALID_PREDICTIONS} GROUP BY screener, score_date"""

_OUT_OF_RANGE = " OR ".join(
    f"{name} < (SELECT min({name}) FROM history) OR {name} > (SELECT max({name}) FROM history)"
    for name in FEATURES
)

HOURLY_INPUT_PROBLEMS = f"""
WITH history AS {LABELLED},
checked AS (
    SELECT {parse_minute_sql("ts_text")} AS paid_at, received_at, {_OUT_OF_RANGE} AS is_outside,
        {" OR ".join(f"{name} IS NULL" for name in FEATURES)} AS is_incomplete
    FROM {FEED})
SELECT date_trunc('hour', paid_at) AS hour_start, count(*) AS payment_count,
    count(*) FILTER (is_incomplete) AS unscorable, count(*) FILTER (is_outside) AS out_of_range,
    count(*) FILTER (received_at > paid_at + INTERVAL 60 MINUTE) AS late
FROM checked GROUP BY hour_start"""

LABELLED_FEED = f"""
SELECT txn_id, {", ".join(FEATURES)}, is_laundering, decided_at, verdicts
FROM {FEED} JOIN {LATEST_VERDICTS} USING (txn_id)"""
