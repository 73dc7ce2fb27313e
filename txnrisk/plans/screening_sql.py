"""DuckDB SQL equivalents of the screener evaluation jobs."""

from txnrisk.plans.inputs_sql import rank_auc

VALID_PREDICTIONS = "(SELECT * FROM screening_scores WHERE prediction IN (0, 1) AND true_label IN (0, 1))"

CONFUSION_COUNTS = """
    count(*) FILTER (prediction = 1 AND true_label = 1) AS tp,
    count(*) FILTER (prediction = 1 AND true_label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND true_label = 0) AS tn,
    count(*) FILTER (prediction = 0 AND true_label = 1) AS fn"""

_SCORES = """(
    SELECT txn_id, screener, score + 0.0 AS score, true_label AS label
    FROM screening_scores WHERE isfinite(score) AND true_label IN (0, 1))"""

_CUMULATIVE_COUNTS = f"""(
    SELECT screener, score, label,
        (sum(label) OVER higher)::BIGINT AS tp, (sum(1 - label) OVER higher)::BIGINT AS fp,
        sum(label) OVER whole AS all_positives, sum(1 - label) OVER whole AS all_negatives
    FROM {_SCORES}
    WINDOW whole AS (PARTITION BY screener),
        higher AS (PARTITION BY screener ORDER BY score DESC))"""

CONFUSION_METRICS = f"""
SELECT screener, unnest(['TP', 'FP', 'TN', 'FN', 'Precision', 'Recall']) AS metric,
    unnest([tp, fp, tn, fn, tp / nullif(tp + fp, 0), tp / nullif(tp + fn, 0)]::DOUBLE[]) AS value
FROM (SELECT screener, {CONFUSION_COUNTS} FROM {VALID_PREDICTIONS} GROUP BY screener)"""

HARD_LABEL_AUC = f"""
SELECT screener, avg(prediction) FILTER (true_label = 1) AS true_positive_rate,
    avg(1 - prediction) FILTER (true_label = 0) AS true_negative_rate,
    (true_positive_rate + true_negative_rate) / 2 AS auc
FROM {VALID_PREDICTIONS} GROUP BY screener"""

PREDICTION_RMSE = """
SELECT screener,
    count(*) FILTER (isfinite(score)) AS score_rows,
    sqrt(avg(CASE WHEN isfinite(score) THEN (score - true_label) ** 2 END)) AS score_rmse,
    count(*) FILTER (prediction IN (0, 1)) AS prediction_rows,
    sqrt(avg(CASE WHEN prediction IN (0, 1) THEN (prediction - true_label) ** 2 END))
        AS prediction_rmse
FROM screening_scores WHERE true_label IN (0, 1) GROUP BY screener"""

ROC_AUC = rank_auc(_SCORES, "screener")

AUC_BY_PAYMENT_FORMAT = rank_auc(
    f"{_SCORES} JOIN payments USING (txn_id)", "screener, payment_format"
)

ROC_CURVE_POINTS = f"""
SELECT DISTINCT screener, score AS threshold, tp, fp, tp / nullif(all_positives, 0) AS recall,
    fp / nullif(all_negatives, 0) AS false_positive_rate, tp / (tp + fp) AS alert_precision
FROM {_CUMULATIVE_COUNTS}"""

AVERAGE_PRECISION = f"""
SELECT screener, count(*) FILTER (label = 1) AS positives, avg(label) AS base_rate,
    avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision
FROM {_CUMULATIVE_COUNTS} GROUP BY screener"""

THRESHOLD_FOR_RECALL = f"""
SELECT screener, target_percent, score AS threshold, tp + fp AS alerts, tp AS caught,
    tp / all_positives AS recall, tp / (tp + fp) AS alert_precision
FROM (SELECT *, unnest([50, 80, 90, 95]) AS target_percent FROM {_CUMULATIVE_COUNTS})
WHERE all_positives > 0 AND 100 * tp >= target_percent * all_positives
QUALIFY row_number() OVER (PARTITION BY screener, target_percent ORDER BY score DESC) = 1"""

SCREENER_PAIR_COMPARISON = f"""
WITH latest AS (
    SELECT screener, txn_id, prediction = true_label AS is_right FROM {VALID_PREDICTIONS}
    QUALIFY row_number() OVER (
        PARTITION BY screener, txn_id
        ORDER BY scored_at DESC, prediction DESC, true_label DESC) = 1)
SELECT a.screener AS screener_a, b.screener AS screener_b,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM latest a JOIN latest b ON a.txn_id = b.txn_id AND a.screener < b.screener
GROUP BY a.screener, b.screener"""
