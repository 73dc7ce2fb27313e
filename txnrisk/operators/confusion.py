"""Binary classification metrics.

The operators take rows with `prediction` and `label`, each 0 or 1, and return one row per group.
A ratio whose denominator is 0 is null. `weight` names a column holding the number of payments that
each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The (prediction, label) pair for each cell of the confusion matrix.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}

_RATE_EXPRESSIONS = {
    "alert_precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "true_negative_rate": "try_divide(tn, tn + fp)",
    # The ROC curve of a binary prediction has one interior point, so this also equals its AUC.
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "rmse": "sqrt(try_divide(fp + fn, tp + fp + tn + fn))",
}

_REPORTED_METRICS = {
    "TP": "tp",
    "FP": "fp",
    "TN": "tn",
    "FN": "fn",
    "Precision": "alert_precision",
    "Recall": "recall",
}


def in_cell(cell: str) -> Column:
    """Return a predicate matching the rows in the given cell of `CONFUSION_CELLS`."""
    prediction, label = CONFUSION_CELLS[cell]
    return F.expr(f"prediction = {prediction} AND label = {label}")


def confusion(
    judged: DataFrame, groups: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix and derived rates in one aggregation. Supports streaming input.

    The rates are `alert_precision`, `recall`, `true_negative_rate`, `balanced_accuracy` and `rmse`.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = [
        F.coalesce(F.sum(F.when(in_cell(cell), row_weight)), F.lit(0)).alias(cell)
        for cell in CONFUSION_CELLS
    ]
    rates = [f"{formula} AS {name}" for name, formula in _RATE_EXPRESSIONS.items()]
    return judged.groupBy(*groups).agg(*counts).selectExpr("*", *rates)


def unpivot_metrics(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Unpivot `confusion` output to `metric` and `value`: TP, FP, TN, FN, Precision and Recall."""
    metric_exprs = [
        f"CAST({column} AS double) AS {metric}"
        for metric, column in _REPORTED_METRICS.items()
    ]
    wide_df = counts.selectExpr(*groups, *metric_exprs)
    return wide_df.unpivot(list(groups), list(_REPORTED_METRICS), "metric", "value")


def pairwise_mcnemar_test(outcomes: DataFrame, judge: str, subject: str) -> DataFrame:
    """Run McNemar's test for each pair of classifiers on the samples they have in common.

    `judge` and `subject` name the classifier and sample ID columns. `outcomes` has one row per
    classifier and sample, with the boolean `is_right`. Samples are first counted by outcome pattern
    (which classifiers were correct). Pairs are generated only from the distinct patterns, so their
    number does not grow with the sample count.
    """
    outcome = F.struct(F.col(judge).alias("judge"), "is_right")
    patterns = (
        outcomes.groupBy(subject)
        .agg(F.sort_array(F.collect_list(outcome)).alias("pattern"))
        .filter("size(pattern) > 1")
        .groupBy("pattern")
        .agg(F.count("*").alias("subjects"))
    )
    pairs = patterns.selectExpr("*", "posexplode(pattern) AS (place, a)").selectExpr(
        "subjects", "a", "explode(slice(pattern, place + 2, size(pattern))) AS b"
    )
    contingency_cells = {
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    counts = pairs.groupBy(
        F.col("a.judge").alias(f"{judge}_a"), F.col("b.judge").alias(f"{judge}_b")
    ).agg(
        *[
            F.expr(f"sum(IF({condition}, subjects, 0)) AS {name}")
            for name, condition in contingency_cells.items()
        ]
    )
    statistic = (
        "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right)"
    )
    return counts.withColumn("mcnemar", F.expr(statistic))
