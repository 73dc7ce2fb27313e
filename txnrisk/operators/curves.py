"""Ranking metrics: ROC AUC, ROC and precision-recall curves, average precision and thresholds.

The operators take rows with a finite `score` and a `label` of 0 or 1. No group is ever sorted in
a single task. `weight` names a column holding the number of payments that each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.joins import lookup_join
from txnrisk.operators.ordered import (
    RANGE_ID_COLUMN,
    running_totals,
    aggregate_by_value,
)
from txnrisk.operators.sketches import approx_bin_edges
from txnrisk.storage.intermediate import materialize


def class_count_expressions(weight: str | None = None) -> dict[str, Column]:
    """Return expressions for each row's contribution to the `positives` and `negatives` counts."""
    weight_sql = f"`{weight}`" if weight else "1"
    return {
        "positives": F.expr(f"IF(label = 1, {weight_sql}, 0)"),
        "negatives": F.expr(f"IF(label = 0, {weight_sql}, 0)"),
    }


def roc_auc(
    scored: DataFrame,
    groups: Sequence[str] = (),
    weight: str | None = None,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC, returning `positives`, `negatives` and `auc` per group.

    `auc` is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as one half. It is null unless both classes are present. Pairs are counted within
    each score range and then across ranges. See `aggregate_by_value` for `cuts`.
    """
    score_counts = aggregate_by_value(
        scored, groups, "score", class_count_expressions(weight), cuts
    )
    range_totals = _sum_concordant_pairs(
        _with_tied_pairs(score_counts), [*groups, RANGE_ID_COLUMN], "score"
    )
    return _compute_auc(
        _sum_concordant_pairs(range_totals, groups, RANGE_ID_COLUMN), groups
    )


def approx_roc_auc(
    scored: DataFrame, group_col: str, num_edges: int = 511
) -> DataFrame:
    """Estimate `roc_auc` from at most 2 * num_edges + 1 buckets, without shuffling raw scores.

    The buckets are the group's quantile values and the intervals between them, so a frequent score
    gets its own bucket. Only pairs within an interval can be miscounted, which bounds the error at
    about 1.5 / num_edges regardless of the range and skew of the scores.
    """
    scored = scored.select(group_col, "label", (F.col("score") + 0.0).alias("score"))
    bin_edges = materialize(
        approx_bin_edges(scored, group_col, "score", num_edges + 1), "score-edges"
    )
    binned = _with_bin_index(
        lookup_join(scored, bin_edges, group_col, "inner"), num_edges
    )
    bucket_id = F.expr("2 * below + IF(get(edges, below) <=> score, 1, 0)")
    sums = [
        F.sum(count_expr).alias(name)
        for name, count_expr in class_count_expressions().items()
    ]
    bucket_counts = binned.groupBy(group_col, bucket_id.alias("point")).agg(*sums)
    return _compute_auc(
        _sum_concordant_pairs(_with_tied_pairs(bucket_counts), [group_col], "point"),
        [group_col],
    )


def curve_points(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _counts_by_threshold(scored, groups).selectExpr(
        *groups,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, positives_total) AS recall",
        "try_divide(fp, negatives_total) AS false_positive_rate",
        "tp / (tp + fp) AS alert_precision",
    )


def average_precision(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute non-interpolated average precision: the mean precision at each positive's score."""
    return (
        _counts_by_threshold(scored, groups)
        .groupBy(*groups)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(positives) / sum(positives + negatives) AS base_rate"),
            F.expr(
                "try_divide(sum(tp / (tp + fp) * positives), sum(positives)) AS average_precision"
            ),
        )
    )


def thresholds_for_recall(
    scored: DataFrame, groups: Sequence[str], target_percents: Sequence[int]
) -> DataFrame:
    """Find the highest threshold meeting each recall target, with its alert count and precision."""
    targets = F.explode(F.lit(list(target_percents))).alias("target_percent")
    # Exactly one threshold meets a target that the next higher one misses. Integer arithmetic
    # keeps the comparison exact.
    return (
        _counts_by_threshold(scored, groups)
        .filter("positives > 0")
        .select("*", targets)
        .filter("100 * tp >= target_percent * positives_total")
        .filter("100 * (tp - positives) < target_percent * positives_total")
        .selectExpr(
            *groups,
            "target_percent",
            "threshold",
            "tp + fp AS alerts",
            "tp AS caught",
            "tp / positives_total AS recall",
            "tp / (tp + fp) AS alert_precision",
        )
    )


def _counts_by_threshold(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Use each distinct score as a `threshold` and count the `tp` and `fp` at or above it."""
    scored = scored.withColumn("threshold", F.col("score") + 0.0)
    totals = running_totals(
        scored, groups, "threshold", class_count_expressions(), descending=True
    )
    return totals.withColumnsRenamed(
        {"positives_so_far": "tp", "negatives_so_far": "fp"}
    )


def _with_tied_pairs(counts: DataFrame) -> DataFrame:
    """Set `wins` to half the tied pairs, as a double because pair counts can overflow a bigint."""
    return counts.withColumn("wins", F.expr("0.5D * positives * negatives"))


def _sum_concordant_pairs(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Sum the counts per key, adding each row's positives * lower-ranked negatives to `wins`."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = (
        F.sum("negatives").over(running_window) - F.col("negatives")
    ).cast("double")
    return (
        counts.withColumn("wins", F.col("wins") + F.col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")])
    )


def _compute_auc(totals: DataFrame, groups: Sequence[str]) -> DataFrame:
    auc = "try_divide(wins, double(positives) * negatives) AS auc"
    return totals.selectExpr(*groups, "positives", "negatives", auc)


def _with_bin_index(df: DataFrame, num_edges: int) -> DataFrame:
    """Add `below`, the number of sorted `edges` less than `score`, by an unrolled binary search."""
    df = df.withColumn("below", F.lit(0))
    for bit in reversed(range(num_edges.bit_length())):
        step = 1 << bit
        next_index_sql = (
            f"below + IF(get(edges, below + {step - 1}) < score, {step}, 0)"
        )
        df = df.withColumn("below", F.expr(next_index_sql))
    return df
