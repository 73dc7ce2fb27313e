"""Jobs that evaluate external screening systems (screeners) from their prediction log.

The log is not deduplicated. Score metrics use rows with a finite score and a known label;
prediction metrics use rows where both the prediction and the label are 0 or 1.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.fields import is_binary, is_finite
from txnrisk.operators import curves
from txnrisk.operators.calibration import fit_isotonic_regression
from txnrisk.operators.confusion import (
    pairwise_mcnemar_test,
    confusion,
    unpivot_metrics,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.ordered import compute_range_boundaries
from txnrisk.sources.tables import read_table

_SCREENER_KEY = ["screener"]

# Dividing by this factor lets even the largest double be squared and summed without overflow.
_OVERFLOW_SCALE = 2.0**600


def with_known_label(df: DataFrame) -> DataFrame:
    """Filter to rows where `true_label` is 0 or 1, and rename that column to `label`."""
    return df.filter(is_binary("true_label")).withColumnRenamed("true_label", "label")


def confusion_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each screener's TP, FP, TN, FN, precision and recall, one row per metric."""
    return unpivot_metrics(
        confusion(_load_predictions(spark, tables), _SCREENER_KEY), _SCREENER_KEY
    )


def hard_label_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ROC AUC of each screener's 0/1 predictions, which equals balanced accuracy."""
    return confusion(_load_predictions(spark, tables), _SCREENER_KEY).selectExpr(
        "screener",
        "recall AS true_positive_rate",
        "true_negative_rate",
        "balanced_accuracy AS auc",
    )


def prediction_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the RMSE of each screener's unclipped scores and of its 0/1 predictions."""

    def build_rmse_aggs(name: str, is_valid: Column) -> list[Column]:
        error = F.when(is_valid, F.col(name) - F.col("label"))
        unscaled, rescaled = (
            scale * F.sqrt(F.avg(F.pow(error / scale, 2)))
            for scale in (1.0, _OVERFLOW_SCALE)
        )
        rmse = F.when(unscaled < math.inf, unscaled).otherwise(rescaled)
        return [F.count(error).alias(f"{name}_rows"), rmse.alias(f"{name}_rmse")]

    screening_log = with_known_label(read_table(spark, tables, "screening_scores"))
    return screening_log.groupBy("screener").agg(
        *build_rmse_aggs("score", is_finite("score")),
        *build_rmse_aggs("prediction", is_binary("prediction")),
    )


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC of each screener's scores."""
    return curves.roc_auc(_load_scores(spark, tables), _SCREENER_KEY)


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each screener's ROC AUC to within 0.005 from a curve of about 1,000 points."""
    return curves.approx_roc_auc(_load_scores(spark, tables), "screener")


def roc_curve_points(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each screener's ROC and precision-recall curves, one point per distinct score."""
    return curves.curve_points(_load_scores(spark, tables), _SCREENER_KEY)


def average_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each screener's average precision, which suits rare positives better than ROC AUC."""
    return curves.average_precision(_load_scores(spark, tables), _SCREENER_KEY)


def threshold_for_recall(
    spark: SparkSession, tables: str, target_percents: Sequence[int] = (50, 80, 90, 95)
) -> DataFrame:
    """Find each screener's score threshold and resulting alert count for each target recall."""
    return curves.thresholds_for_recall(
        _load_scores(spark, tables), _SCREENER_KEY, target_percents
    )


def auc_by_payment_format(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each screener's exact ROC AUC per payment format, to find where it underperforms.

    Scores with no matching payment are dropped; a null format is a separate group.
    """
    # The file row index distinguishes duplicate log rows in case a skewed join key needs salting.
    scores = _load_scores(spark, tables).select(
        "txn_id", "screener", "score", "label", "_metadata.row_index"
    )
    formats = read_table(spark, tables, "payments").select("txn_id", "payment_format")
    joined = lookup_join(scores, formats, "txn_id", "inner")
    group_cols = ["screener", "payment_format"]
    return curves.roc_auc(
        joined, group_cols, cuts=compute_range_boundaries(scores, "score")
    )


def score_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an isotonic regression per screener to calibrate its scores into probabilities."""
    return fit_isotonic_regression(_load_scores(spark, tables), _SCREENER_KEY)


def screener_pair_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compute McNemar's statistic for each pair of screeners on the payments both screened.

    Only the latest prediction per screener and payment is used. Ties on `scored_at` are broken by
    the higher prediction, then the higher label.
    """
    latest = F.max(F.struct("scored_at", "prediction", "label")).alias("latest")
    latest_predictions = (
        _load_predictions(spark, tables)
        .groupBy("txn_id", "screener")
        .agg(latest)
        .withColumn("is_right", F.col("latest.prediction") == F.col("latest.label"))
    )
    return pairwise_mcnemar_test(latest_predictions, judge="screener", subject="txn_id")


def _load_scores(spark: SparkSession, tables: str) -> DataFrame:
    screening_log = with_known_label(read_table(spark, tables, "screening_scores"))
    return screening_log.filter(is_finite("score"))


def _load_predictions(spark: SparkSession, tables: str) -> DataFrame:
    screening_log = with_known_label(read_table(spark, tables, "screening_scores"))
    return screening_log.filter(is_binary("prediction"))
