"""Model explainability jobs: feature importance and per-payment score explanations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.concurrency import run_concurrently
from txnrisk.models.examples import cached_examples
from txnrisk.models.explain import (
    feature_importances,
    leaf_profile,
    staged_scores,
    with_contributions,
)
from txnrisk.models.families import BOOSTED_TREES, FOREST
from txnrisk.models.logistic import LogisticProblem, fit_logistic
from txnrisk.models.metrics import SCORE_AUC
from txnrisk.models.searches import LOGISTIC_GRID
from txnrisk.operators.categories import CategoryIndex
from txnrisk.operators.features import FEATURE_SETS
from txnrisk.operators.splits import is_train, with_decoded_accounts
from txnrisk.plans.inputs import (
    load_test_rows,
    load_model_rows,
    split_examples,
    cache_training_examples,
)
from txnrisk.schema import FEATURES, TEXT_COLUMNS
from txnrisk.storage.intermediate import create_small_table

_REGULARISATION_PATH_SCHEMA = (
    "penalty double, l1_share double, objective double, intercept double, "
    "weights array<double>, nonzero_weights int"
)
_ROUND_SCHEMA = (
    "round_no int, train_rmse double, test_rmse double, test_auc double, "
    "train_rows bigint, test_rows bigint"
)


def forest_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the four features by their importance in the untuned random forest."""
    with cache_training_examples(spark, tables) as train:
        return feature_importances(spark, FOREST.fit(train))


def all_column_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all ten payment columns by forest importance, to see if time and accounts matter."""
    train_rows = with_decoded_accounts(
        load_model_rows(spark, tables, *TEXT_COLUMNS)
    ).filter(is_train())
    indexed = CategoryIndex.fit(train_rows, TEXT_COLUMNS).transform(train_rows)
    with cached_examples(indexed, FEATURE_SETS["all"]) as train:
        return feature_importances(spark, FOREST.fit(train))


def forest_leaf_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report each forest leaf's decision rule and a summary of the test payments that reach it."""
    with cache_training_examples(spark, tables) as train:
        forest = FOREST.fit(train)
    profile = leaf_profile(forest, load_test_rows(spark, tables))
    return profile.withColumnRenamed("row_count", "test_rows")


def payment_score_reasons(
    spark: SparkSession, tables: str, threshold: float = 0.5
) -> DataFrame:
    """Explain each test payment flagged by the random forest, with one row per feature.

    A payment's `score` equals `baseline` plus its four `contribution` values. `reason_rank` 1 is
    the feature with the highest contribution.
    """
    with cache_training_examples(spark, tables) as train:
        forest = FOREST.fit(train)
    scored = forest.score(load_test_rows(spark, tables)).drop("prediction")
    flagged = with_contributions(forest, scored.filter(F.col("score") > threshold))
    reasons = [
        F.struct(
            (-F.col("contributions")[slot]).alias("order"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.col("contributions")[slot].alias("contribution"),
        )
        for slot, name in enumerate(FEATURES)
    ]
    ranked_reasons = F.posexplode(F.sort_array(F.array(*reasons))).alias(
        "place", "reason"
    )
    return flagged.select("txn_id", "score", "baseline", ranked_reasons).selectExpr(
        "txn_id",
        "score",
        "baseline",
        "place + 1 AS reason_rank",
        "reason.feature",
        "reason.feature_value",
        "reason.contribution",
    )


def elastic_net_path(spark: SparkSession, tables: str) -> DataFrame:
    """Fit logistic regression at all 25 elastic net grid points to show which weights stay nonzero.

    The weights apply to standardised features, so their magnitudes are comparable.
    """
    problems = [
        LogisticProblem(penalty, l1_ratio)
        for penalty in LOGISTIC_GRID["penalty"]
        for l1_ratio in LOGISTIC_GRID["l1_share"]
    ]
    with cache_training_examples(spark, tables) as train:
        fits = fit_logistic(train.require_both_classes(), problems)
    rows = [
        (
            problem.penalty,
            problem.l1_share,
            fit.objective,
            fit.intercept,
            fit.weights,
            sum(weight != 0 for weight in fit.weights),
        )
        for problem, fit in zip(problems, fits, strict=True)
    ]
    return create_small_table(spark, rows, _REGULARISATION_PATH_SCHEMA)


def boosting_round_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Report train/test RMSE and test AUC per boosting round to help choose the number of trees."""
    with split_examples(spark, tables) as (train, test):
        model = BOOSTED_TREES.fit(train)
        round_scores = staged_scores(
            model, train.rows.union(test.rows), ["data_split", "label"]
        )
    rmse_expr = F.expr("sqrt(sum(payments * pow(score - label, 2)) / sum(payments))")
    rmse_rows, aucs = run_concurrently(
        spark,
        round_scores.groupBy("round_no", "data_split").agg(rmse_expr).collect,
        lambda: SCORE_AUC.per("round_no", round_scores.filter(~is_train()), "payments"),
    )
    rmse = {(round_no, split): value for round_no, split, value in rmse_rows}
    rows = [
        (
            i,
            rmse[i, "train"],
            rmse.get((i, "test")),
            aucs.get(i),
            train.count,
            test.count,
        )
        for i in range(1, model.predictor.getNumTrees + 1)
    ]
    return create_small_table(spark, rows, _ROUND_SCHEMA)
