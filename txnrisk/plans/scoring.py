"""Jobs that train a single model and score payments with it.

Unless noted otherwise, each job fits on the training set and scores the held-out test set.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.fields import all_not_null
from txnrisk.models.families import (
    BOOSTED_TREES,
    DECISION_TREE,
    FACTORIZATION,
    FAMILIES,
    FOREST,
    LOGISTIC,
    SVM,
)
from txnrisk.models.family import ModelFamily
from txnrisk.models.logistic import fit_converged
from txnrisk.models.metrics import HARD_AUC, SCORE_AUC
from txnrisk.models.model import RiskModel
from txnrisk.models.stacking import Stack
from txnrisk.plans.inputs import (
    load_test_rows,
    cache_history_examples,
    split_examples,
    cache_training_examples,
)
from txnrisk.schema import FEATURES
from txnrisk.sources.tables import read_feed
from txnrisk.storage.batches import VersionedFolder, replace_table
from txnrisk.storage.folders import new_folder

log = logging.getLogger(__name__)

_TRUE_LABEL = "label AS true_label"


def forest_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score with the untuned random forest and log its test ROC AUC. Scores are in [0, 1]."""
    with split_examples(spark, tables) as (train, test):
        model = FOREST.fit(train)
        log.info("forest test ROC AUC: %s", SCORE_AUC.of(model.score(test.rows)))
    return model.score(load_test_rows(spark, tables)).selectExpr(
        "txn_id", "score", _TRUE_LABEL
    )


def boosted_trees_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score with gradient-boosted trees. Scores are not clipped and may fall outside [0, 1]."""
    return _score_held_out(spark, tables, BOOSTED_TREES).selectExpr(
        "txn_id", "score", _TRUE_LABEL
    )


def factorization_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score with a factorization machine (linear and pairwise terms of the scaled features)."""
    return _score_held_out(spark, tables, FACTORIZATION).selectExpr(
        "txn_id", "score", _TRUE_LABEL
    )


def svm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the margin and predicted class from a linear support vector machine."""
    scored = _score_held_out(spark, tables, SVM)
    return scored.selectExpr("txn_id", "score AS margin", "prediction", _TRUE_LABEL)


def decision_tree_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return a decision tree's predicted class, with the leaf's laundering rate as the score."""
    scored = _score_held_out(spark, tables, DECISION_TREE)
    return scored.selectExpr("txn_id", "score", "prediction", _TRUE_LABEL)


def logistic_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the untuned logistic model's probability and class, and log its hard-label AUC."""
    with split_examples(spark, tables) as (train, test):
        model = LOGISTIC.fit(train.require_both_classes())
        log.info(
            "test ROC AUC of logistic predictions: %s",
            HARD_AUC.of(model.score(test.rows)),
        )
    scored = model.score(load_test_rows(spark, tables))
    return scored.selectExpr("txn_id", "score", "prediction", _TRUE_LABEL)


def balanced_logistic_scores(
    spark: SparkSession, tables: str, penalty: float = 0.3
) -> DataFrame:
    """Score with a logistic model using balanced class weights, so rare positives get flagged."""
    with cache_training_examples(spark, tables) as train:
        model = fit_converged(train, penalty, balanced=True)
    scored = model.score(load_test_rows(spark, tables))
    return scored.selectExpr("txn_id", "score", "prediction", _TRUE_LABEL)


def stacked_ensemble_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a probability by stacking the six model families on their out-of-fold scores.

    `base_scores` holds the random forest, boosted trees, decision tree, factorization machine,
    logistic regression and support vector machine scores, in that order.
    """
    with cache_training_examples(spark, tables) as train:
        ensemble = Stack.fit(train, FAMILIES)
    scored = ensemble.score(load_test_rows(spark, tables))
    return scored.selectExpr("txn_id", "base_scores", "score", _TRUE_LABEL)


def top_suspicious_payments(
    spark: SparkSession, tables: str, places: int = 20, penalty: float = 0.3
) -> DataFrame:
    """Return the top `places` test payments, ranked by the logistic model's risk score."""
    with cache_training_examples(spark, tables) as train:
        model = fit_converged(train, penalty)
    ordering = [F.desc("score"), F.asc("txn_id")]
    top_n = model.score(load_test_rows(spark, tables)).orderBy(*ordering).limit(places)
    return top_n.withColumn(
        "risk_rank", F.row_number().over(Window.orderBy(*ordering))
    ).selectExpr(
        "risk_rank",
        "txn_id",
        "score",
        "from_bank",
        "to_bank",
        "amount_paid",
        _TRUE_LABEL,
    )


def batch_score_feed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a random forest on the full labelled history and score each feed payment once.

    The model is saved to `<output>/model` and reloaded for scoring. The scores overwrite the
    `<output>/scores` table. Payments with a missing feature are kept with a null score.
    """
    output = output or new_folder(spark, "feed-scores")
    with cache_history_examples(spark, tables) as history:
        model = FOREST.fit(history)
    model_path = VersionedFolder(spark, f"{output}/model").commit(
        lambda path: model.save(spark, path)
    )

    scored = RiskModel.load(spark, model_path).score(read_feed(spark, tables, FEATURES))
    scores = scored.select(
        "txn_id", all_not_null(FEATURES).alias("scorable"), "score", "prediction"
    )
    return replace_table(scores, f"{output}/scores")


def _score_held_out(spark: SparkSession, tables: str, family: ModelFamily) -> DataFrame:
    with cache_training_examples(spark, tables) as train:
        model = family.fit(train)
    return model.score(load_test_rows(spark, tables))
