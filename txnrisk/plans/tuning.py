"""Hyperparameter tuning jobs: one row per candidate, with test metrics for the best candidate.

Candidates are fitted and selected on training data only. The best one is refitted on the full
training set before being evaluated on the test set. The grids are in `txnrisk.models.searches`.
"""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.models import searches
from txnrisk.models.metrics import HARD_AUC, HARD_RMSE, SCORE_AUC, compute_metrics
from txnrisk.models.tuning import GridSearch, tune
from txnrisk.operators.confusion import confusion, unpivot_metrics
from txnrisk.plans.inputs import load_test_rows, split_examples, cache_training_examples
from txnrisk.storage.intermediate import create_small_table

# Maps each selection metric to its validation column name and its test metrics by column name.
_REPORTS = {
    SCORE_AUC: ("validation_auc", {"test_auc": SCORE_AUC}),
    HARD_AUC: ("validation_auc", {"test_auc": HARD_AUC, "test_margin_auc": SCORE_AUC}),
    HARD_RMSE: ("validation_rmse", {"test_rmse": HARD_RMSE, "test_auc": HARD_AUC}),
}


def tuning_report(spark: SparkSession, tables: str, search: GridSearch) -> DataFrame:
    """Run a grid search on the payments and return one report row per candidate."""
    validation_column, test_metrics = _REPORTS[search.metric]
    with split_examples(spark, tables) as (train, test):
        tuned = tune(train, search)
        test_results = compute_metrics(
            tuned.model.score(test.rows), *test_metrics.values()
        )

    rows = []
    for i, (params, metric_value) in enumerate(
        zip(tuned.candidates, tuned.results, strict=True)
    ):
        is_best = i == tuned.winner
        test_values = test_results if is_best else [None] * len(test_results)
        rows.append(
            (
                *params.values(),
                metric_value,
                is_best,
                *test_values,
                train.count,
                test.count,
            )
        )
    schema_fields = [
        *[f"{name} {_infer_sql_type(values)}" for name, values in search.grid.items()],
        f"{validation_column} double, chosen boolean",
        *[f"{name} double" for name in test_metrics],
        "train_rows bigint, test_rows bigint",
    ]
    return create_small_table(spark, rows, ", ".join(schema_fields))


def forest_holdout_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the random forest's depth and bins by ROC AUC on an 80/20 holdout."""
    return tuning_report(spark, tables, searches.FOREST_HOLDOUT)


def forest_kfold_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the random forest's depth and bins by ROC AUC with 3-fold cross-validation."""
    return tuning_report(spark, tables, searches.FOREST_KFOLD)


def boosted_trees_holdout_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the boosted trees' depth and bins by ROC AUC on an 80/20 holdout."""
    return tuning_report(spark, tables, searches.BOOSTED_TREES_HOLDOUT)


def boosted_trees_kfold_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the boosted trees' depth and bins by ROC AUC with 3-fold cross-validation."""
    return tuning_report(spark, tables, searches.BOOSTED_TREES_KFOLD)


def factorization_holdout_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the factorization machine's iterations by ROC AUC on an 80/20 holdout."""
    return tuning_report(spark, tables, searches.FACTORIZATION_HOLDOUT)


def factorization_kfold_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the factorization machine's iterations by ROC AUC with 3-fold cross-validation."""
    return tuning_report(spark, tables, searches.FACTORIZATION_KFOLD)


def svm_holdout_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the SVM's balanced accuracy on an 80/20 holdout, then on the test set."""
    return tuning_report(spark, tables, searches.SVM_HOLDOUT).drop("chosen")


def svm_kfold_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the SVM's balanced accuracy with 3-fold cross-validation, then on the test set."""
    return tuning_report(spark, tables, searches.SVM_KFOLD).drop("chosen")


def logistic_holdout_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search 125 elastic-net logistic regressions by RMSE on an 80/20 holdout."""
    return tuning_report(spark, tables, searches.LOGISTIC_HOLDOUT)


def logistic_kfold_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search 125 elastic-net logistic regressions by RMSE with 3-fold cross-validation."""
    return tuning_report(spark, tables, searches.LOGISTIC_KFOLD)


def decision_tree_holdout_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search 25 decision trees by RMSE on an 80/20 holdout."""
    return tuning_report(spark, tables, searches.DECISION_TREE_HOLDOUT)


def decision_tree_kfold_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Grid search 25 decision trees by RMSE with 3-fold cross-validation."""
    return tuning_report(spark, tables, searches.DECISION_TREE_KFOLD)


def tuned_logistic_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Compute test confusion counts, precision and recall for the holdout-tuned logistic model."""
    with cache_training_examples(spark, tables) as train:
        model = tune(train, searches.LOGISTIC_HOLDOUT).model
    return unpivot_metrics(confusion(model.score(load_test_rows(spark, tables))))


def _infer_sql_type(values: tuple) -> str:
    return "int" if all(isinstance(value, int) for value in values) else "double"
