"""End-to-end study: load export files and report test AUC for 14 runs of six model families."""

import json
import logging
from collections import ChainMap
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.concurrency import parallel_map, run_concurrently
from txnrisk.models import searches
from txnrisk.models.examples import Examples, cached_examples
from txnrisk.models.explain import feature_importances
from txnrisk.models.families import FAMILIES, FOREST, LOGISTIC
from txnrisk.models.family import ModelFamily
from txnrisk.models.metrics import HARD_AUC, SCORE_AUC, Metric
from txnrisk.models.model import RiskModel
from txnrisk.models.tuning import GridSearch, select_best_candidate, tune
from txnrisk.operators.categories import CategoryIndex
from txnrisk.operators.confusion import confusion, unpivot_metrics
from txnrisk.operators.features import FeatureEncoder
from txnrisk.operators.scaling import FeatureRanges
from txnrisk.operators.splits import (
    COPY_NO,
    is_train,
    filter_trainable,
    with_copy_numbers,
    with_content_hash_split,
)
from txnrisk.plans.ingest import register_view
from txnrisk.plans.inputs import restore_exports
from txnrisk.schema import AMOUNTS, FEATURES, INPUT_COLUMNS, TEXT_COLUMNS
from txnrisk.sources import exports
from txnrisk.storage.batches import replace_table
from txnrisk.storage.folders import new_folder
from txnrisk.storage.intermediate import (
    materialize_small,
    materialize,
    create_small_table,
)

log = logging.getLogger(__name__)

# Maps each run to its grid search and reported metric: score AUC for regressors, hard-label (0/1)
# AUC for classifiers. In run names, "tvs" is the 80/20 train-validation split and "cv" is 3-fold
# cross-validation.
RUNS: dict[str, tuple[GridSearch, Metric]] = {
    "auc_tvs1_rf": (GridSearch(FOREST), SCORE_AUC),
    "auc_tvs_rf": (searches.FOREST_HOLDOUT, SCORE_AUC),
    "auc_cv_rf": (searches.FOREST_KFOLD, SCORE_AUC),
    "auc_tvs_gbt": (searches.BOOSTED_TREES_HOLDOUT, SCORE_AUC),
    "auc_cv_gbt": (searches.BOOSTED_TREES_KFOLD, SCORE_AUC),
    "auc_tvs_fm": (searches.FACTORIZATION_HOLDOUT, SCORE_AUC),
    "auc_cv_fm": (searches.FACTORIZATION_KFOLD, SCORE_AUC),
    "auc_tvs_svm": (searches.SVM_HOLDOUT, HARD_AUC),
    "auc_cv_svm": (searches.SVM_KFOLD, HARD_AUC),
    "auc_tvs_lr": (searches.LOGISTIC_HOLDOUT, HARD_AUC),
    "auc_cv_lr": (searches.LOGISTIC_KFOLD, HARD_AUC),
    "auc_lr": (GridSearch(LOGISTIC), HARD_AUC),
    "auc_tvs_dt": (searches.DECISION_TREE_HOLDOUT, HARD_AUC),
    "auc_cv_dt": (searches.DECISION_TREE_KFOLD, HARD_AUC),
}

# These runs use the family's default hyperparameters and skip validation.
UNTUNED_RUNS = ("auc_tvs1_rf", "auc_lr")

# Amounts in scientific notation can overflow. Clamping to this limit keeps their squares finite.
_MAX_AMOUNT = 1e100

_METRIC_SCHEMA = "metric string, value double"
_VALIDATION_SCHEMA = "metric string, settings string, measure string, value double"


@dataclass(frozen=True)
class StudyResult:
    """Metrics, reports and fitted models produced by a study.

    `validations` holds each tuned run's selected hyperparameters and validation metric.
    `importances` comes from the untuned random forest, and `logistic_confusion` from the
    holdout-tuned logistic run. `encoder` holds the category indexes and feature ranges fitted on
    the training set, for downstream models that also use the text columns.
    """

    test_aucs: DataFrame
    validations: DataFrame
    train_rows: int
    test_rows: int
    importances: DataFrame
    logistic_confusion: DataFrame
    encoder: FeatureEncoder
    models: dict[str, RiskModel]

    def tables(self) -> dict[str, DataFrame]:
        """Return the result tables and side reports, keyed by name."""
        reports = _build_side_reports(
            self.train_rows, self.test_rows, self.importances, self.logistic_confusion
        )
        return {"test_aucs": self.test_aucs, "validations": self.validations, **reports}


class _SelectedCandidate(NamedTuple):
    settings: tuple = ()
    validation_result: float | None = None


class _RunResult(NamedTuple):
    choice: _SelectedCandidate
    model: RiskModel
    auc: float | None


def run_study(
    spark: SparkSession, paths: str | Sequence[str], sep: str = ","
) -> StudyResult:
    """Load export files or directories and execute all `RUNS` on a single train/test split."""
    records = _load_trainable_records(spark, paths, sep)
    with _cache_train_test(records) as (train, test):
        category_index, feature_ranges, family_results = run_concurrently(
            spark,
            lambda: CategoryIndex.fit(records.filter(is_train()), TEXT_COLUMNS),
            lambda: FeatureRanges.fit(train.rows, FEATURES),
            lambda: parallel_map(
                spark, lambda family: _run_family(family, train, test), FAMILIES
            ),
        )
        run_results = ChainMap(*family_results)
        models = {name: run_results[name].model for name in RUNS}
        logistic_confusion = _confusion_table(models["auc_tvs_lr"], test)

    validations = []
    for name, (search, _) in RUNS.items():
        if name not in UNTUNED_RUNS:
            params, metric_value = run_results[name].choice
            validations.append(
                (name, json.dumps(dict(params)), search.metric.column, metric_value)
            )
            log.info("%s chose %s with a validation %s of %s", *validations[-1])
    importances = feature_importances(spark, models["auc_tvs1_rf"])
    log.info(
        "forest importances: %s", dict(importances.drop("importance_rank").collect())
    )
    log.info(
        "holdout-tuned logistic regression: %s", dict(logistic_confusion.collect())
    )
    return StudyResult(
        test_aucs=create_small_table(
            spark, [(name, run_results[name].auc) for name in RUNS], _METRIC_SCHEMA
        ),
        validations=create_small_table(spark, validations, _VALIDATION_SCHEMA),
        train_rows=train.count,
        test_rows=test.count,
        importances=importances,
        logistic_confusion=logistic_confusion,
        encoder=FeatureEncoder(category_index, feature_ranges),
        models=models,
    )


def save_side_reports(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    sep: str = ",",
    min_info_gain: float = 0.0,
) -> DataFrame:
    """Build and save only the study's side reports, using a single train/test split.

    Overwrites the `split`, `importance` and `confusion` tables in `output`. `min_info_gain` is the
    minimum information gain for a node split in the random forest. Returns the saved rows with
    columns `report`, `metric` and `value`.
    """
    with _cache_train_test(_load_trainable_records(spark, paths, sep)) as (train, test):
        importances, logistic_confusion = run_concurrently(
            spark,
            lambda: feature_importances(
                spark, FOREST.fit(train, min_info_gain=min_info_gain)
            ),
            lambda: _confusion_table(
                tune(train, searches.LOGISTIC_HOLDOUT).model, test
            ),
        )
    saved_reports = [
        replace_table(df.coalesce(1), f"{output}/{name}").select(
            F.lit(name).alias("report"), "*"
        )
        for name, df in _build_side_reports(
            train.count, test.count, importances, logistic_confusion
        ).items()
    ]
    return reduce(DataFrame.union, saved_reports)


def laundering_model_study(spark: SparkSession, tables: str) -> DataFrame:
    """Compare test AUC across 14 runs of the six model families on the plain CSV exports."""
    return run_study(spark, restore_exports(spark, tables, "csv_lines")).test_aucs


def study_report_tables(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the study's split sizes, forest importances and logistic confusion table in `output`."""
    paths = restore_exports(spark, tables, "csv_lines")
    return save_side_reports(spark, paths, output or new_folder(spark, "study-reports"))


def _load_trainable_records(
    spark: SparkSession, paths: str | Sequence[str], sep: str
) -> DataFrame:
    """Load records with no missing features and a raw label of "0" or "1", and add `data_split`.

    The parsed table is materialized, so the text is parsed only once, and registered as a SQL view.
    """
    lines = exports.extract_record_lines(exports.read_text(spark, paths), sep=sep)
    parsed = materialize(
        exports.parse_records_leniently(lines, sep, raw=["is_laundering"]), "records"
    )
    trainable = filter_trainable(
        register_view(parsed).filter("is_laundering_text IN ('0', '1')")
    )
    bound = F.lit(_MAX_AMOUNT)
    clamped = trainable.withColumns(
        {c: F.greatest(-bound, F.least(c, bound)) for c in AMOUNTS}
    )
    return with_content_hash_split(clamped, INPUT_COLUMNS)


@contextmanager
def _cache_train_test(rows: DataFrame) -> Iterator[tuple[Examples, Examples]]:
    """Cache the train and test examples. Duplicates share a content hash key, and so a fold."""
    content_hash = F.xxhash64(*INPUT_COLUMNS).alias("content")
    keyed = with_copy_numbers(
        rows.select(content_hash, "label", *FEATURES, "data_split")
    )
    with cached_examples(
        keyed, key="content", keep=["data_split", COPY_NO]
    ) as examples:
        train, test = examples.sides()
        log.info("train rows: %d, test rows: %d", train.count, test.count)
        yield train, test


def _confusion_table(model: RiskModel, test: Examples) -> DataFrame:
    return materialize_small(unpivot_metrics(confusion(model.score(test.rows))))


def _build_side_reports(
    train_rows: int,
    test_rows: int,
    importances: DataFrame,
    logistic_confusion: DataFrame,
) -> dict[str, DataFrame]:
    split_sizes = [("train_rows", train_rows), ("test_rows", test_rows)]
    return {
        "split": create_small_table(
            logistic_confusion.sparkSession, split_sizes, _METRIC_SCHEMA
        ),
        "importance": importances.selectExpr(
            "feature AS metric", "importance AS value"
        ),
        "confusion": logistic_confusion,
    }


def _run_family(
    family: ModelFamily, train: Examples, test: Examples
) -> dict[str, _RunResult]:
    """Execute a model family's runs, refitting once per distinct hyperparameter selection."""
    spark = train.spark
    run_names = [name for name, (search, _) in RUNS.items() if search.family is family]
    (metric,) = {RUNS[name][1] for name in run_names}

    def select_candidate(name: str) -> _SelectedCandidate:
        if name in UNTUNED_RUNS:
            return _SelectedCandidate()
        params, metric_value = select_best_candidate(train, RUNS[name][0])
        return _SelectedCandidate(tuple(params.items()), metric_value)

    def refit_and_evaluate(params: tuple) -> tuple[RiskModel, float | None]:
        model = family.fit(train, **dict(params))
        return model, metric.of(model.score(test.rows))

    selected = dict(
        zip(run_names, parallel_map(spark, select_candidate, run_names), strict=True)
    )
    distinct_params = list(
        dict.fromkeys(candidate.settings for candidate in selected.values())
    )
    refits = dict(
        zip(
            distinct_params,
            parallel_map(spark, refit_and_evaluate, distinct_params),
            strict=True,
        )
    )
    return {
        name: _RunResult(candidate, *refits[candidate.settings])
        for name, candidate in selected.items()
    }
