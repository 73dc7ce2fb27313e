"""Model layer tests: optimized training must match fitting each model independently."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import within_bounds
from txnrisk.models import mllib
from txnrisk.models.binning import WEIGHT_COL, aggregate_by_bins, fit_bucketizers
from txnrisk.models.examples import Examples
from txnrisk.models.explain import leaf_profile
from txnrisk.models.families import (
    BOOSTED_TREES,
    DECISION_TREE,
    FAMILIES,
    FOREST,
    LOGISTIC,
)
from txnrisk.models.family import HOLDOUT, THREE_FOLDS
from txnrisk.models.logistic import LogisticProblem, fit_logistic
from txnrisk.models.metrics import HARD_RMSE, SCORE_AUC
from txnrisk.models.model import RiskModel
from txnrisk.models.tuning import GridSearch, tune
from txnrisk.operators.splits import with_copy_numbers
from txnrisk.plans.inputs import cache_history_examples
from txnrisk.schema import FEATURES


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    payments = made_up.generate_learnable_payments(1500)
    tables = made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), payments=payments
    )
    with cache_history_examples(spark, tables) as cached:
        yield cached


def column(df, col) -> list:
    return [row[0] for row in df.orderBy("row_key").select(col).collect()]


def test_logistic_matches_mllib_for_each_penalty_type(examples):
    problems = [
        LogisticProblem(0.3),
        LogisticProblem(0.01, 0.5),
        LogisticProblem(0.01, 1.0),
        LogisticProblem(2.0, 0.75),
    ]
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples.rows)
    for problem, fit in zip(problems, fit_logistic(examples, problems), strict=True):
        expected = LogisticRegression(
            regParam=problem.penalty, elasticNetParam=problem.l1_share, tol=1e-12
        ).fit(features_df)
        weights = expected.coefficients.toArray() / fit.scales
        np.testing.assert_allclose(fit.weights, weights, atol=1e-5)
        assert [weight == 0 for weight in fit.weights] == list(weights == 0)
        assert fit.objective == pytest.approx(
            expected.summary.objectiveHistory[-1], abs=1e-9
        )


def test_logistic_objective_decreases_with_every_iteration(examples):
    problems = [
        LogisticProblem(0.01, max_iter=max_iter) for max_iter in (0, 1, 2, 3, 50)
    ]
    fits = fit_logistic(examples, problems)
    assert np.all(np.diff([fit.objective for fit in fits]) < 0)
    assert fit_logistic(examples, [problems[2]])[0].weights == pytest.approx(
        fits[2].weights
    )


def test_logistic_ignores_constant_features_and_weights_duplicate_features_equally(
    examples,
):
    df = examples.rows.withColumns(
        {"to_bank": F.lit(0.1), "amount_paid": F.col("from_bank")}
    )
    (fit,) = fit_logistic(Examples.of(df), [LogisticProblem(0.01, 0.75)])
    assert fit.weights[1] == 0
    assert fit.weights[0] == pytest.approx(fit.weights[3]) and fit.weights[0] > 0


def test_logistic_converges_on_separable_data_with_an_outlier(examples):
    outlier = F.when(F.col("row_key") == 7, 1e15).otherwise(F.col("amount_paid"))
    df = examples.rows.withColumns(
        {
            "label": F.expr("double(from_bank > 990 OR row_key = 7)"),
            "amount_paid": outlier,
        }
    )
    capped_fit, full_fit = fit_logistic(
        Examples.of(df), [LogisticProblem(1e-4, max_iter=30), LogisticProblem(1e-4)]
    )
    assert capped_fit == full_fit and np.isfinite(full_fit.weights).all()


@pytest.mark.parametrize(
    ("family", "settings", "estimator"),
    [
        (DECISION_TREE, {"max_depth": 3}, lambda: DecisionTreeClassifier(maxDepth=3)),
        (
            BOOSTED_TREES,
            {"max_depth": 2, "max_iter": 4},
            lambda: GBTRegressor(maxDepth=2, maxIter=4),
        ),
    ],
    ids=["tree", "boosted"],
)
def test_tree_fit_on_aggregated_bins_matches_row_level_fit(
    examples, family, settings, estimator
):
    model = family.fit(examples, max_bins=4, **settings)
    bucketizer = model.pipeline.stages[0]
    bin_cols = bucketizer.getOutputCols()
    binned_df = bucketizer.transform(examples.rows).withColumns(
        {c: F.col(c) + 0 for c in bin_cols}
    )
    features_df = VectorAssembler(inputCols=bin_cols, outputCol="features").transform(
        binned_df
    )
    expected_df = estimator().fit(features_df).transform(features_df)
    score = (
        vector_to_array("probability")[1] if family is DECISION_TREE else "prediction"
    )
    assert column(model.score(examples.rows), "score") == pytest.approx(
        column(expected_df, score)
    )


def generate_examples(spark, num_rows: int, **overrides: str) -> Examples:
    """Generate examples from SQL expressions over `id`. The label and features default to 0."""
    columns = dict.fromkeys(["label", *FEATURES], "0") | overrides
    exprs = [
        f"double({sql}) AS {name}" for name, sql in columns.items() if name != "row_key"
    ]
    key_expr = f"{overrides.get('row_key', 'id')} AS row_key"
    return Examples.of(spark.range(num_rows).selectExpr(key_expr, *exprs))


def test_forest_with_few_bins_bootstraps_rows_and_splits_on_raw_feature_values(spark):
    dataset = generate_examples(
        spark, 100_000, from_bank="id % 997", label="id % 997 > 700 AND id % 3 > 0"
    )
    forest = replace(FOREST, partitions=3).fit(
        dataset, num_trees=3, max_bins=2, max_depth=2
    )
    features_df = forest.pipeline.stages[0].transform(dataset.in_fixed_order(3))
    expected = RandomForestRegressor(numTrees=3, maxBins=2, maxDepth=2, seed=42).fit(
        features_df
    )
    rules = [
        model.toDebugString.partition("\n")[2] for model in (forest.predictor, expected)
    ]
    assert rules[0] == rules[1]

    feature_matrix = dataset.rows.select(*FEATURES).toArrow().to_pandas().to_numpy()
    for leaf in leaf_profile(forest, dataset.rows).collect():
        assert leaf.row_count == within_bounds(feature_matrix, leaf).sum()


def test_large_fit_is_independent_of_partitioning_and_row_order(examples, monkeypatch):
    monkeypatch.setattr(mllib, "_LARGE_FIT_ROWS", 0)
    family = replace(FOREST, partitions=4)
    reordered = Examples.of(
        examples.rows.repartition(7).sortWithinPartitions("amount_paid")
    )
    model, refit = (
        family.fit(dataset, num_trees=3) for dataset in (examples, reordered)
    )
    assert column(model.score(examples.rows), "score") == column(
        refit.score(examples.rows), "score"
    )


def test_duplicate_records_are_distributed_evenly_across_partitions(spark):
    duplicates_df = with_copy_numbers(
        generate_examples(spark, 25_000, row_key="7").rows
    )
    ordered_df = Examples.of(duplicates_df).in_fixed_order(5)
    sizes = [
        row["count"]
        for row in ordered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 25_000 and sizes == pytest.approx([5000] * 5, rel=0.1)


def test_bin_edges_are_exact_quantiles_of_all_rows(spark):
    bucketizers = fit_bucketizers(
        generate_examples(spark, 120_000, to_bank="id + 1"), [3, 4]
    )
    for num_bins, edges in {3: [40_000, 80_000], 4: [30_000, 60_000, 90_000]}.items():
        assert bucketizers[num_bins].getSplitsArray()[1][2:-1] == pytest.approx(
            edges, rel=1e-12
        )


def test_value_occurring_once_gets_its_own_bin(spark):
    dataset = generate_examples(
        spark, 200_000, to_bank="IF(id = 12345, 10, id % 5)", label="id = 12345"
    )
    assert (
        HARD_RMSE.of(DECISION_TREE.fit(dataset, max_depth=1).score(dataset.rows)) == 0
    )


def test_heavily_duplicated_records_use_all_bins(spark):
    dataset = generate_examples(spark, 500_000, row_key="id % 40", to_bank="id % 40")
    assert aggregate_by_bins(dataset, fit_bucketizers(dataset, [32])[32]).count == 32


@pytest.mark.parametrize(
    "family", [FOREST, BOOSTED_TREES, DECISION_TREE], ids=lambda f: f.name
)
def test_high_min_info_gain_prevents_splits(examples, family):
    scores = column(
        family.fit(examples, min_info_gain=5.0).score(examples.rows), "score"
    )
    assert len(set(scores)) == 1


def test_bin_aggregation_is_bounded_and_weights_sum_to_row_count(examples):
    aggregated = aggregate_by_bins(examples, fit_bucketizers(examples, [3])[3])
    assert aggregated.count <= 2 * 3 ** len(FEATURES)
    assert aggregated.rows.agg(F.sum(WEIGHT_COL)).first()[0] == examples.count


@pytest.mark.parametrize(
    "bank",
    [
        "IF(row_key < 10, -row_key - 1, IF(row_key < 100, row_key, 0))",
        "CASE WHEN row_key < 10 THEN 2 WHEN row_key < 20 THEN 1 ELSE 0 END",
    ],
    ids=["below a dominant value", "one of few values"],
)
def test_binning_separates_rare_values(examples, bank):
    df = examples.rows.withColumns(
        {"to_bank": F.expr(f"double({bank})"), "label": F.expr("double(row_key < 10)")}
    )
    assert HARD_RMSE.of(DECISION_TREE.fit(Examples.of(df), max_depth=1).score(df)) == 0


def test_tree_score_equals_leaf_laundering_rate(examples):
    leaf_labels = defaultdict(list)
    for row in DECISION_TREE.fit(examples).score(examples.rows).collect():
        leaf_labels[row.score].append(row.label)
    assert list(leaf_labels) == pytest.approx(
        [np.mean(labels) for labels in leaf_labels.values()]
    )


@pytest.mark.parametrize(
    "search",
    [
        GridSearch(
            DECISION_TREE,
            {"max_depth": (1, 4, 9, 30), "max_bins": (4, 40)},
            metric=HARD_RMSE,
        ),
        GridSearch(DECISION_TREE, {"max_depth": (1, 4)}, HOLDOUT, SCORE_AUC),
        GridSearch(
            LOGISTIC, {"penalty": (0.01,), "max_iter": (1, 3)}, THREE_FOLDS, HARD_RMSE
        ),
        GridSearch(LOGISTIC, {"l1_share": (0.0, 1.0)}, HOLDOUT, SCORE_AUC),
        GridSearch(
            FOREST, {"num_trees": (2,), "max_depth": (1, 2)}, THREE_FOLDS, SCORE_AUC
        ),
    ],
    ids=lambda search: f"{search.family.name}-{search.metric.column}",
)
def test_grid_search_matches_fitting_every_candidate_on_every_fold(examples, search):
    fold_col = search.validation.part_of_row()
    folds = examples.divide([fold_col == i for i in range(search.validation.folds)])
    for val, _ in folds:
        assert val.count == pytest.approx(
            examples.count / search.validation.parts, rel=0.15
        )

    def evaluate(params) -> float:
        scored_dfs = [
            search.family.fit(train, **params).score(val.rows) for val, train in folds
        ]
        return np.mean([search.metric.of(df) for df in scored_dfs])

    assert tune(examples, search).results == pytest.approx(
        list(map(evaluate, search.candidates()))
    )


def test_fit_is_reproducible_after_cache_eviction(spark, small_tables):
    with cache_history_examples(spark, small_tables) as history:
        before = FOREST.fit(history, num_trees=3)
        history.rows.unpersist(blocking=True)
        after = FOREST.fit(history, num_trees=3)
        expected, actual = (
            column(model.score(history.rows), "score") for model in (before, after)
        )
    assert expected == actual


def test_best_metric_picks_first_on_ties_and_ranks_none_last():
    assert SCORE_AUC.best([None, 0.0, 0.7, 0.7]) == 2
    assert HARD_RMSE.best([None, 0.3, 0.2, 0.2]) == 2
    assert SCORE_AUC.best([None, None]) == 0


def test_grid_search_rejects_params_from_another_model_family(examples):
    with pytest.raises(ValueError, match="no setting"):
        tune(examples, GridSearch(FOREST, {"penalty": (0.1, 1.0)}))


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_reloaded_model_matches_original_and_skips_null_features(
    spark, examples, family, tmp_path
):
    fast_params = {
        name: 2 for name in ("max_iter", "max_depth") if name in family.defaults
    }
    model = family.fit(examples, **fast_params)
    model.save(spark, str(tmp_path))
    df = examples.rows.withColumn("to_bank", F.expr("IF(row_key = 0, NULL, to_bank)"))
    outputs = F.array("score", "prediction")
    reloaded = column(RiskModel.load(spark, str(tmp_path)).score(df), outputs)
    assert reloaded == column(model.score(df), outputs)
    assert reloaded[0] == [None, None] and None not in reloaded[1]
