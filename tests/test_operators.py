"""Test distributed operators against brute-force references and for load balance under skew."""

import bisect
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import pairwise_auc, run_sql, sides
from txnrisk.operators import curves
from txnrisk.operators.calibration import fit_isotonic_regression
from txnrisk.operators.components import connected_components
from txnrisk.operators.confusion import confusion
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.ordered import (
    RANGE_ID_COLUMN,
    running_totals,
    aggregate_by_value,
)
from txnrisk.operators.sketches import approx_cardinalities, approx_frequent_values
from txnrisk.plans import encoding, profiling, screening, screening_sql
from txnrisk.plans.inputs_sql import with_decoded_accounts_sql
from txnrisk.schema import ACCOUNTS, TEXT_COLUMNS
from txnrisk.storage.batches import read_latest
from txnrisk.storage.intermediate import create_small_table


def max_partition_size(df) -> int:
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    ("how", "expected_rows"), [("left", 30_000), ("inner", 15_000)]
)
def test_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, like_a_cluster, how, expected_rows
):
    fact_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    dim_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(fact_df, dim_df, "key", how, hot_key_rows=1000)
    assert Counter(joined_df.collect()) == Counter(
        fact_df.join(dim_df, "key", how).collect()
    )
    assert max_partition_size(joined_df) < 0.25 * expected_rows


def test_value_ranges_stay_small_under_group_and_value_skew(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 10 = 0, id % 7, 0) AS part",
        "IF(id % 3 = 0, 0.5D, pow(id, 4)) AS value",
    )
    agg_df = aggregate_by_value(df, ["part"], "value", {"rows": F.lit(1)})
    assert (
        agg_df.groupBy("part", RANGE_ID_COLUMN).count().agg(F.max("count")).first()[0]
        < 60_000 / 8
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_brute_force(spark, like_a_cluster, descending):
    rng = random.Random(3)
    data = [
        (rng.choice(["a", "a", None]), rng.randrange(-40, 40), i % 5)
        for i in range(400)
    ]
    df = create_small_table(spark, data, "part string, value int, amount int")
    totals = running_totals(
        df, ["part"], "value", {"n": F.col("amount")}, descending
    ).collect()
    assert sorted(map(str, {row[:2] for row in data})) == sorted(
        str(row[:2]) for row in totals
    )
    sign = -1 if descending else 1
    for row in totals:
        group_rows = [
            (value, amount) for part, value, amount in data if part == row.part
        ]
        assert row.n_so_far == sum(
            n for value, n in group_rows if sign * value <= sign * row.value
        )
        assert row.n_total == sum(n for _, n in group_rows)


def test_classification_metrics_on_small_dataset(spark):
    data = [(0.9, 1), (0.6, 1), (0.6, 0), (0.4, 1), (0.2, 0), (0.1, 0)]
    scored = create_small_table(spark, data, "score double, label int")
    assert curves.roc_auc(scored).first() == (3, 3, pytest.approx(5 / 6))
    metrics = confusion(
        scored.withColumn("prediction", F.expr("int(score > 0.5)"))
    ).first()
    assert (metrics.balanced_accuracy, metrics.rmse) == pytest.approx((2 / 3, 3**-0.5))


def test_roc_auc_matches_mllib_without_binning(spark):
    scored = spark.range(5000).selectExpr(
        "double(pmod(hash(id), 5) = 0) AS label",
        "double(pmod(hash(id, 1), 300) + 90 * label) AS score",
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored)
    assert curves.roc_auc(scored).first().auc == pytest.approx(expected)


def test_roc_auc_handles_non_finite_scores(spark):
    data = [(math.nan, 1), (math.inf, 0), (0.0, 1), (-math.inf, 0)]
    assert (
        curves.roc_auc(create_small_table(spark, data, "score double, label int"))
        .first()
        .auc
        == 0.75
    )


def test_roc_auc_handles_pair_counts_exceeding_int64(spark):
    data = [(2.0, 1, 3 * 10**12), (1.0, 0, 10**12), (0.0, 1, 10**12)]
    scored = create_small_table(spark, data, "score double, label int, payments bigint")
    assert curves.roc_auc(scored, weight="payments").first().auc == pytest.approx(0.75)


def test_approx_roc_auc_is_accurate_with_ties_skew_and_tiny_groups(spark):
    exprs = {
        "huge": "exp(700 * noise) * IF(label = 1, 1e4, 1)",
        "narrow": "1 + 1e-12 * (noise + label / 3)",
        "tied": "IF(label = 1, 0.5 + 1e-9, IF(noise < 0.9, 0.5, noise))",
        "tiny": "IF(id < 200, noise, NULL)",
    }
    df = spark.range(20_000).selectExpr(
        "id", "int(id % 50 = 0) AS label", "pmod(xxhash64(id), 1000000) / 1e6 AS noise"
    )
    scored = df.selectExpr(
        "label", *[f"double({sql}) AS {name}" for name, sql in exprs.items()]
    )
    scored = scored.unpivot("label", list(exprs), "kind", "score").dropna()
    groups = scored.toArrow().to_pandas().groupby("kind")
    exact = {kind: pairwise_auc(group.score, group.label) for kind, group in groups}
    estimates = dict(
        curves.approx_roc_auc(scored, "kind").select("kind", "auc").collect()
    )
    assert estimates == pytest.approx(exact, abs=0.003)


def test_approx_roc_auc_job_handles_edge_cases(spark, odd_tables, like_a_cluster):
    exact = {
        row["screener"]: row
        for row in run_sql(odd_tables, screening_sql.ROC_AUC).to_pylist()
    }
    estimates = screening.approx_roc_auc(spark, odd_tables).collect()
    assert {
        row.screener: pytest.approx(row.asDict(), abs=0.005) for row in estimates
    } == exact


def reference_isotonic_regression(score_labels: dict[float, list[int]]) -> list[tuple]:
    """Fit isotonic steps by repeatedly pooling the longest prefix with the lowest positive rate."""
    scores, steps = sorted(score_labels), []
    while scores:
        count = positives = 0
        prefixes = []
        for length, score in enumerate(scores, 1):
            count = count + len(score_labels[score])
            positives = positives + sum(score_labels[score])
            prefixes.append(
                (Fraction(positives, count), -length, score, count, positives)
            )
        rate, length, max_score, count, positives = min(prefixes)
        steps.append(
            (len(steps) + 1, scores[0], max_score, count, positives, float(rate))
        )
        scores = scores[-length:]
    return steps


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_score_calibration_matches_brute_force(spark, request, tables):
    tables = request.getfixturevalue(tables)
    score_labels = defaultdict(lambda: defaultdict(list))
    sql = "FROM screening_scores WHERE isfinite(score) AND true_label IN (0, 1)"
    for row in run_sql(tables, sql).to_pylist():
        score_labels[row["screener"]][row["score"]].append(row["true_label"])
    expected = [
        (name, *step)
        for name in score_labels
        for step in reference_isotonic_regression(score_labels[name])
    ]
    assert sorted(screening.score_calibration(spark, tables).collect()) == sorted(
        expected
    )


def test_calibration_pools_across_many_merge_levels(spark, like_a_cluster):
    rng = random.Random(5)
    data = [(score, int(rng.random() < score / 600)) for score in range(600)] + [
        (600, 0)
    ] * 150
    score_labels = defaultdict(list)
    for score, label in data:
        score_labels[score].append(label)
    steps = fit_isotonic_regression(
        create_small_table(spark, data, "score double, label int"), [], fan_in=3
    )
    assert sorted(steps.collect()) == reference_isotonic_regression(score_labels)


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    chain = random.Random(2).sample(range(1000), 200)
    edges = [*zip(chain, chain[1:]), *[(-1, leaf) for leaf in range(2000, 2300)]]
    edges += [(-(2**63), 2**63 - 1), (5000, 5000), (-1, -1), (2000, -1)]
    components = defaultdict(set)
    for node, component_id in connected_components(
        create_small_table(spark, edges, "a long, b long")
    ).collect():
        components[component_id].add(node)
    expected = [{5000}, {-(2**63), 2**63 - 1}, set(chain), {-1, *range(2000, 2300)}]
    assert sorted(components.values(), key=len) == expected


def test_recoded_vectors_mark_categorical_slots_as_nominal(spark, odd_tables, tmp_path):
    report = encoding.small_category_recode(spark, odd_tables, str(tmp_path)).collect()
    metadata = read_latest(spark, f"{tmp_path}/vectors").schema["cat_features"].metadata
    nominal_slots = [attr["idx"] for attr in metadata["ml_attr"]["attrs"]["nominal"]]
    assert nominal_slots == [row.slot for row in report if row.categorical] == [0, 3, 4]


def test_cardinality_estimates_ignore_order_and_duplicates(spark):
    df = spark.range(120_000).selectExpr(
        "string(id) AS many", "'' AS one", "string(NULL) AS no"
    )
    estimates = sorted(approx_cardinalities(df.coalesce(1), df.columns).collect())
    assert estimates == [
        ("many", 120_000, pytest.approx(120_000, rel=0.03)),
        ("no", 0, 0),
        ("one", 120_000, 1),
    ]
    duplicated = sorted(
        approx_cardinalities(df.union(df).repartition(7), df.columns).collect()
    )
    assert [row.distinct_values for row in duplicated] == [
        row.distinct_values for row in estimates
    ]


def test_frequent_values_are_found_among_many_rare_values(spark):
    exact = {"hot": 100_000, "just": 300, "not quite": 149}
    account_expr = "CASE WHEN id < 100000 THEN 'hot' WHEN id < 100300 THEN 'just' "
    account_expr += "WHEN id < 100449 THEN 'not quite' ELSE string(id) END AS account"
    df = spark.range(300_000).selectExpr(account_expr).repartition(5)
    counts = approx_frequent_values(df, ["account"], 1000).select("value", "value_rows")
    assert dict(counts.collect()) == pytest.approx(
        {k: exact[k] for k in ("hot", "just")}, abs=150
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_sketch_jobs_are_exact_at_low_cardinality(spark, request, tables):
    tables = request.getfixturevalue(tables)
    payments = run_sql(
        tables, f"FROM {with_decoded_accounts_sql('payments')}"
    ).to_pandas()
    assert sorted(
        profiling.approx_category_cardinality(spark, tables).collect()
    ) == sorted(
        (name, payments[name].count(), payments[name].nunique())
        for name in TEXT_COLUMNS
    )
    assert sorted(
        profiling.approx_frequent_accounts(spark, tables).collect()
    ) == sorted(
        (name, account, count, payments[name].count())
        for name in ACCOUNTS
        for account, count in payments[name].value_counts().items()
        if 1000 * count >= payments[name].count()
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_bin_edges_are_training_values_within_rank_tolerance(spark, request, tables):
    tables = request.getfixturevalue(tables)
    train = sides(tables)[0]
    edges = profiling.approx_feature_bin_edges(spark, tables).collect()
    assert len(edges) == (4 * 31 if len(train) else 0)
    for feature, edge_no, edge, row_count in edges:
        values = sorted(train[feature])
        lower_rank = bisect.bisect_left(values, edge)
        upper_rank = bisect.bisect_right(values, edge)
        assert row_count == len(train) and lower_rank < upper_rank
        assert lower_rank <= (edge_no / 32 + 0.001) * row_count + 1
        assert upper_rank >= (edge_no / 32 - 0.001) * row_count - 1
