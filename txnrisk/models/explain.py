"""Explainability tables for fitted tree ensembles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.concurrency import run_concurrently
from txnrisk.functions.literals import nested_literal
from txnrisk.models.model import RiskModel
from txnrisk.models.trees import Leaf, leaves, with_leaf_numbers
from txnrisk.storage.intermediate import materialize, create_small_table

_LEAF_SCHEMA = (
    "tree_no int, leaf_no int, lower_bounds array<double>, upper_bounds array<double>, "
    "leaf_value double"
)


def feature_importances(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return each feature's name and importance (share of variance reduction), highest first."""
    importances = zip(
        model.features,
        model.predictor.featureImportances.toArray().tolist(),
        strict=True,
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def leaf_profile(forest: RiskModel, df: DataFrame) -> DataFrame:
    """Return each leaf's decision rule and value, with its `row_count` and `positives` in `df`.

    A row falls in a leaf if lower < value <= upper for every feature; null means unbounded.
    """
    spark = df.sparkSession
    rules = [
        (
            leaf.tree_no,
            leaf.leaf_no,
            *_leaf_bounds(leaf, len(forest.features)),
            leaf.values[-1],
        )
        for leaf in leaves(spark, forest)
    ]
    counts_df = (
        with_leaf_numbers(forest, df)
        .select("label", F.posexplode("leaf_nos").alias("tree_no", "leaf_no"))
        .groupBy("tree_no", "leaf_no")
        .agg(
            F.expr("count(*) AS row_count"), F.expr("count_if(label = 1) AS positives")
        )
    )
    return (
        create_small_table(spark, rules, _LEAF_SCHEMA)
        .join(counts_df, ["tree_no", "leaf_no"], "left")
        .fillna(0, ["row_count", "positives"])
        .withColumn("positive_rate", F.try_divide("positives", "row_count"))
    )


def with_contributions(forest: RiskModel, df: DataFrame) -> DataFrame:
    """Add `baseline` and per-feature `contributions`, which together sum to the score.

    Along each decision path, the change in node value at a split is attributed to the split
    feature, then averaged over the trees. The baseline is the mean root node value.
    """
    all_leaves = leaves(df.sparkSession, forest)
    root_values = {leaf.tree_no: leaf.values[0] for leaf in all_leaves}

    def mean_contribution(feature_idx: int) -> Column:
        per_tree = _lookup_leaf_values(
            all_leaves,
            [_feature_contribution(leaf, feature_idx) for leaf in all_leaves],
        )
        return F.aggregate(per_tree, F.lit(0.0), lambda acc, x: acc + x) / len(
            root_values
        )

    return with_leaf_numbers(forest, df).select(
        *df.columns,
        F.lit(sum(root_values.values()) / len(root_values)).alias("baseline"),
        F.array(*map(mean_contribution, range(len(forest.features)))).alias(
            "contributions"
        ),
    )


def staged_scores(
    gbt_model: RiskModel, df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count `payments` per group, boosting round (`round_no`) and cumulative `score`.

    Rows that reach the same leaves are aggregated and materialized before being exploded per tree.
    """
    grouped = with_leaf_numbers(gbt_model, df).groupBy(*group_cols, "leaf_nos")
    all_leaves, counts_df = run_concurrently(
        df.sparkSession,
        lambda: leaves(df.sparkSession, gbt_model),
        lambda: materialize(grouped.agg(F.count("*").alias("payments")), "leaf-counts"),
    )
    tree_weights = gbt_model.predictor.treeWeights
    weighted_values = [
        tree_weights[leaf.tree_no] * leaf.values[-1] for leaf in all_leaves
    ]
    cumsum_exprs = [
        " + ".join(f"steps[{tree_no}]" for tree_no in range(num_trees))
        for num_trees in range(1, len(tree_weights) + 1)
    ]
    return (
        counts_df.withColumn("steps", _lookup_leaf_values(all_leaves, weighted_values))
        .selectExpr(
            "*", f"posexplode(array({', '.join(cumsum_exprs)})) AS (place, score)"
        )
        .selectExpr(*group_cols, "place + 1 AS round_no", "score", "payments")
    )


def _lookup_leaf_values(all_leaves: list[Leaf], values: list[float]) -> Column:
    """Map each row's `leaf_nos` to an array of values, given one value per leaf."""
    values_by_tree = {}
    for leaf, value in zip(all_leaves, values, strict=True):
        values_by_tree.setdefault(leaf.tree_no, []).append(value)
    lookup_table = nested_literal(list(values_by_tree.values()), "array<array<double>>")
    return F.zip_with(lookup_table, "leaf_nos", F.get)


def _leaf_bounds(
    leaf: Leaf, num_features: int
) -> tuple[list[float | None], list[float | None]]:
    def get_thresholds(feature_idx: int, left: bool) -> list[float]:
        return [
            split.threshold
            for split in leaf.turns
            if (split.slot, split.left) == (feature_idx, left)
        ]

    lower = [
        max(get_thresholds(i, left=False), default=None) for i in range(num_features)
    ]
    upper = [
        min(get_thresholds(i, left=True), default=None) for i in range(num_features)
    ]
    return lower, upper


def _feature_contribution(leaf: Leaf, feature_idx: int) -> float:
    path = zip(leaf.turns, leaf.values, leaf.values[1:], strict=False)
    return sum(
        (after - before for split, before, after in path if split.slot == feature_idx),
        0.0,
    )
