"""Distributed evaluation of decision trees across depths and bin counts, without collecting a tree.

A deep tree's size grows with the training data, and MLlib sends the whole tree to every task at
every level. Instead, training and validation rows are aggregated into one table of cells (label
counts per combination of feature bins). Large nodes are split by aggregating that table. Each
smaller node is shuffled to a single task, which grows its whole subtree and returns only the
validation alert counts at each depth. The splits match MLlib's, so the selected candidate is
evaluated the same way it is later fitted.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.concurrency import parallel_map
from txnrisk.functions.literals import nested_literal
from txnrisk.models import subtrees
from txnrisk.models.binning import WEIGHT_COL, fit_bucketizers
from txnrisk.models.examples import Examples
from txnrisk.models.family import Settings
from txnrisk.models.metrics import Metric
from txnrisk.models.mllib import BinnedFamily
from txnrisk.models.subtrees import (
    TreeConstraints,
    compute_alert_deltas,
    find_best_thresholds,
    find_best_splits,
)
from txnrisk.storage.intermediate import materialize, create_small_table

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(subtrees)

_CELLS_PER_TASK = 1_000_000

# MLlib computes split thresholds from a sample of at least this many rows.
_THRESHOLD_SAMPLE_SIZE = 10_000

_TRAIN = ["train_0", "train_1"]
_HELD_OUT = ["held_out_0", "held_out_1"]
_COUNT_COLUMNS = [*_TRAIN, *_HELD_OUT]


@dataclass
class _Node:
    """A driver-side node near the root. If split, cells matching `condition` go to `first_child`."""

    tree_no: int
    level: int
    cells: int
    condition: str | None = None
    first_child: int | None = None


class SingleTreeFamily(BinnedFamily):
    """Decision tree classifier. Trees grow top-down, so a shallow tree is a truncated deep one."""

    def _judge(
        self,
        train: Examples,
        validation_df: DataFrame,
        candidates: Sequence[Settings],
        metric: Metric,
    ) -> dict[int, float | None]:
        """Evaluate candidates by growing only the deepest trees and predicting at every depth."""
        max_depth = max(settings["max_depth"] for settings in candidates)
        deep_settings = [
            {**settings, "max_depth": max_depth} for settings in candidates
        ]
        unique_settings = [
            s for i, s in enumerate(deep_settings) if s not in deep_settings[:i]
        ]
        trees = list(map(self._estimator_of, unique_settings))
        split_criteria = {
            (tree.getImpurity(), tree.getMinInstancesPerNode()) for tree in trees
        }
        # MLlib merges sibling leaves with the same prediction, so truncation may change the scores.
        if not metric.reads_decisions or split_criteria != {("gini", 1)}:
            return super()._judge(train, validation_df, candidates, metric)

        bin_counts = [settings["max_bins"] for settings in unique_settings]
        bucketizers = fit_bucketizers(train, bin_counts)
        columns = bucketizers[bin_counts[0]].getOutputCols()
        cells_df = _count_cells(
            train.rows, validation_df, [bucketizers[n] for n in bin_counts]
        )
        tree_stats = cells_df.groupBy("tree_no").agg(
            F.expr("count(*) AS cells"),
            F.expr("count_if(train_0 > 0) AS zeros"),
            F.expr("count_if(train_1 > 0) AS ones"),
            F.array(*map(F.sum, _HELD_OUT)).alias("held_out"),
        )
        tree_stats = sorted(tree_stats.collect())

        def compute_bin_ranks(tree_no: int) -> list[list[int]]:
            stats = tree_stats[tree_no]
            tree_cells_df = cells_df.filter(F.col("tree_no") == tree_no)
            train_df = _training_cells(tree_cells_df, columns)
            train_cells = Examples(
                train_df, tuple(columns), stats.zeros + stats.ones, stats.ones
            )
            return self._ranks_of_bins(
                train_cells, bin_counts[tree_no], trees[tree_no].getSeed()
            )

        ranks = parallel_map(train.spark, compute_bin_ranks, range(len(trees)))
        constraints = [
            TreeConstraints(
                max_depth,
                tree.getMinInfoGain(),
                tree.getMinWeightFractionPerNode() * train.count,
            )
            for tree in trees
        ]
        roots = [_Node(stats.tree_no, 0, stats.cells) for stats in tree_stats]
        alerts = _count_validation_alerts(
            cells_df.withColumns(_remap_columns(columns, ranks)),
            columns,
            roots,
            constraints,
        )

        confusion_rows = []
        for i, settings in enumerate(candidates):
            alert_counts = alerts[
                unique_settings.index(deep_settings[i]), settings["max_depth"]
            ].tolist()
            for label, total in enumerate(tree_stats[0].held_out):
                confusion_rows.append((i, label, 1, alert_counts[label]))
                confusion_rows.append((i, label, 0, total - alert_counts[label]))
        schema = f"candidate int, label double, prediction double, {WEIGHT_COL} bigint"
        return metric.per(
            "candidate",
            create_small_table(train.spark, confusion_rows, schema),
            WEIGHT_COL,
        )

    def _ranks_of_bins(
        self, cells: Examples, num_bins: int, seed: int
    ) -> list[list[int]]:
        """Return each bin's rank per feature: the number of MLlib split thresholds below it.

        Thresholds are midpoints between the bins in MLlib's sample, so this reproduces that sample.
        """
        spark, df = cells.spark, cells.rows
        fraction = max((num_bins + 1) ** 2, _THRESHOLD_SAMPLE_SIZE) / cells.count
        if fraction < 1:
            ordered_jdf = cells.in_fixed_order(
                self.partitions or cells.tasks(self.rows_per_task)
            )._jdf
            sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
                seed
            ).nextInt()
            sample_rdd = ordered_jdf.javaRDD().sample(False, fraction, sample_seed)
            df = DataFrame(
                spark._jsparkSession.createDataFrame(sample_rdd, ordered_jdf.schema()),
                spark,
            )
        distinct_bins = map(
            np.sort, df.agg(*map(F.collect_set, cells.features)).first()
        )
        thresholds = [(values[:-1] + values[1:]) / 2 for values in distinct_bins]
        return [
            np.searchsorted(edges, np.arange(num_bins + 2)).tolist()
            for edges in thresholds
        ]


def _count_cells(
    train: DataFrame, validation_df: DataFrame, bucketizers: list[Bucketizer]
) -> DataFrame:
    """Aggregate `_COUNT_COLUMNS` by `tree_no` and feature bins.

    Scans the data once by binning on the union of all edges, then rolling up to each tree's bins.
    """
    features = bucketizers[0].getInputCols()
    columns = bucketizers[0].getOutputCols()
    splits = [bucketizer.getSplitsArray() for bucketizer in bucketizers]
    merged_splits = [
        sorted(set().union(*by_tree)) for by_tree in zip(*splits, strict=True)
    ]
    bin_mappings = [
        [
            [bisect_right(edges, edge) - 1 for edge in merged_splits[i]]
            for i, edges in enumerate(tree_splits)
        ]
        for tree_splits in splits
    ]
    df = train.selectExpr(*features, "label AS kind")
    df = df.union(validation_df.selectExpr(*features, f"label + {len(_TRAIN)} AS kind"))
    cells_df = (
        Bucketizer(
            splitsArray=merged_splits,
            inputCols=features,
            outputCols=columns,
            handleInvalid="keep",
        )
        .transform(df)
        .groupBy(*[F.col(name).cast("int").alias(name) for name in columns])
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in enumerate(_COUNT_COLUMNS)
            ]
        )
        .withColumn("tree_no", F.explode(F.lit(list(range(len(splits))))))
        .withColumns(_remap_columns(columns, bin_mappings))
        .groupBy("tree_no", *columns)
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    return materialize(cells_df, "tree-cells")


def _remap_columns(
    columns: list[str], mappings: list[list[list[int]]]
) -> dict[str, Column]:
    """Build a lookup expression per column from `mappings`, indexed by tree, column and old value."""
    return {
        name: nested_literal(by_tree, "array<array<int>>")[F.col("tree_no")][
            F.col(name)
        ]
        for name, by_tree in zip(columns, zip(*mappings, strict=True), strict=True)
    }


def _training_cells(cells_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one tree's training cells, with keys, labels and bins matching `aggregate_by_bins`."""
    bin_cols = [F.col(name).cast("double") for name in columns]
    return (
        cells_df.select(
            *bin_cols, F.posexplode(F.array(*_TRAIN)).alias("label", WEIGHT_COL)
        )
        .filter(F.col(WEIGHT_COL) > 0)
        .withColumn("label", F.col("label").cast("double"))
        .select(F.xxhash64(*columns, "label").alias("row_key"), "label", *columns)
    )


def _count_validation_alerts(
    cells_df: DataFrame,
    columns: list[str],
    roots: list[_Node],
    constraints: list[TreeConstraints],
) -> np.ndarray:
    """Count the validation payments predicted positive, by tree, depth and label."""
    nodes = list(roots)
    max_depth = constraints[0].depth
    deltas = np.zeros((len(roots), max_depth + 1, 2))

    def assign_nodes() -> DataFrame:
        cases = " ".join(
            f"WHEN {i} THEN {_route_sql(nodes, i)}" for i in range(len(roots))
        )
        return cells_df.withColumn("node", F.expr(f"CASE tree_no {cases} END"))

    level_start = 0
    while large_ids := [
        i for i in range(level_start, len(nodes)) if nodes[i].cells > _CELLS_PER_TASK
    ]:
        level_start = len(nodes)
        histograms = _compute_histograms(
            assign_nodes().filter(F.col("node").isin(large_ids)), columns
        )
        for node_id in large_ids:
            node_histograms = {
                name: histograms[node_id, i] for i, name in enumerate(columns)
            }
            tree_no = nodes[node_id].tree_no
            _split_node(
                nodes[node_id],
                nodes,
                node_histograms,
                constraints[tree_no],
                deltas[tree_no],
            )

    levels = [node.level for node in nodes]

    def grow_subtree(key: tuple, table: pa.Table) -> pa.Table:
        tree_no, node_id = (scalar.as_py() for scalar in key)
        ranks, train, validation = (
            np.array([table[name].to_numpy() for name in names], dtype)
            for names, dtype in (
                (columns, np.int32),
                (_TRAIN, float),
                (_HELD_OUT, float),
            )
        )
        flat_deltas = compute_alert_deltas(
            ranks, train, validation, levels[node_id], constraints[tree_no]
        ).ravel()
        return pa.table(
            {
                "place": tree_no * len(flat_deltas) + np.arange(len(flat_deltas)),
                "change": flat_deltas,
            }
        )

    small_ids = [i for i, node in enumerate(nodes) if node.cells <= _CELLS_PER_TASK]
    cells_by_node = (
        assign_nodes().filter(F.col("node").isin(small_ids)).groupBy("tree_no", "node")
    )
    deltas_df = cells_by_node.applyInArrow(grow_subtree, "place bigint, change double")
    for flat_idx, delta in deltas_df.groupBy("place").sum("change").collect():
        deltas.flat[flat_idx] += delta
    return deltas.cumsum(axis=1).astype(np.int64)


def _route_sql(nodes: list[_Node], node_id: int) -> str:
    """Build a SQL expression for the ID of the deepest node a cell reaches from `node_id`."""
    node = nodes[node_id]
    if node.condition is None:
        return str(node_id)
    left, right = (_route_sql(nodes, node.first_child + offset) for offset in (0, 1))
    return f"IF({node.condition}, {left}, {right})"


def _compute_histograms(
    cells_df: DataFrame, columns: list[str]
) -> dict[tuple[int, int], np.ndarray]:
    """Build a histogram per node and feature, with rows for rank, cell count and `_COUNT_COLUMNS`."""
    histogram_df = (
        cells_df.select(
            "node",
            *_COUNT_COLUMNS,
            F.posexplode(F.array(*columns)).alias("slot", "rank"),
        )
        .groupBy("node", "slot", "rank")
        .agg(F.count("*"), *map(F.sum, _COUNT_COLUMNS))
    )
    histograms = defaultdict(list)
    for node_id, feature_idx, *values in histogram_df.collect():
        histograms[node_id, feature_idx].append(values)
    return {key: np.array(values).T for key, values in histograms.items()}


def _split_node(
    node: _Node,
    nodes: list[_Node],
    histograms: dict[str, np.ndarray],
    constraints: TreeConstraints,
    deltas: np.ndarray,
) -> None:
    """Split a large node if possible, updating its tree's alert `deltas` and `nodes` in place."""
    _, _, negatives, positives, *validation_counts = next(
        iter(histograms.values())
    ).sum(axis=1)
    alerts = np.array(validation_counts) * (positives > negatives)
    deltas[node.level] += alerts
    train_hists = [hist[:, hist[2:4].any(axis=0)] for hist in histograms.values()]
    cuts = [
        find_best_thresholds(np.zeros_like(hist[0]), hist[0], hist[2:4], constraints)
        for hist in train_hists
    ]
    (should_split,), (feature_idx,), (threshold,) = find_best_splits(cuts)
    if should_split and node.level < constraints.depth:
        deltas[node.level + 1] -= alerts
        column, (ranks, cell_counts, *_) = list(histograms.items())[feature_idx]
        node.condition, node.first_child = f"`{column}` <= {threshold}", len(nodes)
        left_size = cell_counts[ranks <= threshold].sum()
        nodes.extend(
            _Node(node.tree_no, node.level + 1, size)
            for size in (left_size, node.cells - left_size)
        )
