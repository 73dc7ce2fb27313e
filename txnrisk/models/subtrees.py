"""In-memory Gini splitting of one task's binned data, matching MLlib's arithmetic and tie-breaking.

`counts` always has two rows: the payment counts for label 0 and for label 1.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd


class TreeConstraints(NamedTuple):
    """Stopping criteria: maximum depth, minimum gain per split and minimum payments per node."""

    depth: int
    gain: float
    payments: float


def find_best_thresholds(
    node_ids: np.ndarray,
    ranks: np.ndarray,
    counts: np.ndarray,
    constraints: TreeConstraints,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best gain on one feature and the lowest threshold rank that achieves it.

    Node IDs must be consecutive from 0. Ranks above the threshold go to the right child.
    """
    num_ranks = int(ranks.max()) + 1
    group_ids, keys = pd.factorize(node_ids * num_ranks + ranks, sort=True)
    node_ids, ranks = np.divmod(keys, num_ranks)
    counts = _sum_counts_by_group(group_ids, counts)
    node_totals = _sum_counts_by_group(node_ids, counts)
    parent_counts = node_totals[:, node_ids]
    right_counts = node_totals.cumsum(axis=1)[:, node_ids] - counts.cumsum(axis=1)
    gains = _gini(parent_counts)
    for child_counts in (parent_counts - right_counts, right_counts):
        child_sizes = child_counts.sum(axis=0)
        gains -= child_sizes / parent_counts.sum(axis=0) * _gini(child_counts)
        gains[child_sizes < max(1, constraints.payments)] = -np.inf
    gains[gains < constraints.gain] = -np.inf
    offsets = np.flatnonzero(np.diff(node_ids, prepend=-1))
    best_gains = np.maximum.reduceat(gains, offsets)
    return best_gains, np.minimum.reduceat(
        np.where(gains == best_gains[node_ids], ranks, num_ranks), offsets
    )


def find_best_splits(
    cuts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Return whether each node should split, along with its best feature index and threshold rank.

    `cuts` holds the `find_best_thresholds` result for each feature.
    """
    gains, ranks = map(np.array, zip(*cuts, strict=True))
    best_features = gains.argmax(axis=0)
    return (
        gains.max(axis=0) > 0,
        best_features,
        ranks[best_features, np.arange(len(best_features))],
    )


def compute_alert_deltas(
    ranks: np.ndarray,
    train: np.ndarray,
    validation: np.ndarray,
    root_level: int,
    constraints: TreeConstraints,
) -> np.ndarray:
    """Grow a subtree from `root_level` and return its validation alert deltas by level and label.

    Each delta is the change in the number of flagged validation payments from the previous level.
    `ranks` has one row per feature.
    """
    deltas = np.zeros((constraints.depth + 1, 2))
    node_ids = np.zeros(ranks.shape[1], np.int64)
    for level in range(root_level, constraints.depth + 1):
        negatives, positives = _sum_counts_by_group(node_ids, train)
        alerts = _sum_counts_by_group(node_ids, validation) * (positives > negatives)
        deltas[level] += alerts.sum(axis=1)
        if level == constraints.depth:
            break
        train_mask = train.any(axis=0)
        train_node_ids, counts = node_ids[train_mask], train.compress(
            train_mask, axis=1
        )
        cuts = [
            find_best_thresholds(
                train_node_ids, feature[train_mask], counts, constraints
            )
            for feature in ranks
        ]
        should_split, best_features, thresholds = find_best_splits(cuts)
        if not should_split.any():
            break
        deltas[level + 1] -= alerts[:, should_split].sum(axis=1)
        active_mask = should_split[node_ids]
        goes_right = (
            ranks[best_features[node_ids], np.arange(len(node_ids))]
            > thresholds[node_ids]
        )
        node_ids = 2 * (should_split.cumsum() - 1)[node_ids] + goes_right
        node_ids, ranks, train, validation = (
            values.compress(active_mask, axis=-1)
            for values in (node_ids, ranks, train, validation)
        )
    return deltas


def _sum_counts_by_group(group_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(group_ids, label_counts) for label_counts in counts])


def _gini(counts: np.ndarray) -> np.ndarray:
    p0, p1 = counts / np.maximum(counts.sum(axis=0), 1)
    return 1.0 - p0 * p0 - p1 * p1
