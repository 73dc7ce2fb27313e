"""Quantile binning and pre-aggregation of training data for tree models.

A tree only uses each feature's quantile bin, so rows with the same bins and label are equivalent.
Aggregating them into weighted rows produces the same tree from a table whose size is bounded by the
bin combinations rather than the input size. The hundred or so boosting passes then scan that table,
and the raw payments are scanned only to compute the exact quantiles and the counts.
"""

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.concurrency import run_concurrently
from txnrisk.models.examples import Examples
from txnrisk.operators.ordered import exact_quantiles
from txnrisk.storage.intermediate import checkpoint, materialize

WEIGHT_COL = "payments"

_NUMERIC_METADATA = {"ml_attr": {"type": "numeric"}}


def fit_bucketizers(
    examples: Examples, bin_counts: Iterable[int]
) -> dict[int, Bucketizer]:
    """Fit one Bucketizer per bin count, with at most that many quantile bins per feature.

    Bin edges are exact quantiles over all examples. A feature with no more distinct values than
    bins gets one bin per value, however rare.
    """
    bin_counts = sorted(set(bin_counts))
    quantiles, distinct_values = run_concurrently(
        examples.spark,
        lambda: _compute_quantile_edges(examples, bin_counts),
        lambda: _collect_low_cardinality_values(examples, max(bin_counts)),
    )

    def get_splits(feature: str, num_bins: int) -> list[float]:
        if feature in distinct_values and len(distinct_values[feature]) <= num_bins:
            return _edges_to_splits(distinct_values[feature][:-1])
        return _edges_to_splits(quantiles[feature, num_bins])

    return {
        num_bins: Bucketizer(
            splitsArray=[
                get_splits(feature, num_bins) for feature in examples.features
            ],
            inputCols=list(examples.features),
            outputCols=[f"{name}_bin" for name in examples.features],
            handleInvalid="keep",
        )
        for num_bins in bin_counts
    }


def aggregate_by_bins(examples: Examples, bucketizer: Bucketizer) -> Examples:
    """Return one example per observed label and bin combination, with its count in `WEIGHT_COL`."""
    bin_cols = bucketizer.getOutputCols()
    group_cols = [*bin_cols, "label"]
    # Bucketizer marks its output as categorical; override the metadata because bins are ordered.
    numeric_bins = [
        F.col(name).alias(name, metadata=_NUMERIC_METADATA) for name in bin_cols
    ]
    weighted_df = (
        bucketizer.transform(examples.rows)
        .groupBy(*group_cols)
        .agg(F.count("*").alias(WEIGHT_COL))
        .select(
            F.xxhash64(*group_cols).alias("row_key"), "label", *numeric_bins, WEIGHT_COL
        )
    )
    return Examples.of(checkpoint(weighted_df), bin_cols)


def bin_upper_bound(splits: Sequence[float], bin_threshold: float) -> float:
    """Return the largest feature value whose bin index is at most `bin_threshold`."""
    return math.nextafter(splits[math.floor(bin_threshold) + 1], -math.inf)


def _compute_quantile_edges(
    examples: Examples, bin_counts: list[int]
) -> dict[tuple[str, int], list[float]]:
    """Return the upper edges of all bins but the last, keyed by feature and bin count."""
    num_quantiles = math.lcm(*bin_counts)
    value_counts_df = examples.once("values", lambda: _count_values(examples))
    edges_df = (
        exact_quantiles(value_counts_df, "slot", "value", num_quantiles, WEIGHT_COL)
        .withColumn("bins", F.explode(F.lit(bin_counts)))
        .filter(
            f"part_no < {num_quantiles} AND part_no % ({num_quantiles} div bins) = 0"
        )
    )
    quantiles = defaultdict(list)
    for edge in edges_df.collect():
        quantiles[examples.features[edge.slot], edge.bins].append(edge.value)
    return quantiles


def _count_values(examples: Examples) -> DataFrame:
    """Materialize per-feature value counts so computing quantiles does not rescan the input."""
    values_df = examples.rows.select(
        F.posexplode(F.array(*examples.features)).alias("slot", "value")
    )
    return materialize(
        values_df.groupBy("slot", "value").agg(F.count("*").alias(WEIGHT_COL)), "values"
    )


def _collect_low_cardinality_values(
    examples: Examples, max_distinct: int
) -> dict[str, list[float]]:
    """Collect the sorted distinct values of features with cardinality up to `max_distinct`.

    The result may also include some features above that limit.
    """
    # The estimate is accurate to a few percent and only guards against collecting large sets.
    estimates = examples.rows.agg(
        *map(F.approx_count_distinct, examples.features)
    ).first()
    agg_exprs = [
        F.sort_array(F.collect_set(name)).alias(name)
        for name, estimate in zip(examples.features, estimates, strict=True)
        if estimate <= 2 * max_distinct
    ]
    return examples.rows.agg(*agg_exprs).first().asDict() if agg_exprs else {}


def _edges_to_splits(edges: list[float]) -> list[float]:
    """Build Bucketizer splits just above each edge. A repeated edge value gets its own bin."""
    splits = set()
    for value, count in Counter(edges).items():
        splits.add(math.nextafter(value, math.inf))
        if count > 1:
            splits.add(value)
    # Leave bin 0 empty: MLlib only estimates the frequency of 0 and could miss that bin.
    return sorted({-math.inf, -sys.float_info.max, *splits, math.inf})
