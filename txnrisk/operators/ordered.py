"""Running totals and exact quantiles for groups that are too large for one task.

A window partitioned only by group would sort each group in a single task. These operators instead
range-partition the values, process each range independently, and combine only the per-range totals.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.literals import double_array_sql
from txnrisk.operators.partitioning import input_bytes, shuffle_partitions
from txnrisk.storage.intermediate import materialize_small

RANGE_ID_COLUMN = "_range"

_MIN_RANGES = 64
_SAMPLED_ROWS_PER_RANGE = 200

# Up to this size, a full scan is cheaper than counting rows to choose a sampling fraction.
_UNSAMPLED_BYTES = 8 << 20


def compute_range_boundaries(
    rows: DataFrame, value: str, ranges: int | None = None
) -> list[float]:
    """Return ascending cut points that split a numeric column into ranges of similar row count.

    By default there are at least two ranges per shuffle partition. Large inputs are sampled, with
    a sample size proportional to the number of ranges.
    """
    ranges = ranges or max(_MIN_RANGES, 2 * shuffle_partitions(rows.sparkSession))
    values = rows.select(_as_double(value).alias("value"))
    if input_bytes(rows) > _UNSAMPLED_BYTES:
        fraction = _SAMPLED_ROWS_PER_RANGE * ranges / max(1, values.count())
        values = values.sample(min(1.0, fraction), seed=0)
    probabilities_sql = double_array_sql(i / ranges for i in range(1, ranges + 1))
    (upper_bounds,) = values.selectExpr(
        f"percentile_approx(value, {probabilities_sql}, {4 * ranges}) AS tops"
    ).first()
    return sorted({cut for cut in (upper_bounds or [])[:-1] if math.isfinite(cut)})


def range_filters(value: str, cuts: Sequence[float]) -> list[Column]:
    """Return one predicate per range defined by `cuts`, in ascending order, covering (-inf, inf]."""
    bounds = pairwise([-math.inf, *cuts, math.inf])
    return [(F.col(value) > low) & (F.col(value) <= high) for low, high in bounds]


def aggregate_by_value(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    measures: Mapping[str, Column],
    cuts: list[float] | None = None,
) -> DataFrame:
    """Sum `measures` per group and distinct `value`, and add each value's `RANGE_ID_COLUMN`.

    `value` must be numeric and non-null. Equal values are aggregated before the shuffle, so a
    frequent value cannot skew a range. `cuts` affects only load balancing; pass it if the cut points
    are available more cheaply than by computing them from `rows`.
    """
    if cuts is None:
        cuts = compute_range_boundaries(rows, value)
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return _with_range_id(rows.groupBy(*groups, value).agg(*sums), value, cuts)


def running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    measures: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Compute running totals of `measures`, with one row per group and distinct `value`.

    `<measure>` is the sum at that value, `<measure>_so_far` is the cumulative sum up to and
    including it, and `<measure>_total` is the sum over the group.
    """
    value_totals = aggregate_by_value(rows, groups, value, measures)
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first

    # Prepend an offset row to each range, with a null value and the sum of all preceding ranges.
    range_totals = value_totals.groupBy(*groups, RANGE_ID_COLUMN).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    cross_range_window = Window.partitionBy(*groups).orderBy(
        sort_order(RANGE_ID_COLUMN)
    )
    group_window = cross_range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range_totals.select(
        *groups,
        RANGE_ID_COLUMN,
        *[
            (F.sum(name).over(cross_range_window) - F.col(name)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    per_range_window = (
        Window.partitionBy(*groups, RANGE_ID_COLUMN)
        .orderBy(sort_order(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = value_totals.unionByName(offsets, allowMissingColumns=True).select(
        *groups,
        value,
        *measures,
        *[
            F.sum(name).over(per_range_window).alias(f"{name}_so_far")
            for name in measures
        ],
        *[
            F.first(f"{name}_total").over(per_range_window).alias(f"{name}_total")
            for name in measures
        ],
    )
    return totals.filter(F.col(value).isNotNull())


def exact_quantiles(
    rows: DataFrame, group_col: str, value: str, parts: int, weight: str | None = None
) -> DataFrame:
    """Return the `value` at rank ceil(part_no * n / parts) per non-null group and `part_no`.

    `part_no` runs from 1 to `parts`, and `rows_so_far` counts the rows up to and including the
    value. Ranges are counted first, and only those containing a target rank are shuffled and sorted.
    `group_col` must have low cardinality, such as a table's column names, because up to `parts`
    ranges per group are broadcast. `weight` names a column of frequency weights.
    """
    count_expr = (F.sum(weight) if weight else F.count("*")).alias("rows")
    bucketed = _with_range_id(rows, value, compute_range_boundaries(rows, value))
    group_window = Window.partitionBy(group_col)
    range_counts = bucketed.groupBy(group_col, RANGE_ID_COLUMN).agg(count_expr)
    range_counts = range_counts.withColumn(
        "rows_total", F.sum("rows").over(group_window)
    ).withColumn(
        "rows_so_far", F.sum("rows").over(group_window.orderBy(RANGE_ID_COLUMN))
    )
    target_ranges = _filter_quantile_boundaries(range_counts, parts).selectExpr(
        group_col, RANGE_ID_COLUMN, "rows_so_far - rows AS rows_before", "rows_total"
    )

    per_range_window = Window.partitionBy(group_col, RANGE_ID_COLUMN).orderBy(value)
    value_counts = (
        bucketed.join(
            F.broadcast(materialize_small(target_ranges)), [group_col, RANGE_ID_COLUMN]
        )
        .groupBy(*target_ranges.columns, value)
        .agg(count_expr)
        .withColumn(
            "rows_so_far", F.col("rows_before") + F.sum("rows").over(per_range_window)
        )
    )
    return _filter_quantile_boundaries(value_counts, parts).selectExpr(
        group_col,
        "explode(sequence(first_part, last_part)) AS part_no",
        value,
        "rows_so_far",
    )


def _filter_quantile_boundaries(counts: DataFrame, parts: int) -> DataFrame:
    """Keep the rows that contain quantile boundaries, numbered `first_part` to `last_part`."""
    return counts.selectExpr(
        "*",
        f"int((rows_so_far - rows) * {parts} div rows_total) + 1 AS first_part",
        f"int(rows_so_far * {parts} div rows_total) AS last_part",
    ).filter("first_part <= last_part")


def _with_range_id(rows: DataFrame, value: str, cuts: list[float]) -> DataFrame:
    """Add `RANGE_ID_COLUMN`. NaN gets its own highest range, matching Spark's sort order."""
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    bucketizer = Bucketizer(
        splits=splits,
        inputCol="_value",
        outputCol=RANGE_ID_COLUMN,
        handleInvalid="keep",
    )
    bucketed = bucketizer.transform(rows.withColumn("_value", _as_double(value)))
    return bucketed.select(
        *rows.columns, F.col(RANGE_ID_COLUMN).cast("int").alias(RANGE_ID_COLUMN)
    )


def _as_double(value: str) -> Column:
    # Adding zero turns -0.0 into 0.0.
    return F.expr(f"double(`{value}`) + 0D")
