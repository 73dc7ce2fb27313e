"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.literals import double_array_sql
from txnrisk.operators.partitioning import shuffle_partitions
from txnrisk.storage.intermediate import create_small_table

# A theta sketch of 2^14 entries is exact up to that many values and has 0.8% standard error beyond.
_THETA_BITS = 14

# A KLL sketch of this size is exact up to that many rows and has a rank error near 0.0001 beyond.
_KLL_SIZE = 12_000


def approx_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate `distinct_values` per string column, with the exact non-null count in `filled_rows`.

    The estimate depends only on the set of values, not on their order or on duplicates.
    """
    # Hash the values first because the sketch ignores empty strings.
    estimates = _build_sketches(
        _unpivot_columns(df, columns),
        "column_name",
        build=f"theta_sketch_agg(xxhash64(value), {_THETA_BITS})",
        merge=f"theta_union_agg(sketch, {_THETA_BITS})",
    ).selectExpr(
        "column_name", "filled_rows", "theta_sketch_estimate(sketch) AS distinct_values"
    )
    column_names_df = create_small_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(estimates, "column_name", "left").fillna(0)


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Find each `value` in at least 1 / `inverse_support` of a string column's non-null rows.

    `value_rows` never underestimates the true count, and overestimates it by less than half the
    threshold, so values just below the threshold may also be returned. `filled_rows` is exact.
    """
    # The sketch overcounts by at most 3.5 * n / max_items_tracked for n rows.
    max_items_tracked = 10 * inverse_support
    sketches = _build_sketches(
        _unpivot_columns(df, columns),
        "column_name",
        build=f"approx_top_k_accumulate(value, {max_items_tracked})",
        merge=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (value, value_rows)"
    candidates = sketches.selectExpr("column_name", top_k_sql, "filled_rows")
    return candidates.filter(f"value_rows * {inverse_support} >= filled_rows")


def approx_bin_edges(
    df: DataFrame, group_col: str, value_col: str, num_bins: int
) -> DataFrame:
    """Estimate quantile bin `edges` per group, with the exact non-null count in `filled_rows`.

    The num_bins - 1 edges are values from the group, in non-decreasing order.
    """
    sketches = _build_sketches(
        df.select(group_col, F.col(value_col).cast("double").alias("value")),
        group_col,
        build=f"kll_sketch_agg_double(value, {_KLL_SIZE})",
        merge=f"kll_merge_agg_double(sketch, {_KLL_SIZE})",
    )
    probabilities_sql = double_array_sql(i / num_bins for i in range(1, num_bins))
    edges_sql = f"kll_sketch_get_quantile_double(sketch, {probabilities_sql}) AS edges"
    return sketches.selectExpr(group_col, "filled_rows", edges_sql)


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value")


def _build_sketches(df: DataFrame, group_col: str, build: str, merge: str) -> DataFrame:
    """Aggregate each group's non-null `value`s into a `sketch` and a `filled_rows` count.

    Partial sketches are first merged in buckets, so that no single task has to read all of them.
    """
    merge_bucket = F.spark_partition_id() % shuffle_partitions(df.sparkSession)
    return (
        df.filter("value IS NOT NULL")
        .withColumn("lane", merge_bucket)
        .groupBy(group_col, "lane")
        .agg(F.expr("count(*) AS filled_rows"), F.expr(f"{build} AS sketch"))
        .groupBy(group_col)
        .agg(F.expr("sum(filled_rows) AS filled_rows"), F.expr(f"{merge} AS sketch"))
    )
