"""Data drift metrics that compare new data with a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordered import exact_quantiles
from txnrisk.storage.intermediate import materialize_small, create_small_table


def count_unseen_values(
    history: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each string column, count the `feed` rows with a null or a value absent from `history`.

    Both inputs are counted per value in one aggregation, avoiding a join that a hot value could
    skew.
    """

    def unpivot_and_tag(df: DataFrame, is_feed: bool) -> DataFrame:
        long_df = df.unpivot([], list(columns), "column_name", "value")
        return long_df.withColumn("is_feed", F.lit(is_feed))

    per_value = (
        unpivot_and_tag(history, False)
        .unionByName(unpivot_and_tag(feed, True))
        .groupBy("column_name", "value")
        .agg(
            F.expr("count_if(is_feed) AS in_feed"),
            F.expr("every(is_feed) AS feed_only"),
        )
        .withColumn("unseen", F.expr("feed_only AND value IS NOT NULL"))
    )
    per_column = per_value.groupBy("column_name").agg(
        F.expr("sum(in_feed) AS feed_rows"),
        F.expr("sum(IF(value IS NULL, in_feed, 0)) AS null_rows"),
        F.expr("sum(IF(unseen, in_feed, 0)) AS unseen_rows"),
        F.expr("count_if(unseen) AS unseen_values"),
    )
    column_names_df = create_small_table(
        feed.sparkSession, [(name,) for name in columns], "column_name string"
    )
    report = column_names_df.join(per_column, "column_name", "left").fillna(0)
    return report.withColumn("unseen_share", F.try_divide("unseen_rows", "feed_rows"))


def population_stability(
    history: DataFrame, feed: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute population stability index (PSI) terms, with one row per feature and bin.

    Both inputs are binned by the exact quantiles of `history`. A bin excludes its lower edge and
    includes its `upper_edge`; the last bin has no upper edge. Counts are smoothed by adding 0.5, so
    `psi_term` is finite even for empty bins. A feature's terms sum to its PSI.
    """
    quantiles = exact_quantiles(
        _unpivot_features(history, features), "feature", "value", num_bins
    )
    edges = materialize_small(quantiles).selectExpr(
        "feature",
        "part_no - 1 AS bin_no",
        f"IF(part_no < {num_bins}, value, NULL) AS upper_edge",
        "rows_so_far AS history_so_far",
    )
    edges_by_feature = edges.groupBy("feature").agg(
        F.collect_list("upper_edge").alias("edges")
    )
    bin_index_sql = " + ".join(
        f"int(get(edges, {i}) < value)" for i in range(num_bins - 1)
    )
    feed_counts = (
        _unpivot_features(feed, features)
        .join(F.broadcast(edges_by_feature), "feature")
        .groupBy("feature", F.expr(bin_index_sql).alias("bin_no"))
        .agg(F.count("*").alias("feed_rows"))
    )

    feature_window = Window.partitionBy("feature")
    prev_cumulative_count = F.lag("history_so_far", default=0).over(
        feature_window.orderBy("bin_no")
    )
    counts = (
        edges.join(feed_counts, ["feature", "bin_no"], "left")
        .fillna({"feed_rows": 0})
        .withColumn("history_rows", F.col("history_so_far") - prev_cumulative_count)
    )
    history_share, feed_share = (
        (F.col(name) + 0.5) / (F.sum(name).over(feature_window) + num_bins / 2)
        for name in ("history_rows", "feed_rows")
    )
    psi_term = ((feed_share - history_share) * F.log(feed_share / history_share)).alias(
        "psi_term"
    )
    return counts.select(
        "feature", "bin_no", "upper_edge", "history_rows", "feed_rows", psi_term
    )


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    decimal_df = df.select(*[F.col(name).cast("decimal(18,2)") for name in features])
    return decimal_df.unpivot([], list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
