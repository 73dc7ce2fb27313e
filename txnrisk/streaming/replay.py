"""Chronological replay of stored tables, for backtesting streaming jobs."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.ordered import exact_quantiles, range_filters
from txnrisk.sources.tables import read_table
from txnrisk.storage.batches import VersionedFolder


def replay(
    spark: SparkSession,
    tables: str,
    time_columns: Mapping[str, str],
    staging_path: str,
    periods: int,
) -> Iterator[str]:
    """Copy tables to `staging_path` one period at a time, yielding the path to stream after each.

    `time_columns` maps each table to its timestamp column, which must not be null. Period
    boundaries are exact quantiles of all timestamps, so periods have similar row counts regardless
    of file layout. The first run persists the boundaries, and each period is copied once, even if
    the replay is interrupted or rerun.
    """
    source_dfs = {
        name: read_table(spark, tables, name).withColumn(
            "_second",
            F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {time_column})"),
        )
        for name, time_column in time_columns.items()
    }

    def write_bounds(path: str) -> None:
        time_dfs = [
            df.select(F.lit(0).alias("all"), "_second") for df in source_dfs.values()
        ]
        bounds_df = exact_quantiles(
            reduce(DataFrame.union, time_dfs), "all", "_second", periods
        )
        bounds_df.selectExpr("_second AS second").write.parquet(path)

    def write_period(period_filter: Column, path: str) -> None:
        for name, df in source_dfs.items():
            df.filter(period_filter).drop("_second").write.parquet(
                f"{path}/{name}.parquet"
            )

    bounds_path = VersionedFolder(spark, f"{staging_path}/ends").commit(
        write_bounds, number=0
    )
    upper_bounds = sorted(
        {row.second for row in spark.read.parquet(bounds_path).collect()}
    )
    staged_periods = VersionedFolder(spark, f"{staging_path}/periods")
    for period_no, period_filter in enumerate(
        range_filters("_second", upper_bounds[:-1])
    ):
        staged_periods.commit(partial(write_period, period_filter), period_no)
        # Files left by an interrupted attempt are read with their period, as duplicate deliveries.
        yield f"{staged_periods.path}/*"
