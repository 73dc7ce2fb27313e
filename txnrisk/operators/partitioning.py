"""Query plan size estimates and repartitioning of small inputs."""

from pyspark.sql import DataFrame, SparkSession

# Files of this size hold only a few Parquet row groups, and each group is read by one task.
_SMALL_INPUT_BYTES = 64 << 20

# Below this size, repartitioning costs more than it saves.
_TINY_INPUT_BYTES = 1 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """True if the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The planner's size is measured for a stored table, and pessimistic after a join.
    """
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the DataFrame's source tables, in bytes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def spread(rows: DataFrame, key: str = "txn_id") -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    `key` should have high cardinality. Tiny and large inputs are returned without a shuffle.
    """
    if not _TINY_INPUT_BYTES <= input_bytes(rows) < _SMALL_INPUT_BYTES:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


def _get_sql_conf(spark: SparkSession):
    """Return the session's SQLConf, which applies defaults and parses byte sizes."""
    return spark._jsparkSession.sessionState().conf()
