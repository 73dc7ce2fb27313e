"""Shared micro-batch helpers for the streaming jobs. Each is idempotent per batch number."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.storage.batches import AppendTable, KeyedTable

# Compact a table of running aggregates once a read has to open this many folders.
COMPACT_AT = 16

_KEY_RANGES = 64


def start_query(
    stream: DataFrame,
    output: str,
    handle_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle_batch` per micro-batch and checkpoints under `output`."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def key_ranges(batch_df: DataFrame, key: str) -> str:
    """Return a SQL predicate that covers the batch's integer keys with a few narrow ranges.

    The predicate is pushed down to the scan, so a table that is `ranged_by` the key is read only in
    those ranges, no matter how old a late-arriving row is.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return "false"
    width = (max_key - min_key) // _KEY_RANGES + 1
    ranges = (
        batch_df.groupBy(F.expr(f"{key} div {width}L"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return " OR ".join(
        f"{key} >= {start}L AND {key} <= {end}L" for _, start, end in ranges
    )


def build_key_filter(batch_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the keys present in the batch.

    The scan is pruned to the batch's `key_ranges`. For a small batch, the semi join on the
    remaining rows does not shuffle the table.
    """
    range_predicate = key_ranges(batch_df, key)
    keys_df = batch_df.select(key).distinct()
    return lambda df: df.filter(range_predicate).join(keys_df, key, "left_semi")


def append_deduplicated(
    table: AppendTable, batch_df: DataFrame, key: str, batch_no: int
) -> DataFrame:
    """Deduplicate the batch, append the rows with new keys, and return them as stored.

    Rows with the same key must be exact duplicates. This guarantees that they also match on the
    table's `ranged_by` column, which is used to look up earlier deliveries.
    """
    new_df = batch_df.distinct()
    if table.last_batch(before=batch_no) is not None:
        existing_df = build_key_filter(batch_df, table.ranged_by)(
            table.read(before=batch_no)
        )
        new_df = new_df.join(existing_df.select(key), key, "left_anti")
    stored_df = table.write(new_df, batch_no)
    table.compact_recent()
    return stored_df


def increment_totals(table: KeyedTable, counts_df: DataFrame, batch_no: int) -> None:
    """Add a batch's counts to the running totals, upserting only the keys in `counts_df`."""
    metric_columns = [name for name in counts_df.columns if name not in table.key]
    previous_df = table.read(before=batch_no).withColumn("touched", F.lit(False))
    totals_df = (
        previous_df.unionByName(counts_df.withColumn("touched", F.lit(True)))
        .groupBy(*table.key)
        .agg(
            F.expr("any(touched) AS touched"),
            *[F.sum(c).alias(c) for c in metric_columns],
        )
    )
    table.write(totals_df.filter("touched"), batch_no)
    table.compact(COMPACT_AT)
