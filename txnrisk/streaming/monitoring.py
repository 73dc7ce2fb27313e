"""Streaming metrics for screening performance and the data quality of incoming payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.fields import all_not_null, is_binary, parse_minute
from txnrisk.operators.confusion import confusion
from txnrisk.operators.scaling import FeatureRanges
from txnrisk.operators.splits import labelled
from txnrisk.plans.screening import with_known_label
from txnrisk.schema import FEATURES
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.storage.batches import AppendTable, KeyedTable, VersionedFolder
from txnrisk.storage.folders import new_folder
from txnrisk.streaming.micro_batches import (
    COMPACT_AT,
    increment_totals,
    append_deduplicated,
    start_query,
)

# A payment is late if it is received more than this many minutes after its event time.
LATE_MINUTES = 60

_QUALITY_FLAGS = ("unscorable", "out_of_range", "late")

_DAILY_SCHEMA = (
    "screener string, score_date date, tp bigint, fp bigint, tn bigint, fn bigint, "
    "alert_precision double, recall double"
)
_CHECKS_SCHEMA = (
    "txn_id bigint, hour_start timestamp_ntz, unscorable boolean, out_of_range boolean, "
    "late boolean"
)
_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, payment_count bigint, unscorable bigint, out_of_range bigint, "
    "late bigint"
)


class ScreeningMonitor:
    """Maintains `daily` confusion counts, precision and recall for each screening system."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.daily = KeyedTable(
            spark, f"{output}/daily", _DAILY_SCHEMA, ["screener", "score_date"]
        )

    def start(
        self, predictions_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Aggregate a stream of predictions, keeping one state row per system and date."""
        valid_df = with_known_label(predictions_df).filter(is_binary("prediction"))
        dated_df = valid_df.withColumn("score_date", F.col("scored_at").cast("date"))
        counts_df = confusion(dated_df, self.daily.key)
        return start_query(counts_df, self.output, self._upsert, every, mode="update")

    def _upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        if self.daily.last_batch() == batch_no:
            # The batch is already written, but must still be evaluated to advance the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.daily.write(updates_df, batch_no)
        self.daily.compact(COMPACT_AT)


class InputMonitor:
    """Maintains per-payment data quality `checks` and their `hourly` counts by event time."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.checks = AppendTable(spark, f"{output}/checks", _CHECKS_SCHEMA, "txn_id")
        self.hourly = KeyedTable(
            spark, f"{output}/hourly", _HOURLY_SCHEMA, ["hour_start"]
        )

    def start(
        self, feed_df: DataFrame, ranges: FeatureRanges, every: str | None = None
    ) -> StreamingQuery:
        """Validate a stream of payments against the feature ranges fitted for scaling."""
        # Truncate to the hour by subtracting minutes, which is independent of the session time zone.
        hour_start = F.expr("paid_at - make_dt_interval(0, 0, minute(paid_at))")
        is_late = F.expr(
            f"(received_at > paid_at + INTERVAL {LATE_MINUTES} MINUTES) IS TRUE"
        )
        checks_df = feed_df.withColumn(
            "paid_at", parse_minute(F.col("ts_text"))
        ).select(
            "txn_id",
            hour_start.alias("hour_start"),
            (~all_not_null(FEATURES)).alias("unscorable"),
            ranges.any_outside().alias("out_of_range"),
            is_late.alias("late"),
        )
        return start_query(checks_df, self.output, self._count, every)

    def _count(self, batch_df: DataFrame, batch_no: int) -> None:
        new_df = append_deduplicated(self.checks, batch_df, "txn_id", batch_no)
        flag_aggs = [F.count_if(name).alias(name) for name in _QUALITY_FLAGS]
        counts_df = new_df.groupBy("hour_start").agg(
            F.count("*").alias("payment_count"), *flag_aggs
        )
        increment_totals(self.hourly, counts_df, batch_no)


def stream_confusion_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update each screening system's daily confusion counts, including late-arriving rows."""
    monitor = ScreeningMonitor(spark, output or new_folder(spark, "screening-monitor"))
    monitor.start(stream_table(spark, tables, "screening_scores")).awaitTermination()
    return monitor.daily.read()


def stream_input_monitor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute hourly counts of incoming payments that are late, unscorable or out of range.

    Feature ranges are fitted on the labelled history on the first run and saved to
    `<output>/ranges`. Payments with an unparseable timestamp are counted under a null hour.
    """
    output = output or new_folder(spark, "input-monitor")

    def fit_ranges(path: str) -> None:
        history_df = labelled(read_table(spark, tables, "payments"))
        FeatureRanges.fit(history_df, FEATURES).save(spark, path)

    ranges_path = VersionedFolder(spark, f"{output}/ranges").commit(
        fit_ranges, number=0
    )
    monitor = InputMonitor(spark, output)
    feed_df = stream_table(spark, tables, "payment_feed")
    monitor.start(feed_df, FeatureRanges.load(spark, ranges_path)).awaitTermination()
    return monitor.hourly.read()
