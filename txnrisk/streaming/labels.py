"""Streaming join of payments with verdicts, which may arrive before them or days later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.concurrency import run_concurrently
from txnrisk.operators.verdicts import (
    VERDICT_COLUMNS,
    filter_conclusive,
    latest_verdicts,
)
from txnrisk.schema import FEATURES, TABLE_SCHEMAS, record_schema
from txnrisk.sources.tables import stream_table
from txnrisk.storage.batches import AppendTable, KeyedTable
from txnrisk.storage.folders import new_folder
from txnrisk.streaming.micro_batches import (
    append_deduplicated,
    build_key_filter,
    start_query,
)

_PAYMENT_COLUMNS = ("txn_id", *FEATURES, "received_at")
_PAYMENT_SCHEMA = f"txn_id bigint, {record_schema(FEATURES)}, received_at timestamp_ntz"
_VERDICT_SCHEMA = TABLE_SCHEMAS["label_updates"]
_LABELLED_SCHEMA = (
    f"txn_id bigint, {record_schema(FEATURES)}, is_laundering int, decided_at timestamp_ntz, "
    "verdicts bigint"
)


class ArrivalStore:
    """Stores all `payments` and conclusive `verdicts` received so far, deduplicated."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.payments = AppendTable(
            spark, f"{output}/payments", _PAYMENT_SCHEMA, "txn_id"
        )
        self.verdicts = AppendTable(
            spark, f"{output}/verdicts", _VERDICT_SCHEMA, "txn_id"
        )

    @staticmethod
    def interleave(feed: DataFrame, updates: DataFrame) -> DataFrame:
        """Union payments with conclusive verdicts; verdict rows have a non-null `update_id`."""
        payments = feed.select(*_PAYMENT_COLUMNS)
        return payments.unionByName(
            filter_conclusive(updates), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_no: int) -> list[DataFrame]:
        """Store a micro-batch of the unioned stream; return its new payments and new verdicts."""
        payments = batch.filter("update_id IS NULL").select(*_PAYMENT_COLUMNS)
        verdicts = batch.filter("update_id IS NOT NULL").select(
            "txn_id", *VERDICT_COLUMNS
        )
        return run_concurrently(
            self.spark,
            lambda: append_deduplicated(self.payments, payments, "txn_id", batch_no),
            lambda: append_deduplicated(self.verdicts, verdicts, "update_id", batch_no),
        )


class LabelJoin:
    """Maintains the `labelled` table of feed payments inner-joined with their latest verdict."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.arrivals = ArrivalStore(spark, output)
        self.labelled = KeyedTable(
            spark,
            f"{output}/labelled",
            _LABELLED_SCHEMA,
            ["txn_id"],
            ranged_by="txn_id",
        )

    def start(
        self, feed: DataFrame, updates: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that joins the payment stream with the verdict stream."""
        return start_query(
            ArrivalStore.interleave(feed, updates), self.output, self._match, every
        )

    def _match(self, batch: DataFrame, batch_no: int) -> None:
        """Recompute the payments affected by this batch from their full history and upsert them."""
        new_payments, new_verdicts = self.arrivals.store(batch, batch_no)
        affected_ids = new_payments.select("txn_id").union(
            new_verdicts.select("txn_id")
        )
        filter_affected = build_key_filter(affected_ids, "txn_id")
        payments = filter_affected(self.arrivals.payments.read())
        verdicts = latest_verdicts(filter_affected(self.arrivals.verdicts.read()))
        self.labelled.write(payments.join(verdicts, "txn_id"), batch_no)
        self.labelled.compact_recent()


def stream_label_join(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join feed payments with their verdicts, however late, and return the labelled table."""
    job = LabelJoin(spark, output or new_folder(spark, "label-join"))
    feed = stream_table(spark, tables, "payment_feed")
    job.start(feed, stream_table(spark, tables, "label_updates")).awaitTermination()
    return job.labelled.read()
