"""Streaming ingestion and validation of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.concurrency import run_concurrently
from txnrisk.functions.fields import parse_minute
from txnrisk.sources import exports
from txnrisk.sources.tables import stream_table
from txnrisk.storage.batches import AppendTable, KeyedTable
from txnrisk.storage.folders import new_folder
from txnrisk.streaming.micro_batches import increment_totals, start_query

_TOTALS_SCHEMA = (
    "payment_date date, payment_currency string, payment_count bigint, positives bigint, "
    "total_paid decimal(38,2)"
)


class FileIngest:
    """Maintains valid `records`, the `quarantine` and per-currency `daily_totals` in `output`.

    `sep` is the field delimiter for all exports.
    """

    def __init__(self, spark: SparkSession, output: str, sep: str = ","):
        self.spark = spark
        self.output = output
        self.sep = sep
        self.records = AppendTable(spark, f"{output}/records", exports.VALID_SCHEMA)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", exports.REJECTED_SCHEMA
        )
        self.daily_totals = KeyedTable(
            spark,
            f"{output}/daily_totals",
            _TOTALS_SCHEMA,
            ["payment_date", "payment_currency"],
        )

    def start(
        self, inbox: str, wrapped: bool = False, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that ingests exports as they arrive in `inbox`."""
        lines = exports.extract_record_lines(
            exports.stream_lines(self.spark, inbox), wrapped, self.sep
        )

        def ingest_batch(batch: DataFrame, batch_no: int) -> None:
            self._ingest(exports.resolve_file_names(batch, inbox), batch_no)

        return start_query(lines, self.output, ingest_batch, every)

    def _ingest(self, lines: DataFrame, batch_no: int) -> None:
        valid_records, _ = run_concurrently(
            self.spark,
            lambda: self.records.write(
                exports.parse_valid_records(lines, self.sep), batch_no
            ),
            lambda: self.quarantine.write(
                exports.rejected_records(lines, self.sep), batch_no
            ),
        )
        payment_date = parse_minute(F.col("ts_text")).cast("date").alias("payment_date")
        batch_totals = valid_records.groupBy(payment_date, "payment_currency").agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count_if(is_laundering = 1) AS positives"),
            F.expr("sum(CAST(amount_paid AS decimal(38,2))) AS total_paid"),
        )
        increment_totals(self.daily_totals, batch_totals, batch_no)
        self.records.compact_recent()
        self.quarantine.compact_recent()


def stream_file_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the unwrapped exports into a validated table and return daily totals per currency.

    Archived exports are restored to `<output>/inbox`, the stream's source folder.
    Records with an unparseable timestamp are aggregated under a null date.
    """
    output = output or new_folder(spark, "file-ingest")
    archived_lines = stream_table(spark, tables, "csv_lines")
    exports.write_line_stream(
        archived_lines, f"{output}/inbox", f"{output}/inbox_checkpoint"
    )
    job = FileIngest(spark, output)
    job.start(f"{output}/inbox").awaitTermination()
    return job.daily_totals.read()
