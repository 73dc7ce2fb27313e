"""Ingestion and validation jobs for export files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.partitioning import spread
from txnrisk.plans.inputs import restore_exports
from txnrisk.sources import exports
from txnrisk.sources.incremental import ExportStore
from txnrisk.sources.inference import infer_file_schemas
from txnrisk.sources.tables import read_table
from txnrisk.storage.batches import replace_table
from txnrisk.storage.folders import new_folder

PAYMENTS_VIEW = "exported_payments"


def register_exports(
    spark: SparkSession,
    paths: str | Sequence[str],
    view: str = PAYMENTS_VIEW,
    sep: str = ",",
) -> DataFrame:
    """Parse exports leniently, decode accounts, and register and return them as a temp view."""
    lines = exports.extract_record_lines(exports.read_text(spark, paths), sep=sep)
    return register_view(exports.parse_records_leniently(lines, sep), view)


def register_view(rows: DataFrame, view: str = PAYMENTS_VIEW) -> DataFrame:
    """Register `rows` as a temp view and return a DataFrame that queries it."""
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.sql("SELECT * FROM IDENTIFIER(:view)", args={"view": view})


def load_strictly(
    spark: SparkSession,
    paths: str | Sequence[str],
    quarantine: str,
    wrapped: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Return valid export records and write invalid lines to the `quarantine` table."""
    lines_with_source = exports.extract_record_lines(
        exports.read_lines(spark, paths), wrapped, sep
    )
    replace_table(exports.rejected_records(lines_with_source, sep), quarantine)
    lines = exports.extract_record_lines(exports.read_text(spark, paths), wrapped, sep)
    return exports.parse_valid_records(lines, sep)


def load_payment_files(spark: SparkSession, tables: str) -> DataFrame:
    """Expose all eleven-field lines of the plain exports as a temp view, with accounts decoded.

    Unparseable fields become null rather than causing the record to be rejected.
    """
    return register_exports(spark, restore_exports(spark, tables, "csv_lines"))


def typed_csv_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the plain exports with the declared schema: exact decimal amounts and no nulls.

    Invalid lines are written to `<output>/quarantine` with their original text.
    """
    output = output or new_folder(spark, "typed-load")
    paths = restore_exports(spark, tables, "csv_lines")
    return load_strictly(spark, paths, f"{output}/quarantine")


def wrapped_csv_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load exports in which each line is wrapped in quotes, using the declared schema.

    Invalid lines are written to `<output>/quarantine` with their original text.
    """
    output = output or new_folder(spark, "wrapped-load")
    paths = restore_exports(spark, tables, "wrapped_lines")
    return load_strictly(spark, paths, f"{output}/quarantine", wrapped=True)


def incremental_file_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new wrapped exports into `output` and return its file manifest.

    Rerun as new files arrive. Each file is loaded exactly once, even after an interrupted run.
    """
    store = ExportStore(spark, output or new_folder(spark, "export-store"))
    store.load_archived(read_table(spark, tables, "wrapped_lines"), wrapped=True)
    return store.files()


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each plain export's column names and types to detect schema drift."""
    return infer_file_schemas(spread(read_table(spark, tables, "csv_lines"), "line_no"))


def rejected_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """List malformed lines in plain and wrapped exports, each with its first failed validation."""

    def get_rejected_lines(table_name: str, wrapped: bool) -> DataFrame:
        lines = exports.extract_record_lines(
            read_table(spark, tables, table_name), wrapped
        )
        return exports.rejected_records(lines).select(
            F.lit(table_name).alias("source_table"),
            "file_name",
            "line_no",
            "reason",
            "line_text",
        )

    return get_rejected_lines("csv_lines", wrapped=False).unionByName(
        get_rejected_lines("wrapped_lines", wrapped=True)
    )
