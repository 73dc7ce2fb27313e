"""Incremental, exactly-once ingestion of exports into a payments table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.concurrency import run_concurrently
from txnrisk.operators.joins import lookup_join
from txnrisk.sources import exports
from txnrisk.storage.batches import VersionedFolder
from txnrisk.storage.folders import literal_path
from txnrisk.storage.intermediate import materialize, create_small_table

_SCHEMAS = {
    "records": exports.VALID_SCHEMA,
    "quarantine": exports.REJECTED_SCHEMA,
    "files": "file_name string, loaded bigint, positives bigint, rejected bigint",
}


class ExportStore:
    """Stores valid rows in `records`, invalid lines in `quarantine` and a load log in `files`.

    Each run commits to all three tables atomically, so an interrupted run leaves no visible output
    and is safe to retry. Exports are identified by name only and must be complete on delivery.
    `sep` is the field delimiter for all exports.
    """

    def __init__(self, spark: SparkSession, path: str, sep: str = ","):
        self.spark = spark
        self.sep = sep
        self._runs = VersionedFolder(spark, path)

    def records(self) -> DataFrame:
        """Return the valid records with their source `file_name`."""
        return self._read("records")

    def quarantine(self) -> DataFrame:
        """Return the raw invalid lines with their rejection `reason`."""
        return self._read("quarantine")

    def files(self) -> DataFrame:
        """Return one row per loaded export, with its record counts."""
        return self._read("files")

    def load_new(self, paths: str | Sequence[str], wrapped: bool = False) -> int:
        """Load unprocessed exports under `paths` and return the number of exports loaded.

        Previously loaded exports are listed but not opened.
        """
        new_files = self._new_files(paths)
        names = {(name,) for name in new_files.values()}
        if names:
            lines = exports.resolve_file_names(
                exports.read_lines(self.spark, list(new_files)), paths
            )
            self._commit_run(
                lines,
                create_small_table(self.spark, names, "file_name string"),
                wrapped,
            )
        return len(names)

    def load_archived(self, lines: DataFrame, wrapped: bool = False) -> int:
        """Like `load_new`, but for exports archived as rows of `file_name` and `line_text`."""
        archived = lines.select("file_name").distinct()
        names = materialize(
            archived.join(self.files(), "file_name", "left_anti"), "new-exports"
        )
        if count := names.count():
            new_lines = lookup_join(lines, names, "file_name", "inner").select(
                "file_name", "line_text"
            )
            self._commit_run(new_lines, names, wrapped)
        return count

    def _commit_run(self, lines: DataFrame, names: DataFrame, wrapped: bool) -> None:
        records = exports.extract_record_lines(lines, wrapped, self.sep)
        valid = exports.parse_valid_records(records, self.sep)
        rejected = exports.rejected_records(records, self.sep)

        def write_run(run_path: str) -> None:
            run_concurrently(
                self.spark,
                lambda: valid.write.parquet(f"{run_path}/records"),
                lambda: rejected.write.parquet(f"{run_path}/quarantine"),
            )
            self._tally(run_path, names).write.parquet(f"{run_path}/files")

        self._runs.commit(write_run)

    def _new_files(self, paths: str | Sequence[str]) -> dict[str, str]:
        """Map new file paths to export names, keeping the first location for duplicate names."""
        uris = [(uri,) for uri in exports.read_text(self.spark, paths).inputFiles()]
        input_files = create_small_table(self.spark, uris, "uri string").select(
            "uri",
            exports.export_name(F.col("uri")).alias("file_name"),
            exports.export_location(F.col("uri")).alias("location"),
        )
        new_files = (
            exports.resolve_file_names(input_files, paths)
            .join(self.files().select("file_name"), "file_name", "left_anti")
            .withColumn(
                "first", F.min("location").over(Window.partitionBy("file_name"))
            )
            .filter("location = first")
        )
        return {literal_path(row.uri): row.file_name for row in new_files.collect()}

    def _tally(self, run_path: str, names: DataFrame) -> DataFrame:
        """Count a run's loaded, positive and rejected records per export."""
        records = self._read("records", [run_path]).groupBy("file_name")
        loaded = records.agg(
            F.expr("count(*) loaded"), F.expr("sum(is_laundering) positives")
        )
        quarantined = self._read("quarantine", [run_path]).groupBy("file_name")
        rejected = quarantined.agg(F.count("*").alias("rejected"))
        return (
            names.join(loaded, "file_name", "left")
            .join(rejected, "file_name", "left")
            .fillna(0)
        )

    def _read(self, table: str, run_paths: Sequence[str] | None = None) -> DataFrame:
        folders = [
            f"{run_path}/{table}"
            for run_path in run_paths or self._runs.folders().values()
        ]
        if not folders:
            return create_small_table(self.spark, [], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*folders)
