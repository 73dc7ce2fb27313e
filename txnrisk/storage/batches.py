"""Versioned output folders that let interrupted jobs resume without losing or duplicating rows.

Each attempt writes to a unique folder, then creates a commit marker of the same name in
`_committed`. Readers see only committed folders. The protocol needs no atomic rename, so it also
works on object stores, and it never overwrites or deletes data. Each table supports only one
writer at a time.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import filterfalse
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.storage.folders import list_names, touch
from txnrisk.storage.intermediate import create_small_table

# Commit markers are paginated so that a long-running stream need not list all of them.
_ENTRIES_PER_PAGE = 256

# A snapshot's name ends with this separator followed by its first batch number.
_SINCE_SEPARATOR = "-since-"


class VersionedFolder:
    """A folder of numbered versions, each an atomically committed subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folders(self, before: int | None = None, since: int = 0) -> dict[int, str]:
        """Map committed versions in `[since, before)` to their folders, in ascending order."""
        return dict(sorted(dict(self._falling(before, since)).items()))

    def last(self, before: int | None = None) -> tuple[int, str] | None:
        """Return the latest committed version below `before` and its folder, or None."""
        return next(self._falling(before), None)

    def latest(self) -> str | None:
        """Return the folder of the latest committed version, or None."""
        last_commit = self.last()
        return last_commit and last_commit[1]

    def commit(
        self,
        write_fn: Callable[[str], None],
        number: int | None = None,
        suffix: str = "",
    ) -> str:
        """Write and commit version `number` (default: next) with `write_fn`; return its folder.

        If the version is already committed, `write_fn` is not called.
        """
        if number is None:
            last_commit = self.last()
            number = last_commit[0] + 1 if last_commit else 0
        elif committed := self.folders(before=number + 1, since=number):
            return committed[number]
        name = f"{number:012d}-{uuid.uuid4().hex}{suffix}"
        page = number // _ENTRIES_PER_PAGE
        write_fn(f"{self.path}/{name}")
        touch(self.spark, f"{self._page_folder(page)}/{name}")
        return f"{self.path}/{name}"

    def _page_folder(self, page: int) -> str:
        return f"{self.path}/_committed" + (f"/{page}" if page else "")

    def _falling(self, before: int | None, since: int = 0) -> Iterator[tuple[int, str]]:
        """Yield committed (version, folder) pairs in descending order, listing pages lazily."""
        before = math.inf if before is None else before
        root_entries = list_names(self.spark, self._page_folder(0))
        for page in sorted(
            [0, *map(int, filter(str.isdigit, root_entries))], reverse=True
        ):
            if since - _ENTRIES_PER_PAGE < page * _ENTRIES_PER_PAGE < before:
                names = (
                    list_names(self.spark, self._page_folder(page))
                    if page
                    else root_entries
                )
                for name in filterfalse(str.isdigit, reversed(names)):
                    if since <= (number := int(name.partition("-")[0])) < before:
                        yield number, f"{self.path}/{name}"


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a new version of the table and read them back."""
    folder = VersionedFolder(rows.sparkSession, path).commit(rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by `replace_table`."""
    folder = VersionedFolder(spark, path).latest()
    if folder is None:
        raise FileNotFoundError(f"no version of {path} has been committed")
    return spark.read.parquet(folder)


class _BatchRange(NamedTuple):
    """A folder containing batches `first` through `last`, inclusive."""

    first: int
    last: int
    folder: str


class AppendTable:
    """An append-only Parquet table whose writes are idempotent per batch number.

    If `ranged_by` is set, files are sorted by that column and snapshots are range-partitioned on
    it, so that filtered scans can skip files and Parquet pages with no matching values.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, ranged_by: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.ranged_by = ranged_by
        self._batches = VersionedFolder(spark, f"{path}/batches")
        self._snapshots = VersionedFolder(spark, f"{path}/snapshots")

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the highest committed batch number below `before`, or None."""
        last_commit = self._batches.last(before)
        return last_commit and last_commit[0]

    def write(self, rows: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Commit the rows as batch `batch_no` (default: next) and return the stored batch."""
        rows = rows.to(StructType.fromDDL(self.schema))
        if self.ranged_by:
            rows = rows.sortWithinPartitions(self.ranged_by)
        return self._scan([self._batches.commit(rows.write.parquet, batch_no)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was prior to batch number `before`."""
        return self._combine([batch_range.folder for batch_range in self._runs(before)])

    def compact(self, min_folders: int = 2) -> None:
        """Compact the table into one snapshot if a read opens at least `min_folders` folders."""
        ranges = self._runs()
        if len(ranges) >= min_folders:
            self._fold(ranges)

    def compact_recent(self, min_batches: int = 8) -> None:
        """Merge uncompacted batches, once there are `min_batches`, with the smallest snapshots.

        Snapshots double in the number of batches they cover, so both the folders opened per read
        and the number of times a row is rewritten grow logarithmically.
        """
        ranges = self._runs()
        num_to_compact = sum(
            batch_range.first == batch_range.last for batch_range in ranges
        )
        if num_to_compact < min_batches:
            return
        for snapshot in reversed(ranges[:-num_to_compact]):
            if snapshot.last - snapshot.first >= ranges[-1].last - snapshot.last:
                break
            num_to_compact += 1
        self._fold(ranges[-num_to_compact:])

    def _fold(self, runs: list[_BatchRange]) -> None:
        rows = self._combine([batch_range.folder for batch_range in runs])
        if self.ranged_by:
            rows = rows.orderBy(self.ranged_by)
        self._snapshots.commit(
            rows.write.parquet, runs[-1].last, f"{_SINCE_SEPARATOR}{runs[0].first}"
        )

    def _runs(self, before: int | None = None) -> list[_BatchRange]:
        """Return the active snapshots, oldest first, followed by the uncompacted batches."""
        ranges = []
        while snapshot := self._snapshots.last(ranges[0].first if ranges else before):
            last, folder = snapshot
            first = folder.rpartition("/")[2].partition(_SINCE_SEPARATOR)[2]
            ranges.insert(0, _BatchRange(int(first or 0), last, folder))
        uncompacted = self._batches.folders(
            before, since=ranges[-1].last + 1 if ranges else 0
        )
        return ranges + [
            _BatchRange(number, number, folder)
            for number, folder in uncompacted.items()
        ]

    def _combine(self, folders: list[str]) -> DataFrame:
        return self._scan(folders)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where later batches override earlier ones.

    An upsert writes only the changed rows, one per key, which are merged at read time. Key
    comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        ranged_by: str | None = None,
    ):
        super().__init__(spark, path, schema, ranged_by)
        self.key = list(key)

    def _combine(self, folders: list[str]) -> DataFrame:
        base = self._scan(folders[:1])
        if len(folders) <= 1:
            return base
        # Folder names start with the zero-padded batch number, so they sort in batch order.
        latest_first_window = Window.partitionBy(*self.key).orderBy(F.desc("_file"))
        changes = (
            self._scan(folders[1:])
            .withColumn("_file", F.substring_index("_metadata.file_path", "/", -2))
            .withColumn("_age", F.row_number().over(latest_first_window))
            .filter("_age = 1")
            .drop("_file", "_age")
        )
        changed_keys = self._scan(folders[1:]).select(*self.key)
        join_condition = [
            base[name].eqNullSafe(changed_keys[name]) for name in self.key
        ]
        return base.join(changed_keys, join_condition, "left_anti").unionByName(changes)
