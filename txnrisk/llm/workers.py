"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import shutil
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import txnrisk
from txnrisk.llm.arrays import group_start_mask

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]
BatchTransform = Callable[[Batches], Iterable[Columns]]

# Intermediate arrays are tens of times larger than the input text; this size keeps them in cache.
SLICE_BYTES = 1 << 20

_ship_lock = threading.Lock()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    row_bytes: int = 64,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a string or binary column.

    Each slice holds at most `slice_bytes` plus one value, counting `row_bytes` of overhead per row.
    """
    ship_library()

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for start, end in _slice_bounds(array, slice_bytes, row_bytes):
                yield func(array[start:end])

    return F.arrow_udf(apply, return_type)


def slice_text_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES, row_bytes: int = 64
) -> Batches:
    """Slice batches by the byte size of their `text` column, as in `make_text_udf`."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"], slice_bytes, row_bytes):
            yield batch[start:end]


def map_partitions(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Stream each partition through `transform`, which yields `schema`'s columns keyed by name."""
    return df.mapInArrow(_wrap_batch_transform(transform, schema), schema)


def map_groups(
    df: DataFrame, keys: list[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Group by `keys` and stream each group through `transform`, as in `map_partitions`."""
    return df.groupBy(*keys).applyInArrow(
        _wrap_batch_transform(transform, schema), schema
    )


def _wrap_batch_transform(
    transform: BatchTransform, schema: str
) -> Callable[[Batches], Batches]:
    ship_library()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return apply


def _slice_bounds(
    values: pa.Array, slice_bytes: int, row_bytes: int
) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    starts = np.flatnonzero(group_start_mask(np.cumsum(sizes) // slice_bytes))
    return pairwise([*starts.tolist(), len(values)])


def ship_library() -> None:
    """Distribute this package to the executors, once per Spark application."""
    package_dir = Path(txnrisk.__file__).parent
    archive_base = Path(SparkFiles.getRootDirectory(), "built", "txnrisk-code")
    with _ship_lock:
        # If the package is not a directory, it came from `--py-files` and executors already have it.
        if package_dir.is_dir() and not archive_base.parent.exists():
            zip_path = shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
            SparkSession.active().sparkContext.addPyFile(zip_path)
