"""Exact substring deduplication using a depth-limited suffix sort.

A suffix array over a whole corpus would be many times its size and would not fit on one machine.
Suffixes are instead partitioned by the *anchor* (minimizer) of their first window, which identical
windows share:

1. Shuffle only the anchors first. A run of windows whose anchor occurs once has no duplicates.
2. Shuffle each remaining run, as one substring, to its anchor's task. There a depth-limited radix
   sort finds byte-identical windows and marks all but the first occurrence as duplicates.
3. Salt any anchor with too many windows for one task. The first occurrences within each salt are
   reprocessed with longer anchors, up to the full window.

Hashes only determine partitioning, never whether a window is a duplicate.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    to_binary_array,
    group_start_mask,
    flatten_bytes,
    rebatch_arrays,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from txnrisk.llm.corpus import (
    join_array_column,
    text_or_empty,
    evaluate_once,
    select_versioned_docs,
)
from txnrisk.llm.windows import find_anchored_runs, duplicate_prefix_mask
from txnrisk.llm.workers import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_text_batches,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.partitioning import shuffle_partitions
from txnrisk.storage.intermediate import Materializer, materialize, scratch_tables

# Long texts are split into overlapping passages of this many windows.
_PASSAGE_WINDOWS = 1 << 17

_MAX_BUFFERED_RUNS = 1 << 19
_RUNS_PER_SHARD = 1 << 20
_WINDOWS_PER_SHARD = 1 << 19

# A passage is keyed by its document and its starting byte offset within that document.
_PASSAGE_KEYS = ["doc_id", "version", "start"]

# A run of `windows` consecutive windows, starting at index `first` in its passage. `load` is the
# number of windows with this anchor that the record represents.
_RUN_DTYPE = np.dtype(
    [("anchor", "<i8"), ("doc_id", "<i8")]
    + [(name, "<i4") for name in ("version", "start", "first", "windows", "load")]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 100, bucket_windows: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. `bucket_windows` is the load threshold
    for salting an anchor, and does not affect the result.

    Returns every input row with `removed_spans` (maximal removed ranges, as `start` and `end` byte
    offsets), `kept_bytes` (the exact remaining bytes) and the deduplicated `text`, which keeps a
    character unless all its bytes were removed. A null text stays null and has no bytes. Duplicate
    rows are not deduplicated against each other, and different texts with the same id are ordered
    by hash. Rows with a null id are excluded from matching. Other columns pass through, unless
    their names collide with the new ones.
    """
    if window < 1 or bucket_windows < 4:
        raise ValueError(
            "a window needs at least one byte, and a bucket at least four windows"
        )
    passages = _split_passages(select_versioned_docs(docs), window)
    gram_sizes = chain(
        [math.ceil(0.32 * window), math.ceil(0.8 * window)], repeat(window)
    )
    duplicate_dfs = []
    with scratch_tables(docs.sparkSession, "suffixes") as materializer:
        while not duplicate_dfs or not passages.isEmpty():
            runs = materializer(
                _find_candidate_runs(passages, window, next(gram_sizes), bucket_windows)
            )
            classified_ranges = materializer(
                _sort_runs(passages, runs, window, materializer)
            )
            duplicate_dfs.append(classified_ranges.filter("text IS NULL"))
            passages = classified_ranges.filter("text IS NOT NULL").select(
                *_PASSAGE_KEYS, "text"
            )
        spans = materialize(
            _merge_spans(reduce(DataFrame.union, duplicate_dfs), window),
            "removed-spans",
        )

    raw = text_or_empty().cast("binary")
    removed_spans = F.col("removed_spans")
    strip_spans = partial(_remove_spans, spans=removed_spans)
    deduped_text = evaluate_once(raw, partial(strip_spans, whole_characters=True)).cast(
        "string"
    )
    return (
        join_array_column(docs, spans, "removed_spans")
        .withColumn(
            "kept_bytes",
            evaluate_once(raw, partial(strip_spans, whole_characters=False)),
        )
        .withColumn(
            "text",
            F.when(F.size(removed_spans) > 0, deduped_text).otherwise(F.col("text")),
        )
    )


def _split_passages(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping binary passages, so that each window belongs to exactly one."""
    last_start = F.octet_length("text") - window
    starts = F.explode(F.sequence(F.lit(0), last_start, F.lit(_PASSAGE_WINDOWS)))
    length = F.lit(_PASSAGE_WINDOWS + window - 1)
    passage = F.col("text").substr(F.col("start") + 1, length)
    # The cast copies the text, so apply it before exploding to one row per passage.
    binary_df = docs.filter(last_start >= 0).withColumn(
        "text", F.col("text").cast("binary")
    )
    return binary_df.withColumn("start", starts).select(
        *_PASSAGE_KEYS, passage.alias("text")
    )


def _find_candidate_runs(
    passages: DataFrame, window: int, gram: int, bucket_windows: int
) -> DataFrame:
    """Return runs with a repeated anchor. Only some runs of a hot anchor carry its `salts` count."""
    estimated_runs = F.octet_length("text") * (2 / (window - gram + 2))
    shards = _shard_count(passages, estimated_runs, _RUNS_PER_SHARD)
    partition_fn = partial(_partition_runs, window, gram, shards)
    # Shard assignment depends on row order, so sort to keep task retries deterministic.
    sorted_passages = passages.sortWithinPartitions(*_PASSAGE_KEYS)
    blocks = map_partitions(sorted_passages, partition_fn, "shard long, runs binary")
    schema = "doc_id long, version int, start int, anchor long, first int, windows int, salts long"
    return map_groups(
        blocks, ["shard"], partial(_filter_candidate_runs, bucket_windows), schema
    )


def _sort_runs(
    passages: DataFrame, runs: DataFrame, window: int, materializer: Materializer
) -> DataFrame:
    """Return (`start`, `windows`) ranges. `text` is null for duplicates and set if unresolved."""
    hot_anchors = materializer(
        runs.filter("salts > 1").select("anchor", "salts").distinct()
    )
    passage_runs = F.collect_set(F.struct("anchor", "first", "windows")).alias("wanted")
    run_texts = (
        passages.dropDuplicates(_PASSAGE_KEYS)
        .join(runs.groupBy(*_PASSAGE_KEYS).agg(passage_runs), _PASSAGE_KEYS)
        .select(*_PASSAGE_KEYS, "text", F.inline("wanted"))
        .selectExpr(
            "anchor",
            "doc_id",
            "version",
            "start + first AS start",
            f"substring(text, first + 1, windows + {window - 1}) AS text",
        )
    )
    salt = F.pmod(F.xxhash64(*_PASSAGE_KEYS, "salts"), F.coalesce("salts", F.lit(1)))
    shards = _shard_count(runs, F.col("windows"), _WINDOWS_PER_SHARD)
    sharded_df = lookup_join(run_texts, hot_anchors, "anchor", key_source=runs).select(
        *_PASSAGE_KEYS,
        "text",
        F.col("salts").isNotNull().alias("is_salted"),
        F.pmod(F.xxhash64("anchor", salt), F.lit(shards)).alias("shard"),
    )
    schema = "doc_id long, version int, start int, windows int, text binary"
    return map_groups(sharded_df, ["shard"], partial(_sort_shard, window), schema)


def _shard_count(df: DataFrame, load: Column, load_per_shard: int) -> int:
    """Return a shard count that bounds the load per shard and balances the shuffle partitions."""
    total_load = df.agg(F.sum(load)).first()[0] or 0
    return max(
        math.ceil(total_load / load_per_shard), 4 * shuffle_partitions(df.sparkSession)
    )


def _merge_spans(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent duplicate ranges into each document's `removed_spans`."""
    byte_range = F.struct(
        "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    ranges_by_doc = duplicates.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list(byte_range)).alias("parts")
    )
    # No window belongs to two ranges, so sorting by start also sorts by end.
    first_parts = (
        "filter(parts, (part, i) -> i = 0 OR part.start > get(parts, i - 1).end)"
    )
    last_parts = (
        "filter(parts, (part, i) -> coalesce(part.end < get(parts, i + 1).start, true))"
    )
    spans = f"zip_with({first_parts}, {last_parts}, (a, b) -> struct(a.start AS start, b.end AS end))"
    return ranges_by_doc.selectExpr("doc_id", "version", f"{spans} AS removed_spans")


def _remove_spans(raw: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside `spans`. With `whole_characters`, keep partially covered characters."""

    def align_offset(offset: Column, direction: int) -> Column:
        if not whole_characters:
            return offset
        positions = [offset + direction * step for step in range(4)]
        is_continuation = [
            raw.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf") for pos in positions
        ]
        return F.coalesce(
            *(
                F.when(~flag, pos)
                for flag, pos in zip(is_continuation, positions, strict=True)
            ),
            offset,
        )

    aligned_spans = F.transform(
        spans,
        lambda span: F.struct(
            align_offset(span["start"], 1).alias("start"),
            align_offset(span["end"], -1).alias("end"),
        ),
    )
    aligned_spans = F.filter(aligned_spans, lambda span: span["start"] < span["end"])
    retained_parts = F.zip_with(
        F.array_prepend(aligned_spans["end"], 0),
        F.array_append(aligned_spans["start"], F.octet_length(raw)),
        lambda start, end: raw.substr(start + 1, end - start).cast("string"),
    )
    # Spark concatenates strings byte for byte, even if they are not valid UTF-8.
    return F.array_join(retained_parts, "").cast("binary")


def _partition_runs(
    window: int, gram: int, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Serialize a task's runs into one block per shard.

    The first run of each anchor goes to that anchor's shard with the pre-aggregated load. The rest
    are already known candidates and can go to any shard, which avoids skew from hot anchors.
    """
    slices = slice_text_batches(batches, slice_bytes=1 << 16)
    for runs in rebatch_arrays(
        (_build_run_records(batch, window, gram) for batch in slices),
        _MAX_BUFFERED_RUNS,
    ):
        _, first_indices, anchor_ids = np.unique(
            runs["anchor"], return_index=True, return_inverse=True
        )
        loads = np.bincount(anchor_ids, runs["load"])
        runs["load"] = 0
        runs["load"][first_indices] = loads
        scatter_keys = runs["anchor"] ^ runs["doc_id"] ^ np.arange(len(runs))
        shard_ids = np.where(runs["load"] > 0, runs["anchor"], scatter_keys) % shards
        order = np.argsort(shard_ids, kind="stable")
        used_shards, counts = np.unique(shard_ids, return_counts=True)
        packed = runs.take(order).view(np.uint8)
        yield {
            "shard": used_shards,
            "runs": to_binary_array(
                packed, lengths_to_offsets(counts) * _RUN_DTYPE.itemsize
            ),
        }


def _build_run_records(passages: pa.RecordBatch, window: int, gram: int) -> np.ndarray:
    runs = find_anchored_runs(*flatten_bytes(passages["text"]), window, gram)
    records = np.empty(len(runs.rows), _RUN_DTYPE)
    for name in _PASSAGE_KEYS:
        records[name] = passages[name].to_numpy()[runs.rows]
    records["anchor"], records["first"], records["windows"] = (
        runs.anchors,
        runs.firsts,
        runs.windows,
    )
    # A periodic run may contain duplicates itself, so count it as if its anchor also occurred elsewhere.
    records["load"] = runs.windows + runs.periodic
    return records


def _filter_candidate_runs(bucket_windows: int, batches: Batches) -> Iterator[Columns]:
    """Drop runs with a unique anchor, i.e. those that account for their anchor's entire load."""
    runs = np.concatenate([flatten_bytes(batch["runs"])[0] for batch in batches]).view(
        _RUN_DTYPE
    )
    _, anchor_ids = np.unique(runs["anchor"], return_inverse=True)
    loads = np.bincount(anchor_ids, runs["load"])[anchor_ids]
    is_candidate = loads != runs["windows"]
    columns = {name: runs[name][is_candidate] for name in _RUN_DTYPE.names}
    yield columns | {
        "salts": np.ceil(loads[is_candidate] / bucket_windows).astype(np.int64)
    }


def _sort_shard(window: int, batches: Batches) -> Iterator[Columns]:
    runs = pa.concat_batches(list(batches)).sort_by(
        [(name, "ascending") for name in _PASSAGE_KEYS]
    )
    data, offsets = flatten_bytes(runs["text"])
    counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1], counts)
    row_indices = offsets_to_row_indices(lengths_to_offsets(counts))
    is_duplicate = duplicate_prefix_mask(data, starts, window)

    range_starts = np.flatnonzero(group_start_mask(row_indices, is_duplicate))
    lengths = np.diff(range_starts, append=len(starts))
    is_salted = runs["is_salted"].to_numpy(zero_copy_only=False)

    def select_ranges(mask: np.ndarray) -> Columns:
        rows = row_indices[range_starts[mask]]
        positions = starts[range_starts[mask]]
        return {
            "doc_id": runs["doc_id"].take(rows),
            "version": runs["version"].take(rows),
            "start": runs["start"].to_numpy()[rows] + positions - offsets[rows],
            "windows": lengths[mask],
        }

    duplicated = is_duplicate[range_starts]
    yield select_ranges(duplicated) | {
        "text": pa.nulls(np.count_nonzero(duplicated), pa.binary())
    }
    unresolved = ~duplicated & is_salted[row_indices[range_starts]]
    sizes = lengths[unresolved] + window - 1
    texts = to_binary_array(
        data[concat_ranges(starts[range_starts[unresolved]], sizes)],
        lengths_to_offsets(sizes),
    )
    yield select_ranges(unresolved) | {"text": texts}
