"""Line-level deduplication of text repeated across many documents, such as boilerplate.

The first pass inserts line hashes into two Bloom filters. The second pass keeps only the candidate
lines that match the twice-seen filter. Candidates are compared by their full keys, so a false
positive adds a little shuffle cost but never changes the result.

The filter grows with the corpus. A small filter is broadcast. A larger one stays distributed as a
table and is joined with the line hashes, without shuffling the line text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import rebatch_arrays, hash_strings, offsets_to_row_indices
from txnrisk.llm.bloom import FilterPair, TwiceSeen
from txnrisk.llm.corpus import (
    KeepPolicy,
    join_array_column,
    text_or_empty,
    evaluate_once,
    select_versioned_docs,
)
from txnrisk.llm.workers import Batches, Columns, map_partitions, slice_text_batches
from txnrisk.operators.joins import lookup_join
from txnrisk.storage.intermediate import Materializer, materialize, scratch_tables

_MAX_BUFFERED_HASHES = 1 << 22

_LINE_SCHEMA = "doc_id long, version int, line int"


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: KeepPolicy = "first",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop each frequently repeated line from all documents but one.

    Texts are split at line feeds. A line's key is the line trimmed of ASCII whitespace, with A to Z
    lower-cased. If a key has at least `min_chars` code points and occurs under at least
    `min_documents` distinct ids, its lines are kept only for the smallest or largest id (`keep`).

    Returns every input row with the deduplicated `text`, `n_lines` (before dropping) and the
    0-based line numbers in `dropped_lines`. A null or empty text counts as one empty line and is
    unchanged. Duplicate rows count as one document and have the same lines dropped. Rows with a
    null id are neither counted nor deduplicated. Other columns pass through, unless their names
    collide with the new ones.

    The twice-seen filter uses two bits per line. It is broadcast up to `max_filter_bytes` and
    joined above that size. Both strategies produce the same candidates.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is one that at least two documents hold")
    keep_agg = {"first": F.min, "last": F.max}[keep]
    texts = select_versioned_docs(docs)
    with scratch_tables(docs.sparkSession, "lines") as store:
        hashes = store(
            map_partitions(texts, partial(_hash_line_keys, min_chars), "hash long")
        )
        filters = FilterPair.for_hashes(hashes.count())
        can_broadcast = filters.twice_seen_bytes <= max_filter_bytes
        find_candidates = (
            _find_candidates_by_broadcast if can_broadcast else _find_candidates_by_join
        )
        candidates = find_candidates(texts, hashes, filters, min_chars, store)

        repeated_keys = store(
            candidates.groupBy("key")
            .agg(
                keep_agg("doc_id").alias("keeper"),
                F.count_distinct("doc_id").alias("documents"),
            )
            .filter(F.col("documents") >= min_documents)
        )
        dropped = (
            lookup_join(candidates, repeated_keys, "key", "inner")
            .filter("doc_id != keeper")
            .groupBy("doc_id", "version")
            .agg(F.sort_array(F.collect_set("line")).alias("dropped_lines"))
        )
        dropped = materialize(dropped, "dropped-lines")

    return join_array_column(docs, dropped, "dropped_lines").withColumns(
        {
            "n_lines": F.size(F.split(text_or_empty(), "\n")).cast("long"),
            "text": _remove_lines(F.col("text"), F.col("dropped_lines")),
        }
    )


def _find_candidates_by_broadcast(
    texts: DataFrame,
    hashes: DataFrame,
    filters: FilterPair,
    min_chars: int,
    store: Materializer,
) -> DataFrame:
    """Return the location and `key` of each candidate line using a broadcast Bloom filter."""
    twice_seen = texts.sparkSession.sparkContext.broadcast(
        TwiceSeen.fit(hashes, filters)
    )
    filter_fn = partial(_filter_candidate_lines, min_chars, twice_seen)
    candidates = store(map_partitions(texts, filter_fn, f"{_LINE_SCHEMA}, key string"))
    twice_seen.destroy()
    return candidates


def _find_candidates_by_join(
    texts: DataFrame,
    hashes: DataFrame,
    filters: FilterPair,
    min_chars: int,
    store: Materializer,
) -> DataFrame:
    """Return the location and `key` of each candidate line using a distributed Bloom filter."""
    probe_fn = partial(_compute_line_probes, min_chars, filters)
    probes = store(
        map_partitions(texts, probe_fn, f"{_LINE_SCHEMA}, word long, mask long")
    )
    candidate_lines = store(
        lookup_join(probes, store(filters.twice_seen(hashes)), "word", "inner")
        .filter("(bits & mask) = mask")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("wanted"))
    )
    candidate_docs = join_array_column(texts, candidate_lines, "wanted").filter(
        "size(wanted) > 0"
    )
    return store(
        map_partitions(
            candidate_docs,
            partial(_select_requested_lines, min_chars),
            f"{_LINE_SCHEMA}, key string",
        )
    )


def _extract_line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, line number and key of lines with a key length >= `min_chars`."""
    lines = pc.split_pattern(texts, "\n")
    offsets = lines.offsets.to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    rows = offsets_to_row_indices(offsets)[indices]
    return rows, indices - offsets[rows], keys.take(indices)


def _hash_line_keys(min_chars: int, batches: Batches) -> Iterator[Columns]:
    """Yield line key hashes, each at most twice per buffer, so hot keys do not skew a shard."""
    keys = (
        _extract_line_keys(batch["text"], min_chars)[2]
        for batch in slice_text_batches(batches)
    )
    for hashes in rebatch_arrays(map(hash_strings, keys), _MAX_BUFFERED_HASHES):
        unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield {"hash": np.repeat(unique_hashes, np.minimum(counts, 2))}


def _build_line_batch(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    """Build a record batch from `_extract_line_keys`, adding each source row's id and version."""
    rows, line_numbers, keys = _extract_line_keys(batch["text"], min_chars)
    doc_columns = {name: batch[name].take(rows) for name in ("doc_id", "version")}
    return pa.record_batch(
        doc_columns | {"row": rows, "line": line_numbers, "key": keys}
    )


def _batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.column_names, batch.columns, strict=True))


def _filter_candidate_lines(
    min_chars: int, twice_seen: Broadcast, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        lines = _build_line_batch(batch, min_chars)
        is_candidate = twice_seen.value.suspects(
            hash_strings(lines["key"]).view(np.int64)
        )
        yield _batch_to_columns(lines.filter(is_candidate))


def _compute_line_probes(
    min_chars: int, filters: FilterPair, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        lines = _build_line_batch(batch, min_chars)
        word_indices, masks = filters.probes(hash_strings(lines["key"]).view(np.int64))
        yield _batch_to_columns(lines) | {"word": word_indices, "mask": masks}


def _select_requested_lines(min_chars: int, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        lines = _build_line_batch(batch, min_chars)
        requested = batch["wanted"]
        line_ids = lines["row"].to_numpy() << 32 | lines["line"].to_numpy()
        requested_ids = (
            offsets_to_row_indices(requested.offsets.to_numpy()) << 32
            | requested.flatten().to_numpy()
        )
        yield _batch_to_columns(lines.filter(np.isin(line_ids, requested_ids)))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    cleaned_text = evaluate_once(F.split(text, "\n"), join_remaining_lines)
    return F.when(F.size(line_numbers) > 0, cleaned_text).otherwise(text)
