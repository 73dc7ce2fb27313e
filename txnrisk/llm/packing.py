"""Pack examples into training sequences using three-dimensional vector bin packing.

Each example has a demand vector of tokens, segments (always one) and loss tokens. The dot-product
heuristic (Panigrahy et al., "Heuristics for vector bin packing", 2011) fills one sequence at a time,
always choosing the example whose demand best aligns with the remaining capacity. Examples are
hash-partitioned into pools of bounded size, which are packed in parallel.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import to_binary_array, lengths_to_offsets
from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.tokens import ENCODED_SLICE_BYTES, TOKEN_ID, WordEncoder
from txnrisk.llm.workers import Batches, Columns, map_groups, make_text_udf
from txnrisk.operators.partitioning import spread

# A pool fills a few hundred sequences, and only the last is left partially filled. Each example
# adds a fixed token overhead, which also bounds the number of examples per pool.
POOL_TOKENS = 1 << 21
_ROW_OVERHEAD_TOKENS = 256

_BYTES_PER_TOKEN = 3
_SEQUENCE_BITS = 32

_SEGMENT_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    loss_tokens long, ids binary, loss_mask binary"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class _Segment(NamedTuple):
    example: int
    start: int
    end: int


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    loss_mask: str | None = None,
    max_padding: int | None = None,
    pools: int | None = None,
) -> DataFrame:
    """Pack tokenized examples, given as `doc_id` and binary `ids`, into sequences.

    `loss_mask` names a binary column with one byte per token, where zero excludes the token from
    the loss (e.g. prompt tokens). Tokens not covered by a mask count towards the loss. An example
    is split only if it exceeds a limit on its own, or to fill a sequence that would otherwise need
    more than `max_padding` padding tokens. If `pools` is omitted, computing it takes an extra scan.

    Returns one row per segment: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`
    (contiguous from 0), `loss_tokens`, and its slice of `ids` and `loss_mask`. Sequence ids are
    unique but not consecutive. Duplicate rows and rows with a null id are packed too; null or empty
    `ids` produce no segment. Ties between examples are broken by id. Other columns are ignored.
    """
    non_empty_df = examples.filter(F.octet_length("ids") > 0).select(
        F.col("doc_id").cast("long"),
        "ids",
        (F.col(loss_mask) if loss_mask else F.lit(None).cast("binary")).alias(
            "loss_mask"
        ),
    )
    pools = pools or _pool_count(
        non_empty_df, F.octet_length("ids") / TOKEN_ID.itemsize
    )
    return _pack(non_empty_df, pools, limits, max_padding)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_padding: int | None = 8,
) -> DataFrame:
    """Tokenize each document in full, append `eos_token_id`, and pack as in `pack_examples`.

    `tokenizer_file` is a `tokenizers` definition compatible with `WordEncoder`. All tokens count
    towards the loss. A null or empty text produces only the EOS token.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_json))

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        return to_binary_array(
            np.insert(ids, offsets[1:], eos_token_id), offsets + np.arange(len(offsets))
        )

    tokenize = make_text_udf(encode, "binary", ENCODED_SLICE_BYTES)
    tokenized_df = spread(docs.select("doc_id", "text"), "doc_id").select(
        F.col("doc_id").cast("long"),
        tokenize(F.make_valid_utf8(text_or_empty())).alias("ids"),
        F.lit(None).cast("binary").alias("loss_mask"),
    )
    pools = _pool_count(docs, F.octet_length(text_or_empty()) / _BYTES_PER_TOKEN)
    return _pack(tokenized_df, pools, limits, max_padding)


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Concatenate segments into one row per sequence: `sequence_id`, unpadded `ids`, `segment_lengths`."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        sorted_segments["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    lengths = sorted_segments["length"].alias("segment_lengths")
    return segments.groupBy("sequence_id").agg(token_ids.alias("ids"), lengths)


def _pool_count(df: DataFrame, token_count: Column) -> int:
    total_tokens = df.agg(F.sum(token_count + _ROW_OVERHEAD_TOKENS)).first()[0] or 1
    return math.ceil(total_tokens / POOL_TOKENS)


def _pack(
    df: DataFrame, pools: int, limits: SequenceLimits, max_padding: int | None
) -> DataFrame:
    pooled_df = df.withColumn("pool", F.pmod(F.xxhash64("doc_id", "ids"), F.lit(pools)))
    return map_groups(
        pooled_df, ["pool"], partial(_pack_pool, limits, max_padding), _SEGMENT_SCHEMA
    )


def _pack_pool(
    limits: SequenceLimits, max_padding: int | None, batches: Batches
) -> Iterator[Columns]:
    sequence_counter = count()
    for examples in _chunk_pool_rows(batches):
        examples.sort(
            key=lambda row: (row["doc_id"] is None, row["doc_id"], row["ids"])
        )
        loss_prefix_sums = list(map(_cumulative_loss_tokens, examples))
        rows = []
        for sequence in _fill_sequences(loss_prefix_sums, limits, max_padding):
            sequence_id = examples[0]["pool"] << _SEQUENCE_BITS | next(sequence_counter)
            offset = 0
            for example_idx, start, end in sequence:
                example = examples[example_idx]
                prefix_sum = loss_prefix_sums[example_idx]
                rows.append(
                    {
                        "doc_id": example["doc_id"],
                        "start": start,
                        "length": end - start,
                        "doc_tokens": len(prefix_sum) - 1,
                        "sequence_id": sequence_id,
                        "offset": offset,
                        "loss_tokens": prefix_sum[end] - prefix_sum[start],
                        "ids": example["ids"][
                            start * TOKEN_ID.itemsize : end * TOKEN_ID.itemsize
                        ],
                        "loss_mask": example["loss_mask"]
                        and example["loss_mask"][start:end],
                    }
                )
                offset += end - start
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _chunk_pool_rows(batches: Batches) -> Iterator[list[dict]]:
    """Yield a pool's rows as one chunk, or as several if duplicate rows have heavily skewed it."""
    chunk, token_count = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            chunk.append(row)
            token_count += len(row["ids"]) // TOKEN_ID.itemsize + _ROW_OVERHEAD_TOKENS
            if token_count > 4 * POOL_TOKENS:
                yield chunk
                chunk, token_count = [], 0
    if chunk:
        yield chunk


def _cumulative_loss_tokens(example: dict) -> Sequence[int]:
    """Return the number of loss tokens before each position, from 0 through the example's length."""
    length = len(example["ids"]) // TOKEN_ID.itemsize
    if example["loss_mask"] is None:
        return range(length + 1)
    mask = example["loss_mask"][:length].ljust(length, b"\x01")
    return lengths_to_offsets(np.frombuffer(mask, np.uint8) != 0)


def _fill_sequences(
    loss_prefix_sums: list[Sequence[int]],
    limits: SequenceLimits,
    max_padding: int | None,
) -> Iterator[list[_Segment]]:
    """Greedily fill one sequence at a time, given each example's cumulative loss token counts."""

    def get_demand(segment: _Segment) -> tuple[int, int, int]:
        prefix_sum = loss_prefix_sums[segment.example]
        return (
            segment.end - segment.start,
            1,
            prefix_sum[segment.end] - prefix_sum[segment.start],
        )

    def split_segment(
        segment: _Segment, remaining: np.ndarray
    ) -> tuple[_Segment, _Segment]:
        """Split a segment into the longest prefix that fits the remaining capacity, and the rest."""
        prefix_sum = loss_prefix_sums[segment.example]
        loss_limit_end = (
            bisect_right(prefix_sum, prefix_sum[segment.start] + remaining[2]) - 1
        )
        split_at = min(segment.end, segment.start + int(remaining[0]), loss_limit_end)
        return segment._replace(end=split_at), segment._replace(start=split_at)

    capacity = np.array(astuple(limits), float)
    segments = []
    for example_idx, prefix_sum in enumerate(loss_prefix_sums):
        tail = _Segment(example_idx, 0, len(prefix_sum) - 1)
        while tail.start < tail.end:
            head, tail = split_segment(tail, capacity)
            segments.append(head)

    demands = np.array(list(map(get_demand, segments)), float).T.copy()
    # Weight each dimension by the number of sequences that its limit alone would require.
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(segments), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1]:
            eligible = (
                pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if (
                not eligible.any()
                and max_padding is not None
                and remaining[0] > max_padding
            ):
                eligible = pending
            best = np.argmax((weights * remaining) @ demands * eligible)
            head, tail = split_segment(segments[best], remaining)
            if not eligible[best] or head.start == head.end:
                break
            sequence.append(head)
            remaining -= get_demand(head)
            segments[best], demands[:, best] = tail, get_demand(tail)
            pending[best] = tail.start < tail.end
        yield sequence
