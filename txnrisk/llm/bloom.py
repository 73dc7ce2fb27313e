"""Duplicate hash detection using a pair of blocked Bloom filters: once-seen and twice-seen.

Both filters are sharded by hash, and each shard is built by one task. The large once-seen filter
stays local to those tasks, while the twice-seen filter is emitted as a table of 64-bit words. All
bits for a hash fall in the same word, so a membership test takes one memory access, or one join if
the table does not fit in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import mix64
from txnrisk.llm.workers import Batches, Columns, map_groups

_HASHES_PER_SHARD = 1 << 14
_BITS_PER_PROBE = 5

# Bits per input hash. Duplicates are rare, so the twice-seen filter can be much smaller.
_ONCE_SEEN_BITS = 24
_TWICE_SEEN_BITS = 2


@dataclass(frozen=True)
class FilterPair:
    """Sizing for the two Bloom filters: the shard count and each filter's words per shard."""

    shards: int
    once_words: int
    twice_words: int

    @classmethod
    def for_hashes(cls, num_hashes: int) -> "FilterPair":
        """Size the filters so that the false positive rate is independent of `num_hashes`."""
        shards = max(1, math.ceil(num_hashes / _HASHES_PER_SHARD))
        scale = max(1, num_hashes) / shards / 64
        return cls(
            shards,
            math.ceil(scale * _ONCE_SEEN_BITS),
            math.ceil(scale * _TWICE_SEEN_BITS),
        )

    @property
    def twice_seen_bytes(self) -> int:
        return 8 * self.shards * self.twice_words

    def twice_seen(self, hashes: DataFrame) -> DataFrame:
        """Build the filter from the long column `hash`; return `word`, `bits` for non-zero words."""
        sharded = hashes.select(
            "hash", F.pmod("hash", F.lit(self.shards)).alias("shard")
        )
        return map_groups(sharded, ["shard"], self._build_shard, "word long, bits long")

    def probes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the twice-seen filter's `word` index and bitmask for each signed 64-bit hash."""
        word_indices, masks = _compute_probes(hashes, self.twice_words)
        return hashes % self.shards * self.twice_words + word_indices, masks

    def _build_shard(self, batches: Batches) -> Iterator[Columns]:
        once = np.zeros(self.once_words, np.int64)
        twice = np.zeros(self.twice_words, np.int64)
        for batch in batches:
            hashes, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
            word_indices, masks = _compute_probes(hashes, self.once_words)
            seen_before = (counts > 1) | (once[word_indices] & masks == masks)
            np.bitwise_or.at(once, word_indices, masks)
            np.bitwise_or.at(
                twice, *_compute_probes(hashes[seen_before], self.twice_words)
            )
        nonzero = np.flatnonzero(twice)
        yield {
            "word": batch["shard"][0].as_py() * self.twice_words + nonzero,
            "bits": twice[nonzero],
        }


@dataclass(frozen=True)
class TwiceSeen:
    """In-memory Bloom filter of duplicate hashes. Allows false positives but no false negatives."""

    filters: FilterPair
    words: np.ndarray

    @classmethod
    def fit(cls, hashes: DataFrame, filters: FilterPair) -> "TwiceSeen":
        """Build the filter from the long column `hash`. Allocates `filters.twice_seen_bytes`."""
        table = filters.twice_seen(hashes).toArrow()
        words = np.zeros(filters.shards * filters.twice_words, np.int64)
        words[table["word"].to_numpy()] = table["bits"].to_numpy()
        return cls(filters, words)

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed 64-bit hashes that may be duplicates."""
        word_indices, masks = self.filters.probes(hashes)
        return self.words[word_indices] & masks == masks


def _compute_probes(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash."""
    mixed = mix64(hashes.view(np.uint64))
    masks = np.zeros_like(mixed)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((mixed >> (6 * bit)) & 63)
    return (mixed >> 32).astype(np.int64) % num_words, masks.view(np.int64)
