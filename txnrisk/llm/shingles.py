"""Compute word shingle hashes, similarity sketches and exact overlaps for a batch of texts.

A text's shingle set contains its distinct n-grams of `shingle_size` words. A shorter text has a
single shingle made of all its words, and a text with no words has none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from txnrisk.llm.arrays import (
    to_binary_array,
    group_start_mask,
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from txnrisk.llm.words import NON_SPACE, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16
_COLUMN_BATCH_SIZE = 2048


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
    vocabulary, word_ids, starts, offsets = _encode_texts(texts, shingle_size)
    word_hashes = np.append(hash_strings(vocabulary), _HASH_MULTIPLIER)[word_ids]
    window_hashes = np.zeros(len(word_ids) - shingle_size + 1, np.uint64)
    for step in range(shingle_size):
        window_hashes ^= word_hashes[step : step + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32
    hashes = window_hashes[starts]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = group_start_mask(hashes, offsets_to_row_indices(offsets))
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def similarity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return `num_bins` values per set; the fraction two sets share estimates Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", FOCS 2017. Each round
    hashes every element to a bin and a value, and each bin keeps the minimum value from the earliest
    round. The second half of the rounds assigns all elements to each bin in turn, so every bin is
    filled. A set exits early once its bins are full, which takes one round for large sets.
    """
    sketches = np.full((len(offsets) - 1, num_bins), _EMPTY_BIN)
    row_indices = offsets_to_row_indices(offsets)
    unfinished = np.diff(offsets) > 0
    for round_idx, seed in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(hashes):
            break
        mixed = mix64(hashes ^ seed)
        bins = (
            ((mixed & 0xFFFF) * num_bins >> 16).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = mixed >> _ROUND_BITS | np.uint64(round_idx << (64 - _ROUND_BITS))
        np.minimum.at(sketches.ravel(), row_indices * num_bins + bins, values)
        unfinished[unfinished] = sketches[unfinished].max(axis=1) == _EMPTY_BIN
        is_active = unfinished[row_indices]
        hashes = hashes[is_active]
        row_indices = row_indices[is_active]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into LSH bands and hash each band with its index to a signed 64-bit key."""
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (len(sketches), 1))
    for values in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def exact_overlaps(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Count the shingles shared by each pair of texts, comparing words rather than hashes.

    The diagonal holds the size of each text's shingle set.
    """
    _, word_ids, starts, offsets = _encode_texts(texts, shingle_size)
    shingle_words = sliding_window_view(word_ids, shingle_size)[starts].ravel()
    shingles = to_binary_array(
        shingle_words, np.arange(len(starts) + 1) * shingle_size
    ).dictionary_encode()
    shingle_ids = shingles.indices.to_numpy().astype(np.int64)
    postings = np.sort(shingle_ids * len(texts) + offsets_to_row_indices(offsets))
    shingles, row_indices = np.divmod(postings[group_start_mask(postings)], len(texts))
    set_sizes = np.bincount(row_indices, minlength=len(texts))

    is_shared = np.bincount(shingles)[shingles] > 1
    columns = np.cumsum(group_start_mask(shingles[is_shared])) - 1
    row_indices = row_indices[is_shared]
    overlaps = np.zeros((len(texts), len(texts)), np.int32)
    batch_starts = np.flatnonzero(group_start_mask(columns // _COLUMN_BATCH_SIZE))
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[row_indices[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps


def _encode_texts(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the texts into a flat array of word ids, with padding after each text.

    Returns the vocabulary, the word ids, the shingle start positions, and per-text offsets into
    those positions. The padding id, one past the last word id, completes a short text's shingle.
    """
    words, word_offsets = split_words(texts, NON_SPACE)
    words = words.dictionary_encode()
    lengths = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(lengths + shingle_size)
    word_ids = np.full(padded_offsets[-1], len(words.dictionary), np.int32)
    word_ids[concat_ranges(padded_offsets[:-1], lengths)] = words.indices.to_numpy()
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return (
        words.dictionary,
        word_ids,
        concat_ranges(padded_offsets[:-1], counts),
        lengths_to_offsets(counts),
    )
