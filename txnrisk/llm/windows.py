"""Vectorized operations on fixed-length sliding windows over a byte array."""

from typing import NamedTuple

import numpy as np

from txnrisk.llm.arrays import group_start_mask, concat_ranges, mix64

_DIGIT_BYTES = 8
_MAX_RUN_WINDOWS = 4096
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, as parallel arrays with one element per run."""

    anchors: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> AnchoredRuns:
    """Group consecutive windows into runs by anchor. Each text must be at least one window long.

    A window's anchor (minimizer) is the minimum hash of its `gram_size`-byte substrings, so identical
    windows always share an anchor and adjacent windows usually do. A run is periodic if its anchor
    occurs in it more than once; only then can two of its own windows be identical.
    """
    hashes, covered = _BYTE_HASHES.take(data), 1
    while covered < gram_size:
        step = min(covered, gram_size - covered)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    min_hashes = hashes
    while covered < window_size:
        step = min(covered - gram_size + 1, window_size - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    start_limits = offsets[1:] - window_size + 1
    chunk_counts = -((offsets[:-1] - start_limits) // _MAX_RUN_WINDOWS)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _MAX_RUN_WINDOWS
    )
    is_run_start = np.append(group_start_mask(min_hashes), True)
    is_run_start[np.repeat(offsets[:-1], chunk_counts) + chunk_offsets] = True
    is_run_start[start_limits] = True
    bounds = np.flatnonzero(is_run_start)

    starts = bounds[:-1]
    periodic = np.logical_or.reduceat(
        (hashes[window_size - gram_size :] == min_hashes) & ~is_run_start[:-1], starts
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    columns = (
        min_hashes[starts].view(np.int64),
        rows,
        starts - offsets[rows],
        np.diff(bounds),
        periodic,
    )
    is_within_text = starts < start_limits[rows]
    return AnchoredRuns(*(column[is_within_text] for column in columns))


def duplicate_prefix_mask(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes at `starts` whose first `depth` bytes match an earlier one.

    Uses a most-significant-digit (MSD) radix sort, eight bytes per pass, stopping at `depth`. Each
    pass processes only the suffixes that are still tied, and reorders only the groups that the
    current digit splits. The remaining groups are exactly the duplicate windows.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digits_by_offset = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    tied = starts.copy()
    is_group_start = group_start_mask(np.zeros(len(starts), bool))
    for sorted_bytes in range(0, depth, _DIGIT_BYTES):
        digits = digits_by_offset[sorted_bytes:].take(tied)
        if (excess_bytes := sorted_bytes + _DIGIT_BYTES - depth) > 0:
            digits >>= 8 * excess_bytes
        is_split_point = group_start_mask(digits) & ~is_group_start
        if not is_split_point.any():
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[is_split_point]] = True
        positions = np.flatnonzero(needs_sort[group_ids])
        order = positions[np.argsort(digits[positions])]
        order = order[np.argsort(group_ids[order], kind="stable")]
        tied[positions], digits[positions] = tied[order], digits[order]
        is_group_start |= group_start_mask(digits)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        is_group_start = is_group_start[is_tied]

    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[tied] = True
    is_duplicate[np.minimum.reduceat(tied, np.flatnonzero(is_group_start))] = False
    return is_duplicate[starts]
