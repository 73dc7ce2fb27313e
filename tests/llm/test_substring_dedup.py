"""Tests for substring deduplication against a reference that stores every window in a set."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from txnrisk.llm.substring_dedup import remove_repeated_passages
from txnrisk.llm.windows import duplicate_prefix_mask


def reference_substring_dedup(rows, window):
    """Map each distinct row with a non-null ID to (removed spans, kept bytes, deduplicated text)."""
    seen, results = set(), {}
    for doc_id, text in sorted({(i, text or "") for i, text in rows if i is not None}):
        encoded = text.encode()
        removal_mask = bytearray(len(encoded))
        for start in range(len(encoded) - window + 1):
            if encoded[start : start + window] in seen:
                removal_mask[start : start + window] = b"\x01" * window
            seen.add(encoded[start : start + window])
        flags = iter(removal_mask)
        results[doc_id, text] = (
            [match.span() for match in re.finditer(b"\x01+", removal_mask)],
            bytes(
                byte
                for byte, is_removed in zip(encoded, removal_mask, strict=True)
                if not is_removed
            ),
            "".join(
                char for char in text if not all([next(flags) for _ in char.encode()])
            ),
        )
    return results


def assert_matches_reference(docs_df, rows, window, **options):
    expected = reference_substring_dedup(rows, window)
    result_df = remove_repeated_passages(
        docs_df.selectExpr("*", "text AS original"), window, **options
    )
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = row.original or ""
        spans, kept_bytes, deduped_text = expected.get(
            (row.doc_id, text), ([], text.encode(), text)
        )
        assert list(map(tuple, row.removed_spans)) == spans
        assert (row.kept_bytes, row.text) == (kept_bytes, row.original and deduped_text)


def test_edge_case_rows_and_long_texts_match_reference(spark):
    rows = edge_case_documents()
    assert_matches_reference(
        with_clashing_columns(create_documents_df(spark, rows)), rows, 100
    )


def test_salted_anchors_match_reference(spark, like_a_cluster):
    rng = random.Random(2)
    passage = random_text(rng, 60, "fr")
    phrase = random_text(rng, 12)
    texts = [
        *[
            f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}"
            for _ in range(150)
        ],
        *[
            f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}"
            for _ in range(100)
        ],
        *[apply_random_edits(rng, passage, rng.randint(0, 3)) for _ in range(100)],
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    assert_matches_reference(
        create_documents_df(spark, rows), rows, 100, bucket_windows=64
    )


@pytest.mark.parametrize("window", [1, 12])
def test_handles_repeats_within_a_document_and_split_multibyte_characters(
    spark, window
):
    rng = random.Random(window)
    alphabets = ["ab", "aéè", "\U0001f600\U0001f601"]
    rows = [
        (i, "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40))))
        for i in range(150)
    ]
    assert_matches_reference(create_documents_df(spark, rows), rows, window)


def test_duplicate_requires_a_full_window_within_one_document(spark):
    text = random_text(random.Random(4), 80)
    texts = [text[:150], text[150:300], text[100:200], text[:99], text[:100], "z" * 101]
    result_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts, 1))
    )
    spans_df = result_df.filter("size(removed_spans) > 0").select(
        "doc_id", "removed_spans"
    )
    assert dict(spans_df.collect()) == {5: [(0, 100)], 6: [(1, 101)]}


def test_removes_many_duplicate_passages_from_a_large_document(spark):
    rng = random.Random(5)
    passage = f" {random_text(rng, 25, 'fr')} "
    text = passage.join(rng.randbytes(16).hex() for _ in range(40_002))
    (row,) = remove_repeated_passages(create_documents_df(spark, [(1, text)])).collect()
    assert len(row.removed_spans) == 40_000

    encoded = text.encode()
    bounds = [0, *(bound for span in row.removed_spans for bound in span), len(encoded)]
    kept_spans = zip(bounds[::2], bounds[1::2], strict=True)
    assert row.kept_bytes == b"".join(encoded[start:end] for start, end in kept_spans)
    assert row.text.count(passage) == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=300),
    st.integers(1, 20),
)
def test_radix_sort_flags_duplicate_windows_after_first_occurrence(values, depth):
    windows = [
        values[start : start + depth] for start in range(len(values) - depth + 1)
    ]
    mask = duplicate_prefix_mask(
        np.array(values, np.uint8), np.arange(len(windows)), depth
    )
    assert mask.tolist() == [
        windows.index(window) < i for i, window in enumerate(windows)
    ]
