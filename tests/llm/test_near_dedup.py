"""Test near-duplicate grouping against an all-pairs reference, and check sketch accuracy."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_documents_df,
    apply_random_edits,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from txnrisk.llm import near_dedup
from txnrisk.llm.near_dedup import drop_near_duplicates, near_duplicates
from txnrisk.llm.shingles import similarity_sketches


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_near_dedup(rows):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    eligible_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None and shingle_set
    ]
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(eligible_docs, 2):
        overlap = len(shingles_a & shingles_b)
        if id_b not in groups[id_a] and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            groups |= dict.fromkeys(
                groups[id_a] | groups[id_b], groups[id_a] | groups[id_b]
            )
    for doc_id, shingle_set in shingled_docs:
        yield doc_id, len(shingle_set), min(groups[doc_id]), doc_id == min(
            groups[doc_id]
        )


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(10 * len(texts)), len(texts)), texts, strict=True))


def test_matches_reference_on_edge_cases_threshold_and_transitive_chain(spark):
    at_threshold = [(100, numbered_words(0, 104)), (101, numbered_words(0, 79))]
    below_threshold = [(102, numbered_words(200, 304)), (103, numbered_words(200, 278))]
    chain = [(300 - i, numbered_words(1000 + 10 * i, 1104 + 10 * i)) for i in range(40)]
    rows = edge_case_documents() + at_threshold + below_threshold + chain
    result = near_duplicates(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    assert row_multiset(result) == row_multiset(reference_near_dedup(rows))
    component_ids = {row.doc_id: row.component_id for row in result}
    assert [component_ids[doc_id] for doc_id in (101, 103, 300, 8, 2)] == [
        100,
        103,
        261,
        7,
        2,
    ]


def test_finds_matches_across_blocks_of_large_candidate_group(spark, like_a_cluster):
    rng = random.Random(5)
    base_text = random_text(rng, 200)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(2, 8)) for _ in range(30)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(variants), rng.randint(0, 5))
        for _ in range(200)
    ]
    rows = assign_random_ids(rng, texts)
    expected = row_multiset(reference_near_dedup(rows))
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert (
        row_multiset(
            near_duplicates(create_documents_df(spark, rows), block_shingles=15_000)
        )
        == expected
    )


def test_verification_cost_is_linear_on_skewed_data(spark, monkeypatch):
    rng = random.Random(6)
    base_text = random_text(rng, 200)
    shared_passage = random_text(rng, 120)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 2)) for _ in range(400)]
    rows = assign_random_ids(
        rng, texts + [f"{shared_passage} {random_text(rng, 60)}" for _ in range(400)]
    )
    verified_counts = []
    original_verify = near_dedup._verify

    def count_and_verify(texts_df, *args):
        verified_counts.append(texts_df.count())
        return original_verify(texts_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", count_and_verify)
    assert row_multiset(
        near_duplicates(create_documents_df(spark, rows), block_shingles=15_000)
    ) == row_multiset(reference_near_dedup(rows))
    assert sum(verified_counts) < 3 * len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, [(2, "a b"), (1, "A  b"), (3, None), (None, "")])
    )
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        docs.filter("NOT doc_id <=> 2")
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    rng, n_pairs = np.random.default_rng(size), 200
    full_sets = rng.integers(0, 2**64, (n_pairs, size), np.uint64)
    full_sketches, subset_sketches = (
        similarity_sketches(sets.ravel(), np.arange(n_pairs + 1) * sets.shape[1], 128)
        for sets in (full_sets, full_sets[:, : size * 3 // 4])
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert subset_sketches.max() < np.iinfo(np.uint64).max
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * (0.75 * 0.25 / 128) ** 0.5
