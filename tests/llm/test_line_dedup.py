"""Test line deduplication against a dictionary-based reference, and check its Bloom filters."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from txnrisk.llm import bloom
from txnrisk.llm.bloom import FilterPair, TwiceSeen
from txnrisk.llm.line_dedup import drop_repeated_lines


def reference_line_dedup(rows, choose):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: choose(ids) for line, ids in ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_ids.get(normalize(line), doc_id))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def collect_dedup_results(result_df):
    return row_multiset(
        result_df.selectExpr("doc_id", "text", "n_lines", "size(dropped_lines)")
    )


@pytest.mark.parametrize(
    ("keep", "choose", "filter_bytes"), [("first", min, 1 << 20), ("last", max, 8)]
)
def test_matches_reference_on_edge_cases_and_hot_key(
    spark, like_a_cluster, keep, choose, filter_bytes
):
    rng = random.Random(1)
    lines = [random_text(rng, rng.randint(1, 8)) for _ in range(400)] + [
        "Said in every other text"
    ] * 80
    rows = edge_case_documents() + [
        (i, "\n".join(rng.choices(lines, k=4))) for i in range(100, 400)
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    result_df = drop_repeated_lines(docs, keep=keep, max_filter_bytes=filter_bytes)
    assert collect_dedup_results(result_df) == row_multiset(
        reference_line_dedup(rows, choose)
    )
    assert sorted(result_df.columns) == sorted(docs.columns)
    assert result_df.select("key", "version", "line").distinct().collect() == [
        ("own",) * 3
    ]


def test_thresholds_count_code_points_and_distinct_documents(spark):
    long_line = "é" * 19 + "x"
    short_line = "é" * 19
    two_doc_line = "held by only two documents"
    rows = [
        (1, f"{long_line}\n{short_line}\n{two_doc_line}\n{two_doc_line}"),
        (2, f"\t{long_line[:-1]}X \r\n{short_line}\n{two_doc_line}"),
        (3, f"{long_line}\n{short_line}\n{long_line}"),
    ]
    assert collect_dedup_results(
        drop_repeated_lines(create_documents_df(spark, rows), keep="last")
    ) == row_multiset(
        [
            (1, f"{short_line}\n{two_doc_line}\n{two_doc_line}", 4, 1),
            (2, f"{short_line}\n{two_doc_line}", 3, 1),
            (*rows[2], 3, 0),
        ]
    )


@pytest.mark.parametrize("count", [10_000, 400_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, count)
    n_duplicates = count // 20
    hashes_df = spark.createDataFrame(
        pa.table({"hash": np.append(hashes, hashes[:n_duplicates])})
    )
    filters = FilterPair.for_hashes(count + n_duplicates)
    duplicate_filter = TwiceSeen.fit(hashes_df, filters)
    is_candidate = duplicate_filter.suspects(hashes)
    assert (
        is_candidate[:n_duplicates].all() and is_candidate[n_duplicates:].mean() < 0.01
    )
    assert duplicate_filter.words.nbytes == filters.twice_seen_bytes < count / 3


def test_oversized_bloom_filter_is_not_collected(spark, monkeypatch):
    rng = random.Random(2)
    lines = [random_text(rng, 8) for _ in range(60_000)]
    rows = [(i, "\n".join(rng.choices(lines, k=100))) for i in range(600)]
    monkeypatch.delattr(TwiceSeen, "fit")
    result_df = drop_repeated_lines(
        create_documents_df(spark, rows), max_filter_bytes=1024
    )
    assert collect_dedup_results(result_df) == row_multiset(
        reference_line_dedup(rows, min)
    )


def test_bloom_filter_false_positives_are_not_dropped(spark, monkeypatch):
    rng = random.Random(3)
    lines = [random_text(rng, 8) for _ in range(1000)]
    rows = [(i, "\n".join(rng.choices(lines, k=10))) for i in range(150)]
    monkeypatch.setattr(bloom, "_TWICE_SEEN_BITS", 0.001)
    assert collect_dedup_results(
        drop_repeated_lines(create_documents_df(spark, rows))
    ) == row_multiset(reference_line_dedup(rows, min))


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_empty_input_returns_no_rows(spark, filter_bytes):
    assert (
        drop_repeated_lines(
            create_documents_df(spark, []), max_filter_bytes=filter_bytes
        ).collect()
        == []
    )
