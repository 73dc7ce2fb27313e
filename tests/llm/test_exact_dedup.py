"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
)
from txnrisk.llm.exact_dedup import find_exact_duplicates


def reference_exact_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = choose(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )


@pytest.mark.parametrize(("keep", "choose"), [("first", min), ("last", max)])
def test_matches_reference_on_edge_cases_and_salted_hot_key(
    spark, like_a_cluster, keep, choose
):
    rows = edge_case_documents() + [
        (doc_id, "Hot") for doc_id in range(100, 300_000, 97)
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    assert row_multiset(find_exact_duplicates(docs, keep)) == row_multiset(
        reference_exact_dedup(rows, choose)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(doc_id, "abc"[doc_id % 3]) for doc_id in range(0, 5000, 7)]
    groups_df = find_exact_duplicates(
        create_documents_df(spark, rows), digest=F.length
    ).drop("digest")
    assert row_multiset(groups_df) == row_multiset(
        row[:-1] for row in reference_exact_dedup(rows, min)
    )


def test_plan_has_single_scan_and_no_python_udfs(spark, like_a_cluster, small_tables):
    groups_df = find_exact_duplicates(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    groups_df.collect()
    plan = (
        groups_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
