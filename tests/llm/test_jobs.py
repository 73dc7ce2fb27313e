"""End-to-end tests of the LLM jobs on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import run_jobs
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.corpora import row_multiset
from txnrisk.llm import jobs, jobs_sql
from txnrisk.llm.__main__ import JOBS, main


def column(tables_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_tables):
    return column(medium_tables, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_dedup, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.line_dedup, jobs_sql.LINES_KEPT),
    ],
    ids=["exact_dedup", "line_dedup"],
)
def test_job_matches_reference_sql(spark, medium_tables, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result_df = job(spark, medium_tables)
        assert (result_df.columns, row_multiset(result_df)) == (
            expected.columns,
            row_multiset(expected.fetchall()),
        )


def test_language_id_is_accurate_on_held_out_documents(spark, medium_tables):
    languages = column(medium_tables, "documents", "doc_id", "lang")
    rows = jobs.language_id(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_near_dedup_matches_brute_force(spark, medium_tables, texts):
    assert row_multiset(jobs.near_dedup(spark, medium_tables)) == row_multiset(
        test_near_dedup.reference_near_dedup(texts.items())
    )


def test_suffix_dedup_matches_brute_force(spark, medium_tables, texts):
    expected = test_substring_dedup.reference_substring_dedup(texts.items(), 100)
    assert row_multiset(jobs.suffix_dedup(spark, medium_tables)) == row_multiset(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes, _) in expected.items()
    )


def test_html_extraction_returns_article_text(spark, medium_tables):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = column(medium_tables, "pages", "page_id", "html")
    assert row_multiset(
        jobs.html_extraction(spark, medium_tables).drop("url")
    ) == row_multiset(
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    )


def test_bpe_round_trip_preserves_text(spark, medium_tables, texts):
    digests_df = jobs.bpe_round_trip(spark, medium_tables).select(
        "doc_id", "decoded_sha256"
    )
    assert row_multiset(digests_df) == row_multiset(
        (doc_id, sha256(text.encode())) for doc_id, text in texts.items()
    )


def test_packing_covers_all_documents_with_little_padding(spark, medium_tables, texts):
    segments_pdf = jobs.sequence_packing(spark, medium_tables).toArrow().to_pandas()
    per_document = segments_pdf.groupby("doc_id")
    assert per_document.length.sum().equals(per_document.doc_tokens.first())
    assert len(per_document) == len(texts)
    assert segments_pdf.length.sum() > 0.99 * 4096 * segments_pdf.sequence_id.nunique()


def test_nearest_neighbours_meets_recall_target(spark, medium_tables):
    vectors = column(medium_tables, "embeddings", "vec_id", "embedding")
    ids, unit_vectors = np.array(list(vectors)), np.array(list(vectors.values()))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    expected = {
        (query_id, vec_id)
        for query_id, query in zip(
            ids[ids % 50 == 0], unit_vectors[ids % 50 == 0], strict=True
        )
        for vec_id in ids[np.argsort(-unit_vectors @ query)[1:6]]
    }
    actual = row_multiset(
        jobs.nearest_neighbours(spark, medium_tables).select("query_id", "vec_id")
    )
    assert actual.total() == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_cli_saves_job_result(spark, medium_tables, texts, tmp_path):
    main(["license_scan", "--tables", medium_tables, "--save", f"{tmp_path}/result"])
    mit_rows = (
        spark.read.parquet(f"{tmp_path}/result")
        .where("contains(labels, 'mit')")
        .collect()
    )
    expected = {
        doc_id for doc_id, text in texts.items() if "under the MIT License" in text
    }
    assert expected and expected <= {row.doc_id for row in mit_rows}


@pytest.mark.parametrize(
    ("text", "rows"),
    [("NULL", 0), ("NULL", 3), ("''", 3), ("repeat(string(X'61FF20C3'), 60)", 3)],
    ids=["no rows", "only nulls", "only empty texts", "made-up broken UTF-8"],
)
def test_all_jobs_handle_degenerate_tables(spark, tmp_path, text, rows):
    id_exprs = [f"id AS {name}" for name in ("doc_id", "page_id", "vec_id")]
    text_exprs = [f"string({text}) AS {name}" for name in ("text", "html")]
    metadata_exprs = ["string(NULL) AS url", "array('de', 'en', NULL)[id] AS lang"]
    df = spark.range(rows).selectExpr(
        *id_exprs, *text_exprs, *metadata_exprs, "array(float(NULL)) AS embedding"
    )
    for name in ("documents", "pages", "embeddings"):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    row_counts = {
        job: future.result().count()
        for job, future in run_jobs(spark, JOBS, str(tmp_path)).items()
    }
    assert row_counts == dict.fromkeys(JOBS, rows) | {jobs.nearest_neighbours: 0}
