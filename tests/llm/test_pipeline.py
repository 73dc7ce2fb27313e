"""Tests for the corpus pipeline, per stage on synthetic cases and end to end."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import test_near_dedup
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from txnrisk.storage.intermediate import materialize, create_small_table

SCHEMA = "doc_id long, text string, lang string, source string"


def table(spark, rows):
    return create_small_table(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def run_stages(spark, docs_df):
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        yield docs_df


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(spark):
    rng = random.Random(13)
    languages = {doc_id: ("en", "de", "fr", "es")[doc_id % 4] for doc_id in range(60)}
    texts = {doc_id: random_text(rng, 150, lang) for doc_id, lang in languages.items()}
    unique_texts = {doc_id: random_text(rng, 100) for doc_id in range(101, 105)}
    texts[100] = "12345 !!!"
    texts |= {
        i: f"{unique_texts[i]}\nA footer that three pages share"
        for i in (101, 102, 103)
    }
    texts[104] = f"{unique_texts[104]}[{texts[4][:400]}]"
    texts[105] = apply_random_edits(rng, texts[0], 2)
    docs_df = table(
        spark, [(i, text, languages.get(i), "web") for i, text in texts.items()]
    )

    *cleaned_dfs, segments_df = run_stages(spark, docs_df)
    expected_changes = [
        {100: None},
        {101: unique_texts[101], 102: unique_texts[102]},
        {105: None},
        {104: f"{unique_texts[104]}[]"},
    ]
    for cleaned_df, stage_changes in zip(cleaned_dfs, expected_changes, strict=True):
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        assert cleaned_df.dtypes == docs_df.dtypes
        assert sorted(cleaned_df.collect()) == [
            (i, text, languages.get(i), "web", len(text)) for i, text in texts.items()
        ]
    assert {row.doc_id for row in segments_df.collect()} == set(texts)


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (*row, ("en", None)[i % 2], None) for i, row in enumerate(edge_case_documents())
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    row_counts = []
    for _, stage in cleaning_stages:
        cleaned_df = stage(spark, docs_df, "unused")
        assert cleaned_df.dtypes == docs_df.dtypes
        passthrough_rows = cleaned_df.drop(
            "doc_id", "text", "lang", "source", "n_chars"
        ).collect()
        assert {value for row in passthrough_rows for value in row} == {"own"}
        row_counts.append(len(passthrough_rows))
    num_with_letters = sum(
        any(map(str.isalpha, text or "")) for _, text in edge_case_documents()
    )
    num_distinct = sum(
        is_retained
        for *_, is_retained in test_near_dedup.reference_near_dedup(
            edge_case_documents()
        )
    )
    assert row_counts == [num_with_letters, len(rows), num_distinct, len(rows)]
    assert packing_stage(spark, docs_df, "unused").where("start = 0").count() == len(
        rows
    )


def test_full_pipeline_packs_most_of_the_sample_corpus(spark, small_tables):
    num_docs = spark.read.parquet(f"{small_tables}/documents.parquet").count()
    segments_pdf = (
        corpus_pipeline.run_pipeline(spark, small_tables).toArrow().to_pandas()
    )
    assert segments_pdf.doc_id.nunique() == pytest.approx(
        0.93 * num_docs, abs=0.06 * num_docs
    )
    assert segments_pdf.groupby("sequence_id").length.sum().max() == 4096


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
