"""Test language identification accuracy on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from txnrisk.llm.language import LanguageModel
from txnrisk.storage.intermediate import create_small_table


def labelled(spark, rows):
    return create_small_table(spark, rows, "doc_id long, text string, lang string")


def generate_corpus(seed, docs_per_language):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * docs_per_language
    return [
        (i, random_text(rng, rng.randint(15, 60), lang), lang)
        for i, lang in enumerate(languages)
    ]


def collect_predictions(model, docs):
    return docs.select("*", model.predict(F.col("text")).alias("language")).collect()


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (900, "1234", "xx"), (901, "no label", None)]
    return LanguageModel.fit(
        with_clashing_columns(labelled(spark, generate_corpus(1, 40) + invalid_rows))
    )


def test_distinguishes_languages_within_families(spark, model):
    assert model.families == (("de", "en", "nl"), ("es", "fr"), ("ru",))
    assert len(model.weights) == 3 + 3 + 1
    rows = collect_predictions(model, labelled(spark, generate_corpus(2, 50)))
    assert all(
        row.language.lang_pred == row.lang and row.language.score > 0.3 for row in rows
    )


def test_predicts_language_only_for_texts_with_letters(spark, model):
    for row in collect_predictions(
        model, create_documents_df(spark, edge_case_documents())
    ):
        if any(char.isalpha() for char in row.text or ""):
            assert row.language.lang_pred in SYLLABLES and 0 <= row.language.score <= 1
        else:
            assert row.language == ("und", 0.0)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{random_text(rng, 5000, 'en')} {random_text(rng, 50_000, 'es')}"
    assert (
        collect_predictions(model, create_documents_df(spark, [(1, text)]))[
            0
        ].language.lang_pred
        == "es"
    )


def test_training_sample_is_independent_of_row_order_and_partitioning(spark):
    rows = generate_corpus(4, 100)
    baseline_model = LanguageModel.fit(labelled(spark, rows), rows_per_language=10)
    repartitioned_model = LanguageModel.fit(
        labelled(spark, rows[::-1]).repartition(5), rows_per_language=10
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0)),
        ([(None, "only one", "tlh")] * 2, ("tlh", 1.0)),
        ([(1, "same", "fr"), (2, "same", "es")], ("es", 0.0)),
    ],
    ids=["nothing learned", "one language", "a tie"],
)
def test_handles_degenerate_training_data(spark, rows, expected):
    (row,) = collect_predictions(
        LanguageModel.fit(labelled(spark, rows)),
        create_documents_df(spark, [(1, "same")]),
    )
    assert tuple(row.language) == pytest.approx(expected, abs=1e-4)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many"):
        LanguageModel.fit(
            labelled(spark, [(i, "text", f"label {i}") for i in range(60)])
        )
