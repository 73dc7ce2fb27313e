"""Test the license scan against a word-by-word reference implementation."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
)
from txnrisk.llm.jobs import license_scan
from txnrisk.llm.license_templates import TEMPLATES, LicenseTemplate
from txnrisk.llm.licenses import LicenseIndex

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_license_scan(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ngrams = [
        (i, " ".join(words[i : i + n]))
        for n in (2, 3)
        for i in range(len(words) - n + 1)
    ]
    starts = [start for start, ngram in ngrams if ngram in PHRASES]
    labels = ",".join(
        sorted({PHRASES[ngram] for _, ngram in ngrams if ngram in PHRASES})
    )
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(starts), first, last, labels


def scan(spark, texts):
    docs = create_documents_df(spark, enumerate(texts))
    scanned_df = docs.select(
        "doc_id", LicenseIndex.fit(docs).scan(F.col("text")).alias("scan")
    )
    return [row.scan.matches for row in scanned_df.orderBy("doc_id").collect()]


def test_finds_all_base_phrases_within_document_boundaries(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        *PHRASES,
        *" ".join(PHRASES).split(),
        "CC",
        "By",
        "General Public",
        "licenseé",
        "2",
    ]

    def generate_fuzz_text():
        sampled = rng.choices(fragments, k=rng.randrange(9))
        return "".join(
            fragment + rng.choice([" ", "-", "_\n", "\u00a0", ""])
            for fragment in sampled
        )

    rows = edge_case_documents() + [
        (doc_id, generate_fuzz_text()) for doc_id in range(100, 700)
    ]
    with_clashing_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = license_scan(spark, str(tmp_path)).collect()
    assert row_multiset(row[:6] for row in result) == row_multiset(
        reference_license_scan(*row) for row in rows
    )
    for row in result:
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))
        assert row.score == (1.0 if row.n_base else 0.0)


def test_each_template_matches_own_text_at_correct_offset(spark):
    texts = [
        "three words first: " + re.sub("[{}]", "", template.wording)
        for template in TEMPLATES
    ]
    for template_id, matches in enumerate(scan(spark, texts)):
        assert (template_id, TEMPLATES[template_id].label, 3, 1.0) in matches


def test_fuzzy_match_requires_exact_key_phrases(spark):
    reworded_matches, other_version_matches, scattered_matches = scan(
        spark,
        [
            "Provided under the Apache License (the current version, 2.0)",
            "Licensed under the Apache License, Version 1.1",
            "Licensed under the Apache License. Much later in this text we reach version 2.0",
        ],
    )
    assert [match.label for match in reworded_matches] == [
        "apache-2.0"
    ] and 0.6 <= reworded_matches[0].score < 1
    assert other_version_matches == scattered_matches == []


def test_rare_words_get_higher_weights(spark):
    docs = create_documents_df(
        spark, enumerate(["common rare", *["common common"] * 20])
    )
    common_weight, rare_weight = (
        LicenseIndex.fit(docs, [LicenseTemplate("x", "{common rare}")])
        .postings[0]
        .shares
    )
    assert rare_weight > 3 * common_weight


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan(spark, []) == []
    with pytest.raises(ValueError, match="mandatory"):
        LicenseIndex.fit(
            create_documents_df(spark, []), [LicenseTemplate("x", "no braces")]
        )
