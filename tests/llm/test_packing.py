"""Tests for sequence packing that reconstruct documents and sequences from packed segments."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from txnrisk.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_documents,
    pack_examples,
)
from txnrisk.llm.tokens import vocabulary_path
from txnrisk.storage.intermediate import create_small_table

EOS_TOKEN_ID = 2


def create_examples_df(spark, lengths):
    """Create synthetic instruction examples from (prompt length, answer length) pairs."""
    rows = [
        (
            doc_id,
            np.arange(prompt_len + answer_len, dtype="<u4").tobytes(),
            bytes(prompt_len) + b"\x01" * answer_len,
        )
        for doc_id, (prompt_len, answer_len) in enumerate(lengths)
    ]
    return create_small_table(spark, rows, "doc_id long, ids binary, answer binary")


def validate_and_collect_sequences(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [
            segment.offset for segment in sequence
        ] == offsets and total_tokens <= limits.tokens
        assert len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return sequences


def test_each_token_of_edge_case_documents_is_packed_exactly_once(spark):
    rng = random.Random(11)
    vocab_path = vocabulary_path("word_bpe_49k.json")
    rows = edge_case_documents() + [
        (i, random_text(rng, rng.randrange(900), "fr")) for i in range(100, 300)
    ]
    rows.append((99, "It's  ΟΔΟΣ e \u0301 <|endoftext|> a\u00a0 \u2003b"))
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    segments = pack_documents(docs_df, vocab_path, EOS_TOKEN_ID).collect()

    tokenizer = Tokenizer.from_file(vocab_path)
    expected = []
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        expected += [
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        ]
    assert row_multiset(expected) == row_multiset(
        (segment.doc_id, segment.doc_tokens, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    assert len(expected) > 0.99 * 4096 * len(
        validate_and_collect_sequences(segments, SequenceLimits())
    )


def test_packs_examples_optimally_within_all_limits_without_splitting(spark):
    limits = SequenceLimits(tokens=100, segments=3, loss_tokens=50)
    lengths = [(5, 40)] * 30 + [(40, 5)] * 30 + [(5, 5)] * 30
    segments = pack_examples(
        create_examples_df(spark, lengths), limits, loss_mask="answer"
    ).collect()
    assert sorted((segment.doc_id, segment.loss_tokens) for segment in segments) == [
        (doc_id, answer_len) for doc_id, (_, answer_len) in enumerate(lengths)
    ]
    assert len(validate_and_collect_sequences(segments, limits)) == 30


def test_splits_oversized_example_and_its_loss_mask(spark):
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=30)
    segments = pack_examples(
        create_examples_df(spark, [(120, 70), (0, 0)]), limits, "answer"
    ).collect()
    validate_and_collect_sequences(segments, limits)
    splits = sorted(
        (segment.start, segment.length, sum(segment.loss_mask)) for segment in segments
    )
    assert splits == [(0, 100, 0), (100, 50, 30), (150, 30, 30), (180, 10, 10)]


@pytest.mark.parametrize(("max_padding", "sequences"), [(None, 50), (0, 30)])
def test_splits_to_reduce_padding_only_when_max_padding_is_set(
    spark, max_padding, sequences
):
    limits = SequenceLimits(tokens=100)
    segments_df = pack_examples(
        create_examples_df(spark, [(0, 60)] * 50), limits, max_padding=max_padding
    )
    assert (
        len(validate_and_collect_sequences(segments_df.collect(), limits)) == sequences
    )


def test_sequences_are_independent_of_partitioning_and_can_be_assembled(spark):
    rng = random.Random(12)
    limits = SequenceLimits(64, 8, 64)
    examples_df = create_examples_df(
        spark, [(rng.randrange(30), rng.randrange(1, 30)) for _ in range(300)]
    )
    segments_df = pack_examples(examples_df, limits, pools=3)
    assert row_multiset(segments_df) == row_multiset(
        pack_examples(examples_df.repartition(7), limits, pools=3)
    )
    sequences = validate_and_collect_sequences(segments_df.collect(), limits)
    assert {row[0]: row[1:] for row in assemble_sequences(segments_df).collect()} == {
        sequence_id: (
            b"".join(segment.ids for segment in sequence),
            [segment.length for segment in sequence],
        )
        for sequence_id, sequence in sequences.items()
    }


def test_pool_skewed_by_duplicate_rows_is_packed_in_batches(spark):
    examples_df = spark.range(70_000).selectExpr("7L AS doc_id", "X'01000000' AS ids")
    segments = pack_examples(examples_df).collect()
    assert (
        len(segments) == 70_000
        and len(validate_and_collect_sequences(segments, SequenceLimits())) < 145
    )


def test_empty_input_returns_no_segments(spark):
    vocab_path = vocabulary_path("word_bpe_49k.json")
    assert (
        pack_documents(
            create_documents_df(spark, []), vocab_path, EOS_TOKEN_ID
        ).collect()
        == []
    )
