"""Test byte-level BPE against tiktoken ids and Hugging Face offsets, and check round trips."""

import base64
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
)
from txnrisk.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from txnrisk.llm.tokens import vocabulary_path


def tokenizer_edge_case_documents():
    rng = random.Random(10)
    whitespace = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ]
    non_whitespace = [
        "'s",
        "'",
        "ll",
        "the",
        "I",
        "42",
        "½",
        "!?",
        "é",
        "e\u0301",
        "漢",
        "\U0001f600",
        "€",
    ]
    fragments = [*whitespace, *non_whitespace, "<|endoftext|>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    return edge_case_documents() + list(enumerate(fuzz_texts))


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    lines = Path(vocabulary_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_tokenizer = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    vocabulary = ByteBpe.from_ranks(vocabulary_path(name))
    docs = with_clashing_columns(
        create_documents_df(spark, tokenizer_edge_case_documents())
    )
    encoded_df = docs.select("text", vocabulary.encode(F.col("text")).alias("tokens"))
    round_trip_df = encoded_df.select("*", vocabulary.decode(encoded_df.tokens.ids))
    for text, tokens, decoded in round_trip_df.collect():
        ids = np.frombuffer(tokens.ids, "<u4").tolist()
        assert ids == reference_tokenizer.encode_ordinary(text or "")
        assert (tokens.n_tokens, decoded) == (len(ids), text or "")


def test_offsets_match_huggingface_on_full_texts(spark, vocabulary):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    docs = create_documents_df(spark, tokenizer_edge_case_documents())
    for text, offsets in docs.select(
        "text", vocabulary.encode(docs.text)["offsets"]
    ).collect():
        spans = np.frombuffer(offsets, "<u4").reshape(-1, 2).tolist()
        assert list(map(tuple, spans)) == reference_tokenizer.encode(text or "").offsets


def test_truncated_utf8_decodes_to_replacement_character(spark, vocabulary):
    docs = create_documents_df(spark, [(1, "ok \U0001f9ff")])
    ids_df = docs.select(vocabulary.encode(docs.text)["ids"].alias("ids"))
    truncated_ids = F.expr("substring(ids, 1, length(ids) - 4)")
    raw, text = ids_df.select(
        vocabulary.decode_bytes(truncated_ids), vocabulary.decode(truncated_ids)
    ).first()
    assert (raw, text) == ("ok \U0001f9ff".encode()[:-1], "ok \ufffd")


def test_null_ids_unknown_ids_and_empty_input(spark, vocabulary):
    assert spark.range(1).select(vocabulary.decode(F.lit(None))).first() == ("",)
    assert (
        create_documents_df(spark, [])
        .select(vocabulary.encode(F.col("text")))
        .collect()
        == []
    )
    with pytest.raises(Exception, match="out of bounds"):
        spark.range(1).select(vocabulary.decode(F.lit(b"\xff\xff\xff\x00"))).collect()
