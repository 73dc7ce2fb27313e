"""Byte-level byte-pair encoding (BPE) and decoding.

The `tokenizers` library merges characters, not bytes, so each byte is first mapped to a printable
character. Decoding inverts that mapping and concatenates the bytes of all tokens before decoding
them as UTF-8, because a token boundary may fall inside a multi-byte character.
"""

import base64
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from txnrisk.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from txnrisk.llm.tokens import (
    BYTE_ALPHABET,
    TOKEN_ID,
    WordEncoder,
    bytes_to_token_string,
)
from txnrisk.llm.workers import make_text_udf

# GPT-2 pre-tokenization pattern. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Byte-level BPE tokenizer built from a `tokenizers` JSON definition without special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        self._encoder = WordEncoder(definition)

    @classmethod
    def from_ranks(cls, path: str) -> "ByteBpe":
        """Load a tiktoken rank file, where each line holds a Base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            bytes_to_token_string(base64.b64decode(token)): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(ranks, key=ranks.get)
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    def encode(self, text: Column) -> Column:
        """Tokenize each text, without truncation, into a struct of `n_tokens`, `ids` and `offsets`.

        `offsets` is packed like `ids` and holds each token's start and end in code points. A
        character split across tokens is included in each token's span. Null or empty text produces
        no tokens, and special token strings are treated as plain text. Rows are encoded
        independently, so document ids, duplicates and other columns do not affect the result.
        """
        tokenizer_bc = SparkSession.active().sparkContext.broadcast(self)
        encode_udf = make_text_udf(
            lambda texts: tokenizer_bc.value._encode(texts),
            "n_tokens long, ids binary, offsets binary",
        )
        return encode_udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def decode_bytes(self, ids: Column) -> Column:
        """Decode packed token ids to bytes. Null is treated as empty; unknown ids raise an error."""
        tokenizer_bc = SparkSession.active().sparkContext.broadcast(self)
        decode_udf = make_text_udf(
            lambda rows: tokenizer_bc.value._decode(rows), "binary"
        )
        return decode_udf(F.coalesce(ids, F.lit(b"")))

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, id_offsets = self._encoder.encode(texts)
        data, text_offsets = flatten_bytes(texts)
        counts = np.diff(id_offsets)

        # Tokens cover the bytes with no gaps or overlap, so cumulative lengths give their offsets.
        token_lengths = np.diff(flatten_bytes(self._tokens)[1])
        byte_offsets = lengths_to_offsets(token_lengths[ids])
        cumulative_chars = lengths_to_offsets(data & 0xC0 != 0x80)
        text_char_starts = np.repeat(cumulative_chars[text_offsets[:-1]], counts)
        spans = np.empty((len(ids), 2), TOKEN_ID)
        spans[:, 0] = cumulative_chars[byte_offsets[:-1] + 1] - 1 - text_char_starts
        spans[:, 1] = cumulative_chars[byte_offsets[1:]] - text_char_starts

        columns = [
            counts,
            to_binary_array(ids, id_offsets),
            to_binary_array(spans.ravel(), 2 * id_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids", "offsets"])

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        id_bytes, row_offsets = flatten_bytes(packed_ids)
        tokens = self._tokens.take(id_bytes.view(TOKEN_ID))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return to_binary_array(data, token_offsets[row_offsets // TOKEN_ID.itemsize])

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table of token bytes, indexed by token id."""
        vocabulary = json.loads(self._definition)["model"]["vocab"]
        tokens = [None] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            tokens[token_id] = bytes(map(BYTE_ALPHABET.index, token))
        return pa.array(tokens, pa.large_binary())
