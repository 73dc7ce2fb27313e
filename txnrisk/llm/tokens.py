"""Tokenize Arrow batches with the `tokenizers` library, encoding each distinct word only once."""

import codecs
import os
import re
import struct
from functools import cached_property
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from txnrisk.llm.arrays import to_binary_array, flatten_bytes

TOKEN_ID = np.dtype("<u4")

# Larger slices contain more repeated words, so deduplication saves more work.
ENCODED_SLICE_BYTES = 4 << 20

# Each worker caches up to this many words (about 80 MB). Frequent words appear early, so a full
# cache stops accepting entries instead of evicting.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 24

# UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

# The Latin, Greek and Cyrillic Unicode blocks.
_ALPHABETS = "".join(map(chr, range(0x530)))


def _build_byte_alphabet() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 up."""
    fallback_chars = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    )


# `tokenizers` merges characters, so a byte-level vocabulary represents each byte as one of these.
BYTE_ALPHABET = _build_byte_alphabet()


def bytes_to_token_string(raw: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return codecs.charmap_decode(raw, "strict", BYTE_ALPHABET)[0]


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WordEncoder:
    """A byte-level tokenizer built from its JSON definition, for broadcast to long-lived workers.

    Texts are split into words, which are encoded independently. Splits occur before a space and
    around a newline (unless whitespace follows), and between a letter and a punctuation mark. The
    ids match those of encoding the full text if the tokenizer treats consecutive letters as one
    pre-token and adds no prefix, as standard byte-level and end-of-word BPE tokenizers do.
    """

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of non-null texts as a flat array, with per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets, self._ids_of.is_mark)
        words = to_binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            list(map(self._ids_of.__getitem__, distinct_words)), pa.large_binary()
        )
        id_bytes, word_offsets = flatten_bytes(encoded.take(words.indices))
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // TOKEN_ID.itemsize
        )
        return id_bytes.view(TOKEN_ID), offsets

    @cached_property
    def _ids_of(self) -> "_WordIds":
        return _WordIds(Tokenizer.from_str(self._definition))


class _WordIds(dict):
    """Cache of packed token ids by word, which calls the tokenizer on a miss."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize

        pre_tokens = [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str("é é")
        ]
        space = pre_tokens[-1].removesuffix(pre_tokens[0])
        if pre_tokens != [
            bytes_to_token_string("é".encode()),
            space + bytes_to_token_string("é".encode()),
        ]:
            raise ValueError(
                "the tokenizer must be a byte-level one that adds no prefix"
            )

        # Fast path: a run of these letters is one pre-token and is normalised per character. A lookup
        # table skips normalisation and pre-tokenization, which cost more than the BPE merges.
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        letters = [
            char for char in _ALPHABETS if char.isalpha() and normalise(char).isalpha()
        ]
        char_map = {
            char: bytes_to_token_string(normalise(char).encode()) for char in letters
        }
        self._spellings = str.maketrans(char_map | {" ": space or None})
        self._is_plain = re.compile(f" ?[{''.join(letters)}]+").fullmatch

        # Exclude punctuation used in special tokens, which must not be split.
        special_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.is_mark = np.isin(
            np.arange(256), list(map(ord, set(punctuation) - set(special_chars)))
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._is_plain(text):
            ids = [token.id for token in self._merge(text.translate(self._spellings))]
        else:
            ids = self._encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = packed
        return packed


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    for delimiter, split_offsets in ((" ", [0]), ("\n", [0, 1])):
        positions = np.flatnonzero((data == ord(delimiter)) & ~is_boundary[1:])
        is_boundary[
            positions[~_IS_WHITESPACE_LEAD_BYTE[data[positions + 1]], None]
            + split_offsets
        ] = True
    punct_positions = np.flatnonzero(is_punctuation[data])
    is_boundary[punct_positions[_IS_LETTER[data[punct_positions - 1]]]] = True
    return np.flatnonzero(is_boundary)
