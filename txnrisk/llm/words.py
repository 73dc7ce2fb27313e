"""Split a batch of texts into words without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.arrays import to_binary_array, flatten_bytes

# Lookup tables marking which bytes belong to words. Both include all non-ASCII characters.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of non-null texts as a flat array, with per-text offsets.

    A word is a maximal run of bytes marked in `is_word_byte`, with ASCII letters lowercased.
    """
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = is_word_byte.take(data)
    is_boundary = np.append(True, ~in_word)
    is_boundary[text_offsets] = True
    is_word_start = in_word & is_boundary[:-1]
    word_data = data[in_word]
    words = to_binary_array(
        word_data, np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
