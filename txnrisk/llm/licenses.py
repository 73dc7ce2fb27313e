"""Licence notice detection using an IDF-weighted positional index.

Each template word is indexed with its position in the template and its inverse document
frequency (IDF) in the corpus. Candidate matches are anchored on the template's rarest required
word, then intersected with the other postings by relative position, rarest first. The few
remaining candidates must contain every required phrase verbatim.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.license_templates import TEMPLATES, LicenseTemplate
from txnrisk.llm.words import ALPHANUMERIC, split_words
from txnrisk.llm.workers import (
    Batches,
    Columns,
    map_partitions,
    make_text_udf,
    slice_text_batches,
)

_MATCH_SCHEMA = "struct<template int, label string, word long, score double>"


@dataclass(frozen=True)
class _Postings:
    """A template's term ids, their normalised IDF weights, and its required phrase ranges."""

    label: str
    terms: np.ndarray
    shares: np.ndarray
    phrases: list[range]


class _Occurrences:
    """Positional index of vocabulary terms, with positions numbered across a batch of texts."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes]):
        words, self.offsets = split_words(texts, ALPHANUMERIC)
        terms = (
            pc.index_in(words, pa.array(vocabulary, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(terms >= 0)
        ends = np.cumsum(np.bincount(terms[positions], minlength=len(vocabulary)))
        self.places = np.split(
            positions[np.argsort(terms[positions], kind="stable")], ends[:-1]
        )
        self.rows = offsets_to_row_indices(self.offsets)

    def has(
        self, term: int, rows: np.ndarray, positions: np.ndarray, slack: int = 0
    ) -> np.ndarray:
        """Return whether each row contains `term` within `slack` words of the given position."""
        starts = np.maximum(positions - slack, self.offsets[rows])
        ends = np.minimum(positions + slack + 1, self.offsets[rows + 1])
        term_positions = self.places[term]
        return np.searchsorted(term_positions, starts) < np.searchsorted(
            term_positions, ends
        )

    def has_phrase(
        self, terms: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return whether each row contains `terms` consecutively from the given position."""
        return np.all(
            [self.has(term, rows, positions + i) for i, term in enumerate(terms)], 0
        )


@dataclass(frozen=True)
class LicenseIndex:
    """Positional index of licence templates. Its size depends only on the templates."""

    vocabulary: list[bytes]
    postings: list[_Postings]

    @classmethod
    def fit(
        cls, docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
    ) -> "LicenseIndex":
        """Weight template words by their IDF over all of `docs`, or uniformly if it is empty."""
        parsed = [_parse_template(template.wording) for template in templates]
        vocabulary = sorted({word for words, _ in parsed for word in words})
        count_fn = partial(_count_document_frequencies, vocabulary)
        counts = map_partitions(
            docs.select(text_or_empty().alias("text")), count_fn, "term int, n long"
        )
        doc_freqs = dict(counts.groupBy("term").sum("n").collect())
        n_docs = doc_freqs.get(None, 0)
        idf = np.array(
            [
                1 + math.log((1 + n_docs) / (1 + doc_freqs.get(term, 0)))
                for term in range(len(vocabulary))
            ]
        )

        word_to_term = {word: term for term, word in enumerate(vocabulary)}
        postings = []
        for template, (words, phrases) in zip(templates, parsed, strict=True):
            terms = np.array([word_to_term[word] for word in words])
            weights = idf[terms] / idf[terms].sum()
            postings.append(_Postings(template.label, terms, weights, phrases))
        return cls(vocabulary, postings)

    def scan(self, text: Column, min_score: float = 0.6, slack: int = 3) -> Column:
        """Scan each full text and return a struct of `n_words` and all `matches`, in text order.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
        Each match has its `template` index and `label`, the 0-based `word` position where it
        starts, and a `score`: the fraction of the template's weight found within `slack` words of
        the expected positions. A match must reach `min_score` and contain all required phrases.
        Matches may overlap, and those starting at the same word are returned in template order.

        A null or empty text has no words and no matches. Rows are scanned independently, so ids,
        duplicate rows and other columns do not affect the result.
        """
        broadcast_index = SparkSession.active().sparkContext.broadcast(self)
        scan_udf = make_text_udf(
            lambda texts: broadcast_index.value._scan(texts, min_score, slack),
            f"n_words long, matches array<{_MATCH_SCHEMA}>",
            slice_bytes=2 << 20,
        )
        return scan_udf(F.coalesce(text, F.lit("")))

    def _scan(self, texts: pa.Array, min_score: float, slack: int) -> pa.Array:
        occurrences = _Occurrences(texts, self.vocabulary)
        results = [
            _match(postings, occurrences, min_score, slack)
            for postings in self.postings
        ]
        template_ids = np.repeat(
            np.arange(len(results)), [len(rows) for rows, _, _ in results]
        )
        rows, starts, scores = map(np.concatenate, zip(*results, strict=True))
        labels = pa.array([postings.label for postings in self.postings]).take(
            template_ids
        )
        matches = pa.StructArray.from_arrays(
            [template_ids, labels, starts, scores],
            ["template", "label", "word", "score"],
        ).take(np.lexsort((starts, rows)))
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        columns = [
            np.diff(occurrences.offsets),
            pa.ListArray.from_arrays(offsets, matches),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def _parse_template(wording: str) -> tuple[list[bytes], list[range]]:
    """Return a template's words and the position range of each required phrase in braces."""
    words, offsets = split_words(pa.array(re.split("[{}]", wording)), ALPHANUMERIC)
    phrases = list(map(range, offsets[1:-1:2], offsets[2::2]))
    if not phrases or not all(phrases):
        raise ValueError(f"a template needs mandatory words in braces: {wording!r}")
    return words.to_pylist(), phrases


def _count_document_frequencies(
    vocabulary: Sequence[bytes], batches: Batches
) -> Iterator[Columns]:
    """Yield a partition's document frequency per term, with its row count under a null term."""
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    n_docs = 0
    for batch in slice_text_batches(batches):
        occurrences = _Occurrences(batch["text"], vocabulary)
        doc_freqs += [
            len(np.unique(occurrences.rows[positions]))
            for positions in occurrences.places
        ]
        n_docs += len(batch)
    yield {"term": [*range(len(vocabulary)), None], "n": np.append(doc_freqs, n_docs)}


def _match(
    postings: _Postings, occurrences: _Occurrences, min_score: float, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, starting word position and score of each match of one template."""
    terms, weights = postings.terms, postings.shares
    anchor = max(
        (position for phrase in postings.phrases for position in phrase),
        key=weights.item,
    )
    anchor_hits = occurrences.places[terms[anchor]]
    rows, starts, scores = (
        occurrences.rows[anchor_hits],
        anchor_hits - anchor,
        np.ones(len(anchor_hits)),
    )

    for position in np.argsort(-weights, kind="stable"):
        if not len(rows):
            return rows, starts, scores
        scores -= weights[position] * ~occurrences.has(
            terms[position], rows, starts + position, slack
        )
        is_candidate = scores >= min_score
        rows, starts, scores = (
            rows[is_candidate],
            starts[is_candidate],
            scores[is_candidate],
        )

    for phrase in postings.phrases:
        shifts = [0] if anchor in phrase else range(-slack, slack + 1)
        positions = [starts + phrase.start + shift for shift in shifts]
        has_phrase = np.any(
            [occurrences.has_phrase(terms[phrase], rows, pos) for pos in positions],
            axis=0,
        )
        rows, starts, scores = rows[has_phrase], starts[has_phrase], scores[has_phrase]
    return rows, np.maximum(starts - occurrences.offsets[rows], 0), scores
