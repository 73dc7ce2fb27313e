"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear SVMs trained on hashed byte n-grams. A pairwise
classifier, such as Spanish vs French, can focus entirely on the features that separate its two
classes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import flatten_bytes, offsets_to_row_indices
from txnrisk.llm.workers import (
    Batches,
    Columns,
    map_groups,
    make_text_udf,
    slice_text_batches,
)
from txnrisk.operators.joins import lookup_join
from txnrisk.storage.intermediate import create_small_table

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted labels are grouped into one additional family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

# These limits cap the size of the broadcast model at 64 MB.
MAX_CLASSIFIERS = 1024
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS

# One odd multiplier per n-gram length, for multiplicative hashing.
_NGRAM_HASH_MULTIPLIERS = {1: 0x9E3779B1, 2: 0x85EBCA77, 3: 0xC2B2AE3D, 4: 0x27D4EB2F}

# Even a short text adds a full row to the feature matrix, so slice sizes include per-row overhead.
_SLICE_OPTIONS = {"slice_bytes": 1 << 18, "row_bytes": 2048}

_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint32,
)

_SVM_COST = 4.0
_EPOCHS = 30
_TOLERANCE = 1e-2

# Smaller margins are float32 rounding error and are treated as ties.
_TIE_MARGIN = 1e-5

LanguageFamily = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with one weight row per pair in `_one_vs_one_pairs`."""

    families: tuple[LanguageFamily, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = 1000,
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> "LanguageModel":
        """Train on `text` and `lang`, using at most `rows_per_language` full texts per language.

        Sampling uses a hash of `doc_id` and text, so it is independent of row order. Duplicate
        texts count once. Rows with no label or no letters are dropped; if none remain, the model
        has no languages. Classifiers are trained in parallel, one per task.
        """
        spark = docs.sparkSession
        labelled = docs.select(
            "doc_id", "lang", F.make_valid_utf8("text").alias("text")
        ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        counts = dict(labelled.groupBy("lang").count().take(MAX_CLASSIFIERS + 2))
        observed_families = _group_by_family(counts, families)
        pairs = _one_vs_one_pairs(observed_families)
        if len(pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                "too many pairs of languages; divide them into smaller families"
            )

        weights = np.zeros((len(pairs), _NUM_FEATURES), np.float32)
        if pairs:
            assignments = [
                (pair_id, lang, sign, math.ceil(rows_per_language / len(class_langs)))
                for pair_id, pair in enumerate(pairs)
                for class_langs, sign in zip(pair, (1, -1), strict=True)
                for lang in class_langs
            ]
            assignments = create_small_table(
                spark, assignments, "contest int, lang string, sign int, quota int"
            )
            sample = _sample_per_language(labelled, counts, rows_per_language)
            examples = sample.join(assignments, "lang").filter("place <= quota")
            classifiers = map_groups(
                examples, ["contest"], _train, "contest int, weights binary"
            )
            for pair_id, weight_bytes in classifiers.collect():
                weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
        return cls(observed_families, weights)

    def predict(self, text: Column) -> Column:
        """Classify each full text and return a struct of `lang_pred` and `score`.

        The score is 0 when the prediction ties with another class and approaches 1 as the margin
        grows. Ties resolve to the label that sorts first. Returns `und` and 0 if the text is null
        or has no letters, or if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        classify_udf = make_text_udf(
            lambda texts: broadcast_model.value._classify(texts),
            "lang_pred string, score double",
            **_SLICE_OPTIONS,
        )
        return classify_udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def _classify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            n_pairs = [
                math.comb(len(classes), 2)
                for classes in (self.families, *self.families)
            ]
            margins = np.split(
                _extract_ngram_features(texts) @ self.weights.T,
                np.cumsum(n_pairs)[:-1],
                axis=1,
            )
            family_ids, family_scores = _one_vs_one_vote(margins[0], len(self.families))
            for family_id, family in enumerate(self.families):
                mask = has_letters & (family_ids == family_id)
                lang_ids, lang_scores = _one_vs_one_vote(
                    margins[1 + family_id][mask], len(family)
                )
                labels[mask] = np.array(family, object)[lang_ids]
                scores[mask] = family_scores[mask] * lang_scores
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _group_by_family(
    counts: Mapping[str, int], families: Mapping[str, Sequence[str]]
) -> tuple[LanguageFamily, ...]:
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(counts):
        langs_by_family[family_by_lang.get(lang)].append(lang)
    return tuple(map(tuple, langs_by_family.values()))


def _one_vs_one_pairs(
    families: Sequence[LanguageFamily],
) -> list[tuple[LanguageFamily, LanguageFamily]]:
    """List each classifier's two classes: family pairs, then language pairs within each family."""
    lang_pairs = [
        ((a,), (b,)) for family in families for a, b in combinations(family, 2)
    ]
    return [*combinations(families, 2), *lang_pairs]


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Sample up to `size` distinct texts per language, with a 1-based row number in `place`."""
    # Downsample during the scan, so only slightly more rows than needed are shuffled and ranked.
    fractions = [(lang, (1.25 * size + 30) / count) for lang, count in counts.items()]
    fractions = create_small_table(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    scaled_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(
        1 << 53
    )
    sampled = lookup_join(labelled, fractions, "lang", "inner").filter(
        scaled_hash < F.col("share")
    )
    window = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    deduped = sampled.select("lang", "text").distinct()
    return deduped.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= size
    )


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of hashed 1- to 4-gram relative frequencies."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(" ", lowered, "   ", ""))
    letters = _LETTER_OR_SPACE[data]
    # Skipping n-grams that start with two spaces also excludes any that would span two texts.
    mask = (letters[:-3] != _SPACE) | (letters[1:-2] != _SPACE)
    ngrams = (
        letters[:-3] << 24 | letters[1:-2] << 16 | letters[2:-1] << 8 | letters[3:]
    )[mask]
    row_starts = offsets_to_row_indices(offsets)[:-3][mask] << _FEATURE_BITS
    flat_indices = np.empty((len(_NGRAM_HASH_MULTIPLIERS), len(ngrams)), np.int64)
    for length, multiplier in _NGRAM_HASH_MULTIPLIERS.items():
        hashed = (ngrams >> (32 - 8 * length)) * np.uint32(multiplier)
        np.add(row_starts, hashed >> (32 - _FEATURE_BITS), out=flat_indices[length - 1])
    counts = np.bincount(
        flat_indices.ravel(), minlength=len(texts) * _NUM_FEATURES
    ).astype(np.float32)
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _train(batches: Batches) -> Iterator[Columns]:
    """Fit one hinge-loss linear SVM by dual coordinate descent (Hsieh et al., ICML 2008).

    No intercept is fitted, because it would outweigh the few n-grams of a short text.
    """
    examples = {}
    for batch in slice_text_batches(batches, **_SLICE_OPTIONS):
        rows = batch.select(["lang", "place", "sign"]).to_pylist()
        for row, vector in zip(
            rows, _extract_ngram_features(batch["text"]), strict=True
        ):
            indices = np.flatnonzero(vector).astype(np.int32)
            examples[row["lang"], row["place"]] = indices, row["sign"] * vector[indices]
    examples = [examples[key] for key in sorted(examples)]

    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            unclipped_dual = duals[i] + 1 - float(weights[indices] @ values)
            step = min(max(unclipped_dual, 0.0), _SVM_COST) - duals[i]
            if step:
                weights[indices] += step * values
                duals[i] += step
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    yield {"contest": batch["contest"][:1], "weights": [weights.tobytes()]}


def _one_vs_one_vote(
    margins: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-voted class and a confidence score based on its smallest margin."""
    margin_matrix = np.full((len(margins), num_classes, num_classes), np.inf)
    i, j = np.triu_indices(num_classes, 1)
    margins = np.where(np.abs(margins) < _TIE_MARGIN, 0, margins)
    margin_matrix[:, i, j], margin_matrix[:, j, i] = margins, -margins
    predictions = (margin_matrix > 0).sum(axis=2).argmax(axis=1)
    min_margins = margin_matrix[np.arange(len(margin_matrix)), predictions].min(axis=1)
    return predictions, np.tanh(2 * np.maximum(min_margins, 0))
