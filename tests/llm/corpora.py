"""Small test corpora. All texts are synthetic and have no meaning."""

import random
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.storage.intermediate import create_small_table

Document = tuple[int | None, str | None]

# Syllables used to generate text that resembles each language.
SYLLABLES = {
    "en": "the and ing th wh ly ou er ea sh".split(),
    "de": "der und sch ung ei ch keit ü ß er".split(),
    "nl": "het een ij oo aa sch van ui en er".split(),
    "fr": "le eau é è ou ment que oi ç er".split(),
    "es": "el ción ñ os ado que ll í ue er".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """a anchor block bucket circle component_id content count digest dims
    dropped_lines hash ids kept kept_bytes key label line members n_lines n_shingles offset place
    pool rank removed_spans row salt score shard share start vector version weight""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return nulls, blanks, duplicate rows and ids, extreme ids, unusual characters and a huge text."""
    rng = random.Random(3)
    shared_text = "\n".join(random_text(rng, 30, lang) for lang in ("en", "fr", "ru"))
    duplicate = (20, random_text(rng, 60))
    return [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\r\n\x0b\x0c"),
            (5, "\n\n"),
            (6, "12 + 3.5!"),
        ],
        *[
            (7, "Ab"),
            (8, "aB"),
            (9, "É"),
            (10, "é"),
            (11, "a\x00b \U0001f600 İ\u00a0x\u2003 y"),
        ],
        *[
            (doc_id, shared_text)
            for doc_id in (-(2**63), -5, 12, 2**63 - 1, None, None)
        ],
        *[
            (13, shared_text.upper()),
            (14, f" {shared_text}\r\n{shared_text}\n"),
            (None, None),
            (None, "alone"),
        ],
        *[
            duplicate,
            duplicate,
            duplicate,
            (21, shared_text),
            (21, random_text(rng, 50)),
            (22, "=" * 9000),
        ],
        (
            23,
            "\n".join(
                [
                    random_text(rng, 150_000),
                    *["one line that is said again"] * 20_000,
                    shared_text,
                ]
            ),
        ),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_small_table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
