"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.partitioning import spread

# Which duplicate to keep: the one with the smallest id ("first") or the largest ("last").
KeepPolicy = Literal["first", "last"]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once per row.

    Spark re-evaluates expressions inside a higher-order function for every array element. Splitting
    or casting text there costs the text length times the number of lines or spans.
    """
    return F.transform(F.array(expr), lambda value: func(value))[0]


def select_versioned_docs(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `version` and `text` for documents with a non-null id.

    `version` is a hash of the text. It prevents offsets computed for one text from being applied to
    a different text with the same id.
    """
    versioned_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.hash(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
    )
    return spread(versioned_docs, "doc_id")


def join_array_column(docs: DataFrame, results: DataFrame, col_name: str) -> DataFrame:
    """Left-join the array column `col_name` from `results` onto `docs`.

    `results` is a materialised table with one row per `doc_id` and `version`. Unmatched documents
    get an empty array.
    """
    docs = docs.drop(col_name)
    join_condition = [
        docs["doc_id"] == results["doc_id"],
        F.hash(text_or_empty()) == results["version"],
    ]
    array_col = F.coalesce(results[col_name], F.array()).alias(col_name)
    # Force a sort-merge join: the results grow with the corpus and are 20x larger in memory than
    # the stored size that the planner uses to decide whether to broadcast them.
    return docs.join(results.hint("merge"), join_condition, "left").select(
        docs["*"], array_col
    )
