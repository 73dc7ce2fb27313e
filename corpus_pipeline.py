"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized to shared storage, so losing an
executor recomputes at most part of one stage. All stages except the last preserve the input
columns; stages that remove text also update `n_chars`. Empty input produces empty output, and
extra columns pass through regardless of their names.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.jobs import EOS_TOKEN_ID, PACKING_TOKENIZER_FILE, read_documents
from txnrisk.llm.language import LanguageModel
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.near_dedup import drop_near_duplicates
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.substring_dedup import remove_repeated_passages
from txnrisk.llm.tokens import vocabulary_path
from txnrisk.storage.intermediate import materialize, scratch_tables

# Below this score, the top language is too close to the runner-up to be reliable.
MIN_LANGUAGE_SCORE = 0.2


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to documents written in one of the corpus's labelled languages.

    Drops texts that are null, contain no letters or match no language. A null label or id does not
    exclude a row, and duplicate rows get the same result. A corpus with no labels yields no rows.
    """
    prediction = LanguageModel.fit(docs).predict(F.col("text"))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them only in the last.

    All rows are retained, even if their text becomes empty. Rows with a null text or id are
    unchanged, and duplicate rows count as one document.
    """
    return _apply_text_transform(docs, partial(drop_repeated_lines, keep="last"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Rows with no words or a null id are not grouped and are always retained. Duplicate rows are
    either all retained or all dropped.
    """
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 100 or more bytes seen earlier, respecting character boundaries.

    All rows are retained, even if their text becomes empty. Rows with a null text or id are
    unchanged, and duplicate rows count as one document.
    """
    return _apply_text_transform(docs, remove_repeated_passages)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, returning one row per segment.

    A null or empty text becomes a single EOS token. Duplicate rows and rows with a null id are
    packed like any other.
    """
    segments_df = pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return segments_df.drop("loss_mask", "loss_tokens").withColumn(
        "ids_crc32", F.crc32("ids")
    )


PIPELINE_STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = PIPELINE_STAGES
    with scratch_tables(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update `text` and `n_chars` using `transform`, discarding any columns it adds."""
    passthrough_struct = F.struct(docs.drop("text")["*"]).alias("row")
    transformed_df = transform(docs.select("doc_id", "text", passthrough_struct))
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return transformed_df.select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )
