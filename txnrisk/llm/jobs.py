"""Jobs that run each operator on a full table with production settings.

Each job reads `documents`, `pages` or `embeddings` from the `tables` directory. Large outputs are
summarised as counts and digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.byte_bpe import ByteBpe
from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.exact_dedup import find_exact_duplicates, sha256
from txnrisk.llm.html_text import extract_main_text
from txnrisk.llm.language import LanguageModel
from txnrisk.llm.license_templates import BASE_PHRASES
from txnrisk.llm.licenses import LicenseIndex
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.near_dedup import near_duplicates
from txnrisk.llm.neighbours import GraphIndex
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.substring_dedup import remove_repeated_passages
from txnrisk.llm.tokens import vocabulary_path
from txnrisk.operators.partitioning import spread

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, excluding the `held_out` third from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, tables).withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    predictions = spread(docs, "doc_id").withColumn(
        "language", model.predict(F.col("text"))
    )
    return predictions.select(
        "doc_id", "held_out", "language.lang_pred", "language.score"
    )


def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate documents at a 75% similarity threshold on five-word shingles."""
    return near_duplicates(read_documents(spark, tables))


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the last one."""
    return drop_repeated_lines(read_documents(spark, tables), keep="last").select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        sha256(text_or_empty()).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = spread(spark.read.parquet(f"{tables}/pages.parquet"), "page_id")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licences in each document and locate matches of the three base phrases."""
    docs = spread(read_documents(spark, tables), "doc_id")
    scanned = docs.select(
        "doc_id", LicenseIndex.fit(docs).scan(F.col("text")).alias("scan")
    )
    matches = F.col("scan.matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return scanned.select(
        "doc_id",
        "scan.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def sequence_packing(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER_FILE, tokenizers)
    return pack_documents(
        read_documents(spark, tables), tokenizer_path, EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the last of each group as kept."""
    groups = find_exact_duplicates(read_documents(spark, tables), keep="last")
    return groups.withColumnRenamed("digest", "text_sha256")


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both results."""
    tokenizer = ByteBpe.from_ranks(vocabulary_path(BPE_RANKS_FILE, tokenizers))
    docs = spread(read_documents(spark, tables), "doc_id")
    ids = F.col("tokens.ids")
    return docs.select(
        "doc_id", tokenizer.encode(F.col("text")).alias("tokens")
    ).select(
        "doc_id",
        "tokens.n_tokens",
        sha256(ids).alias("ids_sha256"),
        sha256(tokenizer.decode_bytes(ids)).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each with an id divisible by 50."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    return GraphIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def suffix_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, keeping the first occurrence."""
    n_removed = F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_passages(read_documents(spark, tables)).select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha256(F.col("kept_bytes")).alias("kept_sha256"),
    )


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read `<tables>/documents.parquet`, a file or a folder."""
    return spark.read.parquet(f"{tables}/documents.parquet")
