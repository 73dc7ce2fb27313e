"""Three-stage exact deduplication using only DataFrame operations.

1. Each task combines the identical texts it reads (map-side partial aggregation).
2. Partial results are shuffled by digest and salt, which spreads a hot key over many tasks.
3. The per-salt candidates, at most one per text and salt, are aggregated by digest.

Every stage includes the full text in its key, so a digest collision cannot merge different texts.
Group members stay partitioned by salt, so no single task has to process all duplicates of a text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.corpus import KeepPolicy, ascii_lower, text_or_empty
from txnrisk.operators.partitioning import shuffle_partitions

# Consecutive ids tend to be in the same file. Sharing a salt lets them be combined map-side.
_IDS_PER_SALT = 256

_MIN_SALTS = 256


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "first",
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents with identical normalised text.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest or largest id,
    depending on `keep`), `group_size`, `kept` and the `digest` of the normalised text.

    Null and empty texts form one group. Duplicate rows are each counted and share the same `kept`
    value. Non-null ids take precedence over null ids; a group with only null ids has a null
    `keep_id` and is kept. Other columns are ignored, and empty input returns no rows.
    """
    array_best, agg_best = {
        "first": (F.array_min, F.min),
        "last": (F.array_max, F.max),
    }[keep]
    num_salts = max(_MIN_SALTS, shuffle_partitions(docs.sparkSession))
    keyed_docs = docs.select(
        F.struct("doc_id").alias("member"),
        F.pmod(F.hash(F.expr(f"doc_id div {_IDS_PER_SALT}")), F.lit(num_salts)).alias(
            "salt"
        ),
        normalise(text_or_empty()).alias("content"),
    ).withColumn("digest", digest(F.col("content")))

    # Both branches below derive their values from `members`, so they share one scan and shuffle.
    salted_groups = (
        keyed_docs.groupBy("digest", "salt", "content")
        .agg(F.collect_list("member").alias("members"))
        .withColumn("winner", array_best("members.doc_id"))
        .withColumn("salt_group", F.struct("digest", "salt", "winner"))
    )
    content_window = Window.partitionBy("digest", "content")
    group_stats = salted_groups.select(
        "salt_group",
        agg_best("winner").over(content_window).alias("keep_id"),
        F.sum(F.size("members")).over(content_window).alias("group_size"),
    )
    members = salted_groups.select("salt_group", F.inline("members"))
    return members.join(group_stats, "salt_group").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("salt_group.digest").alias("digest"),
    )
