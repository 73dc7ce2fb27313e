"""Near-duplicate detection: fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a *bucket*, whose leader is its smallest id.
Near-duplicates share most of their buckets, so buckets are first merged into *candidate groups*
(the `circle` column), keyed by the smallest leader among the buckets that contain their own leader.
Each text is then shuffled once per group instead of once per bucket or candidate pair.

Each group is verified on full shingle sets within a task, which emits one edge per document rather
than all similar pairs. A group too large for one task is hash-partitioned into blocks, and each
document is co-located with the leader it shares the most bands with. This connects any number of
near-duplicates in linear work. Only documents that are still in different components, and share
enough shingles to be linked, are then compared across blocks, so no candidate is ever skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import lengths_to_offsets
from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.shingles import (
    band_keys,
    exact_overlaps,
    shingle_hashes,
    similarity_sketches,
)
from txnrisk.llm.workers import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    slice_text_batches,
)
from txnrisk.operators.components import connected_components
from txnrisk.operators.joins import lookup_join
from txnrisk.operators.partitioning import spread
from txnrisk.storage.intermediate import Materializer, materialize, scratch_tables

# Fixed weight added to each document's shingle count, to bound the number of documents per block.
_DOC_OVERHEAD_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for candidate generation.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. With the default bands, the false negative rate is about
    1 in 200,000 for a pair at exactly 75%, and 1 in 20 million at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 4


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 400_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Words are split on ASCII whitespace, with A to Z lower-cased. Returns one row per input row:
    `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` (whether the two
    ids are equal). `block_shingles` bounds task memory without losing any candidates.

    A text shorter than a shingle is treated as a single shingle. A null, empty or blank text has no
    shingles and is never linked. Rows that share an id form one document, which can be linked
    through any of their texts. A row with a null id is never linked, has a null component and is
    kept. Other columns are ignored, and an empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketch_fn = partial(_compute_sketches, similarity)
        schema = "doc_id long, n_shingles long, buckets array<long>"
        sketches = store(map_partitions(spread(texts, "doc_id"), sketch_fn, schema))
        labels = sketches.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )

        assignments = _assign_blocks(
            _build_candidate_groups(sketches, store), block_shingles, store
        )
        assigned_docs = store(assignments.join(texts, "doc_id"))
        block_texts = assigned_docs.selectExpr(
            "circle", "block", "doc_id AS label", "text"
        )
        labels = _merge(
            labels, _verify(block_texts, ["circle", "block"], similarity), store
        )

        unresolved = _filter_unresolved_groups(
            assigned_docs.filter("is_split"), labels, store
        )
        if not unresolved.isEmpty():
            block_pairs = _build_block_pairs(
                _filter_linkable_members(unresolved, similarity, store),
                block_shingles,
                store,
            )
            labels = _merge(
                labels,
                _verify(block_pairs, ["circle", "low", "high"], similarity),
                store,
            )

        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(labels.withColumn("kept", is_canonical), "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` marks as `kept`, with all their columns."""
    duplicate_ids = (
        near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_candidate_groups(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return group members: `circle` (group id), `doc_id`, `weight` and `mate` (closest leader)."""
    doc_buckets = sketches.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id",
        f"n_shingles + {_DOC_OVERHEAD_WEIGHT} AS weight",
        "explode(buckets) AS bucket",
    )
    bucket_leaders = store(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter("leader < last")
        .drop("last")
    )
    doc_leaders = store(
        lookup_join(doc_buckets, bucket_leaders, "bucket", "inner")
        .groupBy("doc_id", "leader")
        .agg(F.count("*").alias("bands"), F.max("weight").alias("weight"))
    )
    group_ids = doc_leaders.groupBy("doc_id").agg(F.min("leader").alias("circle"))
    group_ids = store(group_ids.withColumnRenamed("doc_id", "leader"))
    closest_leader = F.expr("min_by(leader, (leader = doc_id, -bands, leader))").alias(
        "mate"
    )
    members = lookup_join(doc_leaders, group_ids, "leader", "inner").groupBy(
        "circle", "doc_id"
    )
    return store(members.agg(closest_leader, F.max("weight").alias("weight")))


def _assign_blocks(
    members: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Assign members and closest leaders to blocks: `circle`, `block`, `doc_id`, `is_split`."""
    block_counts = members.groupBy("circle").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    assignments = lookup_join(
        members, store(block_counts.filter("blocks > 1")), "circle"
    ).select(
        "circle",
        _block_id(F.coalesce("blocks", F.lit(1))).alias("block"),
        F.col("blocks").isNotNull().alias("is_split"),
        F.array("doc_id", "mate").alias("doc_id"),
    )
    return assignments.withColumn("doc_id", F.explode("doc_id")).distinct()


def _filter_unresolved_groups(
    assigned_docs: DataFrame, labels: DataFrame, store: Materializer
) -> DataFrame:
    """Return members of groups that span multiple components, with the component id as `label`."""
    if assigned_docs.isEmpty():
        return assigned_docs
    doc_labels = labels.selectExpr("doc_id", "component_id AS label").distinct()
    members = store(
        assigned_docs.select("circle", "doc_id", "text")
        .join(doc_labels, "doc_id")
        .distinct()
    )
    groups = members.groupBy("circle").agg(
        (F.min("label") < F.max("label")).alias("divided")
    )
    return lookup_join(
        members, store(groups.filter("divided").select("circle")), "circle", "inner"
    )


def _filter_linkable_members(
    members: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Keep members that share enough shingles with other components to reach the threshold.

    This avoids quadratic work when many documents quote the same passage.
    """
    members = members.withColumn("version", F.hash("text"))
    texts = members.select("doc_id", "version", "label", "text").distinct()
    schema = "doc_id long, version int, label long, shingles array<long>"
    shingle_sets = store(
        map_partitions(texts, partial(_compute_shingle_sets, similarity), schema)
    )
    doc_shingles = shingle_sets.selectExpr(
        "doc_id",
        "version",
        "label",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    shingles = doc_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("shared")
    )
    candidates = (
        lookup_join(
            doc_shingles,
            store(shingles.filter("shared").select("shingle")),
            "shingle",
            "inner",
        )
        .groupBy("doc_id", "version", "size")
        .count()
        .filter(100 * F.col("count") >= similarity.percent * F.col("size").cast("long"))
        .selectExpr("doc_id", "version", f"size + {_DOC_OVERHEAD_WEIGHT} AS weight")
    )
    return store(members.join(candidates, ["doc_id", "version"]))


def _build_block_pairs(
    members: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Replicate members to block pairs (`low`, `high`) so all components of a group are compared.

    A group's largest component gets dedicated blocks, which need not be compared with each other.
    """
    weights = members.groupBy("circle", "label").agg(F.sum("weight").alias("weight"))
    block_weight = block_shingles / 2
    plans = weights.groupBy("circle").agg(
        F.max_by("label", F.struct("weight", "label")).alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("largest_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "other_blocks"
        ),
    )
    planned = lookup_join(
        members, store(plans.filter("other_blocks > 0")), "circle", "inner"
    )

    in_largest = F.col("label") == F.col("largest")
    other_blocks = F.col("other_blocks")
    largest_blocks = F.col("largest_blocks")
    block = F.when(in_largest, other_blocks + _block_id(largest_blocks)).otherwise(
        _block_id(other_blocks)
    )
    n_pairs = F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks)
    replicated = planned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_pairs - 1))
    )
    low = F.least(block, "partner")
    high = F.greatest(block, "partner")
    return replicated.select(
        "circle", low.alias("low"), high.alias("high"), "label", "text"
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _verify(
    texts: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Group by `keys` and return edges (`a`, `b`) connecting the labels of similar texts."""
    return map_groups(
        texts, keys, partial(_find_spanning_edges, similarity), "a long, b long"
    )


def _merge(labels: DataFrame, edges: DataFrame, store: Materializer) -> DataFrame:
    """Merge the components connected by `edges`, relabelling them with their smallest id."""
    edges = store(edges)
    if edges.isEmpty():
        return labels
    components = connected_components(edges)
    min_ids = store(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    id_mapping = lookup_join(components, min_ids, "component").selectExpr(
        "node AS component_id", "smallest"
    )
    joined = lookup_join(labels, store(id_mapping), "component_id")
    return store(
        joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, component_id) AS component_id"
        )
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    n_bins = similarity.bands * similarity.band_width
    for batch in slice_text_batches(batches, row_bytes=n_bins):
        hashes, offsets = shingle_hashes(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        keys = band_keys(
            similarity_sketches(hashes, offsets, n_bins), similarity.bands
        )[sizes > 0]
        buckets = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes > 0) * similarity.bands, keys.ravel()
        )
        yield {"doc_id": batch["doc_id"], "n_shingles": sizes, "buckets": buckets}


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        hashes, offsets = shingle_hashes(batch["text"], similarity.shingle_words)
        columns = {name: batch[name] for name in ("doc_id", "version", "label")}
        yield columns | {
            "shingles": pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
        }


def _find_spanning_edges(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    """Yield edges linking each label in a block to the smallest one in its connected component."""
    rows = set()
    for batch in batches:
        text_bytes = batch["text"].cast(pa.large_binary())
        rows.update(
            zip(batch["label"].to_pylist(), text_bytes.to_pylist(), strict=True)
        )
    labels, texts = zip(*sorted(rows), strict=True)
    texts = pa.array(texts, pa.large_binary()).view(pa.large_string())
    overlaps = exact_overlaps(texts, similarity.shingle_words).astype(np.int64)
    unions = overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
    adjacency = (100 * overlaps >= similarity.percent * unions) & (overlaps > 0)

    labels, roots = np.array(labels), np.full(len(labels), -1)
    for root in range(len(labels)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    has_edge = labels[roots] != labels
    yield {"a": labels[roots][has_edge], "b": labels[has_edge]}
