"""Approximate nearest neighbour search by cosine similarity over a sharded graph index.

Vectors are hash-partitioned by id and value into bounded-size shards, so a hot vector or a dense
region is spread across all of them. Each shard gets a robust-pruned graph. Queries are replicated
to every shard in bounded-size blocks, and the beam search candidates are scored exactly and merged.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import concat_ranges
from txnrisk.llm.vector_graph import NO_NODE, build_graph, search_graph
from txnrisk.llm.workers import Batches, Columns, map_groups, ship_library
from txnrisk.operators.joins import lookup_join
from txnrisk.storage.intermediate import materialize

_NODE_SCHEMA = """dims int, shard long, node int, vector array<double>, vec_ids array<long>,
    neighbours array<int>"""
_RESULT_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})

# Candidates are scored for this many queries at a time.
_QUERY_BATCH_SIZE = 256

# Upper bound on the floating-point difference in a cosine caused by summation order.
_ROUNDING_TOLERANCE = 1e-12

# Takes a shard's vectors and graph; returns a function mapping each query to candidate nodes.
_CandidateFinder = Callable[
    [np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class GraphIndex:
    """A graph index stored as a DataFrame with one row per node. Write out `nodes` to save it."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 8192,
        degree: int = 32,
        beam: int = 64,
        alpha: float = 1.2,
    ) -> "GraphIndex":
        """Build an index from the `vec_id` and `embedding` columns.

        Greedy searches of width `beam` find candidate neighbours, and pruning relaxed by `alpha`
        keeps up to `degree` of them. Rows with a null id are excluded, as are vectors that are
        null, zero or contain a null or non-finite component. Identical vectors in a shard share a
        node, and duplicate rows count once. Vectors are sharded separately for each
        dimensionality. Other columns are ignored.
        """
        sharded, _ = _assign_partitions(
            _filter_valid_vectors(vectors), shard_rows, "shard"
        )
        build_fn = partial(_build_shard_graph, degree, beam, alpha)
        return cls(
            materialize(
                map_groups(sharded, ["dims", "shard"], build_fn, _NODE_SCHEMA),
                "graph-index",
            )
        )

    def search(
        self, queries: DataFrame, k: int = 5, beam: int = 96, block_rows: int = 8192
    ) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours, excluding its own id.

        Queries use the same columns and validity rules as the indexed rows, and are compared only
        with vectors of the same dimensionality. Returns `query_id`, `rank` (1-based), `vec_id` and
        `score`, the double-precision cosine similarity of the original vectors. Ties go to the
        smaller id. If a query has fewer than `k` candidates, all are returned; if it has none, it
        produces no rows. Queries with the same id share one ranking.
        """
        return self._nearest(
            queries, k, partial(_beam_search_finder, max(beam, k + 1)), block_rows
        )

    def recall(
        self, queries: DataFrame, k: int = 5, beam: int = 96, block_rows: int = 8192
    ) -> float | None:
        """Compute the recall@k of `search` with the given `beam` width.

        Ground truth comes from a brute-force search of every shard. A result that ties with the
        last true neighbour counts as a hit. Returns None if there are no true neighbours.
        """
        ground_truth = self._nearest(
            queries, k, partial(_brute_force_finder, k + 1), block_rows
        )
        thresholds = ground_truth.groupBy("query_id").agg(
            F.min("score").alias("bar"), F.count("*").alias("due")
        )
        results = self.search(queries, k, beam, block_rows).groupBy("query_id")
        joined = thresholds.join(
            results.agg(F.collect_list("score").alias("scores")), "query_id", "left"
        )
        hits = F.array_size(
            F.filter(
                "scores", lambda score: score >= F.col("bar") - _ROUNDING_TOLERANCE
            )
        )
        return joined.agg(F.sum(F.coalesce(hits, F.lit(0))) / F.sum("due")).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, finder: _CandidateFinder, block_rows: int
    ) -> DataFrame:
        """Cogroup each query block with each shard and rank the candidates from `finder`."""
        queries, block_counts = _assign_partitions(
            _filter_valid_vectors(queries).distinct(), block_rows, "block"
        )
        shard_counts = self.nodes.groupBy("dims").agg(
            (F.max("shard") + 1).alias("parts")
        )
        replicated_queries = _replicate_to_partitions(
            queries, materialize(shard_counts, "shard-counts"), "shard"
        )
        replicated_nodes = _replicate_to_partitions(self.nodes, block_counts, "block")

        def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(nodes, query_block, k, finder)

        ship_library()
        keys = ["dims", "shard", "block"]
        cogrouped = replicated_nodes.groupBy(*keys).cogroup(
            replicated_queries.groupBy(*keys)
        )
        candidates = cogrouped.applyInArrow(
            search_block, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(embedding AS array<double>) AS vector",
        "size(embedding) AS dims",
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _assign_partitions(
    df: DataFrame, target_rows: int, col_name: str
) -> tuple[DataFrame, DataFrame]:
    """Add partition ids in `col_name`, about `target_rows` each. Also return `parts` per `dims`."""
    counts = df.groupBy("dims").agg(F.ceil(F.count("*") / target_rows).alias("parts"))
    counts = materialize(counts, f"{col_name}-counts")
    partition_id = F.pmod(F.xxhash64("vec_id", "vector"), "parts")
    return (
        lookup_join(df, counts, "dims", "inner")
        .withColumn(col_name, partition_id)
        .drop("parts"),
        counts,
    )


def _replicate_to_partitions(
    df: DataFrame, counts: DataFrame, col_name: str
) -> DataFrame:
    """Replicate each row to every partition that `counts` specifies for its dimensionality."""
    partition_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        lookup_join(df, counts, "dims", "inner")
        .withColumn(col_name, partition_ids)
        .drop("parts")
    )


def _build_shard_graph(
    degree: int, beam: int, alpha: float, batches: Batches
) -> Iterator[Columns]:
    ids_by_vector = defaultdict(set)
    for batch in batches:
        for vector, vec_id in zip(
            _to_matrix(batch["vector"]), batch["vec_id"].tolist(), strict=True
        ):
            ids_by_vector[vector.tobytes()].add(vec_id)
    vector_keys = sorted(ids_by_vector)
    vectors = np.frombuffer(b"".join(vector_keys)).reshape(len(vector_keys), -1)
    points = _l2_normalise(vectors)

    # Put the most central point first, as it is the search entry point; order the rest randomly.
    sort_keys = np.random.default_rng(0).random(len(points))
    sort_keys[np.argmax(points @ points.mean(axis=0))] = -1
    order = np.argsort(sort_keys)
    yield {
        "dims": pa.repeat(batch["dims"][0], len(order)),
        "shard": pa.repeat(batch["shard"][0], len(order)),
        "node": np.arange(len(order)),
        "vector": list(vectors[order]),
        "vec_ids": [sorted(ids_by_vector[vector_keys[i]]) for i in order],
        "neighbours": list(build_graph(points[order], degree, beam, alpha)),
    }


def _beam_search_finder(beam: int, vectors: np.ndarray, graph: np.ndarray) -> Callable:
    points = _l2_normalise(vectors)
    return lambda queries: search_graph(points, graph, _l2_normalise(queries), beam)


def _brute_force_finder(count: int, vectors: np.ndarray, graph: np.ndarray) -> Callable:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    count = min(count, len(unit_vectors))
    return lambda queries: np.argpartition(queries @ unit_vectors.T, -count, axis=1)[
        :, -count:
    ]


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, finder: _CandidateFinder
) -> pa.Table:
    """Score the candidates from `finder` exactly and return the top `k` rows per query."""
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _rescale(_to_matrix(nodes["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    find_candidates = finder(vectors, _to_matrix(nodes["neighbours"]))
    # A node's rows tie on score, so keep its k smallest ids plus one in case the query's is there.
    node_vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)

    results = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_vectors = _rescale(_to_matrix(batch["vector"]))
        candidates = find_candidates(query_vectors)
        dot_products = np.column_stack(
            [(vectors[column] * query_vectors).sum(axis=1) for column in candidates.T]
        )
        scores = dot_products / (
            norms[candidates] * np.linalg.norm(query_vectors, axis=1, keepdims=True)
        )
        results.append(
            _top_k_rows(batch["vec_id"].to_numpy(), candidates, scores, node_vec_ids, k)
        )
    return pa.concat_tables(results)


def _top_k_rows(
    query_ids: np.ndarray,
    candidates: np.ndarray,
    scores: np.ndarray,
    node_vec_ids: pa.ListArray,
    k: int,
) -> pa.Table:
    """Expand scored nodes to vector ids and keep the top `k` per query, excluding self-matches."""
    query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
    ids = node_vec_ids.take(candidates[query_idx, candidate_idx])
    parent_idx = ids.value_parent_indices().to_numpy()
    ids = ids.flatten().to_numpy()
    query_idx, scores = (
        query_idx[parent_idx],
        scores[query_idx, candidate_idx][parent_idx],
    )

    order = np.lexsort((ids, -scores, query_idx))
    order = order[ids[order] != query_ids[query_idx[order]]]
    _, starts, counts = np.unique(
        query_idx[order], return_index=True, return_counts=True
    )
    top_k = order[concat_ranges(starts, np.minimum(counts, k))]
    return pa.table(
        [query_ids[query_idx[top_k]], ids[top_k], scores[top_k]], schema=_RESULT_SCHEMA
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid overflow or underflow when squaring. Preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
