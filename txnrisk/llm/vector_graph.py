"""Approximate nearest neighbour graph index over the unit vectors of one shard.

Implements the Vamana graph of Subramanya et al., "DiskANN", NeurIPS 2019. Points are inserted in
batches of increasing size, so every step is vectorized across many searches. A graph is a matrix
with one adjacency list per row, padded with `NO_NODE`. Node 0 is the search entry point.
"""

import numpy as np

from txnrisk.llm.arrays import group_start_mask, concat_ranges

NO_NODE = -1

_COMPONENTS_PER_BATCH = 1 << 14

# During construction, a node may reach this multiple of the final degree before it is pruned.
_DEGREE_SLACK_FACTOR = 1.5

# Sentinel for an empty beam slot: sorts last, unpacks to `NO_NODE`, and has no unexpanded flag.
_EMPTY_ENTRY = np.iinfo(np.int64).max - 1


def build_graph(
    points: np.ndarray, max_degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Connect each point to at most `max_degree` diverse neighbours, plus the next point.

    The extra edges form a ring, so every point stays reachable after pruning.
    """
    graph = np.full(
        (len(points), int(_DEGREE_SLACK_FACTOR * max_degree)), NO_NODE, np.int32
    )
    inserted = 1
    while inserted < len(points):
        new_nodes = np.arange(
            inserted,
            min(len(points), inserted + min(1 + inserted // 4, _batch_size(points))),
        )
        _, paths = _beam_search(points, graph, points[new_nodes], beam)
        graph[new_nodes, :max_degree] = _prune_neighbours(
            points, new_nodes, paths, max_degree, alpha
        )
        nodes, candidates = _collect_reverse_edges(graph, new_nodes)
        graph[nodes] = _prune_if_over_capacity(
            points, nodes, candidates, graph.shape[1], max_degree, alpha
        )
        inserted += len(new_nodes)
    graph = _prune_if_over_capacity(
        points, np.arange(len(points)), graph, max_degree, max_degree, alpha
    )
    ring_edges = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    ring_edges[(graph == ring_edges).any(axis=1)] = NO_NODE
    return np.hstack([graph, ring_edges])


def search_graph(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the `beam` nearest nodes found by beam search for each query, nearest first."""
    batch_size = _batch_size(points)
    batches = (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    )
    return np.vstack([_beam_search(points, graph, batch, beam)[0] for batch in batches])


def _batch_size(points: np.ndarray) -> int:
    return int(np.clip(_COMPONENTS_PER_BATCH // points.shape[1], 16, 256))


def _beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly expand each query's nearest unexpanded node. Return the beams and search paths."""
    beams = np.full((len(queries), beam_width + graph.shape[1]), _EMPTY_ENTRY)
    beams[:, 0] = _pack_beam_entries(queries @ points[0], 0)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, [0, NO_NODE]] = True
    rows = np.arange(len(queries))

    paths = []
    while (unexpanded := beams[:, :beam_width] & 1).any():
        slots = unexpanded.argmax(axis=1)
        expanded = _unpack_node_ids(beams[rows, slots])
        paths.append(np.where(unexpanded[rows, slots], expanded, NO_NODE))
        beams[rows, slots] &= ~1

        # A finished search re-expands its nearest node, which has no unvisited neighbours.
        neighbours = graph[expanded]
        flat_indices = neighbours + rows[:, None] * visited.shape[1]
        unvisited = np.flatnonzero(~visited.take(flat_indices))
        visited.put(flat_indices.take(unvisited), True)
        nodes = neighbours.take(unvisited)
        query_indices = unvisited // graph.shape[1]
        similarities = np.einsum(
            "ij,ij->i", points.take(nodes, axis=0), queries.take(query_indices, axis=0)
        )

        beams[:, beam_width:] = _EMPTY_ENTRY
        beams.put(
            unvisited + (query_indices + 1) * beam_width,
            _pack_beam_entries(similarities, nodes),
        )
        beams.sort(axis=1)
    return _unpack_node_ids(beams[:, :beam_width]), np.column_stack(paths)


def _pack_beam_entries(similarities: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Pack distance, node id and an unexpanded flag into an int64, so one sort merges a beam.

    Positive floats sort in the same order as their bit patterns.
    """
    return (
        (2 - similarities).astype(np.float32).view(np.int32).astype(np.int64) << 32
        | nodes << 1
        | 1
    )


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _prune_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping occluded candidates (RobustPrune).

    A candidate is occluded if a selected neighbour is closer to it than the node is. Remaining
    slots are filled with candidates to which no selected neighbour is `alpha` times closer.
    """
    rows = np.arange(len(nodes))
    vectors = points.take(candidates, axis=0)
    distances = np.maximum(1 - (vectors @ points[nodes, :, None])[:, :, 0], 0)
    similarities = vectors @ vectors.transpose(0, 2, 1)
    available = candidates != NO_NODE
    dist_to_selected = np.full_like(distances, np.inf)

    selected = np.full((len(nodes), max_degree), NO_NODE, np.int32)
    for slot in range(max_degree):
        # Cosine distance is half the squared Euclidean distance here, and never exceeds 2.
        available &= distances < alpha**2 * dist_to_selected
        costs = np.where(
            available, distances + 4 * (distances >= dist_to_selected), np.inf
        )
        best = costs.argmin(axis=1)
        selected[:, slot] = np.where(
            available[rows, best], candidates[rows, best], NO_NODE
        )
        available[rows, best] = False
        np.minimum(dist_to_selected, 1 - similarities[rows, best], out=dist_to_selected)
    return selected


def _collect_reverse_edges(
    graph: np.ndarray, new_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbours of `new_nodes` and their adjacency lists with reverse edges appended."""
    targets = graph[new_nodes].ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == NO_NODE) :]
    sources = new_nodes[order // graph.shape[1]]
    targets = targets[order]
    nodes, counts = np.unique(targets, return_counts=True)
    reverse_edges = np.full((len(nodes), counts.max()), NO_NODE, np.int32)
    reverse_edges[
        np.cumsum(group_start_mask(targets)) - 1,
        concat_ranges(np.zeros_like(counts), counts),
    ] = sources
    return nodes, np.hstack([graph[nodes], reverse_edges])


def _prune_if_over_capacity(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    capacity: int,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Return `capacity` slots per node: all candidates if they fit, else pruned to `max_degree`."""
    candidates = np.sort(candidates, axis=1)[:, ::-1]
    counts = (candidates != NO_NODE).sum(axis=1)
    edges = np.where(counts[:, None] <= capacity, candidates[:, :capacity], NO_NODE)
    over_capacity = np.argsort(counts, kind="stable")[
        np.count_nonzero(counts <= capacity) :
    ]
    for start in range(0, len(over_capacity), _batch_size(points)):
        rows = over_capacity[start : start + _batch_size(points)]
        max_count = counts[rows[-1]]
        edges[rows, :max_degree] = _prune_neighbours(
            points, nodes[rows], candidates[rows, :max_count], max_degree, alpha
        )
    return edges
