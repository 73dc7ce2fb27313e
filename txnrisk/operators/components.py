"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. Each
iteration labels every node with a nearby low-ranked node, under a random ranking, and drops edges
whose endpoints share a label. The graph shrinks geometrically, so even a long chain converges in a
logarithmic number of iterations. The edges of a high-degree node only go through aggregations and
lookup joins, so they are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import lookup_join
from txnrisk.storage.intermediate import materialize

# Reusing a ranking lets a high-degree node propagate a low-ranked label to all its neighbours,
# while long chains need periodic reseeding to contract quickly.
_STEPS_PER_RANKING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given undirected `edges` with non-null `a` and `b`.

    A component is identified by one of its nodes. A node with only a self-loop forms a singleton
    component. `edges` is read several times, so it should be materialized.
    """
    label_history = []
    while not label_history or not edges.isEmpty():
        seed = len(label_history) // _STEPS_PER_RANKING
        labels = materialize(_assign_component_labels(edges, seed), "node-names")
        label_history.append(labels)
        edges = materialize(_contract_edges(edges, labels), "links")

    # Compose the label mappings in reverse order to keep all but the last join small.
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        label_lookup = final_labels.selectExpr("node AS name", "name AS final_name")
        joined = lookup_join(labels, label_lookup, "name")
        final_labels = materialize(
            joined.selectExpr("node", "coalesce(final_name, name) AS name"),
            "node-names",
        )
    return final_labels.withColumnRenamed("name", "component")


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a label (`name`) by taking two hops to the lowest-ranked neighbour.

    A node counts as its own neighbour.
    """
    min_endpoint = f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower_end"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
    min_neighbour = F.expr(f"min_by(lower_end, xxhash64({seed}, lower_end)) AS lowest")
    first_hop = materialize(candidates.groupBy("node").agg(min_neighbour), "node-moves")
    second_hop = first_hop.selectExpr("node AS lowest", "lowest AS name")
    return lookup_join(first_hop, second_hop, "lowest", "inner").select("node", "name")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        endpoint_labels = labels.selectExpr(
            f"node AS {endpoint}", f"name AS new_{endpoint}"
        )
        relabelled = lookup_join(
            relabelled, endpoint_labels, endpoint, "inner", key_source=edges
        )
    return (
        relabelled.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
