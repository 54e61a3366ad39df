"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.session import ScratchSpace, store_result

# Two passes with the same node ordering fully contract any star graph; reordering on every pass would only halve it.
PASSES_PER_ORDERING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the lowest
    hash, and the edges are remapped to the merged nodes. The graph shrinks by a constant factor per pass, so even a
    long chain takes a logarithmic number of passes. Each pass is materialised, which truncates the lineage and lets the
    job survive executor loss. Both sides of every join are freshly shuffled, so Spark can split the skewed partition
    of a high-degree node.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings = []
        remaining_edges = scratch.store(_symmetrize_edges(edges.filter("a <> b")))
        for iteration in count():
            if remaining_edges.isEmpty():
                break
            node_hash, neighbour_hash = (
                f"xxhash64({endpoint}, {iteration // PASSES_PER_ORDERING})"
                for endpoint in "ab"
            )
            representative = F.expr(
                f"if(min({neighbour_hash}) < {node_hash}, min_by(b, {neighbour_hash}), a)"
            )
            mapping = scratch.store(
                remaining_edges.groupBy("a")
                .agg(representative)
                .toDF("node", "component")
            )
            mappings.append(mapping)
            contracted_edges = (
                remaining_edges.filter("a < b")
                .join(mapping.toDF("a", "new_a"), "a")
                .join(mapping.toDF("b", "new_b"), "b")
                .selectExpr("new_a AS a", "new_b AS b")
            )
            remaining_edges = scratch.store(
                _symmetrize_edges(contracted_edges.filter("a <> b"))
            )

        # Compose the mappings in reverse order, starting with the last and smallest one.
        labels = (
            mappings.pop() if mappings else remaining_edges.toDF("node", "component")
        )
        for mapping in reversed(mappings):
            joined_df = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            )
            labels = joined_df.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return store_result(labels)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    ).distinct()
    return distinct_edges.selectExpr("stack(2, low, high, high, low) AS (a, b)")
