"""Connected components of a graph stored as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.groups import Lookup, lookup_join
from factorloom.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to the smallest id in its component, given edges from ``doc_id`` to a smaller ``other_id``.

    The result has one edge per connected document, excluding component roots. In each iteration a document takes its
    smallest neighbour as parent, its parent edge is shortcut to the grandparent, and its other edges are redirected
    to the parents of both endpoints (Liu and Tarjan, 2019). A chain therefore converges in O(log n) iterations.
    """
    edges = checkpoint(edges.select("doc_id", "other_id").distinct())
    while True:
        parents = Lookup.of(
            edges.groupBy("doc_id").agg(F.min("other_id").alias("parent"))
        )
        other_parents = parents.select("doc_id AS other_id", "parent AS other_parent")
        edges_with_parents = lookup_join(
            lookup_join(edges, parents, ["doc_id"]), other_parents, ["other_id"]
        )
        src = F.expr("IF(other_id = parent, doc_id, parent)")
        dst = F.coalesce("other_parent", "other_id")
        changed = F.expr("other_id != parent OR other_parent IS NOT NULL")
        updated_edges = checkpoint(
            edges_with_parents.where(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("doc_id"),
                F.least(src, dst).alias("other_id"),
            )
            .agg(F.bool_or(changed).alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if not updated_edges.where("moved").count():
            return edges
