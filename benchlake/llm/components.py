"""Connected components of a document graph, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from benchlake.operators.joins import hot_key_join
from benchlake.session import release, stage_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for each node connected to a smaller ID, given `edges` (high, low) with high > low.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent and all other
    edges to the parents of their endpoints, until every component is a star (Liu and Tarjan, 2019). The edge count
    never grows, and the length of a chain halves with each iteration.
    """
    edges, num_changed = stage_and_count(edges, "true")
    while num_changed:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        joined = hot_key_join(
            edges.select("high", "low"),
            parents.toDF("low", "low_parent"),
            ["low"],
            ["high"],
            "left",
        )
        joined = hot_key_join(joined, parents, ["high"], ["low"], sized_by=edges)
        src = expr("if(low = parent, high, parent)")
        dst = coalesce("low_parent", "low")
        endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
        changed = expr("bool_or(low != parent OR low_parent IS NOT NULL) AS moved")
        previous_edges = edges
        edges, num_changed = stage_and_count(
            joined.where(src != dst).groupBy(*endpoints).agg(changed), "moved"
        )
        release(previous_edges)
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))
