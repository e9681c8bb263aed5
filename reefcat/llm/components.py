"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcat.llm.staging import staged


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` for every vertex that has an edge; component is its smallest vertex.

    Alternates two rewirings that keep the components: every larger neighbour of a vertex moves to
    the vertex's smallest neighbour, then every smaller one does. Each pass is aggregations by
    minimum and joins, so a vertex with very many edges is combined before it is shuffled. After a
    number of passes that grows with the logarithm of the vertex count, all edges point at the
    smallest vertex. Edges with a null end and loops are ignored.
    """
    edges = staged(_ordered(edges.select(F.col(left).alias("u"), F.col(right).alias("v"))), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        least = least.select("v", F.least("v", "m").alias("m"))
        large = _ordered(edges.join(least, "v").select("u", F.col("m").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(_ordered(moved.unionByName(low.withColumnRenamed("m", "v"))), "edges")
        # Done when every vertex has one edge and no vertex with an edge up has one down.
        forks = edges.groupBy("u").count().where("count > 1").select("u")
        chains = edges.join(edges.select(F.col("v").alias("u")).distinct(), "u", "left_semi").select("u")
        if forks.unionByName(chains).isEmpty():
            break
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end, without loops."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
