"""Connected components of a table of links, found by Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("h")).first()
    return row["n"], row["h"]


def components(links: DataFrame) -> DataFrame:
    """`(node, root)` for each linked node but the smallest of its component, which is `root`.

    `links` holds `(node, root)` pairs in any direction; pairs of a node with itself are ignored.
    Each round points every node's larger neighbours, then every node itself, at the smallest
    neighbour, until nothing changes: few rounds even for long chains. A node with very many
    links is pre-aggregated before the shuffle and never gathered in one place.
    """
    edges = links.where("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).distinct()
    edges = saved(edges, "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(
            F.explode(F.array(
                F.struct(F.col("node"), F.col("low").alias("root")),
                F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
            )).alias("edge")
        ).select("edge.*").where("node <> root").distinct()
        edges = saved(small, "links")
        before, state = state, _state(edges)
        if state == before:
            return edges
