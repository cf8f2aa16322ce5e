"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of the edges ``a, b``; a component is named by its
    smallest node. Nodes may be of any type that Spark can order, structs included.

    Edges are rewired to the smallest neighbour, in turn from larger and to smaller
    nodes, until every component is a star around its smallest node. Each round is
    checkpointed, and only its row count and a checksum come back.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = settled(edges.select("a", "b"))
    while state[0]:
        # Every node's larger neighbours move to the smallest node it sees.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then a node and its smaller neighbours meet at the smallest of these.
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.*")
        edges, now = settled(small)
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
