"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sequin.sources.sinks import work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, safe from lost executors."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node in the pairs ``a``, ``b``.

    Alternates two steps until nothing changes: every node's larger neighbours move to its smallest
    neighbour, then its smaller ones do. Chains shrink in few rounds, and since each step is a
    minimum joined back to the rows, a node with very many links needs no task of its own.
    """
    edges = checkpointed(_downward(links))
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _to_smallest(_downward(larger))
        smaller = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            near.select("a", F.col("least").alias("b"))
        )
        edges = checkpointed(_downward(smaller))
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct pairs, larger node first, without loops."""
    return (
        pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Adds ``least``, the smallest of ``a`` and its neighbours."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return pairs.join(least, "a")


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), mixed).first())
