"""A manifest that proves of every document whether it is still the one that was released.

The documents of each group are the leaves of a Merkle tree, in the order of their ids. Runs of a few
neighbours are hashed into their parent until one node is left, the group's subroot. The subroots, in the order
of their groups, form one more tree, whose top is the root of the whole dataset. Whoever knows the root can check
a single document with the digests beside its path, without reading any other document.

On each level the nodes are joined to themselves on the places of their siblings. The first node of each run then
emits the parent. Digests travel, texts don't, and a level holds a share of the rows of the one below, so a
group with a large part of all documents is spread like any other rows.

A null group comes first, and null ids come first in their group. Documents that share an id are ordered by their
digest; copies in all columns get places of their own. An empty table has no rows and no root. Columns
that aren't named take no part, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sequin.llm.columns import checkpointed, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Neighbours that share a parent.
RUN = 3
STEP = "struct<before:string,after:string>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or a dash if null."""

    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof from the leaf to the root, those of a level from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, counted from zero in their group, and ``size``, the rows of the group.

    Sorted ranges are numbered side by side, and the counts of the earlier ranges are added.
    """
    keys = [group, *order]
    # Kept as numbered: the number of a range must not change between the two reads.
    ranges = checkpointed(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_n", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("_n", 33))
    counts = ranges.groupBy(group, "_range").agg(F.min("_n").alias("_first"), F.count("*").alias("_count"))
    ahead = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group,
        "_range",
        (F.coalesce(F.sum("_count").over(ahead), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_count").over(Window.partitionBy(group)).alias("size"),
    )
    return ranges.join(starts, [group, "_range"]).withColumn("place", F.col("_n") + F.col("_shift")).drop("_n", "_range", "_shift")


def with_siblings(nodes: DataFrame, run: int) -> DataFrame:
    """Nodes with ``step``, the digests ahead of and behind them in their run; null for a tree's top."""
    slot = F.col("place") % run
    found = nodes
    for shift in range(1, run):
        beside = nodes.select("tree", F.col("place").alias("_place"), F.col("node").alias(f"_node{shift}"))
        found = found.withColumn("_place", F.col("place") - slot + (slot + shift) % run)
        found = found.join(beside, ["tree", "_place"], "left").drop("_place")
    # Of the shifted slots, those that wrap around lie ahead of the node.
    ahead = [F.when(slot + shift >= run, F.col(f"_node{shift}")) for shift in range(1, run)]
    behind = [F.when(slot + shift < run, F.col(f"_node{shift}")) for shift in range(1, run)]
    step = F.struct(F.concat_ws("", *ahead).alias("before"), F.concat_ws("", *behind).alias("after"))
    return found.withColumn("step", F.when(F.col("size") > 1, step)).select(*nodes.columns, "step")


def levels_of(nodes: DataFrame, run: int) -> list[DataFrame]:
    """All levels of the trees over ``nodes`` (``tree``, ``place``, ``size``, ``node``), leaves first.

    A tree that is already down to one node hands it on until the tallest tree is done.
    """
    tallest = nodes.agg(F.max("size")).first()[0] or 0
    levels = [stored(with_siblings(nodes, run), "manifest-level")]
    while tallest > 1:
        parent = F.when(F.col("step").isNull(), F.col("node")).otherwise(
            F.sha2(F.concat("step.before", "node", "step.after"), 256)
        )
        above = levels[-1].where(F.col("place") % run == 0).select(
            "tree",
            F.floor(F.col("place") / run).alias("place"),
            F.ceil(F.col("size") / run).alias("size"),
            parent.alias("node"),
        )
        levels.append(stored(with_siblings(above, run), "manifest-level"))
        tallest = -(-tallest // run)
    return levels


def proofs(levels: list[DataFrame], tops: DataFrame, run: int) -> DataFrame:
    """``tree``, ``place`` and all columns of ``tops`` for each leaf, its own steps put before the ``proof`` there."""
    carried = [c for c in tops.columns if c not in ("tree", "proof")]
    known = levels[-1].select("tree", "place").join(tops, "tree")
    for level in reversed(levels[:-1]):
        above = known.withColumnRenamed("place", "_above")
        steps = F.when(F.col("step").isNull(), F.col("proof")).otherwise(F.concat(F.array("step"), "proof"))
        known = (
            level.select("tree", "place", "step", F.floor(F.col("place") / run).alias("_above"))
            .join(above, ["tree", "_above"])
            .select("tree", "place", *carried, steps.alias("proof"))
        )
    return known


def dataset_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group: str = "source",
    order: str = "doc_id",
    carried: Sequence[Column] = (),
    run: int = RUN,
) -> DataFrame:
    """One row per document: ``leaf``, ``subroot``, ``root`` and ``proof``, and the ``carried`` columns in ``doc``.

    ``proof`` lists the siblings on the way from the leaf to the root, for :func:`folded`.
    """
    leaves = docs.select(
        # A null group sorts ahead of all others, an empty one too.
        F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit("")).alias("tree"),
        docs[order].alias("id"),
        record_digest(*[docs[f] for f in fields]).alias("node"),
        F.struct(docs[order].alias(order), *carried).alias("doc"),
    )
    placed = stored(numbered(checkpointed(leaves), "tree", ["id", "node"]), "manifest-leaves")
    levels = levels_of(placed.select("tree", "place", "size", "node"), run)
    subroots = levels[-1].select(F.col("tree").alias("group"), F.col("node").alias("subroot"), F.lit("").alias("tree"))
    placed_roots = stored(numbered(subroots, "tree", ["group"]), "manifest-subroots")
    upper = levels_of(placed_roots.select("tree", "place", "size", F.col("subroot").alias("node")), run)
    root = upper[-1].select("tree", F.col("node").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof"))
    tops = placed_roots.join(proofs(upper, root, run), ["tree", "place"]).select(
        F.col("group").alias("tree"), "subroot", "root", "proof"
    )
    return placed.join(proofs(levels, tops, run), ["tree", "place"]).select(
        "doc", F.col("node").alias("leaf"), "subroot", "root", "proof"
    )
