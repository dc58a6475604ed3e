"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of turns with which at least one conversation begins; the root for the empty one. The
trie is built by bursting. At first all conversations wait in one container under the root. A
container with too many conversations bursts: its head becomes a node, and its conversations move to one
container for each next turn. Containers that are small enough are sorted and swept into nodes, each in one
task. The heads are then added up from the deepest to the root.

Conversations of equal turns count together from the start, so copies never fill a container. A task holds the turns of
:data:`CONTAINER` different conversations at most.

Turns follow each other by their number, a null first; of turns with equal numbers the order is fixed but
has no meaning. A null role or text is an empty one. Rows without a conversation id belong to no
conversation. A conversation without turns is a member of the root alone, and an empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sequin.llm.columns import small, stored

#: Most conversations of different turns in a container.
CONTAINER = 5_000
#: Ids of members that are put together before they are hashed.
MEMBERS = 4_096
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
STATS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
#: What the conversations that end at a head add to it.
ENDED = ["conv_id", "n_convs", *[f"0L AS {c}" for c in STATS[2:-1]], "ends_sha256"]
NO_MEMBERS = sha256().hexdigest()


def turn_sequences(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conv_id``, ``ids`` and ``sizes``: per conversation a digest of each turn, and the bytes of its text.

    Texts stay where they are; only their digests travel.
    """
    who, said = F.coalesce(turns[role], F.lit("")), F.coalesce(turns[text], F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, said), 256))
    number = turns[turn]
    rows = turns.where(turns[conv_id].isNotNull()).select(
        turns[conv_id].cast("long").alias("conv_id"),
        F.struct(
            number.isNotNull().alias("known"),
            number.alias("number"),
            F.substring(digest, 1, 16).alias("id"),
            F.octet_length(said).cast("long").alias("size"),
        ).alias("turn"),
    )
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """One row per sequence of turns: its smallest conversation, their number, and a digest of all their ids.

    The ids of many equal conversations are first joined in blocks, in many tasks. So the task that hashes them in
    order reads few rows, one after another.
    """
    keyed = stored(sequences.withColumn("key", F.sha2(F.array_join(F.transform("ids", F.hex), ""), 256)), "trie-turns")
    blocks = keyed.groupBy("key", F.floor(F.col("conv_id") / MEMBERS).alias("block")).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members"),
    )

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for key, same in groupby(rows, itemgetter(0)):
            _, least, count, members = next(same)
            digest = sha256(members.encode())
            for _, _, more, members in same:
                count += more
                digest.update(b"," + members.encode())
            yield pa.RecordBatch.from_pydict(
                {"key": [key], "conv_id": pa.array([least], pa.int64()), "n_convs": pa.array([count], pa.int64()), "ends_sha256": [digest.hexdigest()]}
            )

    sorted_blocks = blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "conv_id", "n_convs", "members")
    ends = sorted_blocks.mapInArrow(hashed, "key string, conv_id long, n_convs long, ends_sha256 string")
    return keyed.join(ends, ["key", "conv_id"]).drop("key")


def swept(ids: list[list[bytes]], sizes: list[list[int]], ends: list[tuple[int, int, str]], depth: int) -> list[list]:
    """The nodes of one container, its top first, in the columns of ``NODE``.

    The sequences are sorted and share their first ``depth`` turns. ``ends`` holds the smallest
    conversation of each sequence, their number and the digest of their ids.
    """
    parents, depths, size = [-1], [depth], [sizes[0][depth - 1] if depth else 0]
    path, last_nodes, before = [0], [], []
    for turns, lengths in zip(ids, sizes):
        shared = depth
        while shared < min(len(before), len(turns)) and before[shared] == turns[shared]:
            shared += 1
        del path[shared - depth + 1 :]
        for d in range(shared, len(turns)):
            path.append(len(parents))
            parents.append(path[-2])
            depths.append(d + 1)
            size.append(lengths[d])
        last_nodes.append(path[-1])
        before = turns
    nodes = len(parents)
    least, count, digests = [None] * nodes, [0] * nodes, [None] * nodes
    for node, (conv_id, n_convs, digest) in zip(last_nodes, ends):
        least[node], count[node], digests[node] = conv_id, n_convs, digest
    children, leaves, saved = [0] * nodes, [0] * nodes, [0] * nodes
    # Every node stands behind its parent, so one pass backwards adds up all subtrees.
    for node in range(nodes - 1, -1, -1):
        saved[node] += (count[node] - 1) * size[node]
        leaves[node] += not children[node]
        if node:
            parent = parents[node]
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])
            count[parent] += count[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    return [least, depths, [None, *[least[p] for p in parents[1:]]], count, children, leaves, saved, digests]


def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers; ``above`` names the head above a container's top and is null elsewhere."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for _, container in groupby(rows, itemgetter(0)):
        _, above, depth, ids, sizes, *ends = zip(*container)
        nodes = swept(ids, sizes, list(zip(*ends)), depth[0])
        types = [pa.int64()] * 7 + [pa.string()]
        columns = [pa.array(column, kind) for column, kind in zip(nodes, types)]
        heads = pa.array([above[0]] + [None] * (len(nodes[0]) - 1), pa.binary())
        yield pa.RecordBatch.from_arrays([*columns, heads], [*(f.split()[0] for f in NODE.split(", ")), "above"])


def prefix_trie(sequences: DataFrame, container: int = CONTAINER) -> DataFrame:
    """All nodes of the trie over ``sequences`` (``conv_id``, ``ids``, ``sizes``; ids occur once).

    A node is named by ``conv_id``, its smallest member, and ``depth``. ``saved_tokens`` adds up, over the
    node and all below it, the bytes of text that its members after the first repeat. ``ends_sha256`` hashes the
    ids of the conversations that end there.
    """
    # The name of a head is a digest of its turns, and ``size`` the bytes of the last of them.
    waiting = distinct_sequences(sequences).select(
        F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("size"), "*"
    )
    waiting, depth, containers, burst = stored(waiting, "trie-containers"), 0, [], []
    while True:
        # All rows of a head agree in the columns that are taken from the least of them.
        full = waiting.groupBy("head").agg(F.count("*").alias("n"), F.min("above").alias("above"), F.min("size").alias("size"))
        full = small(full.where(F.col("n") > container).drop("n"))
        marked = waiting.join(full.select("head", F.lit(True).alias("full")), "head", "left")
        containers.append(marked.where(F.col("full").isNull()).withColumn("depth", F.lit(depth)))
        if full.isEmpty():
            break
        opened = marked.where("full").drop("full")
        burst.append((full, opened.where(F.size("ids") == depth).selectExpr("head", *ENDED)))
        turn = F.get("ids", F.lit(depth))
        waiting = stored(
            opened.where(F.size("ids") > depth).select(
                F.substring(F.unhex(F.sha2(F.concat("head", turn), 256)), 1, 16).alias("head"),
                F.col("head").alias("above"),
                F.get("sizes", F.lit(depth)).alias("size"),
                *[c for c in waiting.columns if c not in ("head", "above", "size")],
            ),
            "trie-containers",
        )
        depth += 1
    columns = ["head", "above", "depth", "ids", "sizes", "conv_id", "n_convs", "ends_sha256"]
    every = reduce(DataFrame.unionByName, [c.select(*columns) for c in containers])
    dealt = every.repartition("head").sortWithinPartitions("head", "ids")
    found = stored(dealt.mapInArrow(sweep, NODE + ", above binary"), "trie-nodes")
    tops = found.where(F.col("above").isNotNull())
    heads = []
    for depth in range(len(burst) - 1, -1, -1):
        full, ended = burst[depth]
        children = tops.where(F.col("depth") == depth + 1).select("above", *STATS)
        if heads:
            children = children.unionByName(heads[-1].select("above", *STATS))
        parts = ended.unionByName(
            children.select(F.col("above").alias("head"), *STATS).withColumns({"n_children": F.lit(1).cast("long"), "ends_sha256": F.lit(None).cast("string")})
        )
        total = parts.groupBy("head").agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in STATS[1:-1]],
            F.max("ends_sha256").alias("ends_sha256"),
        )
        own = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")
        summed = total.join(full, "head").withColumns({"saved_tokens": own, "depth": F.lit(depth).cast("long")})
        heads.append(stored(summed, "trie-heads"))
    inner = found.where(F.col("above").isNull()).drop("above")
    if heads:
        every_head = reduce(DataFrame.unionByName, heads)
        parents = every_head.select(F.col("head").alias("above"), F.col("conv_id").alias("parent_conv_id"))
        below = tops.drop("parent_conv_id").unionByName(every_head.drop("head", "size"))
        inner = inner.unionByName(below.join(parents, "above", "left").drop("above"))
    return inner.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)))
