"""Packs documents into training sequences of fixed capacity by Karmarkar-Karp differencing.

Each task packs its own rows, some hundred windows at a time, so no text is ever shuffled. Full
windows are cut from the front of long documents. What is left of them and the short documents are
divided into equally full windows: the two partial partitions with the largest imbalance are merged again and
again, the fullest window of one with the emptiest of the other. The number of windows rises while
one of them exceeds the capacity by much. A small excess is cut off and moved to windows with room.

A null text is an empty one, so it is packed as its end id alone. Repeated rows are packed each.
Sequence numbers are unique; their upper bits name the task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sequin.llm.tokens import encoded

CAPACITY = 2048
#: Windows filled together; more of them waste less room and take longer.
WINDOWS = 128
#: Largest excess that is cut off, as a share of the capacity.
CUT = 1 / 16
COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balanced(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` divided into ``windows`` groups of nearly equal sums."""
    left, right = [-1] * len(sizes), [-1] * len(sizes)
    heap = []
    for i, size in enumerate(sizes):
        loads, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        loads[0], nodes[0] = size, i
        heap.append((-size, i, loads, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, loads, nodes = heapq.heappop(heap)
        _, _, others, partners = heapq.heappop(heap)
        loads, partners = loads + others[::-1], partners[::-1]
        both = np.flatnonzero((nodes >= 0) & (partners >= 0))
        merged = np.maximum(nodes, partners)
        left.extend(nodes[both].tolist())
        right.extend(partners[both].tolist())
        merged[both] = np.arange(len(left) - len(both), len(left))
        order = np.argsort(-loads, kind="stable")
        loads = loads[order] - loads[order[-1]]
        heapq.heappush(heap, (-int(loads[0]), len(left) + len(heap), loads, merged[order]))
    groups = []
    for node in heap[0][3].tolist() if heap else []:
        group, open_nodes = [], [node] if node >= 0 else []
        while open_nodes:
            n = open_nodes.pop()
            if n < len(sizes):
                group.append(n)
            else:
                open_nodes += left[n], right[n]
        groups.append(group)
    return groups


def pack(sizes: list[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(index, start, length)`` that hold every token once."""
    sequences = []
    rests = []
    for i, size in enumerate(sizes):
        full = size // capacity * capacity
        sequences += [[(i, start, capacity)] for start in range(0, full, capacity)]
        if size > full:
            rests.append((i, full, size - full))
    lengths = [r[2] for r in rests]
    windows = -(-sum(lengths) // capacity)
    groups = balanced(lengths, windows)
    while groups and max(sum(lengths[k] for k in g) for g in groups) > capacity * (1 + CUT):
        windows += 1
        groups = balanced(lengths, windows)
    packed, cut = [], []
    for group in groups:
        pieces = sorted((rests[k] for k in group), key=lambda p: p[2])
        excess = sum(p[2] for p in pieces) - capacity
        if excess > 0:
            i, start, length = pieces.pop()
            pieces.append((i, start, length - excess))
            cut.append((i, start + length - excess, excess))
        packed.append(pieces)
    for pieces in packed:
        room = capacity - sum(p[2] for p in pieces)
        while room and cut:
            i, start, length = cut.pop()
            taken = min(room, length)
            pieces.append((i, start, taken))
            room -= taken
            if taken < length:
                cut.append((i, start + taken, length - taken))
    return sequences + [p for p in packed if p]


def packed_documents(
    docs: DataFrame,
    vocabulary_text: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    ``ids`` holds little-endian 32-bit numbers; ``doc_tokens`` counts the end id too.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        keys, texts, size = [], [], 0
        for some_keys, some_texts in encoded(batches, vocabulary_text):
            for key, ids in zip(some_keys, some_texts):
                keys.append(key)
                texts.append(ids)
                size += len(ids) // 4 % capacity
                if size >= WINDOWS * capacity:
                    batch, first = _packed_rows(keys, texts, capacity, first, id_type)
                    yield batch
                    keys, texts, size = [], [], 0
        yield _packed_rows(keys, texts, capacity, first, id_type)[0]

    kind = rows.schema["doc_id"].dataType
    id_type = pa.int64() if kind.simpleString() == "bigint" else None
    return rows.mapInArrow(run, f"doc_id {kind.simpleString()}, {COLUMNS}")


def _packed_rows(keys: list, texts: list[bytes], capacity: int, first: int, id_type) -> tuple[pa.RecordBatch, int]:
    sequences = pack([len(t) // 4 for t in texts], capacity)
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for i, start, length in pieces:
            ids = texts[i][4 * start : 4 * (start + length)]
            rows.append((keys[i], start, length, len(texts[i]) // 4, number, offset, ids))
            offset += length
    names = ["doc_id", *(c.split()[0] for c in COLUMNS.split(", "))]
    types = [id_type, *[pa.int64()] * 5, pa.binary()]
    columns = [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)]
    return pa.RecordBatch.from_arrays(columns, names), first + len(sequences)
