"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint's bits are the majority over the hashes of all word shingles. Equal fingerprints
are merged first. If 64 bits are cut into ``max_bits + 2`` blocks, two fingerprints within ``max_bits``
agree on at least two blocks, so comparing the fingerprints that share a pair of blocks finds
every link. Buckets with very many different fingerprints are cut into tiles, and each pair of tiles is
compared by itself.

Within a bucket the comparison is bit-sliced: bit ``b`` of all fingerprints lies in one row of machine
words, so one instruction updates 64 distances, and words whose pairs are all too far apart
are left out of the remaining bits.

A null or blank text has fingerprint zero and is linked like any other. Rows may repeat; a null
id never names a group unless all its rows have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sequin.llm.columns import checkpointed, small
from sequin.operators.groups import connected_groups

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: A bucket with more fingerprints than this is cut into tiles of about this many.
TILE = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    lasts = ends[width - 1 :].tolist()
    firsts = [0, *(ends[: len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(firsts, lasts)), "<u8", len(lasts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long."""
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def near_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id that chains of links reach."""
    rows = checkpointed(fingerprints(docs, doc_id, text, shingle_words))
    firsts = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    linked = connected_groups(links(firsts.select("print"), max_bits)).withColumnRenamed("node", "print")
    grouped = firsts.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(grouped.join(smallest, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, then the smallest text digest.

    Rows without an id rank last. Ids need not be unique, as id and text together name a row.
    """
    digest = F.sha2(F.coalesce(docs[text], F.lit("")), 256)
    row = F.struct(docs[doc_id].isNull().alias("no_id"), docs[doc_id].alias("id"), digest.alias("digest"))
    keyed = docs.select(F.struct("*").alias("doc"), row.alias("row"), docs[text].alias("text"))
    kept = near_groups(keyed, "row", "text", **options).where("doc_id = component_id").select("doc_id")
    # The last step only thins out rows that repeat both id and text.
    return keyed.join(kept, keyed["row"] == kept["doc_id"], "left_semi").dropDuplicates(["row"]).select("doc.*")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    rows = prints.select("print", F.explode(_bucket_keys(F.col("print"), max_bits)).alias("bucket"))
    crowded = rows.groupBy("bucket").count().where(F.col("count") > TILE)
    tiles = small(crowded.select("bucket", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    dealt = rows.join(tiles, "bucket", "left").select(
        "print", "bucket", F.inline(F.when(F.col("tiles").isNull(), alone).otherwise(cells))
    )
    cell = ["bucket", "low", "high"]
    return dealt.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(_compare(max_bits), "a long, b long")


def _bucket_keys(value: Column, max_bits: int) -> Column:
    """One key for each pair of blocks: the pair's number and the bits of both blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(
        *[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    )


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = np.empty(0, np.uint64), None
        cells = np.empty(0, np.int64)
        number = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            prints = np.asarray(batch["print"]).view(np.uint64)
            keys = [batch["bucket"].field(0), batch["bucket"].field(1), batch["low"], batch["high"]]
            keys = np.stack([np.asarray(k).astype(np.int64) for k in keys])
            new = np.any(keys[:, 1:] != keys[:, :-1], axis=0)
            starts = cell is not None and bool(np.any(keys[:, 0] != cell))
            numbers = number + starts + np.concatenate([[0], np.cumsum(new)])
            number, cell = int(numbers[-1]), keys[:, -1]
            held, cells = np.concatenate([held, prints]), np.concatenate([cells, numbers])
            ended = int(np.searchsorted(cells, number))  # the last cell may go on in the next batch
            if ended:
                yield _as_batch(close_links(held[:ended], cells[:ended], max_bits))
                held, cells = held[ended:], cells[ended:]
        yield _as_batch(close_links(held, cells, max_bits))

    return run


def _as_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, k].view(np.int64)) for k in (0, 1)], ["a", "b"])


def close_links(prints: np.ndarray, cells: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that connect the fingerprints of each cell within ``max_bits``; ``cells`` is sorted.

    Row ``i`` is compared with row ``i + lag`` for every lag at which a cell still has pairs.
    Only pairs that join two groups are returned, so there are fewer of them than rows.
    """
    n = len(prints)
    words = (n + 63) // 64
    planes = np.zeros((64, 2 * words + 2), np.uint64)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes[:, :words] = _packed(bits.T, words)
    group = np.arange(n)
    found = []
    for lag in range(1, n):
        same = cells[lag:] == cells[:-lag]
        if not same.any():
            break
        near = _within(planes, _packed(same[None], words)[0], lag, max_bits)
        left = near[group[near] != group[near + lag]]
        for i in left.tolist():
            a, b = _root(group, i), _root(group, i + lag)
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((i, i + lag))
        if len(left):
            while not np.array_equal(group, group[group]):
                group = group[group]
    return prints[np.array(found, np.int64).reshape(-1, 2)]


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = group[i]
    return int(i)


def _packed(bits: np.ndarray, words: int) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, padded with zeros."""
    out = np.zeros((len(bits), words * 8), np.uint8)
    packed = np.packbits(bits, axis=1, bitorder="little")
    out[:, : packed.shape[1]] = packed
    return out.view("<u8")


def _within(planes: np.ndarray, same: np.ndarray, lag: int, max_bits: int) -> np.ndarray:
    """Rows ``i`` marked in ``same`` whose distance from row ``i + lag`` is at most ``max_bits``.

    The distances are counted in bitwise counters that start just so high that they overflow
    when a distance exceeds ``max_bits``.
    """
    jump, shift = divmod(lag, 64)
    at = np.flatnonzero(same)
    alive = same[at]
    start = (1 << max_bits.bit_length()) - 1 - max_bits
    counters = [np.full(len(at), -(start >> k & 1), np.int64).view(np.uint64) for k in range(max_bits.bit_length())]
    for plane in range(64):
        row = planes[plane]
        other = row[at + jump]
        if shift:
            other = (other >> np.uint64(shift)) | (row[at + jump + 1] << np.uint64(64 - shift))
        carry = row[at] ^ other
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        alive = alive & ~carry
        if plane % 8 == 7:
            open_words = alive != 0
            if not open_words.all():
                at, alive = at[open_words], alive[open_words]
                counters = [c[open_words] for c in counters]
            if not len(at):
                break
    flags = np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(flags)
    return at[word] * 64 + bit
