"""Removes byte strings that occur more than once in a corpus, found with suffix arrays.

A byte goes if it lies in a string of ``width`` bytes that also starts anywhere else, in any document.

Suffixes are sorted in shards. To bring equal strings together, each window of ``width`` bytes is named
after the smallest hash of the short strings in it, its anchor: equal windows have equal anchors.
Only windows whose anchor occurs more than once can repeat, so only they are sent on, as stretches of text
that share an anchor. A shard sorts its suffixes by Larsson-Sadakane refinement: groups of equal prefixes are
split by the rank of what follows, which doubles the compared length in each step. Kasai's
rule then gives the common prefixes of neighbours, and long ones mark repeated windows.

The stretches of a very common anchor are dealt over several shards. Such a shard also returns
its different windows as a sorted run of digests. The runs are cut at fixed bounds by binary search, and each
range is merged by itself, again by binary search, to find windows that several shards hold.

A null text is an empty one. Rows may repeat; they count as separate documents. The documents are
read several times, so each row needs a number that stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sequin.llm.columns import stored

WIDTH = 200
GRAM = 40
#: Stretches of one anchor that a shard takes, and bytes whose suffixes are sorted together.
CROWD = 5_000
SHARD_BYTES = 400_000
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Lower bits of a hash that hold a position; longer texts are searched in blocks.
PLACE_BITS = 24

FOUND = "row long, start long, length long"
RUN = "anchor long, part int, shards int, digests binary, again binary, rows binary, starts binary"


def gram_hashes(data: np.ndarray, size: int, base: np.uint64 = BASES[0]) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` bytes."""
    sums = data.astype(np.uint64) + np.uint64(1)
    step, power = 1, base
    total, done = None, 0
    # Strings of doubling lengths are joined into the wanted one.
    while True:
        if size & step:
            total = sums if total is None else total[: len(sums) - done] * power + sums[done:]
            done += step
        if done == size:
            break
        sums = sums[:-step] * power + sums[step:]
        power, step = np.uint64(int(power) ** 2 % 2**64), step * 2
    mixed = total ^ (total >> np.uint64(31))
    mixed = mixed * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def anchor_runs(data: np.ndarray, width: int = WIDTH, gram: int = GRAM) -> np.ndarray:
    """Runs of windows with the same anchor: first window, their number, anchor, places of the anchor."""
    block = 1 << (PLACE_BITS - 1)
    found = []
    for begin in range(0, max(0, len(data) - width + 1), block):
        part = data[begin : begin + block + width - 1]
        hashes = gram_hashes(part, gram)
        mask = np.uint64((1 << PLACE_BITS) - 1)
        least = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64)
        span, reach = width - gram + 1, 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < span:
            least = np.minimum(least[: reach - span], least[span - reach :])
        place = (least & mask).astype(np.int64)
        moved = np.flatnonzero(np.diff(place)) + 1
        starts = np.concatenate([[0], moved])
        anchor = hashes[place[starts]].view(np.int64)
        # Periodic text has one anchor at many places; its windows stay together.
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        places = np.diff(np.concatenate([first, [len(starts)]]))
        lengths = np.diff(np.concatenate([starts[first], [len(place)]]))
        found.append(np.stack([starts[first] + begin, lengths, anchor[first], places]))
    return np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes; symbols fit into 16 bits, and no two suffixes may be equal."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(3, text.dtype)]).astype(np.uint64)
    key = padded[3:] | (padded[2:-1] << np.uint64(16)) | (padded[1:-2] << np.uint64(32)) | (padded[:-3] << np.uint64(48))
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1], [True]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new[:-1], np.arange(n), 0))
    length = 4
    while True:
        at = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(at):
            return order
        suffixes = order[at]
        follows = suffixes + length
        then = np.where(follows < n, rank[np.minimum(follows, n - 1)] + 1, 0)
        both = rank[suffixes] * (n + 1) + then
        by = np.argsort(both)
        both, suffixes = both[by], suffixes[by]
        order[at] = suffixes
        new[at] = np.concatenate([[True], both[1:] != both[:-1]])
        rank[suffixes] = np.maximum.accumulate(np.where(new[at], at, 0))
        length *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix, by position, shares with the one before it in ``order``.

    By Kasai's rule this is one less than for the suffix one place to the left if both suffixes follow
    equal symbols. Only the others are compared symbol by symbol.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    places = np.arange(n)
    follows = (places > 0) & (before > 0)
    follows[1:] &= text[:-1] == text[before[1:] - 1]
    heads = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    left, right = heads[before[heads] >= 0], before[heads][before[heads] >= 0]
    owner, length = left, 0
    while len(owner):
        fits = np.maximum(left, right) + length < n
        owner, left, right = owner[fits], left[fits], right[fits]
        equal = text[left + length] == text[right + length]
        shared[owner[~equal]] = length
        owner, left, right = owner[equal], left[equal], right[equal]
        length += 1
    head = np.maximum.accumulate(np.where(follows, 0, places))
    return shared[head] - (places - head)


def repeated_windows(stretches: list[bytes], width: int = WIDTH) -> np.ndarray:
    """For each place in the stretches, each ended by one more symbol, whether its window repeats."""
    ends = np.cumsum([len(s) + 1 for s in stretches]) - 1
    text = np.frombuffer(b"\0".join([*stretches, b""]), np.uint8).astype(np.uint16)
    # Different marks end the stretches, so that no two suffixes are equal.
    text[ends] = 256 + np.arange(len(ends))
    order = suffix_array(text)
    alike = common_prefixes(text, order)[order] >= width
    found = np.zeros(len(text), bool)
    found[order] = alike | np.concatenate([alike[1:], [False]])
    return found


def _stretches(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], [np.empty((4, 0), np.int64)]
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                runs = anchor_runs(np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8))
                rows.append(np.full(runs.shape[1], row))
                found.append(runs)
            columns = [np.concatenate(rows) if rows else np.empty(0, np.int64), *np.concatenate(found, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "length", "anchor", "places"])

    return texts.mapInArrow(run, "row long, start long, length long, anchor long, places long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "start", "anchor", "shard", "shards", "bytes"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        for row, text, stretches in zip(*(batch[c] for c in ("row", "text", "stretches"))):
            row, data, out = row.as_py(), text.as_py().encode("utf-8", "surrogatepass"), []
            for s in stretches.as_py():
                piece = data[s["start"] : s["start"] + s["length"] + WIDTH - 1]
                shard = (row * 1_000_003 + s["start"]) % s["shards"]
                out.append((row, s["start"], s["anchor"], shard, s["shards"], piece))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*out), types)], names)


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, last = [], 0, None
    for batch in batches:
        for item in zip(*(batch[c].to_pylist() for c in ("anchor", "shard", "shards", "row", "start", "bytes"))):
            if item[:2] != last and (size > SHARD_BYTES or len(held) > 2 * CROWD):
                yield _sorted_shard(held)
                held, size = [], 0
            last = item[:2]
            held.append(item)
            size += len(item[5])
    if held:
        yield _sorted_shard(held)


def _sorted_shard(held: list[tuple]) -> pa.RecordBatch:
    """Repeated windows of a shard as spans; for anchors with several shards, also runs of digests."""
    # Two copies of a stretch show that it repeats; further ones would only make the shard larger.
    copies: dict[bytes, int] = {}
    sorted_ones, places, size = [], {}, 0
    for *_, data in held:
        copies[data] = copies.get(data, 0) + 1
        if copies[data] <= 2:
            places[data] = size
            sorted_ones.append(data)
            size += len(data) + 1
    again = repeated_windows(sorted_ones)
    spans, runs = [], []
    crowded: dict[tuple, list] = {}
    for anchor, shard, shards, row, start, data in held:
        windows = len(data) - WIDTH + 1
        own = again[places[data] :][:windows]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).reshape(-1, 2)
        spans += [(row, start + a, b - a + WIDTH - 1) for a, b in edges.tolist()]
        if shards > 1:
            crowded.setdefault((anchor, shards), []).append((row, start, data, own))
    for (anchor, shards), stretches in crowded.items():
        runs += _digest_runs(anchor, shards, stretches)
    columns = [[*(s[k] for s in spans), *[None] * len(runs)] for k in range(3)]
    columns += [[*[None] * len(spans), *(r[k] for r in runs)] for k in range(7)]
    types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.binary()] * 4
    names = [c.split()[0] for c in f"{FOUND}, {RUN}".split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _digest_runs(anchor: int, shards: int, stretches: list[tuple]) -> list[tuple]:
    """The different windows of a shard in order of their digests, cut into one part for each shard."""
    digests = [[gram_hashes(np.frombuffer(s[2], np.uint8), WIDTH, base) for s in stretches] for base in BASES]
    high, low = (np.concatenate(d) for d in digests)
    again = np.concatenate([s[3] for s in stretches])
    rows = np.concatenate([np.full(len(s[3]), s[0]) for s in stretches])
    starts = np.concatenate([s[1] + np.arange(len(s[3])) for s in stretches])
    order = np.lexsort((low, high))
    order = order[np.concatenate([[True], (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)])]
    bounds = [int(k * 2**64 // shards) for k in range(1, shards)]
    cuts = [0, *np.searchsorted(high[order], np.array(bounds, np.uint64)).tolist(), len(order)]
    both = np.stack([high, low], axis=1)
    return [
        (anchor, part, shards, *(x[order[a:b]].tobytes() for x in (both, again, rows, starts)))
        for part, (a, b) in enumerate(zip(cuts, cuts[1:]))
        if b > a
    ]


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, last = [], None
    for batch in batches:
        for item in zip(*(batch[c].to_pylist() for c in ("anchor", "part", "digests", "again", "rows", "starts"))):
            if held and item[:2] != last:
                yield _merged(held)
                held = []
            last = item[:2]
            held.append(item[2:])
    if held:
        yield _merged(held)


def _merged(runs: list[tuple]) -> pa.RecordBatch:
    """Windows that repeat only across shards."""
    pair = np.dtype([("high", "<u8"), ("low", "<u8")])
    digests = np.concatenate([np.frombuffer(r[0], pair) for r in runs])
    again, rows, starts = (np.concatenate([np.frombuffer(r[k], t) for r in runs]) for k, t in ((1, bool), (2, "<i8"), (3, "<i8")))
    everywhere = np.sort(digests)
    elsewhere = np.searchsorted(everywhere, digests, "right") - np.searchsorted(everywhere, digests, "left") > 1
    # A window that repeats within its shard is known already.
    new = elsewhere & ~again
    columns = [rows[new], starts[new], np.full(int(new.sum()), WIDTH)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "length"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "n_bytes", "spans", "kept"]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for row, text, found in zip(*(batch[c] for c in ("row", "text", "found"))):
            data, merged = text.as_py().encode("utf-8", "surrogatepass"), []
            for start, end in sorted((s["start"], s["start"] + s["length"]) for s in found.as_py() or []):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            columns = [pa.array([row.as_py()]), pa.array([len(data)]), pa.array([merged], span), pa.array([kept], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None
) -> DataFrame:
    """Each document's ``n_bytes``, the removed ``spans`` of bytes, and the bytes ``kept``.

    ``row`` names a column of different longs that are the same in every read, such as
    ``with_file_rows`` adds. Without it the texts are numbered and stored first.
    """
    content = F.coalesce(docs[text], F.lit("")).alias("text")
    number = docs[row] if row else F.monotonically_increasing_id()
    texts = docs.select(number.alias("row"), docs[doc_id].alias("doc_id"), content)
    if row is None:
        texts = stored(texts, "numbered-texts")
    runs = stored(_stretches(texts.select("row", "text")), "text-anchors")
    repeated = (
        runs.groupBy("anchor")
        .agg(F.sum("places").alias("places"), F.count("*").alias("stretches"))
        .where("places > 1")
        .select("anchor", F.ceil(F.col("stretches") / CROWD).cast("int").alias("shards"))
    )
    wanted = (
        runs.join(repeated, "anchor")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "length", "anchor", "shards")).alias("stretches"))
    )
    stretches = texts.join(wanted, "row").select("row", "text", "stretches")
    cut = stretches.mapInArrow(_cut, "row long, start long, anchor long, shard int, shards int, bytes binary")
    shard = ["anchor", "shard"]
    in_shards = cut.repartition(*shard).sortWithinPartitions(*shard).mapInArrow(_sort_shards, f"{FOUND}, {RUN}")
    in_shards = stored(in_shards, "repeated-windows")
    part = ["anchor", "part"]
    across = (
        in_shards.where("digests is not null").repartition(*part).sortWithinPartitions(*part).mapInArrow(_merge_runs, FOUND)
    )
    found = in_shards.where("row is not null").select("row", "start", "length").unionByName(across)
    spans = found.groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("found"))
    kept = texts.join(spans, "row", "left").select("row", "text", "found")
    kept = kept.mapInArrow(_kept, "row long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return kept.join(texts.select("row", "doc_id"), "row").drop("row")
