"""Fingerprints of whole texts that show how much of two texts is the same, wherever it stands.

Each text is parsed into phrases, these into longer phrases, and so on until one is left. Where a phrase begins
depends only on a few neighbouring symbols: a run of equal symbols counts as one symbol, deterministic coin tossing
reduces the symbols to six labels, each unlike the one before it, and every label higher than its neighbours begins
a phrase. A phrase is named by a hash of its symbols. So equal passages are parsed alike and get the same names
inside, at whatever offset they stand; only the phrases at their edges differ.

A fingerprint keeps a fixed number of these names, chosen by their hash (MinHash in one pass), from the phrases of
about ten characters up to the one that is the whole text. Equal texts have equal fingerprints. A null text is an empty
one; empty texts have a fingerprint of zeros and are like each other alone. Texts are read whole, so the longest one
must fit into a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Phrases of the first level are left out: with about three characters, they occur in most texts.
FIRST_LEVEL = 2
#: Names in a fingerprint, one byte of each.
SLOTS = 128
#: Characters parsed together; so many fit into a processor's cache.
BATCH_CHARS = 100_000
#: An odd number and its inverse modulo 2^64; a symbol's power of it tells its place in a phrase.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def tossed(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per symbol the lowest bit in which it differs from the one before it, and that bit's value."""
    lowest = np.empty_like(symbols)
    np.bitwise_xor(symbols[1:], symbols[:-1], out=lowest[1:])
    # A text's first symbol has none before it, so its last bit is taken.
    lowest[starts] = 1
    lowest &= np.negative(lowest)
    value = (symbols & lowest) != 0
    lowest -= symbols.dtype.type(1)
    labels = np.bitwise_count(lowest)
    labels <<= np.uint8(1)
    labels |= value
    return labels


def phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of the next level, and where each text starts among them.

    ``symbols`` holds non-empty texts one after another, ``starts`` their first positions.
    """
    begins = np.empty(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=begins[1:])
    begins[starts] = True
    runs = np.flatnonzero(begins)
    single = symbols
    if len(runs) < len(symbols):
        length = np.diff(runs, append=len(symbols))
        single, starts = symbols[runs], np.searchsorted(runs, starts)
    labels = tossed(single, starts)
    for _ in range(3):
        labels = tossed(labels, starts)
    rises = np.zeros(len(labels) + 1, bool)
    np.greater(labels[1:], labels[:-1], out=rises[1:-1])
    rises[starts] = True
    begins = rises[:-1] > rises[1:]
    # A text's last symbol never begins a phrase of its own, unless it is the only one.
    begins[np.append(starts[1:], len(labels)) - 1] = False
    begins[starts] = True
    firsts = np.flatnonzero(begins)
    size = max(2 * BATCH_CHARS, 1 << len(single).bit_length())
    weighted = single * powers(BASE, size)[: len(single)]
    if len(runs) < len(symbols):
        repeated = np.flatnonzero(length > 1)
        weighted[repeated] *= mixed(length[repeated].astype(np.uint64)) | np.uint64(1)
    names = mixed(np.add.reduceat(weighted, firsts) * powers(INVERSE, size)[firsts])
    return names, np.searchsorted(firsts, starts)


def chosen_names(names: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """One byte for each slot of each text: of the names that fall into the slot, the least decides.

    An empty slot takes the byte of another one, tried in an order that is the same for all texts.
    """
    least = np.full(count * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    slot = (names & np.uint64(SLOTS - 1)).astype(np.int64)
    np.minimum.at(least, texts * SLOTS + slot, names >> np.uint64(7))
    full = least != np.iinfo(np.uint64).max
    found = (least & np.uint64(255)).astype(np.uint8) * full
    empty = np.flatnonzero(~full & np.repeat(full.reshape(-1, SLOTS).any(axis=1), SLOTS))
    for other in OTHER_SLOTS:
        if not len(empty):
            break
        source = empty ^ other
        ready = full[source]
        found[empty[ready]] = found[source[ready]]
        empty = empty[~ready]
    return found.reshape(count, SLOTS)


OTHER_SLOTS = np.random.default_rng(2).permutation(np.arange(1, SLOTS))


def text_prints(texts: list[str]) -> list[bytes]:
    """The fingerprint of each text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    text = np.flatnonzero(lengths)
    if not len(text):
        return [bytes(SLOTS)] * len(texts)
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = (np.cumsum(lengths) - lengths)[text]
    names, owners, level = [], [], 0
    while len(text):
        symbols, starts = phrases(symbols, starts)
        level += 1
        sizes = np.diff(starts, append=len(symbols))
        done = sizes == 1
        if level >= FIRST_LEVEL:
            names.append(symbols)
            owners.append(np.repeat(text, sizes))
        elif done.any():
            # A text this short has no longer phrases than itself.
            names.append(symbols[starts[done]])
            owners.append(text[done])
        if done.any():
            symbols = symbols[np.repeat(~done, sizes)]
            text, sizes = text[~done], sizes[~done]
            starts = np.cumsum(sizes) - sizes
    found = chosen_names(np.concatenate(names), np.concatenate(owners), len(texts))
    return [row.tobytes() for row in found]


def batch_prints(texts: pa.Array) -> Iterator[list[bytes]]:
    some, size = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= BATCH_CHARS:
            yield text_prints(some)
            some, size = [], 0
    yield text_prints(some)


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column, as :data:`SLOTS` bytes."""
    return pa.array([p for some in batch_prints(texts) for p in some], pa.binary())


def likeness(a: Column, b: Column) -> Column:
    """The share of phrases that two texts have in common, from 0 to 1, estimated from their fingerprint columns.

    Equal fingerprints give 1. Of unlike names, one in 256 still has the same byte; this is taken off.
    """
    pairs = F.sequence(F.lit(1), F.lit(SLOTS))
    same = F.size(F.filter(pairs, lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))) / SLOTS
    both = F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))
    nothing = F.lit(bytes(SLOTS))
    return F.when(a == b, 1.0).when((a == nothing) | (b == nothing), 0.0).otherwise(2 * both / (1 + both))
