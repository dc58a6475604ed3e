"""Token ids as binary files that a training job can read at any document.

A file holds the ids of many documents one after another. Where each document ends, and which one it is,
are two growing number sequences in Elias-Fano code: the lower bits of each number are stored
as they are, and the upper bits as steps in a bit string. That takes about two bits more per document than the
lower bits, and the position of any document is found without reading the others.

Files hold disjoint ranges of document ids, in order. They are written beside their final name and then
moved, so a repeated task replaces its file with an equal one. A null text is an empty one;
documents with a null id come first. Rows that repeat an id follow each other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sequin.llm.tokens import encoded

MAGIC = b"SEQTOKS1"
#: Every so many set bits, their position is stored.
SAMPLE = 256
FILES = "file int, path string, documents long, tokens long"


class GrowingNumbers:
    """A sequence of numbers that never decrease, in Elias-Fano code."""

    def __init__(self, count: int, least: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.least, self.low_bits = count, least, low_bits
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> GrowingNumbers:
        n = len(values)
        least = int(values[0]) if n else 0
        above = (values - least).astype(np.uint64)
        low_bits = max(0, (int(above[-1]) // n).bit_length() - 1) if n else 0
        low = np.unpackbits(above.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")[:, :low_bits]
        ones = (above >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        packed = [np.packbits(bits.ravel(), bitorder="little") for bits in (low, high)]
        return cls(n, least, low_bits, *packed, ones[::SAMPLE].astype("<u8"))

    def _low(self, first: int, last: int) -> np.ndarray:
        width = self.low_bits
        begin, end = first * width, last * width
        bits = np.unpackbits(self.low[begin // 8 : (end + 7) // 8], bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(last - first, width).astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((ones - np.arange(self.count)) << self.low_bits) + self._low(0, self.count) + self.least

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, from the bits after the nearest stored position."""
        at = int(self.samples[i // SAMPLE])
        skip, size = i % SAMPLE, 64
        while True:
            bits = np.unpackbits(self.high[at // 8 : at // 8 + size], bitorder="little")[at % 8 :]
            ones = np.flatnonzero(bits)
            if len(ones) > skip:
                break
            size *= 2
        return ((at + int(ones[skip]) - i) << self.low_bits) + int(self._low(i, i + 1)[0]) + self.least

    def to_bytes(self) -> tuple[list[int], bytes]:
        parts = [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]
        return [self.count, self.least, self.low_bits, *map(len, parts)], b"".join(parts)

    @classmethod
    def from_bytes(cls, numbers: list[int], data: bytes) -> GrowingNumbers:
        count, least, low_bits, *sizes = numbers
        a, b, _ = accumulate(sizes)
        low, high = (np.frombuffer(x, np.uint8) for x in (data[:a], data[a:b]))
        return cls(count, least, low_bits, low, high, np.frombuffer(data[b:], "<u8"))


class TokenFile:
    """The documents of one file: ``keys``, ``ends`` and the ids between them."""

    def __init__(self, nulls: int, keys: GrowingNumbers, ends: GrowingNumbers, ids: np.ndarray):
        self.nulls, self.keys, self.ends, self.ids = nulls, keys, ends, ids

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def to_bytes(self) -> bytes:
        keys, ends = self.keys.to_bytes(), self.ends.to_bytes()
        head = {"nulls": self.nulls, "keys": keys[0], "ends": ends[0], "width": self.ids.itemsize}
        text = json.dumps(head).encode()
        return b"".join([MAGIC, len(text).to_bytes(4, "little"), text, keys[1], ends[1], self.ids.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        at = 12 + int.from_bytes(data[8:12], "little")
        head = json.loads(data[12:at])
        found = []
        for name in ("keys", "ends"):
            size = sum(head[name][3:])
            found.append(GrowingNumbers.from_bytes(head[name], data[at : at + size]))
            at += size
        return cls(head["nulls"], *found, np.frombuffer(data, f"<u{head['width']}", offset=at))


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_text: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Writes the files into ``folder`` and returns one row for each, in order of document ids.

    ``folder`` is a path or address that all executors share. Document ids are whole numbers.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    edges = np.array(rows.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0] or [0], np.int64)
    # The ids of small vocabularies fit into two bytes.
    width = 2 if max(_vocabulary_ids(vocabulary_text)) < 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in encoded(batches, vocabulary_text):
            files = [0 if k is None else int(np.searchsorted(edges, k)) for k in keys]
            ids = [np.frombuffer(t, "<u4").astype(f"<u{width}").tobytes() for t in texts]
            columns = [pa.array(files, pa.int32()), pa.array(keys, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, keys, ids = None, [], []
        for batch in batches:
            for number, key, value in zip(*(batch[c].to_pylist() for c in ("file", "doc_id", "ids"))):
                if file is not None and number != file:
                    yield _write_file(folder, file, keys, ids, width)
                    keys, ids = [], []
                file = number
                keys.append(key)
                ids.append(value)
        if keys:
            yield _write_file(folder, file, keys, ids, width)

    files = (
        rows.mapInArrow(encode, "file int, doc_id long, ids binary")
        .repartition(parts, "file")
        .sortWithinPartitions("file", "doc_id")
        .mapInArrow(write, FILES)
    )
    return spark.createDataFrame(sorted(files.collect()), FILES)


def _vocabulary_ids(vocabulary_text: str) -> list[int]:
    content = json.loads(vocabulary_text)
    return [1, *content["model"]["vocab"].values(), *(t["id"] for t in content.get("added_tokens") or [])]


def _write_file(folder: str, file: int, keys: list, ids: list[bytes], width: int) -> pa.RecordBatch:
    nulls = sum(k is None for k in keys)
    ends = np.cumsum([len(x) // width for x in ids])
    known = np.array(keys[nulls:], np.int64)
    content = TokenFile(nulls, GrowingNumbers.of(known), GrowingNumbers.of(ends), np.frombuffer(b"".join(ids), f"<u{width}"))
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    name = f"tokens-{file:06d}.bin"
    draft = f"{root}/_{name}.{uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(content.to_bytes())
    store.move(draft, f"{root}/{name}")
    values = [[file], [f"{folder}/{name}"], [len(keys)], [int(ends[-1])]]
    types = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], [c.split()[0] for c in FILES.split(", ")])


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` among all ids, and its ``ids``.

    ``ids`` holds little-endian 32-bit numbers.
    """
    listed = files.orderBy("file").collect()
    starts = [0, *accumulate(f.tokens for f in listed)]
    spark = files.sparkSession
    places = spark.createDataFrame([(f.path, s) for f, s in zip(listed, starts)], "path string, first long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first"].to_pylist()):
                store, at = FileSystem.from_uri(path)
                with store.open_input_stream(at) as source:
                    file = TokenFile.from_bytes(source.read())
                ends = file.ends.all()
                begins = np.concatenate([[0], ends[:-1]])
                keys = [None] * file.nulls + file.keys.all().tolist()
                ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [pa.array(keys, pa.int64()), pa.array(begins + first), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return places.repartition(max(1, len(listed))).mapInArrow(read, "doc_id long, start long, ids binary")
