"""Language identification by the rank order of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, learned from labelled
texts. A text gets a profile of the same kind. Its distance from a language is how far its n-grams
are out of place there, summed up, and the nearest language wins.

A text that is null or has no letter is ``und`` with score 0. Among equal distances the first
language by name wins. Without labelled texts every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PROFILE = 400
#: N-grams that a task gathers before it passes their counts on.
GATHERED = 1_000_000
NO_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str | None) -> np.ndarray:
    """All n-grams of a text as numbers that hold up to three code points.

    Letters are in lower case, and one space stands for everything between words. An n-gram has spaces
    only at its ends.
    """
    letters = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    two = (one[:-1] << 21) | one[1:]
    three = (two[:-1] << 21) | one[2:]
    space = one == 32
    return np.concatenate([one[~space], two, three[~space[1:-1]]])


def ranked(grams: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, smaller numbers first among equals."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(examples: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``gram`` and ``rank`` from 0, learned from all rows with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for value, name in zip(batch["text"], batch["lang"].to_pylist()):
                grams = ngrams(value.as_py())
                waiting.setdefault(name, []).append(grams)
                size += len(grams)
                if size > GATHERED:
                    _add(sums, waiting)
                    size = 0
            if sum(len(g) for g, _ in sums.values()) > GATHERED:
                yield from _counts(sums)
                sums = {}
        _add(sums, waiting)
        yield from _counts(sums)

    rows = examples.select(examples[text].alias("text"), examples[lang].alias("lang")).where("lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.select("lang", "gram", (F.row_number().over(order) - 1).alias("rank")).where(F.col("rank") < PROFILE)


def _add(sums: dict, waiting: dict) -> None:
    for name, parts in waiting.items():
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        if name in sums:
            both = np.concatenate([sums[name][0], grams])
            weights = np.concatenate([sums[name][1], counts])
            grams, at = np.unique(both, return_inverse=True)
            counts = np.bincount(at, weights, len(grams)).astype(np.int64)
        sums[name] = grams, counts
    waiting.clear()


def _counts(sums: dict) -> Iterator[pa.RecordBatch]:
    for name, (grams, counts) in sums.items():
        columns = [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts.astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def identified(docs: DataFrame, profiles: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``; the profiles are a few hundred rows for each language."""
    known: dict[str, list[int]] = {}
    for row in profiles.orderBy("lang", "rank").collect():
        known.setdefault(row["lang"], []).append(row["gram"])
    names = sorted(known)
    tables = [(np.sort(known[n]), np.argsort(known[n])) for n in names]

    def identify(value: str | None) -> tuple[str, float]:
        own = ranked(ngrams(value))
        if not len(own) or not names:
            return UNKNOWN, 0.0
        places = np.arange(len(own))
        distances = []
        for grams, ranks in tables:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            moved = np.where(grams[at] == own, np.abs(ranks[at] - places), PROFILE)
            distances.append(int(moved.sum()))
        best = int(np.argmin(distances))
        return names[best], 1 - distances[best] / (PROFILE * len(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(v.as_py()) for v in batch["text"]]
            columns = [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
