"""The median of all earlier values of a key, exact, for keys of any size.

A key's values are read in order and kept sorted, which gives any rank at once. A key with too many rows for
that is first cut twice: into stretches of time, and into ranges of values. How many earlier values each range holds
is known from counts per stretch and from the rows of one stretch. That tells in which range a median lies,
and at which rank, so only this range's values have to be read in order. Values that are so common that they
end several ranges get a range of their own, which needs no reading.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sequin.operators.groups import checkpointed
from sequin.operators.slicing import hot_condition, hot_keys

#: Rows of one key that a task keeps sorted.
SORTED_ROWS = 100_000
FOUND = "key string, t long, id long, value double, earlier long, median double"
PLACED = f"{FOUND}, range int, rank long"


def earlier_medians(rows: DataFrame, asked: Column, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """The ``asked`` rows with ``earlier``, the number of the key's rows before them, and their ``median``.

    ``rows`` has ``key``, ``t`` and ``id``, which order a key's rows and aren't null, and ``value``. The median of
    an even number of values is the lower of the two in the middle, and that of none is null.
    """
    rows = rows.select("key", "t", "id", "value", asked.alias("asked"))
    large = hot_keys(rows, ["key"], 1.0, sorted_rows)
    plain = rows.where(~hot_condition(["key"], large)).withColumns({"range": F.lit(0), "rank": F.lit(0).cast("long")})
    nothing_known = F.lit(0).cast("long").alias("earlier")
    if not large:
        return _in_order(plain.select("*", nothing_known))
    cut, edges = _cut(rows.where(hot_condition(["key"], large)))
    placed = checkpointed(_placed(cut, edges))
    # Ranges of a single value, which have odd numbers, are not read.
    values = cut.where("range % 2 = 0").select("key", "t", "id", "value", F.lit(False).alias("asked"), "range", F.lit(0).alias("rank"))
    asks = placed.where("rank > 0").select("key", "t", "id", "value", F.lit(True).alias("asked"), "range", "rank", "earlier")
    ordered = plain.select("*", nothing_known).unionByName(values.select("*", nothing_known)).unionByName(asks)
    return _in_order(ordered).unionByName(placed.where("rank = 0").drop("range", "rank"))


def _cut(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adds the number of each row's ``stretch`` of time and ``range`` of values; also returns each key's ``edges`` of ranges.

    There are few keys but many rows for each, so the edges go to the rows and not the rows of a key to one task.
    """
    most = rows.groupBy("key").count().agg(F.max("count")).first()[0]
    parts = ceil(sqrt(most / 50)) + 1
    shares = [k / parts for k in range(1, parts)]
    edges = checkpointed(
        rows.groupBy("key").agg(
            F.array_distinct(F.percentile_approx("value", shares, 20 * parts)).alias("edges"),
            F.array_distinct(F.percentile_approx("t", shares, 20 * parts)).alias("times"),
        )
    )
    below = F.size(F.filter("edges", lambda e: e < F.col("value")))
    cut = rows.join(F.broadcast(edges), "key").select(
        *rows.columns,
        F.size(F.filter("times", lambda t: t < F.col("t"))).alias("stretch"),
        (2 * below + F.array_contains("edges", F.col("value")).cast("int")).alias("range"),
    )
    return cut, edges.select("key", "edges")


def _placed(cut: DataFrame, edges: DataFrame) -> DataFrame:
    """For each asked row, the range that its median lies in and its rank there, or the median if that is enough.

    A key's counts meet in one task, so they don't carry the edges, which join the stretches afterwards.
    """

    def before(counts: pd.DataFrame) -> pd.DataFrame:
        ranges = int(counts["range"].max()) + 1
        stretches, at = np.unique(counts["stretch"], return_inverse=True)
        held = np.zeros((len(stretches), ranges), np.int64)
        held[at, counts["range"]] = counts["n"]
        earlier = np.cumsum(held, axis=0) - held
        return pd.DataFrame({"key": counts["key"].iloc[0], "stretch": stretches, "held": list(earlier)})

    def place(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["t", "id"])
        held, edges = np.array(known["held"].iloc[0]), known["edges"].iloc[0]
        out = []
        for row in rows.itertuples(index=False):
            if row.asked:
                upto = np.cumsum(held)
                earlier = int(upto[-1])
                middle = (earlier + 1) // 2
                at = int(np.searchsorted(upto, middle)) if earlier else 0
                rank = middle - int(upto[at - 1] if at else 0)
                median = edges[at // 2] if at % 2 else None
                out.append((row.key, row.t, row.id, row.value, earlier, median, at, 0 if at % 2 else rank))
            held[row.range] += 1
        return pd.DataFrame(out, columns=[c.split()[0] for c in PLACED.split(", ")])

    counts = cut.groupBy("key", "stretch", "range").agg(F.count("*").alias("n"))
    known = counts.groupBy("key").applyInPandas(before, "key string, stretch int, held array<long>").join(F.broadcast(edges), "key")
    stretch = ["key", "stretch"]
    rows = cut.select(*stretch, "t", "id", "value", "asked", "range")
    return rows.groupBy(*stretch).cogroup(known.groupBy(*stretch)).applyInPandas(place, PLACED)


def _in_order(rows: DataFrame) -> DataFrame:
    """Reads each range's values in order; a rank of 0 asks for the middle of all before."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, values = None, []
        for batch in batches:
            found = []
            columns = [batch[c].to_pylist() for c in ("key", "range", "t", "id", "value", "asked", "rank", "earlier")]
            for key, part, t, i, value, asked, rank, earlier in zip(*columns):
                if group != (key, part):
                    group, values = (key, part), []
                if asked:
                    known = rank > 0
                    middle = rank if known else (len(values) + 1) // 2
                    found.append((key, t, i, value, earlier if known else len(values), values[middle - 1] if values else None))
                if not rank:
                    insort(values, value)
            types = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
            lists = zip(*found) if found else [[]] * len(types)
            names = [c.split()[0] for c in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(lists, types)], names)

    # An ask comes before the value of its own row.
    in_order = rows.repartition("key", "range").sortWithinPartitions("key", "range", "t", "id", F.desc("rank"))
    return in_order.mapInArrow(read, FOUND)
