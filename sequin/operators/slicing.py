"""Time slicing: spread one key's rows over many tasks without losing matches.

Window functions partition by key, so a key that holds a large share of all rows
(a service account, a gateway address, or the whole input of an unkeyed pattern)
would otherwise be processed by a single task.  Rows are therefore partitioned by
``(key, slice)`` where ``slice = floor(t / width)``.  A match spans less than the
bound ``W`` and ``width >= W``, so copying the first ``W`` of every slice into the
previous slice gives each slice every row a match starting inside it can use.  A
match is then kept only in the slice where its first row lives (``_home`` is true),
so each match is found exactly once.

Copied rows are a fraction ``W / width`` of a sliced key's rows.  Only keys that
need it are sliced: a first, cheap aggregation finds the hot keys (more than a small
share of the usable rows, or more than a task's worth of them; at most
:data:`MAX_HOT_KEYS`, so the list sent to the executors has a fixed bound).  Hot keys get slices of two bounds -- each task then
holds three bounds of that key's rows -- and every other key stays whole, with no
copies.  An unkeyed input is one hot key.  An explicit width slices every key alike.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = "_slice"
HOME = "_home"
T_US = "_t"

# A key is hot above this share of the usable rows, or above this many rows (about what
# one task should sort), whichever is lower; at most this many keys are sliced.
HOT_SHARE = 0.001
HOT_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000


def default_slice_width(bound: timedelta | None) -> timedelta | None:
    """Two bounds; ``None`` when the pattern has no bound."""
    if bound is None:
        return None
    return bound * 2


def hot_keys(
    df: DataFrame, key: list, share: float = HOT_SHARE, rows: int = HOT_ROWS, limit: int = MAX_HOT_KEYS
) -> list:
    """Key values holding more than ``share`` of the rows of ``df`` or more than ``rows``
    rows, the largest ``limit`` of them.

    The per-key counts are computed once (a map-side combined aggregation of the key
    columns) and kept while the total and then the top ``limit`` counts (a bounded
    top-k merged on the driver) are read from them.  Keys beyond the limit are simply
    not sliced.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        if total == 0:
            return []
        threshold = min(share * total, rows)
        top = counts.where(F.col("_n") > F.lit(threshold)).orderBy(F.desc("_n")).limit(limit).collect()
    finally:
        counts.unpersist()
    return [tuple(r[k] for k in key) for r in top]


def key_text(key: list) -> Column:
    """One text per key value, to test membership in the hot list."""
    if len(key) == 1:
        return F.col(key[0]).cast("string")
    return F.concat_ws("\u0001", *[F.col(k).cast("string") for k in key])


def hot_condition(key: list, values: list) -> Column:
    if not values:
        return F.lit(False)
    texts = [str(v[0]) if len(v) == 1 else "\u0001".join(str(x) for x in v) for v in values]
    return key_text(key).isin(texts)


def micros(col: Column, without_zone: bool = False) -> Column:
    """Microseconds since the epoch of a time column.

    A ``timestamp_ntz`` column (``without_zone``) is read as UTC wall-clock time, so the
    result does not depend on the session time zone.
    """
    if without_zone:
        col = F.convert_timezone(F.lit("UTC"), F.current_timezone(), col).cast("timestamp")
    return F.unix_micros(col)


def add_time_slices(
    df: DataFrame,
    t_col: str,
    horizon_us: int | None,
    width_us: int | None,
    sliced: Column | None = None,
) -> DataFrame:
    """Add ``_slice`` and ``_home``; rows near a slice start are also copied backwards.

    ``t_col`` holds microseconds.  With no horizon every row stays in slice 0.  When
    ``sliced`` is given, only rows where it holds are sliced; the others stay in slice 0.
    """
    if horizon_us is None or width_us is None:
        return df.withColumn(SLICE, F.lit(0).cast("long")).withColumn(HOME, F.lit(True))
    if width_us < horizon_us:
        raise ValueError("slice width must be at least the bound")
    t = F.col(t_col)
    offset = F.pmod(t, F.lit(width_us))
    own = ((t - offset) / F.lit(width_us)).cast("long")
    home = F.struct(own.alias(SLICE), F.lit(True).alias(HOME))
    copy = F.struct((own - 1).alias(SLICE), F.lit(False).alias(HOME))
    slices = F.when(offset < F.lit(horizon_us), F.array(home, copy)).otherwise(F.array(home))
    if sliced is not None:
        whole = F.struct(F.lit(0).cast("long").alias(SLICE), F.lit(True).alias(HOME))
        slices = F.when(sliced, slices).otherwise(F.array(whole))
    cols = [c for c in df.columns if c not in (SLICE, HOME)]
    return df.select(*cols, F.inline(slices))
