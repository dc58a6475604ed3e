"""Batch pattern matching with window functions.

``find_matches`` applies a :class:`~sequin.operators.pattern.Pattern` to a DataFrame
and returns one row per match.  The physical plan is always: scan, (optional) filter,
one hash exchange on ``(key, slice)``, sort, a stack of window operators sharing that
sort, and a filter.  No Python runs per row.  Before it, a small counting pass over
the key column finds the hot keys that get time slices (see ``slicing``).

Chains take one of three plans:

* every stage strict -- ``lead`` by 1..n-1 over all usable rows;
* every stage relaxed with one common predicate -- filter first, then ``lead``;
* anything else -- built from the last stage backwards over a descending order, where
  a strict stage reads the next row with ``lag`` and a relaxed stage reads the first
  later qualifying row with a running ``last(..., ignorenulls)``, which is linear.

A repeated stage is matched from each run's last row: it gets an array of the qualifying rows
of its time, and every one less than one bound and at least ``n - 1`` rows back
starts a match, which is cut from that array.  Per-key counts (``repeat_counts``) and per-first-row counts
(``repeat_start_counts``) use growing frames instead and never list matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sequin.operators.pattern import RELAXED, STRICT, Pattern
from sequin.operators.slicing import (
    HOME,
    SLICE,
    T_US,
    add_time_slices,
    default_slice_width,
    hot_condition,
    hot_keys,
    micros,
)

_EV = "_ev"


@dataclass(frozen=True, eq=False)
class SlicedInput:
    """Usable rows with ``_t``, ``_slice`` and ``_home``, shared by several patterns.

    Build with :func:`slice_input`; any pattern whose bound is at most ``horizon``
    may be matched against it, so one read and one exchange can serve many detectors.
    """

    df: DataFrame
    key: tuple
    time_col: str
    order_col: str
    horizon: timedelta | None
    width: timedelta | None

    @property
    def parts(self) -> list:
        return [*self.key, SLICE]


def _us(d: timedelta | None) -> int | None:
    return None if d is None else d // timedelta(microseconds=1)


def slice_input(
    df: DataFrame,
    key=(),
    time_col: str = "ts",
    order_col: str = "event_id",
    horizon: timedelta | None = None,
    width: timedelta | None = None,
    prefilter: Column | None = None,
) -> SlicedInput:
    """Keep usable rows (non-null key and time), add time slices for ``horizon``.

    Without ``width``, hot keys are found first and only they are sliced (two bounds
    wide); with ``width``, every key is sliced at that width.
    """
    key = tuple([key] if isinstance(key, str) else key)
    cond = F.col(time_col).isNotNull()
    for k in key:
        cond = cond & F.col(k).isNotNull()
    usable = df.where(cond)
    if prefilter is not None:
        # a null predicate drops the row here just as false does; left unwrapped, the
        # predicate can be pushed into the Parquet scan
        usable = usable.where(prefilter)
    ntz = isinstance(df.schema[time_col].dataType, T.TimestampNTZType)
    usable = usable.withColumn(T_US, micros(F.col(time_col), without_zone=ntz))
    only = None
    if width is None:
        width = default_slice_width(horizon)
        if key and horizon is not None:
            only = hot_condition(list(key), hot_keys(usable, list(key)))
    sliced = add_time_slices(usable, T_US, _us(horizon), _us(width), only)
    return SlicedInput(sliced, key, time_col, order_col, horizon, width)


def _dedup(df: DataFrame, w: Window, order_col: str) -> DataFrame:
    """Drop exact copies (same key, time and tie-break), which sort next to each other."""
    dup = F.coalesce(F.lag(F.col(order_col)).over(w) == F.col(order_col), F.lit(False))
    return df.withColumn("_dup", dup).where(~F.col("_dup")).drop("_dup")


def _event(payload: list, time_col: str, order_col: str) -> Column:
    fields = [order_col, time_col] + [c for c in payload if c not in (order_col, time_col)]
    return F.struct(*[F.col(c) for c in fields], F.col(T_US))


def _payload(payload, key) -> list:
    if payload is None:
        return []
    return [c for c in payload if c not in key]


def _check_input(src: SlicedInput, pattern: Pattern) -> None:
    if pattern.bound is not None and src.horizon is not None and pattern.bound > src.horizon:
        raise ValueError("the shared input was sliced for a shorter bound than this pattern")
    if pattern.bound is None and src.horizon is not None:
        raise ValueError("a pattern without a bound needs an unsliced input")


def find_matches(
    df,
    pattern: Pattern,
    key=(),
    time_col: str = "ts",
    order_col: str = "event_id",
    payload=None,
    slice_width: timedelta | None = None,
    members: bool = False,
    distinct_counts: dict | None = None,
) -> DataFrame:
    """Apply ``pattern`` to ``df``; one row per match.

    ``df`` is a DataFrame or a :class:`SlicedInput`.  ``payload`` lists extra columns
    carried in each event struct (the tie-break and time columns always are).  A
    streaming ``df`` is matched with per-key state instead (see
    :func:`sequin.streaming.patterns.stream_matches` for its columns).

    Chains return the key columns, one struct column per stage, ``start_ts`` and
    ``end_ts``.  A repeated stage returns the key columns, ``first`` and ``last``
    event structs, ``event_count``, the member structs in order when ``members`` is
    set (named after the stage), and for each ``name -> column`` of
    ``distinct_counts`` the number of distinct non-null values among the members.
    """
    pattern.validate()
    if not isinstance(df, SlicedInput) and df.isStreaming:
        from sequin.streaming.patterns import stream_matches

        if payload or members or distinct_counts:
            raise ValueError("a streamed pattern returns no payload, members or distinct counts")
        keys = [key] if isinstance(key, str) else list(key)
        if len(keys) > 1:
            raise ValueError("a streamed pattern takes at most one key column")
        return stream_matches(df, pattern, keys[0] if keys else None, time_col, order_col)
    if isinstance(df, SlicedInput):
        _check_input(df, pattern)
        src, prefiltered = df, False
    else:
        prefilter = None
        if pattern.is_repeat:
            prefilter = pattern.stages[0].condition
        elif all(s.contiguity == RELAXED for s in pattern.stages[1:]) and len(pattern.stages) > 1:
            prefilter = pattern.stages[0].condition
            for s in pattern.stages[1:]:
                prefilter = prefilter | s.condition
        src = slice_input(df, key, time_col, order_col, pattern.bound, slice_width, prefilter)
        prefiltered = prefilter is not None
    pl = _payload(payload, src.key)
    if pattern.is_repeat:
        if pattern.bound is None:
            raise ValueError("a repeated stage needs a bound")
        return _repeat(src, pattern, pl, members, distinct_counts or {}, prefiltered)
    return _chain(src, pattern, pl)


def _flags(df: DataFrame, pattern: Pattern) -> DataFrame:
    return df.select("*", *[s.flag.alias(f"_f{i}") for i, s in enumerate(pattern.stages)])


def _chain(src: SlicedInput, pattern: Pattern, payload: list) -> DataFrame:
    stages = pattern.stages
    n = len(stages)
    order_col, time_col = src.order_col, src.time_col
    bound_us = pattern.bound_us
    df = _flags(src.df, pattern).withColumn(_EV, _event(payload, time_col, order_col))
    relaxed_same = n > 1 and all(s.contiguity == RELAXED for s in stages[1:]) and len(
        {str(s.condition) for s in stages}
    ) == 1
    all_strict = all(s.contiguity == STRICT for s in stages[1:])

    if all_strict or relaxed_same:
        w = Window.partitionBy(*src.parts).orderBy(T_US, order_col)
        df = _dedup(df, w, order_col)
        if relaxed_same:
            df = df.where(F.col("_f0"))
        ok = F.col("_f0")
        cols = [F.col(_EV).alias(stages[0].name)]
        for j in range(1, n):
            if not relaxed_same:
                ok = ok & F.coalesce(F.lead(F.col(f"_f{j}"), j).over(w), F.lit(False))
            cols.append(F.lead(F.col(_EV), j).over(w).alias(stages[j].name))
        df = df.select(*src.key, HOME, ok.alias("_ok"), *cols)
        df = df.where(F.col("_ok") & F.col(HOME) & F.col(stages[-1].name).isNotNull())
    else:
        wd = Window.partitionBy(*src.parts).orderBy(F.col(T_US).desc(), F.col(order_col).desc())
        df = _dedup(df, wd, order_col)
        last = stages[-1].name
        df = df.withColumn("_s", F.when(F.col(f"_f{n - 1}"), F.struct(F.col(_EV).alias(last))))
        for i in range(n - 2, -1, -1):
            nxt_stage = stages[i + 1]
            if nxt_stage.contiguity == STRICT:
                nxt = F.lag(F.col("_s"), 1).over(wd)
            else:
                marked = F.when(F.col(f"_f{i + 1}"), F.struct(F.col("_s").alias("s")))
                frame = wd.rowsBetween(Window.unboundedPreceding, -1)
                nxt = F.last(marked, ignorenulls=True).over(frame).getField("s")
            df = df.withColumn("_n", nxt)
            later = [F.col("_n").getField(s.name).alias(s.name) for s in stages[i + 1 :]]
            built = F.struct(F.col(_EV).alias(stages[i].name), *later)
            df = df.withColumn("_s", F.when(F.col(f"_f{i}") & F.col("_n").isNotNull(), built)).drop("_n")
        df = df.where(F.col("_s").isNotNull() & F.col(HOME))
        df = df.select(*src.key, HOME, *[F.col("_s").getField(s.name).alias(s.name) for s in stages])

    first, last = stages[0].name, stages[-1].name
    if bound_us is not None:
        span = F.col(last).getField(T_US) - F.col(first).getField(T_US)
        df = df.where(span < F.lit(bound_us))
    out = [F.col(s.name).dropFields(T_US).alias(s.name) for s in stages]
    return df.select(
        *src.key,
        *out,
        F.col(first).getField(time_col).alias("start_ts"),
        F.col(last).getField(time_col).alias("end_ts"),
    )


def _numbered(src: SlicedInput, pattern: Pattern, prefiltered: bool) -> tuple:
    """Qualifying rows, copies dropped, numbered 1.. per (key, slice) in time order."""
    w = Window.partitionBy(*src.parts).orderBy(T_US, src.order_col)
    df = src.df
    if not prefiltered:
        df = df.where(pattern.stages[0].flag)
    df = _dedup(df, w, src.order_col)
    return df.withColumn("_rn", F.row_number().over(w)), w


def _repeat(
    src: SlicedInput,
    pattern: Pattern,
    payload: list,
    members: bool,
    distinct_counts: dict,
    prefiltered: bool,
) -> DataFrame:
    """Every run, listed from its last row, which holds the rows around it as an array.

    Runs by far outnumber the rows, and Spark keeps in memory all that one row is exploded to. So each last row is exploded
    by itself, and a task never holds more than the runs that end on one row. Higher-order functions would end the generated
    code that lists the runs, and each run would then carry a copy of the array. So runs are cut with plain functions only.
    """
    n, name = pattern.min_repeats, pattern.stages[0].name
    num, _ = _numbered(src, pattern, prefiltered)
    nexts = []
    for i, (_, c) in enumerate(sorted(distinct_counts.items())):
        # position of the next row with the same value: a row counts towards a run's
        # distinct values only at the last occurrence of its value in the run
        same = Window.partitionBy(*src.parts, c).orderBy(T_US, src.order_col)
        num = num.withColumn(f"_nx{i}", F.when(F.col(c).isNull(), 0).otherwise(F.lead("_rn").over(same)))
        nexts.append(f"_nx{i}")
    older = Window.partitionBy(*src.parts).orderBy(T_US).rangeBetween(Window.unboundedPreceding, -pattern.bound_us)
    event = _event(payload, src.time_col, src.order_col).dropFields(T_US)
    rows = num.select(*src.parts, HOME, T_US, "_rn", (F.coalesce(F.max("_rn").over(older), F.lit(0)) + 1).alias("_from"), event.alias("last"), *nexts)
    ends = _with_rows_before(rows, src.parts, pattern.bound_us, nexts)
    lowest, highest = F.col("_from") - F.col("_skipped"), F.least(F.col("_j") - (n - 1), F.col("_homes"))
    ends = ends.where(lowest <= highest)
    if nexts:
        ends, lowest, highest = _with_distinct_counts(ends, src.parts, nexts, lowest, highest)
    runs = ends.select("*", F.explode(F.sequence(lowest, highest)).alias("_i"))
    first = F.get("_rows", F.col("_i") - 1)
    size = F.col("_j") - F.col("_i") + 1
    return runs.select(
        *src.key,
        first.alias("first"),
        "last",
        first[src.time_col].alias("start_ts"),
        F.col("last")[src.time_col].alias("end_ts"),
        size.cast("long").alias("event_count"),
        *([F.slice("_rows", F.col("_i"), size).alias(name)] if members else []),
        *[F.coalesce(F.get(c, F.col("_i") - 1), F.lit(0)).cast("long").alias(out) for c, out in zip(nexts, sorted(distinct_counts))],
    )


def _with_rows_before(rows: DataFrame, parts: list, bound_us: int, nexts: list) -> DataFrame:
    """Each row with ``_rows``, an array of the rows around it that holds all of the last bound, and its position ``_j`` there.
    With ``nexts``, ``_marks`` holds the number and these columns of the same rows.

    Rows share the array of their period of two bounds, which also holds the bound before it. ``_skipped`` rows of the key
    come before the array, and its first ``_homes`` rows may start a match.
    """
    period = lambda t: F.call_function("div", t, F.lit(2 * bound_us))
    own = period(F.col(T_US))
    used = F.sequence(own, period(F.col(T_US) + (bound_us - 1)))
    rows = rows.select("*", own.alias("_own"), F.explode(used).alias("_period"))
    whole = Window.partitionBy(*parts, "_period").orderBy("_rn").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skipped = F.min("_rn").over(whole) - 1
    return rows.select(
        *parts,
        (F.col("_own") == F.col("_period")).alias("_ends_here"),
        "_rn",
        "_from",
        "last",
        skipped.alias("_skipped"),
        (F.col("_rn") - skipped).alias("_j"),
        F.count_if(F.col(HOME)).over(whole).cast("int").alias("_homes"),
        F.collect_list("last").over(whole).alias("_rows"),
        *([F.collect_list(F.struct("_rn", *nexts)).over(whole).alias("_marks")] if nexts else []),
    ).where("_ends_here")


def _with_distinct_counts(ends: DataFrame, parts: list, nexts: list, lowest: Column, highest: Column) -> tuple:
    """Per last row, the distinct values of the run from each first row on, as one array for each column of ``nexts``.

    Only the rows of the longest run are kept, and positions count from its first row. The runs that end on one row are
    counted together, from the last occurrences of the values, so that listed runs need no sort.
    """
    size = F.col("_j") - lowest + 1
    ends = ends.select(
        *parts,
        "last",
        *[F.slice(a, lowest, size).alias(a) for a in ("_rows", "_marks")],
        (highest - lowest + 1).alias("_to"),
        size.alias("_j"),
        (F.col("_from") - 1).alias("_skipped"),
        F.col("_rn").alias("_end"),
    )

    def last_ones(c: str) -> Column:
        return F.filter("_marks", lambda row: row[c].isNull() | (row[c] > F.col("_end")))["_rn"]

    def counts(c: str) -> Column:
        before = lambda k: F.coalesce(F.get(c, k - 1), F.col("_skipped"))
        return F.flatten(F.transform(c, lambda at, k: F.array_repeat(F.size(c) - k, at - before(k))))

    ends = ends.select("*", *[last_ones(c).alias(c) for c in nexts])
    return ends.select(*parts, "last", "_rows", "_to", "_j", *[counts(c).alias(c) for c in nexts]), F.lit(1), F.col("_to")


def repeat_counts(
    df,
    pattern: Pattern,
    key=(),
    time_col: str = "ts",
    order_col: str = "event_id",
    slice_width: timedelta | None = None,
) -> DataFrame:
    """Per key: ``match_count`` and ``longest_run`` of a repeated stage, without listing.

    Seen from a run's last row ``j`` (numbered ``rn``), the possible first rows are the
    qualifying rows after the last one at least one bound older, up to ``rn - n + 1``.
    That older row is found with a growing range frame, so the cost is linear in the
    input however many matches there are.
    """
    pattern.validate()
    if not pattern.is_repeat or pattern.bound is None:
        raise ValueError("repeat_counts needs a repeated stage with a bound")
    n, bound_us = pattern.min_repeats, pattern.bound_us
    if isinstance(df, SlicedInput):
        _check_input(df, pattern)
        src, prefiltered = df, False
    else:
        src = slice_input(df, key, time_col, order_col, pattern.bound, slice_width, pattern.stages[0].condition)
        prefiltered = True
    num, _ = _numbered(src, pattern, prefiltered)
    older = Window.partitionBy(*src.parts).orderBy(T_US).rangeBetween(Window.unboundedPreceding, -bound_us)
    whole = Window.partitionBy(*src.parts)
    num = num.withColumn("_before", F.coalesce(F.max("_rn").over(older), F.lit(0)))
    num = num.withColumn("_homes", F.sum(F.col(HOME).cast("long")).over(whole))
    last_start = F.least(F.col("_rn") - F.lit(n - 1), F.col("_homes"))
    count = F.greatest(last_start - F.col("_before"), F.lit(0))
    per_end = num.select(*src.key, count.alias("_c"), (F.col("_rn") - F.col("_before")).alias("_len"))
    per_end = per_end.where(F.col("_c") > 0)
    return per_end.groupBy(*src.key).agg(
        F.sum("_c").cast("long").alias("match_count"),
        F.max("_len").cast("long").alias("longest_run"),
    )


def counts_by_bound(src: SlicedInput, pattern: Pattern, bounds: list) -> DataFrame:
    """Per key (and slice): an array of how many matches ``pattern`` has with each of ``bounds`` in place of its own.

    All bounds are evaluated in one pass over rows sorted once. A chain's stages don't depend on the bound, so each
    match counts for every bound that it stays below. Runs of a repeated stage are counted per last row and never listed.
    """
    widest = max(bounds)
    if src.horizon is not None and widest > src.horizon:
        raise ValueError("the shared input was sliced for a shorter bound")
    pattern = pattern.within(widest)
    limits = [_us(b) for b in bounds]
    if not pattern.is_repeat:
        span = F.unix_micros("end_ts") - F.unix_micros("start_ts")
        counts = [F.count_if(span < limit) for limit in limits]
        return _chain(src, pattern, []).groupBy(*src.key).agg(F.array(*counts).alias("counts"))
    num, _ = _numbered(src, pattern, False)
    ordered = Window.partitionBy(*src.parts).orderBy(T_US)
    older = [F.max("_rn").over(ordered.rangeBetween(Window.unboundedPreceding, -limit)) for limit in limits]
    homes = F.sum(F.col(HOME).cast("long")).over(Window.partitionBy(*src.parts))
    num = num.select(*src.key, "_rn", homes.alias("_homes"), *[o.alias(f"_o{i}") for i, o in enumerate(older)])
    last_start = F.least(F.col("_rn") - F.lit(pattern.min_repeats - 1), F.col("_homes"))
    found = [F.greatest(last_start - F.coalesce(f"_o{i}", F.lit(0)), F.lit(0)) for i in range(len(limits))]
    return num.groupBy(*src.key).agg(F.array(*[F.sum(f).cast("long") for f in found]).alias("counts"))


def widest_runs(src: SlicedInput, pattern: Pattern, distinct: str) -> DataFrame:
    """Per last row of a repeated stage, the longest run that ends there.

    Returns the key columns, ``event_count`` and ``distinct_count``, the number of distinct non-null
    values of column ``distinct`` in the run. Runs shorter than the stage asks for are listed too. Of rows with
    equal times only the last one's run is meant, so the others give its numbers as well.
    """
    pattern.validate()
    if not pattern.is_repeat or pattern.bound is None:
        raise ValueError("widest_runs needs a repeated stage with a bound")
    _check_input(src, pattern)
    num, _ = _numbered(src, pattern, False)
    run = Window.partitionBy(*src.parts).orderBy(T_US).rangeBetween(1 - pattern.bound_us, 0)
    return num.select(
        *src.key,
        F.count("*").over(run).alias("event_count"),
        F.size(F.collect_set(distinct).over(run)).cast("long").alias("distinct_count"),
    )


def repeat_start_counts(
    df,
    pattern: Pattern,
    key=(),
    time_col: str = "ts",
    order_col: str = "event_id",
    slice_width: timedelta | None = None,
    min_distinct: tuple | None = None,
) -> DataFrame:
    """Per first row of a repeated stage: how many matches start there, without listing.

    Returns the key columns, ``start_ts``, ``end_ts`` (of the longest match) and ``match_count``
    (rows with at least one match).  From first row ``i`` (numbered ``rn``), the last row a match can reach is
    the one before the first row at least one bound later -- a growing range frame over
    the descending order -- so ``e - rn - n + 2`` matches start at ``i``.

    ``min_distinct=(column, 2)`` keeps only runs holding two or more distinct values of
    ``column``: the earliest such last row is the first row after ``i``'s run of equal
    values, found from run boundaries, so the count stays linear.
    """
    pattern.validate()
    if not pattern.is_repeat or pattern.bound is None:
        raise ValueError("repeat_start_counts needs a repeated stage with a bound")
    n, bound_us = pattern.min_repeats, pattern.bound_us
    if isinstance(df, SlicedInput):
        _check_input(df, pattern)
        src, prefiltered = df, False
    else:
        src = slice_input(df, key, time_col, order_col, pattern.bound, slice_width, pattern.stages[0].condition)
        prefiltered = True
    num, w = _numbered(src, pattern, prefiltered)
    beyond = Window.partitionBy(*src.parts).orderBy(F.col(T_US).desc()).rangeBetween(Window.unboundedPreceding, -bound_us)
    whole = Window.partitionBy(*src.parts)
    time = F.col(src.time_col)
    num = num.withColumn("_row", F.struct("_rn", F.lag(time).over(w).alias("before"))).withColumn("_own", F.struct("_rn", time.alias("at")))
    num = num.withColumn("_beyond", F.min("_row").over(beyond)).withColumn("_last", F.max("_own").over(whole))
    reach = F.coalesce(F.col("_beyond._rn") - 1, F.col("_last._rn"))
    end = F.when(F.col("_beyond").isNull(), F.col("_last.at")).otherwise(F.col("_beyond.before"))
    first_end = F.col("_rn") + F.lit(n - 1)
    if min_distinct is not None:
        col, at_least = min_distinct
        if at_least != 2:
            raise ValueError("only two or more distinct values are supported")
        changed = F.coalesce(F.lag(F.col(col)).over(w) != F.col(col), F.lit(True)).cast("long")
        num = num.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        run_end = F.max("_rn").over(Window.partitionBy(*src.parts, "_run"))
        num = num.withColumn("_run_end", run_end)
        first_end = F.greatest(first_end, F.col("_run_end") + 1)
    count = F.greatest(reach - first_end + 1, F.lit(0))
    out = num.where(F.col(HOME)).select(*src.key, F.col(src.time_col).alias("start_ts"), end.alias("end_ts"), count.cast("long").alias("match_count"))
    return out.where(F.col("match_count") > 0)
