"""Any pattern on a stream.

The stage predicates are evaluated by Spark as boolean flag columns before the rows
reach the stateful operator, so the per-key function only reads flags; it applies the
same contiguity, repetition and bound rules as the batch plans.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sequin.operators.pattern import Pattern
from sequin.streaming.jobs import _keyed_rows, _match
from sequin.streaming.state import ALL, StreamRule


def _flag(name: str):
    return lambda rows: np.array([bool(v) for v in rows[name].tolist()], dtype=bool)


def rule_for(pattern: Pattern, name: str, key: str | None) -> tuple:
    """A stream rule reading flag columns ``_f0..``, and the flag columns to add."""
    pattern.validate()
    if pattern.bound is None:
        raise ValueError("a streamed pattern needs a bound, which also bounds its state")
    flags = [(f"_f{i}", s.flag) for i, s in enumerate(pattern.stages)]
    stages = tuple((s.contiguity, _flag(f)) for s, (f, _) in zip(pattern.stages, flags))
    rule = StreamRule(name, key, pattern.bound, stages, repeat=pattern.min_repeats)
    return rule, flags


def stream_matches(
    stream: DataFrame,
    pattern: Pattern,
    key: str | None = None,
    time_col: str = "ts",
    order_col: str = "event_id",
    delay: timedelta = timedelta(seconds=5),
    name: str = "pattern",
) -> DataFrame:
    """Matches of ``pattern`` on a streaming DataFrame, one row per match, emitted once
    the watermark (``delay`` behind the newest event time) has passed their last row.

    Columns: ``detector, key_value, first_event_id, last_event_id, start_ts, end_ts,
    event_count`` (the run length of a repeated stage).
    """
    rule, flags = rule_for(pattern, name, key)
    df = stream.withColumnRenamed(time_col, "ts").withColumnRenamed(order_col, "event_id")
    df = df.where(F.col("ts").isNotNull())
    if key is not None:
        df = df.where(F.col(key).isNotNull())
    df = df.select("event_id", "ts", *([key] if key else []), *[c.alias(f) for f, c in flags])
    names = [f for f, _ in flags]
    spec = [(key, F.col(key), F.lit(True))] if key else [(ALL, F.lit(""), F.lit(True))]
    keyed = _keyed_rows(df, spec, names)
    seconds = delay / timedelta(seconds=1)
    out = _match(keyed, [rule], names, f"{seconds} seconds")
    return out.select("detector", "key_value", "first_event_id", "last_event_id", "start_ts", "end_ts", "event_count")
