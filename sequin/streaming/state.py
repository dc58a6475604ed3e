"""Stateful per-key matching for Structured Streaming.

One ``applyInPandasWithState`` evaluates every rule of a stream for a key, so a single
read of the stream feeds all detectors.  Rows are grouped by ``(_kind, _key)``: each
input row is copied once per key kind the rules use (account, address, or the whole
stream), so address- and account-keyed rules share one stateful operator.

Per key the state holds the rows not yet released and the released rows of the last
bound.  On every call, driven by new rows or by an event-time timeout:

1. new rows are added, copies of a known ``event_id`` skipped;
2. rows at or below the watermark are released -- no later on-time row can sort before
   them, so the released rows are final and in ``(ts, event_id)`` order (Spark's
   watermark never drops below the epoch, so event times are assumed to lie more than
   the delay after 1970);
3. every match whose last row was just released is emitted;
4. released rows more than one bound behind the watermark are dropped, and a timeout
   is set for the next release, or for the moment the key's state can be removed.
"""

from __future__ import annotations

import json
import warnings
from dataclasses import dataclass, field
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from sequin.streaming import kernels

# Output frames often hold all-null columns (fields a rule does not fill); pandas warns
# about that on every micro-batch when Spark joins them up.  The result is unaffected.
warnings.filterwarnings(
    "ignore", message="The behavior of DataFrame concatenation with empty or all-NA entries", category=FutureWarning
)

KIND = "_kind"
KEY = "_key"
T_US = "_t"
ALL = "all"

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("detector", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("first_event_id", T.LongType()),
        T.StructField("last_event_id", T.LongType()),
        T.StructField("start_us", T.LongType()),
        T.StructField("end_us", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("ip", T.StringType()),
        T.StructField("first_ip", T.StringType()),
        T.StructField("last_ip", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount_nan", T.BooleanType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("rows", T.StringType())])


@dataclass(frozen=True)
class StreamRule:
    """A detector for the stateful matcher.

    ``stages`` is a tuple of ``(contiguity, predicate)`` where a predicate maps the
    key's columns (a dict of numpy arrays) to a boolean array.  A rule with
    ``repeat`` set has a single stage matched ``repeat`` or more times; ``distinct``
    and ``min_distinct`` keep only runs with that many distinct values of a column.
    ``sum_col`` adds the members' values up as ``total_amount``; ``extra`` fills more
    output columns from ``(rows, first, last, members)``; ``accept`` drops output rows.
    ``batch`` is the detector of the same name for stored tables, which stream jobs apply to
    rows that have become final.
    """

    name: str
    key: str | None
    bound: timedelta
    stages: tuple
    repeat: int | None = None
    distinct: str | None = None
    min_distinct: int = 0
    sum_col: str | None = None
    extra: tuple = field(default_factory=tuple)
    accept: object = None
    batch: object = None

    @property
    def kind(self) -> str:
        return self.key if self.key is not None else ALL

    @property
    def bound_us(self) -> int:
        return self.bound // timedelta(microseconds=1)


def _empty(columns: list) -> dict:
    return {c: np.array([], dtype=object) for c in columns} | {"event_id": np.array([], dtype=np.int64), T_US: np.array([], dtype=np.int64), "_rel": np.array([], dtype=bool)}


def _decode(blob: str, columns: list) -> dict:
    raw = json.loads(blob)
    out = {c: np.array(raw[c], dtype=object) for c in columns}
    out["event_id"] = np.array(raw["event_id"], dtype=np.int64)
    out[T_US] = np.array(raw[T_US], dtype=np.int64)
    out["_rel"] = np.array(raw["_rel"], dtype=bool)
    return out


def _encode(rows: dict, columns: list) -> str:
    raw = {c: [None if (isinstance(v, float) and np.isnan(v)) else v for v in rows[c].tolist()] for c in columns}
    raw["event_id"] = rows["event_id"].tolist()
    raw[T_US] = rows[T_US].tolist()
    raw["_rel"] = rows["_rel"].tolist()
    return json.dumps(raw)


def _frame(rows: list) -> pd.DataFrame:
    """Output rows as a frame whose dtypes match ``OUTPUT_SCHEMA`` (nullable ints, bools)."""
    df = pd.DataFrame(rows, columns=[f.name for f in OUTPUT_SCHEMA.fields])
    for f in OUTPUT_SCHEMA.fields:
        if isinstance(f.dataType, T.LongType):
            df[f.name] = df[f.name].astype("Int64")
        elif isinstance(f.dataType, T.DoubleType):
            df[f.name] = pd.to_numeric(df[f.name], errors="coerce").astype("float64")
        elif isinstance(f.dataType, T.BooleanType):
            df[f.name] = df[f.name].astype("boolean")
        else:
            df[f.name] = df[f.name].astype(object).where(df[f.name].notna(), None)
    return df


def _take(rows: dict, idx) -> dict:
    return {k: v[idx] for k, v in rows.items()}


def _match_rule(rule: StreamRule, key_value, rel: dict, newly: np.ndarray) -> list:
    """Output rows of ``rule`` over released rows ``rel`` ending on a newly released row."""
    ts = rel[T_US]
    out = []
    if rule.repeat is not None:
        flag = rule.stages[0][1](rel)
        first, last = kernels.runs(ts, flag, rule.repeat, rule.bound_us)
        sel = newly[last]
        first, last = first[sel], last[sel]
        counts = None
        if rule.distinct is not None:
            counts = kernels.distinct_in_range(rel[rule.distinct], flag, first, last)
        q = np.flatnonzero(flag)
        pos = np.empty(len(ts), dtype=np.int64)
        pos[q] = np.arange(len(q))
        for m in range(len(first)):
            a, b = int(first[m]), int(last[m])
            uc = int(counts[m]) if counts is not None else None
            if counts is not None and uc < rule.min_distinct:
                continue
            out.append(_row(rule, key_value, rel, a, b, event_count=int(pos[b] - pos[a] + 1), user_count=uc))
        return [r for r in out if r is not None]
    flags = [p(rel) for _, p in rule.stages]
    contiguity = [c for c, _ in rule.stages]
    m = kernels.chain(ts, flags, contiguity, rule.bound_us)
    if len(m):
        m = m[newly[m[:, -1]]]
    for r in m:
        out.append(_row(rule, key_value, rel, int(r[0]), int(r[-1]), members=r))
    return [r for r in out if r is not None]


def _row(rule, key_value, rel, a, b, event_count=None, user_count=None, members=None) -> dict:
    row = {
        "detector": rule.name,
        "key_value": key_value,
        "first_event_id": int(rel["event_id"][a]),
        "last_event_id": int(rel["event_id"][b]),
        "start_us": int(rel[T_US][a]),
        "end_us": int(rel[T_US][b]),
        "event_count": event_count,
        "user_count": user_count,
        "total_amount": None,
        "ip": None,
        "first_ip": None,
        "last_ip": None,
        "transaction_type": None,
        "amount_nan": None,
    }
    if rule.sum_col is not None and members is not None:
        total = 0.0
        for i in members:
            total = total + float(rel[rule.sum_col][int(i)])
        row["total_amount"] = total
    for name, fn in rule.extra:
        row[name] = fn(rel, a, b, members)
    if rule.accept is not None and not rule.accept(row):
        return None
    return row


def make_state_function(rules: list, columns: list, audit=None):
    """The function for ``applyInPandasWithState`` evaluating ``rules`` per key.

    ``columns`` are the payload columns the predicates read (besides ``event_id`` and
    ``_t``).  ``audit``, if given, maps the new, deduplicated rows of a call to extra
    output rows (dicts), emitted on arrival.
    """
    by_kind: dict = {}
    for r in rules:
        by_kind.setdefault(r.kind, []).append(r)
    horizon = {k: max(r.bound_us for r in rs) for k, rs in by_kind.items()}
    widest = max(horizon.values())
    names = [f.name for f in OUTPUT_SCHEMA.fields]

    def fn(key, pdfs, state):
        kind, key_value = key
        rules_here = by_kind.get(kind, []) if key_value is not None else []
        rows = _decode(state.get[0], columns) if state.exists else _empty(columns)
        new_rows = []
        if not state.hasTimedOut:
            for pdf in pdfs:
                if len(pdf):
                    new_rows.append(pdf)
        audit_rows = []
        if new_rows:
            pdf = pd.concat(new_rows, ignore_index=True).drop_duplicates("event_id")
            known = set(rows["event_id"].tolist())
            pdf = pdf[~pdf["event_id"].isin(known)]
            if audit is not None and len(pdf):
                audit_rows = audit(pdf)
            add = {c: pdf[c].to_numpy(dtype=object) for c in columns}
            add["event_id"] = pdf["event_id"].to_numpy(dtype=np.int64)
            add[T_US] = pdf[T_US].to_numpy(dtype=np.int64)
            add["_rel"] = np.zeros(len(pdf), dtype=bool)
            rows = {k: np.concatenate([rows[k], add[k]]) for k in rows}
        order = np.lexsort((rows["event_id"], rows[T_US]))
        rows = _take(rows, order)
        out = []
        reach = horizon.get(kind, widest) if rules_here else widest
        wm_ms = state.getCurrentWatermarkMs()
        wm_us = wm_ms * 1000
        release = rows[T_US] <= wm_us
        newly = release & ~rows["_rel"]
        if newly.any():
            rel_idx = np.flatnonzero(release)
            rel = _take(rows, rel_idx)
            for rule in rules_here:
                out.extend(_match_rule(rule, key_value, rel, newly[rel_idx]))
        rows["_rel"] = release
        keep = ~release | (rows[T_US] > wm_us - reach)
        rows = _take(rows, np.flatnonzero(keep))
        if len(rows[T_US]):
            pending = rows[T_US][~rows["_rel"]]
            if len(pending):
                due = -(-int(pending.min()) // 1000) - 1
            else:
                due = -(-(int(rows[T_US].max()) + reach) // 1000) - 1
            state.update((_encode(rows, columns),))
            state.setTimeoutTimestamp(max(due, wm_ms))
        else:
            state.remove()
        out.extend(audit_rows)
        if out:
            yield _frame(out)

    return fn
