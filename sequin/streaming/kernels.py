"""Per-key matching on one key's released rows, with numpy.

These run inside the stateful streaming function on the rows of a single key, already
sorted by (time, tie-break).  They follow the same rules as the window plans in
``sequin.operators.match``: every qualifying row starts a candidate, strict stages
take the next row, relaxed stages the first later qualifying row, a repeated stage
gives every run of at least ``n`` qualifying rows, and the bound is exclusive.
"""

from __future__ import annotations

import numpy as np


def next_true(flag: np.ndarray) -> np.ndarray:
    """For each position, the index of the first later position where ``flag`` holds
    (``len(flag)`` when there is none)."""
    n = len(flag)
    idx = np.where(flag, np.arange(n), n)
    # suffix minimum over positions after i
    suffix = np.minimum.accumulate(idx[::-1])[::-1]
    out = np.full(n, n, dtype=np.int64)
    if n > 1:
        out[:-1] = suffix[1:]
    return out


def chain(ts_us: np.ndarray, flags: list, contiguity: list, bound_us: int | None) -> np.ndarray:
    """Row indices of every chain match, shape ``(matches, stages)``."""
    n = len(ts_us)
    pos = np.flatnonzero(flags[0])
    cols = [pos]
    valid = np.ones(len(pos), dtype=bool)
    cur = pos
    for k in range(1, len(flags)):
        if contiguity[k] == "strict":
            cur = cur + 1
        else:
            cur = next_true(flags[k])[np.minimum(cur, max(n - 1, 0))] if n else cur
        inside = cur < n
        safe = np.where(inside, cur, 0)
        valid &= inside & flags[k][safe] if n else inside
        cur = safe
        cols.append(cur)
    m = np.stack(cols, axis=1) if cols else np.zeros((0, 0), dtype=np.int64)
    m = m[valid]
    if bound_us is not None and len(m):
        m = m[(ts_us[m[:, -1]] - ts_us[m[:, 0]]) < bound_us]
    return m


def runs(ts_us: np.ndarray, flag: np.ndarray, n: int, bound_us: int) -> tuple:
    """Every run of at least ``n`` consecutive qualifying rows within the bound.

    Returns ``(first, last)`` row indices.
    """
    q = np.flatnonzero(flag)
    tq = ts_us[q]
    # for each last row j: first rows i with tq[j] - tq[i] < bound and i <= j - n + 1
    lo = np.searchsorted(tq, tq - bound_us, side="right")
    hi = np.arange(len(q)) - (n - 1)
    count = np.maximum(hi - lo + 1, 0)
    ends = np.repeat(np.arange(len(q)), count)
    offsets = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(lo, count) + offsets
    return q[starts], q[ends]


def distinct_in_range(values: np.ndarray, flag: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Distinct values among the qualifying rows from ``first`` to ``last`` of each run."""
    q = np.flatnonzero(flag)
    pos = {int(r): i for i, r in enumerate(q)}
    vals = values[q]
    out = np.zeros(len(first), dtype=np.int64)
    for m, (a, b) in enumerate(zip(first, last)):
        out[m] = len(set(vals[pos[int(a)] : pos[int(b)] + 1].tolist()))
    return out
