"""The per-key numpy kernels of the stream matcher against brute force."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sequin.streaming import kernels

ROWS = st.lists(st.tuples(st.integers(0, 30), st.booleans(), st.booleans(), st.sampled_from("abc")), max_size=30)


def _sorted(rows):
    rows = sorted(rows, key=lambda r: r[0])
    ts = np.array([r[0] for r in rows], dtype=np.int64)
    p = np.array([r[1] for r in rows], dtype=bool)
    q = np.array([r[2] for r in rows], dtype=bool)
    v = np.array([r[3] for r in rows], dtype=object)
    return ts, p, q, v


@settings(max_examples=200, deadline=None)
@given(ROWS)
def test_next_true(rows):
    _, p, _, _ = _sorted(rows)
    got = kernels.next_true(p)
    want = [next((j for j in range(i + 1, len(p)) if p[j]), len(p)) for i in range(len(p))]
    assert got.tolist() == want


@settings(max_examples=200, deadline=None)
@given(ROWS, st.sampled_from([("strict", "strict"), ("strict", "relaxed"), ("relaxed", "strict"), ("relaxed", "relaxed")]))
def test_chain(rows, contiguity):
    ts, p, q, _ = _sorted(rows)
    flags = [p, q, p]
    got = sorted(map(tuple, kernels.chain(ts, flags, ["begin", *contiguity], 10).tolist()))
    want = []
    for i in range(len(ts)):
        if not p[i]:
            continue
        path, cur, ok = [i], i, True
        for f, c in zip(flags[1:], contiguity):
            if c == "strict":
                cur += 1
                ok = cur < len(ts) and f[cur]
            else:
                nxt = [j for j in range(cur + 1, len(ts)) if f[j]]
                ok, cur = bool(nxt), (nxt[0] if nxt else cur)
            if not ok:
                break
            path.append(cur)
        if ok and ts[path[-1]] - ts[path[0]] < 10:
            want.append(tuple(path))
    assert got == sorted(want)


@settings(max_examples=200, deadline=None)
@given(ROWS, st.integers(1, 4))
def test_runs_and_distinct(rows, n):
    ts, p, _, v = _sorted(rows)
    first, last = kernels.runs(ts, p, n, 10)
    got = sorted(zip(first.tolist(), last.tolist()))
    qi = [i for i in range(len(ts)) if p[i]]
    want = sorted((qi[a], qi[b]) for a in range(len(qi)) for b in range(a + n - 1, len(qi)) if ts[qi[b]] - ts[qi[a]] < 10)
    assert got == want
    counts = kernels.distinct_in_range(v, p, first, last)
    for (a, b), c in zip(zip(first.tolist(), last.tolist()), counts.tolist()):
        assert c == len({v[i] for i in qi if a <= i <= b})
