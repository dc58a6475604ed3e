"""The per-key stream function, driven directly with a stand-in for Spark's group state."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from sequin.streaming import rules
from sequin.streaming.state import make_state_function


class FakeState:
    """Just enough of ``GroupState`` for event-time timeouts."""

    def __init__(self):
        self.value = None
        self.watermark = 0
        self.timed_out = False
        self.timeout = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    @property
    def hasTimedOut(self):
        return self.timed_out

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, ms):
        assert ms >= self.watermark
        self.timeout = ms

    def getCurrentWatermarkMs(self):
        return self.watermark


def batch(rows):
    return pd.DataFrame(
        {
            "event_id": [r[0] for r in rows],
            "_t": [int(r[2] * 1_000_000) for r in rows],
            "user_id": ["a"] * len(rows),
            "status": [r[1] for r in rows],
            "ip": ["192.0.2.1"] * len(rows),
        }
    )


def call(fn, state, rows=None, watermark_s=0.0):
    state.watermark = int(watermark_s * 1000)
    state.timed_out = rows is None
    pdfs = [] if rows is None else [batch(rows)]
    out = list(fn(("user_id", "a"), iter(pdfs), state))
    return pd.concat(out) if out else pd.DataFrame()


def test_rows_wait_for_the_watermark_and_state_expires():
    fn = make_state_function(rules.rules_named(rules.LOGIN_RULES, ["consecutive_failures"]), ["user_id", "status", "ip"])
    state = FakeState()
    assert call(fn, state, [(1, "FAIL", 10), (2, "FAIL", 11), (3, "FAIL", 12)]).empty
    assert state.exists and state.timeout == 9999
    out = call(fn, state, None, watermark_s=12)
    assert list(zip(out.first_event_id, out.last_event_id)) == [(1, 3)]
    # released rows stay for one bound, then the key's state is dropped
    assert state.exists and state.timeout == 312_000 - 1
    assert call(fn, state, None, watermark_s=312.001).empty
    assert not state.exists


def test_disordered_rows_are_matched_in_time_order():
    fn = make_state_function(rules.rules_named(rules.LOGIN_RULES, ["consecutive_failures"]), ["user_id", "status", "ip"])
    state = FakeState()
    call(fn, state, [(1, "FAIL", 10), (2, "FAIL", 14)])
    call(fn, state, [(3, "SUCCESS", 12)], watermark_s=9)
    assert call(fn, state, None, watermark_s=20).empty


def test_copies_count_once_across_calls():
    fn = make_state_function(rules.rules_named(rules.LOGIN_RULES, ["brute_force"]), ["user_id", "status", "ip"])
    state = FakeState()
    call(fn, state, [(i, "FAIL", i) for i in range(1, 6)])
    call(fn, state, [(5, "FAIL", 5), (6, "FAIL", 6)], watermark_s=0.5)
    out = call(fn, state, None, watermark_s=10)
    assert sorted(zip(out.first_event_id, out.last_event_id, out.event_count)) == [(1, 5, 5), (1, 6, 6), (2, 6, 5)]


def test_matches_are_emitted_once():
    fn = make_state_function(rules.rules_named(rules.LOGIN_RULES, ["consecutive_failures"]), ["user_id", "status", "ip"])
    state = FakeState()
    first = call(fn, state, [(1, "FAIL", 1), (2, "FAIL", 2), (3, "FAIL", 3), (4, "FAIL", 4)], watermark_s=0)
    assert first.empty
    a = call(fn, state, None, watermark_s=3)
    b = call(fn, state, None, watermark_s=4)
    got = sorted(zip(a.first_event_id, a.last_event_id)) + sorted(zip(b.first_event_id, b.last_event_id))
    assert got == [(1, 3), (2, 4)]

DELAY_MS = 5000


def _on_time(arrivals):
    """Rows not late by the arrival-order rule: ts above (largest earlier ts - delay)."""
    out, top = [], None
    for row in arrivals:
        if top is None or row[2] * 1000 > top - DELAY_MS:
            out.append(row)
        top = row[2] * 1000 if top is None else max(top, row[2] * 1000)
    return out


def _naive_strict3(rows, bound_s=300):
    seq = sorted((t, eid, status) for eid, status, t in rows)
    got = []
    for i in range(len(seq) - 2):
        a, b, c = seq[i], seq[i + 1], seq[i + 2]
        if a[2] == b[2] == c[2] == "FAIL" and c[0] - a[0] < bound_s:
            got.append((a[1], c[1]))
    return sorted(got)


def _naive_runs(rows, n=5, bound_s=180):
    q = sorted((t, eid) for eid, status, t in rows if status == "FAIL")
    return sorted((q[a][1], q[b][1]) for a in range(len(q)) for b in range(a + n - 1, len(q)) if q[b][0] - q[a][0] < bound_s)


def _naive_pairs(rows, bound_s=30):
    q = sorted((t, eid) for eid, status, t in rows if status == "SUCCESS")
    return sorted((q[i][1], q[i + 1][1]) for i in range(len(q) - 1) if q[i + 1][0] - q[i][0] < bound_s)


NAIVE = {"consecutive_failures": _naive_strict3, "brute_force": _naive_runs, "account_sharing": _naive_pairs}


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["FAIL", "FAIL", "SUCCESS"]), st.integers(0, 400)), max_size=30),
    st.lists(st.integers(1, 5), min_size=1, max_size=30),
    st.randoms(use_true_random=False),
    st.sampled_from(sorted(NAIVE)),
)
def test_any_batch_split_gives_the_batch_result(rows, cuts, rnd, rule):
    # times start well after the epoch: the watermark never goes below 0, so rows within
    # the delay of 1970 would look released (Spark drops them as late there too)
    arrivals = sorted(((i + 1, s, t + 10_000) for i, (s, t) in enumerate(rows)), key=lambda r: (r[2], r[0]))
    for _ in range(len(arrivals) // 3):
        i, j = rnd.randrange(len(arrivals) or 1), rnd.randrange(len(arrivals) or 1)
        if arrivals:
            arrivals[i], arrivals[j] = arrivals[j], arrivals[i]
    on_time = _on_time(arrivals)
    fn = make_state_function(rules.rules_named(rules.LOGIN_RULES, [rule]), ["user_id", "status", "ip"])
    state, emitted, top, pos, k = FakeState(), [], None, 0, 0
    while pos < len(on_time):
        size = cuts[k % len(cuts)]
        part = on_time[pos : pos + size]
        pos, k = pos + size, k + 1
        wm = 0 if top is None else max(0, top - DELAY_MS) / 1000
        out = call(fn, state, [(eid, s, t) for eid, s, t in part], watermark_s=wm)
        emitted += list(zip(out.get("first_event_id", []), out.get("last_event_id", [])))
        for _, _, t in part:
            top = t * 1000 if top is None else max(top, t * 1000)
        if state.exists and state.timeout is not None and state.timeout < wm * 1000:
            out = call(fn, state, None, watermark_s=wm)
            emitted += list(zip(out.get("first_event_id", []), out.get("last_event_id", [])))
    if state.exists:
        out = call(fn, state, None, watermark_s=10**6)
        emitted += list(zip(out.get("first_event_id", []), out.get("last_event_id", [])))
    assert sorted((int(a), int(b)) for a, b in emitted) == NAIVE[rule](on_time)
    assert not state.exists
