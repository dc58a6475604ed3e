"""Random inputs against a naive matcher that follows the rules literally.

Inputs are small on purpose: a few keys (and null keys), second-level times with
ties, copies of rows, null and odd statuses, and a bound of a few seconds with very
narrow time slices, so that matches cross slice borders often.
"""

from __future__ import annotations

from datetime import timedelta

from conftest import logins_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sequin.operators.match import find_matches, repeat_counts
from sequin.operators.pattern import Pattern

W = 5  # seconds
SLICE = timedelta(seconds=W)

STATUS = st.sampled_from(["FAIL", "FAIL", "SUCCESS", "fail", None])
IPS = st.sampled_from(["10.0.0.1", "192.0.2.1", None])
EVENT = st.tuples(st.sampled_from(["a", "b", None]), STATUS, st.integers(0, 40), IPS)


def _rows(events):
    rows = []
    for i, (user, status, sec, ip) in enumerate(events):
        rows.append((i + 1, user, status, sec / 2, ip))
    # copies of some rows
    rows += [r for r in rows if r[0] % 7 == 0]
    return rows


def _sequences(rows, keyed=True):
    seen, per_key = set(), {}
    for eid, user, status, t, ip in rows:
        if eid in seen or t is None or (keyed and user is None):
            continue
        seen.add(eid)
        per_key.setdefault(user if keyed else "", []).append((t, eid, status, ip))
    return {k: sorted(v) for k, v in per_key.items()}


def naive_chain(rows, preds, contiguity, bound=W, keyed=True):
    out = set()
    for seq in _sequences(rows, keyed).values():
        for i in range(len(seq)):
            if not preds[0](seq[i]):
                continue
            cur, ok = i, True
            for p, c in zip(preds[1:], contiguity[1:]):
                if c == "strict":
                    cur += 1
                    ok = cur < len(seq) and p(seq[cur])
                else:
                    nxt = [j for j in range(cur + 1, len(seq)) if p(seq[j])]
                    ok = bool(nxt)
                    cur = nxt[0] if nxt else cur
                if not ok:
                    break
            if ok and seq[cur][0] - seq[i][0] < bound:
                out.add((seq[i][1], seq[cur][1]))
    return sorted(out)


def naive_runs(rows, pred, n, bound=W):
    out = set()
    for seq in _sequences(rows).values():
        q = [r for r in seq if pred(r)]
        for a in range(len(q)):
            for b in range(a + n - 1, len(q)):
                if q[b][0] - q[a][0] < bound:
                    out.add((q[a][1], q[b][1], b - a + 1))
    return sorted(out)


def is_fail(r):
    return r[2] == "FAIL"


def is_success(r):
    return r[2] == "SUCCESS"


def is_internal(r):
    return r[3] is not None and r[3].startswith("10.")


def FAIL():
    return F.col("status") == "FAIL"


def SUCCESS():
    return F.col("status") == "SUCCESS"


def INTERNAL():
    return F.col("ip").startswith("10.")


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ids(df, first, last):
    return sorted((r[first]["event_id"], r[last]["event_id"]) for r in df.collect())


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_strict_chain(spark, events):
    rows = _rows(events)
    p = Pattern.begin("a", FAIL()).next("b", FAIL()).next("c", FAIL()).within(timedelta(seconds=W))
    got = _ids(find_matches(logins_df(spark, rows), p, key="user_id", slice_width=SLICE), "a", "c")
    assert got == naive_chain(rows, [is_fail] * 3, ["begin", "strict", "strict"])


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_mixed_chain(spark, events):
    rows = _rows(events)
    p = Pattern.begin("a", FAIL()).next("b", FAIL()).followed_by("c", SUCCESS()).within(timedelta(seconds=W))
    got = _ids(find_matches(logins_df(spark, rows), p, key="user_id", slice_width=SLICE), "a", "c")
    assert got == naive_chain(rows, [is_fail, is_fail, is_success], ["begin", "strict", "relaxed"])


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_relaxed_pair_with_other_predicate(spark, events):
    rows = _rows(events)
    p = Pattern.begin("a", SUCCESS()).followed_by("b", INTERNAL()).within(timedelta(seconds=W))
    got = _ids(find_matches(logins_df(spark, rows), p, key="user_id", slice_width=SLICE), "a", "b")
    assert got == naive_chain(rows, [is_success, is_internal], ["begin", "relaxed"])


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_unkeyed_chain(spark, events):
    rows = _rows(events)
    p = Pattern.begin("a", FAIL()).next("b", FAIL()).within(timedelta(seconds=W))
    got = _ids(find_matches(logins_df(spark, rows), p, key=(), slice_width=SLICE), "a", "b")
    assert got == naive_chain(rows, [is_fail] * 2, ["begin", "strict"], keyed=False)


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_repeat_and_counts(spark, events):
    rows = _rows(events)
    p = Pattern.begin("f", FAIL()).times_or_more(3).within(timedelta(seconds=W))
    df = logins_df(spark, rows)
    got = sorted((r.first.event_id, r.last.event_id, r.event_count) for r in find_matches(df, p, key="user_id", slice_width=SLICE).collect())
    want = naive_runs(rows, is_fail, 3)
    assert got == want
    counts = {r.user_id: (r.match_count, r.longest_run) for r in repeat_counts(df, p, key="user_id", slice_width=SLICE).collect()}
    per_user = {}
    eid_user = {r[0]: r[1] for r in rows}
    for a, _, n in want:
        c, longest = per_user.get(eid_user[a], (0, 0))
        per_user[eid_user[a]] = (c + 1, max(longest, n))
    assert counts == per_user


@SETTINGS
@given(st.lists(EVENT, max_size=40))
def test_start_counts(spark, events):
    from sequin.operators.match import repeat_start_counts

    rows = _rows(events)
    p = Pattern.begin("f", FAIL()).times_or_more(3).within(timedelta(seconds=W))
    df = logins_df(spark, rows)
    want = {}
    for a, _, _ in naive_runs(rows, is_fail, 3):
        want[a] = want.get(a, 0) + 1
    got = repeat_start_counts(df, p, key="user_id", slice_width=SLICE)
    assert sum(r.match_count for r in got.collect()) == sum(want.values())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 30)), max_size=40))
def test_start_counts_with_two_accounts(spark, events):
    from sequin.operators.match import find_matches, repeat_start_counts

    rows = [(i + 1, u, "FAIL", sec / 2, "192.0.2.9") for i, (u, sec) in enumerate(events)]
    df = logins_df(spark, rows)
    p = Pattern.begin("f", FAIL()).times_or_more(3).within(timedelta(seconds=W))
    listed = find_matches(df, p, key="ip", payload=["user_id"], slice_width=SLICE, distinct_counts={"user_count": "user_id"})
    want = listed.where("user_count >= 2").count()
    got = repeat_start_counts(df, p, key="ip", slice_width=SLICE, min_distinct=("user_id", 2))
    assert sum(r.match_count for r in got.collect()) == want
