"""Reports on accounts: plain versions over small random events."""

from __future__ import annotations

import random

import pytest
from conftest import logins_df, transactions_df

from sequin.operators import running_median, slicing
from sequin.plans import accounts


def _plain_groups(rows):
    group = {}
    for _, user, status, at, ip in rows:
        for _, other, status2, at2, ip2 in rows:
            if status == status2 == "SUCCESS" and ip == ip2 is not None and user != other and abs(at - at2) < 30:
                joined = group.get(user, {user}) | group.get(other, {other})
                group.update(dict.fromkeys(joined, joined))
    return {u: (min(g), len(g)) for u, g in group.items()}


def test_linked_accounts_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # With a low limit every address is busy, so its time is sliced.
    for rows_of_busy_address in (slicing.HOT_ROWS, 1):
        monkeypatch.setattr(slicing.hot_keys, "__defaults__", (1.0, rows_of_busy_address, slicing.MAX_HOT_KEYS))
        rng = random.Random(rows_of_busy_address)
        rows = [
            (i, f"u{rng.randrange(60)}", rng.choice(["SUCCESS", "SUCCESS", "FAIL"]), rng.randrange(20000), rng.choice(["a", "b", "c", None]))
            for i in range(150)
        ]
        found = accounts.linked_account_groups(logins_df(spark, rows + rows[:20]))
        assert {r.user_id: (r.group_id, r.account_count) for r in found.collect()} == _plain_groups(rows)


def test_no_logins_no_groups(spark):
    assert accounts.linked_account_groups(logins_df(spark, [])).collect() == []


@pytest.mark.parametrize("sorted_rows", [1000, 40])
def test_usual_amounts_equal_sorting_all_earlier_payments(spark, sorted_rows):
    rng = random.Random(4)
    amounts = [None, float("nan"), float("inf"), -5.0, 0.0, 10000.0, 20000.0, 20000.0]
    rows = [
        (i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([*amounts, rng.random() * 30000, rng.random() * 30000]), rng.randrange(200))
        for i in range(500)
    ]
    expected, earlier = {}, {}
    for i, user, amount, _ in sorted(rows, key=lambda r: (r[3], r[0])):
        if user and amount and 0 < amount < float("inf"):
            before = earlier.setdefault(user, [])
            if amount > 10000:
                usual = sorted(before)[(len(before) - 1) // 2] if before else None
                expected[i] = (user, amount, len(before), usual, usual and amount / usual)
            before.append(amount)
    found = accounts.large_payment_baseline(transactions_df(spark, rows + rows[:50]), sorted_rows=sorted_rows).collect()
    assert len(found) == len(expected)
    assert {r.event_id: (r.user_id, r.amount, r.earlier_count, r.usual_amount, r.times_usual) for r in found} == expected


def test_rows_of_a_large_account_do_not_meet_in_one_task(spark):
    rows = spark.range(500).selectExpr("string(id div 1000) AS key", "id AS t", "id", "id % 90 AS value", "true AS asked")
    cut, _ = running_median._cut(rows)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "edges" not in cut.columns  # or the counts of an account would hold a copy for each range
