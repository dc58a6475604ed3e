"""Runs with all their members, also where slices cut a key's rows."""

from datetime import timedelta

import pytest
from conftest import logins_df
from pyspark.sql import functions as F

from sequin.operators.match import find_matches
from sequin.plans import login


@pytest.mark.parametrize("width", [None, timedelta(minutes=3), timedelta(minutes=4)])
def test_members_are_the_rows_of_the_run(spark, width):
    times = sorted({7 * n % 500 for n in range(60)} | {100, 101, 102})
    rows = [(n, "a", "FAIL", t, None) for n, t in enumerate(times)] + [(1000 + n, "b", "FAIL", n, "x") for n in range(4)]
    rows += [rows[3], (2000, "a", "SUCCESS", 50, "x")]
    got = login.brute_force_members(logins_df(spark, rows), slice_width=width).collect()
    want = [
        (i, j, list(range(i, j + 1))) for i in range(len(times)) for j in range(i + 4, len(times)) if times[j] - times[i] < 180
    ]
    assert sorted((r.first_event_id, r.last_event_id, r.event_ids) for r in got) == want


def test_runs_are_cut_without_copies_of_the_array(spark):
    """A higher-order function over the listed runs would hand each of them a copy of its slice's whole array."""
    found = login.brute_force_members(logins_df(spark, [(n, "a", "FAIL", n, None) for n in range(8)]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan and "lambda" not in plan
    assert found.count() == 10


def test_distinct_accounts_of_runs_are_counted_without_sorting_the_runs(spark):
    """Listed runs outnumber their rows by far, so only the rows may be sorted."""
    users = [None if n % 7 == 3 else f"u{n * n % 5}" for n in range(40)]
    rows = [(n, u, "FAIL", 11 * n, f"ip{n % 3}") for n, u in enumerate(users)]
    src = logins_df(spark, rows).withColumn("site", F.lit("a"))
    columns = {"accounts": "user_id", "addresses": "ip"}
    found = find_matches(src, login.brute_force_pattern(), key="site", slice_width=timedelta(minutes=3), members=True, distinct_counts=columns)
    above_runs = found._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[0]
    assert "Window" not in above_runs and "Sort" not in above_runs
    want = [
        (list(range(i, j + 1)), len(set(users[i : j + 1]) - {None}), min(3, j - i + 1))
        for i in range(40)
        for j in range(i + 4, 40)
        if 11 * (j - i) < 180
    ]
    got = found.select("failures.event_id", "accounts", "addresses").collect()
    assert sorted(map(tuple, got)) == want


def test_runs_of_a_slice_are_never_held_together(spark):
    """Spark keeps in memory all that one row is exploded to, so only the runs of one last row may come from a row."""
    found = login.brute_force(logins_df(spark, [(n, "a", "FAIL", n, None) for n in range(8)]))
    above_rows = found._jdf.queryExecution().optimizedPlan().toString().split("Window")[0]
    assert above_rows.count("Generate explode") == 1
    assert found.count() == 10
