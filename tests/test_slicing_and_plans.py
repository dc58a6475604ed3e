"""Time slicing changes nothing but the parallelism; plans stay JVM-side with one exchange."""

from __future__ import annotations

from datetime import timedelta

import pytest

from sequin.plans import login, payments
from sequin.sources import events


@pytest.fixture(scope="module")
def logins(spark, sf001):
    return events.read_login_events(spark, f"{sf001}/login_events.parquet")


@pytest.fixture(scope="module")
def transactions(spark, sf001):
    return events.read_transaction_events(spark, f"{sf001}/transaction_events.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


WIDTHS = [timedelta(minutes=5), timedelta(days=400)]


@pytest.mark.parametrize("width", WIDTHS)
def test_login_detectors_do_not_depend_on_slices(logins, width):
    for detector in (login.consecutive_failures, login.brute_force, login.suspicious_activity, login.unkeyed_sequence):
        assert _rows(detector(logins, slice_width=width)) == _rows(detector(logins)), detector.__name__


@pytest.mark.parametrize("width", [timedelta(minutes=30), timedelta(days=400)])
def test_payment_detectors_do_not_depend_on_slices(transactions, width):
    for detector in (payments.high_frequency, payments.large_transactions, payments.high_frequency_match_counts):
        assert _rows(detector(transactions, slice_width=width)) == _rows(detector(transactions)), detector.__name__


def test_by_ip_does_not_depend_on_slices(logins):
    assert _rows(login.brute_force_by_ip(logins, slice_width=timedelta(minutes=3))) == _rows(login.brute_force_by_ip(logins))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "make",
    [
        login.consecutive_failures,
        login.suspicious_activity,
        login.brute_force,
        login.account_sharing,
        login.unkeyed_sequence,
        login.brute_force_by_ip,
    ],
)
def test_one_exchange_and_no_python(logins, make):
    plan = _plan(make(logins))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_filters_reach_the_scan(logins):
    plan = _plan(login.brute_force(logins))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(ts)" in plan or "IsNotNull(user_id)" in plan
    assert "EqualTo(status,FAIL)" in plan
    assert "ingest_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hot_keys_are_sliced_and_cold_keys_stay_whole(logins):
    from pyspark.sql import functions as F

    from sequin.operators.match import slice_input

    s = slice_input(logins, "user_id", horizon=timedelta(minutes=5))
    per_key = s.df.groupBy("user_id").agg(
        F.countDistinct("_slice").alias("slices"), F.sum((~F.col("_home")).cast("int")).alias("copies")
    )
    rows = {r.user_id: (r.slices, r.copies) for r in per_key.collect()}
    assert rows["svc-ops-root"][0] > 10
    whole = [k for k, (n, _) in rows.items() if n == 1]
    assert whole and all(rows[k][1] == 0 for k in whole)
    assert s.df.where("_home").count() == logins.where("user_id is not null and ts is not null").count()
