"""Incidents, window comparison and reconciliation against the detectors' own matches."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sequin.operators.intervals import merge_overlapping
from sequin.plans import catalog, login, payments

LOGIN = ["consecutive_failures", "suspicious_activity", "brute_force", "account_sharing"]
PAYMENT = ["large_transactions", "quick_transactions", "high_frequency"]


def plain_groups(rows):
    """Merged intervals of ``(key, start, end, label, count)``."""
    groups = []
    for key, start, end, label, count in sorted(rows):
        if groups and groups[-1][0] == key and start <= groups[-1][2]:
            last = groups[-1]
            last[2], last[3], last[4] = max(last[2], end), last[3] | {label}, last[4] + count
        else:
            groups.append([key, start, end, {label}, count])
    return sorted((k, s, e, tuple(sorted(labels)), n) for k, s, e, labels, n in groups)


def test_incidents_equal_merged_matches(spark, sf001):
    rows = []
    for name in LOGIN + PAYMENT:
        found = getattr(catalog, name)(spark, sf001).select("user_id", "start_ts", "end_ts").collect()
        rows += [(r.user_id, r.start_ts, r.end_ts, name, 1) for r in found]
    got = catalog.account_incidents(spark, sf001).collect()
    assert sorted((r.user_id, r.start_ts, r.end_ts, tuple(r.detectors), r.match_count) for r in got) == plain_groups(rows)


@pytest.mark.parametrize("stretch", [timedelta(seconds=5), timedelta(days=1)])
def test_merging_does_not_depend_on_the_stretch(spark, stretch):
    spans = [("a", 0, 4), ("a", 4, 4), ("a", 5, 30), ("a", 6, 7), ("a", 29, 33), ("a", 34, 40), ("b", 0, 0), ("b", 1, 1)]
    rows = spark.createDataFrame(spans, "k string, s long, e long").select(
        "k", F.timestamp_seconds("s").alias("start_ts"), F.timestamp_seconds("e").alias("end_ts"), F.lit("x").alias("name"), F.lit(2).alias("n")
    )
    got = merge_overlapping(rows, "k", "name", "n", stretch).select("k", F.unix_seconds("start_ts"), F.unix_seconds("end_ts"), "n")
    assert sorted(map(tuple, got.collect())) == [("a", 0, 4, 4), ("a", 5, 33, 6), ("a", 34, 40, 2), ("b", 0, 0, 2), ("b", 1, 1, 2)]


def test_window_comparison_equals_the_detectors(spark, sf001):
    got = {(r.detector, r.window_seconds): (r.match_count, r.key_count) for r in catalog.detector_window_comparison(spark, sf001).collect()}
    assert len(got) == 28
    logins, transactions = catalog._logins(spark, sf001), catalog._transactions(spark, sf001)
    for names, module, table in ((LOGIN, login, logins), (PAYMENT, payments, transactions)):
        for name in names:
            counts = [got[name, w] for w in (30, 300, 3600, 86400)]
            assert counts == sorted(counts) and [k for _, k in counts] == sorted(k for _, k in counts)
            found = getattr(module, name)(table, bound=timedelta(minutes=5))
            assert got[name, 300] == found.agg(F.count("*"), F.count_distinct("user_id")).first()
