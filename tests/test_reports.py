"""Daily reports: reported days of client times, and totals that agree with the feeds' own checks."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from sequin.plans import catalog
from sequin.plans.reports import reported_day


def test_reported_day(spark):
    # Client times made up for the test, half of them malformed.
    times = {
        "2026-03-02 23:59:59": date(2026, 3, 2),
        "2026-03-02T00:00:00Z": date(2026, 3, 2),
        "2026-03-02T00:00:00.123Z": date(2026, 3, 2),
        "1772409600000": date(2026, 3, 2),
        "1772409599999": date(2026, 3, 1),
        "2026-02-30 10:00:00": None,
        "2026-03-02 24:00:00": None,
        "2026-03-02 10:00:00\n": None,
        "2026-03-02T10:00:00": None,
        "177240960000": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in times], "time string")
    found = rows.select("time", reported_day(F.col("time")).alias("day")).collect()
    assert {r["time"]: r["day"] for r in found} == times


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    days = catalog.feed_quality_daily(spark, tables).collect()
    assert all(d["reject_count"] <= d["record_count"] <= d["row_count"] for d in days)
    checks = {
        "login_events": catalog.login_event_quarantine,
        "transaction_events": catalog.transaction_event_quarantine,
        "text_lines": catalog.line_rejects,
        "tracking_log": catalog.tracking_log_rejects,
    }
    for feed, check in checks.items():
        own = [d for d in days if d["feed"] == feed]
        assert len({d["day"] for d in own}) == len(own)
        assert sum(d["row_count"] for d in own) == spark.read.parquet(f"{tables}/{feed}.parquet").count()
        assert sum(d["reject_count"] for d in own) == check(spark, tables).count()
    usage = catalog.tracking_usage_daily(spark, tables)
    assert usage.agg(F.sum("record_count")).first()[0] == catalog.tracking_log_ingest(spark, tables).count()
