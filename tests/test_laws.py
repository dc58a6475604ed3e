"""Queries without reference SQL, checked against brute-force versions and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sequin.functions import render
from sequin.plans import catalog, login, payments
from sequin.sources import events, tracking


@pytest.fixture(scope="module")
def logins(spark, sf01):
    return events.read_login_events(spark, f"{sf01}/login_events.parquet")


def test_members_are_the_fail_rows_between_first_and_last(spark, logins):
    members = login.brute_force_members(logins).collect()
    fails = (
        logins.where("status = 'FAIL' and user_id is not null and ts is not null")
        .dropDuplicates(["event_id"])
        .select("user_id", "event_id", "ts")
        .collect()
    )
    per_user = {}
    for r in fails:
        per_user.setdefault(r.user_id, []).append((r.ts, r.event_id))
    order = {u: [e for _, e in sorted(v)] for u, v in per_user.items()}
    for m in members[:2000]:
        seq = order[m.user_id]
        i, j = seq.index(m.first_event_id), seq.index(m.last_event_id)
        assert list(m.event_ids) == seq[i : j + 1]
    assert len(members) == login.brute_force(logins).count()


def test_daily_counts_sum_to_each_detector(spark, sf01, logins):
    daily = catalog.alert_daily_counts(spark, sf01)
    totals = {r.detector: r.n for r in daily.groupBy("detector").agg(F.sum("match_count").alias("n")).collect()}
    tx = events.read_transaction_events(spark, f"{sf01}/transaction_events.parquet")
    expect = {name: getattr(login, name)(logins).count() for name in login.SUITE}
    expect |= {name: getattr(payments, name)(tx).count() for name in ("large_transactions", "quick_transactions", "high_frequency")}
    assert totals == {k: v for k, v in expect.items() if v}


def test_daily_key_counts(spark, sf01, logins):
    daily = catalog.alert_daily_counts(spark, sf01).where(F.col("detector") == "brute_force")
    got = {r.day: r.key_count for r in daily.collect()}
    m = login.brute_force(logins)
    want = {r.day: r.k for r in m.groupBy(render.utc_date(F.col("start_ts")).alias("day")).agg(F.countDistinct("user_id").alias("k")).collect()}
    assert got == want


def test_line_job_echoes_every_accepted_line(spark, sf01):
    out = catalog.line_parity_monitor(spark, sf01)
    parsed = catalog.parse_key_values(spark, sf01)
    echo = {r.line_id: r.text for r in out.where("kind = 'echo'").collect()}
    assert echo == {r.line_id: f"({r.key},{r.value})" for r in parsed.collect()}
    match = {r.line_id for r in out.where("kind = 'match'").collect()}
    assert match == {r.line_id for r in parsed.collect() if r.value % 2 == 0}
    rejects = {r.line_id for r in catalog.line_rejects(spark, sf01).collect()}
    all_ids = {r.line_id for r in catalog.line_source(spark, sf01).collect()}
    assert rejects | set(echo) == all_ids and not rejects & set(echo)


def test_tracking_records_cover_every_id_once(spark, sf01):
    ok = [r.record_id for r in catalog.tracking_log_ingest(spark, sf01).collect()]
    bad = [r.record_id for r in catalog.tracking_log_rejects(spark, sf01).collect()]
    raw = tracking.read_tracking_log(spark, f"{sf01}/tracking_log.parquet")
    ids = {r.record_id for r in raw.select("record_id").distinct().collect()}
    assert len(ok) == len(set(ok)) and len(bad) == len(set(bad))
    assert set(ok) | set(bad) == ids and not set(ok) & set(bad)
    texts = catalog.tracking_record_text(spark, sf01)
    assert texts.count() == len(ok)


def test_event_texts_one_per_id(spark, sf01):
    texts = catalog.event_record_text(spark, sf01)
    per_source = {r.source: r.n for r in texts.groupBy("source").agg(F.countDistinct("event_id").alias("n")).collect()}
    assert texts.count() == sum(per_source.values())


def test_monitor_labels_match_their_queries(spark, sf01):
    mon = catalog.transaction_monitor(spark, sf01)
    counts = {r.label: r["count"] for r in mon.groupBy("label").count().collect()}
    tx = events.read_transaction_events(spark, f"{sf01}/transaction_events.parquet")
    assert counts["ALERT"] == payments.large_transactions(tx).count()
    assert counts["QUICK_PATTERN"] == payments.quick_transactions(tx).count()
    assert counts["HIGH_FREQUENCY"] == payments.high_frequency(tx).count()
    assert counts["TRANSACTION"] == tx.select("event_id").distinct().count()
