"""Table jobs: labelled outputs, backfill, ingest and quarantine, rendering, sketches."""

from __future__ import annotations

import os
from datetime import date

import pytest
from conftest import at, logins_df, transactions_df
from pyspark.sql import functions as F

from sequin.functions import render
from sequin.plans import catalog, login, payments
from sequin.sources import events


def test_login_lines(spark):
    df = logins_df(spark, [(1, "a", "FAIL", 0, "x"), (2, "a", "FAIL", 1, "x"), (3, "a", "FAIL", 2.5, "x"), (4, None, "SUCCESS", 3, None)])
    alert = login.login_alert_lines(df).collect()[0].line
    assert alert == "🚨 安全告警: 用户[a] 连续3次登录失败，时间范围：1704067200000 - 1704067202500，建议：账户可能被恶意攻击，建议锁定"
    ok = login.successful_logins(df).collect()[0].line
    assert ok == "✅ 正常登录: 用户[null] 在 1704067203000 成功登录"
    rows = sorted((r.kind, r.event_id) for r in login.login_monitor(df).collect())
    assert rows == [("alert", 1), ("success", 4)]


def test_payment_lines(spark):
    df = transactions_df(
        spark,
        [(1, "a", 10000.01, 3661), (2, "a", 10000.02, 3662), (3, "a", 10000.03, 3663), (4, None, float("nan"), 3664, None), (5, "b", 0.125, 3665)],
    )
    alert = payments.transaction_alert_lines(df).collect()[0].line
    assert alert == "🚨 [01:01:03] 可疑交易告警: 用户[a] 连续大额交易警告，总金额:30000.06，交易次数:3，检测方式:基于处理时间检测"
    audit = {r.event_id: r.line for r in payments.transaction_audit(df).collect()}
    assert audit[4] == "💰 [01:01:04] 交易事件: 用户[null] 金额:NaN 类型:null"
    assert audit[5] == "💰 [01:01:05] 交易事件: 用户[b] 金额:0.13 类型:PAYMENT"
    quick = payments.quick_pattern_notices(df).collect()[0].line
    assert quick == "⚡ [01:01:02] 快速交易模式: 用户在1分钟内进行了2笔大额交易"


def test_high_frequency_notice(spark):
    df = transactions_df(spark, [(i, "a", 2000.0, 86399 + i) for i in range(1, 6)])
    assert payments.high_frequency_notices(df).collect()[0].line == "📊 [00:00:04] 高频交易模式: 用户在30分钟内进行了5笔交易"


def test_quarantine_reasons(spark):
    lg = logins_df(spark, [(1, None, "FAIL", None, "x"), (2, "a", "LOCKED", None, "x"), (3, "a", "", 1, "x"), (1, None, "FAIL", None, "x")])
    q = sorted((r.event_id, r.reason) for r in events.login_quarantine(lg).collect())
    assert q == [(1, "null_user_id"), (2, "null_ts")]
    tx = transactions_df(spark, [(1, None, None, 0), (2, "a", None, 1), (3, "a", float("nan"), 2), (4, "a", -5.0, 3)])
    q = sorted((r.event_id, r.reason) for r in events.transaction_quarantine(tx).collect())
    assert q == [(1, "null_user_id"), (2, "null_amount"), (3, "nan_amount")]


def test_clock_is_utc_regardless_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(at(3600 * 5 + 7),)], "ts timestamp")
        row = df.select(render.utc_clock(F.col("ts")).alias("c"), render.utc_date(F.col("ts")).alias("d")).collect()[0]
        assert (row.c, row.d) == ("05:00:07", date(2024, 1, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_suite_equals_the_detectors(spark, sf001):
    suite = catalog.login_security_suite(spark, sf001)
    lg = events.read_login_events(spark, f"{sf001}/login_events.parquet")
    for name in login.SUITE:
        got = sorted(tuple(r) for r in suite.where(F.col("detector") == name).select("first_event_id", "last_event_id").collect())
        want = sorted(tuple(r) for r in getattr(login, name)(lg).select("first_event_id", "last_event_id").collect())
        assert got == want, name


def test_ingest_keeps_one_row_per_id(spark, sf001):
    df = catalog.login_event_ingest(spark, sf001)
    raw = events.read_login_events(spark, f"{sf001}/login_events.parquet")
    assert df.count() == raw.select("event_id").distinct().count()


def test_clock_defaults_to_now(spark):
    import re

    text = spark.range(1).select(render.utc_clock().alias("c")).collect()[0].c
    assert re.fullmatch(r"\d\d:\d\d:\d\d", text)


def test_ingest_keeps_rows_that_arrive_far_out_of_order(spark, tmp_path):
    import os

    from conftest import transactions_df

    from sequin.streaming import jobs as streams

    source = tmp_path / "in"
    source.mkdir()
    for k, seconds in enumerate([1000, 1010, 600, 1020]):
        part = tmp_path / f"part-{k}"
        rows = [(k, "ann", 5.0, seconds)] + ([(0, "ann", 5.0, 1000)] if k == 3 else [])
        transactions_df(spark, rows).coalesce(1).write.parquet(str(part))
        target = source / f"{k}.parquet"
        next(part.glob("*.parquet")).rename(target)
        os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))
    out = str(tmp_path / "out")
    streams.run_until_done(
        streams.start_event_ingest(spark, str(source), out, f"{out}-bad", f"{out}-state", "transaction")
    )
    assert sorted(r.event_id for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3]
