"""Conforming tracking payloads to the twelve-field record."""

from __future__ import annotations

import pytest

from sequin.sources import tracking


def conform(spark, payloads):
    df = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], tracking.TRACKING_LOG_SCHEMA)
    ok = {r.record_id: r for r in tracking.conform(df).collect()}
    bad = {r.record_id for r in tracking.rejects(df).collect()}
    return ok, bad


def test_field_mapping_and_value_text(spark):
    # made-up tracking record with odd value types
    ok, bad = conform(
        spark,
        ['{"time":"2026-03-02 00:08:43","entryid":"e1","EntryId":"X","isLogin":true,"platformName":{"os": "ios"},'
         '"operationName":"alt","productCode":1,"sessionId":"s","positionFullName":"\\u00c9quipe"}'],
    )
    r = ok[0]
    assert not bad
    assert (r.time, r.entry_id, r.is_login, r.platform_name, r.operation_name, r.product_code) == (
        "2026-03-02 00:08:43", "e1", "true", '{"os":"ios"}', "alt", "1"
    )
    assert r.position_full_name == "Équipe" and r.event is None


def test_operation_spelling_preference(spark):
    ok, _ = conform(spark, ['{"operationNname":"a","operationName":"b"}', '{"operationNname":null,"operationName":"b"}'])
    assert ok[0].operation_name == "a" and ok[1].operation_name == "b"


def test_non_objects_are_rejected(spark):
    payloads = ["", "   ", "[]", "null", '"text"', "12", "true", '{"entryid":"a"', '[{"entryid":"a"}]', '{"a":1} trailing', '{"entryid":"a"}']
    ok, bad = conform(spark, payloads)
    assert set(ok) == {10}
    assert bad == set(range(10))


def test_record_text_prints_null(spark):
    df = spark.createDataFrame([(0, None, '{"time":"t","entryid":"e"}')], tracking.TRACKING_LOG_SCHEMA)
    text = tracking.record_text(tracking.conform(df)).collect()[0].text
    assert text.startswith("EventLog{time='t', entryid='e', event='null'")
    assert text.endswith("positionFullName='null'}")


@pytest.mark.parametrize("payload", ['{"time":"a"}{"time":"b"}', '{"time":"a"}}', "{'time':'a'}", '{"time":NaN}'])
def test_malformed_payloads_are_rejected(spark, payload):
    log = spark.createDataFrame([(1, None, payload)], tracking.TRACKING_LOG_SCHEMA)
    assert tracking.conform(log).count() == 0
    assert tracking.rejects(log).count() == 1
