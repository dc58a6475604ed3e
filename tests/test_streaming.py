"""Streaming login and payment matching: watermark cases, restart, and stream equals batch.

Each inner list is one file, read as one micro-batch, in the given order.  The last
file holds one row on a key of its own with a far-future time, which moves the
watermark past every other row so that the last matches are released.
"""

from __future__ import annotations

import glob
import os
import shutil
import uuid

from conftest import logins_df, pairs, transactions_df
from pyspark.sql import functions as F

from sequin.plans import login, payments
from sequin.sources import events
from sequin.streaming import jobs, rules

IP = "192.0.2.1"
END = 9999


def _folder(tmp_path, name):
    return os.path.join(str(tmp_path), f"{name}-{uuid.uuid4().hex[:8]}")


def write_files(spark, folder, frames, start=0):
    """Each DataFrame becomes one file; file times follow the list order."""
    os.makedirs(folder, exist_ok=True)
    for k, df in enumerate(frames, start=start):
        tmp = f"{folder}-tmp-{k}"
        df.coalesce(1).write.parquet(tmp)
        for f in glob.glob(f"{tmp}/*.parquet"):
            target = f"{folder}/part-{k:04d}.parquet"
            shutil.move(f, target)
            os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))


def login_batches(spark, batches):
    """Batches of ``(user, status, seconds)``; event ids and arrival follow the order."""
    frames, eid = [], 0
    for batch in batches:
        rows = []
        for user, status, sec in batch:
            eid += 1
            rows.append((eid, user, status, sec, IP, eid))
        frames.append(logins_df(spark, rows))
    return frames


def run_login(spark, tmp_path, batches, names=("consecutive_failures",)):
    src, run = _folder(tmp_path, "src"), _folder(tmp_path, "run")
    write_files(spark, src, login_batches(spark, batches))
    q = jobs.start_login_tagging(spark, src, f"{run}/tagged", f"{run}/progress", f"{run}/ck1", max_files=1)
    jobs.run_until_done(q, 300)
    chosen = rules.rules_named(rules.LOGIN_RULES, names)
    q = jobs.start_login_matching(spark, f"{run}/tagged", f"{run}/out", f"{run}/ck2", chosen)
    jobs.run_until_done(q, 300)
    return jobs.read_login_matches(spark, f"{run}/out"), run


def spans(df):
    return sorted((r.start_ts.second + 60 * r.start_ts.minute, r.end_ts.second + 60 * r.end_ts.minute) for r in df.collect())


def test_state_spans_batches(spark, tmp_path):
    out, _ = run_login(spark, tmp_path, [[("a", "FAIL", 0)], [("a", "FAIL", 10)], [("a", "FAIL", 20)], [("z", "SUCCESS", END)]])
    assert spans(out) == [(0, 20)]


def test_disorder_is_repaired(spark, tmp_path):
    out, _ = run_login(spark, tmp_path, [[("a", "FAIL", 10), ("a", "FAIL", 14)], [("a", "FAIL", 12)], [("z", "SUCCESS", END)]])
    assert spans(out) == [(10, 14)]


def test_delayed_success_breaks_the_run(spark, tmp_path):
    out, _ = run_login(spark, tmp_path, [[("a", "FAIL", 10), ("a", "FAIL", 11), ("a", "FAIL", 14)], [("a", "SUCCESS", 12)], [("z", "SUCCESS", END)]])
    assert spans(out) == []


def test_late_success_is_dropped(spark, tmp_path):
    out, run = run_login(spark, tmp_path, [[("a", "FAIL", 10), ("a", "FAIL", 11), ("a", "FAIL", 30)], [("a", "SUCCESS", 12)], [("z", "SUCCESS", END)]])
    assert spans(out) == [(10, 30)]
    late = jobs.read_login_tags(spark, f"{run}/tagged").where("late").collect()
    assert [(r.event_id, r.watermark_ts.second) for r in late] == [(4, 25)]


def test_expired_candidates_give_nothing(spark, tmp_path):
    out, _ = run_login(spark, tmp_path, [[("a", "FAIL", 0), ("a", "FAIL", 1)], [("z", "SUCCESS", 400)], [("a", "FAIL", 401)], [("z", "SUCCESS", END)]])
    assert spans(out) == []


def _stage_table(spark, df, arrival, folder, parts, start=0):
    a = F.unix_micros(arrival)
    lo, hi = df.agg(F.min(a), F.max(a)).first()
    cut = df.withColumn("_c", F.floor((a - F.lit(lo)) * F.lit(parts) / F.lit(hi - lo + 1)).cast("int"))
    frames = [cut.where(F.col("_c") == k).drop("_c") for k in range(parts)]
    write_files(spark, folder, frames, start)
    return len(frames)


def test_payment_stream_equals_batch_with_odd_rows(spark, tmp_path):
    # made-up payments: copies across files, NaN, null and exact-threshold amounts
    rows = [
        (1, "a", 11000.0, 0),
        (2, "a", float("nan"), 1),
        (3, "a", 12000.0, 2),
        (4, "a", 10000.0, 3),
        (5, "a", 13000.0, 4),
        (6, None, 20000.0, 5),
        (7, "b", 6000.0, 6),
        (8, "b", 6000.0, 7),
        (9, "a", None, 8),
    ]
    frames = [transactions_df(spark, rows[:5]), transactions_df(spark, [rows[4]] + rows[5:]), transactions_df(spark, [(99, "~end~", None, 10**7)])]
    src, run = _folder(tmp_path, "src"), _folder(tmp_path, "run")
    write_files(spark, src, frames)
    q = jobs.start_payment_matching(spark, src, f"{run}/out", f"{run}/ck", rules.PAYMENT_RULES, audit=True, max_files=1)
    jobs.run_until_done(q, 300)
    out = jobs.read_payment_matches(spark, f"{run}/out")
    tx = transactions_df(spark, rows)
    got = out.where(F.col("detector") == "large_transactions").select("first_event_id", "last_event_id")
    assert sorted(map(tuple, got.collect())) == pairs(payments.large_transactions(tx))
    got = out.where(F.col("detector") == "quick_transactions").select("first_event_id", "last_event_id")
    assert sorted(map(tuple, got.collect())) == pairs(payments.quick_transactions(tx))
    audit = out.where(F.col("detector") == "transaction_audit").where(F.col("first_event_id") != 99)
    assert sorted(r.first_event_id for r in audit.collect()) == list(range(1, 10))


def test_any_pattern_on_a_stream_equals_batch(spark, tmp_path, sf001):
    """A caller's pattern on a stream (predicates become flag columns) equals batch."""
    from sequin.operators.match import find_matches

    logins = events.read_login_events(spark, f"{sf001}/login_events.parquet")
    ordered = logins.where("user_id is not null and ts is not null").dropDuplicates(["event_id"])
    src, run = _folder(tmp_path, "src"), _folder(tmp_path, "run")
    n = _stage_table(spark, ordered, F.col("ts"), src, 3)
    end = spark.createDataFrame([(10**9, "~end~", "END", None, None, None)], events.LOGIN_SCHEMA).select(
        "event_id", "user_id", "status", F.lit("2100-01-01").cast("timestamp").alias("ts"), "ip", "ingest_ts"
    )
    write_files(spark, src, [end], start=n)
    for pattern in (login.failures_then_success_pattern(), login.brute_force_pattern()):
        stream = spark.readStream.schema(events.LOGIN_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        out = find_matches(stream, pattern, key="user_id")
        folder = f"{run}/{uuid.uuid4().hex[:6]}"
        q = out.writeStream.format("parquet").option("checkpointLocation", f"{folder}-ck").option("path", folder).trigger(availableNow=True).start()
        jobs.run_until_done(q, 600)
        got = sorted(tuple(r) for r in spark.read.parquet(folder).select("first_event_id", "last_event_id").collect())
        batch = find_matches(logins, pattern, key="user_id")
        first, last = ("first", "last") if pattern.is_repeat else (pattern.names[0], pattern.names[-1])
        want = sorted((r[first]["event_id"], r[last]["event_id"]) for r in batch.collect())
        assert got == want


def test_suite_stream_reads_once_with_one_stateful_operator(spark, tmp_path):
    _, run = run_login(spark, tmp_path, [[("a", "FAIL", 0)], [("z", "SUCCESS", END)]])
    df = jobs.login_matches(spark, f"{run}/tagged", rules.rules_named(rules.LOGIN_RULES, login.SUITE))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count("FlatMapGroupsInPandasWithState") == 1
    assert plan.count("StreamingRelation") == 1


def test_rows_of_a_batch_are_found_once(spark, tmp_path):
    """Adding the new ids to the table that told them apart doesn't make Spark find the rows again."""
    seen, computed = _folder(tmp_path, "seen"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        computed.add(1)
        return value

    for batch_id in range(2):
        batch = logins_df(spark, [(10 * batch_id + k, "a", "FAIL", k, None) for k in range(10)])
        rows = jobs._first_copies(batch.withColumn("user_id", counted("user_id")), batch_id, f"{seen}/ids", "event_id", "ingest_ts")
        assert rows.count() == 10
        assert computed.value == 10 * (batch_id + 1)
        rows.unpersist()
