"""Hand-worked match cases for every detector at its default bound.

An event is written as (event id, key, value, seconds); the expected matches follow
from the matching rules, worked out by hand.
"""

from __future__ import annotations

from conftest import logins_df, pairs, transactions_df

from pyspark.sql import functions as F

from sequin.plans import login, payments

IP = "192.0.2.1"
INTERNAL = "10.0.0.1"


def fails(spark, secs, user="a"):
    return logins_df(spark, [(i + 1, user, "FAIL", s, IP) for i, s in enumerate(secs)])


def test_strict_matches_overlap(spark):
    assert pairs(login.consecutive_failures(fails(spark, [0, 1, 2, 3]))) == [(1, 3), (2, 4)]


def test_success_breaks_strict_run(spark):
    df = logins_df(spark, [(1, "a", "FAIL", 0, IP), (2, "a", "FAIL", 1, IP), (3, "a", "SUCCESS", 2, IP), (4, "a", "FAIL", 3, IP), (5, "a", "FAIL", 4, IP)])
    assert pairs(login.consecutive_failures(df)) == []


def test_other_keys_do_not_break_a_run(spark):
    df = logins_df(spark, [(1, "a", "FAIL", 0, IP), (2, "b", "SUCCESS", 1, IP), (3, "a", "FAIL", 2, IP), (4, "a", "FAIL", 3, IP)])
    assert pairs(login.consecutive_failures(df)) == [(1, 4)]


def test_bound_is_exclusive(spark):
    assert pairs(login.consecutive_failures(fails(spark, [0, 1, 300]))) == []
    assert pairs(login.consecutive_failures(fails(spark, [0, 1, 299.999]))) == [(1, 3)]


def test_ties_resolve_by_event_id(spark):
    df = logins_df(spark, [(1, "a", "FAIL", 5, IP), (2, "a", "FAIL", 5, IP), (3, "a", "FAIL", 5, IP), (4, "a", "SUCCESS", 5, IP)])
    assert pairs(login.consecutive_failures(df)) == [(1, 3)]


def test_odd_status_text_breaks_but_never_qualifies(spark):
    # made-up dirty statuses: lower case, trailing space, null
    df = logins_df(spark, [(1, "a", "FAIL", 0, IP), (2, "a", "fail", 1, IP), (3, "a", "FAIL", 2, IP), (4, "a", "FAIL ", 3, IP), (5, "a", None, 4, IP), (6, "a", "FAIL", 5, IP)])
    assert pairs(login.consecutive_failures(df)) == []


def test_copies_and_null_keys(spark):
    rows = [(1, "a", "FAIL", 0, IP), (1, "a", "FAIL", 0, IP), (2, "a", "FAIL", 1, IP), (3, None, "SUCCESS", 1.5, IP), (4, "a", "FAIL", 2, IP), (5, "a", "SUCCESS", None, IP)]
    assert pairs(login.consecutive_failures(logins_df(spark, rows))) == [(1, 4)]


def test_suspicious_binds_first_internal_row_of_any_status(spark):
    df = logins_df(spark, [(1, "a", "SUCCESS", 0, IP), (2, "a", "SUCCESS", 1, IP), (3, "a", "FAIL", 2, INTERNAL), (4, "a", "SUCCESS", 3, INTERNAL)])
    # row 3 is a FAIL, so it starts nothing; row 4 has no later internal row
    assert pairs(login.suspicious_activity(df)) == [(1, 3), (2, 3)]


def test_one_row_never_fills_two_stages(spark):
    df = logins_df(spark, [(1, "a", "SUCCESS", 0, INTERNAL)])
    assert pairs(login.suspicious_activity(df)) == []


def test_internal_prefix_is_exact(spark):
    df = logins_df(spark, [(1, "a", "SUCCESS", 0, IP), (2, "a", "FAIL", 1, " 10.0.0.1"), (3, "a", "FAIL", 2, None), (4, "a", "FAIL", 3, INTERNAL)])
    assert pairs(login.suspicious_activity(df)) == [(1, 4)]


def test_later_rows_are_not_tried(spark):
    df = logins_df(spark, [(1, "a", "SUCCESS", 0, IP), (2, "a", "FAIL", 130, INTERNAL), (3, "a", "FAIL", 131, INTERNAL)])
    assert pairs(login.suspicious_activity(df)) == []


def test_six_failures_give_three_runs(spark):
    df = logins_df(
        spark,
        [(1, "a", "FAIL", 0, IP), (2, "a", "FAIL", 1, IP), (3, "a", "SUCCESS", 2, IP)]
        + [(i, "a", "FAIL", i - 1, IP) for i in range(4, 8)],
    )
    got = sorted((r.first_event_id, r.last_event_id, r.event_count) for r in login.brute_force(df).collect())
    assert got == [(1, 6, 5), (1, 7, 6), (2, 7, 5)]


def test_bound_applies_per_start(spark):
    assert pairs(login.brute_force(fails(spark, [0, 10, 20, 30, 40, 180]))) == [(1, 5), (2, 6)]


def test_match_counts_equal_listing(spark):
    df = fails(spark, [0, 1, 2, 3, 4, 5, 6, 7, 200, 201, 202, 203, 204])
    listed = login.brute_force(df).collect()
    counts = login.brute_force_match_counts(df).collect()
    assert counts[0].match_count == len(listed) == 10 + 1
    assert counts[0].longest_run == max(r.event_count for r in listed)


def test_members_are_in_order(spark):
    df = logins_df(spark, [(5, "a", "FAIL", 0, IP), (3, "a", "FAIL", 1, IP), (9, "a", "FAIL", 2, IP), (1, "a", "FAIL", 2, IP), (2, "a", "FAIL", 3, IP)])
    got = login.brute_force_members(df).collect()
    assert [list(r.event_ids) for r in got] == [[5, 3, 1, 9, 2]]


def test_brute_force_by_ip_needs_two_accounts(spark):
    one = logins_df(spark, [(i, "a", "FAIL", i, IP) for i in range(1, 6)])
    assert login.brute_force_by_ip(one).count() == 0
    two = logins_df(spark, [(i, "a" if i != 3 else "b", "FAIL", i, IP) for i in range(1, 7)])
    got = sorted((r.first_event_id, r.last_event_id, r.user_count) for r in login.brute_force_by_ip(two).collect())
    assert got == [(1, 5, 2), (1, 6, 2), (2, 6, 2)]


def test_account_sharing_skips_failures(spark):
    df = logins_df(spark, [(1, "a", "SUCCESS", 0, IP), (2, "a", "FAIL", 5, IP), (3, "a", "SUCCESS", 10, INTERNAL), (4, "a", "SUCCESS", 40, IP)])
    got = login.account_sharing(df).collect()
    assert [(r.first_event_id, r.last_event_id, r.first_ip, r.last_ip) for r in got] == [(1, 3, IP, INTERNAL)]
    assert login.account_sharing_distinct_ip(df).count() == 1


def test_distinct_ip_needs_both_addresses(spark):
    df = logins_df(spark, [(1, "a", "SUCCESS", 0, IP), (2, "a", "SUCCESS", 1, None), (3, "a", "SUCCESS", 2, " " + IP), (4, "a", "SUCCESS", 3, " " + IP)])
    assert pairs(login.account_sharing(df)) == [(1, 2), (2, 3), (3, 4)]
    assert login.account_sharing_distinct_ip(df).count() == 0


def test_unkeyed_sequence_spans_accounts(spark):
    df = logins_df(spark, [(1, "a", "FAIL", 0, IP), (2, "b", "FAIL", 1, IP), (3, None, "FAIL", 2, IP), (4, "a", "SUCCESS", 3, IP)])
    got = login.unkeyed_sequence(df).collect()
    assert [(r.first_event_id, r.last_event_id, r.user_count) for r in got] == [(1, 3, 2)]


def test_large_transactions_threshold_is_strict(spark):
    df = transactions_df(spark, [(1, "a", 11000.0, 0), (2, "a", 10000.0, 1), (3, "a", 12000.0, 2), (4, "a", 13000.0, 3), (5, "a", 14000.0, 4)])
    got = sorted((r.first_event_id, r.last_event_id, r.total_amount, r.transaction_count) for r in payments.large_transactions(df).collect())
    assert got == [(1, 4, 36000.0, 3), (3, 5, 39000.0, 3)]


def test_nan_and_null_amounts_never_qualify(spark):
    df = transactions_df(spark, [(1, "a", float("nan"), 0), (2, "a", None, 1), (3, "a", 20000.0, 2), (4, "a", 20000.0, 3), (5, "a", float("nan"), 4)])
    assert payments.large_transactions(df).count() == 0
    assert pairs(payments.quick_transactions(df)) == [(3, 4)]


def test_quick_pair_exclusive_bound(spark):
    df = transactions_df(spark, [(1, "a", 6000.0, 0), (2, "a", 100.0, 1), (3, "a", 6000.0, 59), (4, "a", 6000.0, 119)])
    assert pairs(payments.quick_transactions(df)) == [(1, 3)]


def test_seven_rows_give_six_runs(spark):
    df = transactions_df(spark, [(i, "a", 2000.0, i - 1) for i in range(1, 8)])
    assert pairs(payments.high_frequency(df)) == [(1, 5), (1, 6), (1, 7), (2, 6), (2, 7), (3, 7)]
    c = payments.high_frequency_match_counts(df).collect()[0]
    assert (c.match_count, c.longest_run) == (6, 7)


def test_time_without_zone_reads_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = fails(spark, [0, 1, 2, 3]).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
        assert df.schema["ts"].dataType.typeName() == "timestamp_ntz"
        assert pairs(login.consecutive_failures(df)) == [(1, 3), (2, 4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
