"""Login security detectors.

Every detector takes raw login events (``event_id, user_id, status, ts, ip, ...``) or a
:class:`~sequin.operators.match.SlicedInput` built from them, and returns one row per
match.  Usable rows have a non-null key and ``ts``; a repeated ``event_id`` counts
once; keys compare as exact text; a status qualifies only as exactly ``FAIL`` or
``SUCCESS``.  Bounds are exclusive.  The defaults are the monitor's own settings.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sequin.functions import render
from sequin.operators.match import SlicedInput, find_matches, repeat_counts, repeat_start_counts, slice_input, widest_runs
from sequin.operators.pattern import Pattern
from sequin.sources.events import one_per_id

FAIL = "FAIL"
SUCCESS = "SUCCESS"
INTERNAL_PREFIX = "10."

CONSECUTIVE_BOUND = timedelta(minutes=5)
SUSPICIOUS_BOUND = timedelta(minutes=2)
BRUTE_FORCE_BOUND = timedelta(minutes=3)
BRUTE_FORCE_MIN = 5
SHARING_BOUND = timedelta(seconds=30)
TAKEOVER_BOUND = timedelta(minutes=10)
MIN_ACCOUNTS = 2

MATCH_COLUMNS = ["first_event_id", "last_event_id", "start_ts", "end_ts"]


def failed() -> Column:
    return F.col("status") == F.lit(FAIL)


def succeeded() -> Column:
    return F.col("status") == F.lit(SUCCESS)


def consecutive_failures_pattern(bound: timedelta = CONSECUTIVE_BOUND) -> Pattern:
    return Pattern.begin("first", failed()).next("second", failed()).next("third", failed()).within(bound)


def suspicious_activity_pattern(bound: timedelta = SUSPICIOUS_BOUND, prefix: str = INTERNAL_PREFIX) -> Pattern:
    return Pattern.begin("login", succeeded()).followed_by("suspicious", F.col("ip").startswith(prefix)).within(bound)


def brute_force_pattern(bound: timedelta = BRUTE_FORCE_BOUND, times: int = BRUTE_FORCE_MIN) -> Pattern:
    return Pattern.begin("failures", failed()).times_or_more(times).within(bound)


def account_sharing_pattern(bound: timedelta = SHARING_BOUND) -> Pattern:
    return Pattern.begin("first_login", succeeded()).followed_by("second_login", succeeded()).within(bound)


def failures_then_success_pattern(bound: timedelta = TAKEOVER_BOUND) -> Pattern:
    return Pattern.begin("fail", failed()).next("retry", failed()).followed_by("success", succeeded()).within(bound)


def _ids(first: str, last: str) -> list:
    return [
        F.col(first)["event_id"].alias("first_event_id"),
        F.col(last)["event_id"].alias("last_event_id"),
        "start_ts",
        "end_ts",
    ]


def consecutive_failures(logins, bound: timedelta = CONSECUTIVE_BOUND, slice_width=None) -> DataFrame:
    """Per user, three strictly adjacent ``FAIL`` rows spanning less than ``bound``."""
    m = find_matches(logins, consecutive_failures_pattern(bound), key="user_id", slice_width=slice_width)
    return m.select("user_id", *_ids("first", "third"))


def suspicious_activity(logins, bound: timedelta = SUSPICIOUS_BOUND, prefix: str = INTERNAL_PREFIX, slice_width=None) -> DataFrame:
    """Per user, a ``SUCCESS`` then the first later row (any status) whose ip starts with ``prefix``."""
    m = find_matches(logins, suspicious_activity_pattern(bound, prefix), key="user_id", payload=["ip"], slice_width=slice_width)
    return m.select("user_id", *_ids("login", "suspicious"), F.col("suspicious")["ip"].alias("ip"))


def suspicious_activity_by_ip(logins, bound: timedelta = SUSPICIOUS_BOUND, prefix: str = INTERNAL_PREFIX) -> DataFrame:
    """Suspicious activity whose login came from another known address, with the accounts per internal one."""
    m = find_matches(logins, suspicious_activity_pattern(bound, prefix), key="user_id", payload=["ip"])
    login_ip, ip = F.col("login")["ip"], F.col("suspicious")["ip"]
    moved = m.where(login_ip != ip).select(ip.alias("ip"), "user_id", *_ids("login", "suspicious"), login_ip.alias("login_ip"))
    accounts = moved.groupBy("ip").agg(F.count_distinct("user_id").alias("account_count"))
    return moved.join(accounts, "ip")


def brute_force(logins, bound: timedelta = BRUTE_FORCE_BOUND, times: int = BRUTE_FORCE_MIN, slice_width=None) -> DataFrame:
    """Per user, every run of ``times`` or more ``FAIL`` rows (others skipped) within ``bound``."""
    m = find_matches(logins, brute_force_pattern(bound, times), key="user_id", slice_width=slice_width)
    return m.select("user_id", *_ids("first", "last"), "event_count")


def brute_force_members(logins, bound: timedelta = BRUTE_FORCE_BOUND, times: int = BRUTE_FORCE_MIN, slice_width=None) -> DataFrame:
    """Brute-force matches with their member event ids in order."""
    m = find_matches(logins, brute_force_pattern(bound, times), key="user_id", slice_width=slice_width, members=True)
    return m.select(
        "user_id",
        F.col("first")["event_id"].alias("first_event_id"),
        F.col("last")["event_id"].alias("last_event_id"),
        F.col("failures")["event_id"].alias("event_ids"),
    )


def brute_force_match_counts(logins, bound: timedelta = BRUTE_FORCE_BOUND, times: int = BRUTE_FORCE_MIN, slice_width=None) -> DataFrame:
    """Per user with a brute-force match: how many matches, and the longest run."""
    return repeat_counts(logins, brute_force_pattern(bound, times), key="user_id", slice_width=slice_width)


def _with_user(logins):
    if isinstance(logins, SlicedInput):
        return logins
    return logins.where(F.col("user_id").isNotNull())


def brute_force_by_ip(
    logins,
    bound: timedelta = BRUTE_FORCE_BOUND,
    times: int = BRUTE_FORCE_MIN,
    min_accounts: int = MIN_ACCOUNTS,
    slice_width=None,
) -> DataFrame:
    """Per source address, runs of ``times`` or more ``FAIL`` rows within ``bound`` that
    involve at least ``min_accounts`` distinct accounts."""
    m = find_matches(
        _with_user(logins),
        brute_force_pattern(bound, times),
        key="ip",
        payload=["user_id"],
        slice_width=slice_width,
        distinct_counts={"user_count": "user_id"},
    )
    m = m.where(F.col("user_count") >= min_accounts)
    return m.select("ip", *_ids("first", "last"), "event_count", "user_count")


def brute_force_by_ip_counts(
    logins, bound: timedelta = BRUTE_FORCE_BOUND, times: int = BRUTE_FORCE_MIN, slice_width=None
) -> DataFrame:
    """Per address with a multi-account brute-force match: count, longest run, most accounts.

    Matches are counted per first row and never listed. The longest run before each last row has the most
    events and accounts of all that end there.
    """
    pattern = brute_force_pattern(bound, times)
    if not isinstance(logins, SlicedInput):
        logins = slice_input(_with_user(logins), "ip", horizon=bound, width=slice_width, prefilter=failed())
    starts = repeat_start_counts(logins, pattern, min_distinct=("user_id", MIN_ACCOUNTS))
    runs = widest_runs(logins, pattern, "user_id")
    longest = (
        runs.where((F.col("event_count") >= times) & (F.col("distinct_count") >= MIN_ACCOUNTS))
        .groupBy("ip")
        .agg(F.max("event_count").alias("longest_run"), F.max("distinct_count").alias("max_users"))
    )
    return starts.groupBy("ip").agg(F.sum("match_count").alias("match_count")).join(longest, "ip")


def account_sharing(logins, bound: timedelta = SHARING_BOUND, slice_width=None) -> DataFrame:
    """Per user, a ``SUCCESS`` and the user's next ``SUCCESS`` less than ``bound`` later."""
    m = find_matches(logins, account_sharing_pattern(bound), key="user_id", payload=["ip"], slice_width=slice_width)
    return m.select(
        "user_id",
        *_ids("first_login", "second_login"),
        F.col("first_login")["ip"].alias("first_ip"),
        F.col("second_login")["ip"].alias("last_ip"),
    )


def account_sharing_distinct_ip(logins, bound: timedelta = SHARING_BOUND, slice_width=None) -> DataFrame:
    """Account-sharing matches whose two addresses are both known and differ."""
    m = account_sharing(logins, bound, slice_width)
    return m.where(F.col("first_ip").isNotNull() & F.col("last_ip").isNotNull() & (F.col("first_ip") != F.col("last_ip")))


def unkeyed_sequence(logins, bound: timedelta = CONSECUTIVE_BOUND, slice_width=None) -> DataFrame:
    """Three adjacent ``FAIL`` rows of the whole input (no key) within ``bound``.

    The input is cut into time slices, so even one sequence spreads over many tasks.
    """
    m = find_matches(logins, consecutive_failures_pattern(bound), key=(), payload=["user_id"], slice_width=slice_width)
    users = F.array(F.col("first")["user_id"], F.col("second")["user_id"], F.col("third")["user_id"])
    user_count = F.size(F.array_distinct(F.filter(users, lambda u: u.isNotNull())))
    return m.select(*_ids("first", "third"), user_count.cast("long").alias("user_count"))


def failures_then_success(logins, bound: timedelta = TAKEOVER_BOUND, slice_width=None) -> DataFrame:
    """Per user, two adjacent ``FAIL`` rows and then the user's next ``SUCCESS``, all
    within ``bound``: a guessed or stuffed password that finally worked."""
    m = find_matches(logins, failures_then_success_pattern(bound), key="user_id", payload=["ip"], slice_width=slice_width)
    return m.select("user_id", *_ids("fail", "success"), F.col("success")["ip"].alias("success_ip"))


def evidence_patterns() -> dict:
    """The detectors whose matches are reported with the logins behind them, by name."""
    return {
        "consecutive_failures": consecutive_failures_pattern(),
        "suspicious_activity": suspicious_activity_pattern(),
        "brute_force": brute_force_pattern(),
        "account_sharing": account_sharing_pattern(),
    }


def pattern_stages(logins, pattern: Pattern) -> DataFrame:
    """Per match and stage of ``pattern``, the ids and addresses of its logins in order, and when the match ended."""
    m = find_matches(logins, pattern, key="user_id", payload=["ip"], members=pattern.is_repeat)
    first, last = ("first", "last") if pattern.is_repeat else (pattern.names[0], pattern.names[-1])
    match = ["user_id", F.col(first)["event_id"].alias("first_event_id"), F.col(last)["event_id"].alias("last_event_id"), "end_ts"]
    if pattern.is_repeat:
        (name,) = pattern.names
        return m.select(*match, F.lit(name).alias("stage"), F.col(name)["event_id"].alias("event_ids"), F.col(name)["ip"].alias("ips"))
    one = lambda s, field: F.array(F.col(s)[field]).alias(f"{field}s")
    stages = [F.struct(F.lit(s).alias("stage"), one(s, "event_id"), one(s, "ip")) for s in pattern.names]
    return m.select(*match, F.inline(F.array(*stages)))


def match_stages(logins) -> DataFrame:
    """Per match and stage of the evidence detectors, the ids and addresses of its logins in order."""
    parts = [pattern_stages(logins, p).drop("end_ts").select(F.lit(n).alias("detector"), "*") for n, p in evidence_patterns().items()]
    return reduce(DataFrame.unionByName, parts)


def successful_logins(logins: DataFrame) -> DataFrame:
    """Every distinct successful login with a time, and its audit line (null user allowed)."""
    ok = one_per_id(logins.where(succeeded() & F.col("ts").isNotNull()))
    return ok.select("event_id", "user_id", "ts", render.login_success_line(F.col("user_id"), F.col("ts")).alias("line"))


def login_alert_lines(logins, bound: timedelta = CONSECUTIVE_BOUND, slice_width=None) -> DataFrame:
    """The alert line of each consecutive-failure match."""
    m = consecutive_failures(logins, bound, slice_width)
    return m.select(
        "user_id",
        "first_event_id",
        render.login_alert_line(F.col("user_id"), F.col("start_ts"), F.col("end_ts")).alias("line"),
    )


def login_monitor(logins: DataFrame, bound: timedelta = CONSECUTIVE_BOUND, slice_width=None) -> DataFrame:
    """Alert lines for consecutive failures and audit lines for successful logins.

    Columns ``kind`` (``alert`` or ``success``), ``event_id``, ``user_id``, ``line``.
    """
    alerts = login_alert_lines(logins, bound, slice_width).select(
        F.lit("alert").alias("kind"), F.col("first_event_id").alias("event_id"), "user_id", "line"
    )
    ok = successful_logins(logins).select(F.lit("success").alias("kind"), "event_id", "user_id", "line")
    return alerts.unionByName(ok)


SUITE = [
    "consecutive_failures",
    "suspicious_activity",
    "brute_force",
    "brute_force_by_ip",
    "account_sharing",
    "account_sharing_distinct_ip",
]
SUITE_HORIZON = max(CONSECUTIVE_BOUND, SUSPICIOUS_BOUND, BRUTE_FORCE_BOUND, SHARING_BOUND)


def shared_user_input(logins: DataFrame, horizon: timedelta = SUITE_HORIZON) -> SlicedInput:
    """One partitioned input for all detectors by user with bounds up to ``horizon``."""
    by_user = slice_input(logins.select("event_id", "user_id", "status", "ts", "ip"), "user_id", horizon=horizon)
    return SlicedInput(by_user.df.repartition(*by_user.parts), *_fields(by_user))


def shared_address_input(logins: DataFrame, horizon: timedelta = BRUTE_FORCE_BOUND) -> SlicedInput:
    """One partitioned input of failed logins with a known account, by address."""
    rows = logins.select("event_id", "user_id", "status", "ts", "ip").where(F.col("user_id").isNotNull())
    by_ip = slice_input(rows, "ip", horizon=horizon, prefilter=failed())
    return SlicedInput(by_ip.df.repartition(*by_ip.parts), *_fields(by_ip))


def shared_login_inputs(logins: DataFrame) -> tuple:
    """Two partitioned inputs serving every login detector: by user, and by address.

    The by-user input holds every usable row; the by-address input only ``FAIL`` rows
    with a known account, which is all the address detector reads.  Only the columns
    the detectors read are kept.  Both are hash partitioned on ``(key, slice)`` so
    detectors add no further exchange.
    """
    return shared_user_input(logins), shared_address_input(logins)


def _fields(s: SlicedInput) -> tuple:
    return s.key, s.time_col, s.order_col, s.horizon, s.width


def suite_parts(by_user: SlicedInput, by_ip: SlicedInput) -> dict[str, DataFrame]:
    """The matches of each login detector at its default bounds."""
    parts = {
        "consecutive_failures": consecutive_failures(by_user),
        "suspicious_activity": suspicious_activity(by_user),
        "brute_force": brute_force(by_user),
        "brute_force_by_ip": brute_force_by_ip(by_ip).select(F.col("ip").alias("user_id"), *MATCH_COLUMNS),
        "account_sharing": account_sharing(by_user),
        "account_sharing_distinct_ip": account_sharing_distinct_ip(by_user),
    }
    return {name: parts[name].select(F.col("user_id").alias("key_value"), *MATCH_COLUMNS) for name in SUITE}


def login_security_suite(by_user: SlicedInput, by_ip: SlicedInput) -> DataFrame:
    """All login detectors at their default bounds, labelled by ``detector``."""
    parts = suite_parts(by_user, by_ip)
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("detector"), "*") for name, df in parts.items()])
