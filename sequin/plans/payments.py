"""Payment monitoring: large, quick and high-frequency transaction patterns.

Transactions (``event_id, user_id, amount, transaction_type, ts``) are matched per
user in ``ts`` order, ``ts`` being the time the transaction was recorded (processing
time).  A row qualifies when ``amount`` exceeds the threshold strictly; null and NaN
never do.  Rows in between that do not qualify are skipped (relaxed contiguity).
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sequin.functions import render
from sequin.operators.match import SlicedInput, find_matches, repeat_counts, slice_input
from sequin.operators.pattern import Pattern
from sequin.sources.events import one_per_id

LARGE_AMOUNT = 10000.0
LARGE_BOUND = timedelta(minutes=5)
LARGE_COUNT = 3
QUICK_AMOUNT = 5000.0
QUICK_BOUND = timedelta(minutes=1)
FREQUENT_AMOUNT = 1000.0
FREQUENT_BOUND = timedelta(minutes=30)
FREQUENT_MIN = 5


def above(threshold: float) -> Column:
    """``amount > threshold``; NaN (which Spark orders above every number) never qualifies."""
    amount = F.col("amount")
    return (amount > F.lit(threshold)) & ~F.isnan(amount)


def large_pattern(threshold: float = LARGE_AMOUNT, bound: timedelta = LARGE_BOUND, count: int = LARGE_COUNT) -> Pattern:
    p = Pattern.begin("t1", above(threshold))
    for i in range(2, count + 1):
        p = p.followed_by(f"t{i}", above(threshold))
    return p.within(bound)


def quick_pattern(threshold: float = QUICK_AMOUNT, bound: timedelta = QUICK_BOUND) -> Pattern:
    return Pattern.begin("first", above(threshold)).followed_by("second", above(threshold)).within(bound)


def frequent_pattern(threshold: float = FREQUENT_AMOUNT, bound: timedelta = FREQUENT_BOUND, times: int = FREQUENT_MIN) -> Pattern:
    return Pattern.begin("payments", above(threshold)).times_or_more(times).within(bound)


def _keyed(transactions):
    if isinstance(transactions, SlicedInput):
        return transactions
    return transactions.where(F.col("user_id").isNotNull())


def large_transactions(
    transactions, threshold: float = LARGE_AMOUNT, bound: timedelta = LARGE_BOUND, count: int = LARGE_COUNT, slice_width=None
) -> DataFrame:
    """Per user, ``count`` transactions above ``threshold`` in a row of the qualifying
    list, spanning less than ``bound``; the amounts are summed first to last."""
    p = large_pattern(threshold, bound, count)
    m = find_matches(_keyed(transactions), p, key="user_id", payload=["amount"], slice_width=slice_width)
    total = F.col("t1")["amount"]
    for i in range(2, count + 1):
        total = total + F.col(f"t{i}")["amount"]
    return m.select(
        "user_id",
        F.col("t1")["event_id"].alias("first_event_id"),
        F.col(f"t{count}")["event_id"].alias("last_event_id"),
        "start_ts",
        "end_ts",
        total.alias("total_amount"),
        F.lit(count).cast("int").alias("transaction_count"),
    )


def quick_transactions(transactions, threshold: float = QUICK_AMOUNT, bound: timedelta = QUICK_BOUND, slice_width=None) -> DataFrame:
    """Per user, a transaction above ``threshold`` and the next such one within ``bound``."""
    m = find_matches(_keyed(transactions), quick_pattern(threshold, bound), key="user_id", slice_width=slice_width)
    return m.select(
        "user_id",
        F.col("first")["event_id"].alias("first_event_id"),
        F.col("second")["event_id"].alias("last_event_id"),
        "start_ts",
        "end_ts",
    )


def high_frequency(
    transactions, threshold: float = FREQUENT_AMOUNT, bound: timedelta = FREQUENT_BOUND, times: int = FREQUENT_MIN, slice_width=None
) -> DataFrame:
    """Per user, every run of ``times`` or more transactions above ``threshold`` within ``bound``."""
    m = find_matches(_keyed(transactions), frequent_pattern(threshold, bound, times), key="user_id", slice_width=slice_width)
    return m.select(
        "user_id",
        F.col("first")["event_id"].alias("first_event_id"),
        F.col("last")["event_id"].alias("last_event_id"),
        "start_ts",
        "end_ts",
        "event_count",
    )


def high_frequency_match_counts(
    transactions, threshold: float = FREQUENT_AMOUNT, bound: timedelta = FREQUENT_BOUND, times: int = FREQUENT_MIN, slice_width=None
) -> DataFrame:
    """Per user with a high-frequency match: how many matches, and the longest run."""
    return repeat_counts(_keyed(transactions), frequent_pattern(threshold, bound, times), key="user_id", slice_width=slice_width)


def transaction_audit(transactions: DataFrame) -> DataFrame:
    """The audit line of every distinct transaction, odd values included."""
    t = one_per_id(transactions)
    line = render.transaction_audit_line(F.col("ts"), F.col("user_id"), F.col("amount"), F.col("transaction_type"))
    return t.select("event_id", "user_id", "amount", line.alias("line"))


def transaction_alert_lines(transactions, slice_width=None, **kwargs) -> DataFrame:
    """The alert line of each large-transaction match, stamped with its last event's time."""
    m = large_transactions(transactions, slice_width=slice_width, **kwargs)
    line = render.transaction_alert_line(F.col("end_ts"), F.col("user_id"), F.col("total_amount"), F.col("transaction_count"))
    return m.select("user_id", "first_event_id", "last_event_id", F.col("end_ts").alias("alert_ts"), line.alias("line"))


def quick_pattern_notices(transactions, bound: timedelta = QUICK_BOUND, slice_width=None, **kwargs) -> DataFrame:
    m = quick_transactions(transactions, bound=bound, slice_width=slice_width, **kwargs)
    return m.select("user_id", "first_event_id", "last_event_id", render.quick_pattern_line(F.col("end_ts"), bound).alias("line"))


def high_frequency_notices(transactions, bound: timedelta = FREQUENT_BOUND, slice_width=None, **kwargs) -> DataFrame:
    m = high_frequency(transactions, bound=bound, slice_width=slice_width, **kwargs)
    line = render.high_frequency_line(F.col("end_ts"), bound, F.col("event_count"))
    return m.select("user_id", "first_event_id", "last_event_id", line.alias("line"))


def shared_payment_input(
    transactions: DataFrame, horizon: timedelta = max(LARGE_BOUND, QUICK_BOUND, FREQUENT_BOUND)
) -> SlicedInput:
    """One partitioned input for all three payment patterns.

    Only rows above the lowest threshold can take part in any of them, so only those
    are shuffled; each pattern applies its own threshold on top.
    """
    lowest = min(LARGE_AMOUNT, QUICK_AMOUNT, FREQUENT_AMOUNT)
    rows = _keyed(transactions).select("event_id", "user_id", "amount", "ts")
    s = slice_input(rows, "user_id", horizon=horizon, prefilter=above(lowest))
    return SlicedInput(s.df.repartition(*s.parts), s.key, s.time_col, s.order_col, s.horizon, s.width)


def monitor_parts(transactions: DataFrame, shared: SlicedInput | None = None) -> dict[str, DataFrame]:
    """The payment monitor's outputs by label, each with ``user_id, first_event_id, last_event_id, line``."""
    src = shared if shared is not None else shared_payment_input(transactions)
    event_id = F.col("event_id")
    audit = transaction_audit(transactions).withColumns({"first_event_id": event_id, "last_event_id": event_id})
    parts = {
        "ALERT": transaction_alert_lines(src),
        "QUICK_PATTERN": quick_pattern_notices(src),
        "HIGH_FREQUENCY": high_frequency_notices(src),
        "TRANSACTION": audit,
    }
    return {label: df.select("user_id", "first_event_id", "last_event_id", "line") for label, df in parts.items()}


def transaction_monitor(transactions: DataFrame, shared: SlicedInput | None = None) -> DataFrame:
    """Four labelled outputs: ``ALERT``, ``QUICK_PATTERN``, ``HIGH_FREQUENCY`` and ``TRANSACTION``.

    Columns ``label, user_id, first_event_id, last_event_id, line``.
    """
    parts = monitor_parts(transactions, shared)
    return reduce(DataFrame.unionByName, [df.select(F.lit(label).alias("label"), "*") for label, df in parts.items()])
