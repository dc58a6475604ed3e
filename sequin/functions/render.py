"""Column helpers: UTC clock fields and the text forms of events and matches.

Everything here is a built-in Spark expression, so rendering stays inside generated
code.  Times are rendered from epoch microseconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sequin.functions import texts

_US_PER_DAY = 86_400_000_000


def epoch_millis_text(ts: Column) -> Column:
    """Epoch milliseconds as a plain decimal integer (null stays null)."""
    return F.unix_millis(ts).cast("string")


def utc_clock(ts: Column | None = None) -> Column:
    """``HH:mm:ss`` (24 h) of a timestamp in UTC; the current time when ``ts`` is None.

    The monitors stamp lines with the last event's time, which is the arrival time in
    processing-time matching and makes replays reproducible.
    """
    if ts is None:
        ts = F.current_timestamp()
    whole = lambda a, b: F.call_function("div", a, F.lit(b))
    sec = whole(F.pmod(F.unix_micros(ts), F.lit(_US_PER_DAY)), 1_000_000)
    # 1HHmmss: the leading one keeps the zeros
    digits = (whole(sec, 3600) * 10_000 + whole(sec % 3600, 60) * 100 + sec % 60 + 1_000_000).cast("string")
    return F.concat(F.substring(digits, 2, 2), F.lit(":"), F.substring(digits, 4, 2), F.lit(":"), F.substring(digits, 6, 2))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    us_per_hour = 3_600_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(us_per_hour)))


def money(x: Column) -> Column:
    """Two decimals, no grouping, rounded half-up from the exact binary value.

    NaN prints ``NaN`` and null prints ``null``. The fraction is scaled by a power of two, which is
    exact, and rounded in whole numbers. Fractions too small for that scale round to zero anyway, and
    numbers from 2**52 on have no fraction.
    """
    size = F.abs(x)
    whole = F.floor(size)
    scaled = ((size - whole) * F.lit(2.0**62)).cast("long").cast("decimal(20,0)")
    cents = F.call_function("div", scaled * 200 + F.lit(Decimal(2**62)), F.lit(Decimal(2**63)))
    total = whole * 100 + cents.cast("long")
    digits = F.format_string("%s%d.%02d", F.when(x < 0, "-").otherwise(""), F.call_function("div", total, F.lit(100)), total % 100)
    printed = F.when((size > 0) & (size < 2.0**52), digits).otherwise(F.format_string("%.2f", x))
    return F.when(x.isNull(), "null").otherwise(printed)


def minutes_text(bound: timedelta) -> str:
    m = bound / timedelta(minutes=1)
    return str(int(m)) if m == int(m) else str(m)


def line(template: str, *args: Column) -> Column:
    """Fill a template from ``sequin.functions.texts``; a null argument prints ``null``.

    The pieces are joined, since parsing the template for every row takes far longer than listing a match.
    """
    start, *rest = template.split("%s")
    filled = [F.concat(F.coalesce(a.cast("string"), F.lit("null")), F.lit(text)) for a, text in zip(args, rest, strict=True)]
    return F.concat(F.lit(start), *filled)


def login_alert_line(user_id: Column, start_ts: Column, end_ts: Column) -> Column:
    return line(texts.LOGIN_ALERT, user_id, epoch_millis_text(start_ts), epoch_millis_text(end_ts))


def login_success_line(user_id: Column, ts: Column) -> Column:
    return line(texts.LOGIN_SUCCESS, user_id, epoch_millis_text(ts))


def transaction_audit_line(ts: Column, user_id: Column, amount: Column, transaction_type: Column) -> Column:
    return line(texts.TRANSACTION_AUDIT, utc_clock(ts), user_id, money(amount), transaction_type)


def transaction_alert_line(clock_ts: Column, user_id: Column, total: Column, count: Column) -> Column:
    return line(texts.TRANSACTION_ALERT, utc_clock(clock_ts), user_id, money(total), count.cast("string"))


def quick_pattern_line(clock_ts: Column, bound: timedelta) -> Column:
    return line(texts.QUICK_PATTERN, utc_clock(clock_ts), F.lit(minutes_text(bound)))


def high_frequency_line(clock_ts: Column, bound: timedelta, count: Column) -> Column:
    return line(texts.HIGH_FREQUENCY, utc_clock(clock_ts), F.lit(minutes_text(bound)), count.cast("string"))


def pair_text(key: Column, value: Column) -> Column:
    return line(texts.PAIR, key, value.cast("string"))


def match_start_text(pairs: Column) -> Column:
    """``Start: [(k,v), ...]`` for an array of ``struct(key, value)``."""
    rendered = F.transform(pairs, lambda p: pair_text(p["key"], p["value"]))
    return line(texts.MATCH_START, F.array_join(rendered, ", "))


def login_record_text(user_id: Column, status: Column, ts: Column, ip: Column) -> Column:
    return line(texts.LOGIN_RECORD, user_id, status, epoch_millis_text(ts), ip)


def transaction_record_text(user_id: Column, amount: Column, transaction_type: Column, ts: Column) -> Column:
    return line(texts.TRANSACTION_RECORD, user_id, money(amount), transaction_type, epoch_millis_text(ts))
