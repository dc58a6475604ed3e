"""Reports that join or summarise the stored feeds: payments after logins, feed quality, tracking usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sequin.functions import render
from sequin.plans import login, payments
from sequin.sources import events, lines, tracking

SOON = timedelta(minutes=2)

DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
#: Client times as text, and as milliseconds since 1970.
WRITTEN_TIME = rf"\A{DAY}( {CLOCK}|T{CLOCK}(\.[0-9]{{3}})?Z)\z"
MILLISECONDS = r"\A[0-9]{13}\z"
DAY_MS = 86_400_000


def large_payment_login_review(
    transactions: DataFrame, logins: DataFrame, threshold: float = payments.LARGE_AMOUNT, soon: timedelta = SOON
) -> DataFrame:
    """Every payment above ``threshold`` with the account's latest successful login up to its time.

    Rows are matched within an account's hour. Each hour also gets the last login of the hours before
    it, found from one row per hour, so a busy account spreads over many tasks.
    """
    large = events.one_per_id(transactions.where(F.col("user_id").isNotNull() & payments.above(threshold)))
    ok = logins.where(login.succeeded() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    hour = render.utc_hour_start(F.col("ts")).alias("hour")
    # At equal times the login comes first.
    both = ok.select(
        "user_id", hour, "ts", F.lit(False).alias("paid"), "event_id", F.struct("ts", "event_id", "ip").alias("login")
    ).unionByName(
        large.select("user_id", hour, "ts", F.lit(True).alias("paid"), "event_id", "amount"), allowMissingColumns=True
    )
    account_hour = ["user_id", "hour"]
    in_hour = Window.partitionBy(*account_hour).orderBy("ts", "paid", "event_id")
    reviewed = both.withColumn("latest", F.last("login", ignorenulls=True).over(in_hour)).where("paid")
    earlier_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        both.groupBy(*account_hour)
        .agg(F.max("login").alias("login"))
        .select(*account_hour, F.last("login", ignorenulls=True).over(earlier_hours).alias("earlier"))
    )
    found = reviewed.join(earlier, account_hour, "left").withColumn("login", F.coalesce("latest", "earlier"))
    return found.select(
        "event_id",
        "user_id",
        "amount",
        "ts",
        F.col("login.event_id").alias("login_event_id"),
        F.col("login.ts").alias("login_ts"),
        F.col("login.ip").alias("login_ip"),
        F.coalesce(F.col("ts") - F.col("login.ts") < F.lit(soon), F.lit(False)).alias("right_after_login"),
    )


def _feed_days(feed: str, rows: DataFrame, record: str, arrival: str, rejected: Column) -> DataFrame:
    day = render.utc_date(F.col(arrival)).alias("day")
    records = rows.groupBy(day, record).agg(F.count("*").alias("copies"), F.max(rejected).alias("rejected"))
    return records.groupBy("day").agg(
        F.first(F.lit(feed)).alias("feed"),
        F.sum("copies").alias("row_count"),
        F.count("*").alias("record_count"),
        F.count_if("rejected").alias("reject_count"),
    )


def feed_quality_daily(logins: DataFrame, transactions: DataFrame, channel: DataFrame, log: DataFrame) -> DataFrame:
    """Per feed and UTC day of arrival: stored rows, distinct records, and those that the feed's check rejects."""
    days = [
        _feed_days("login_events", logins, "event_id", "ingest_ts", events.login_problem().isNotNull()),
        _feed_days("transaction_events", transactions, "event_id", "ts", events.transaction_problem().isNotNull()),
        _feed_days("text_lines", lines.split_lines(channel), "line_id", "arrival_ts", ~F.col("accepted")),
        _feed_days("tracking_log", tracking.checked(log), "record_id", "received_ts", F.col("rejected")),
    ]
    every = days[0].unionByName(days[1]).unionByName(days[2]).unionByName(days[3])
    return every.select("feed", "day", "row_count", "record_count", "reject_count")


def reported_day(time: Column) -> Column:
    """UTC date of a client's time text; null if it has none of the known forms."""
    written = F.when(time.rlike(WRITTEN_TIME), F.substring(time, 1, 10).try_cast("date"))
    since_1970 = F.when(time.rlike(MILLISECONDS), F.floor(time.try_cast("long") / DAY_MS).cast("int"))
    return F.coalesce(written, F.date_from_unix_date(since_1970))


def tracking_usage_daily(records: DataFrame) -> DataFrame:
    """Conformed tracking records per reported day, project and event, and how many were logged in."""
    return records.groupBy(reported_day(F.col("time")).alias("day"), "project", "event").agg(
        F.count("*").alias("record_count"), F.count_if(F.col("is_login").isin("1", "true")).alias("logged_in_count")
    )
