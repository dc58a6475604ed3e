"""What accounts have in common and what they usually do: linked accounts, usual amounts, event sequences."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sequin.operators.groups import checkpointed, connected_groups
from sequin.operators.running_median import SORTED_ROWS, earlier_medians
from sequin.operators.slicing import HOME, SLICE, add_time_slices, hot_condition, hot_keys
from sequin.plans import login, payments
from sequin.sources.events import one_per_id

LINK_WITHIN = timedelta(seconds=30)
SEQUENCE_WITHIN = timedelta(minutes=5)
MICROSECOND = timedelta(microseconds=1)


def linked_account_groups(logins: DataFrame, within: timedelta = LINK_WITHIN) -> DataFrame:
    """Accounts that log in from one address less than ``within`` apart, directly or through others.

    Two accounts of a group need no link of their own, so only neighbours in time are linked: if all logins of an
    address between two near ones are near too, the chain between them joins both. A busy address is cut
    into slices of time, so it spreads over many tasks and adds no more links than it has logins.
    """
    horizon = within // MICROSECOND
    ok = logins.where(login.succeeded() & F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("ip").isNotNull())
    rows = ok.select("ip", "user_id", F.unix_micros("ts").alias("_t"))
    busy = hot_condition(["ip"], hot_keys(rows, ["ip"]))
    # A slice also holds the first rows of the next one, so neighbours across its end are seen.
    sliced = add_time_slices(rows, "_t", horizon, 120 * horizon, busy)
    in_time = Window.partitionBy("ip", SLICE).orderBy("_t", "user_id")
    before = sliced.select(
        "user_id", F.lag("user_id").over(in_time).alias("other"), (F.col("_t") - F.lag("_t").over(in_time)).alias("gap")
    )
    links = before.where((F.col("gap") < horizon) & (F.col("user_id") != F.col("other")))
    groups = connected_groups(links.select(F.col("user_id").alias("a"), F.col("other").alias("b")))
    sizes = checkpointed(groups.groupBy("root").agg(F.count("*").alias("account_count")))
    return groups.join(sizes, "root").select(F.col("node").alias("user_id"), F.col("root").alias("group_id"), "account_count")


def _step(kind: str, value: str) -> Column:
    return F.concat_ws(":", F.lit(kind), F.col(value))


def event_sequence_counts(logins: DataFrame, transactions: DataFrame, within: timedelta = SEQUENCE_WITHIN) -> DataFrame:
    """How often accounts produce each sequence of three adjacent logins and payments in less than ``within``.

    Logins come before payments of the same time. A busy account's timeline is cut into slices that overlap by
    ``within``, and a sequence counts in the slice of its first row.
    """
    horizon = within // MICROSECOND
    of_logins = one_per_id(logins.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))
    of_payments = one_per_id(transactions.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()))
    timeline = of_logins.select(
        "user_id", F.unix_micros("ts").alias("_t"), F.lit(0).alias("feed"), "event_id", _step("login", "status").alias("step")
    ).unionByName(
        of_payments.select(
            "user_id", F.unix_micros("ts").alias("_t"), F.lit(1).alias("feed"), "event_id",
            _step("payment", "transaction_type").alias("step"),
        )
    )
    ids = logins.select("user_id").unionByName(transactions.select("user_id")).where("user_id is not null")
    busy = hot_condition(["user_id"], hot_keys(ids, ["user_id"]))
    sliced = add_time_slices(timeline, "_t", horizon, 2 * horizon, busy)
    in_order = Window.partitionBy("user_id", SLICE).orderBy("_t", "feed", "event_id")
    triples = sliced.select(
        "user_id",
        HOME,
        F.col("step").alias("first_step"),
        F.lead("step", 1).over(in_order).alias("second_step"),
        F.lead("step", 2).over(in_order).alias("third_step"),
        (F.lead("_t", 2).over(in_order) - F.col("_t")).alias("took"),
    ).where(F.col(HOME) & (F.col("took") < horizon))
    steps = ["first_step", "second_step", "third_step"]
    # Counted per account first, so neither a busy account nor a common sequence meets in one task row by row.
    per_account = triples.groupBy(*steps, "user_id").agg(F.count("*").alias("n"))
    return per_account.groupBy(*steps).agg(F.sum("n").alias("match_count"), F.count("*").alias("user_count"))


def large_payment_baseline(
    transactions: DataFrame, threshold: float = payments.LARGE_AMOUNT, sorted_rows: int = SORTED_ROWS
) -> DataFrame:
    """Every payment above ``threshold`` with the median of the account's payments before it.

    An account that always pays large amounts has a high median, so its payments stand out less.
    """
    paid = one_per_id(
        transactions.where(
            F.col("user_id").isNotNull() & F.col("ts").isNotNull() & payments.above(0.0) & (F.col("amount") < float("inf"))
        )
    )
    rows = paid.select(
        F.col("user_id").alias("key"), F.unix_micros("ts").alias("t"), F.col("event_id").alias("id"), F.col("amount").alias("value")
    )
    found = earlier_medians(rows, F.col("value") > threshold, sorted_rows)
    return found.select(
        F.col("id").alias("event_id"),
        F.col("key").alias("user_id"),
        F.col("value").alias("amount"),
        F.timestamp_micros("t").alias("ts"),
        F.col("earlier").alias("earlier_count"),
        F.col("median").alias("usual_amount"),
        (F.col("value") / F.col("median")).alias("times_usual"),
    )
