"""Personal data in texts: fixed patterns, and identifiers known by the words before them.

E-mail addresses, IP addresses, card and phone numbers are always reported. They are also the
seeds of a search for other identifiers, such as customer or passport numbers. The two words before a
seed are a pattern. A pattern is trusted if it precedes several known values and hardly any unknown
ones, and an unknown value is believed if the trusted patterns before it make it likely. Believed
values then help to judge more patterns, until nothing new is found. They are reported as kind ``found``.

A null text is an empty one. Repeated rows and copied passages support a pattern only once, since
distinct values are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sequin.llm import columns as c

# A match may begin where the last one ended or where a run of its characters begins; starts
# within a run can't match if the run's first character doesn't, and would cost time.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER = r"[A-Z]{0,4}[0-9](?:[-/.]?[A-Z0-9]){5,}+"

MIN_KNOWN = 3
MIN_TRUST = 0.8
MIN_BELIEF = 0.8
KINDS = ["email", "ip", "card", "phone"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """12 to 19 digits whose last one is right: every second digit from the right counts double."""

    def luhn(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
            double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
            return total + F.when(i % 2 == 1, double).otherwise(digit)

        total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return c.bound(_digits(value), luhn)


def base_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers."""

    def only_with(sign: str, spans: Column) -> Column:
        return F.when(F.contains(text, F.lit(sign)), spans).otherwise(c.no_spans())

    return F.concat(
        only_with("@", c.match_spans(text, "email", 0, EMAIL)),
        c.match_spans(text, "ip", 1, IP, lambda v: v.rlike(IP_PARTS)),
        c.match_spans(text, "card", 2, CARD, _is_card),
        only_with("+", c.match_spans(text, "phone", 3, PHONE, lambda v: F.length(_digits(v)).between(9, 15))),
    )


def find_personal_data(docs: DataFrame, text: str = "text", carried: list[str] | None = None) -> DataFrame:
    """Each document as ``doc`` with its ``base`` spans and all ``spans``.

    ``doc`` holds the ``carried`` columns, all by default.
    """
    content = F.coalesce(docs[text], F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[docs[n] for n in carried or docs.columns]).alias("doc"),
        base_spans(content).alias("base"),
        c.match_spans(content, "found", 4, IDENTIFIER).alias("candidates"),
    ).withColumn("candidates", c.apart(F.col("candidates"), F.col("base")))
    rows = c.stored(scanned, "personal-data")
    unknown = rows.select("row", F.explode("candidates").alias("span")).withColumn("value", F.col("span.value"))
    known = rows.select(F.explode("base").alias("span"))
    edges = (
        _patterns(known, True)
        .unionByName(_patterns(unknown, False))
        .groupBy("pattern", "value")
        .agg(F.max("known").alias("known"))
    )
    return c.with_found(rows, unknown.join(believed(edges), "value", "left_semi")).select("doc", "base", "spans")


def _patterns(mentions: DataFrame, known: bool) -> DataFrame:
    words = F.regexp_extract(F.lower("span.before"), r"(\S+\s+\S+)\s*$", 1)
    return mentions.select(
        words.alias("pattern"), F.col("span.value").alias("value"), F.lit(known).alias("known")
    ).where("pattern != ''")


def believed(edges: DataFrame) -> DataFrame:
    """Unknown ``value``s that trusted patterns make likely; ``edges`` has ``pattern``, ``value``, ``known``."""
    edges = c.checkpointed(edges)
    unknown = edges.where("not known")
    found = c.checkpointed(unknown.select("value").limit(0))
    while True:
        now = edges.join(found.withColumn("new", F.lit(True)), "value", "left")
        sure = F.col("known") | F.col("new").isNotNull()
        trusted = (
            now.groupBy("pattern")
            .agg(F.count_if(sure).alias("sure"), F.count("*").alias("total"))
            .where((F.col("sure") >= MIN_KNOWN) & (F.col("sure") >= MIN_TRUST * F.col("total")))
            # One more miss than seen keeps the trust below 1.
            .select("pattern", F.log((F.col("total") - F.col("sure") + 1) / (F.col("total") + 1)).alias("doubt"))
        )
        likely = (
            unknown.join(trusted, "pattern")
            .groupBy("value")
            .agg(F.sum("doubt").alias("doubt"))
            .where(F.exp("doubt") <= 1 - MIN_BELIEF)
        )
        # More known values never make a pattern or a value less credible, so the set only grows.
        before, found = found.count(), c.checkpointed(likely.select("value"))
        if found.count() == before:
            return found
