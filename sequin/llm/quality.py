"""Quality rules whose cutoffs are chosen so that they rarely reject good documents.

A document fails the fixed rules when it has few words or repeats itself. Further rules compare
rates, such as symbols per letter, with cutoffs learned from labelled documents. Each language goes through
one fixed sequence of cutoff sets, loosest first: a set tightens one rule by a step, and a rule is
tightened fully before the next one begins. An exact binomial test must prove that a set rejects less than
``risk`` of the good documents. The last set before the first failure is taken. As the order is fixed and nothing
is tried after a failure, every test may use the full ``risk`` and ``doubt``.
A language with fewer than about 150 good labels allows no proof and keeps only the fixed rules.

A null text has no words, so it fails. A null language is a stratum of its own. Rows that repeat
an id are judged one by one, and a repeated label counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sequin.llm.columns import BLANK_RUN, bound, small, stored

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
NO_SYMBOLS = r"[^#*$%&|<>]++"
NOT_BLANK = r"[^\x20\x09-\x0D]"

#: Rules with learned cutoffs, in the order in which they are tightened: the higher the rate, the worse.
#: Every rate lies between 0 and 1.
RATES = {
    "symbol_rate": ("n_symbols", "word_chars"),
    "capital_rate": ("n_capital_words", "n_words"),
    "line_copy_rate": ("n_dup_lines", "n_lines"),
    "repeat_rate": ("n_repeat_words", "n_words"),
}
#: Cutoffs tried: steps of 1 / STEPS from FIRST_STEP on.
STEPS = 50
FIRST_STEP = 5
#: Cutoff sets in which one rule is tightened.
SETS = STEPS - FIRST_STEP
#: Share of a language's good documents that all learned cutoffs together may reject, and the
#: probability that a cutoff breaks this promise.
RISK = 0.02
DOUBT = 0.05
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), lambda w: w != "")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a five-word window that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next repeated window, five at most.
        steps = F.transform(
            starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(hashes: Column) -> Column:
        def neighbours(ranked: Column) -> Column:
            twice = F.filter(
                ranked,
                lambda x, i: (x["h"] == F.get(ranked, i + 1)["h"])
                | (F.when(i > 0, F.get(ranked, i - 1)["h"] == x["h"]).otherwise(False)),
            )
            return bound(F.array_sort(F.transform(twice, lambda x: x["at"])), covered)

        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(ranked, neighbours))

    def following(values: Column, n: int) -> Column:
        return F.slice(values, n + 1, F.size(values))

    def paired(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    def windows(ones: Column) -> Column:
        pairs = paired(ones, following(ones, 1))
        fives = bound(pairs, lambda two: paired(paired(two, following(two, 2)), following(ones, 4)))
        return F.slice(fives, 1, F.size(ones) - WINDOW + 1)

    hashes = bound(F.transform(tokens, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(tokens) < WINDOW, 0).otherwise(bound(hashes, repeats))


def measured(text: Column) -> Column:
    """A struct of the counts that the rules use."""
    text = F.coalesce(text, F.lit(""))

    def counts(tokens: Column, lines: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.aggregate(tokens, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(tokens, lambda w: F.upper(w) == w)).cast("long").alias("n_capital_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_BLANK))
    return bound(words(text), lambda tokens: bound(lines, lambda kept: counts(tokens, kept)))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def rate_steps(m: Column) -> Column:
    """Every rate in steps, rounded up: a rate exceeds cutoff ``c / STEPS`` if its step exceeds ``c``."""
    return F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.when(m[whole] > 0, F.ceil(m[part] * STEPS / m[whole])).otherwise(0).cast("int").alias("step"),
            )
            for rule, (part, whole) in RATES.items()
        ]
    )


def allowed_rejections(n: Column, risk: float, doubt: float) -> Column:
    """The most rejections among ``n`` that prove a share below ``risk``; -1 if none can.

    It is the largest k for which a binomial count with that share is at most k with probability
    ``doubt`` or less.
    """

    def step(acc: Column, k: Column) -> Column:
        log_p = F.when(k == 0, n * math.log1p(-risk)).otherwise(
            acc["log_p"] + F.log((n - k + 1) / k) + math.log(risk / (1 - risk))
        )
        total = acc["total"] + F.exp(log_p)
        return F.struct(
            log_p.alias("log_p"), total.alias("total"), F.when(total <= doubt, k).otherwise(acc["most"]).alias("most")
        )

    begun = F.struct(F.lit(0.0).alias("log_p"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("most"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), begun, step)["most"]


def rejecting_set(steps: Column) -> Column:
    """The number of the first cutoff set that rejects a document; one more than there are if none does."""
    firsts = [
        F.when(steps[i]["step"] > FIRST_STEP, i * SETS + STEPS + 1 - steps[i]["step"]) for i in range(len(RATES))
    ]
    return F.least(*firsts, F.lit(len(RATES) * SETS + 1))


def learned_cutoffs(good: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """One row per stratum with its cutoffs, from good documents' ``stratum`` and ``steps``."""
    seen = good.select("stratum", rejecting_set(F.col("steps")).alias("set")).groupBy("stratum", "set").count()
    stratum = Window.partitionBy("stratum")
    # Every set up to the one before the first failure has passed.
    passed = (
        seen.withColumn("allowed", allowed_rejections(F.sum("count").over(stratum), risk, doubt))
        .withColumn("rejected", F.sum("count").over(stratum.orderBy("set")))
        .where("allowed >= 0 and rejected > allowed")
        .groupBy("stratum")
        .agg((F.min("set") - 1).alias("passed"))
    )
    tightened = [F.least(F.greatest(F.col("passed") - i * SETS, F.lit(0)), F.lit(SETS)) for i in range(len(RATES))]
    return passed.select("stratum", *[(STEPS - t).alias(rule) for rule, t in zip(RATES, tightened)])


def judged(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    good: str = "quality",
    carried: list[str] | None = None,
) -> DataFrame:
    """Each document's ``measures``, ``base_failed`` and ``kept``.

    ``doc`` holds its ``carried`` columns, all by default. ``labels`` has 1 for good documents.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in carried or docs.columns]).alias("doc"),
        docs[doc_id].alias("doc_id"),
        F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"),
        measured(docs[text]).alias("measures"),
    )
    rows = stored(rows, "quality").withColumn("steps", rate_steps(F.col("measures")))
    known = labels.where(labels[good] == 1).select(labels[doc_id].alias("doc_id")).distinct()
    cutoffs = learned_cutoffs(rows.select("doc_id", "stratum", "steps").join(known, "doc_id", "left_semi"))
    within = F.forall("steps", lambda s: s["step"] <= F.coalesce(_cutoff(s["rule"]), F.lit(STEPS)))
    failed = base_failed(F.col("measures"))
    return rows.join(small(cutoffs), "stratum", "left").select(
        "doc", "measures", failed.alias("base_failed"), (~failed & within).alias("kept")
    )


def _cutoff(rule: Column) -> Column:
    return F.coalesce(*[F.when(rule == r, F.col(r)) for r in RATES])


def good_documents(docs: DataFrame, labels: DataFrame, **names: str) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return judged(docs, labels, **names).where("kept").select("doc.*")
