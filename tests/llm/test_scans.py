"""Secrets, personal data and quality rules. The credentials and personal data here are made up."""

from __future__ import annotations

import random
import re

from corpus import ODD, PROSE, documents
from pyspark.sql import functions as F

from sequin.llm import columns, personal_data, quality, secrets

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
KEY = "q7Xw2" "Lp9Zr4Tn8Vb3Kc6Md1"


def _listed(found):
    base = found.select("doc.doc_id", columns.listed(F.array_sort("base")).alias("base"), columns.listed(F.col("spans")))
    return {r[0]: (r[1], r[2]) for r in base.collect()}


def test_secret_positions(spark):
    texts = [
        "token=secret=12345678 é😀 API_KEY = 'AbCdEfGh.12' secret: token: abcdefgh12",
        "AKIA" + "A" * 30 + " AKIA123 " + "deadbeef" * 5,
        *[t for _, t in ODD],
    ]
    found = _listed(secrets.find_secrets(documents(spark, enumerate(texts))))
    for i, text in enumerate(texts):
        text = text or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert found[i][0] == ",".join(f"{s[2]}:{s[0]}:{s[3]}" for s in sorted(spans))


def test_only_strings_of_few_owners_are_secrets(spark):
    copied = documents(spark, [(n, f"example {KEY} here") for n in range(20)])
    copied = copied.withColumn("source", F.concat(F.lit("src"), "doc_id"))
    lone = documents(spark, [(99, f"mine {KEY[::-1]} here")])
    found = _listed(secrets.find_secrets(copied.unionByName(lone)))
    assert found[0] == ("", "") and found[99] == ("", "lone:5:28")
    clean = {r.doc_id: r for r in secrets.without_secrets(copied.unionByName(lone)).collect()}
    assert clean[99].text == "mine [secret] here" and clean[99].n_chars == 18 and clean[99].spans == "s"
    assert clean[0].text == f"example {KEY} here"


def test_a_key_that_one_owner_repeats_is_a_secret(spark):
    docs = documents(spark, [(n, f"mine {KEY} here {n}") for n in range(20)])
    assert {r.text for r in secrets.without_secrets(docs).collect()} == {f"mine [secret] here {n}" for n in range(20)}
    # Where repositories are known, a string in many of them is an example.
    assert {s for _, s in _listed(secrets.find_secrets(docs, repository="doc_id")).values()} == {""}


def test_personal_data(spark):
    texts = {
        1: "a@b.c%x@d.e.f 1.2.3.4.5.6.7.8 999.1.1.1 x 4111 1111 1111 1111 y 4111-1111-1111-1112 z +1 (555) 555-1234.",
        2: None,
        3: "9" * 5000,
    }
    found = _listed(personal_data.find_personal_data(documents(spark, texts)))
    assert found[1][0] == "email:0:5,email:5:13,ip:14:21,ip:22:29,card:42:61,phone:86:103"
    assert found[2] == found[3] == ("", "")


def test_words_before_known_data_reveal_other_identifiers(spark):
    texts = [(n, f"Please call me at +1 (555) 555-{1000 + n} today") for n in range(12)]
    texts += [(50, "Please call me at 5551234-77 today"), (51, "built in hall 5551234-78 today")]
    found = _listed(personal_data.find_personal_data(documents(spark, texts)))
    assert found[50][1] == "found:18:28" and found[51][1] == ""


def _plain_personal_data(text):
    """Matches of plain patterns, by start and then by kind."""
    digits = lambda v: [int(d) for d in re.sub("[^0-9]", "", v)]
    luhn = lambda d: sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(d))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (_, p, keep) in enumerate(kinds) for m in re.finditer(p, text) if keep(m[0])]
    return ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in sorted(found))


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(11)
    parts = ["1.2.3.4", "@x.com", "+1 (555) 555-1234", "4111 1111 1111 1111", "4111-1111", "a.b", " ", "é", "😀", ".", "-", "256.1", "0", "\n"]
    texts = ["1.2.3.4@x.com", "+14111111111111111@a.b", *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400))]
    found = _listed(personal_data.find_personal_data(documents(spark, enumerate(texts))))
    assert {i: f[0] for i, f in found.items()} == {i: _plain_personal_data(t) for i, t in enumerate(texts)}


def test_each_round_may_reveal_the_pattern_of_the_next(spark):
    # Each step's 20 values follow ten patterns, and each of these also two values of the next step.
    edges = [
        (f"p{step}-{p}", value, step == 0 and value.startswith("v0-"))
        for step in range(6)
        for p in range(10)
        for value in [*(f"v{step}-{i}" for i in range(20)), f"v{step + 1}-{2 * p}", f"v{step + 1}-{2 * p + 1}"]
    ]
    found = personal_data.believed(spark.createDataFrame(edges, "pattern string, value string, known boolean"))
    assert {r.value for r in found.collect()} == {f"v{step}-{i}" for step in range(1, 7) for i in range(20)}


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_quality_counts(spark):
    texts = [PROSE, PROSE + "\n" + PROSE + "\n\n \n# & é", "a b c d e f a b c d e", "a " * 40, None, "", "\n\n", "one"]
    rows = documents(spark, enumerate(texts)).select("doc_id", quality.measured(F.col("text")).alias("m")).collect()
    assert {r.doc_id: tuple(r.m[c] for c in quality.COUNTS) for r in rows} == {
        i: _plain_counts(t) for i, t in enumerate(texts)
    }


def test_allowed_rejections_are_exact(spark):
    from math import comb

    for n in (10, 300, 2000):
        allowed = spark.range(1).select(quality.allowed_rejections(F.lit(n).cast("long"), 0.05, 0.01)).first()[0]
        below = lambda k: sum(comb(n, j) * 0.05**j * 0.95 ** (n - j) for j in range(k + 1))
        assert (allowed < 0 or below(allowed) <= 0.01) and below(allowed + 1) > 0.01


def test_learned_cutoffs_reject_noise_and_spare_good_documents(spark):
    noise = " ".join(w + "%%%" for w in PROSE.split())
    good = [(n, f"{PROSE} number {n}") for n in range(2000)]
    docs = documents(spark, [*good, (5000, noise), (5001, None)])
    labels = spark.createDataFrame([(n, 1) for n, _ in good] + [(5000, 0)], "doc_id long, quality int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, _ in good}
    assert quality.good_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_cutoffs_need_only_some_hundred_labels_of_a_language(spark):
    noise = " ".join(w + "%%%" for w in PROSE.split())
    good = documents(spark, [(n, f"{PROSE} number {n}") for n in range(150)], lang="de")
    few = documents(spark, [(n, f"{PROSE} number {n}") for n in range(200, 300)], lang="fr")
    docs = good.unionByName(few).unionByName(documents(spark, [(500, noise)], lang="de"))
    labels = docs.where("doc_id < 500").select("doc_id", F.lit(1).alias("quality"))
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert kept == {*range(150), *range(200, 300)}


def test_cutoffs_stop_before_the_first_set_that_rejects_too_many(spark):
    # Of 500 good documents, 4 may be rejected: one has many symbols, six have ever more capitals.
    steps = [(9, 0, 0, 0), *[(0, 10 + n, 0, 0) for n in range(6)], *[(0, 0, 30, 30)] * 493]
    rows = [("de", [(rule, s) for rule, s in zip(quality.RATES, row)]) for row in steps]
    good = spark.createDataFrame(rows, "stratum string, steps array<struct<rule:string,step:int>>")
    assert [tuple(r) for r in quality.learned_cutoffs(good).collect()] == [("de", 5, 12, 50, 50)]
