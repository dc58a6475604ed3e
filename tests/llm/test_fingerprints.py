"""Fingerprints: the phrases of small texts, and how alike texts with common passages are."""

from random import Random

import numpy as np
from pyspark.sql import functions as F

from sequin.llm.fingerprints import SLOTS, fingerprint, likeness, phrases, text_prints


def prose(seed, words):
    """Made-up words."""
    r = Random(seed)
    return " ".join("".join(r.choices("abcdefghilmnoprstuz", k=r.randint(2, 9))) for _ in range(words))


ODD = ["", "a", "ab", "aa", "aaa", "ab" * 50, "a" * 5000, "\n", "é😀", "x" * 40 + prose(1, 9), prose(2, 3000), prose(3, 1), "\x00\x00b"]


def symbols(text):
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def spans(text):
    """The texts of the phrases of the first level, found from their names alone."""
    names, _ = phrases(symbols(text), np.array([0]))
    found, at = [], 0
    for name in names:
        # A run of equal characters is never cut.
        sizes = [n for n in range(1, len(text) - at + 1) if text[at + n - 1] != text[at + n : at + n + 1]]
        size = next(n for n in sizes if phrase_name(text, at, n) == name)
        found.append(text[at : at + size])
        at += size
    assert at == len(text)
    return found


def phrase_name(text, at, size):
    """The name of a phrase by plain arithmetic."""
    total, place, i = 0, 0, at
    mask = (1 << 64) - 1

    def mixed(x):
        x = ((x ^ x >> 30) * 0xBF58476D1CE4E5B9) & mask
        x = ((x ^ x >> 27) * 0x94D049BB133111EB) & mask
        return x ^ x >> 31

    while i < at + size:
        run = 1
        while i + run < len(text) and text[i + run] == text[i]:
            run += 1
        times = mixed(run) | 1 if run > 1 else 1
        total += ord(text[i]) * pow(0x9E3779B97F4A7C15, place, 1 << 64) * times
        place, i = place + 1, i + run
    return mixed(total & mask)


def test_phrases_cover_the_text_and_are_short():
    for text in [prose(4, 30), "aab" * 30, "ab" * 30, "abcdefghijklmnopqrstuvwxyz" * 3, "é😀z" * 9]:
        found = spans(text)
        assert all(len(p) <= 14 for p in found)
        assert len(found) < len(text)


def test_equal_passages_have_equal_phrases_at_any_offset():
    passage = prose(5, 60)
    inside = spans(passage)[5:-5]
    for before in ["", "a", "xyz ", prose(6, 7)]:
        found = spans(before + passage + prose(7, 5))
        assert any(found[i : i + len(inside)] == inside for i in range(len(found)))


def test_texts_parsed_together_do_not_touch_each_other():
    assert text_prints(ODD) == [text_prints([t])[0] for t in ODD]
    assert text_prints(ODD[::-1]) == text_prints(ODD)[::-1]
    assert len(set(text_prints(ODD))) == len(ODD)


def test_likeness_follows_the_common_part(spark):
    a, b = prose(8, 400), prose(9, 400)
    half = a[: len(a) // 2]
    pairs = [(a, a), (a, half + b[: len(b) // 2]), (a, b), (a, prose(10, 3) + " " + a), ("", a), ("", None), (None, None), ("a", "b")]
    prints = spark.createDataFrame(pairs, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    rows = prints.select(F.length("a").alias("size"), likeness(F.col("a"), F.col("b")).alias("near")).collect()
    near = [r["near"] for r in rows]
    assert {r["size"] for r in rows} == {SLOTS}
    assert near[0] == 1.0 and 0.35 < near[1] < 0.65 and near[2] < 0.1 and near[3] > 0.9
    assert near[4:] == [0.0, 1.0, 1.0, 0.0]
    assert spark.createDataFrame([], "a string").select(fingerprint("a")).count() == 0
