"""The pattern value: building, and the shapes it rejects."""

from __future__ import annotations

from datetime import timedelta

import pytest
from conftest import logins_df
from pyspark.sql import functions as F

from sequin.operators.match import find_matches, slice_input
from sequin.operators.pattern import RELAXED, STRICT, Pattern
from sequin.operators.slicing import hot_keys


def test_builder_keeps_names_contiguity_and_bound(spark):
    p = Pattern.begin("a", "status = 'FAIL'").next("b", F.col("status") == "FAIL").followed_by("c", "status = 'SUCCESS'")
    p = p.within(timedelta(seconds=90))
    assert p.names == ["a", "b", "c"]
    assert [s.contiguity for s in p.stages[1:]] == [STRICT, RELAXED]
    assert p.bound_us == 90_000_000 and not p.is_repeat


def test_rejected_shapes(spark):
    one = Pattern.begin("a", "status = 'FAIL'")
    with pytest.raises(ValueError):
        one.next("b", "true").times_or_more(3)
    with pytest.raises(ValueError):
        one.times_or_more(3).next("b", "true")
    with pytest.raises(ValueError):
        one.next("a", "true")
    with pytest.raises(ValueError):
        one.times_or_more(0)
    with pytest.raises(ValueError):
        one.within(timedelta(0))
    with pytest.raises(TypeError):
        Pattern.begin("a", 42)


def test_repetition_needs_a_bound(spark):
    df = logins_df(spark, [(1, "a", "FAIL", 0, "x")])
    with pytest.raises(ValueError):
        find_matches(df, Pattern.begin("f", "status = 'FAIL'").times_or_more(2), key="user_id")


def test_shared_input_must_cover_the_bound(spark):
    df = logins_df(spark, [(1, "a", "FAIL", 0, "x")])
    shared = slice_input(df, "user_id", horizon=timedelta(minutes=1))
    longer = Pattern.begin("a", "status = 'FAIL'").next("b", "status = 'FAIL'").within(timedelta(minutes=5))
    with pytest.raises(ValueError):
        find_matches(shared, longer)


def test_hot_key_list_is_bounded(spark):
    rows = [(i, f"u{i % 3}", "FAIL", i, "x") for i in range(1, 301)] + [(1000 + i, f"v{i}", "FAIL", i, "x") for i in range(50)]
    df = logins_df(spark, rows)
    assert sorted(k for (k,) in hot_keys(df, ["user_id"], share=0.05)) == ["u0", "u1", "u2"]
    assert len(hot_keys(df, ["user_id"], share=0.0, limit=2)) == 2
