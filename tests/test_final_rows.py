"""Streams match rows that have become final, and keep only what later matches can need. All rows are made up."""

from __future__ import annotations

import os
from datetime import timedelta

from conftest import logins_df
from test_streaming import _folder
from sequin.sources import sinks
from sequin.streaming.final_rows import FinalRows


def test_state_holds_the_last_bound_and_what_is_not_final(spark, tmp_path):
    state = FinalRows(spark, _folder(tmp_path, "state"), timedelta(seconds=60), timedelta(seconds=5))
    ids = lambda df: sorted(r.event_id for r in df.collect())
    final, _ = state.advance(logins_df(spark, [(k, "a", "FAIL", 10 * k, None) for k in range(11)]), 0)
    assert ids(final) == list(range(10))
    # Row 20 comes behind the watermark of 95 seconds; rows up to 35 seconds are forgotten.
    new = [(20, "a", "FAIL", 90, None), (21, "a", "FAIL", 97, None), (22, "a", "FAIL", 130, None)]
    for _ in range(2):  # a repeated batch finds the same
        final, known = state.advance(logins_df(spark, new), 1)
        assert ids(final) == [4, 5, 6, 7, 8, 9, 10, 21]


def test_parts_are_written_as_partitions(spark, tmp_path):
    path = sinks.write_parts({"x": spark.range(3), "y": spark.range(0)}, _folder(tmp_path, "parts"), "label")
    assert sorted(map(tuple, sinks.read_table(spark, path, "id long, label string").collect())) == [(0, "x"), (1, "x"), (2, "x")]
