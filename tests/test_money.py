"""Amounts are rounded half-up from their exact binary value."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from sequin.functions import render


def test_amounts_round_from_the_exact_value(spark):
    values = [1.005, 0.125, 2.675, -1.005, -0.125, 0.004999, 99.995, 9.5e9] + [n / 1000 for n in range(0, 40000, 7)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", render.money(F.col("x"))).collect()
    exact = [(v, str(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP))) for v in values]
    assert [tuple(r) for r in rows] == exact
