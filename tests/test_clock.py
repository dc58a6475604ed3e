"""Clock texts and lines, which are filled in without parsing a template for every row."""

from pyspark.sql import functions as F

from sequin.functions import render


def test_lines_are_joined_from_their_pieces(spark):
    times = [(0, "00:00:00"), (3_599_999_999, "00:59:59"), (86_399_999_999, "23:59:59"), (-1, "23:59:59"), (36_061_000_000, "10:01:01"), (None, "null")]
    df = spark.createDataFrame([(n, us) for n, (us, _) in enumerate(times)], "n int, us long")
    got = df.select("n", render.line("[%s] %s%s", render.utc_clock(F.timestamp_micros("us")), F.col("n"), F.lit(None)).alias("line"))
    assert "format_string" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert [r.line for r in got.orderBy("n").collect()] == [f"[{clock}] {n}null" for n, (_, clock) in enumerate(times)]
