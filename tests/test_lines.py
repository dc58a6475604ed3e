"""Parsing of ``key,integer`` lines, rendering of matches, and the text reader."""

from __future__ import annotations

import os

from sequin.plans import channel
from sequin.sources import lines


def parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")
    got = {r.line_id: (r.key, r.value) for r in lines.parse_key_values(df).collect()}
    return [got.get(i) for i in range(len(values))]


def test_accepted_lines(spark):
    assert parse(spark, ["a,2", "c,-4", "e,+6", "f,8,extra", ",10", "b,3", "d,-3", "k,5,", "z,0007"]) == [
        ("a", 2), ("c", -4), ("e", 6), ("f", 8), ("", 10), ("b", 3), ("d", -3), ("k", 5), ("z", 7)
    ]


def test_rejected_lines(spark):
    values = ["g, 2", "h,2.0", "i,", "j", "", "k,2147483648", "k,,3", "k;3", "k,0x1F", "k,2\r", "k,--2", "k,+", "k,2 "]
    assert parse(spark, values) == [None] * len(values)


def test_range_edges_and_long_digit_strings(spark):
    long_zero = "0" * 299 + "1"
    assert parse(spark, ["m,-2147483648", "m,2147483647", "m," + long_zero, "m," + "9" * 300]) == [
        ("m", -2147483648), ("m", 2147483647), ("m", 1), None
    ]


def test_unicode_decimal_digits(spark):
    # full-width and Arabic-Indic digits count with their digit values
    assert parse(spark, ["w,１２", "x,٤٢", "y,-０"]) == [("w", 12), ("x", 42), ("y", 0)]


def test_keys_are_kept_exactly(spark):
    assert parse(spark, [" Zone-A ,1", "zone-a,1", "Zöne,1"]) == [(" Zone-A ", 1), ("zone-a", 1), ("Zöne", 1)]


def test_accepted_and_rejected_partition_the_lines(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["a,1", "b", "c,2", "d,x"])], "line_id long, value string")
    ok = {r.line_id for r in lines.parse_key_values(df).collect()}
    bad = {r.line_id for r in lines.line_rejects(df).collect()}
    assert ok | bad == {0, 1, 2, 3} and not ok & bad


def test_even_values_render(spark):
    df = spark.createDataFrame([(1, "a", 2), (2, "b", -4), (3, "c", 3), (4, "", 0)], "line_id long, key string, value int")
    got = {r.line_id: r.text for r in channel.even_values(df).collect()}
    assert got == {1: "Start: [(a,2)]", 2: "Start: [(b,-4)]", 4: "Start: [(,0)]"}


def test_text_reader_keeps_carriage_returns(spark, tmp_path):
    path = os.path.join(tmp_path, "channel.txt")
    with open(path, "wb") as f:
        f.write(b"a,1\r\nb,2\n\nc,3\n")
    got = [r.value for r in lines.read_text_files(spark, path).collect()]
    assert got == ["a,1\r", "b,2", "", "c,3"]


def test_text_stream_parses_as_it_arrives(spark, tmp_path):
    src = os.path.join(tmp_path, "channel")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "wb") as f:
        f.write(b"a,2\r\nb,x\n,4\n")
    stream = lines.read_text_stream(spark, src)
    parsed = stream.select(*[c.alias(n) for c, n in zip(lines.parsed_columns(stream["value"]), ["key", "value"])], "arrival_ts")
    out = os.path.join(tmp_path, "out")
    q = parsed.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "-ck").trigger(availableNow=True).start()
    q.awaitTermination(120)
    got = sorted((r.key, r.value) for r in spark.read.parquet(out).collect() if r.value is not None)
    assert got == [("", 4)]
