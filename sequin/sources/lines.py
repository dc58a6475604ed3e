"""The text channel: raw lines, and their parse into ``key,integer`` pairs.

Parse rule (that of Java's ``String.split(",")`` followed by ``Integer.parseInt``):
split the line at every comma and drop empty trailing fields; at least two fields
must remain.  The key is the first field exactly as it is (it may be empty).  The
second field must be an optional single ``+`` or ``-`` followed by one or more
decimal digits -- any Unicode decimal digit counts with its digit value, e.g.
full-width ones -- and nothing else, and must lie in the 32-bit signed range.
Later fields are ignored.  Every other line is rejected, never fatal.

Because the second field must hold a digit, "at least two fields after dropping the
empty trailing ones" reduces to "the second field parses", which keeps the rule to a
split, a regular expression, a digit translation and a checked cast.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

_NUMBER = r"^[+-]?\p{Nd}+\z"


def _digit_translation() -> tuple:
    """Every non-ASCII Unicode decimal digit and its ASCII digit, derived from Unicode data."""
    src, dst = [], []
    for cp in range(128, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _digit_translation()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored channel lines (``line_id, arrival_ts, value``) with the declared schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited text files as one ``value`` row per line, text unchanged.

    ``lineSep`` is set so that only ``\\n`` ends a line and a carriage return stays part
    of the line, as it would on the channel.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_text_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """New newline-delimited text files in ``path`` as a stream of ``value`` rows,
    stamped with their arrival (processing) time as ``arrival_ts``.

    ``current_timestamp()`` is fixed within a micro-batch, so rows of one batch share
    their arrival time.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(path).withColumn("arrival_ts", F.current_timestamp())


def parsed_columns(value: Column) -> tuple:
    """``(key, value)`` columns of a line; ``value`` is null when the line is rejected."""
    fields = F.split(value, ",", -1)
    key = F.get(fields, 0)
    number = F.get(fields, 1)
    ascii_number = F.translate(number, _DIGITS_FROM, _DIGITS_TO)
    parsed = F.when(number.rlike(_NUMBER), ascii_number.try_cast("int"))
    return key, parsed


def parse_key_values(lines: DataFrame) -> DataFrame:
    """Accepted lines as ``line_id, key, value``."""
    key, value = parsed_columns(F.col("value"))
    return lines.select("line_id", key.alias("key"), value.alias("value")).where(F.col("value").isNotNull())


def line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines as ``line_id, value`` (the line unchanged)."""
    _, value = parsed_columns(F.col("value"))
    return lines.where(value.isNull()).select("line_id", "value")


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``line_id, arrival_ts, raw, key, value, accepted``."""
    key, value = parsed_columns(F.col("value"))
    return lines.select(
        "line_id",
        "arrival_ts",
        F.col("value").alias("raw"),
        key.alias("key"),
        value.alias("value"),
        value.isNotNull().alias("accepted"),
    )
