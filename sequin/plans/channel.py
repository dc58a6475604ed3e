"""The line job: ``key,integer`` lines, echoed, and an unkeyed one-stage match on even values.

A one-stage pattern needs no ordering: every qualifying line is a match of its own,
so the match is a filter and the rendering ``Start: [(key,value)]`` of its one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sequin.functions import render


def is_even(value) -> F.Column:
    return F.pmod(value, F.lit(2)) == F.lit(0)


def even_values(parsed: DataFrame) -> DataFrame:
    """Parsed lines (``line_id, key, value``) with an even value, rendered as a match."""
    even = parsed.where(is_even(F.col("value")))
    events = F.array(F.struct(F.col("key").alias("key"), F.col("value").alias("value")))
    return even.select("line_id", "key", "value", render.match_start_text(events).alias("text"))
