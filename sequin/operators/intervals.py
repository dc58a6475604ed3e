"""Merging of overlapping time intervals per key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Intervals are first merged among those that start in the same stretch of time.
STRETCH = timedelta(hours=1)


def merge_overlapping(intervals: DataFrame, key: str, label: str, count: str, stretch: timedelta = STRETCH) -> DataFrame:
    """One row per group of intervals of a ``key`` that share an instant, directly or through others.

    ``intervals`` has ``start_ts`` and ``end_ts``, both included, a text ``label`` and a ``count``. The result
    has the group's first start and last end, its distinct labels in order as ``{label}s``, and its added counts.

    A key with very many intervals is first merged per stretch of time, in many tasks. What is left of it,
    at most a chain of disjoint intervals for each stretch, is merged again as a whole.
    """
    seconds = stretch // timedelta(seconds=1)
    rows = intervals.select(
        key,
        F.floor(F.unix_seconds("start_ts") / seconds).alias("_stretch"),
        "start_ts",
        "end_ts",
        F.array(label).alias("_labels"),
        F.col(count).alias("_count"),
    )
    merged = _merged(_merged(rows, [key, "_stretch"]), [key])
    return merged.select(key, "start_ts", "end_ts", F.array_sort("_labels").alias(f"{label}s"), F.col("_count").alias(count))


def _merged(rows: DataFrame, keys: list) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("end_ts").over(earlier)
    apart = F.coalesce(F.col("start_ts") > reached, F.lit(True)).cast("long")
    numbered = rows.withColumn("_apart", apart)
    numbered = numbered.withColumn("_group", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_group").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.array_distinct(F.flatten(F.collect_set("_labels"))).alias("_labels"),
        F.sum("_count").alias("_count"),
    ).drop("_group")
