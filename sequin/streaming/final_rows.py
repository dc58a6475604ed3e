"""Matching on a stream like on a stored table, over the rows that have become final.

Each micro-batch moves the watermark. Rows up to it are final, since later rows on time can't sort before them. A batch
matches its newly final rows together with the final ones of the last bound, by the same window plans as
stored tables, so that the rows of a busy key spread over many tasks. Matches that end on a newly final row are appended.

The state is a table with one folder for each micro-batch. It holds the rows that a later match may still need: those of
the last bound before the watermark, and those after it. A repeated batch reads the state before it, and finds the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
#: Watermark of a stream without rows so far.
NOTHING_FINAL = -(2**62)


class FinalRows:
    """The rows that later micro-batches need, kept at ``path``.

    If rows come from several feeds, ``feeds`` tells them apart, one condition for each. Rows are final once all feeds are past them.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: timedelta, delay: timedelta, feeds: Sequence[Column] = ()):
        self.spark, self.path = spark, path
        self.feeds = list(feeds) or [F.lit(True)]
        self.horizon, self.delay = horizon // MICROSECOND, delay // MICROSECOND
        self.written: list[str] = []
        self.reached = NOTHING_FINAL

    def _at(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id}"

    def advance(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Adds ``batch``; returns the final rows of the last bound and after it, and the watermark before this batch.

        Rows of ``batch`` that are already behind that watermark come too late and are left out. The watermark after this
        batch is in ``reached``.
        """
        columns, known = batch.columns, [NOTHING_FINAL] * len(self.feeds)
        rows = batch.where(F.col("ts").isNotNull())
        if batch_id > 0:
            before = self.spark.read.schema(f"{_ddl(batch)}, _known array<long>").parquet(self._at(batch_id - 1))
            known = before.agg(F.max("_known")).first()[0]
            rows = rows.where(F.unix_micros("ts") > min(known)).unionByName(before.where(F.col("ts").isNotNull()).select(*columns))
        newest = batch.agg(*[F.max(F.when(feed, F.unix_micros("ts"))) for feed in self.feeds]).first()
        reached = [k if n is None else max(k, n - self.delay) for k, n in zip(known, newest)]
        self.reached = min(reached)
        needed = rows.where(F.unix_micros("ts") > self.reached - self.horizon)
        mark = self.spark.range(1).select(F.array(*[F.lit(r).cast("long") for r in reached]).alias("_known"))
        needed.unionByName(mark, allowMissingColumns=True).write.mode("overwrite").parquet(self._at(batch_id))
        self._forget(batch_id)
        return rows.where(F.unix_micros("ts") <= self.reached), min(known)

    def _forget(self, batch_id: int) -> None:
        """Removes the states of this run that no repeated batch can need."""
        if self._at(batch_id) not in self.written:
            self.written.append(self._at(batch_id))
        while len(self.written) > 2:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def ends_after(known: int) -> Column:
    """Whether a match ends on a row that wasn't final at the watermark ``known``."""
    return F.unix_micros("end_ts") > known


def write_found(found: DataFrame, out: str, batch_id: int, by: str, value: str) -> None:
    """Replaces what this batch has found for one value of the partition column ``by``."""
    found.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}/{by}={value}")
