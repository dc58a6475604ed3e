"""Patterns over all rows of a stream together, matched in many tasks.

A pattern without a key would be one state group in one task. So this job keeps no state: each micro-batch moves the
watermark, and rows up to it are final, since later rows on time can't sort before them. The newly final rows and
those of one bound before them are read from the table of tagged rows, and matched there like a stored table, in time slices.
Only matches that end on a newly final row are appended.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sequin.streaming import lateness
from sequin.streaming.jobs import TAGGED_SCHEMA, _prior_max, _publish_batch, _read_stream, _trigger, read_login_tags


def start_unkeyed_matching(
    spark: SparkSession,
    tagged: str,
    out: str,
    checkpoint: str,
    detector: Callable[[DataFrame], DataFrame],
    bound: timedelta,
    delay: timedelta = lateness.LOGIN_DELAY,
    available_now: bool = True,
) -> StreamingQuery:
    """Append what ``detector`` finds in the logins on time to ``out``, one folder for each micro-batch.

    ``detector`` returns matches with ``end_ts`` that span less than ``bound``. A repeated micro-batch finds the same
    matches, because the watermark before it is kept with the output and final rows don't change.
    """
    progress = f"{out}-progress"
    step = timedelta(microseconds=1)

    def match(batch: DataFrame, batch_id: int) -> None:
        before = _prior_max(spark, progress, batch_id)[1]
        times = [t for t in (before, batch.agg(F.max(F.unix_micros("ts"))).first()[0]) if t is not None]
        newest = max(times, default=None)
        if newest is not None:
            on_time = read_login_tags(spark, tagged).where(lateness.timed_login() & ~F.col("all_late"))
            rows = on_time.where(F.col("ts") <= F.timestamp_micros(F.lit(newest - delay // step)))
            if before is not None:
                known = before - delay // step
                rows = rows.where(F.col("ts") > F.timestamp_micros(F.lit(known - bound // step)))
                found = detector(rows).where(F.col("end_ts") > F.timestamp_micros(F.lit(known)))
            else:
                found = detector(rows)
            _publish_batch(spark, found, out, batch_id)
        reached = F.lit(newest).cast("long")
        _publish_batch(spark, spark.range(1).select(reached.alias("max_us"), reached.alias("all_max_us")), progress, batch_id)

    stream = _read_stream(spark, TAGGED_SCHEMA, tagged, None)
    writer = stream.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
