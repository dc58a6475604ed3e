"""Streaming jobs: ingest, lateness tagging, keyed matching and the line channel.

Every job reads a folder of Parquet files as a stream (files are taken in arrival
order, ``max_files`` per micro-batch), keeps its progress in a checkpoint folder, and
appends to an output folder, so a stopped job resumes with no lost or repeated rows.
Jobs that write several outputs per micro-batch use ``foreachBatch`` and replace the
batch's own partition (``batch_id=<n>``), which makes a retried batch idempotent.

The login pipeline runs in two stages:

* :func:`start_login_tagging` marks each row late or on time in arrival order
  (see :mod:`sequin.streaming.lateness`), carrying the largest event time seen so far
  from batch to batch in a small progress table, and publishes every row with its
  mark one whole batch at a time (a folder rename, atomic on HDFS and local disks);
* :func:`start_login_matching` reads those marks as a stream and matches the on-time
  rows per key once they are final (see :mod:`sequin.streaming.final_rows`).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sequin.functions import render
from sequin.plans import channel, login, payments
from sequin.sources import events, lines, tracking
from sequin.streaming import lateness
from sequin.streaming.final_rows import FinalRows, ends_after, write_found
from sequin.streaming.state import KEY, KIND, OUTPUT_SCHEMA, STATE_SCHEMA, T_US, make_state_function

BATCH = "batch_id"
# How far payments may arrive out of their time order and still be matched.
PROCESSING_DELAY = timedelta(minutes=10)

TAGGED_SCHEMA = T.StructType(
    events.LOGIN_SCHEMA.fields
    + [
        T.StructField("watermark_ts", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("all_watermark_ts", T.TimestampType()),
        T.StructField("all_late", T.BooleanType()),
        T.StructField(BATCH, T.LongType()),
    ]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("max_us", T.LongType()),
        T.StructField("all_max_us", T.LongType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def _read_stream(spark: SparkSession, schema: T.StructType, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of the table at ``path``."""
    df = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def _publish_batch(spark: SparkSession, df: DataFrame, path: str, batch_id: int) -> None:
    """Make this batch's rows appear at ``path/batch_id=<n>`` all at once.

    The rows are written in parallel into a folder whose name starts with ``_`` (which
    Spark's file listing skips) and that folder is then renamed, so a stream reading
    ``path`` sees whole batches only, in batch order.  A retried batch whose folder is
    already published is left as it is: its rows are the same.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH}={batch_id}")
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        return
    pending = f"{path}/_pending-{batch_id}"
    df.write.mode("overwrite").parquet(pending)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(pending), target):
        raise RuntimeError(f"could not publish batch {batch_id} at {path}")


def _persisted(handle):
    """Keep a micro-batch cached while ``handle`` writes several outputs from it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _was_written(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _first_copies(batch: DataFrame, batch_id: int, seen: str, id_col: str, arrival: str) -> DataFrame:
    """The batch's rows whose id no earlier batch had, one for each id.

    Copies share their arrival time, so only the ids of the batch's own arrival days are read from the
    table at ``seen``, however late the rows come. The new ids are added to it, in a folder of their own:
    a write to ``seen`` itself would make Spark discard the kept rows, which were found by reading it.
    """
    day = render.utc_date(F.col(arrival))
    rows = batch.dropDuplicates([id_col])
    spark = batch.sparkSession
    if _was_written(spark, seen):
        first, last = batch.agg(F.min(day), F.max(day)).first()
        schema = T.StructType([batch.schema[id_col], T.StructField("day", T.DateType()), T.StructField(BATCH, T.LongType())])
        known = spark.read.schema(schema).parquet(seen).where((F.col(BATCH) < batch_id) & F.col("day").between(first, last))
        rows = rows.join(known.select(id_col), id_col, "left_anti").select(*batch.columns)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    # Few files for each day, however many partitions the batch has.
    ids = rows.select(id_col, day.alias("day")).hint("rebalance", "day")
    ids.write.mode("overwrite").partitionBy("day").parquet(f"{seen}/{BATCH}={batch_id}")
    return rows


def run_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its error if any."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- login: lateness tagging ---------------------------------------------------------


def start_login_tagging(
    spark: SparkSession,
    source: str,
    tagged: str,
    progress: str,
    checkpoint: str,
    delay: timedelta = lateness.LOGIN_DELAY,
    max_files: int | None = 1,
    available_now: bool = True,
    successes: str | None = None,
) -> StreamingQuery:
    """Tag every login row with its arrival-order watermark and lateness.

    With ``successes``, each micro-batch also appends the audit lines of its successful logins there, however late they are.

    Copies of an ``event_id`` are dropped on arrival (they share their arrival time).
    ``late``/``watermark_ts`` use rows with a known account and time; ``all_late`` /
    ``all_watermark_ts`` use every row with a known time (for unkeyed matching).
    """
    stream = _read_stream(spark, events.LOGIN_SCHEMA, source, max_files)

    def tag(batch: DataFrame, batch_id: int) -> None:
        rows = _first_copies(batch, batch_id, f"{progress}-ids", "event_id", "ingest_ts")
        try:
            if successes is not None:
                _publish_batch(spark, login.successful_logins(rows), successes, batch_id)
            _tag(rows, batch_id)
        finally:
            rows.unpersist()

    def _tag(batch: DataFrame, batch_id: int) -> None:
        prior = _prior_max(spark, progress, batch_id)
        t = lateness.arrival_watermarks(
            batch,
            [lateness.usable_login(), lateness.timed_login()],
            delay,
            prior_max_us=[prior[0], prior[1]],
            prefix=["", "all_"],
        )
        _publish_batch(spark, t.select(*[f.name for f in TAGGED_SCHEMA.fields if f.name != BATCH]), tagged, batch_id)
        seen = batch.agg(
            F.max(F.when(lateness.usable_login(), F.unix_micros("ts"))).alias("max_us"),
            F.max(F.when(lateness.timed_login(), F.unix_micros("ts"))).alias("all_max_us"),
        )
        # carry the running maximum: this batch's row holds the maximum up to and including it
        seen = seen.select(
            F.greatest(F.col("max_us"), F.lit(prior[0]).cast("long")).alias("max_us"),
            F.greatest(F.col("all_max_us"), F.lit(prior[1]).cast("long")).alias("all_max_us"),
        )
        _publish_batch(spark, seen, progress, batch_id)

    writer = stream.writeStream.foreachBatch(tag).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _prior_max(spark: SparkSession, progress: str, batch_id: int) -> tuple:
    """The largest event times before ``batch_id``: read from the previous batch's row
    alone, which carries the running maximum; the whole table only if that row is missing."""
    if batch_id == 0:
        return (None, None)
    last = f"{progress}/{BATCH}={batch_id - 1}"
    if _was_written(spark, last):
        row = spark.read.schema(PROGRESS_SCHEMA).parquet(last).agg(F.max("max_us"), F.max("all_max_us")).first()
        if row[0] is not None or row[1] is not None:
            return (row[0], row[1])
    if not _was_written(spark, progress):
        return (None, None)
    p = spark.read.schema(PROGRESS_SCHEMA).parquet(progress)
    row = p.where(F.col(BATCH) < batch_id).agg(F.max("max_us"), F.max("all_max_us")).first()
    return (row[0], row[1]) if row is not None else (None, None)


# --- login: keyed matching -----------------------------------------------------------


def _keyed_rows(df: DataFrame, kinds: list, columns: list) -> DataFrame:
    """Copy each row once per key kind; ``kinds`` holds ``(kind, key column, condition)``."""
    options = [F.when(cond, F.struct(F.lit(kind).alias(KIND), key.alias(KEY))) for kind, key, cond in kinds]
    keyed = df.select(
        "event_id",
        "ts",
        *columns,
        F.unix_micros("ts").alias(T_US),
        F.inline(F.filter(F.array(*options), lambda x: x.isNotNull())),
    )
    return keyed


def _match(keyed: DataFrame, rules: list, columns: list, delay: str) -> DataFrame:
    fn = make_state_function(rules, columns)
    stateful = (
        keyed.withWatermark("ts", delay)
        .select(KIND, KEY, "event_id", "ts", T_US, *columns)
        .groupBy(KIND, KEY)
        .applyInPandasWithState(fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append", "EventTimeTimeout")
    )
    return stateful.select(
        *[c for c in stateful.columns if c not in ("start_us", "end_us")],
        F.timestamp_micros("start_us").alias("start_ts"),
        F.timestamp_micros("end_us").alias("end_ts"),
    )


LOGIN_COLUMNS = ["user_id", "status", "ip"]


def login_matches(
    spark: SparkSession, tagged: str, rules: list, delay: timedelta = lateness.LOGIN_DELAY
) -> DataFrame:
    """The matches of ``rules`` as a streaming DataFrame, for a job of the caller's own: one read of the tags and
    one stateful operator evaluating every rule per key, whose rows one task must hold."""
    stream = _read_stream(spark, TAGGED_SCHEMA, tagged, None)
    kinds = {r.kind for r in rules}
    on_time = stream.where(lateness.usable_login() & ~F.col("late"))
    spec = []
    if "user_id" in kinds:
        spec.append(("user_id", F.col("user_id"), F.lit(True)))
    if "ip" in kinds:
        spec.append(("ip", F.col("ip"), F.col("ip").isNotNull()))
    keyed = _keyed_rows(on_time, spec, LOGIN_COLUMNS)
    seconds = delay / timedelta(seconds=1)
    matches = _match(keyed, rules, LOGIN_COLUMNS, f"{seconds} seconds")
    line = render.login_alert_line(F.col("key_value"), F.col("start_ts"), F.col("end_ts"))
    return matches.withColumn("line", F.when(F.col("detector") == "consecutive_failures", line))


def start_login_matching(
    spark: SparkSession,
    tagged: str,
    out: str,
    checkpoint: str,
    rules: list,
    delay: timedelta = lateness.LOGIN_DELAY,
    available_now: bool = True,
) -> StreamingQuery:
    """Match on-time login rows per key with ``rules``; append match rows to ``out``.

    Rules read rows with a known account and time that are not late. Patterns without a key have a job of their
    own (see :mod:`sequin.streaming.unkeyed`).
    Each trigger reads every tag batch published so far: a tag batch must never be
    split between micro-batches, or rows could arrive behind the watermark.
    """
    horizon = max(r.bound for r in rules)
    state = FinalRows(spark, f"{out}-state", horizon, delay)

    def match(batch: DataFrame, batch_id: int) -> None:
        rows, known = state.advance(batch, batch_id)
        inputs = {}
        if any(r.kind == "user_id" for r in rules):
            inputs["user_id"] = login.shared_user_input(rows, horizon)
        if any(r.kind == "ip" for r in rules):
            inputs["ip"] = login.shared_address_input(rows, horizon)
        _write_matches(rules, inputs, known, lambda m, r: write_found(_with_alert_line(m), out, batch_id, "detector", r.name))

    on_time = _read_stream(spark, TAGGED_SCHEMA, tagged, None).where(lateness.usable_login() & ~F.col("late"))
    writer = on_time.select("event_id", "user_id", "status", "ts", "ip").writeStream.foreachBatch(match)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def _write_matches(rules: list, inputs: dict, known: int, write) -> None:
    """Hand ``write`` the new matches of each rule; the inputs are kept while several rules read them."""
    if len(rules) > 1:
        for s in inputs.values():
            s.df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for rule in rules:
            found = rule.batch(inputs[rule.kind]).where(ends_after(known))
            found = found.withColumnsRenamed({rule.kind: "key_value", "success_ip": "ip"})
            write(found.withColumn("detector", F.lit(rule.name)), rule)
    finally:
        for s in inputs.values():
            s.df.unpersist()


def _with_alert_line(matches: DataFrame) -> DataFrame:
    line = render.login_alert_line(F.col("key_value"), F.col("start_ts"), F.col("end_ts"))
    return matches.withColumn("line", F.when(F.col("detector") == "consecutive_failures", line)).drop("detector")


_MATCH_FIELDS = [f for f in OUTPUT_SCHEMA.fields if f.name not in ("start_us", "end_us")] + [
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
]
LOGIN_MATCH_SCHEMA = T.StructType(_MATCH_FIELDS)
PAYMENT_MATCH_SCHEMA = T.StructType(_MATCH_FIELDS + [T.StructField("label", T.StringType())])


def read_login_matches(spark: SparkSession, out: str) -> DataFrame:
    """The match table of :func:`start_login_matching` (empty when nothing matched)."""
    return spark.read.schema(LOGIN_MATCH_SCHEMA).parquet(out)


def read_payment_matches(spark: SparkSession, out: str) -> DataFrame:
    """The match and audit table of :func:`start_payment_matching`."""
    return spark.read.schema(PAYMENT_MATCH_SCHEMA).parquet(out)


def read_login_tags(spark: SparkSession, tagged: str) -> DataFrame:
    return spark.read.schema(TAGGED_SCHEMA).parquet(tagged)


def read_success_lines(spark: SparkSession, successes: str) -> DataFrame:
    """The audit lines that the tagging job appends."""
    table = spark.read.schema("event_id long, user_id string, ts timestamp, line string").parquet(successes)
    return table.drop(BATCH)


# --- payments: processing-time matching ------------------------------------------------


def start_payment_matching(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    rules: list,
    audit: bool = False,
    max_files: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Match transactions per account in arrival (``ts``) order; optionally append an
    audit row for every distinct transaction as it arrives."""
    horizon = max(r.bound for r in rules)
    state = FinalRows(spark, f"{out}-state", horizon, PROCESSING_DELAY)

    def match(batch: DataFrame, batch_id: int) -> None:
        write = lambda m, name: write_found(payment_labels(m).drop("label"), out, batch_id, "label", PAYMENT_LABELS[name])
        if audit:
            rows = _first_copies(batch, batch_id, f"{out}-ids", "event_id", "ts")
            try:
                write(_audit_rows(rows), "transaction_audit")
            finally:
                rows.unpersist()
        rows, known = state.advance(batch.select("event_id", "user_id", "amount", "ts"), batch_id)
        inputs = {"user_id": payments.shared_payment_input(rows, horizon)}
        _write_matches(rules, inputs, known, lambda m, r: write(m, r.name))

    writer = _read_stream(spark, events.TRANSACTION_SCHEMA, source, max_files).writeStream.foreachBatch(match)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def _audit_rows(transactions: DataFrame) -> DataFrame:
    event_id, ts = F.col("event_id"), F.col("ts")
    return transactions.select(
        F.lit("transaction_audit").alias("detector"),
        F.col("user_id").alias("key_value"),
        event_id.alias("first_event_id"),
        event_id.alias("last_event_id"),
        ts.alias("start_ts"),
        ts.alias("end_ts"),
        F.col("amount").alias("total_amount"),
        "transaction_type",
    )


PAYMENT_LABELS = {
    "large_transactions": "ALERT",
    "quick_transactions": "QUICK_PATTERN",
    "high_frequency": "HIGH_FREQUENCY",
    "transaction_audit": "TRANSACTION",
}


def payment_labels(matches: DataFrame) -> DataFrame:
    """Add the payment monitor's ``label`` and printed ``line`` to stream match rows."""
    d = F.col("detector")
    label = F.lit(None).cast("string")
    for name, value in PAYMENT_LABELS.items():
        label = F.when(d == name, F.lit(value)).otherwise(label)
    user, end = F.col("key_value"), F.col("end_ts")
    missing = {"total_amount": "double", "event_count": "long", "transaction_type": "string"}
    matches = matches.withColumns({c: F.lit(None).cast(t) for c, t in missing.items() if c not in matches.columns})
    line = (
        F.when(d == "large_transactions", render.transaction_alert_line(end, user, F.col("total_amount"), F.lit(payments.LARGE_COUNT)))
        .when(d == "quick_transactions", render.quick_pattern_line(end, payments.QUICK_BOUND))
        .when(d == "high_frequency", render.high_frequency_line(end, payments.FREQUENT_BOUND, F.col("event_count")))
        .when(d == "transaction_audit", render.transaction_audit_line(end, user, F.col("total_amount"), F.col("transaction_type")))
    )
    return matches.withColumn("label", label).withColumn("line", line)


# --- stateless streams with side outputs ---------------------------------------------


def start_line_channel(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    max_files: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse channel lines as they arrive: echo and match rows to ``out`` (by ``kind``),
    rejected lines to ``quarantine``; a bad line never stops the stream."""
    stream = _read_stream(spark, lines.LINE_SCHEMA, source, max_files)

    @_persisted
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = lines.parse_key_values(batch)
        echo = parsed.select(
            F.lit("echo").alias("kind"), "line_id", "key", "value", render.pair_text(F.col("key"), F.col("value")).alias("text")
        )
        match = channel.even_values(parsed).select(F.lit("match").alias("kind"), "line_id", "key", "value", "text")
        _write_batch(echo.unionByName(match), out, batch_id)
        _write_batch(lines.line_rejects(batch), quarantine, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_event_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    kind: str,
    max_files: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one row per distinct ``event_id`` to ``out`` and unusable rows to
    ``quarantine``.  ``kind`` is ``login`` or ``transaction``.

    Copies are found by the ids already written for the same day, so no row is ever too late.
    """
    if kind == "login":
        schema, arrival, check = events.LOGIN_SCHEMA, "ingest_ts", events.login_quarantine
    else:
        schema, arrival, check = events.TRANSACTION_SCHEMA, "ts", events.transaction_quarantine
    stream = _read_stream(spark, schema, source, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _first_copies(batch, batch_id, f"{out}-ids", "event_id", arrival)
        try:
            _write_batch(rows, out, batch_id)
            _write_batch(check(rows), quarantine, batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


ARRIVAL_SCHEMA = T.StructType([*events.TRANSACTION_SCHEMA.fields, T.StructField("arrival_ts", T.TimestampType())])


def start_payment_arrivals(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = 1, available_now: bool = True
) -> StreamingQuery:
    """Append one row per distinct payment to ``out``, stamped with the time at which this job received it.

    The stamp is the time of the micro-batch, which Spark logs before it reads the batch. A batch that is repeated after a
    failure therefore gets the same stamp. Copies that come later don't change the first one, and whole batches appear at
    once, so the table can be read as a stream of its own, in the order of arrival.
    """
    stream = _read_stream(spark, events.TRANSACTION_SCHEMA, source, max_files).withColumn("arrival_ts", F.current_timestamp())

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _first_copies(batch, batch_id, f"{out}-ids", "event_id", "ts")
        try:
            _publish_batch(spark, rows, out, batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_payment_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The table of :func:`start_payment_arrivals`."""
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(out).drop(BATCH)


def start_tracking_ingest(
    spark: SparkSession,
    source: str,
    out: str,
    rejects: str,
    checkpoint: str,
    max_files: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Conform tracking records as they are received; non-object payloads to ``rejects``."""
    stream = _read_stream(spark, tracking.TRACKING_LOG_SCHEMA, source, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _first_copies(batch, batch_id, f"{out}-ids", "record_id", "received_ts")
        try:
            _write_batch(tracking.conform(rows), out, batch_id)
            _write_batch(tracking.rejects(rows), rejects, batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()

