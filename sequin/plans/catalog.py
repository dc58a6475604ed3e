"""Ready-to-run jobs over a folder of stored tables.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet`` (``login_events``, ``transaction_events``, ``text_lines``,
``tracking_log``), and returns a DataFrame.  Jobs that produce tables
write them under the session's shared work folder and return what they wrote, read
back; the others return the lazy result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sequin.plans import accounts, channel, jobs, login, monitoring, payments, reports
from sequin.sources import events, lines, sinks, tracking
from sequin.sources.events import table_path

LOGINS = "login_events"
TRANSACTIONS = "transaction_events"
LINES = "text_lines"
TRACKING = "tracking_log"

# Tables that jobs write by partition, read back with these columns even if they have no rows.
MATCHES = "first_event_id long, last_event_id long, start_ts timestamp, end_ts timestamp"
SUITE_COLUMNS = f"key_value string, {MATCHES}, detector string"
ALERT_COLUMNS = f"user_id string, {MATCHES}, start_date date"
MONITOR_COLUMNS = "user_id string, first_event_id long, last_event_id long, line string, label string"


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.read_login_events(spark, table_path(data_dir, LOGINS))


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.read_transaction_events(spark, table_path(data_dir, TRANSACTIONS))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_lines(spark, table_path(data_dir, LINES))


# --- login detectors -------------------------------------------------------------


def consecutive_failures(spark, data_dir):
    """Per account, three adjacent failed logins within five minutes."""
    return login.consecutive_failures(_logins(spark, data_dir))


def suspicious_activity(spark, data_dir):
    """A successful login, then the account's next row from a 10. address within two minutes."""
    return login.suspicious_activity(_logins(spark, data_dir))


def suspicious_activity_by_ip(spark, data_dir):
    """Internal addresses that follow a successful login from elsewhere, with their number of accounts."""
    return login.suspicious_activity_by_ip(_logins(spark, data_dir))


def brute_force(spark, data_dir):
    """Every run of five or more failed logins of an account within three minutes."""
    return login.brute_force(_logins(spark, data_dir))


def brute_force_members(spark, data_dir):
    """Brute-force runs with their member event ids in order."""
    return login.brute_force_members(_logins(spark, data_dir))


def brute_force_match_counts(spark, data_dir):
    """Per account, the number of brute-force runs and the longest, without listing them."""
    return login.brute_force_match_counts(_logins(spark, data_dir))


def brute_force_by_ip(spark, data_dir):
    """Per address, brute-force runs that involve two or more accounts."""
    return login.brute_force_by_ip(_logins(spark, data_dir))


def brute_force_by_ip_counts(spark, data_dir):
    """Per address, the number of multi-account runs, the longest, and the most accounts."""
    return login.brute_force_by_ip_counts(_logins(spark, data_dir))


def account_sharing(spark, data_dir):
    """A successful login and the account's next one within thirty seconds."""
    return login.account_sharing(_logins(spark, data_dir))


def account_sharing_distinct_ip(spark, data_dir):
    """Account-sharing pairs from two different known addresses."""
    return login.account_sharing_distinct_ip(_logins(spark, data_dir))


def unkeyed_sequence(spark, data_dir):
    """Three adjacent failed logins of the whole input, whatever the account."""
    return login.unkeyed_sequence(_logins(spark, data_dir))


def successful_logins(spark, data_dir):
    """Every successful login and its audit line."""
    return login.successful_logins(_logins(spark, data_dir))


def login_alert_lines(spark, data_dir):
    """The alert line of each consecutive-failure match."""
    return login.login_alert_lines(_logins(spark, data_dir))


def login_monitor(spark, data_dir):
    """The login monitor's alert and success lines, written as labelled outputs."""
    out = jobs.run_login_monitor(spark, table_path(data_dir, LOGINS), sinks.new_output_dir(spark, "login_monitor"))
    return sinks.read_table(spark, out["login_monitor"], "event_id long, user_id string, line string, kind string").select("kind", "event_id", "user_id", "line")


def login_security_suite(spark, data_dir):
    """All login detectors from one read, written partitioned by detector."""
    out = jobs.run_login_security_suite(spark, table_path(data_dir, LOGINS), sinks.new_output_dir(spark, "login_security_suite"))
    df = sinks.read_table(spark, out["login_security_suite"], SUITE_COLUMNS)
    return df.select("detector", "key_value", *login.MATCH_COLUMNS)


def login_alert_backfill(spark, data_dir, from_date: date = date(2026, 3, 5), to_date: date = date(2026, 3, 9)):
    """Backfill a range of days twice (the rerun must leave the same table)."""
    table = f"{sinks.new_output_dir(spark, 'login_alerts')}/alerts"
    source = table_path(data_dir, LOGINS)
    jobs.backfill_login_alerts(spark, source, table, from_date, to_date)
    jobs.backfill_login_alerts(spark, source, table, from_date, to_date)
    df = sinks.read_table(spark, table, ALERT_COLUMNS)
    return df.select("user_id", "first_event_id", "last_event_id", "start_ts", "end_ts", "start_date")


def failing_accounts_per_ip_approx(spark, data_dir):
    """Approximate distinct failing accounts per address and UTC hour."""
    return monitoring.failing_accounts_per_ip_approx(_logins(spark, data_dir))


def login_event_ingest(spark, data_dir):
    """The deduplicated login table written by the ingest job."""
    out = jobs.run_login_ingest(spark, table_path(data_dir, LOGINS), sinks.new_output_dir(spark, "login_ingest"))
    return spark.read.schema(events.LOGIN_SCHEMA).parquet(out["events"])


def login_event_quarantine(spark, data_dir):
    """Login rows without an account or a time, with the reason."""
    out = jobs.run_login_ingest(spark, table_path(data_dir, LOGINS), sinks.new_output_dir(spark, "login_ingest"))
    return spark.read.parquet(out["quarantine"]).select("event_id", "reason", "user_id", "ts")


def failures_then_success(spark, data_dir):
    """Two adjacent failed logins, then the account's next successful one, within ten minutes."""
    return login.failures_then_success(_logins(spark, data_dir))


def pattern_matches(spark, data_dir, pattern=None, table: str = LOGINS, key="user_id", payload=None):
    """Apply a caller's pattern to a stored table; one row per match.

    Defaults to two adjacent failed logins followed by the next successful one, within
    ten minutes, over the login events.  Columns: the key,
    ``first_event_id``, ``last_event_id``, ``start_ts``, ``end_ts`` and ``event_ids``
    (the matched events' ids in order).
    """
    from sequin.operators.match import find_matches

    pattern = pattern or login.failures_then_success_pattern()
    df = spark.read.parquet(table_path(data_dir, table))
    keys = [key] if isinstance(key, str) else list(key)
    m = find_matches(df, pattern, key=keys, payload=payload, members=pattern.is_repeat)
    if pattern.is_repeat:
        first, last = F.col("first")["event_id"], F.col("last")["event_id"]
        ids = F.col(pattern.names[0])["event_id"]
    else:
        first, last = F.col(pattern.names[0])["event_id"], F.col(pattern.names[-1])["event_id"]
        ids = F.array(*[F.col(n)["event_id"] for n in pattern.names])
    return m.select(*keys, first.alias("first_event_id"), last.alias("last_event_id"), "start_ts", "end_ts", ids.alias("event_ids"))


# --- payments ------------------------------------------------------------------


def large_transactions(spark, data_dir):
    """Per account, three payments over 10000 within five minutes, smaller ones skipped."""
    return payments.large_transactions(_transactions(spark, data_dir))


def quick_transactions(spark, data_dir):
    """Per account, a payment over 5000 and the next such one within a minute."""
    return payments.quick_transactions(_transactions(spark, data_dir))


def high_frequency(spark, data_dir):
    """Per account, every run of five or more payments over 1000 within thirty minutes."""
    return payments.high_frequency(_transactions(spark, data_dir))


def high_frequency_match_counts(spark, data_dir):
    """Per account, the number of high-frequency runs and the longest."""
    return payments.high_frequency_match_counts(_transactions(spark, data_dir))


def transaction_audit(spark, data_dir):
    """The audit line of every distinct payment."""
    return payments.transaction_audit(_transactions(spark, data_dir))


def transaction_alert_lines(spark, data_dir):
    """The alert line of each large-transaction match."""
    return payments.transaction_alert_lines(_transactions(spark, data_dir))


def quick_pattern_notices(spark, data_dir):
    """The notice line of each quick pair."""
    return payments.quick_pattern_notices(_transactions(spark, data_dir))


def high_frequency_notices(spark, data_dir):
    """The notice line of each high-frequency run."""
    return payments.high_frequency_notices(_transactions(spark, data_dir))


def transaction_monitor(spark, data_dir):
    """The payment monitor's four labelled outputs from one read, partitioned by label."""
    out = jobs.run_transaction_monitor(
        spark, table_path(data_dir, TRANSACTIONS), sinks.new_output_dir(spark, "transaction_monitor")
    )
    return sinks.read_table(spark, out["transaction_monitor"], MONITOR_COLUMNS).select(
        "label", "user_id", "first_event_id", "last_event_id", "line"
    )


def transaction_event_ingest(spark, data_dir):
    """The deduplicated payment table written by the ingest job."""
    out = jobs.run_transaction_ingest(spark, table_path(data_dir, TRANSACTIONS), sinks.new_output_dir(spark, "transaction_ingest"))
    return spark.read.schema(events.TRANSACTION_SCHEMA).parquet(out["events"])


def transaction_event_quarantine(spark, data_dir):
    """Payments without an account or a usable amount, with the reason."""
    out = jobs.run_transaction_ingest(spark, table_path(data_dir, TRANSACTIONS), sinks.new_output_dir(spark, "transaction_ingest"))
    return spark.read.parquet(out["quarantine"]).select("event_id", "reason", "user_id", "amount")


# --- both event tables ---------------------------------------------------------


def alert_daily_counts(spark, data_dir):
    """Matches and distinct keys per detector and UTC day, from one read of each table."""
    path = f"{sinks.new_output_dir(spark, 'alert_daily_counts')}/counts"
    monitoring.run_alert_daily_counts(spark, table_path(data_dir, LOGINS), table_path(data_dir, TRANSACTIONS), path)
    return spark.read.parquet(path).select("detector", "day", "match_count", "key_count")


def account_incidents(spark, data_dir):
    """Overlapping alerts of all login and payment detectors, merged into one incident per account and period."""
    return monitoring.account_incidents(_logins(spark, data_dir), _transactions(spark, data_dir))


def detector_window_comparison(spark, data_dir):
    """Matches and accounts of each detector with windows from half a minute to a day."""
    return monitoring.detector_window_comparison(_logins(spark, data_dir), _transactions(spark, data_dir))


def live_alert_reconciliation(spark, data_dir):
    """Alerts that late logins made the live monitor miss or raise wrongly."""
    return monitoring.live_alert_reconciliation(_logins(spark, data_dir))


def large_payment_login_review(spark, data_dir):
    """Every payment over 10000 with the account's latest successful login before it."""
    return reports.large_payment_login_review(_transactions(spark, data_dir), _logins(spark, data_dir))


def linked_account_groups(spark, data_dir):
    """Accounts that seem to be run by one hand: they log in from one address within seconds of each other."""
    return accounts.linked_account_groups(_logins(spark, data_dir))


def event_sequence_counts(spark, data_dir):
    """How often accounts produce each sequence of three logins and payments within five minutes."""
    return accounts.event_sequence_counts(_logins(spark, data_dir), _transactions(spark, data_dir))


def large_payment_baseline(spark, data_dir):
    """Every payment over 10000, judged by what its account usually pays."""
    return accounts.large_payment_baseline(_transactions(spark, data_dir))


def feed_quality_daily(spark, data_dir):
    """Rows, distinct records and rejected records per feed and day of arrival."""
    log = tracking.read_tracking_log(spark, table_path(data_dir, TRACKING))
    return reports.feed_quality_daily(
        _logins(spark, data_dir), _transactions(spark, data_dir), _lines(spark, data_dir), log
    )


def tracking_usage_daily(spark, data_dir):
    """Tracking records per reported day, project and event, and how many came from logged-in users."""
    log = tracking.read_tracking_log(spark, table_path(data_dir, TRACKING))
    return reports.tracking_usage_daily(tracking.conform(events.one_per_id(log, "record_id")))


def event_record_text(spark, data_dir):
    """Every distinct login and payment in its record's text form."""
    return monitoring.event_record_text(_logins(spark, data_dir), _transactions(spark, data_dir))


# --- text channel --------------------------------------------------------------


def line_source(spark, data_dir):
    """The channel's lines, unchanged."""
    return _lines(spark, data_dir).select("line_id", "arrival_ts", "value")


def parse_key_values(spark, data_dir):
    """Lines that parse as key,integer."""
    return lines.parse_key_values(_lines(spark, data_dir))


def line_rejects(spark, data_dir):
    """Lines that do not parse, written to a quarantine table."""
    path = f"{sinks.new_output_dir(spark, 'line_rejects')}/quarantine"
    sinks.write_table(lines.line_rejects(_lines(spark, data_dir)), path)
    return spark.read.parquet(path).select("line_id", "value")


def even_values(spark, data_dir):
    """Parsed lines with an even value, rendered as one-stage matches."""
    return channel.even_values(lines.parse_key_values(_lines(spark, data_dir)))


def line_parity_monitor(spark, data_dir):
    """The line job's echo and match outputs (rejects go to quarantine)."""
    out = jobs.run_line_parity_monitor(spark, table_path(data_dir, LINES), sinks.new_output_dir(spark, "line_parity_monitor"))
    return sinks.read_table(spark, out["output"], "line_id long, text string, kind string").select("kind", "line_id", "text")


# --- tracking log --------------------------------------------------------------


def tracking_log_ingest(spark, data_dir):
    """Tracking payloads conformed to the twelve-field record table."""
    out = jobs.run_tracking_ingest(spark, table_path(data_dir, TRACKING), sinks.new_output_dir(spark, "tracking_ingest"))
    return spark.read.parquet(out["records"]).select("record_id", "received_ts", *tracking.RECORD_COLUMNS)


def tracking_log_rejects(spark, data_dir):
    """Tracking payloads that are not one JSON object."""
    out = jobs.run_tracking_ingest(spark, table_path(data_dir, TRACKING), sinks.new_output_dir(spark, "tracking_ingest"))
    return spark.read.parquet(out["rejects"]).select("record_id", "received_ts", "payload")


def tracking_record_text(spark, data_dir):
    """Each conformed tracking record in its text form."""
    raw = events.one_per_id(tracking.read_tracking_log(spark, table_path(data_dir, TRACKING)), "record_id")
    return tracking.record_text(tracking.conform(raw))
