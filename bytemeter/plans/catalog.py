"""Named reports and jobs over a folder of tables.

Each function takes the session and the folder holding the workload's
tables (``device_messages``, ``user_metadata``, ``device_archive`` and the
``served_*`` tables, each ``<name>.parquet``) and returns a DataFrame.
Jobs that write (streams, rollups, compaction) write into a fresh folder
under the session's shared work root and return what they wrote, read back.

Report hours default to the hours used in this project's examples; pass
``hour=`` to report any other.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.functions.calendar import hour_start
from bytemeter.functions.payload import decode_events
from bytemeter.operators import audits, lateness, messages as msg_ops, usage
from bytemeter.operators.archive import hour_slice, to_archive_rows
from bytemeter.operators.metrics import (
    archive_hour_totals, closed_windows, event_hour_totals, event_window_totals,
    event_window_totals_with_latest,
)
from bytemeter.operators.quota import quota_breaches as breach_join
from bytemeter.plans.accounting import account_for_records
from bytemeter.plans.hourly import hour_metrics, run_hourly
from bytemeter.schemas import (
    BREACH_SCHEMA, HOURLY_DIMENSIONS, MESSAGE_SCHEMA, METRIC_SCHEMA, QUARANTINE_SCHEMA, WATERMARK_MICROS,
    WINDOW_DIMENSIONS,
)
from bytemeter.session import materialize, run_folder
from bytemeter.sources.archive import compact_archive, read_archive, read_archive_hour
from bytemeter.sources.messages import landed_messages, landed_messages_from_newest
from bytemeter.sources.serving import PathTable
from bytemeter.sources.tables import landing_location, read_table, spread_thin_scan, table_path
from bytemeter.streaming.metering import start_archiving, start_metering, start_window_metrics
from bytemeter.streaming.quota_alerts import start_quota_alerts

REPORT_HOUR = datetime(2026, 2, 26, 19, tzinfo=timezone.utc)
STREAM_REPORT_HOUR = datetime(2026, 3, 4, 19, tzinfo=timezone.utc)
ONE_BATCH = {"availableNow": True}
BACKFILL = 4  # tasks that each archived hour of a landed topic is spread over


def _messages(spark, root):
    return spread_thin_scan(read_table(spark, root, "device_messages"))


def _events(spark, root, *envelope):
    return decode_events(_messages(spark, root), *envelope)


def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed ``device_messages`` table under ``root`` as a message stream."""
    folder, name = landing_location(spark, root, "device_messages")
    spread = spark.sparkContext.defaultParallelism if name else None
    return landed_messages(spark, folder, name, spread=spread)


def _archive(spark, root):
    return read_table(spark, root, "device_archive")


def _users(spark, root):
    return read_table(spark, root, "user_metadata")


# ---------------------------------------------------------------- parsing

def parse_device_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into (timestamp, id, antenna_id, bytes, app); none dropped."""
    return _events(spark, root)


def archive_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed event as an archive row with UTC calendar parts, time dropped."""
    return to_archive_rows(_events(spark, root))


def archive_projection_with_time(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows that also keep the parsed event time."""
    return to_archive_rows(_events(spark, root), keep_time=True)


def dedupe_landed_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per queue record (topic, partition, offset) of the landed topic."""
    return msg_ops.distinct_records(read_table(spark, root, "device_messages"))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be metered, with the first reason that applies.

    The live job runs over the landed topic and writes them beside its
    metrics and archive; the quarantine table is read back.
    """
    run = run_folder(spark, "quarantine")
    start_metering(message_stream(spark, root), PathTable(spark, f"{run}/served_window_bytes", METRIC_SCHEMA),
                   f"{run}/archive", f"{run}/checkpoint", ONE_BATCH, backfill=BACKFILL,
                   quarantine_root=f"{run}/quarantine").wait()
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{run}/quarantine")


# ---------------------------------------------------------------- hourly reports

def hourly_user_bytes(spark: SparkSession, root: str, hour: datetime = REPORT_HOUR) -> DataFrame:
    """Bytes per subscriber id in one archive hour."""
    return hour_metrics(_archive(spark, root), hour, HOURLY_DIMENSIONS[:1])


def hourly_antenna_bytes(spark: SparkSession, root: str, hour: datetime = REPORT_HOUR) -> DataFrame:
    """Bytes per antenna in one archive hour."""
    return hour_metrics(_archive(spark, root), hour, HOURLY_DIMENSIONS[1:2])


def hourly_app_bytes(spark: SparkSession, root: str, hour: datetime = REPORT_HOUR) -> DataFrame:
    """Bytes per app in one archive hour."""
    return hour_metrics(_archive(spark, root), hour, HOURLY_DIMENSIONS[2:])


def hourly_metrics(spark: SparkSession, root: str, hour: datetime = REPORT_HOUR) -> DataFrame:
    """All three hourly totals of one archive hour, computed in one aggregate."""
    return hour_metrics(_archive(spark, root), hour)


def hourly_metrics_all_hours(spark: SparkSession, root: str) -> DataFrame:
    """Backfill: hourly totals per user, antenna and app for every archive hour."""
    return archive_hour_totals(_archive(spark, root))


def quota_breaches(spark: SparkSession, root: str, hour: datetime = REPORT_HOUR) -> DataFrame:
    """Subscribers whose bytes in one archive hour exceed their quota, strictly."""
    totals = hour_metrics(_archive(spark, root), hour, HOURLY_DIMENSIONS[:1])
    return breach_join(totals, _users(spark, root))


def quota_breaches_all_hours(spark: SparkSession, root: str) -> DataFrame:
    """Quota breaches for every archive hour, judged hour by hour."""
    totals = archive_hour_totals(_archive(spark, root), HOURLY_DIMENSIONS[:1])
    return breach_join(totals, _users(spark, root))


def dimension_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Per archive hour: events, and the user, antenna and app byte sums (which must agree)."""
    return audits.dimension_totals(archive_hour_totals(_archive(spark, root), counted=True))


def hourly_metrics_from_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals per UTC hour of event time over the whole message table."""
    return event_hour_totals(_events(spark, root))


def stream_quota_breaches_all_hours(spark: SparkSession, root: str) -> DataFrame:
    """Quota breaches for every event hour of the message table, as the archive records it."""
    totals = event_hour_totals(_events(spark, root), HOURLY_DIMENSIONS[:1])
    return breach_join(totals, _users(spark, root))


def archive_hour_scan(spark: SparkSession, root: str, hour: datetime = REPORT_HOUR) -> DataFrame:
    """Every archive row of one hour, selected by its calendar values."""
    return hour_slice(_archive(spark, root), hour)


def read_user_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The whole subscriber table, rows unchanged."""
    return _users(spark, root).select("id", "name", "email", "quota")


# ---------------------------------------------------------------- usage reports

def antenna_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Each antenna's bytes, share of all traffic, subscribers and busiest hour."""
    return usage.antenna_load(_archive(spark, root))


def subscriber_usage_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's bytes, active hours, hours over quota, busiest hour and main app."""
    return usage.subscriber_statements(_archive(spark, root), _users(spark, root))


def uncovered_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Archived usage of ids that no quota covers, with the reason."""
    return usage.uncovered_usage(_archive(spark, root), _users(spark, root))


def quota_crossing_times(spark: SparkSession, root: str) -> DataFrame:
    """The moment within each hour at which a subscriber's running usage first exceeded the quota."""
    return usage.quota_crossings(_events(spark, root), _users(spark, root))


def breach_double_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Quota breaches of the message stream, and whether they stand when each payload counts once."""
    return usage.breaches_counted_once(_events(spark, root, "value"), _users(spark, root))


def antenna_movement_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How many subscribers moved from one antenna to another, and how often, over the message stream."""
    return usage.antenna_movements(_events(spark, root))


# ---------------------------------------------------------------- served tables

def subscriber_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber ids stored more than once, and whether their quotas disagree."""
    return audits.subscriber_conflicts(_users(spark, root))


def _served(spark, root):
    return {"5m": read_table(spark, root, "served_window_bytes"),
            "1h": read_table(spark, root, "served_hourly_bytes")}


def served_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Metric keys written more than once in either served metric table."""
    return audits.duplicate_keys(_served(spark, root))


def unified_metrics_view(spark: SparkSession, root: str) -> DataFrame:
    """Both served metric tables as one view naming grain and dimension."""
    return audits.unified_metrics(_served(spark, root))


def normalize_hourly_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Served hourly rows restamped with the start of their UTC hour."""
    return audits.truncate_to_hour(read_table(spark, root, "served_hourly_bytes"))


def dedupe_served_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the served breach table."""
    return read_table(spark, root, "served_quota_breaches").distinct()


def hourly_served_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals computed from the archive against the served hourly rows."""
    return audits.reconcile(archive_hour_totals(_archive(spark, root)),
                            read_table(spark, root, "served_hourly_bytes"))


# ---------------------------------------------------------------- windows

def window_metrics_batch(spark: SparkSession, root: str) -> DataFrame:
    """5-minute totals over the whole message table as a batch, open windows included."""
    return event_window_totals(_events(spark, root))


def window_metrics_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """Closed 5-minute totals counting each queue record once, however often it was landed.

    The window aggregate is checkpointed once, so finding the closing
    watermark does not read and decode the messages a second time.  The
    de-duplicating shuffle already spreads the decoding over all tasks.
    """
    events = decode_events(msg_ops.distinct_records(read_table(spark, root, "device_messages")))
    return closed_windows(materialize(event_window_totals_with_latest(events)), WATERMARK_MICROS)


def _hourly_stream_audit(spark, root):
    return lateness.lateness_status(_events(spark, root, "timestamp", "partition", "offset"))


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each record's lateness when the stream arrives hour by hour of broker time."""
    return _hourly_stream_audit(spark, root).select(
        "partition", "offset", F.col("timestamp").alias("event_time"), "window_start", "status")


def window_metrics_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Final 5-minute totals of the hour-by-hour stream: late events of closed windows dropped."""
    return lateness.emitted_windows(materialize(
        lateness.batch_totals(_events(spark, root, "timestamp"), WINDOW_DIMENSIONS)))


CLOCK_LEAD_MICROS = 24 * 3_600_000_000


def window_metrics_incremental_guarded(spark: SparkSession, root: str,
                                       max_lead_micros: int = CLOCK_LEAD_MICROS) -> DataFrame:
    """Final 5-minute totals of the hour-by-hour stream with implausible clocks set aside.

    Events stamped more than ``max_lead_micros`` (a day by default) after
    their broker time are left out before the stream sees them, so a
    glitching clock cannot close every window early.
    """
    events = msg_ops.within_clock_lead(_events(spark, root, "timestamp"), max_lead_micros)
    return lateness.emitted_windows(materialize(lateness.batch_totals(events, WINDOW_DIMENSIONS)))


def stream_archive_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: bytes archived against bytes the hour-by-hour stream counted."""
    audit = lateness.with_dropped(materialize(lateness.batch_totals(_events(spark, root, "timestamp"))))
    dropped = F.col("dropped")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return (audit.groupBy(hour_start("timestamp").alias("timestamp"))
                 .agg(F.sum("events").alias("events"), total("value").alias("archived_bytes"),
                      total(F.when(~dropped, F.col("value"))).alias("counted_bytes"),
                      total(F.when(dropped, F.col("events"))).alias("dropped_events"),
                      total(F.when(dropped, F.col("value"))).alias("dropped_bytes")))


def _streamed_windows(spark, root, dimensions=WINDOW_DIMENSIONS):
    """Run the 5-minute metrics query over the landed topic in one micro-batch; read back."""
    run = run_folder(spark, "window-metrics")
    table = PathTable(spark, f"{run}/served_window_bytes", METRIC_SCHEMA).ensure()
    query = start_window_metrics(message_stream(spark, root), table, f"{run}/checkpoint", ONE_BATCH,
                                 dimensions)
    query.awaitTermination()
    return table.read()


def window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All closed 5-minute totals of the three dimensions, as the live job serves them."""
    return _streamed_windows(spark, root)


def window_user_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Closed 5-minute totals per subscriber id from the message stream."""
    return _streamed_windows(spark, root, WINDOW_DIMENSIONS[:1])


def window_antenna_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Closed 5-minute totals per antenna from the message stream."""
    return _streamed_windows(spark, root, WINDOW_DIMENSIONS[1:2])


def window_app_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Closed 5-minute totals per app from the message stream."""
    return _streamed_windows(spark, root, WINDOW_DIMENSIONS[2:])


def stream_vs_batch_windows(spark: SparkSession, root: str) -> DataFrame:
    """Streamed closed windows against batch windows over the same events.

    The batch windows carry their latest event time and are checkpointed
    once, so the closing watermark comes from them without decoding the
    messages again.
    """
    batch = materialize(event_window_totals_with_latest(_events(spark, root)))
    mark = batch.select(F.max("latest") - F.lit(WATERMARK_MICROS)).scalar()
    return audits.stream_vs_batch(_streamed_windows(spark, root), batch.drop("latest"), mark)


# ---------------------------------------------------------------- jobs

def metering_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job over the landed topic in one micro-batch; the served 5-minute rows."""
    run = run_folder(spark, "metering")
    table = PathTable(spark, f"{run}/served_window_bytes", METRIC_SCHEMA).ensure()
    job = start_metering(message_stream(spark, root), table, f"{run}/archive",
                         f"{run}/checkpoint", ONE_BATCH, backfill=BACKFILL)
    job.wait()
    return table.read()


def metering_accounting_job(spark: SparkSession, root: str) -> DataFrame:
    """Meter the topic hour by hour with a quarantine; what became of every record."""
    run = run_folder(spark, "accounting")
    table = PathTable(spark, f"{run}/served_window_bytes", METRIC_SCHEMA).ensure()
    return account_for_records(_messages(spark, root), table, f"{run}/quarantine", CLOCK_LEAD_MICROS).replace(
        "clock_ahead", "ahead", "outcome")


def archive_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream every message into the hour-partitioned archive; the archive read back."""
    run = run_folder(spark, "archive")
    query = start_archiving(message_stream(spark, root), f"{run}/archive",
                            f"{run}/checkpoint", ONE_BATCH, backfill=BACKFILL)
    query.awaitTermination()
    return read_archive(spark, f"{run}/archive")


def hourly_rollup_job(spark: SparkSession, root: str, hour: datetime = REPORT_HOUR) -> DataFrame:
    """Run the hourly rollup for one hour into fresh serving tables; its metric rows."""
    run = run_folder(spark, "hourly")
    metrics = PathTable(spark, f"{run}/served_hourly_bytes", METRIC_SCHEMA)
    run_hourly(_archive(spark, root), _users(spark, root), hour, metrics,
               PathTable(spark, f"{run}/served_quota_breaches", BREACH_SCHEMA))
    return metrics.read()


def stream_then_hourly_report(spark: SparkSession, root: str,
                              hour: datetime = STREAM_REPORT_HOUR) -> DataFrame:
    """Archive the message stream, then run the hourly report on one hour of it; its breaches."""
    run = run_folder(spark, "stream-then-hourly")
    query = start_archiving(message_stream(spark, root), f"{run}/archive",
                            f"{run}/checkpoint", ONE_BATCH, backfill=BACKFILL)
    query.awaitTermination()
    breaches = PathTable(spark, f"{run}/served_quota_breaches", BREACH_SCHEMA)
    run_hourly(read_archive_hour(spark, f"{run}/archive", hour), _users(spark, root), hour,
               PathTable(spark, f"{run}/served_hourly_bytes", METRIC_SCHEMA), breaches)
    return breaches.read()


def stream_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Records the first batch of a fresh query on the landed topic reads: none.

    A query without a checkpoint starts at the newest offsets of every queue
    partition, so records already in the topic are not read.
    """
    run = run_folder(spark, "start-offsets")
    folder, name = landing_location(spark, root, "device_messages")
    stream = landed_messages_from_newest(spark, folder, f"{run}/checkpoint", name)
    (stream.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint")
           .trigger(**ONE_BATCH).start(f"{run}/read")).awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run}/read")


def stream_quota_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Quota breaches reported live from the message stream as each hour closes.

    All records form one micro-batch; an hour is closed when its end is at
    or before the greatest event time minus the watermark delay.
    """
    run = run_folder(spark, "quota-alerts")
    breaches = PathTable(spark, f"{run}/served_quota_breaches", BREACH_SCHEMA).ensure()
    start_quota_alerts(message_stream(spark, root), _users(spark, root), breaches,
                       f"{run}/checkpoint", ONE_BATCH).awaitTermination()
    return breaches.read()


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the archive into a separate partitioned root with fewer files; read it back."""
    run = run_folder(spark, "compaction")
    source = table_path(root, "device_archive")
    compact_archive(spark, source, f"{run}/archive")
    return read_archive(spark, f"{run}/archive")


def metering_query_supervision(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job under supervision; one row per query with its outcome.

    The job's queries run over one parsed stream; a failure in any query stops
    the others and its error is reported here (and raised by ``wait``).  The
    rows read and the rows the watermark dropped come from query progress.
    """
    run = run_folder(spark, "supervised")
    table = PathTable(spark, f"{run}/served_window_bytes", METRIC_SCHEMA).ensure()
    job = start_metering(message_stream(spark, root), table, f"{run}/archive",
                         f"{run}/checkpoint", ONE_BATCH, backfill=BACKFILL)
    error = None
    try:
        job.wait()
    except Exception as exc:
        error = str(exc).splitlines()[0]
    rows = []
    for name, q in job.queries.items():
        progress = q.recentProgress
        failure = q.exception()
        rows.append((name, "failed" if failure else "finished",
                     sum(int(p.get("numInputRows", 0)) for p in progress),
                     sum(int(op.get("numRowsDroppedByWatermark", 0))
                         for p in progress for op in p.get("stateOperators", [])),
                     str(failure).splitlines()[0] if failure else error))
    return spark.createDataFrame(
        rows, "query string, status string, input_rows long, dropped_by_watermark long, error string")
