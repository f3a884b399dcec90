"""Live metering: 5-minute byte totals and the event archive, from one message stream.

``start_metering`` starts two queries on the stream, each of which reads and decodes it:

* **metrics** - a watermarked tumbling-window aggregate over all three
  dimensions at once, in append mode, so each window is emitted exactly once
  when the watermark passes its end.  Every micro-batch is appended to the
  5-minute serving table with ``append_absent``, which makes a replayed
  batch (``foreachBatch`` is at-least-once) add nothing.
* **archive** - every event, late or malformed ones included, written as
  Parquet partitioned by UTC year/month/day/hour.  The file sink's commit log
  gives exactly-once files; readers see committed batches only.

Both queries checkpoint under their own folder, so a restart resumes after
the last committed offsets with open windows and the watermark restored.
The returned ``MeteringJob`` exposes every handle and stops the whole job
when any query fails, re-raising its error.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bytemeter.functions.calendar import hour_start
from bytemeter.functions.payload import decode_events
from bytemeter.operators.archive import to_archive_rows
from bytemeter.operators.messages import classify_messages, quarantined, within_clock_lead
from bytemeter.operators.metrics import keyed_by_dimension
from bytemeter.schemas import (
    CALENDAR_COLUMNS, METRIC_KEY, WATERMARK_DELAY, WINDOW_DIMENSIONS, WINDOW_LENGTH, WINDOW_MICROS,
)
from bytemeter.sources.serving import append_absent


def windowed_totals(events: DataFrame, dimensions=WINDOW_DIMENSIONS,
                    length: str = WINDOW_LENGTH, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermarked tumbling-window byte totals per dimension, as metric rows.

    The watermark trails the greatest event time seen by ``delay``; an event
    counts while its window is open and is dropped once the watermark has
    reached the window's end.  Events without a time fall in no window.
    """
    columns = list(dict.fromkeys(c for _, c in dimensions))
    watermarked = events.select("timestamp", "bytes", *columns).withWatermark("timestamp", delay)
    keyed = keyed_by_dimension(watermarked, dimensions, "timestamp")
    return (keyed.groupBy(F.window("timestamp", length), "type", "id")
                 .agg(F.sum("bytes").alias("value"))
                 .select(F.col("window.start").alias("timestamp"), "id", "value", "type"))


def append_windows_once(table):
    """A ``foreachBatch`` function appending each batch's windows absent from ``table``.

    Window starts are never null, so an empty batch is the only one without
    a time range; only the existing rows within the batch's range are read.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lo, hi = batch.select(F.min(F.unix_micros("timestamp")),
                                  F.max(F.unix_micros("timestamp"))).first()
            if lo is None:
                return
            span = (F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi + WINDOW_MICROS)))
            append_absent(table, batch, METRIC_KEY, time_range=span)
        finally:
            batch.unpersist()
    return write


def deliver_windows(table, query: str):
    """A ``foreachBatch`` function appending each batch exactly once, known by its query and number.

    A batch that is delivered again after a crash adds nothing, and no batch
    is held back for rows that the table already has, whatever their keys.
    Repeats read no rows of the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        table.append_once(batch, f"{query}-{batch_id}")
    return write


def windowed_events(messages: DataFrame, dimensions=WINDOW_DIMENSIONS,
                    max_event_lead_micros: int | None = None) -> DataFrame:
    """5-minute totals of a message stream, without events stamped further ahead of their broker time if that is given."""
    if max_event_lead_micros is None:
        return windowed_totals(decode_events(messages), dimensions)
    return windowed_totals(within_clock_lead(decode_events(messages, "timestamp"), max_event_lead_micros), dimensions)


def _metrics_writer(windows: DataFrame, metric_table, checkpoint: str, deliver_as: str | None):
    """A stream writer of 5-minute totals into a serving table."""
    sink = deliver_windows(metric_table, deliver_as) if deliver_as else append_windows_once(metric_table)
    return windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink)


@dataclass
class MeteringJob:
    """Handles of the live job's queries, supervised together."""

    spark: SparkSession
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def stop(self) -> None:
        """Stop every query that is still running."""
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Block until every query has ended (True) or ``timeout_seconds`` pass (False).

        If any query fails, the others are stopped and its error is raised,
        so a broken sink cannot leave the rest of the job running unnoticed.
        """
        deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
        try:
            while True:
                for q in self.queries.values():
                    if not q.isActive and q.exception() is not None:
                        raise q.exception()
                active = [q for q in self.queries.values() if q.isActive]
                if not active:
                    return True
                if deadline is not None and time.monotonic() >= deadline:
                    return False
                active[0].awaitTermination(1)
        except Exception:
            self.stop()
            raise


def start_metering(messages: DataFrame, metric_table, archive_root: str, checkpoint_root: str,
                   trigger: dict | None = None, archive_time: bool = False,
                   backfill: int = 0, quarantine_root: str | None = None,
                   max_event_lead_micros: int | None = None, deliver_as: str | None = None) -> MeteringJob:
    """Start the metrics and archive queries over a message stream.

    ``messages`` has the Kafka source's columns; ``metric_table`` is a serving
    table for 5-minute metric rows; ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: a micro-batch as soon as the
    previous one ends).  ``archive_time`` keeps the event time in the archive.
    ``backfill`` is for catching up on a long backlog in few large batches:
    over how many tasks each hour is spread (see ``archive_stream_writer``).  With ``quarantine_root`` a third query
    sets aside the records that cannot be metered, with their reason; every
    record still reaches the metrics and the archive.  With
    ``max_event_lead_micros`` the metrics ignore events stamped more than
    that after their broker time, so one glitching clock cannot close every
    window.  The archive still keeps them, and the quarantine lists them as
    ``clock_ahead``.  ``deliver_as`` names the metrics query to the serving
    table, which then takes each of its batches exactly once, instead of
    skipping rows whose key it already holds; keep the name with the
    checkpoint.  If a query cannot start, those before it are stopped.
    """
    metric_table.ensure()
    job = MeteringJob(messages.sparkSession)
    windows = windowed_events(messages, max_event_lead_micros=max_event_lead_micros)
    metrics = _metrics_writer(windows, metric_table, f"{checkpoint_root}/metrics", deliver_as)
    writers = {"metrics": metrics, "archive": archive_stream_writer(
        messages, archive_root, f"{checkpoint_root}/archive", archive_time, backfill)}
    if quarantine_root:
        writers["quarantine"] = (
            quarantined(classify_messages(messages, max_event_lead_micros)).writeStream
            .format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/quarantine")
            .option("path", quarantine_root))
    try:
        for name, writer in writers.items():
            job.queries[name] = (writer.trigger(**trigger) if trigger else writer).start()
    except Exception:
        job.stop()
        raise
    return job


def archive_stream_writer(messages: DataFrame, archive_root: str, checkpoint: str,
                          keep_time: bool = False, backfill: int = 0):
    """A stream writer archiving every event as hour-partitioned Parquet.

    No watermark applies: late events are kept, an event without a time goes
    to the default (null) partition, a broken payload to a row of nulls.

    Live traffic needs no shuffle: a micro-batch mostly holds the current
    hour, so each task writes about one file.  With ``backfill`` a batch
    spanning many hours is first clustered by hour, each hour in that many
    buckets by queue partition and offset: the batch writes at most that many
    files per hour instead of one per task and hour, and a busy hour, or a
    block of equal broken payloads, is split over that many tasks.  Set it
    from the size of the busiest hour.  A retried task receives the same rows.
    (Adaptive execution may put small buckets into one task.)
    """
    events = decode_events(messages, *(("partition", "offset") if backfill else ()))
    if backfill:
        bucket = F.pmod(F.xxhash64("partition", "offset"), F.lit(backfill))
        events = events.repartition(hour_start("timestamp"), bucket)
    rows = to_archive_rows(events, keep_time)
    return (rows.writeStream
            .format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .partitionBy(*CALENDAR_COLUMNS)
            .option("path", archive_root))


def start_archiving(messages: DataFrame, archive_root: str, checkpoint: str,
                    trigger: dict | None = None, keep_time: bool = False,
                    backfill: int = 0) -> StreamingQuery:
    """Start only the archive query over a message stream."""
    writer = archive_stream_writer(messages, archive_root, checkpoint, keep_time, backfill)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_window_metrics(messages: DataFrame, metric_table, checkpoint: str,
                         trigger: dict | None = None, dimensions=WINDOW_DIMENSIONS,
                         max_event_lead_micros: int | None = None, deliver_as: str | None = None) -> StreamingQuery:
    """Start only the 5-minute metrics query, for some or all dimensions; options as in ``start_metering``."""
    metric_table.ensure()
    writer = _metrics_writer(windowed_events(messages, dimensions, max_event_lead_micros), metric_table, checkpoint, deliver_as)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
