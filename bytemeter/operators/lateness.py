"""Event-time lateness of a stream that receives its records hour by hour.

A micro-batch is the set of records whose broker time falls in one UTC hour,
processed in hour order.  The watermark before a batch is the greatest event
time of all earlier batches minus the delay (none before the first).  An
event is dropped when its window ends at or before that watermark; it counts
otherwise, even when it is older than the watermark.

This is the rule a Structured Streaming aggregate with ``withWatermark``
applies per micro-batch; written as a batch plan it classifies every record
of a whole table at once, so late data can be audited and reconciled with
the archive, which keeps every event.

The per-batch watermarks form a table with one row per broker hour, so its
size is bounded by the time span of the input, not by the number of events;
that is the only side that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.functions.calendar import hour_start, window_start
from bytemeter.operators.metrics import Dimensions, closed_windows, keyed_by_dimension
from bytemeter.schemas import WATERMARK_MICROS, WINDOW_MICROS


def batch_watermarks(events: DataFrame, delay_micros: int = WATERMARK_MICROS,
                     latest: Column | None = None) -> DataFrame:
    """(batch, watermark_before) for each micro-batch that holds a record.

    ``events`` needs ``batch``, a column that orders the micro-batches, and
    ``timestamp`` (event time) or whatever ``latest`` takes its epoch
    microseconds from.
    """
    latest = F.unix_micros("timestamp") if latest is None else latest
    per_batch = events.groupBy("batch").agg(F.max(latest).alias("batch_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch", (F.max("batch_max").over(earlier) - F.lit(delay_micros)).alias("watermark_before"))


def lateness_status(events: DataFrame, delay_micros: int = WATERMARK_MICROS,
                    batch=None) -> DataFrame:
    """Add window_start, watermark_before and status to each event.

    ``batch`` is the column that assigns events to micro-batches; by default
    the UTC hour of ``broker_time``.

    status is ``no_time`` without a time, ``dropped`` when the window ends at
    or before the watermark before the event's batch, ``late`` when counted
    although older than that watermark, else ``on_time``.
    """
    events = events.withColumn("batch", hour_start("broker_time") if batch is None else batch)
    marks = batch_watermarks(events, delay_micros)
    us = F.unix_micros("timestamp")
    window_end = us - F.pmod(us, F.lit(WINDOW_MICROS)) + F.lit(WINDOW_MICROS)
    wm = F.col("watermark_before")
    status = (F.when(F.col("timestamp").isNull(), F.lit("no_time"))
               .when(wm.isNotNull() & (window_end <= wm), F.lit("dropped"))
               .when(wm.isNotNull() & (us < wm), F.lit("late"))
               .otherwise(F.lit("on_time")))
    return (events.join(F.broadcast(marks), "batch", "left")
                  .withColumn("window_start", window_start("timestamp", WINDOW_MICROS))
                  .withColumn("status", status))


def batch_totals(events: DataFrame, dimensions: Dimensions = (), batch: Column | None = None) -> DataFrame:
    """Events and bytes per micro-batch and 5-minute window, for each dimension's keys if any are given.

    Columns ``batch, timestamp`` (window start), ``value, events, latest``
    (greatest event time, epoch micros), and ``type, id`` with dimensions.
    Lateness is one decision per batch and window, so this small table is all
    that the lateness reports need, and the events are read once.
    """
    timed = events.where(F.col("timestamp").isNotNull()).select(
        (hour_start("broker_time") if batch is None else batch).alias("batch"),
        window_start("timestamp", WINDOW_MICROS).alias("timestamp"), F.unix_micros("timestamp").alias("latest"),
        "bytes", *dict.fromkeys(column for _, column in dimensions))
    keys = ["batch", "timestamp"]
    if dimensions:
        timed, keys = keyed_by_dimension(timed, dimensions, *keys, "latest"), [*keys, "type", "id"]
    return timed.groupBy(*keys).agg(F.sum("bytes").alias("value"), F.count(F.lit(1)).alias("events"),
                                    F.max("latest").alias("latest"))


def with_dropped(totals: DataFrame, delay_micros: int = WATERMARK_MICROS) -> DataFrame:
    """Add ``dropped`` to batch totals: whether the window had closed before the batch."""
    marks = batch_watermarks(totals, delay_micros, F.col("latest"))
    window_end = F.unix_micros("timestamp") + F.lit(WINDOW_MICROS)
    return (totals.join(F.broadcast(marks), "batch")
                  .withColumn("dropped", F.coalesce(window_end <= F.col("watermark_before"), F.lit(False)))
                  .drop("watermark_before"))


def emitted_windows(totals: DataFrame, delay_micros: int = WATERMARK_MICROS) -> DataFrame:
    """Metric rows of the windows that the stream has emitted after its last batch.

    ``totals`` are batch totals with dimensions.  The greatest event time is
    never dropped (a dropped event is older than an earlier batch's greatest
    time), so the counted events' greatest time gives the final watermark.
    """
    windows = (with_dropped(totals, delay_micros).where(~F.col("dropped")).groupBy("timestamp", "id", "type")
               .agg(F.sum("value").alias("value"), F.max("latest").alias("latest")))
    return closed_windows(windows.select("timestamp", "id", "value", "type", "latest"), delay_micros)
