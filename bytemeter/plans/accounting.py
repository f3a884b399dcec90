"""Accounting for every record of the stream: served, open, dropped as late, or set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.functions.calendar import hour_start, window_start
from bytemeter.operators.lateness import emitted_windows, with_dropped
from bytemeter.operators.messages import judge_messages, quarantined
from bytemeter.schemas import WATERMARK_MICROS, WINDOW_DIMENSIONS, WINDOW_MICROS
from bytemeter.session import materialize


def _totals(judged: DataFrame) -> DataFrame:
    """Records and bytes per micro-batch and, for metered ones, per window and key; else per ``reason``.

    A metered record is in the totals of each dimension, one set aside once.
    """
    metered = F.col("reason").isNull()
    keys = F.array(*[F.struct(F.lit(label).alias("type"), F.col(f"event.{column}").cast("string").alias("id"))
                     for label, column in WINDOW_DIMENSIONS])
    none = F.array(F.struct(F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("id")))
    return (judged.select(hour_start("timestamp").alias("batch"), "reason", F.col("event.bytes").alias("bytes"),
                          F.when(metered, window_start("event.timestamp", WINDOW_MICROS)).alias("timestamp"),
                          F.when(metered, F.unix_micros("event.timestamp")).alias("latest"),
                          F.inline(F.when(metered, keys).otherwise(none)))
            .groupBy("batch", "reason", "timestamp", "type", "id")
            .agg(F.sum("bytes").alias("value"), F.count(F.lit(1)).alias("events"), F.max("latest").alias("latest")))


def account_for_records(messages: DataFrame, metric_table, quarantine_root: str, max_lead_micros: int) -> DataFrame:
    """Meter a landed topic hour by hour of broker time, with a quarantine; returns the fate of all records.

    Records that cannot be metered, or are stamped more than
    ``max_lead_micros`` after their broker time, are written to
    ``quarantine_root`` with their raw value and reason.  The windows that the
    others close are appended to ``metric_table``.  One row per broker hour and
    outcome: ``timestamp, outcome, records, bytes``.  The outcome is the reason
    of records set aside, ``dropped`` if late for a closed window, ``open`` if
    the window has not closed after the last hour, else ``served``.

    Outcomes are derived from totals per hour and window, not record by record.
    """
    judged = judge_messages(messages, max_lead_micros)
    quarantined(judged).write.parquet(quarantine_root)
    totals = materialize(_totals(judged))
    metered = totals.where(F.col("reason").isNull()).drop("reason")
    metric_table.append(emitted_windows(metered))

    final = metered.select(F.max("latest") - F.lit(WATERMARK_MICROS)).scalar()
    closed = F.unix_micros("timestamp") + F.lit(WINDOW_MICROS) <= final
    once = with_dropped(metered.where(F.col("type") == WINDOW_DIMENSIONS[0][0]))
    fates = once.select("batch", F.when(F.col("dropped"), "dropped").when(closed, "served").otherwise("open").alias("outcome"),
                        "events", "value")
    aside = totals.where(F.col("reason").isNotNull()).select("batch", F.col("reason").alias("outcome"), "events", "value")
    return (fates.union(aside).groupBy(F.col("batch").alias("timestamp"), "outcome")
            .agg(F.sum("events").alias("records"), F.sum("value").alias("bytes")))
