"""Live quota alerts: report a subscriber's breach as soon as its hour closes.

The hourly rollup reports breaches after the fact from the archive.  This
query computes the same judgement from the message stream: per subscriber,
a watermarked one-hour tumbling window sums the bytes; when the watermark
passes the hour's end the window is emitted once, joined with the current
subscriber table and appended to the breach table (skipping keys already
written, so a replayed micro-batch adds nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bytemeter.functions.payload import decode_events
from bytemeter.operators.quota import quota_breaches
from bytemeter.schemas import BREACH_KEY, WATERMARK_DELAY
from bytemeter.sources.serving import append_absent

HOUR_MICROS = 3_600_000_000


def hourly_user_usage(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermarked hourly byte totals per subscriber id as (timestamp, id, value)."""
    return (events.select("timestamp", "id", "bytes")
                  .withWatermark("timestamp", delay)
                  .groupBy(F.window("timestamp", "1 hour"), "id")
                  .agg(F.sum("bytes").alias("value"))
                  .select(F.col("window.start").alias("timestamp"), "id", "value"))


def publish_breaches(users: DataFrame, breach_table):
    """A ``foreachBatch`` function judging each batch of closed hours against ``users``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lo, hi = batch.select(F.min(F.unix_micros("timestamp")),
                                  F.max(F.unix_micros("timestamp"))).first()
            if lo is None:
                return
            span = (F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi + HOUR_MICROS)))
            append_absent(breach_table, quota_breaches(batch, users), BREACH_KEY, span)
        finally:
            batch.unpersist()
    return write


def start_quota_alerts(messages: DataFrame, users: DataFrame, breach_table, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the alert query over a message stream; ``users`` is read at every batch."""
    breach_table.ensure()
    writer = (hourly_user_usage(decode_events(messages)).writeStream
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish_breaches(users, breach_table)))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
