"""Operators on raw message-queue records: exactly-once view and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.functions.payload import event_struct

RECORD_KEY = ("topic", "partition", "offset")


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per queue record (topic, partition, offset).

    Landing a topic more than once stores copies of a record.  A queue log is
    immutable, so copies of one (topic, partition, offset) are equal in every
    column and a plain ``distinct`` keeps exactly one; it runs as a hash
    aggregate, where keeping "any copy" of binary columns per key would need
    a sort-based one.  A payload re-sent under a new offset is a different
    record and is kept.  Offsets spread the shuffle evenly: no hot key forms.
    """
    return messages.select(*messages.columns).distinct()


def judge_messages(messages: DataFrame, max_lead_micros: int | None = None) -> DataFrame:
    """Add the decoded ``event`` and ``reason``: why a record cannot be metered, or null if it can.

    ``unparseable`` when the value does not decode to an event, else
    ``no_time`` when the parsed time is null, else ``no_bytes`` when bytes is
    null.  Null keys and negative bytes are meterable, and so are far-future
    times unless ``max_lead_micros`` is given: then an event that
    ``within_clock_lead`` leaves out is ``clock_ahead``.
    """
    reason = (F.when(F.col("event").isNull(), F.lit("unparseable"))
               .when(F.col("event.timestamp").isNull(), F.lit("no_time"))
               .when(F.col("event.bytes").isNull(), F.lit("no_bytes")))
    if max_lead_micros is not None:
        lead = F.unix_micros("event.timestamp") - F.unix_micros("timestamp")
        reason = reason.when(lead > F.lit(max_lead_micros), F.lit("clock_ahead"))
    return messages.withColumn("event", event_struct()).withColumn("reason", reason)


def classify_messages(messages: DataFrame, max_lead_micros: int | None = None) -> DataFrame:
    """Add only the ``reason`` of :func:`judge_messages`."""
    return judge_messages(messages, max_lead_micros).drop("event")


def quarantined(classified: DataFrame) -> DataFrame:
    """The records set aside, with their raw value and reason."""
    return (classified.where(F.col("reason").isNotNull())
                      .select("partition", "offset", "value", "reason"))


def within_clock_lead(events: DataFrame, max_lead_micros: int) -> DataFrame:
    """Events whose time is at most ``max_lead_micros`` after their broker time.

    A device clock glitch (or a millisecond epoch read as seconds) can stamp
    an event far in the future; one such event moves the watermark past
    every open window.  Events without a time are kept; ``events`` needs
    ``timestamp`` and ``broker_time``.
    """
    lead = F.unix_micros("timestamp") - F.unix_micros("broker_time")
    return events.where(F.col("timestamp").isNull() | (lead <= F.lit(max_lead_micros)))
