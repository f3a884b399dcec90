"""Archive rows: events without their time, keyed by UTC calendar parts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.functions.calendar import calendar_parts, hour_of

EVENT_FIELDS = ("id", "antenna_id", "bytes", "app")


def to_archive_rows(events: DataFrame, keep_time: bool = False) -> DataFrame:
    """Project events to archive rows: id, antenna, bytes, app and UTC calendar parts.

    With ``keep_time`` the parsed event time is kept as the first column so
    5-minute metrics can be rebuilt from the archive later.
    """
    lead = ["timestamp"] if keep_time else []
    return events.select(*lead, *EVENT_FIELDS, *calendar_parts("timestamp"))


def in_hour(moment: datetime) -> Column:
    """Whether an archive row lies in the UTC hour holding ``moment``."""
    h = hour_of(moment)
    return ((F.col("year") == h.year) & (F.col("month") == h.month)
            & (F.col("day") == h.day) & (F.col("hour") == h.hour))


def hour_slice(archive: DataFrame, moment: datetime) -> DataFrame:
    """Archive rows of the UTC hour holding ``moment``.

    Four equalities on the calendar columns, so a partitioned archive is
    pruned to that hour's folders; rows with null calendar values never match.
    """
    return archive.where(in_hour(moment))
