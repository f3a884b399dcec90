"""Byte totals per dimension, at any time grain, in the metric table's shape.

All three dimensions are computed in one aggregate: each event is expanded
into (type, id) pairs with ``inline(array(struct...))`` and grouped by
(stamp, type, id).  The input is scanned once, the partial (map-side)
aggregate absorbs hot keys such as a subscriber sending a tenth of all
messages, and a null key of one dimension stays a row of that type only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.functions.calendar import hour_start, hour_start_of_calendar, window_start
from bytemeter.schemas import CALENDAR_COLUMNS, HOURLY_DIMENSIONS, WINDOW_DIMENSIONS, WINDOW_MICROS

Dimensions = Sequence[tuple[str, str]]


def keyed_by_dimension(df: DataFrame, dimensions: Dimensions, *carry) -> DataFrame:
    """One row per (event, dimension): ``carry`` columns, ``bytes``, ``type`` and ``id``."""
    pairs = F.array(*[
        F.struct(F.lit(label).alias("type"), F.col(column).cast("string").alias("id"))
        for label, column in dimensions
    ])
    return df.select(*carry, "bytes", F.inline(pairs))


def dated_rows(archive: DataFrame) -> DataFrame:
    """Archive rows without a null calendar value."""
    return archive.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in CALENDAR_COLUMNS]))


def byte_totals(df: DataFrame, dimensions: Dimensions, stamp: Column,
                latest: Column | None = None, counted: bool = False) -> DataFrame:
    """Sum of ``bytes`` per (stamp, dimension, key) as (timestamp, id, value, type).

    ``sum`` skips null bytes and is null for a group without any; a null key
    is a group of its own; empty groups are not filled in.  With ``latest``
    (an expression over the input rows) each group also carries the greatest
    value of it in a ``latest`` column.  With ``counted`` each group carries
    the number of input rows behind it in an ``events`` column.
    """
    extra = [] if latest is None else [latest.alias("_latest")]
    aggs = [F.sum("bytes").alias("value")] + ([] if latest is None else [F.max("_latest").alias("latest")])
    tail = [] if latest is None else ["latest"]
    if counted:
        aggs.append(F.count(F.lit(1)).alias("events"))
        tail.append("events")
    if len(dimensions) == 1:
        (label, column), = dimensions
        return (df.groupBy(stamp.alias("timestamp"), F.col(column).cast("string").alias("id"))
                  .agg(*aggs)
                  .select("timestamp", "id", "value", F.lit(label).alias("type"), *tail))
    keyed = keyed_by_dimension(df.select(stamp.alias("timestamp"), "bytes", *extra,
                                         *dict.fromkeys(c for _, c in dimensions)),
                               dimensions, "timestamp", *(["_latest"] if extra else []))
    return (keyed.groupBy("timestamp", "type", "id")
                 .agg(*aggs)
                 .select("timestamp", "id", "value", "type", *tail))


def archive_hour_totals(archive: DataFrame, dimensions: Dimensions = HOURLY_DIMENSIONS,
                        counted: bool = False) -> DataFrame:
    """Hourly totals for every hour an archive holds (rows without calendar values left out)."""
    return byte_totals(dated_rows(archive), dimensions, hour_start_of_calendar(), counted=counted)


def event_hour_totals(events: DataFrame, dimensions: Dimensions = HOURLY_DIMENSIONS) -> DataFrame:
    """Hourly totals per UTC hour of event time; events without a time are left out."""
    return byte_totals(events.where(F.col("timestamp").isNotNull()), dimensions,
                       hour_start("timestamp"))


def event_window_totals(events: DataFrame, dimensions: Dimensions = WINDOW_DIMENSIONS) -> DataFrame:
    """5-minute totals over a batch of events, open windows included, no lateness."""
    return byte_totals(events.where(F.col("timestamp").isNotNull()), dimensions,
                       window_start("timestamp", WINDOW_MICROS))


def event_window_totals_with_latest(events: DataFrame,
                                    dimensions: Dimensions = WINDOW_DIMENSIONS) -> DataFrame:
    """5-minute totals that also carry each group's latest event time (epoch micros)."""
    return byte_totals(events.where(F.col("timestamp").isNotNull()), dimensions,
                       window_start("timestamp", WINDOW_MICROS), F.unix_micros("timestamp"))


def closed_windows(windows: DataFrame, delay_micros: int) -> DataFrame:
    """Keep the windows a stream would have emitted once it had seen every event.

    ``windows`` carries ``latest``, the greatest event time (epoch micros) of
    each group; the greatest over all groups is the greatest event time, and
    the watermark is that minus the delay.  A window is emitted when its end
    is at or before the watermark.  The watermark is a scalar subquery over
    the same aggregate, whose shuffle Spark reuses, so the events are read
    and decoded once.
    """
    watermark = windows.select(F.max("latest") - F.lit(delay_micros)).scalar()
    return (windows.where(F.unix_micros("timestamp") + F.lit(WINDOW_MICROS) <= watermark)
                   .drop("latest"))
