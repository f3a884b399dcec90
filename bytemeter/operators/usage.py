"""Usage reports over the archive and the message stream: antennas, subscribers, quota crossings.

A few subscribers and antennas hold a large part of all events.  Every report
first sums events by all the keys it needs, which shrinks a busy key to one row
per hour, app or minute before anything is brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.functions.calendar import hour_start, hour_start_of_calendar, window_start
from bytemeter.operators.keys import folded
from bytemeter.operators.metrics import dated_rows, event_hour_totals
from bytemeter.operators.quota import usage_over_quota
from bytemeter.schemas import HOURLY_DIMENSIONS
from bytemeter.session import materialize

SLICE_MICROS = 60_000_000  # a subscriber's hour is summed up minute by minute


def _greatest(value: str, *then: str) -> Column:
    """The columns ``then`` of the row with the greatest non-null ``value``; on a tie the smallest of them."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(value)).alias("order"), *then)))


def antenna_load(archive: DataFrame) -> DataFrame:
    """Load of each antenna: bytes, share of all bytes, distinct subscribers and the busiest hour.

    Rows without calendar values are left out; a null antenna is one of its
    own.  Hours without known bytes can't be the busiest, and the earliest wins
    a tie.  The sums by antenna, hour and subscriber are written once, so that
    distinct subscribers are exact without gathering a hub's events.
    """
    sums = materialize(dated_rows(archive).groupBy("antenna_id", hour_start_of_calendar().alias("hour"), "id")
                       .agg(F.sum("bytes").alias("bytes")))
    hours = (sums.groupBy("antenna_id", "hour").agg(F.sum("bytes").alias("bytes"), F.count("id").alias("subscribers"))
             .groupBy("antenna_id").agg(F.sum("bytes").alias("bytes"), _greatest("bytes", "hour", "subscribers", "bytes").alias("peak")))
    people = (sums.select("antenna_id", "id").distinct().groupBy(F.col("antenna_id").alias("antenna"))
              .agg(F.count("id").alias("subscribers")))
    total = sums.agg(F.sum("bytes")).scalar()
    return (hours.join(people, F.col("antenna_id").eqNullSafe(F.col("antenna")))
            .select("antenna_id", "bytes", F.try_divide(F.col("bytes").cast("double"), total).alias("share"), "subscribers",
                    F.col("peak.hour").alias("peak_hour"), F.col("peak.bytes").alias("peak_bytes"),
                    F.col("peak.subscribers").alias("peak_subscribers")))


def subscriber_statements(archive: DataFrame, users: DataFrame) -> DataFrame:
    """What each subscriber used: total, active hours, hours over quota, busiest hour and main app.

    One row per distinct (id, email, quota) with an id, subscribers without
    usage included.  Ties go to the earliest hour and to the first app in code
    point order.  Archive rows without calendar values are left out.
    """
    sums = materialize(dated_rows(archive).where(F.col("id").isNotNull())
                       .groupBy("id", hour_start_of_calendar().alias("hour"), "app").agg(F.sum("bytes").alias("bytes")))
    hours = sums.groupBy("id", "hour").agg(F.sum("bytes").alias("bytes"))
    apps = (sums.where(F.col("app").isNotNull()).groupBy("id", "app").agg(F.sum("bytes").alias("bytes"))
            .groupBy("id").agg(_greatest("bytes", "app")["app"].alias("top_app")))
    accounts = users.where(F.col("id").isNotNull()).select("id", "email", "quota").distinct()
    return (accounts.join(hours, "id", "left").groupBy("id", "email", "quota")
            .agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"), F.count("hour").alias("active_hours"),
                 F.count_if(F.col("bytes") > F.col("quota")).alias("breach_hours"),
                 _greatest("bytes", "hour", "bytes").alias("peak"))
            .join(apps, "id", "left")
            .select("id", "email", "quota", "total_bytes", "active_hours", "breach_hours", F.col("peak.hour").alias("peak_hour"),
                    F.col("peak.bytes").alias("peak_bytes"), "top_app"))


def uncovered_usage(archive: DataFrame, users: DataFrame) -> DataFrame:
    """Usage of the ids that no quota covers, and why: ``missing``, ``no_quota``, ``misspelt`` or ``unknown``.

    A misspelt id equals a stored one once both are in lower case without
    outer spaces; the first such stored id is named.
    """
    usage = archive.groupBy("id").agg(F.count(F.lit(1)).alias("events"), F.sum("bytes").alias("bytes"))
    known = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("quota").alias("quota")).withColumn("known", F.lit(True))
    stored = known.groupBy(folded("id").alias("folded")).agg(F.min("id").alias("stored"))
    misspelt = F.when(F.col("known").isNull(), F.col("stored"))
    return (usage.join(known, "id", "left").where(F.col("quota").isNull())
            .join(stored, folded("id") == F.col("folded"), "left")
            .select("id", F.when(F.col("id").isNull(), "missing").when(F.col("known"), "no_quota")
                    .when(misspelt.isNotNull(), "misspelt").otherwise("unknown").alias("reason"),
                    misspelt.alias("subscriber_id"), "events", "bytes"))


def quota_crossings(events: DataFrame, users: DataFrame) -> DataFrame:
    """When each subscriber's running usage of an hour first exceeded the quota, strictly.

    One row per (id, hour) and matching subscriber row: ``timestamp`` (hour
    start), ``id, email, quota, crossed_at, usage_then``.  Events of one time
    count together, so the order of arrival plays no part.  The running sum is
    taken within each minute, on top of the minutes before, so that a busy
    subscriber's hour is spread over tasks.
    """
    moments = materialize(
        events.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull() & F.col("bytes").isNotNull())
        .groupBy(hour_start("timestamp").alias("hour"), window_start("timestamp", SLICE_MICROS).alias("minute"), "id",
                 F.col("timestamp").alias("at")).agg(F.sum("bytes").alias("bytes")))
    earlier = Window.partitionBy("hour", "id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (moments.groupBy("hour", "id", "minute").agg(F.sum("bytes").alias("bytes"))
               .select("hour", "id", "minute", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("hour", "id", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = (moments.withColumn("sum", F.sum("bytes").over(within)).join(minutes, ["hour", "id", "minute"])
               .select(F.col("hour").alias("timestamp"), "id", (F.col("before") + F.col("sum")).alias("value"), "at"))
    accounts = users.groupBy("id", "email", "quota").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return (running.join(accounts, (running.id == accounts.id) & (running.value > accounts.quota))
            .groupBy("timestamp", running.id, "email", "quota", "copies").agg(F.min(F.struct("at", "value")).alias("first"))
            .select("timestamp", "id", "email", "quota", F.col("first.at").alias("crossed_at"),
                    F.col("first.value").alias("usage_then"), F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
            .drop("copy"))


def breaches_counted_once(events: DataFrame, users: DataFrame) -> DataFrame:
    """Which quota breaches still stand when each distinct payload counts once.

    ``events`` carries the message ``value`` beside the event fields.  One row
    per distinct breach: ``timestamp, id, email, quota, usage`` as reported,
    ``single_usage`` and ``stands``.  Payloads are compared byte for byte, and
    only those of hours that breached.
    """
    breaches = materialize(usage_over_quota(event_hour_totals(events, HOURLY_DIMENSIONS[:1]), users).distinct())
    hours = breaches.select(F.col("timestamp").alias("hour"), "id").distinct()
    single = (events.where(F.col("timestamp").isNotNull()).select(hour_start("timestamp").alias("hour"), "id", "value", "bytes")
              .join(hours, ["hour", "id"], "left_semi").distinct()
              .groupBy(F.col("hour").alias("timestamp"), "id").agg(F.sum("bytes").alias("single_usage")))
    return (breaches.join(single, ["timestamp", "id"])
            .select("timestamp", "id", "email", "quota", "usage", "single_usage",
                    (F.col("single_usage") > F.col("quota")).alias("stands")))


def antenna_movements(events: DataFrame) -> DataFrame:
    """How subscribers move between antennas: ``from_antenna, to_antenna, moves, subscribers``.

    A move is two neighbouring events of one subscriber at different antennas,
    however far apart in time; events of one time are ordered by antenna.
    Letter case and outer spaces of ids and antennas don't matter, nor do
    repeated events.  Moves are found within each minute, and between the last
    and the first event of neighbouring minutes, so that a busy subscriber is
    spread over tasks.
    """
    place = F.struct("at", "antenna")
    seen = materialize(
        events.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull() & F.col("antenna_id").isNotNull())
        .select(folded("id").alias("id"), window_start("timestamp", SLICE_MICROS).alias("minute"),
                F.col("timestamp").alias("at"), folded("antenna_id").alias("antenna")).distinct())
    within = Window.partitionBy("id", "minute").orderBy("at", "antenna")
    between = Window.partitionBy("id").orderBy("minute")
    inner = seen.select("id", F.lag("antenna").over(within).alias("from_antenna"), F.col("antenna").alias("to_antenna"))
    outer = (seen.groupBy("id", "minute").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .select("id", F.lag("last.antenna").over(between).alias("from_antenna"), F.col("first.antenna").alias("to_antenna")))
    return (inner.union(outer).where("from_antenna != to_antenna")
            .groupBy("from_antenna", "to_antenna", "id").agg(F.count(F.lit(1)).alias("moves"))
            .groupBy("from_antenna", "to_antenna").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("subscribers")))
