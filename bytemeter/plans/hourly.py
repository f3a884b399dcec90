"""The hourly rollup job: sum one archive hour and report quota breaches.

One aggregate computes the user, antenna and app totals of the hour; the
user rows of that result feed the quota join, so the archive slice is read
once.  The (small) result is persisted for the two appends and released at
the end whatever happens.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.functions.calendar import hour_of, hour_start_of_calendar, instant
from bytemeter.operators.archive import hour_slice
from bytemeter.operators.metrics import archive_hour_totals, byte_totals, dated_rows
from bytemeter.operators.quota import quota_breaches
from bytemeter.schemas import BREACH_KEY, CALENDAR_COLUMNS, HOURLY_DIMENSIONS, HOURLY_USER, METRIC_KEY
from bytemeter.session import materialize, run_folder
from bytemeter.sources.serving import append_absent


def hour_metrics(archive: DataFrame, moment: datetime, dimensions=HOURLY_DIMENSIONS) -> DataFrame:
    """Metric rows of the UTC hour holding ``moment``, stamped with the hour start."""
    h = hour_of(moment)
    return byte_totals(hour_slice(archive, h), dimensions, instant(h))


def hour_breaches(metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Breach rows from the user rows of a metric result."""
    return quota_breaches(metrics.where(F.col("type") == HOURLY_USER), users)


@dataclass
class HourlyRun:
    """What a run computed (recomputed on use) and how many rows it appended.

    The counts are None for a plain append, which does not count its rows.
    """

    metrics: DataFrame
    breaches: DataFrame
    metrics_written: int | None
    breaches_written: int | None


def run_hourly(archive: DataFrame, users: DataFrame, moment: datetime,
               metric_table, breach_table, skip_written: bool = True) -> HourlyRun:
    """Roll up the archive hour holding ``moment`` and publish it.

    ``archive`` should be a partitioned archive scan so that only the hour's
    folders are read.  With ``skip_written`` (the default) rows whose key the
    targets already hold are not appended again: (timestamp, type, id) for
    metrics and (timestamp, email) for breaches, so a rerun adds nothing.
    Without it every row is appended, as a plain append does.
    """
    h = hour_of(moment)
    span = (instant(h), instant(h + timedelta(hours=1)))
    metrics = hour_metrics(archive, h).persist()
    try:
        breaches = hour_breaches(metrics, users)
        metric_table.ensure()
        breach_table.ensure()
        if skip_written:
            m = append_absent(metric_table, metrics, METRIC_KEY, span, keep_rows=True).count()
            b = append_absent(breach_table, breaches, BREACH_KEY, span, keep_rows=True).count()
        else:
            metric_table.append(metrics)
            breach_table.append(breaches)
            m = b = None
        fresh = hour_metrics(archive, h)
        return HourlyRun(fresh, hour_breaches(fresh, users), m, b)
    finally:
        metrics.unpersist()


def restate_hours(archive: DataFrame, added: DataFrame, users: DataFrame, metric_table, breach_table) -> DataFrame:
    """Restate the served metrics and breaches of every hour that newly archived rows fall into.

    ``archive`` is the whole archive with the ``added`` rows in it.  In both
    serving tables all rows stamped within a touched hour are replaced by what
    the hour's rows, old and new, say now; other hours are not read.  Rows
    without calendar values touch no hour.  Each table changes in one step and
    the metrics first, so after a failure the same call completes the job, and
    a repeated one changes nothing.  Returns the restated hours.
    """
    # Files have a known size, unlike a checkpoint, so Spark broadcasts these few rows instead of shuffling the archive by hour.
    touched = run_folder(added.sparkSession, "touched-hours")
    dated_rows(added).select(*CALENDAR_COLUMNS).distinct().write.parquet(touched)
    calendar = added.sparkSession.read.schema(added.select(*CALENDAR_COLUMNS).schema).parquet(touched)
    hours = calendar.select(hour_start_of_calendar().alias("timestamp"))
    metrics = materialize(archive_hour_totals(archive.join(calendar, list(CALENDAR_COLUMNS), "left_semi")))
    metric_table.replace_hours(metrics, hours)
    breach_table.replace_hours(hour_breaches(metrics, users), hours)
    return hours
