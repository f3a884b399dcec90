"""UTC calendar arithmetic that does not depend on the session time zone.

Spark's ``year``/``hour``/``date_trunc`` follow ``spark.sql.session.timeZone``;
the archive layout and the hourly grain are defined in UTC, so the parts are
computed from epoch microseconds with exact integer arithmetic instead.  This
also keeps far-future instants (a millisecond epoch read as seconds lands in
the year ~56,000) exact, which double-based ``floor`` would not.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(us: Column, step: int) -> Column:
    return us - F.pmod(us, F.lit(step))


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch, exact for any representable instant."""
    return F.unix_micros(_col(ts))


def calendar_parts(ts) -> list[Column]:
    """UTC year, month, day of month and hour (0-23) of a timestamp, as ints.

    A null time gives null in all four.
    """
    us = epoch_micros(ts)
    day_number = (_floor_to(us, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    date = F.date_from_unix_date(day_number)
    hour = (F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        hour.alias("hour"),
    ]


def hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(_floor_to(epoch_micros(ts), MICROS_PER_HOUR))


def window_start(ts, length_micros: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``length_micros`` holding ``ts``."""
    return F.timestamp_micros(_floor_to(epoch_micros(ts), length_micros))


def hour_start_of_calendar(year="year", month="month", day="day", hour="hour") -> Column:
    """UTC hour start rebuilt from archive calendar columns; null if any is null."""
    days = F.unix_date(F.make_date(_col(year), _col(month), _col(day))).cast("long")
    return F.timestamp_micros((days * 24 + _col(hour).cast("long")) * F.lit(MICROS_PER_HOUR))


def hour_of(moment: datetime) -> datetime:
    """The UTC hour holding ``moment``; minutes and seconds play no part.

    A naive datetime is taken to be in UTC.
    """
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def instant(moment: datetime) -> Column:
    """A timestamp literal for ``moment`` that is exact in any session time zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
