"""Quota breach join: subscribers whose usage in an hour exceeds their quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usage_over_quota(user_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Pair each usage row with every subscriber row of its id where usage > quota, as (timestamp, id, email, quota, usage).

    ``user_totals`` has (timestamp, id, value); ``users`` has (id, email, quota).
    The comparison is strict, ids match exactly, and nulls in id, usage or
    quota never qualify.  A subscriber stored twice yields two rows, as the
    inner join says.  The join is an equi-join on id with the inequality as a
    residual; the planner broadcasts the subscriber side only while AQE
    measures it below the broadcast threshold, and shuffles otherwise.
    """
    usage = user_totals.select("timestamp", "id", F.col("value").alias("usage"))
    quota = users.select("id", "email", "quota")
    return (usage.join(quota, (usage.id == quota.id) & (usage.usage > quota.quota), "inner")
                 .select(usage.timestamp, usage.id, quota.email, quota.quota, usage.usage))


def quota_breaches(user_totals: DataFrame, users: DataFrame) -> DataFrame:
    """Breach rows: what :func:`usage_over_quota` finds, in the breach table's shape."""
    return usage_over_quota(user_totals, users).select("email", "usage", "quota", "timestamp")
