"""Erasing the subscribers of a departing corporate customer from everything that was stored of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.operators.keys import folded
from bytemeter.schemas import CALENDAR_COLUMNS, HOURLY_USER, WINDOW_USER
from bytemeter.session import materialize
from bytemeter.sources.archive import read_archive, replace_in_archive


def forget_ids(spark: SparkSession, archive_root: str, ids: DataFrame) -> None:
    """Set the archived ids that are among ``ids`` to null; antenna, app and bytes stay.

    ``ids`` has one column of distinct ids in lower case without outer spaces.
    Only hours that hold such an id are written anew; their names pass through
    the driver.
    """
    ids = ids.toDF("key").withColumn("known", F.lit(True))
    archive = read_archive(spark, archive_root).withColumn("key", folded("id"))
    hour = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in CALENDAR_COLUMNS])
    touched = [r[0] for r in archive.join(ids, "key", "left_semi").select(hour.alias("hour")).distinct().collect()]
    if touched:
        columns = [F.when(F.col("known").isNull(), F.col("id")).alias("id") if c == "id" else F.col(c)
                   for c in archive.columns if c != "key"]
        within = hour.isin(touched)
        replace_in_archive(spark, archive_root, within, archive.where(within).join(ids, "key", "left").select(*columns))


def erase_customer(spark: SparkSession, domain: str, archive_root: str, user_table, metric_tables: Sequence, breach_table) -> None:
    """Erase the subscribers whose email is at ``domain``, and all subscriber rows that share an id with one of them.

    Their archived events lose the id and keep the rest, so antenna and app
    totals stay as they were.  Their rows leave the metric tables, the breach
    table and, last, the subscriber table: after a failure the same call
    completes the job, and a repeated one changes nothing.  Ids and emails are
    compared in lower case without outer spaces.
    """
    users = user_table.read().select(folded("id").alias("id"), folded("email").alias("email"))
    leaving = materialize(users.where(F.endswith("email", F.lit(f"@{domain.lower()}"))).distinct())
    ids = leaving.where("id is not null").select("id").distinct()
    emails = materialize(users.join(ids, "id", "left_semi").union(leaving).where("email is not null").select("email").distinct())

    forget_ids(spark, archive_root, ids)
    for table in metric_tables:
        table.delete(ids, "id", f"type IN ('{HOURLY_USER}', '{WINDOW_USER}')")
    breach_table.delete(emails, "email")
    # Rows that share an id go before those that tell which ids leave.
    user_table.delete(ids, "id")
    user_table.delete(leaving.select("email").distinct(), "email")
