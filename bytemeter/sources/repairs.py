"""Repairing hours of an archive while a stream goes on writing to it.

A stream's archive is read through the commit log of its own files, which no
other job may change.  A repair therefore leaves the stream's files and log as
they are.  It is one folder beside them, with the new rows of the repaired
hours and the names of the files that these rows replace, and is published by
one rename.  Readers skip the replaced files.  What the stream writes later,
late events of a repaired hour included, is in files of new names and counts.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.schemas import CALENDAR_COLUMNS
from bytemeter.sources.files import names_in, publish

FILE = "archive_file"
REPAIR = "repair-"


def repairs_of(spark: SparkSession, root: str) -> list[str]:
    """Folders of the repairs published so far, oldest first."""
    folder = f"{root.rstrip('/')}/_repairs"
    return [f"{folder}/{name}" for name in names_in(spark, folder) if name.startswith(REPAIR)]


def _live_files(spark: SparkSession, root: str, repairs: list[str], schema) -> DataFrame:
    """All archive rows that no repair has replaced, with the ``FILE`` that holds them.

    A file is known by its four hour folders and its name, wherever the
    archive is mounted.
    """
    key = F.substring_index(F.col("_metadata.file_path"), "/", -1 - len(CALENDAR_COLUMNS))
    parts = [spark.read.schema(schema).parquet(folder).select("*", key.alias(FILE))
             for folder in [root, *(f"{repair}/rows" for repair in repairs)]]
    rows = reduce(DataFrame.union, parts)
    if repairs:
        lists = spark.read.schema(f"{FILE} string").parquet(*[f"{repair}/replaced" for repair in repairs])
        rows = rows.where(~F.col(FILE).isin([r[0] for r in lists.collect()]))
    return rows


def read_repaired(spark: SparkSession, root: str, schema) -> DataFrame:
    """The archive under ``root`` with all its repairs; the file names of repaired hours pass through the driver."""
    return _live_files(spark, root, repairs_of(spark, root), schema).drop(FILE)


def replace_hours(spark: SparkSession, root: str, within: Column, rows: DataFrame, schema) -> None:
    """Replace what the archive holds of some hours by ``rows``, and nothing else.

    ``within`` is a condition on the calendar columns that picks whole hours;
    rows outside of it are left out.  ``rows`` must state all that is archived
    of these hours at the time of the call, and may be read from the archive.
    One repair runs at a time; the stream need not stop.  The replaced files
    stay on disk.
    """
    repairs = repairs_of(spark, root)
    folder = f"{root.rstrip('/')}/_repairs"
    staged = f"{folder}/_staging-{uuid.uuid4().hex}"
    (_live_files(spark, root, repairs, schema).where(within).select(FILE).distinct()
     .coalesce(1).write.parquet(f"{staged}/replaced"))
    (rows.where(within).hint("rebalance", *CALENDAR_COLUMNS)
         .write.partitionBy(*CALENDAR_COLUMNS).parquet(f"{staged}/rows"))
    publish(spark, staged, f"{folder}/{REPAIR}{len(repairs):06d}")
