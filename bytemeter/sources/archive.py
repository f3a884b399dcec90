"""The hour-partitioned Parquet archive: scans, batch writes, compaction, repair."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from bytemeter.functions.calendar import hour_of
from bytemeter.operators.archive import hour_slice, in_hour
from bytemeter.schemas import ARCHIVE_SCHEMA, CALENDAR_COLUMNS
from bytemeter.session import run_folder
from bytemeter.sources.files import exists
from bytemeter.sources.repairs import read_repaired, repairs_of, replace_hours


def read_archive(spark: SparkSession, root: str, schema=ARCHIVE_SCHEMA) -> DataFrame:
    """The whole archive under ``root`` with partition discovery.

    The schema is given so that partition columns stay integers even when a
    folder holds only the default (null) partition.  An archive written by a
    stream is read through its commit log, so files of uncommitted batches
    are never seen, and hours repaired since are read as repaired.  A missing
    root raises ``PATH_NOT_FOUND``.
    """
    if repairs_of(spark, root):
        return read_repaired(spark, root, schema)
    return spark.read.schema(schema).parquet(root)


def _is_streamed(spark: SparkSession, root: str) -> bool:
    """Whether a stream has written the archive, so that its commit log says which files count."""
    return exists(spark, f"{root.rstrip('/')}/_spark_metadata")


def read_archive_hour(spark: SparkSession, root: str, moment: datetime,
                      schema=ARCHIVE_SCHEMA) -> DataFrame:
    """Rows of the UTC hour holding ``moment``, listing only that hour.

    An archive written by a stream is read through its commit log (so files
    of uncommitted batches stay hidden) and pruned to the hour there.  A
    batch-written archive is read from the hour's own folder with the root as
    base path, so a run never lists the other hours of a years-long archive.
    An hour without a folder is an empty result; a missing root is an error.
    """
    h = hour_of(moment)
    if not exists(spark, root) or _is_streamed(spark, root):
        return hour_slice(read_archive(spark, root, schema), h)
    folder = f"{root.rstrip('/')}/year={h.year}/month={h.month}/day={h.day}/hour={h.hour}"
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return hour_slice(spark.read.schema(schema).option("basePath", root).parquet(folder), h)


def write_archive(rows: DataFrame, root: str, mode: str = "append",
                  overwrite: str = "dynamic") -> None:
    """Write archive rows under ``root`` partitioned by year, month, day and hour.

    ``mode="overwrite"`` replaces only the hours present in ``rows`` when
    ``overwrite="dynamic"`` (the default) and the whole root when "static".
    A ``rebalance`` hint lets adaptive execution size the write tasks: a busy
    hour is split over several tasks and quiet hours are packed together,
    so files come out near the advisory partition size instead of one file
    per input split and hour.  A root that a stream writes is refused: its
    commit log would hide the new files and miss the replaced ones.
    """
    if _is_streamed(rows.sparkSession, root):
        raise ValueError(f"{root} is written by a stream; write to a separate root")
    (rows.hint("rebalance", *CALENDAR_COLUMNS)
         .write.mode(mode)
         .option("partitionOverwriteMode", overwrite)
         .partitionBy(*CALENDAR_COLUMNS)
         .parquet(root))


def compact_archive(spark: SparkSession, source_root: str, target_root: str,
                    mode: str = "overwrite", schema=ARCHIVE_SCHEMA) -> None:
    """Rewrite the archive at ``source_root`` into a separate root with fewer files.

    The source is left as it is: a stream archive's commit log would hide
    files that a batch job added to its own root, so the target must differ.
    Rewriting in dynamic overwrite mode replaces only the hours present.
    """
    if source_root.rstrip("/") == target_root.rstrip("/"):
        raise ValueError("compaction must write to a root separate from its source")
    write_archive(read_archive(spark, source_root, schema), target_root, mode=mode)


def repair_hour(spark: SparkSession, root: str, moment: datetime, schema=ARCHIVE_SCHEMA,
                target_root: str | None = None) -> None:
    """Replace the archive hour holding ``moment`` by its distinct rows.

    Used after a replayed batch doubled an hour.  In an archive that a stream
    writes, the hour is replaced beside the stream's own files (see
    ``bytemeter.sources.repairs``) and the stream may go on.  Otherwise the
    distinct rows are staged in the shared work folder first, because Spark
    cannot overwrite a partition it is still reading; then only that hour's
    partition is overwritten.  Every other hour is left untouched.

    With a ``target_root`` the archive stays as it is, and its copy there has
    the hour repaired.
    """
    if target_root:
        compact_archive(spark, root, target_root, schema=schema)
        root = target_root
    replace_in_archive(spark, root, in_hour(moment), read_archive_hour(spark, root, moment, schema).distinct(), schema)


def replace_in_archive(spark: SparkSession, root: str, within: Column, rows: DataFrame, schema=ARCHIVE_SCHEMA) -> None:
    """Replace the archive's hours that ``within`` picks by ``rows``, which may be read from the archive itself.

    ``within`` is a condition on the calendar columns; ``rows`` must hold rows
    of all those hours and of no other.
    """
    if _is_streamed(spark, root):
        return replace_hours(spark, root, within, rows, schema)
    staged = run_folder(spark, "replace-hours")
    rows.write.parquet(staged)
    write_archive(spark.read.schema(schema).parquet(staged), root, mode="overwrite")
