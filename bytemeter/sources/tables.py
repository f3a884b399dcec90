"""Reading the workload's tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where the table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root`` (a ``<name>.parquet`` file or folder)."""
    return spark.read.parquet(table_path(root, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a plain file, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def landing_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream a landed table from.

    A streaming file source watches a folder; when the table is a single
    file the folder is its parent and the filter names the file.
    """
    path = table_path(root, name)
    if is_file(spark, path):
        folder, _, file_name = path.rpartition("/")
        return folder, file_name
    return path, None


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    Decoding JSON payloads is CPU-bound; a landed topic stored as one large
    row group would otherwise be parsed by a single task.  Large inputs
    already have many splits and are returned unchanged, so no shuffle is
    added where it is not needed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
