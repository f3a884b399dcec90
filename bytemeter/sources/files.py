"""File operations of the session's Hadoop file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects; ``path`` may be written as a URL."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what a folder holds; none if there is no such folder."""
    fs, hpath = file_system(spark, folder)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a finished folder or file into place; its new parent folder is created if absent."""
    fs, source = file_system(spark, staged)
    place = file_system(spark, target)[1]
    fs.mkdirs(place.getParent())
    if not fs.rename(source, place):
        raise OSError(f"could not move {staged} to {target}")
