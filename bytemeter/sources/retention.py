"""Clearing landed message files away once every query on the landing has finished with them.

Several queries may stream one landing, each at its own pace, and a file that
is moved before the slowest has committed it is lost to that query.  What a
query has committed is read from its checkpoint: the last committed batch
names the source log entries up to which files are done.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from bytemeter.sources.files import exists, names_in, publish


def finished_files(spark: SparkSession, checkpoint: str) -> set[str]:
    """URLs of the landed files that a query has read in committed batches."""
    batches = [int(name) for name in names_in(spark, f"{checkpoint}/commits") if name.isdigit()]
    if not batches:
        return set()
    offsets = spark.read.text(f"{checkpoint}/offsets/{max(batches)}").select(
        F.get_json_object("value", "$.logOffset").cast("long").alias("upto"))
    upto = offsets.agg(F.max("upto")).first()[0]
    entry = F.from_json("value", "path string, batchId long")
    read = spark.read.text(f"{checkpoint}/sources/0").where(F.col("value").startswith("{")).select(entry.alias("file"))
    return {r[0] for r in read.where(F.col("file.batchId") <= F.lit(upto)).select("file.path").distinct().collect()}


def move_finished_files(spark: SparkSession, checkpoints: list[str], store: str) -> list[str]:
    """Move the landed files that all queries have finished to the folder ``store``; returns their names.

    ``checkpoints`` must name every query that reads the landing; one that has
    not committed anything yet keeps all files in place.  The queries may run
    meanwhile.  Files keep their content and name.  The list of files passes
    through the driver, as it does in each query.
    """
    seen = Counter(path for checkpoint in checkpoints for path in finished_files(spark, checkpoint.rstrip("/")))
    moved = []
    for path in sorted(path for path, queries in seen.items() if queries == len(checkpoints)):
        url = spark.sparkContext._jvm.java.net.URI(path)
        source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(url).toString()
        if exists(spark, source):
            moved.append(source.rpartition("/")[2])
            publish(spark, source, f"{store.rstrip('/')}/{moved[-1]}")
    return moved
