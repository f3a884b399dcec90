"""Message streams: the Kafka topic, or a folder where the topic was landed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.schemas import MESSAGE_SCHEMA

NO_FILE_AGE_LIMIT = "36500d"


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to ``topic``.

    A query without a checkpoint starts at the newest offsets ("latest") and
    reads nothing already in the topic; with a checkpoint it resumes after
    the last committed offsets, whatever ``starting_offsets`` says.  Extra
    options (``maxOffsetsPerTrigger``, ``minPartitions``...) pass through.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def landed_messages(spark: SparkSession, folder: str, file_filter: str | None = None,
                    max_files_per_trigger: int | None = None,
                    spread: int | None = None) -> DataFrame:
    """Stream message records landed as Parquet files in ``folder``.

    The files carry the Kafka source's columns, so every downstream query is
    the same as on the live topic.  ``file_filter`` restricts the files
    (a glob on the file name).  A checkpointed query resumes after the
    files it has already committed.  ``spread`` redistributes each
    micro-batch over that many tasks before parsing, for landings made of a
    few large files (on the Kafka source use ``minPartitions`` instead).

    A file is read however old its modification time is.  Files that every
    query on the landing has finished can be moved away while the queries run:
    see ``bytemeter.sources.retention``.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", NO_FILE_AGE_LIMIT)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = reader.parquet(folder)
    return messages.repartition(spread) if spread else messages


def newest_offsets(messages: DataFrame) -> DataFrame:
    """(topic, partition, start_after): the last offset of each queue partition.

    One row per queue partition, so the result stays small however large the
    topic grows.
    """
    return messages.groupBy("topic", "partition").agg(F.max("offset").alias("start_after"))


def after_offsets(messages: DataFrame, start_after: DataFrame) -> DataFrame:
    """Records after the given offset of their partition; unlisted partitions from their start.

    The offsets table has one row per queue partition and is broadcast.
    """
    return (messages.join(F.broadcast(start_after), ["topic", "partition"], "left")
                    .where(F.col("start_after").isNull() | (F.col("offset") > F.col("start_after")))
                    .select(*MESSAGE_SCHEMA.names))


def landed_messages_from_newest(spark: SparkSession, folder: str, checkpoint: str,
                                file_filter: str | None = None, **options) -> DataFrame:
    """A landed-topic stream that starts at the newest offsets, as a fresh Kafka query does.

    On the first start the newest offset of every queue partition is saved
    beside the query's checkpoint; the stream then yields only records after
    those offsets, so nothing already landed is read.  A restart with the
    same checkpoint reuses the saved offsets and resumes where it stopped.
    """
    marks = f"{checkpoint.rstrip('/')}/start_offsets"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(marks)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        landed = spark.read.schema(MESSAGE_SCHEMA)
        if file_filter:
            landed = landed.option("pathGlobFilter", file_filter)
        # Renamed when complete, so an interrupted first start leaves no half-written marks behind.
        written = f"{marks}-{uuid.uuid4().hex}"
        newest_offsets(landed.parquet(folder)).write.parquet(written)
        source = jvm.org.apache.hadoop.fs.Path(written)
        source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, hpath)
    return after_offsets(landed_messages(spark, folder, file_filter, **options),
                         spark.read.parquet(marks))
