"""What a restart, a repair and a failed rewrite leave behind."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bytemeter.schemas import MESSAGE_SCHEMA
from bytemeter.sources import archive
from bytemeter.sources.messages import landed_messages
from bytemeter.sources.serving import PathTable
from bytemeter.streaming.metering import start_archiving


def _land(spark, folder, name, ids, days_old=0):
    """Made-up messages, landed as one file with the given age."""
    rows = [(None, bytearray(f'{{"timestamp": "2026-03-02T0{i % 2}:10:00Z", "id": "u{i}", "antenna_id": "a", '
                             f'"bytes": {i}, "app": "x"}}', "utf8"), "devices", 0, i, datetime(2026, 3, 2)) for i in ids]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet"))
    os.link(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")
    when = time.time() - days_old * 86400
    os.utime(f"{folder}/{name}.parquet", (when, when))


def _archive(spark, folder, scratch):
    start_archiving(landed_messages(spark, folder), f"{scratch}/archive", f"{scratch}/checkpoint",
                    trigger={"availableNow": True}).awaitTermination()
    return archive.read_archive(spark, f"{scratch}/archive")


def test_old_file_that_lands_late_is_archived_once_and_an_hour_is_repaired_in_a_copy(spark, scratch):
    folder = f"{scratch}/topic"
    _land(spark, folder, "first", [1, 2, 3, 3])
    assert _archive(spark, folder, scratch).count() == 4
    _land(spark, folder, "late", [4, 5], days_old=30)
    assert sorted(r["bytes"] for r in _archive(spark, folder, scratch).collect()) == [1, 2, 3, 3, 4, 5]

    root, hour = f"{scratch}/archive", datetime(2026, 3, 2, 1)
    archive.repair_hour(spark, root, hour, target_root=f"{scratch}/repaired")
    assert sorted(r["bytes"] for r in archive.read_archive(spark, f"{scratch}/repaired").collect()) == [1, 2, 3, 4, 5]
    assert archive.read_archive(spark, root).count() == 6


def test_a_replace_that_fails_leaves_the_old_rows(spark, scratch):
    table = PathTable(spark, f"{scratch}/table", spark.range(1).schema).ensure()
    table.append(spark.range(10))
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        table.replace(failing)
    assert table.read().count() == 10
    table.replace(table.read().where("id < 4"))
    table.append(spark.range(100, 101))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 100]
