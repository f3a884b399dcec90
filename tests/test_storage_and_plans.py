"""Archive layout, serving-table appends and physical plans (made-up rows)."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bytemeter.plans import catalog
from bytemeter.plans.hourly import run_hourly
from bytemeter.schemas import ARCHIVE_SCHEMA, BREACH_SCHEMA, METRIC_KEY, METRIC_SCHEMA, USER_SCHEMA
from bytemeter.sources.archive import (
    compact_archive, read_archive, read_archive_hour, repair_hour, write_archive,
)
from bytemeter.sources.serving import PathTable, append_absent, rows_absent_from, seed_if_empty

H = datetime(2024, 1, 9, 19, tzinfo=timezone.utc)
ROWS = [("a", "ant-1", 10, "p", 2024, 1, 9, 19), ("a", "ant-1", 10, "p", 2024, 1, 9, 19),
        ("b", "ant-2", 5, "q", 2024, 1, 9, 20), ("c", None, None, None, None, None, None, None)]


def _archive(spark, scratch):
    write_archive(spark.createDataFrame(ROWS, ARCHIVE_SCHEMA), f"{scratch}/archive")
    return f"{scratch}/archive"


def test_hour_scan_prunes_partitions(spark, scratch):
    root = _archive(spark, scratch)
    scan = read_archive_hour(spark, root, H.replace(minute=7, second=3))
    assert scan.count() == 2
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert read_archive_hour(spark, root, datetime(2024, 1, 9, 3, tzinfo=timezone.utc)).count() == 0
    listed = scan._jdf.queryExecution().optimizedPlan().toString()
    assert "hour=20" not in listed


def test_hour_scan_of_a_batch_archive_sees_files_added_to_the_hour(spark, scratch):
    root = _archive(spark, scratch)
    stray = spark.createDataFrame([("stray", "ant-1", 1, "p", 2024, 1, 9, 19)], ARCHIVE_SCHEMA)
    stray.drop("year", "month", "day", "hour").write.mode("append").parquet(
        f"{root}/year=2024/month=1/day=9/hour=19")
    assert read_archive_hour(spark, root, H).where("id = 'stray'").count() == 1


def test_missing_archive_root(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_archive(spark, f"{scratch}/nowhere").count()


def test_repair_hour_and_dynamic_overwrite(spark, scratch):
    root = _archive(spark, scratch)
    repair_hour(spark, root, H)
    rows = sorted(tuple(r) for r in read_archive(spark, root).collect())
    assert len(rows) == 3
    write_archive(spark.createDataFrame([("z", "ant-9", 1, "p", 2024, 1, 9, 20)], ARCHIVE_SCHEMA),
                  root, mode="overwrite")
    assert sorted(r.id for r in read_archive(spark, root).collect()) == ["a", "c", "z"]
    write_archive(spark.createDataFrame([("y", "ant-9", 1, "p", 2024, 1, 9, 21)], ARCHIVE_SCHEMA),
                  root, mode="overwrite", overwrite="static")
    assert [r.id for r in read_archive(spark, root).collect()] == ["y"]


def test_compaction_keeps_every_row(spark, scratch):
    root = _archive(spark, scratch)
    compact_archive(spark, root, f"{scratch}/compact")
    assert sorted(map(tuple, read_archive(spark, f"{scratch}/compact").collect())) == \
        sorted(map(tuple, read_archive(spark, root).collect()))
    with pytest.raises(ValueError):
        compact_archive(spark, root, root)


def test_append_absent_is_idempotent(spark, scratch):
    table = PathTable(spark, f"{scratch}/metrics", METRIC_SCHEMA).ensure()
    ts = F.lit(0).cast("timestamp")
    new = spark.createDataFrame([("a", 1, "t"), (None, 2, "t"), (None, 3, "t")],
                                "id string, value long, type string").withColumn("timestamp", ts)
    assert append_absent(table, new, METRIC_KEY, keep_rows=True).count() == 3
    assert append_absent(table, new, METRIC_KEY, keep_rows=True).count() == 0
    append_absent(table, new, METRIC_KEY)
    assert table.read().count() == 3


def test_failed_append_publishes_nothing(spark, scratch):
    table = PathTable(spark, f"{scratch}/metrics", METRIC_SCHEMA).ensure()
    rows = spark.range(40).select(F.lit(0).cast("timestamp").alias("timestamp"),
                                  F.col("id").cast("string").alias("id"),
                                  F.col("id").alias("value"), F.lit("t").alias("type")).repartition(4)
    # A made-up failure in one write task while the others succeed.
    broken = rows.withColumn("value", F.when(F.col("value") == 33, F.raise_error(F.lit("boom")))
                             .otherwise(F.col("value")))
    with pytest.raises(Exception, match="boom"):
        table.append(broken)
    assert table.read().count() == 0
    table.append(rows)
    assert table.read().count() == 40


def test_seed_only_into_an_empty_table(spark, scratch):
    table = PathTable(spark, f"{scratch}/users", USER_SCHEMA).ensure()
    rows = spark.createDataFrame([("a", "A", "a@x", 1), ("a", "A", "a@x", 1), (None, None, None, None)],
                                 USER_SCHEMA)
    assert seed_if_empty(table, rows) is True
    assert seed_if_empty(table, rows) is False
    assert table.read().count() == 3


def test_hourly_rerun_writes_nothing_new(spark, scratch):
    archive = read_archive(spark, _archive(spark, scratch))
    users = spark.createDataFrame([("a", "A", "a@x", 5), ("a", "A", "a@x", 5)], USER_SCHEMA)
    metrics = PathTable(spark, f"{scratch}/hourly", METRIC_SCHEMA)
    breaches = PathTable(spark, f"{scratch}/breaches", BREACH_SCHEMA)
    first = run_hourly(archive, users, H, metrics, breaches)
    second = run_hourly(archive, users, H, metrics, breaches)
    assert (first.metrics_written, first.breaches_written) == (3, 2)
    assert (second.metrics_written, second.breaches_written) == (0, 0)
    assert breaches.read().count() == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_existing_keys_are_shuffled_once_and_null_matches_null(spark):
    existing = spark.createDataFrame([(H, "a", 1, "t"), (H, None, 1, "t"), (None, "a", 1, None), (H, "a", 2, "t")], METRIC_SCHEMA)
    new = spark.createDataFrame([(H, "a", 3, "t"), (H, None, 3, "t"), (None, "a", 3, None), (None, None, 3, None), (H, "b", 3, "t"), (H, "b", 4, "t")],
                                METRIC_SCHEMA)
    absent = rows_absent_from(new.hint("merge"), existing, METRIC_KEY)
    assert sorted((r["id"] or "", r["value"]) for r in absent.collect()) == [("", 3), ("b", 3), ("b", 4)]
    assert _plan(rows_absent_from(new.hint("merge"), existing, METRIC_KEY)).count("Exchange hashpartitioning") == 2


def test_plans_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for query in (catalog.quota_breaches_all_hours, catalog.parse_device_messages,
                  catalog.late_event_audit, catalog.hourly_served_reconciliation):
        plan = _plan(query(spark, root))
        for slow in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert slow not in plan, (query.__name__, slow)


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(catalog.hourly_user_bytes(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<id:string,bytes:bigint,year:int,month:int,day:int,hour:int>" in plan
    assert "PushedFilters: [IsNotNull(year)" in plan


def test_lateness_plan_broadcasts_only_the_hourly_watermarks(spark, data_dir):
    plan = catalog.late_event_audit(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1
    broadcast_side = plan[plan.index("BroadcastExchange"):]
    assert "HashAggregate" in broadcast_side and "max(" in broadcast_side
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_hour_report_scans_once(spark, data_dir):
    plan = _plan(catalog.hourly_metrics(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1
