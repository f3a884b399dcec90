"""Correcting what was written: streamed archives, served hours, repeated deliveries, landed files."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from bytemeter.functions.payload import decode_events
from bytemeter.operators.archive import in_hour, to_archive_rows
from bytemeter.operators.lateness import batch_totals, emitted_windows
from bytemeter.operators.messages import distinct_records
from bytemeter.plans.accounting import account_for_records
from bytemeter.plans.hourly import restate_hours
from bytemeter.schemas import ARCHIVE_SCHEMA, BREACH_SCHEMA, MESSAGE_SCHEMA, METRIC_SCHEMA, QUARANTINE_SCHEMA, USER_SCHEMA
from bytemeter.sources.archive import read_archive, read_archive_hour, repair_hour
from bytemeter.sources.messages import landed_messages
from bytemeter.sources.repairs import replace_hours
from bytemeter.sources.retention import move_finished_files
from bytemeter.sources.serving import PathTable
from bytemeter.sources.tables import read_table
from bytemeter.streaming.metering import start_archiving, start_metering

HOUR = datetime(2026, 3, 2, 1, tzinfo=timezone.utc)


def _messages(spark, rows):
    """Made-up messages (offset, hour, bytes) of one subscriber."""
    payload = '{{"timestamp": "2026-03-02T{:02d}:10:00Z", "id": "u", "antenna_id": "a", "bytes": {}, "app": "x"}}'
    return spark.createDataFrame([(None, bytearray(payload.format(h, size).encode()), "devices", 0, offset,
                                   datetime(2026, 3, 2, h, 11, tzinfo=timezone.utc)) for offset, h, size in rows], MESSAGE_SCHEMA)


def _stream(spark, scratch, rows):
    _messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    start_archiving(landed_messages(spark, f"{scratch}/topic"), f"{scratch}/archive", f"{scratch}/checkpoint",
                    {"availableNow": True}).awaitTermination()


def _sizes(archive):
    return sorted((r.hour, r["bytes"]) for r in archive.collect())


def test_a_streamed_archive_is_repaired_while_the_stream_goes_on(spark, scratch):
    first = [(1, 1, 5), (1, 1, 5), (2, 1, 5), (3, 2, 7), (3, 2, 7)]  # a record landed twice, and one sent again
    _stream(spark, scratch, first)
    root = f"{scratch}/archive"
    log = sorted(os.listdir(f"{root}/_spark_metadata"))
    rebuilt = to_archive_rows(decode_events(distinct_records(_messages(spark, first))))
    replace_hours(spark, root, in_hour(HOUR), rebuilt, ARCHIVE_SCHEMA)
    assert _sizes(read_archive(spark, root)) == [(1, 5), (1, 5), (2, 7), (2, 7)]
    assert sorted(os.listdir(f"{root}/_spark_metadata")) == log

    _stream(spark, scratch, [(4, 1, 9), (4, 1, 9), (5, 3, 1)])  # late for the repaired hour
    assert _sizes(read_archive(spark, root)) == [(1, 5), (1, 5), (1, 9), (1, 9), (2, 7), (2, 7), (3, 1)]
    repair_hour(spark, root, HOUR)  # replaces the first repair and the stream's later file
    assert _sizes(read_archive_hour(spark, root, HOUR)) == [(1, 5), (1, 9)]
    assert _sizes(read_archive(spark, root)) == [(1, 5), (1, 9), (2, 7), (2, 7), (3, 1)]


def test_a_repair_that_fails_leaves_the_archive_as_it_was(spark, scratch):
    _stream(spark, scratch, [(1, 1, 5), (2, 1, 6)])
    rows = read_archive(spark, f"{scratch}/archive")
    failing = rows.withColumn("bytes", F.when(F.col("bytes") == 6, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("bytes")))
    with pytest.raises(Exception, match="stop"):
        replace_hours(spark, f"{scratch}/archive", in_hour(HOUR), failing, ARCHIVE_SCHEMA)
    assert _sizes(read_archive(spark, f"{scratch}/archive")) == [(1, 5), (1, 6)]


def _table(spark, path, schema, *commits):
    table = PathTable(spark, path, schema).ensure()
    for rows in commits:
        table.append(spark.createDataFrame(rows, schema))
    return table


def test_restating_hours_replaces_them_in_both_tables_and_nothing_else(spark, scratch):
    at = lambda h, m=0: datetime(2026, 3, 2, h, m, tzinfo=timezone.utc)
    metrics = _table(spark, f"{scratch}/metrics", METRIC_SCHEMA, [(at(1), "u", 1, "user_bytes_total"), (at(1, 59), "gone", 1, "x")],
                     [(at(2), "u", 2, "user_bytes_total")] * 2 + [(None, "u", 3, "user_bytes_total")])
    breaches = _table(spark, f"{scratch}/breaches", BREACH_SCHEMA, [("old", 1, 1, at(1, 30)), ("kept", 1, 1, at(2))])
    users = spark.createDataFrame([("u", "n", "e", 10)], USER_SCHEMA)
    archive = to_archive_rows(decode_events(_messages(spark, [(1, 1, 5), (2, 1, 6), (3, 2, 50)])))
    untimed = spark.createDataFrame([("u", "a", 1, "x", None, None, None, None)], ARCHIVE_SCHEMA)
    added = archive.where("bytes = 6").union(untimed)
    plain = lambda table: sorted(map(repr, table.read().collect()))
    for _ in range(2):
        restate_hours(archive.union(untimed), added, users, metrics, breaches)
        assert sorted((r.type, r.id, r.value) for r in metrics.read().collect()) == [
            ("antenna_bytes_total", "a", 11), ("app_bytes_total", "x", 11), ("user_bytes_total", "u", 2), ("user_bytes_total", "u", 2),
            ("user_bytes_total", "u", 3), ("user_bytes_total", "u", 11)]
        assert sorted((r.email, r.usage) for r in breaches.read().collect()) == [("e", 11), ("kept", 1)]
    before = plain(metrics)
    failing = metrics.read().withColumn("value", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        metrics.replace_hours(failing, spark.createDataFrame([(at(1),)], "timestamp timestamp"))
    assert plain(metrics) == before


def test_restated_hours_have_a_known_size_so_the_archive_is_not_shuffled_by_hour(spark, scratch):
    archive = to_archive_rows(decode_events(_messages(spark, [(1, 1, 5), (2, 1, 6), (3, 2, 50)])))
    hours = restate_hours(archive, archive, spark.createDataFrame([("u", "n", "e", 10)], USER_SCHEMA),
                          _table(spark, f"{scratch}/metrics", METRIC_SCHEMA), _table(spark, f"{scratch}/breaches", BREACH_SCHEMA))
    assert hours.count() == 2 and "BroadcastHashJoin" in hours.join(hours.toDF("timestamp"), "timestamp", "left_semi")._jdf.queryExecution(
        ).sparkPlan().toString()


def test_a_delivery_counts_once_whatever_the_table_holds(spark, scratch):
    table = PathTable(spark, f"{scratch}/table", spark.range(1).schema).ensure()
    table.append(spark.range(3))
    assert table.append_once(spark.range(3), "metrics-0") and not table.append_once(spark.range(3), "metrics-0")
    assert table.append_once(spark.range(3), "other/query-0") and table.read().count() == 9
    table.replace(table.read().distinct())
    assert not table.append_once(spark.range(3), "metrics-0") and table.read().count() == 3
    assert spark.read.parquet(f"{scratch}/table").count() == 9  # readers of the folder itself do not fail


def test_files_leave_the_landing_only_when_all_queries_have_finished_them(spark, scratch):
    table = PathTable(spark, f"{scratch}/metrics", METRIC_SCHEMA)
    run = lambda: start_metering(landed_messages(spark, f"{scratch}/topic", max_files_per_trigger=1), table, f"{scratch}/archive",
                                 f"{scratch}/job", {"availableNow": True}, deliver_as="metrics").wait()
    both = [f"{scratch}/job/metrics", f"{scratch}/job/archive"]
    land = lambda h: _messages(spark, [(h, h, 10)]).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    for hour in range(4):
        land(hour)
    run()
    assert move_finished_files(spark, [*both, f"{scratch}/job/quarantine"], f"{scratch}/store") == []
    assert len(move_finished_files(spark, both, f"{scratch}/store")) == 4
    land(4)
    land(5)
    run()
    assert len(move_finished_files(spark, both, f"{scratch}/store")) == 2 and move_finished_files(spark, both, f"{scratch}/store") == []
    assert spark.read.parquet(f"{scratch}/store").count() == 6
    assert _sizes(read_archive(spark, f"{scratch}/archive")) == [(h, 10) for h in range(6)]
    users = table.read().where("type = 'user_total_bytes'")
    assert users.agg(F.sum("value")).first()[0] == 50  # the last window is still open


def test_every_record_is_accounted_for(spark, scratch, data_dir):
    messages = read_table(spark, os.path.join(data_dir, "sf0.01"), "device_messages")
    table = PathTable(spark, f"{scratch}/metrics", METRIC_SCHEMA).ensure()
    fates = account_for_records(messages, table, f"{scratch}/quarantine", 24 * 3_600_000_000).groupBy("outcome").agg(
        F.sum("records").alias("records"), F.sum("bytes").alias("bytes")).collect()
    fates = {r.outcome: r for r in fates}
    assert sum(r.records for r in fates.values()) == messages.count() and {"served", "dropped", "clock_ahead"} <= set(fates)
    assert {r[0] for r in table.read().groupBy("type").agg(F.sum("value").alias("n")).select("n").collect()} == {fates["served"].bytes}
    aside = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{scratch}/quarantine").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in aside} == {k: r.records for k, r in fates.items() if k not in ("served", "dropped", "open")}


def test_late_windows_are_found_from_one_scan(spark, data_dir):
    events = decode_events(read_table(spark, os.path.join(data_dir, "sf0.001"), "device_messages"), "timestamp")
    plan = batch_totals(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "FileScan" not in emitted_windows(batch_totals(events, (("user_total_bytes", "id"),)).checkpoint())._jdf.queryExecution(
        ).executedPlan().toString()
