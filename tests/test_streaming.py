"""Real Structured Streaming runs over landed message files (made-up events)."""

import glob
import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from bytemeter.functions.payload import decode_events
from bytemeter.operators import lateness
from bytemeter.operators.metrics import byte_totals, closed_windows
from bytemeter.schemas import MESSAGE_SCHEMA, METRIC_SCHEMA, WATERMARK_MICROS, WINDOW_DIMENSIONS
from bytemeter.sources.archive import read_archive, read_archive_hour
from bytemeter.sources.messages import landed_messages
from bytemeter.sources.serving import PathTable
from bytemeter.streaming.metering import MeteringJob, start_archiving, start_metering, start_window_metrics

ONE_BATCH = {"availableNow": True}
T0 = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)


def _land(spark, folder, events, broker=None, start_offset=0):
    rows = []
    for i, (t, user, n) in enumerate(events):
        payload = json.dumps({"timestamp": None if t is None else t.strftime("%Y-%m-%dT%H:%M:%SZ"),
                              "id": user, "antenna_id": "ant-1", "bytes": n, "app": "view"})
        rows.append((None, bytearray(payload.encode()), "devices", 0, start_offset + i, broker or t or T0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def _user_windows(table):
    return sorted((r.timestamp.astimezone(timezone.utc).strftime("%H:%M"), r.value)
                  for r in table.read().where("type = 'user_total_bytes'").collect())


def test_late_data_steps(spark, scratch):
    steps = [
        [(T0, "u", 1), (T0 + timedelta(minutes=4, seconds=59), "u", 2), (T0 + timedelta(minutes=5), "u", 4)],
        [(T0 + timedelta(minutes=1), "u", 8)],
        [(T0 + timedelta(minutes=6), "u", 16)],
        [(T0 + timedelta(minutes=2), "u", 32)],
        [(T0 + timedelta(minutes=11), "u", 64)],
    ]
    table = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA).ensure()
    emitted = []
    offset = 0
    for events in steps:
        _land(spark, f"{scratch}/landing", events, start_offset=offset)
        offset += len(events)
        start_window_metrics(landed_messages(spark, f"{scratch}/landing"), table,
                             f"{scratch}/checkpoint", ONE_BATCH).awaitTermination()
        emitted.append(_user_windows(table))
    assert emitted[0] == [] and emitted[1] == []
    assert emitted[2] == [("10:00", 11)]
    assert emitted[3] == [("10:00", 11)]
    assert emitted[4] == [("10:00", 11), ("10:05", 20)]


def test_hour_by_hour_rule_matches_a_real_stream(spark, scratch):
    hours = [T0 + timedelta(hours=h) for h in range(4)]
    batches = [
        [(hours[0] + timedelta(minutes=10), "a", 1), (hours[0] + timedelta(minutes=58), "b", 2)],
        [(hours[0] + timedelta(minutes=56), "a", 4), (hours[1] + timedelta(minutes=30), "a", 8),
         (None, "c", 100)],
        [(hours[1] + timedelta(minutes=20), "b", 16), (hours[1] + timedelta(minutes=31), "b", 32),
         (hours[2] + timedelta(minutes=5), "a", 64)],
        [(hours[2] + timedelta(minutes=1), "c", 128), (hours[3] + timedelta(minutes=20), "c", 256)],
    ]
    table = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA).ensure()
    offset = 0
    for h, events in zip(hours, batches):
        _land(spark, f"{scratch}/landing", events, broker=h + timedelta(minutes=59), start_offset=offset)
        offset += len(events)
        start_window_metrics(landed_messages(spark, f"{scratch}/landing"), table,
                             f"{scratch}/checkpoint", ONE_BATCH).awaitTermination()
    streamed = sorted(tuple(r) for r in table.read().collect())

    messages = spark.read.parquet(f"{scratch}/landing")
    audit = lateness.lateness_status(decode_events(messages, "timestamp", "partition", "offset"))
    counted = audit.where(F.col("status").isin("on_time", "late"))
    rule = closed_windows(byte_totals(counted, WINDOW_DIMENSIONS, F.col("window_start"),
                                      F.unix_micros("timestamp")),
                          WATERMARK_MICROS)
    assert streamed == sorted(tuple(r) for r in rule.select(*METRIC_SCHEMA.names).collect())
    statuses = {r.status for r in audit.collect()}
    assert statuses == {"dropped", "late", "no_time", "on_time"}


def test_archive_keeps_late_and_timeless_events(spark, scratch):
    _land(spark, f"{scratch}/landing", [(T0, "a", 1), (None, "b", 2), (T0 - timedelta(days=2), "c", 3)])
    start_archiving(landed_messages(spark, f"{scratch}/landing"), f"{scratch}/archive",
                    f"{scratch}/checkpoint", ONE_BATCH).awaitTermination()
    rows = sorted((r.id, r.year, r.hour) for r in read_archive(spark, f"{scratch}/archive").collect())
    assert rows == [("a", 2024, 10), ("b", None, None), ("c", 2023, 10)]
    assert glob.glob(f"{scratch}/archive/year=__HIVE_DEFAULT_PARTITION__")
    assert os.path.isdir(f"{scratch}/archive/_spark_metadata")
    # A file the stream never committed (made up here) stays invisible to the hour scan.
    hour_folder = glob.glob(f"{scratch}/archive/year=2024/month=1/day=1/hour=10")[0]
    spark.createDataFrame([("stray", "ant-1", 1, "p")], "id string, antenna_id string, bytes long, app string") \
        .write.mode("append").parquet(hour_folder)
    assert [r.id for r in read_archive_hour(spark, f"{scratch}/archive", T0).collect()] == ["a"]


def test_restart_resumes_without_repeating(spark, scratch):
    table = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA).ensure()
    first = [(T0 + timedelta(minutes=m), "a", 1) for m in range(0, 30, 3)]
    second = [(T0 + timedelta(minutes=m), "a", 1) for m in range(30, 60, 3)]
    for i, events in enumerate((first, second)):
        _land(spark, f"{scratch}/landing", events, start_offset=100 * i)
        start_metering(landed_messages(spark, f"{scratch}/landing"), table, f"{scratch}/archive",
                       f"{scratch}/checkpoint", ONE_BATCH).wait()
    windows = table.read().where("type = 'user_total_bytes'").collect()
    assert len(windows) == len({r.timestamp for r in windows}) == 11
    assert sum(r.value for r in windows) == 19
    assert read_archive(spark, f"{scratch}/archive").count() == 20


def test_failed_query_stops_the_job(spark, scratch):
    _land(spark, f"{scratch}/landing", [(T0, "a", 1), (T0 + timedelta(minutes=20), "a", 1)])

    class Broken:
        def ensure(self):
            return self

        def read(self):
            raise RuntimeError("metric store unavailable")

        def append(self, rows):
            raise RuntimeError("metric store unavailable")

    job = start_metering(landed_messages(spark, f"{scratch}/landing"), Broken(), f"{scratch}/archive",
                         f"{scratch}/checkpoint")
    assert isinstance(job, MeteringJob)
    with pytest.raises(Exception, match="metric store unavailable"):
        job.wait(timeout_seconds=120)
    assert not any(q.isActive for q in job.queries.values())


def test_fresh_query_starts_at_the_newest_offsets(spark, scratch):
    from bytemeter.sources.messages import landed_messages_from_newest
    _land(spark, f"{scratch}/landing", [(T0, "old", 1), (T0, "old", 2)])

    def run():
        stream = landed_messages_from_newest(spark, f"{scratch}/landing", f"{scratch}/checkpoint")
        (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint")
               .trigger(availableNow=True).start(f"{scratch}/read")).awaitTermination()
        return sorted(r.offset for r in spark.read.parquet(f"{scratch}/read").collect())

    assert run() == []
    _land(spark, f"{scratch}/landing", [(T0, "new", 3)], start_offset=2)
    assert run() == [2]
    _land(spark, f"{scratch}/landing", [(T0, "newer", 4)], start_offset=3)
    assert run() == [2, 3]


def test_quarantine_runs_beside_metering(spark, scratch):
    from bytemeter.schemas import QUARANTINE_SCHEMA
    _land(spark, f"{scratch}/landing", [(T0, "a", 1), (None, "b", 2), (T0 + timedelta(minutes=9), "c", None)])
    table = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA).ensure()
    job = start_metering(landed_messages(spark, f"{scratch}/landing"), table, f"{scratch}/archive",
                         f"{scratch}/checkpoint", ONE_BATCH, quarantine_root=f"{scratch}/quarantine")
    job.wait()
    reasons = sorted((r.offset, r.reason) for r in
                     spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{scratch}/quarantine").collect())
    assert reasons == [(1, "no_time"), (2, "no_bytes")]
    assert read_archive(spark, f"{scratch}/archive").count() == 3


def test_replayed_batch_appends_nothing(spark, scratch):
    from bytemeter.streaming.metering import append_windows_once
    table = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA).ensure()
    batch = spark.createDataFrame([("a", 5, "user_total_bytes"), (None, None, "app_total_bytes")],
                                  "id string, value long, type string") \
        .withColumn("timestamp", F.timestamp_micros(F.lit(1_704_103_200_000_000)))
    write = append_windows_once(table)
    write(batch, 7)
    write(batch, 7)
    assert table.read().count() == 2


@pytest.mark.parametrize("stop_after", [0.0, 1.0, 2.5])
def test_archive_stopped_at_any_moment_holds_each_record_once(spark, scratch, stop_after):
    import time
    events = [(T0 + timedelta(minutes=m), f"u{m % 7}", m) for m in range(300)]
    _land(spark, f"{scratch}/landing", events)
    query = start_archiving(landed_messages(spark, f"{scratch}/landing"), f"{scratch}/archive",
                            f"{scratch}/checkpoint")
    time.sleep(stop_after)
    query.stop()
    start_archiving(landed_messages(spark, f"{scratch}/landing"), f"{scratch}/archive",
                    f"{scratch}/checkpoint", ONE_BATCH).awaitTermination()
    rows = read_archive(spark, f"{scratch}/archive").select("id", "bytes").collect()
    assert sorted((r.id, r.bytes) for r in rows) == sorted((u, n) for _, u, n in events)


@pytest.mark.parametrize("stop_after", [0.5, 2.0])
def test_metrics_stopped_at_any_moment_equal_one_run(spark, scratch, stop_after):
    import time
    events = [(T0 + timedelta(minutes=m), f"u{m % 5}", m) for m in range(0, 240, 2)]
    _land(spark, f"{scratch}/landing", events)
    table = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA)
    query = start_window_metrics(landed_messages(spark, f"{scratch}/landing"), table, f"{scratch}/ck")
    time.sleep(stop_after)
    query.stop()
    # A query stopped between reading a batch and emitting its windows emits them with the next data.
    _land(spark, f"{scratch}/landing", [(T0 + timedelta(minutes=250), "u0", 1)], start_offset=1000)
    once = PathTable(spark, f"{scratch}/once", METRIC_SCHEMA)
    for target, checkpoint in ((once, "ck-once"), (table, "ck")):
        start_window_metrics(landed_messages(spark, f"{scratch}/landing"), target, f"{scratch}/{checkpoint}",
                             ONE_BATCH).awaitTermination()
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, once.read().collect()))
    assert table.read().count() > 0


def test_clock_guard_keeps_one_glitch_from_closing_every_window(spark, scratch):
    far = T0 + timedelta(days=400)
    _land(spark, f"{scratch}/landing", [(T0, "a", 1), (T0 + timedelta(minutes=6), "a", 2)], broker=T0)
    _land(spark, f"{scratch}/landing", [(far, "glitch", 4)], broker=T0, start_offset=2)
    guarded = PathTable(spark, f"{scratch}/guarded", METRIC_SCHEMA)
    start_metering(landed_messages(spark, f"{scratch}/landing"), guarded, f"{scratch}/archive-g",
                   f"{scratch}/ck-g", ONE_BATCH, max_event_lead_micros=3_600_000_000).wait()
    assert _user_windows(guarded) == [("10:00", 1)]
    assert read_archive(spark, f"{scratch}/archive-g").count() == 3
    plain = PathTable(spark, f"{scratch}/plain", METRIC_SCHEMA)
    start_metering(landed_messages(spark, f"{scratch}/landing"), plain, f"{scratch}/archive-p",
                   f"{scratch}/ck-p", ONE_BATCH).wait()
    assert _user_windows(plain) == [("10:00", 1), ("10:05", 2)]


def test_events_ahead_of_the_clock_are_set_aside_with_their_reason(spark, scratch):
    from bytemeter.schemas import QUARANTINE_SCHEMA
    # All arrive at the same time; the first is stamped 400 days later.
    _land(spark, f"{scratch}/landing", [(T0 + timedelta(days=400), "a", 100), (T0, "a", 1), (T0 + timedelta(minutes=30), "a", 10)], broker=T0)
    table = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA)
    start_metering(landed_messages(spark, f"{scratch}/landing"), table, f"{scratch}/archive", f"{scratch}/checkpoint",
                   ONE_BATCH, quarantine_root=f"{scratch}/quarantine", max_event_lead_micros=86_400_000_000).wait()
    aside = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{scratch}/quarantine").collect()
    assert [(r.offset, r.reason) for r in aside] == [(0, "clock_ahead")]
    # 1 byte metered, 10 in the window still open, 100 set aside; the archive holds all.
    assert {r.value for r in table.read().collect()} == {1}
    assert read_archive(spark, f"{scratch}/archive").agg({"bytes": "sum"}).first()[0] == 111


def test_backlog_spreads_equal_broken_payloads(spark, scratch):
    broken = spark.range(400).selectExpr("cast(null as binary) key", "cast('{oops' as binary) value", "'devices' topic",
                                         "0 partition", "id offset", "timestamp'2026-03-02 00:00:00' timestamp")
    broken.write.parquet(f"{scratch}/landing")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # these buckets are small enough to share a task
    try:
        start_archiving(landed_messages(spark, f"{scratch}/landing"), f"{scratch}/archive", f"{scratch}/checkpoint",
                        ONE_BATCH, backfill=16).awaitTermination()
    finally:
        spark.conf.unset(coalesce)
    files = [f for _, _, names in os.walk(f"{scratch}/archive") for f in names if f.endswith(".parquet")]
    assert len(files) > 4 and read_archive(spark, f"{scratch}/archive").count() == 400
