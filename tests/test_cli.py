"""The command-line hourly job on a small made-up archive."""

from bytemeter.__main__ import main
from bytemeter.schemas import ARCHIVE_SCHEMA, BREACH_SCHEMA, METRIC_SCHEMA, USER_SCHEMA
from bytemeter.sources.archive import write_archive
from bytemeter.sources.serving import PathTable


def test_hourly_job_from_the_command_line(spark, scratch, capsys):
    write_archive(spark.createDataFrame([("a", "ant-1", 150, "p", 2024, 1, 9, 19),
                                         ("a", "ant-1", 10, "p", 2024, 1, 9, 20)], ARCHIVE_SCHEMA),
                  f"{scratch}/archive")
    PathTable(spark, f"{scratch}/users", USER_SCHEMA).ensure().append(
        spark.createDataFrame([("a", "A", "a@x", 100)], USER_SCHEMA))
    args = ["hourly", "--archive", f"{scratch}/archive", "--users", f"{scratch}/users",
            "--hour", "2024-01-09T19:30", "--metrics", f"{scratch}/hourly", "--breaches", f"{scratch}/breaches"]
    main(args)
    main(args)
    out = capsys.readouterr().out.splitlines()
    assert out == ["metrics appended: 3, breaches appended: 1", "metrics appended: 0, breaches appended: 0"]
    assert PathTable(spark, f"{scratch}/hourly", METRIC_SCHEMA).read().count() == 3
    assert [tuple(r) for r in PathTable(spark, f"{scratch}/breaches", BREACH_SCHEMA).read()
            .select("email", "usage", "quota").collect()] == [("a@x", 150, 100)]


def test_live_job_from_the_command_line_over_a_landed_topic(spark, scratch):
    import json
    from datetime import datetime, timezone
    from bytemeter.schemas import MESSAGE_SCHEMA
    from bytemeter.sources.archive import read_archive
    t0 = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
    payloads = [{"timestamp": "2024-01-01T10:00:00Z", "id": "a", "antenna_id": "x", "bytes": 5, "app": "p"},
                {"timestamp": "2024-01-01T10:20:00Z", "id": "a", "antenna_id": "x", "bytes": 7, "app": "p"},
                {"id": "b", "bytes": 1}]
    rows = [(None, bytearray(json.dumps(p).encode()), "devices", 0, i, t0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/landing")
    main(["metering", "--landed", f"{scratch}/landing", "--once", "--state-store", "default",
          "--archive", f"{scratch}/archive", "--checkpoint", f"{scratch}/checkpoint",
          "--metrics", f"{scratch}/windows", "--quarantine", f"{scratch}/quarantine"])
    windows = PathTable(spark, f"{scratch}/windows", METRIC_SCHEMA).read()
    assert sorted((r.type, r.id, r.value) for r in windows.collect()) == [
        ("antenna_total_bytes", "x", 5), ("app_total_bytes", "p", 5), ("user_total_bytes", "a", 5)]
    assert read_archive(spark, f"{scratch}/archive").count() == 3
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1
