"""Quota join and byte totals on small made-up rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from bytemeter.operators.metrics import archive_hour_totals, byte_totals
from bytemeter.operators.quota import quota_breaches
from bytemeter.plans.hourly import hour_metrics
from bytemeter.schemas import HOURLY_DIMENSIONS

H = datetime(2024, 1, 9, 19, tzinfo=timezone.utc)


def test_breach_is_strict_and_null_safe(spark):
    usage = spark.createDataFrame(
        [("a", 101), ("b", 100), ("c", 99), ("d", 101), ("e", None), ("f", 101), (None, 500)],
        "id string, value long").withColumn("timestamp", F.current_timestamp())
    users = spark.createDataFrame(
        [("a", "a@x", 100), ("b", "b@x", 100), ("c", "c@x", 100), ("d", "d@x", None),
         ("e", "e@x", 100), ("f", "F@x ", 100), ("f", "F@x ", 100), (None, "n@x", 1)],
        "id string, email string, quota long")
    out = sorted(quota_breaches(usage, users).select("email", "usage", "quota").collect())
    assert [tuple(r) for r in out] == [("F@x ", 101, 100), ("F@x ", 101, 100), ("a@x", 101, 100)]


def test_totals_nulls_and_dimensions(spark):
    archive = spark.createDataFrame(
        [("u1", "ant-1", 10, "app", 2024, 1, 9, 19),
         ("u1", None, None, "app", 2024, 1, 9, 19),
         (None, "ant-1", 5, None, 2024, 1, 9, 19),
         ("U1", "ant-1", -3, "App", 2024, 1, 9, 19),
         ("u2", "ant-2", None, "x", 2024, 1, 9, 19),
         ("u1", "ant-1", 7, "app", 2024, 1, 9, 20),
         ("u1", "ant-1", 9, "app", None, None, None, None)],
        "id string, antenna_id string, bytes long, app string, year int, month int, day int, hour int")
    rows = {(r.type, r.id): r.value for r in hour_metrics(archive, H.replace(minute=42)).collect()}
    assert rows[("user_bytes_total", "u1")] == 10
    assert rows[("user_bytes_total", "U1")] == -3
    assert rows[("user_bytes_total", None)] == 5
    assert rows[("user_bytes_total", "u2")] is None
    assert rows[("antenna_bytes_total", None)] is None
    assert rows[("app_bytes_total", None)] == 5
    sums = {}
    for (t, _), v in rows.items():
        sums[t] = sums.get(t, 0) + (v or 0)
    assert len(set(sums.values())) == 1
    hours = archive_hour_totals(archive).select("timestamp").distinct().count()
    assert hours == 2


def test_single_dimension_matches_combined(spark):
    df = spark.createDataFrame([("a", "x", 1, "p"), ("a", "y", 2, "q"), (None, "x", 3, "p")],
                               "id string, antenna_id string, bytes long, app string")
    stamp = F.lit(0).cast("timestamp")
    combined = byte_totals(df, HOURLY_DIMENSIONS, stamp).where("type = 'user_bytes_total'")
    single = byte_totals(df, HOURLY_DIMENSIONS[:1], stamp)
    assert sorted(map(repr, combined.collect())) == sorted(map(repr, single.collect()))
