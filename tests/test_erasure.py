"""Erasing a customer's subscribers from made-up tables, by batch and under a stream."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from bytemeter.plans.erasure import erase_customer
from bytemeter.schemas import ARCHIVE_SCHEMA, BREACH_SCHEMA, METRIC_SCHEMA, USER_SCHEMA
from bytemeter.sources.archive import read_archive, write_archive
from bytemeter.sources.serving import PathTable

AT = datetime(2026, 3, 2, 1, tzinfo=timezone.utc)
USERS = [("a", "n", "x@Firm.test ", 1), (" A", "n", "home@mail.test", 1), ("b", "n", "home@mail.test", 1), (None, "n", "y@firm.test", 1),
         ("c", "n", "z@notfirm.test", 1), (None, None, None, None), ("d", "n", "firm.test", 1)]
ARCHIVE = [("a", "t", 1, "x", 2026, 3, 2, 1), ("A ", "t", 2, "x", 2026, 3, 2, 1), ("b", "t", 3, "x", 2026, 3, 2, 1), ("b", "t", 3, "x", 2026, 3, 2, 1),
           ("a", None, 4, None, None, None, None, None), ("c", "t", 5, "x", None, None, None, None), (None, "t", 6, "x", 2026, 3, 2, 2)]


def _table(spark, path, schema, rows):
    table = PathTable(spark, path, schema).ensure()
    table.append(spark.createDataFrame(rows, schema))
    return table


@pytest.mark.parametrize("streamed", [False, True])
def test_erased_subscribers_leave_every_table_and_totals_stay(spark, scratch, streamed):
    root = f"{scratch}/archive"
    archive = spark.createDataFrame(ARCHIVE, ARCHIVE_SCHEMA)
    if streamed:
        archive.coalesce(1).write.parquet(f"{scratch}/events")
        (spark.readStream.schema(ARCHIVE_SCHEMA).parquet(f"{scratch}/events").writeStream.partitionBy("year", "month", "day", "hour")
         .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start(root, format="parquet").awaitTermination())
    else:
        write_archive(archive, root)
    users = _table(spark, f"{scratch}/users", USER_SCHEMA, USERS)
    metrics = _table(spark, f"{scratch}/metrics", METRIC_SCHEMA, [
        (AT, i, 1, kind) for kind in ("user_bytes_total", "user_total_bytes", "app_bytes_total") for i in ("a", " A", "b", None)])
    breaches = _table(spark, f"{scratch}/breaches", BREACH_SCHEMA, [
        (email, 1, 1, AT) for email in ("x@firm.test", "HOME@mail.test", "Y@firm.test", "z@notfirm.test", None)])
    files = None
    for _ in range(2):  # a second erasure changes nothing
        erase_customer(spark, "firm.test", root, users, [metrics], breaches)
        left = [tuple(r) for r in read_archive(spark, root).collect()]
        expected = [(None if (r[0] or "").strip().lower() == "a" else r[0], *r[1:]) for r in ARCHIVE]
        assert sorted(left, key=repr) == sorted(expected, key=repr)
        assert sorted(r.id or "" for r in users.read().collect()) == ["", "b", "c", "d"]
        kept = metrics.read().groupBy("type").agg(F.sort_array(F.collect_list(F.coalesce("id", F.lit("")))).alias("ids")).collect()
        assert {r.type: r.ids for r in kept} == {"user_bytes_total": ["", "b"], "user_total_bytes": ["", "b"], "app_bytes_total": ["", " A", "a", "b"]}
        assert sorted(r.email or "" for r in breaches.read().collect()) == ["", "z@notfirm.test"]
        now = [table.superseded_files() for table in (users, metrics, breaches)]
        assert all(now) and files in (None, now)
        files = now
