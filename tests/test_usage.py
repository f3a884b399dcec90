"""Usage reports on small made-up rows with ties, nulls, odd ids and one busy subscriber."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from bytemeter.operators import usage

ARCHIVE = "id string, antenna_id string, bytes long, app string, year int, month int, day int, hour int"
USERS = "id string, name string, email string, quota long"
EVENTS = "timestamp timestamp, id string, bytes long, value binary"
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _archive(spark, rows):
    """Rows (id, antenna, bytes, app, hour) of one day."""
    return spark.createDataFrame([(i, a, b, app, 2026, 3, 2, h) for i, a, b, app, h in rows], ARCHIVE)


def _at(hour):
    return (START + timedelta(hours=hour)).timestamp() * 1_000_000


def _rows(df, *keys):
    times = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.select(*times).collect()}


def test_antenna_load_with_ties_nulls_and_a_hub(spark):
    hub = [(f"u{i % 50}", "hub", 1, "x", i % 2) for i in range(1000)]
    rows = hub + [("u1", "a", 5, "x", 3), ("u2", "a", 5, "x", 1), (None, "a", None, "x", 2), ("u1", None, -4, "x", 1), ("u1", "quiet", None, "x", 1)]
    undated = spark.createDataFrame([("u9", "a", 100, "x", None, 3, 2, 1)], ARCHIVE)
    found = _rows(usage.antenna_load(_archive(spark, rows).union(undated)), "antenna_id")
    assert found["a"][1:] == (10, pytest.approx(10 / 1006), 2, _at(1), 5, 1)
    assert found["hub"][1:] == (1000, pytest.approx(1000 / 1006), 50, _at(0), 500, 25)
    assert found[None][1:] == (-4, pytest.approx(-4 / 1006), 1, _at(1), -4, 1)
    assert found["quiet"][1:] == (None, None, 1, None, None, None)
    assert sum(r.share or 0 for r in found.values()) == pytest.approx(1)


def test_statements_with_ties_and_subscribers_without_usage(spark):
    archive = _archive(spark, [("a", "t", 7, "zoom", 4), ("a", "t", 7, "Zoom", 2), ("a", "t", None, "éa", 9), ("b", "t", None, None, 1)])
    users = spark.createDataFrame([("a", "n", "e", 6), ("a", "m", "e", 6), ("a", "n", None, None), ("b", "n", "e", 1), ("c", "n", "e", 1),
                                   (None, "n", "e", 1)], USERS)
    found = _rows(usage.subscriber_statements(archive, users), "id", "quota")
    assert len(found) == 4
    assert found["a", 6][3:] == (14, 3, 2, _at(2), 7, "Zoom") and found["a", None][3:] == (14, 3, 0, _at(2), 7, "Zoom")
    assert found["b", 1][3:] == (0, 1, 0, None, None, None) and found["c", 1][3:] == (0, 0, 0, None, None, None)


def test_reasons_why_usage_is_not_covered(spark):
    archive = _archive(spark, [(i, "t", 1, "x", 0) for i in ("ok", " OK", "free", None, "who", "FREE ")])
    users = spark.createDataFrame([("ok", "n", "e", 1), ("free", "n", "e", None), ("ok", "n", "e", None)], USERS)
    found = _rows(usage.uncovered_usage(archive, users), "id")
    assert {i: (r.reason, r.subscriber_id) for i, r in found.items()} == {
        " OK": ("misspelt", "ok"), "free": ("no_quota", None), None: ("missing", None), "who": ("unknown", None), "FREE ": ("misspelt", "free")}


def _crossings(events, users):
    """The first moment of each hour at which a plain running sum exceeds each account's quota."""
    found = []
    for user, _, email, quota in users:
        hours = {}
        for at, i, size, _ in events:
            if at and i == user and size is not None:
                sums = hours.setdefault(at.replace(minute=0, second=0, microsecond=0), {})
                sums[at] = sums.get(at, 0) + size
        for hour, sums in hours.items() if user else ():
            total = 0
            for at in sorted(sums):
                total += sums[at]
                if quota is not None and total > quota:
                    found.append((hour, user, email, quota, at, total))
                    break
    return found


def test_crossings_match_a_plain_running_sum(spark):
    events = [(START + timedelta(seconds=i * 7919 % 10_000), "busy" if i % 3 else f"u{i % 7}", (i * 37) % 100 - 10, b"x") for i in range(3000)]
    events += [(START, "tie", 6, b"x"), (START, "tie", 6, b"y"), (START, "tie", None, b"y"), (None, "tie", 90, b""), (START, None, 90, b"")]
    users = [("busy", "n", "e", 20_000), ("busy", "n", "e", 20_000), ("busy", "n", "f", 100), ("u0", "n", "e", 500), ("tie", "n", "e", 11),
             ("tie", "n", "f", 12), ("u3", "n", "e", None), (None, "n", "e", 1)]
    found = usage.quota_crossings(spark.createDataFrame(events, EVENTS), spark.createDataFrame(users, USERS))
    micros = lambda t: round(t.timestamp() * 1_000_000)
    rows = found.select(F.unix_micros("timestamp"), "id", "email", "quota", F.unix_micros("crossed_at"), "usage_then").collect()
    assert sorted(map(tuple, rows)) == sorted((micros(h), *rest, micros(at), n) for h, *rest, at, n in _crossings(events, users))


def test_breaches_stand_if_single_payloads_exceed_the_quota(spark):
    events = [(START, "a", 6, b"1"), (START, "a", 6, b"1"), (START, "a", 1, b"2"), (START, "b", 9, b"3"), (START + timedelta(hours=1), "a", 99, b"4")]
    users = [("a", "n", "e", 7), ("a", "n", "e", 7), ("a", "n", "e", 6), ("b", "n", "e", 8)]
    found = _rows(usage.breaches_counted_once(spark.createDataFrame(events, EVENTS), spark.createDataFrame(users, USERS)),
                  "timestamp", "id", "quota")
    assert {k: tuple(r[4:]) for k, r in found.items()} == {
        (_at(0), "a", 7): (13, 7, False), (_at(0), "a", 6): (13, 7, True), (_at(0), "b", 8): (9, 9, True),
        (_at(1), "a", 7): (99, 99, True), (_at(1), "a", 6): (99, 99, True)}


def test_movements_match_a_plain_walk_through_each_subscribers_events(spark):
    events = [(START + timedelta(seconds=i * 7919 % 5000), "busy" if i % 3 else f" U{i % 7}", f"t{i * 31 % 5}") for i in range(2000)]
    events += [(START, "tie", "b"), (START, "TIE ", "a"), (START, "tie", "B "), (START + timedelta(days=9), "tie", "a"), (None, "tie", "z"),
               (START, None, "z"), (START, "tie", None)]
    steps, seen = {}, {}
    for at, user, antenna in events:
        if at and user and antenna:
            seen.setdefault(user.strip().lower(), set()).add((at, antenna.strip().lower()))
    for user, places in seen.items():
        path = [antenna for _, antenna in sorted(places)]
        for a, b in zip(path, path[1:]):
            if a != b:
                steps.setdefault((a, b), []).append(user)
    found = usage.antenna_movements(spark.createDataFrame(events + events[:500], "timestamp timestamp, id string, antenna_id string"))
    assert {(a, b): (n, people) for a, b, n, people in found.collect()} == {k: (len(v), len(set(v))) for k, v in steps.items()}
