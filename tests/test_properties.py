"""Operators against brute-force Python versions on random made-up rows."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bytemeter.functions.calendar import calendar_parts, hour_start
from bytemeter.operators.lateness import lateness_status
from bytemeter.operators.metrics import byte_totals
from bytemeter.operators.quota import quota_breaches
from bytemeter.schemas import HOURLY_DIMENSIONS, WATERMARK_MICROS, WINDOW_MICROS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b", "é"]))
amounts = st.one_of(st.none(), st.integers(-5, 10**12))


@SETTINGS
@given(st.lists(st.integers(-62_135_596_800 * 10**6, 253_402_300_799 * 10**6), min_size=1, max_size=30))
def test_calendar_parts_match_python(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "us long").select(
        F.timestamp_micros("us").alias("ts"), "us")
    got = df.select("us", *calendar_parts("ts"), F.unix_micros(hour_start("ts")).alias("h")).collect()
    for r in got:
        t = EPOCH + timedelta(microseconds=r.us)
        assert (r.year, r.month, r.day, r.hour) == (t.year, t.month, t.day, t.hour)
        assert r.h == r.us - r.us % 3_600_000_000


@SETTINGS
@given(st.lists(st.tuples(keys, keys, amounts, keys), max_size=40))
def test_byte_totals_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id string, antenna_id string, bytes long, app string")
    got = {(r.type, r.id): r.value
           for r in byte_totals(df, HOURLY_DIMENSIONS, F.lit(0).cast("timestamp")).collect()}
    want = {}
    for label, column in HOURLY_DIMENSIONS:
        sums = defaultdict(lambda: None)
        for row in rows:
            k, b = row[("id", "antenna_id", "bytes", "app").index(column)], row[2]
            sums[k] = sums[k] if b is None else (b if sums[k] is None else sums[k] + b)
            want[(label, k)] = sums[k]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 20))), max_size=12),
       st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 20))), max_size=12))
def test_quota_join_matches_brute_force(spark, usage, users):
    u = spark.createDataFrame(usage, "id string, value long").withColumn("timestamp", F.lit(0).cast("timestamp"))
    s = spark.createDataFrame([(i, f"{i}@x", q) for i, q in users], "id string, email string, quota long")
    got = sorted(tuple(r) for r in quota_breaches(u, s).select("email", "usage", "quota").collect())
    want = sorted((f"{i}@x", v, q) for i, v in usage for j, q in users
                  if i is not None and i == j and v is not None and q is not None and v > q)
    assert got == want


def _simulate(events):
    """Feed batches in order, tracking the watermark the way a stream does."""
    status, watermark = {}, None
    for batch in sorted({b for b, _ in events.values()}):
        mine = {k: t for k, (b, t) in events.items() if b == batch}
        for k, t in mine.items():
            if t is None:
                status[k] = "no_time"
            elif watermark is not None and t - t % WINDOW_MICROS + WINDOW_MICROS <= watermark:
                status[k] = "dropped"
            elif watermark is not None and t < watermark:
                status[k] = "late"
            else:
                status[k] = "on_time"
        times = [t for t in mine.values() if t is not None]
        if times:
            candidate = max(times) - WATERMARK_MICROS
            watermark = candidate if watermark is None else max(watermark, candidate)
    return status


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 6 * 3600))),
                min_size=1, max_size=40))
def test_lateness_matches_a_batch_by_batch_simulation(spark, rows):
    events = {i: (b, None if s is None else s * 1_000_000) for i, (b, s) in enumerate(rows)}
    df = spark.createDataFrame(
        [(i, None if t is None else t, b * 3_600_000_000) for i, (b, t) in events.items()],
        "offset long, us long, broker long").select(
        "offset", F.timestamp_micros("us").alias("timestamp"), F.timestamp_micros("broker").alias("broker_time"))
    got = {r.offset: r.status for r in lateness_status(df).collect()}
    assert got == _simulate(events)


_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_LOCAL = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def _expected_event(payload):
    """The decoding rules in plain Python: five fields, or five nulls."""
    import json
    import re
    try:
        doc = json.loads(payload) if payload is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (None,) * 5

    def text(v):
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float, str)):
            return str(v)
        return None

    t = doc.get("timestamp")
    us = None
    if isinstance(t, str) and (re.match(_ZONED, t) or re.match(_LOCAL, t)):
        moment = datetime.fromisoformat(t.replace("Z", "+00:00"))
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=timezone.utc)
        delta = moment - EPOCH
        us = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    elif isinstance(t, int) and not isinstance(t, bool):
        us = t * 1_000_000
    b = doc.get("bytes")
    b = b if isinstance(b, int) and not isinstance(b, bool) and -(2**63) <= b < 2**63 else None
    return (us, text(doc.get("id")), text(doc.get("antenna_id")), b, text(doc.get("app")))


_times = st.one_of(
    st.none(), st.integers(0, 4_000_000_000), st.sampled_from(
        ["2026-03-04T09:49:43.327Z", "2026-03-02T08:02:41+01:00", "2026-03-07 23:29:51",
         "2026-03-04", "unknown", "2026-13-45T99:00Z", "", "2026-03-04T09:49:43-05:30"]))
_values = st.one_of(st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.text(max_size=6),
                    st.sampled_from(["5", 5.5, "ANT-1 ", "Ünï"]))


@st.composite
def _payloads(draw):
    fields = {}
    for name in ("timestamp", "id", "antenna_id", "bytes", "app"):
        if draw(st.booleans()):
            key = name.upper() if draw(st.integers(0, 9)) == 0 else name
            fields[key] = draw(_times if name == "timestamp" else _values)
    import json
    text = json.dumps(fields, ensure_ascii=draw(st.booleans()))
    shape = draw(st.integers(0, 9))
    if shape == 0:
        return None
    if shape == 1:
        return text[: max(1, len(text) // 2)]
    if shape == 2:
        return "[" + text + "]"
    return text


@settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_payloads(), min_size=1, max_size=25))
def test_decoding_matches_the_rules_in_python(spark, payloads):
    from bytemeter.functions.payload import decode_events
    rows = [(None if p is None else bytearray(p.encode()), i) for i, p in enumerate(payloads)]
    df = decode_events(spark.createDataFrame(rows, "value binary, offset long"), "offset")
    got = {r.offset: (r.us, r.id, r.antenna_id, r.bytes, r.app) for r in
           df.select("offset", F.unix_micros("timestamp").alias("us"), "id", "antenna_id", "bytes", "app")
             .collect()}
    assert got == {i: _expected_event(p) for i, p in enumerate(payloads)}
