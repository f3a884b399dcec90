"""Permissive decoding of message payloads (made-up payloads)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from bytemeter.functions.payload import decode_events
from bytemeter.operators.archive import to_archive_rows
from bytemeter.operators.messages import classify_messages, distinct_records, quarantined

MICROS = 1_000_000


def _us(*parts):
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp()) * MICROS


def _messages(spark, payloads):
    rows = [(None if p is None else bytearray(p.encode()), "devices", 0, i, datetime(2026, 3, 2))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")


def _decoded(spark, payloads):
    df = decode_events(_messages(spark, payloads))
    return [(r[0], r[1], r[2], r[3], r[4]) for r in
            df.select(F.unix_micros("timestamp"), "id", "antenna_id", "bytes", "app").collect()]


def test_time_formats(spark):
    rows = _decoded(spark, [
        '{"timestamp": "2024-01-01T10:00:00.250Z"}',
        '{"timestamp": "2024-01-01T11:00:00+01:00"}',
        '{"timestamp": "2024-01-01 10:00:00"}',
        '{"timestamp": 1704103200}',
        '{"timestamp": "soon"}',
        '{"timestamp": null}',
        '{}',
    ])
    assert [r[0] for r in rows] == [
        _us(2024, 1, 1, 10) + 250_000, _us(2024, 1, 1, 10), _us(2024, 1, 1, 10), _us(2024, 1, 1, 10),
        None, None, None]


def test_millisecond_epoch_lands_far_in_the_future(spark):
    (row,) = _decoded(spark, ['{"timestamp": 1704103200000}'])
    assert row[0] == 1704103200000 * MICROS
    (cal,) = to_archive_rows(decode_events(_messages(spark, ['{"timestamp": 1704103200000}']))).select(
        "year", "hour").collect()
    assert cal.year > 50000 and 0 <= cal.hour < 24


def test_field_types_and_names(spark):
    rows = _decoded(spark, [
        '{"id": 42, "antenna_id": " ANT-1", "bytes": -5, "app": "Ünïcode"}',
        '{"id": "a", "bytes": "5"}',
        '{"id": "b", "bytes": 5.5}',
        '{"ID": "c", "Bytes": 7, "extra": {"deep": [1, 2, 3]}}',
    ])
    assert rows[0][1:] == ("42", " ANT-1", -5, "Ünïcode")
    assert rows[1][1:4] == ("a", None, None)
    assert rows[2][1:4] == ("b", None, None)
    assert rows[3][1:4] == (None, None, None)


def test_broken_payloads_give_rows_of_nulls(spark):
    rows = _decoded(spark, [None, "", '{"timestamp": "2024-01-01T10:00:00Z", "id": "x', '[{"id": "y"}]', "null"])
    assert rows == [(None,) * 5] * 5


def test_numeric_and_partial_times(spark):
    rows = _decoded(spark, [
        '{"timestamp": 1704103200.5}',
        '{"timestamp": 1.7041032e9}',
        '{"timestamp": "2024-01-01"}',
        '{"timestamp": "12:30:00", "id": "a"}',
        '{"timestamp": "1704103200", "id": "a"}',
        '{"timestamp": true, "id": "a"}',
        '{"timestamp": 99999999999999999999, "id": "a"}',
    ])
    ten = _us(2024, 1, 1, 10)
    assert [r[0] for r in rows] == [ten + 500_000, ten, _us(2024, 1, 1), None, None, None, None]
    assert [r[1] for r in rows[3:]] == ["a"] * 4


def test_payloads_that_are_not_one_object_are_broken_for_decoding_and_quarantine_alike(spark):
    payloads = ["{'id': 'a'}", '{"id": "a"} x', '{"id": "a"}{"id": "b"}', '{"id": "a"}, {"id": "b"}', '{"id": "a"}]',
                '{"id": "a"}, null]}', '{"id": "a"}, null], "x": [null]}', '{"id": "a", "bytes": NaN}', '{"id": "a\u0001"}', "5", "null"]
    assert _decoded(spark, payloads) == [(None,) * 5] * len(payloads)
    classified = classify_messages(_messages(spark, payloads))
    assert {r.reason for r in classified.select("reason").collect()} == {"unparseable"}


def test_quarantine_reasons(spark):
    payloads = [None, "[1]", "{oops", '{"bytes": 1}', '{"timestamp": 1704103200}',
                '{"timestamp": 1704103200, "bytes": -1}', '{"timestamp": 1704103200, "bytes": 3, "id": null}']
    classified = classify_messages(_messages(spark, payloads))
    reasons = dict(classified.select("offset", "reason").collect())
    assert reasons == {0: "unparseable", 1: "unparseable", 2: "unparseable", 3: "no_time",
                       4: "no_bytes", 5: None, 6: None}
    assert quarantined(classified).count() == 5


def test_distinct_records_keeps_resent_payloads(spark):
    df = _messages(spark, ['{"id": "a"}', '{"id": "a"}'])
    copies = df.unionByName(df.where("offset = 0"))
    assert copies.count() == 3
    assert distinct_records(copies).count() == 2
