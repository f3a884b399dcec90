"""Decoding message payloads into usage events.

Decoding is permissive: a field that does not fit its type becomes null and
the other fields are kept; a payload that is not exactly one JSON object (null,
empty, truncated, an array, an object with other text after it) gives a row of
five nulls.  No record is ever dropped here.  Zoneless time text is read as
UTC and a JSON number as epoch seconds, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.schemas import EVENT_SCHEMA

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The event with its time as text, as almost all send it; a number's digits come as text too.
SENT_SCHEMA = ", ".join(f"{f.name} {'string' if f.name == 'timestamp' else f.dataType.simpleString()}"
                        for f in EVENT_SCHEMA)
DATE = r"^[+-]?\d{4,6}-\d{1,2}-\d{1,2}"
NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"


def payload_text(value="value") -> Column:
    """The message value decoded as UTF-8 text."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def _number_time(sent: Column) -> Column:
    """The instant of a JSON number of epoch seconds; null for text, also for digits in quotes."""
    micros = (F.try_variant_get(sent, "$", "decimal(32,6)") * 1_000_000).try_cast("long")
    return F.when(F.schema_of_variant(sent).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.timestamp_micros(micros))


def _text_time(text: Column) -> Column:
    """The instant of text that holds at least a date."""
    text = F.trim(text)
    zoned = (F.when(text.rlike(DATE + "$"), F.concat(text, F.lit(" 00:00:00Z")))
              .when(text.rlike(DATE + r"[T ][\d:.]+$"), F.concat(text, F.lit("Z")))
              .when(text.rlike(DATE), text))
    return zoned.try_cast("timestamp")


def event_struct(value="value") -> Column:
    """The payload as one struct column of the event schema; null if it is not one JSON object.

    The payload is parsed as the first of two array elements, so text after
    the object breaks the array or adds an element.  A payload could close the
    array itself; one with a closing bracket must also parse as an object's field.
    """
    text = payload_text(value)

    def parsed(schema: str) -> Column:
        wrapped = F.concat(F.lit('{"event": ['), text, F.lit(", null]}"))
        return F.from_json(wrapped, f"event array<struct<{schema}>>", JSON_OPTIONS)["event"]

    as_field = F.from_json(F.concat(F.lit('{"event": '), text, F.lit("}")), "event struct<id string>", JSON_OPTIONS)
    single = ~F.contains(text, F.lit("]")) | as_field["event"].isNotNull()

    def typed(found: Column) -> Column:
        sent = found[0]
        time = sent["timestamp"]
        # The usual form needs no pattern; the exact JSON value is parsed only for what looks like a number.
        usual = ((F.substring(time, 5, 1) == "-") & (F.substring(time, 8, 1) == "-") & (F.substring(time, 11, 1) == "T")
                 & time.endswith("Z"))
        moment = (F.when(usual, time.try_cast("timestamp"))
                   .when(time.rlike(NUMBER), _number_time(parsed("timestamp variant")[0]["timestamp"]))
                   .otherwise(_text_time(time)))
        fields = [(moment if n == "timestamp" else sent[n]).alias(n) for n in EVENT_SCHEMA.names]
        return F.when((F.size(found) == 2) & sent.isNotNull() & single, F.struct(*fields))

    return F.transform(F.array(parsed(SENT_SCHEMA)), typed)[0]


def decode_events(messages: DataFrame, *envelope: str) -> DataFrame:
    """Parse each message into (timestamp, id, antenna_id, bytes, app).

    ``envelope`` names message columns to keep beside the event fields; the
    broker ``timestamp`` is kept as ``broker_time`` so it cannot be mistaken
    for the event time.
    """
    names = ["broker_time" if c == "timestamp" else c for c in envelope]
    keep = [F.col(c).alias(n) for c, n in zip(envelope, names)]
    return messages.select(event_struct().alias("event"), *keep).select("event.*", *names)
