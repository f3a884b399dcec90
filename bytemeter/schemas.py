"""Schemas of every dataset the metering jobs read or write, and metric labels.

All fields are nullable: the event producer promises nothing, and a Spark
column declared non-null would become a NOT NULL column in a serving
database, making writes of incomplete rows fail.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One usage report as a device sends it, JSON-encoded in the message value.
EVENT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("antenna_id", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("app", T.StringType()),
])

# A message-queue record (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

CALENDAR_COLUMNS = ("year", "month", "day", "hour")

# Archive rows: the event without its time, partitioned by UTC calendar parts.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("antenna_id", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("app", T.StringType()),
] + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS])

# Archive rows that also keep the parsed event time.
TIMED_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampType())] + list(ARCHIVE_SCHEMA.fields))

USER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("quota", T.LongType()),
])

# Long-format metric rows, used at both the 5-minute and the hourly grain.
METRIC_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("type", T.StringType()),
])

BREACH_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("usage", T.LongType()),
    T.StructField("quota", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

# Metric labels.  The live (5-minute) job and the hourly job spell them
# differently; both spellings are kept because consumers of the serving
# tables already rely on them.  Each entry is (label, event column).
WINDOW_DIMENSIONS = (
    ("user_total_bytes", "id"),
    ("antenna_total_bytes", "antenna_id"),
    ("app_total_bytes", "app"),
)
HOURLY_DIMENSIONS = (
    ("user_bytes_total", "id"),
    ("antenna_bytes_total", "antenna_id"),
    ("app_bytes_total", "app"),
)
WINDOW_USER, WINDOW_ANTENNA, WINDOW_APP = (d[0] for d in WINDOW_DIMENSIONS)
HOURLY_USER, HOURLY_ANTENNA, HOURLY_APP = (d[0] for d in HOURLY_DIMENSIONS)

# Dimension name behind every label of either spelling.
DIMENSION_OF_LABEL = {
    "user_total_bytes": "user", "user_bytes_total": "user",
    "antenna_total_bytes": "antenna", "antenna_bytes_total": "antenna",
    "app_total_bytes": "app", "app_bytes_total": "app",
}

WINDOW_LENGTH = "5 minutes"
WATERMARK_DELAY = "1 minute"
WINDOW_MICROS = 5 * 60 * 1_000_000
WATERMARK_MICROS = 60 * 1_000_000

METRIC_KEY = ("timestamp", "type", "id")
BREACH_KEY = ("timestamp", "email")
