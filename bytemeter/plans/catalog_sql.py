"""DuckDB SQL stating what the named reports return.

Each constant is one statement over views named after the tables
(``device_messages``, ``device_archive``, ``user_metadata``, ``served_*``).
Times are handled as epoch microseconds, so results do not depend on the
DuckDB time zone, and are returned as TIMESTAMP holding the UTC wall clock.  The message parser
restates the event decoding rules: a JSON object is required, time text must
be ISO-8601 (with a zone, or without one and then read as UTC), a JSON
integer time is epoch seconds, and bytes must be a JSON integer.
"""

_TS_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_TS_LOCAL = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$"


def _text_field(name: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{name}') = 'VARCHAR' THEN json_extract_string(o, '$.{name}') "
            f"WHEN json_type(o, '$.{name}') <> 'NULL' THEN CAST(json_extract(o, '$.{name}') AS VARCHAR) END")


def _ts(us: str) -> str:
    return f"CASE WHEN {us} IS NOT NULL THEN make_timestamp({us}) END"


def _floor(us: str, step: int) -> str:
    return f"({us} - ((({us}) % {step}) + {step}) % {step})"


# The stored tables with their instants as UTC wall-clock TIMESTAMPs.
SERVED_WINDOW_ROWS = ("(SELECT timezone('UTC', \"timestamp\") AS \"timestamp\", id, value, type "
                      "FROM served_window_bytes)")
SERVED_HOURLY_ROWS = ("(SELECT timezone('UTC', \"timestamp\") AS \"timestamp\", id, value, type "
                      "FROM served_hourly_bytes)")
SERVED_BREACH_ROWS = ("(SELECT email, usage, quota, timezone('UTC', \"timestamp\") AS \"timestamp\" "
                      "FROM served_quota_breaches)")
MESSAGE_ROWS = ("(SELECT key, value, topic, \"partition\", \"offset\", timezone('UTC', \"timestamp\") "
                "AS \"timestamp\" FROM device_messages)")

HOUR_US = 3_600_000_000
WINDOW_US = 300_000_000
DELAY_US = 60_000_000

# Parsed events with their envelope: partition, offset, topic, broker_time, value,
# is_object, ts_us (event time as epoch micros), id, antenna_id, bytes, app.
PARSED_EVENTS = (
    "raw AS (SELECT m.*, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) "
    "THEN decode(value) END AS j FROM device_messages m), "
    "obj AS (SELECT raw.*, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM raw), "
    "parsed AS (SELECT \"partition\", \"offset\", topic, \"timestamp\" AS broker_time, value, "
    "o IS NOT NULL AS is_object, "
    "CASE json_type(o, '$.timestamp') "
    "WHEN 'VARCHAR' THEN CASE "
    "WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '" + _TS_ZONED + "') "
    "THEN epoch_us(TRY_CAST(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ)) "
    "WHEN regexp_matches(json_extract_string(o, '$.timestamp'), '" + _TS_LOCAL + "') "
    "THEN epoch_us(TRY_CAST(json_extract_string(o, '$.timestamp') AS TIMESTAMP)) END "
    "WHEN 'BIGINT' THEN TRY_CAST(json_extract(o, '$.timestamp') AS BIGINT) * 1000000 "
    "WHEN 'UBIGINT' THEN TRY_CAST(json_extract(o, '$.timestamp') AS BIGINT) * 1000000 "
    "END AS ts_us, "
    + _text_field("id") + " AS id, "
    + _text_field("antenna_id") + " AS antenna_id, "
    "CASE WHEN json_type(o, '$.bytes') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(o, '$.bytes') AS BIGINT) END AS bytes, "
    + _text_field("app") + " AS app FROM obj)"
)

_CAL = ("year(make_timestamp(ts_us))::INTEGER AS \"year\", month(make_timestamp(ts_us))::INTEGER AS \"month\", "
        "day(make_timestamp(ts_us))::INTEGER AS \"day\", hour(make_timestamp(ts_us))::INTEGER AS \"hour\"")

PARSE_DEVICE_MESSAGES = ("WITH " + PARSED_EVENTS + " SELECT " + _ts("ts_us")
                         + " AS \"timestamp\", id, antenna_id, bytes, app FROM parsed")

ARCHIVE_PROJECTION = "WITH " + PARSED_EVENTS + " SELECT id, antenna_id, bytes, app, " + _CAL + " FROM parsed"

ARCHIVE_PROJECTION_WITH_TIME = ("WITH " + PARSED_EVENTS + " SELECT " + _ts("ts_us")
                                + " AS \"timestamp\", id, antenna_id, bytes, app, " + _CAL + " FROM parsed")

DEDUPE_LANDED_MESSAGES = ("SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\" FROM "
                          "(SELECT *, row_number() OVER (PARTITION BY topic, \"partition\", \"offset\") AS rn "
                          "FROM " + MESSAGE_ROWS + ") WHERE rn = 1")

QUARANTINE_BAD_MESSAGES = (
    "WITH " + PARSED_EVENTS + ", r AS (SELECT \"partition\", \"offset\", value, CASE "
    "WHEN value IS NULL OR NOT is_object THEN 'unparseable' WHEN ts_us IS NULL THEN 'no_time' "
    "WHEN bytes IS NULL THEN 'no_bytes' END AS reason FROM parsed) "
    "SELECT * FROM r WHERE reason IS NOT NULL")

# ---------------------------------------------------------------- archive hours

_H = "TIMESTAMP '2026-02-26 19:00:00'"
_IN_H = "\"year\" = 2026 AND \"month\" = 2 AND \"day\" = 26 AND \"hour\" = 19"


def _hour_dim(column: str, label: str) -> str:
    return (f"SELECT {_H} AS \"timestamp\", CAST({column} AS VARCHAR) AS id, CAST(sum(bytes) AS BIGINT) AS value, "
            f"'{label}' AS type FROM device_archive WHERE {_IN_H} GROUP BY {column}")


HOURLY_USER_BYTES = _hour_dim("id", "user_bytes_total")
HOURLY_ANTENNA_BYTES = _hour_dim("antenna_id", "antenna_bytes_total")
HOURLY_APP_BYTES = _hour_dim("app", "app_bytes_total")
HOURLY_METRICS = " UNION ALL ".join([HOURLY_USER_BYTES, HOURLY_ANTENNA_BYTES, HOURLY_APP_BYTES])

_ARCHIVE_KEYED = (
    "dated AS (SELECT make_timestamp(\"year\", \"month\", \"day\", \"hour\", 0, 0.0) AS ts, * "
    "FROM device_archive WHERE \"year\" IS NOT NULL AND \"month\" IS NOT NULL AND \"day\" IS NOT NULL "
    "AND \"hour\" IS NOT NULL), "
    "keyed AS (SELECT ts, 'user_bytes_total' AS type, id AS k, bytes FROM dated "
    "UNION ALL SELECT ts, 'antenna_bytes_total', antenna_id, bytes FROM dated "
    "UNION ALL SELECT ts, 'app_bytes_total', app, bytes FROM dated), "
    "hourly AS (SELECT ts AS \"timestamp\", k AS id, CAST(sum(bytes) AS BIGINT) AS value, type, "
    "count(*) AS n FROM keyed GROUP BY ts, type, k)")

HOURLY_METRICS_ALL_HOURS = "WITH " + _ARCHIVE_KEYED + " SELECT \"timestamp\", id, value, type FROM hourly"

_BREACH_SELECT = ("SELECT u.email, h.value AS usage, u.quota, h.\"timestamp\" FROM hourly h "
                  "JOIN user_metadata u ON h.id = u.id AND h.value > u.quota WHERE h.type = 'user_bytes_total'")

QUOTA_BREACHES = ("SELECT u.email, h.value AS usage, u.quota, h.\"timestamp\" FROM (" + HOURLY_USER_BYTES
                  + ") h JOIN user_metadata u ON h.id = u.id AND h.value > u.quota")

QUOTA_BREACHES_ALL_HOURS = "WITH " + _ARCHIVE_KEYED + " " + _BREACH_SELECT

DIMENSION_TOTALS_CHECK = (
    "WITH " + _ARCHIVE_KEYED + " SELECT \"timestamp\", "
    "CAST(sum(CASE WHEN type = 'user_bytes_total' THEN n END) AS BIGINT) AS events, "
    "CAST(sum(CASE WHEN type = 'user_bytes_total' THEN value END) AS BIGINT) AS user_bytes, "
    "CAST(sum(CASE WHEN type = 'antenna_bytes_total' THEN value END) AS BIGINT) AS antenna_bytes, "
    "CAST(sum(CASE WHEN type = 'app_bytes_total' THEN value END) AS BIGINT) AS app_bytes "
    "FROM hourly GROUP BY \"timestamp\"")

ARCHIVE_COMPACTION = "SELECT id, antenna_id, bytes, app, \"year\", \"month\", \"day\", \"hour\" FROM device_archive"

ARCHIVE_HOUR_SCAN = "SELECT * FROM device_archive WHERE " + _IN_H

# ---------------------------------------------------------------- event hours

_EVENTS_KEYED = (
    "ev AS (SELECT * FROM parsed WHERE ts_us IS NOT NULL), "
    "ekeyed AS (SELECT " + _floor("ts_us", HOUR_US) + " AS hour_us, " + _floor("ts_us", WINDOW_US)
    + " AS win_us, 'user' AS dim, id AS k, bytes FROM ev "
    "UNION ALL SELECT " + _floor("ts_us", HOUR_US) + ", " + _floor("ts_us", WINDOW_US)
    + ", 'antenna', antenna_id, bytes FROM ev "
    "UNION ALL SELECT " + _floor("ts_us", HOUR_US) + ", " + _floor("ts_us", WINDOW_US)
    + ", 'app', app, bytes FROM ev)")

_EVENT_HOURLY = ("hourly AS (SELECT " + _ts("hour_us") + " AS \"timestamp\", k AS id, "
                 "CAST(sum(bytes) AS BIGINT) AS value, dim || '_bytes_total' AS type "
                 "FROM ekeyed GROUP BY hour_us, dim, k)")

HOURLY_METRICS_FROM_STREAM = ("WITH " + PARSED_EVENTS + ", " + _EVENTS_KEYED + ", " + _EVENT_HOURLY
                              + " SELECT * FROM hourly")

STREAM_QUOTA_BREACHES_ALL_HOURS = ("WITH " + PARSED_EVENTS + ", " + _EVENTS_KEYED + ", " + _EVENT_HOURLY
                                   + " " + _BREACH_SELECT)

STREAM_THEN_HOURLY_REPORT = (
    "WITH " + PARSED_EVENTS + ", " + _EVENTS_KEYED + ", " + _EVENT_HOURLY + " "
    + _BREACH_SELECT + " AND h.\"timestamp\" = TIMESTAMP '2026-03-04 19:00:00'")

# ---------------------------------------------------------------- windows

_WINDOWS = ("windows AS (SELECT win_us, k AS id, CAST(sum(bytes) AS BIGINT) AS value, "
            "dim || '_total_bytes' AS type FROM ekeyed GROUP BY win_us, dim, k)")

WINDOW_METRICS_BATCH = ("WITH " + PARSED_EVENTS + ", " + _EVENTS_KEYED + ", " + _WINDOWS
                        + " SELECT " + _ts("win_us") + " AS \"timestamp\", id, value, type FROM windows")

_CLOSED = (" SELECT " + _ts("win_us") + " AS \"timestamp\", id, value, type FROM windows "
           "WHERE win_us + " + str(WINDOW_US) + " <= (SELECT max(ts_us) - " + str(DELAY_US) + " FROM ev)")

WINDOW_METRICS = "WITH " + PARSED_EVENTS + ", " + _EVENTS_KEYED + ", " + _WINDOWS + _CLOSED
WINDOW_USER_BYTES = "SELECT * FROM (" + WINDOW_METRICS + ") WHERE type = 'user_total_bytes'"
WINDOW_ANTENNA_BYTES = "SELECT * FROM (" + WINDOW_METRICS + ") WHERE type = 'antenna_total_bytes'"
WINDOW_APP_BYTES = "SELECT * FROM (" + WINDOW_METRICS + ") WHERE type = 'app_total_bytes'"

WINDOW_METRICS_EXACTLY_ONCE = WINDOW_METRICS.replace(
    "FROM device_messages m)",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, \"partition\", \"offset\") AS rn "
    "FROM device_messages) WHERE rn = 1) m)")

STREAM_VS_BATCH_WINDOWS = (
    "WITH " + PARSED_EVENTS + ", " + _EVENTS_KEYED + ", " + _WINDOWS + " SELECT " + _ts("win_us")
    + " AS \"timestamp\", type, id, CASE WHEN win_us + " + str(WINDOW_US) + " <= (SELECT max(ts_us) - "
    + str(DELAY_US) + " FROM ev) THEN value END AS stream_value, value AS batch_value, "
    "CASE WHEN win_us + " + str(WINDOW_US) + " <= (SELECT max(ts_us) - " + str(DELAY_US)
    + " FROM ev) THEN 'equal' ELSE 'open' END AS status FROM windows")

# ---------------------------------------------------------------- hour-by-hour stream

BROKER_HOUR_BATCH = _floor("epoch_us(broker_time)", HOUR_US)


def audit_cte(batch: str = BROKER_HOUR_BATCH) -> str:
    """CTEs classifying every parsed event under micro-batches numbered by ``batch``."""
    return (
        "batched AS (SELECT *, " + batch + " AS batch FROM parsed), "
        "marks AS (SELECT batch, max(max(ts_us)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING "
        "AND 1 PRECEDING) - " + str(DELAY_US) + " AS wm FROM batched GROUP BY batch), "
        "audit AS (SELECT b.*, m.wm, " + _floor("ts_us", WINDOW_US) + " AS win_us, CASE "
        "WHEN ts_us IS NULL THEN 'no_time' "
        "WHEN m.wm IS NOT NULL AND " + _floor("ts_us", WINDOW_US) + " + " + str(WINDOW_US)
        + " <= m.wm THEN 'dropped' "
        "WHEN m.wm IS NOT NULL AND ts_us < m.wm THEN 'late' ELSE 'on_time' END AS status "
        "FROM batched b JOIN marks m USING (batch))")


_AUDIT = audit_cte()


def incremental_windows(batch: str = BROKER_HOUR_BATCH, max_lead_us: int | None = None) -> str:
    """Windows a stream emits when fed the micro-batches numbered by ``batch`` in order.

    With ``max_lead_us`` events stamped more than that after their broker
    time are left out first.
    """
    parsed = PARSED_EVENTS
    if max_lead_us is not None:
        parsed = PARSED_EVENTS.replace("parsed AS (", "all_parsed AS (") + (
            ", parsed AS (SELECT * FROM all_parsed WHERE ts_us IS NULL "
            "OR ts_us - epoch_us(broker_time) <= " + str(max_lead_us) + ")")
    return (
        "WITH " + parsed + ", " + audit_cte(batch)
        + ", ev AS (SELECT * FROM audit WHERE status IN ('on_time', 'late')), "
        "ekeyed AS (SELECT win_us, 'user' AS dim, id AS k, bytes FROM ev "
        "UNION ALL SELECT win_us, 'antenna', antenna_id, bytes FROM ev "
        "UNION ALL SELECT win_us, 'app', app, bytes FROM ev), " + _WINDOWS
        + " SELECT " + _ts("win_us") + " AS \"timestamp\", id, value, type FROM windows "
        "WHERE win_us + " + str(WINDOW_US) + " <= (SELECT max(ts_us) - " + str(DELAY_US) + " FROM parsed)")


LATE_EVENT_AUDIT = ("WITH " + PARSED_EVENTS + ", " + _AUDIT + " SELECT \"partition\", \"offset\", "
                    + _ts("ts_us") + " AS event_time, " + _ts("win_us") + " AS window_start, status FROM audit")

WINDOW_METRICS_INCREMENTAL = incremental_windows()

WINDOW_METRICS_INCREMENTAL_GUARDED = incremental_windows(max_lead_us=24 * HOUR_US)

STREAM_ARCHIVE_RECONCILIATION = (
    "WITH " + PARSED_EVENTS + ", " + _AUDIT + " SELECT " + _ts(_floor("ts_us", HOUR_US)) + " AS \"timestamp\", "
    "count(*) AS events, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS archived_bytes, "
    "CAST(coalesce(sum(CASE WHEN status <> 'dropped' THEN bytes END), 0) AS BIGINT) AS counted_bytes, "
    "CAST(count(*) FILTER (WHERE status = 'dropped') AS BIGINT) AS dropped_events, "
    "CAST(coalesce(sum(CASE WHEN status = 'dropped' THEN bytes END), 0) AS BIGINT) AS dropped_bytes "
    "FROM audit WHERE ts_us IS NOT NULL GROUP BY " + _floor("ts_us", HOUR_US))

# ---------------------------------------------------------------- served tables

READ_USER_METADATA = "SELECT id, name, email, quota FROM user_metadata"

SUBSCRIBER_KEY_CONFLICTS = (
    "SELECT id, count(*) AS row_count, count(DISTINCT quota) AS quota_count, "
    "(count(DISTINCT quota) > 1 OR (count(*) FILTER (WHERE quota IS NULL) > 0 AND count(quota) > 0)) "
    "AS conflicting FROM user_metadata GROUP BY id HAVING count(*) > 1")

_SERVED_UNION = ("SELECT '5m' AS grain, * FROM " + SERVED_WINDOW_ROWS + " "
                 "UNION ALL SELECT '1h' AS grain, * FROM " + SERVED_HOURLY_ROWS)

SERVED_DUPLICATE_KEYS = (
    "SELECT grain, \"timestamp\", type, id, count(*) AS row_count, count(DISTINCT value) AS value_count, "
    "count(DISTINCT value) > 1 AS conflicting FROM (" + _SERVED_UNION + ") "
    "GROUP BY grain, \"timestamp\", type, id HAVING count(*) > 1")

UNIFIED_METRICS_VIEW = (
    "SELECT \"timestamp\", grain, CASE WHEN type IN ('user_total_bytes', 'user_bytes_total') THEN 'user' "
    "WHEN type IN ('antenna_total_bytes', 'antenna_bytes_total') THEN 'antenna' "
    "WHEN type IN ('app_total_bytes', 'app_bytes_total') THEN 'app' END AS dimension, id, value, type "
    "FROM (" + _SERVED_UNION + ")")

NORMALIZE_HOURLY_STAMPS = ("SELECT " + _ts(_floor("epoch_us(\"timestamp\")", HOUR_US))
                           + " AS \"timestamp\", id, value, type FROM served_hourly_bytes")

DEDUPE_SERVED_BREACHES = "SELECT DISTINCT * FROM " + SERVED_BREACH_ROWS

HOURLY_SERVED_RECONCILIATION = (
    "WITH " + _ARCHIVE_KEYED + ", served AS (SELECT \"timestamp\", type, id, max(value) AS served_value, "
    "count(*) AS sn FROM "
    "(SELECT DISTINCT " + _ts(_floor("epoch_us(\"timestamp\")", HOUR_US)) + " AS \"timestamp\", id, value, type "
    "FROM served_hourly_bytes) GROUP BY \"timestamp\", type, id) "
    "SELECT coalesce(c.\"timestamp\", s.\"timestamp\") AS \"timestamp\", coalesce(c.type, s.type) AS type, "
    "coalesce(c.id, s.id) AS id, c.value AS computed_value, s.served_value, "
    "CASE WHEN s.sn IS NULL THEN 'missing' WHEN c.n IS NULL THEN 'extra' "
    "WHEN c.value IS NOT DISTINCT FROM s.served_value THEN 'equal' ELSE 'differs' END AS status "
    "FROM hourly c FULL OUTER JOIN served s ON c.\"timestamp\" IS NOT DISTINCT FROM s.\"timestamp\" "
    "AND c.type IS NOT DISTINCT FROM s.type AND c.id IS NOT DISTINCT FROM s.id")

STREAM_QUOTA_ALERTS = (
    "WITH " + PARSED_EVENTS + ", " + _EVENTS_KEYED + ", " + _EVENT_HOURLY + " "
    + _BREACH_SELECT + " AND epoch_us(h.\"timestamp\") + " + str(HOUR_US)
    + " <= (SELECT max(ts_us) - " + str(DELAY_US) + " FROM ev)")

STREAM_START_OFFSETS = ("SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\" "
                        "FROM " + MESSAGE_ROWS + " WHERE false")
