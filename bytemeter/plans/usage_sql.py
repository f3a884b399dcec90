"""DuckDB SQL stating what the usage reports and the record accounting return."""

from bytemeter.plans.catalog_sql import (
    BROKER_HOUR_BATCH, DELAY_US, HOUR_US, PARSED_EVENTS, WINDOW_US, _floor, _ts, audit_cte, incremental_windows,
)

_DATED = ("dated AS (SELECT make_timestamp(\"year\", \"month\", \"day\", \"hour\", 0, 0.0) AS ts, * FROM device_archive "
          "WHERE \"year\" IS NOT NULL AND \"month\" IS NOT NULL AND \"day\" IS NOT NULL AND \"hour\" IS NOT NULL)")

ANTENNA_LOAD_REPORT = (
    "WITH " + _DATED + ", hours AS (SELECT antenna_id, ts, CAST(sum(bytes) AS BIGINT) AS b, count(DISTINCT id) AS n "
    "FROM dated GROUP BY antenna_id, ts), "
    "peaks AS (SELECT *, row_number() OVER (PARTITION BY antenna_id ORDER BY b DESC, ts) AS place FROM hours WHERE b IS NOT NULL), "
    "loads AS (SELECT antenna_id, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT id) AS subscribers FROM dated GROUP BY antenna_id) "
    "SELECT l.antenna_id, l.bytes, l.bytes / nullif((SELECT CAST(sum(bytes) AS DOUBLE) FROM dated), 0) AS share, l.subscribers, "
    "p.ts AS peak_hour, p.b AS peak_bytes, p.n AS peak_subscribers "
    "FROM loads l LEFT JOIN peaks p ON l.antenna_id IS NOT DISTINCT FROM p.antenna_id AND p.place = 1")

SUBSCRIBER_USAGE_STATEMENT = (
    "WITH " + _DATED + ", users AS (SELECT DISTINCT id, email, quota FROM user_metadata WHERE id IS NOT NULL), "
    "hours AS (SELECT id, ts, CAST(sum(bytes) AS BIGINT) AS b FROM dated GROUP BY id, ts), "
    "peaks AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY b DESC, ts) AS place FROM hours WHERE b IS NOT NULL), "
    "apps AS (SELECT id, app, sum(bytes) AS b FROM dated WHERE app IS NOT NULL GROUP BY id, app), "
    "tops AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY b DESC, encode(app)) AS place FROM apps WHERE b IS NOT NULL) "
    "SELECT u.id, u.email, u.quota, CAST(coalesce((SELECT sum(b) FROM hours h WHERE h.id = u.id), 0) AS BIGINT) AS total_bytes, "
    "(SELECT count(*) FROM hours h WHERE h.id = u.id) AS active_hours, "
    "(SELECT count(*) FROM hours h WHERE h.id = u.id AND h.b > u.quota) AS breach_hours, "
    "p.ts AS peak_hour, p.b AS peak_bytes, t.app AS top_app FROM users u "
    "LEFT JOIN peaks p ON p.id = u.id AND p.place = 1 LEFT JOIN tops t ON t.id = u.id AND t.place = 1")

UNCOVERED_USAGE_REPORT = (
    "WITH totals AS (SELECT id, count(*) AS events, CAST(sum(bytes) AS BIGINT) AS bytes FROM device_archive GROUP BY id), "
    "judged AS (SELECT t.*, (SELECT count(*) FROM user_metadata u WHERE u.id = t.id) AS known, "
    "(SELECT min(u.id) FROM user_metadata u WHERE lower(trim(u.id, ' ')) = lower(trim(t.id, ' '))) AS stored FROM totals t "
    "WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM user_metadata WHERE id IS NOT NULL AND quota IS NOT NULL)) "
    "SELECT id, CASE WHEN id IS NULL THEN 'missing' WHEN known > 0 THEN 'no_quota' WHEN stored IS NOT NULL THEN 'misspelt' "
    "ELSE 'unknown' END AS reason, CASE WHEN known = 0 THEN stored END AS subscriber_id, events, bytes FROM judged")

_USED = ("used AS (SELECT id, " + _floor("ts_us", HOUR_US) + " AS hour_us, ts_us, value, bytes FROM parsed "
         "WHERE ts_us IS NOT NULL AND id IS NOT NULL)")

QUOTA_CROSSING_TIMES = (
    "WITH " + PARSED_EVENTS + ", " + _USED + ", running AS (SELECT DISTINCT id, hour_us, ts_us, CAST(sum(bytes) OVER "
    "(PARTITION BY id, hour_us ORDER BY ts_us RANGE UNBOUNDED PRECEDING) AS BIGINT) AS total FROM used), "
    "accounts AS (SELECT id, email, quota, row_number() OVER () AS account FROM user_metadata), "
    "crossed AS (SELECT r.*, a.email, a.quota, row_number() OVER (PARTITION BY r.hour_us, a.account ORDER BY r.ts_us) AS place "
    "FROM running r JOIN accounts a ON r.id = a.id AND r.total > a.quota) "
    "SELECT " + _ts("hour_us") + " AS \"timestamp\", id, email, quota, " + _ts("ts_us") + " AS crossed_at, total AS usage_then "
    "FROM crossed WHERE place = 1")

BREACH_DOUBLE_COUNT_AUDIT = (
    "WITH " + PARSED_EVENTS + ", " + _USED + ", reported AS (SELECT id, hour_us, CAST(sum(bytes) AS BIGINT) AS total FROM used "
    "GROUP BY id, hour_us), single AS (SELECT id, hour_us, CAST(sum(bytes) AS BIGINT) AS once FROM "
    "(SELECT DISTINCT id, hour_us, value, bytes FROM used) GROUP BY id, hour_us) "
    "SELECT DISTINCT " + _ts("r.hour_us") + " AS \"timestamp\", r.id, u.email, u.quota, r.total AS usage, s.once AS single_usage, "
    "s.once > u.quota AS stands FROM reported r JOIN single s ON r.id = s.id AND r.hour_us = s.hour_us "
    "JOIN user_metadata u ON r.id = u.id AND r.total > u.quota")

_JUDGED_EVENTS = PARSED_EVENTS.replace("parsed AS (", "all_parsed AS (") + (
    ", judged AS (SELECT *, CASE WHEN value IS NULL OR NOT is_object THEN 'unparseable' WHEN ts_us IS NULL THEN 'no_time' "
    "WHEN bytes IS NULL THEN 'no_bytes' WHEN ts_us - epoch_us(broker_time) > " + str(24 * HOUR_US) + " THEN 'ahead' END AS reason "
    "FROM all_parsed), parsed AS (SELECT * FROM judged WHERE reason IS NULL)")

METERING_ACCOUNTING_JOB = (
    "WITH " + _JUDGED_EVENTS + ", " + audit_cte() + ", fates AS (SELECT broker_time, reason AS outcome, bytes FROM judged "
    "WHERE reason IS NOT NULL UNION ALL SELECT broker_time, CASE WHEN status = 'dropped' THEN 'dropped' WHEN win_us + "
    + str(WINDOW_US) + " > (SELECT max(ts_us) - " + str(DELAY_US) + " FROM parsed) THEN 'open' ELSE 'served' END, bytes FROM audit) "
    "SELECT " + _ts(BROKER_HOUR_BATCH) + " AS \"timestamp\", outcome, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS bytes "
    "FROM fates GROUP BY " + BROKER_HOUR_BATCH + ", outcome")

# The windows that the accounted records emit.
ACCOUNTED_WINDOWS = incremental_windows().replace(PARSED_EVENTS, _JUDGED_EVENTS)

ANTENNA_MOVEMENT_MATRIX = (
    "WITH " + PARSED_EVENTS + ", seen AS (SELECT lower(trim(id, ' ')) AS id, lower(trim(antenna_id, ' ')) AS antenna, ts_us FROM parsed "
    "WHERE ts_us IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL), steps AS (SELECT id, antenna AS to_antenna, "
    "lag(antenna) OVER (PARTITION BY id ORDER BY ts_us, encode(antenna)) AS from_antenna FROM seen) "
    "SELECT from_antenna, to_antenna, count(*) AS moves, count(DISTINCT id) AS subscribers FROM steps "
    "WHERE from_antenna <> to_antenna GROUP BY from_antenna, to_antenna")
