"""Every named report equals its DuckDB statement over the same tables, row for row.

The session time zone is deliberately not UTC: results must not depend on it.
"""

import os

import pytest

from bytemeter.plans import catalog, catalog_sql as sql, usage_sql
from compare import differences, duck_over

CASES = {
    "parse_device_messages": (catalog.parse_device_messages, sql.PARSE_DEVICE_MESSAGES),
    "archive_projection": (catalog.archive_projection, sql.ARCHIVE_PROJECTION),
    "archive_projection_with_time": (catalog.archive_projection_with_time, sql.ARCHIVE_PROJECTION_WITH_TIME),
    "dedupe_landed_messages": (catalog.dedupe_landed_messages, sql.DEDUPE_LANDED_MESSAGES),
    "quarantine_bad_messages": (catalog.quarantine_bad_messages, sql.QUARANTINE_BAD_MESSAGES),
    "hourly_user_bytes": (catalog.hourly_user_bytes, sql.HOURLY_USER_BYTES),
    "hourly_antenna_bytes": (catalog.hourly_antenna_bytes, sql.HOURLY_ANTENNA_BYTES),
    "hourly_app_bytes": (catalog.hourly_app_bytes, sql.HOURLY_APP_BYTES),
    "hourly_metrics": (catalog.hourly_metrics, sql.HOURLY_METRICS),
    "hourly_metrics_all_hours": (catalog.hourly_metrics_all_hours, sql.HOURLY_METRICS_ALL_HOURS),
    "quota_breaches": (catalog.quota_breaches, sql.QUOTA_BREACHES),
    "quota_breaches_all_hours": (catalog.quota_breaches_all_hours, sql.QUOTA_BREACHES_ALL_HOURS),
    "dimension_totals_check": (catalog.dimension_totals_check, sql.DIMENSION_TOTALS_CHECK),
    "hourly_metrics_from_stream": (catalog.hourly_metrics_from_stream, sql.HOURLY_METRICS_FROM_STREAM),
    "stream_quota_breaches_all_hours": (catalog.stream_quota_breaches_all_hours,
                                        sql.STREAM_QUOTA_BREACHES_ALL_HOURS),
    "archive_hour_scan": (catalog.archive_hour_scan, sql.ARCHIVE_HOUR_SCAN),
    "read_user_metadata": (catalog.read_user_metadata, sql.READ_USER_METADATA),
    "subscriber_key_conflicts": (catalog.subscriber_key_conflicts, sql.SUBSCRIBER_KEY_CONFLICTS),
    "served_duplicate_keys": (catalog.served_duplicate_keys, sql.SERVED_DUPLICATE_KEYS),
    "unified_metrics_view": (catalog.unified_metrics_view, sql.UNIFIED_METRICS_VIEW),
    "normalize_hourly_stamps": (catalog.normalize_hourly_stamps, sql.NORMALIZE_HOURLY_STAMPS),
    "dedupe_served_breaches": (catalog.dedupe_served_breaches, sql.DEDUPE_SERVED_BREACHES),
    "hourly_served_reconciliation": (catalog.hourly_served_reconciliation, sql.HOURLY_SERVED_RECONCILIATION),
    "window_metrics_batch": (catalog.window_metrics_batch, sql.WINDOW_METRICS_BATCH),
    "window_metrics_exactly_once": (catalog.window_metrics_exactly_once, sql.WINDOW_METRICS_EXACTLY_ONCE),
    "late_event_audit": (catalog.late_event_audit, sql.LATE_EVENT_AUDIT),
    "window_metrics_incremental": (catalog.window_metrics_incremental, sql.WINDOW_METRICS_INCREMENTAL),
    "window_metrics_incremental_guarded": (catalog.window_metrics_incremental_guarded,
                                           sql.WINDOW_METRICS_INCREMENTAL_GUARDED),
    "stream_archive_reconciliation": (catalog.stream_archive_reconciliation,
                                      sql.STREAM_ARCHIVE_RECONCILIATION),
    "window_metrics": (catalog.window_metrics, sql.WINDOW_METRICS),
    "window_user_bytes": (catalog.window_user_bytes, sql.WINDOW_USER_BYTES),
    "stream_vs_batch_windows": (catalog.stream_vs_batch_windows, sql.STREAM_VS_BATCH_WINDOWS),
    "metering_stream_job": (catalog.metering_stream_job, sql.WINDOW_METRICS),
    "archive_stream_job": (catalog.archive_stream_job, sql.ARCHIVE_PROJECTION),
    "hourly_rollup_job": (catalog.hourly_rollup_job, sql.HOURLY_METRICS),
    "stream_then_hourly_report": (catalog.stream_then_hourly_report, sql.STREAM_THEN_HOURLY_REPORT),
    "archive_compaction": (catalog.archive_compaction, sql.ARCHIVE_COMPACTION),
    "stream_quota_alerts": (catalog.stream_quota_alerts, sql.STREAM_QUOTA_ALERTS),
    "antenna_load_report": (catalog.antenna_load_report, usage_sql.ANTENNA_LOAD_REPORT),
    "subscriber_usage_statement": (catalog.subscriber_usage_statement, usage_sql.SUBSCRIBER_USAGE_STATEMENT),
    "uncovered_usage_report": (catalog.uncovered_usage_report, usage_sql.UNCOVERED_USAGE_REPORT),
    "quota_crossing_times": (catalog.quota_crossing_times, usage_sql.QUOTA_CROSSING_TIMES),
    "breach_double_count_audit": (catalog.breach_double_count_audit, usage_sql.BREACH_DOUBLE_COUNT_AUDIT),
    "antenna_movement_matrix": (catalog.antenna_movement_matrix, usage_sql.ANTENNA_MOVEMENT_MATRIX),
    "metering_accounting_job": (catalog.metering_accounting_job, usage_sql.METERING_ACCOUNTING_JOB),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    query, statement = CASES[name]
    only_spark, only_duck, n_spark, n_duck = differences(query(spark, folder), con, statement)
    assert not only_spark and not only_duck, (name, n_spark, n_duck, only_spark, only_duck)


def test_sf001_hour_has_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert catalog.hourly_metrics(spark, folder).count() > 0
    assert catalog.quota_breaches(spark, folder).count() > 0
