"""Each job against a DuckDB statement of its result, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from sensorflow.plans import decimals, events, ingest, lines, log, readings, streams, upkeep, walk
from tests.compare import assert_same, duck

CASES = [
    (lines.line_fields, lines.LINE_FIELDS_SQL),
    (lines.validate_lines, lines.VALIDATE_LINES_SQL),
    (lines.parse_readings, lines.PARSE_READINGS_SQL),
    (lines.quarantine_bad_lines, lines.QUARANTINE_BAD_LINES_SQL),
    (lines.float32_value, lines.FLOAT32_VALUE_SQL),
    (lines.arrival_time, lines.ARRIVAL_TIME_SQL),
    (lines.explode_tokens, lines.EXPLODE_TOKENS_SQL),
    (lines.dedupe_replayed_deliveries, lines.DEDUPE_REPLAYED_DELIVERIES_SQL),
    (lines.clock_jump_report, lines.CLOCK_JUMP_REPORT_SQL),
    (lines.reject_reasons_by_source, lines.REJECT_REASONS_BY_SOURCE_SQL),
    (lines.reconcile_ingest, lines.RECONCILE_INGEST_SQL),
    (lines.burst_loss_by_sensor_day, lines.BURST_LOSS_BY_SENSOR_DAY_SQL),
    (lines.top_sensors_by_lines, lines.TOP_SENSORS_BY_LINES_SQL),
    (lines.name_variant_report, lines.NAME_VARIANT_REPORT_SQL),
    (lines.approx_top_sensors, lines.APPROX_TOP_SENSORS_SQL),
    (lines.file_ingest_report, lines.FILE_INGEST_REPORT_SQL),
    (lines.redelivery_report, lines.REDELIVERY_REPORT_SQL),
    (readings.scan_readings, readings.SCAN_READINGS_SQL),
    (readings.project_series, readings.PROJECT_SERIES_SQL),
    (readings.chart_viewer_read, readings.CHART_VIEWER_READ_SQL),
    (readings.ordered_series, readings.ORDERED_SERIES_SQL),
    (readings.sensor_range_read, readings.SENSOR_RANGE_READ_SQL),
    (readings.collect_series_daily, readings.COLLECT_SERIES_DAILY_SQL),
    (readings.chart_points, readings.CHART_POINTS_SQL),
    (readings.sensor_daily_stats, readings.SENSOR_DAILY_STATS_SQL),
    (readings.sensor_rollups, readings.SENSOR_ROLLUPS_SQL),
    (readings.sensor_daily_coverage, readings.SENSOR_DAILY_COVERAGE_SQL),
    (readings.latest_reading_per_sensor, readings.LATEST_READING_PER_SENSOR_SQL),
    (readings.reading_gaps, readings.READING_GAPS_SQL),
    (readings.decimal_value, readings.DECIMAL_VALUE_SQL),
    (readings.stale_sensors, readings.STALE_SENSORS_SQL),
    (readings.ewma_smoothing, readings.EWMA_SMOOTHING_SQL),
    (log.last_write_wins, log.LAST_WRITE_WINS_SQL),
    (log.last_write_wins_per_second, log.LAST_WRITE_WINS_PER_SECOND_SQL),
    (log.count_readings, log.COUNT_READINGS_SQL),
    (log.merge_log_into_readings, log.MERGE_LOG_INTO_READINGS_SQL),
    (log.cluster_by_sensor, log.CLUSTER_BY_SENSOR_SQL),
    (log.log_batch_audit, log.LOG_BATCH_AUDIT_SQL),
    (log.nonfinite_values_by_sensor, log.NONFINITE_VALUES_BY_SENSOR_SQL),
    (decimals.decimal_as_double, decimals.DECIMAL_AS_DOUBLE_SQL),
    (decimals.decimal_daily_sums, decimals.DECIMAL_DAILY_SUMS_SQL),
    (walk.sample_index, walk.SAMPLE_INDEX_SQL),
    (walk.running_level, walk.RUNNING_LEVEL_SQL),
    (walk.cadence_times, walk.CADENCE_TIMES_SQL),
    (walk.walk_readings, walk.WALK_READINGS_SQL),
    (events.events_stored_per_sensor, events.EVENTS_STORED_PER_SENSOR_SQL),
    (events.events_hourly_last_write, events.EVENTS_HOURLY_LAST_WRITE_SQL),
    (events.events_daily_series, events.EVENTS_DAILY_SERIES_SQL),
    (events.events_chart_points, events.EVENTS_CHART_POINTS_SQL),
    (ingest.ingest_line_stream, ingest.INGEST_LINE_STREAM_SQL),
    (ingest.ingest_into_existing, ingest.INGEST_INTO_EXISTING_SQL),
    (ingest.compact_readings_table, ingest.COMPACT_READINGS_TABLE_SQL),
    (ingest.ensure_readings_table, ingest.ENSURE_READINGS_TABLE_SQL),
    (ingest.ingest_fail_fast, ingest.INGEST_FAIL_FAST_SQL),
    (ingest.decimal_ingest, ingest.DECIMAL_INGEST_SQL),
    (ingest.ingested_hourly_series, ingest.INGESTED_HOURLY_SERIES_SQL),
    (upkeep.withdraw_faulty_readings, upkeep.WITHDRAW_FAULTY_READINGS_SQL),
    (upkeep.archive_old_readings, upkeep.ARCHIVE_OLD_READINGS_SQL),
    (upkeep.audit_readings_table, upkeep.AUDIT_READINGS_TABLE_SQL),
    (upkeep.unify_sensor_names, upkeep.UNIFY_SENSOR_NAMES_SQL),
    (upkeep.backfill_outages, upkeep.BACKFILL_OUTAGES_SQL),
    (upkeep.undo_ingest_batches, upkeep.UNDO_INGEST_BATCHES_SQL),
    (upkeep.readings_change_feed, upkeep.READINGS_CHANGE_FEED_SQL),
    (upkeep.repair_clock_jumps, upkeep.REPAIR_CLOCK_JUMPS_SQL),
    (readings.sensors_moving_with_boiler, readings.SENSORS_MOVING_WITH_BOILER_SQL),
    (readings.time_weighted_daily_means, readings.TIME_WEIGHTED_DAILY_MEANS_SQL),
    (streams.stream_range_alerts, streams.STREAM_RANGE_ALERTS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, folder, job, sql):
    path = os.path.join(root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    assert_same(job(spark, path), duck(path), sql)
