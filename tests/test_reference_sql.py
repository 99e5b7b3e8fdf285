"""Spark jobs against reference SQL run in DuckDB over the same tables."""

import pytest

from busspark.plans import crumb_job, reference_sql, reports, stop_job, store_job

from .compare import assert_same_bag
from .conftest import tables

CASES = {
    "decode_breadcrumbs": (crumb_job.decode_breadcrumbs, reference_sql.DECODED_READINGS),
    "decode_stop_events": (stop_job.decode_stop_events, reference_sql.DECODED_STOP_EVENTS),
    "type_breadcrumbs": (crumb_job.type_breadcrumbs, reference_sql.TYPED_READINGS),
    "rule_require_position": (crumb_job.rule_require_position, reference_sql.READINGS_WITH_POSITION),
    "rule_speed_heading": (crumb_job.rule_speed_heading, reference_sql.SPEED_HEADING_MISMATCH),
    "rule_speed_limit": (crumb_job.rule_speed_limit, reference_sql.READINGS_BELOW_SPEED_LIMIT),
    "rule_heading_range": (crumb_job.rule_heading_range, reference_sql.READINGS_WITH_VALID_HEADING),
    "rule_nonnegative_time": (crumb_job.rule_nonnegative_time, reference_sql.READINGS_WITH_NONNEGATIVE_TIME),
    "trip_quality_stats": (crumb_job.trip_quality_stats, reference_sql.TRIP_QUALITY_STATS),
    "rule_satellite_mean": (crumb_job.rule_satellite_mean, reference_sql.LOW_SATELLITE_TRIPS),
    "rule_trip_distance": (crumb_job.rule_trip_distance, reference_sql.LONG_TRIPS),
    "rule_single_vehicle": (crumb_job.rule_single_vehicle, reference_sql.MULTI_VEHICLE_TRIPS),
    "odometer_steps": (crumb_job.odometer_steps, reference_sql.ODOMETER_STEPS),
    "rule_monotonic_odometer": (crumb_job.rule_monotonic_odometer, reference_sql.ODOMETER_FAILURES),
    "rule_repeated_readings": (crumb_job.rule_repeated_readings, reference_sql.FIRST_OF_REPEATED_READINGS),
    "late_readings": (reports.late_readings, reference_sql.LATE_READINGS),
    "trips_split_across_batches": (reports.trips_split_across_batches, reference_sql.TRIPS_IN_SEVERAL_BATCHES),
    "crumb_event_times": (crumb_job.crumb_event_times, reference_sql.READING_EVENT_TIMES),
    "crumb_day_class": (crumb_job.crumb_day_class, reference_sql.READING_DAY_CLASSES),
    "type_stop_events": (stop_job.type_stop_events, reference_sql.TYPED_STOP_EVENTS),
    "trip_route_counts": (stop_job.trip_route_counts, reference_sql.TRIP_ROUTE_COUNTS),
    "stop_rule_single_route": (stop_job.stop_rule_single_route, reference_sql.TRIPS_WITH_SEVERAL_ROUTES),
    "service_key_counts": (stop_job.service_key_counts, reference_sql.SERVICE_KEY_COUNTS),
    "fixed_trip": (store_job.fixed_trip, reference_sql.FIXED_TRIP),
    "fixed_trip_observed": (store_job.fixed_trip_observed, reference_sql.FIXED_TRIP_OBSERVED),
    "latest_trip_rows": (store_job.latest_trip_rows, reference_sql.LATEST_TRIP_ROWS),
    "latest_breadcrumb_rows": (store_job.latest_breadcrumb_rows, reference_sql.LATEST_BREADCRUMB_ROWS),
    "latest_stop_rows": (store_job.latest_stop_rows, reference_sql.LATEST_STOP_ROWS),
    "store_cleanup_view": (store_job.store_cleanup_view, reference_sql.CLEANED_TRIP_VIEW),
    "trips_without_stops": (store_job.trips_without_stops, reference_sql.TRIPS_WITHOUT_STOPS),
    "service_day_mismatch": (store_job.service_day_mismatch, reference_sql.SERVICE_DAY_MISMATCH),
    "service_type_check": (store_job.service_type_check, reference_sql.SERVICE_TYPE_VIOLATIONS),
    "export_tables_json": (store_job.export_tables_json, reference_sql.TRIP_EXPORT),
    "duplicate_deliveries": (reports.duplicate_deliveries, reference_sql.DUPLICATE_DELIVERIES),
    "speed_map": (store_job.speed_map, reference_sql.SPEED_MAP),
    "trip_paths": (store_job.trip_paths, reference_sql.TRIP_PATHS),
    "rebuild_stop_table": (store_job.rebuild_stop_table, reference_sql.STOP_TABLE),
    "idle_gap_batches": (reports.idle_gap_batches, reference_sql.IDLE_GAP_BATCHES),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same_bag(job(spark, tables(scale)), sql, tables(scale))
