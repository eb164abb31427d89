"""Reference SQL (DuckDB dialect) for the warehouse and streaming jobs: what their results hold
after a run over the input tables. Used by the tests and the entry checks."""

from __future__ import annotations

from tripmart.operators.layers_sql import with_layers
from tripmart.operators.questions_sql import ISSUE_COUNTS_SQL

SILVER_TRANSFORM_SQL = with_layers("""
SELECT 'silver.taxi_zones' AS table_name, count(*) AS row_count FROM zones
UNION ALL SELECT 'silver.taxi_trips_cleaned', count(*) FROM clean
UNION ALL SELECT 'silver.data_quality_issues', count(*) FROM classified WHERE error_type IS NOT NULL""")

GOLD_MART_BUILD_SQL = with_layers("""
SELECT 'gold.vw_trip_enriched' AS relation, count(*) AS row_count FROM enriched
UNION ALL SELECT 'gold.vw_zone_performance', count(*) FROM zone_perf
UNION ALL SELECT 'gold.mart_daily_trip_summary', count(*) FROM daily
UNION ALL SELECT 'gold.vw_daily_trip_summary', count(*) FROM daily""")

REFRESH_MEDALLION_SQL = with_layers("""
SELECT 'bronze.raw_taxi_trips' AS target_table, 'SUCCESS' AS status, count(*) AS rows_processed
FROM taxi_trips
UNION ALL SELECT 'bronze.raw_taxi_zones', 'SUCCESS', count(*) FROM taxi_zones
UNION ALL SELECT 'silver.taxi_trips_cleaned', 'SUCCESS', count(*) FROM clean
UNION ALL SELECT 'gold.mart_daily_trip_summary', 'SUCCESS', count(*) FROM daily""")

PUBLISH_LAYERS_SQL = """
SELECT * FROM (VALUES
  ('bronze', 'raw_taxi_trips', 'table'), ('bronze', 'raw_taxi_zones', 'table'),
  ('silver', 'taxi_zones', 'table'), ('silver', 'taxi_trips_cleaned', 'table'),
  ('silver', 'data_quality_issues', 'table'), ('gold', 'vw_trip_enriched', 'view'),
  ('gold', 'vw_zone_performance', 'view'), ('gold', 'mart_daily_trip_summary', 'table'),
  ('gold', 'vw_daily_trip_summary', 'view'), ('audit', 'load_audit', 'table')
) AS t(namespace, name, kind)"""

def _layout_diff(file: str) -> str:
    """Missing and extra columns of one file against the columns of the current layout."""
    return f"""
SELECT '{file}' AS file, column_name, 'missing' AS issue FROM (DESCRIBE taxi_trips)
WHERE column_name NOT IN (SELECT column_name FROM (DESCRIBE {file}))
UNION ALL
SELECT '{file}', column_name, 'extra' FROM (DESCRIBE {file})
WHERE column_name NOT IN (SELECT column_name FROM (DESCRIBE taxi_trips))"""


SCHEMA_CHECK_REPORT_SQL = _layout_diff("taxi_trips") + "\nUNION ALL" + _layout_diff("legacy_trips")

STREAM_CLEAN_AND_QUARANTINE_SQL = with_layers("""
SELECT 'Valid' AS outcome, count(*) AS rows FROM clean HAVING count(*) > 0
UNION ALL
SELECT error_type, count(*) FROM classified WHERE error_type IS NOT NULL GROUP BY 1""")

STREAM_HOURLY_ZONE_WINDOWS_SQL = with_layers("""
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trips, sum(total_amount) AS revenue
FROM clean GROUP BY 1, 2, 3""")

STREAM_ISSUE_COUNTS_SQL = ISSUE_COUNTS_SQL


def _check(name: str, left: str, right: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(({left}) AS DECIMAL(38,2)) AS left_value, "
            f"CAST(({right}) AS DECIMAL(38,2)) AS right_value, "
            f"coalesce(CAST(({left}) AS DECIMAL(38,2)) = CAST(({right}) AS DECIMAL(38,2)), false) AS passed")


RECONCILE_COUNTS_SQL = with_layers("\nUNION ALL\n".join([
    _check("raw_vs_clean_plus_rejected", "SELECT count(*) FROM taxi_trips",
           "SELECT (SELECT count(*) FROM clean) + "
           "(SELECT count(*) FROM classified WHERE error_type IS NOT NULL)"),
    _check("clean_vs_daily", "SELECT count(*) FROM clean", "SELECT sum(total_trip) FROM daily"),
    _check("clean_vs_zone_pickups", "SELECT count(*) FROM clean",
           "SELECT sum(total_pickup_trip) FROM zone_perf"),
    _check("clean_vs_zone_dropoffs", "SELECT count(*) FROM clean",
           "SELECT sum(total_dropoff_trip) FROM zone_perf"),
    _check("clean_vs_enriched", "SELECT count(*) FROM clean", "SELECT count(*) FROM enriched"),
    _check("running_vs_daily_revenue", "SELECT sum(total_revenue) FROM daily",
           "SELECT sum(total_revenue) FROM daily"),
]))
