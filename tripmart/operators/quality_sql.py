"""Reference SQL (DuckDB dialect) for the data-quality and audit reports; used by the tests."""

from __future__ import annotations

from tripmart.operators.layers_sql import RAW_COLUMNS_SQL, with_layers

ORPHAN_LOCATION_IDS_SQL = with_layers("""
SELECT role, location_id, count(*) AS trip_count FROM (
  SELECT 'pickup' AS role, PULocationID AS location_id FROM bronze
  UNION ALL SELECT 'dropoff', DOLocationID FROM bronze)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM zone_ids)
GROUP BY 1, 2""")

DUPLICATE_RAW_TRIPS_SQL = f"""
SELECT {", ".join(f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END"
                  if c not in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag",
                               "PULocationID", "DOLocationID") else c
                  for c in RAW_COLUMNS_SQL.split(", "))},
       count(*) AS copies
FROM taxi_trips GROUP BY ALL HAVING count(*) > 1"""

ISSUE_COUNTS_BY_DAY_SQL = with_layers("""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, error_type, count(*) AS issues
FROM classified WHERE error_type IS NOT NULL GROUP BY 1, 2""")

ISSUE_RATE_BY_VENDOR_SQL = with_layers("""
SELECT v.VendorID, v.raw_rows, v.rejected_rows, v.rejected_rows / v.raw_rows AS reject_rate,
       t.error_type AS top_error_type
FROM (SELECT VendorID, count(*) AS raw_rows, count(error_type) AS rejected_rows
      FROM classified GROUP BY 1) v
LEFT JOIN (SELECT VendorID, error_type FROM (
             SELECT VendorID, error_type,
                    row_number() OVER (PARTITION BY VendorID ORDER BY count(*) DESC, error_type) AS r
             FROM classified WHERE error_type IS NOT NULL GROUP BY 1, 2) WHERE r = 1) t
  ON v.VendorID IS NOT DISTINCT FROM t.VendorID""")

AUDIT_HISTORY_SQL = """
SELECT audit_id, target_table, status, rows_processed, execution_time FROM load_audit
ORDER BY execution_time DESC NULLS LAST, audit_id DESC"""

AUDIT_LATEST_STATUS_SQL = """
SELECT a.target_table, l.status AS last_status, l.rows_processed AS last_rows,
       l.execution_time AS last_time, a.last_success_time, a.attempts, a.failures
FROM (SELECT target_table, max(execution_time) FILTER (WHERE status = 'SUCCESS') AS last_success_time,
             count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failures
      FROM load_audit GROUP BY 1) a
JOIN (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY target_table
                                     ORDER BY execution_time IS NOT NULL DESC,
                                              execution_time DESC, audit_id DESC) AS r
        FROM load_audit) WHERE r = 1) l
  ON a.target_table IS NOT DISTINCT FROM l.target_table"""

_DOUBLE_COLUMNS = ["VendorID", "passenger_count", "trip_distance", "RatecodeID", "payment_type",
                   "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
                   "cbd_congestion_fee"]


def _profile_arm(c: str) -> str:
    nan = (f"count(*) FILTER (WHERE lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'))"
           if c in _DOUBLE_COLUMNS else "0")
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count, "
            f"{nan} AS nan_count, count(DISTINCT {c}) AS distinct_values FROM taxi_trips")


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_arm(c) for c in RAW_COLUMNS_SQL.split(", "))

LOAD_BRONZE_TRIPS_SQL = with_layers("SELECT * FROM bronze")

LOAD_BRONZE_ZONES_SQL = with_layers("SELECT LocationID, Borough, Zone, service_zone FROM bronze_zones")
