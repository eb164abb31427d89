"""Reference SQL (DuckDB dialect) for the ten reporting questions; used by the tests."""

from __future__ import annotations

from tripmart.operators.layers_sql import with_layers

TRIPS_IN_PERIOD_SQL = with_layers("""
SELECT CAST(sum(total_trip) AS BIGINT) AS total_valid_trips FROM daily
WHERE pickup_date >= DATE '2026-01-01' AND pickup_date < DATE '2026-02-01'""")

BUSIEST_DAY_SQL = with_layers("""
SELECT pickup_date, total_trip FROM daily ORDER BY total_trip DESC, pickup_date LIMIT 1""")

BUSIEST_PICKUP_ZONE_SQL = with_layers("""
SELECT borough, zone, total_pickup_trip FROM zone_perf
ORDER BY total_pickup_trip DESC, location_id LIMIT 1""")

TOP_ROUTES_SQL = with_layers("""
SELECT pickup_zone, dropoff_zone, count(*) AS total_trip FROM enriched
GROUP BY pickup_zone, dropoff_zone
ORDER BY total_trip DESC, pickup_zone NULLS LAST, dropoff_zone NULLS LAST LIMIT 5""")

ISSUE_COUNTS_SQL = with_layers("""
SELECT error_type, count(*) AS issue_count FROM classified WHERE error_type IS NOT NULL
GROUP BY error_type ORDER BY issue_count DESC, error_type""")

ANOMALOUS_DAYS_SQL = with_layers("""
SELECT pickup_date, total_trip, round(avg(total_trip) OVER (), 0) AS average_trip FROM daily
QUALIFY abs(total_trip - avg(total_trip) OVER ()) > 2 * stddev_samp(total_trip) OVER ()""")

TOP_REVENUE_ZONES_SQL = with_layers("""
SELECT zone, total_revenue FROM zone_perf ORDER BY total_revenue DESC, location_id LIMIT 10""")

# Tips are summed in millionths and rounded half away from zero to cents in whole numbers.
BUSY_LOW_TIP_ZONES_SQL = with_layers("""
, compared AS (
  SELECT *, total_pickup_trip > avg(total_pickup_trip) OVER () AND average_tip < avg(average_tip) OVER () AS chosen
  FROM zone_perf
), tips AS (
  SELECT pickup_location_id AS location_id, CAST(sum(CAST(tip_amount AS DECIMAL(18,6))) * 1000000 AS HUGEINT) AS micros,
         10000 * count(*) AS per_cent
  FROM clean GROUP BY ALL
)
SELECT zone, total_pickup_trip,
       CAST(CAST(sign(micros) * ((2 * abs(micros) + per_cent) // (2 * per_cent)) AS DECIMAL(38,0)) * 0.01 AS DOUBLE)
         AS average_tip
FROM compared JOIN tips USING (location_id) WHERE chosen
ORDER BY total_pickup_trip DESC, location_id""")

RUNNING_REVENUE_SQL = with_layers("""
SELECT pickup_date, total_revenue,
       CAST(sum(total_revenue) OVER (ORDER BY pickup_date) AS DECIMAL(22,2)) AS running_total_revenue
FROM daily ORDER BY pickup_date""")

REVENUE_CHANGE_SQL = with_layers("""
SELECT pickup_date, total_revenue AS revenue_hari_ini,
       lag(total_revenue) OVER (ORDER BY pickup_date) AS revenue_kemarin,
       CAST(total_revenue - lag(total_revenue) OVER (ORDER BY pickup_date) AS DECIMAL(13,2))
         AS selisih_revenue
FROM daily ORDER BY pickup_date""")
