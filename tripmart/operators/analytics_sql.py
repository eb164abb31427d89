"""Reference SQL (DuckDB dialect) for the demand, route, payment and time-series reports;
used by the tests."""

from __future__ import annotations

from tripmart.operators.layers_sql import with_layers

HOURLY_ZONE_DEMAND_SQL = with_layers("""
SELECT pickup_location_id, pickup_date, pickup_hour, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_duration_minutes) AS average_duration
FROM clean GROUP BY 1, 2, 3""")

WEEKDAY_PERIOD_DEMAND_SQL = with_layers("""
SELECT pickup_day_name, time_period, bool_or(is_weekend) AS is_weekend, count(*) AS trips,
       count(*) / (SELECT count(*) FROM clean) AS share,
       avg(fare_amount) AS average_fare, avg(trip_duration_minutes) AS average_duration
FROM clean GROUP BY 1, 2""")

PAYMENT_MIX_DAILY_SQL = with_layers("""
SELECT c.pickup_date, c.payment_type_label, count(*) AS trips,
       count(*) / max(d.n) AS day_share, sum(tip_amount) AS tip_total,
       sum(total_amount) AS revenue
FROM clean c JOIN (SELECT pickup_date, count(*) AS n FROM clean GROUP BY 1) d
  ON c.pickup_date = d.pickup_date
GROUP BY 1, 2""")

BOROUGH_FLOW_MATRIX_SQL = with_layers("""
SELECT pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS average_distance
FROM enriched GROUP BY 1, 2""")

ROUTE_STATS_SQL = with_layers("""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS average_distance, avg(trip_duration_minutes) AS average_duration,
       avg(fare_amount) AS average_fare
FROM clean GROUP BY 1, 2""")

ZONE_RANK_IN_BOROUGH_SQL = with_layers("""
SELECT z.borough, z.location_id, z.zone, z.total_pickup_trip,
       1 + (SELECT count(*) FROM zone_perf o
            WHERE o.borough IS NOT DISTINCT FROM z.borough
              AND o.total_pickup_trip > z.total_pickup_trip) AS pickup_rank
FROM zone_perf z""")

TOP_DROPOFFS_PER_PICKUP_ZONE_SQL = with_layers("""
SELECT pickup_location_id, route_rank, dropoff_location_id, trips FROM (
  SELECT pickup_location_id, dropoff_location_id, trips,
         row_number() OVER (PARTITION BY pickup_location_id
                            ORDER BY trips DESC, dropoff_location_id) AS route_rank
  FROM (SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM clean GROUP BY 1, 2))
WHERE route_rank <= 3""")

HOURLY_SPEED_PROFILE_SQL = with_layers("""
SELECT pickup_hour, count(*) AS trips, sum(trip_distance) AS miles,
       sum(trip_duration_minutes / 60.0) AS hours,
       sum(trip_distance) / sum(trip_duration_minutes / 60.0) AS mph
FROM clean WHERE trip_duration_minutes > 0 GROUP BY 1""")

REVENUE_ROLLUP_BOROUGH_DAY_SQL = with_layers("""
SELECT 'borough_day' AS level, pickup_borough, pickup_date, count(*) AS trips,
       sum(total_amount) AS revenue FROM enriched GROUP BY 2, 3
UNION ALL
SELECT 'borough', pickup_borough, NULL, count(*), sum(total_amount) FROM enriched GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(total_amount) FROM enriched""")

REVENUE_CUBE_PERIOD_PAYMENT_SQL = with_layers("""
SELECT time_period, payment_type_label, count(*) AS trips, sum(total_amount) AS revenue,
       sum(tip_amount) AS tips
FROM clean GROUP BY CUBE (time_period, payment_type_label)""")

ROUTE_SYMMETRY_SQL = with_layers("""
SELECT least(pickup_location_id, dropoff_location_id) AS zone_a,
       greatest(pickup_location_id, dropoff_location_id) AS zone_b,
       count(*) FILTER (WHERE pickup_location_id < dropoff_location_id) AS trips_a_to_b,
       count(*) FILTER (WHERE pickup_location_id > dropoff_location_id) AS trips_b_to_a,
       (count(*) FILTER (WHERE pickup_location_id < dropoff_location_id)
        - count(*) FILTER (WHERE pickup_location_id > dropoff_location_id)) / count(*) AS imbalance
FROM clean WHERE pickup_location_id <> dropoff_location_id GROUP BY 1, 2""")

DURATION_PERCENTILES_BY_ZONE_SQL = with_layers("""
SELECT pickup_location_id, count(*) AS trips,
       quantile_disc(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_disc(trip_duration_minutes, 0.9) AS p90_minutes
FROM clean GROUP BY 1""")

TIP_RATE_BY_PAYMENT_SQL = with_layers("""
SELECT payment_type_label, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_to_fare,
       avg(tip_amount) AS average_tip
FROM clean GROUP BY 1""")

AIRPORT_TRIP_SUMMARY_SQL = with_layers("""
SELECT location_id, direction, count(*) AS trips, sum(total_amount) AS revenue,
       avg(fare_amount) AS average_fare, avg(trip_duration_minutes) AS average_duration
FROM (
  SELECT pickup_location_id AS location_id, 'from' AS direction, total_amount, fare_amount,
         trip_duration_minutes FROM clean
  UNION ALL
  SELECT dropoff_location_id, 'to', total_amount, fare_amount, trip_duration_minutes FROM clean)
WHERE location_id IN (SELECT location_id FROM zones WHERE service_zone = 'Airport')
GROUP BY 1, 2""")

WEEKEND_VS_WEEKDAY_HOURS_SQL = with_layers("""
SELECT c.is_weekend, c.pickup_hour, count(*) AS trips, count(*) / max(d.days) AS trips_per_day,
       avg(c.fare_amount) AS average_fare
FROM clean c JOIN (SELECT is_weekend, count(DISTINCT pickup_date) AS days FROM clean GROUP BY 1) d
  ON c.is_weekend = d.is_weekend
GROUP BY 1, 2""")

REVENUE_BY_SERVICE_ZONE_SQL = with_layers("""
SELECT z.service_zone, count(*) AS trips, sum(c.total_amount) AS revenue,
       sum(c.total_amount) / (SELECT sum(total_amount) FROM clean) AS revenue_share
FROM clean c JOIN zones z ON c.pickup_location_id = z.location_id GROUP BY 1""")

VENDOR_DAILY_SUMMARY_SQL = with_layers("""
SELECT vendor_id, pickup_date, count(*) AS trips, sum(total_amount) AS revenue,
       avg(trip_duration_minutes) AS average_duration, avg(passenger_count) AS average_passengers
FROM clean GROUP BY 1, 2""")

ROLLING_7DAY_REVENUE_SQL = with_layers("""
SELECT d.pickup_date, CAST(sum(o.total_trip) AS BIGINT) AS trips_7d,
       CAST(sum(o.total_revenue) AS DECIMAL(22,2)) AS revenue_7d,
       CAST(sum(o.total_revenue) AS DOUBLE) / 7 AS avg_daily_revenue_7d
FROM daily d JOIN daily o ON o.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date
GROUP BY 1""")

_DAILY_ZONE = """
daily_zone AS (
  SELECT pickup_date, pickup_location_id, count(*) AS total_trip,
         sum(total_amount) AS total_revenue FROM clean GROUP BY 1, 2)"""

ZONE_REVENUE_CHANGE_SQL = with_layers(f"""
, {_DAILY_ZONE.strip()}
SELECT pickup_location_id, pickup_date, total_revenue AS revenue,
       lag(total_revenue) OVER w AS previous_revenue,
       total_revenue - lag(total_revenue) OVER w AS change
FROM daily_zone WINDOW w AS (PARTITION BY pickup_location_id ORDER BY pickup_date)""")

ZONE_ANOMALOUS_DAYS_SQL = with_layers(f"""
, {_DAILY_ZONE.strip()}
SELECT d.pickup_location_id, d.pickup_date, d.total_trip, s.m AS zone_mean
FROM daily_zone d JOIN (SELECT pickup_location_id, avg(total_trip) AS m,
                               stddev_samp(total_trip) AS sd
                        FROM daily_zone GROUP BY 1) s
  ON d.pickup_location_id = s.pickup_location_id
WHERE d.total_trip > s.m + 2 * s.sd OR d.total_trip < s.m - 2 * s.sd""")

IDLE_ZONES_SQL = with_layers("""
SELECT location_id, borough, zone FROM zones
WHERE location_id NOT IN (SELECT pickup_location_id FROM clean)
  AND location_id NOT IN (SELECT dropoff_location_id FROM clean)""")

ZONE_NAME_COLLISIONS_SQL = with_layers("""
SELECT zone, count(*) AS id_count, list_sort(list(location_id)) AS location_ids
FROM zones WHERE zone IS NOT NULL GROUP BY zone HAVING count(*) >= 2""")

STRAY_DATE_TRIPS_SQL = with_layers("""
SELECT pickup_date, count(*) AS trips, sum(total_amount) AS revenue FROM clean
WHERE pickup_date < DATE '2026-01-01' OR pickup_date >= DATE '2026-02-01' GROUP BY 1""")

PICKUP_SHARE_PARETO_SQL = with_layers("""
SELECT location_id, total_pickup_trip, pickup_order, cumulative_share,
       coalesce(lag(cumulative_share) OVER (ORDER BY pickup_order) < 0.8, true) AS in_core
FROM (
  SELECT location_id, total_pickup_trip,
         CAST(row_number() OVER (ORDER BY total_pickup_trip DESC, location_id) AS INTEGER) AS pickup_order,
         sum(total_pickup_trip) OVER (ORDER BY total_pickup_trip DESC, location_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / (SELECT sum(total_pickup_trip) FROM zone_perf) AS cumulative_share
  FROM zone_perf WHERE total_pickup_trip > 0)""")
