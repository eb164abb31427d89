"""Report jobs: each takes a Spark session and the folder of input tables and returns a lazy
DataFrame answering one question over the whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import analytics, arrivals, fleet, gold, graph, models, quality, questions, sketches
from tripmart.operators import audit as audit_reports
from tripmart.plans.inputs import TripInputs
from tripmart.schemas import RAW_TRIP_COLUMNS


def classify_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with the first data-quality rule it breaks (NULL when valid)."""
    return TripInputs(spark, data_dir).classified


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver clean-trip rows."""
    return TripInputs(spark, data_dir).clean


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine rows: one per rejected raw trip, with reason and raw JSON."""
    return TripInputs(spark, data_dir).issues


def dedupe_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver zone dimension."""
    return TripInputs(spark, data_dir).zones


def trip_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with pickup and dropoff borough and zone names."""
    return TripInputs(spark, data_dir).enriched


def zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone pickups, dropoffs, revenue and averages, idle zones as zeros."""
    return TripInputs(spark, data_dir).zone_performance


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trip mart."""
    return TripInputs(spark, data_dir).daily


def daily_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart at pickup-zone grain."""
    return TripInputs(spark, data_dir).daily_zone


def trips_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips picked up in January 2026."""
    return questions.trips_in_period(TripInputs(spark, data_dir).daily)


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup date with the most valid trips."""
    return questions.busiest_day(TripInputs(spark, data_dir).daily)


def busiest_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone with the most valid pickups."""
    return questions.busiest_pickup_zone(TripInputs(spark, data_dir).zone_performance)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent routes by zone name."""
    return questions.top_routes(TripInputs(spark, data_dir).enriched)


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined trips per error type."""
    return questions.issue_counts(TripInputs(spark, data_dir).issues)


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose trip count is more than two sample deviations from the mean."""
    return questions.anomalous_days(TripInputs(spark, data_dir).daily)


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with the highest revenue."""
    return questions.top_revenue_zones(TripInputs(spark, data_dir).zone_performance)


def busy_low_tip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones busier than the average zone but tipping less."""
    src = TripInputs(spark, data_dir)
    return questions.busy_low_tip_zones(gold.zone_performance(src.clean, src.zones, exact_tip=True))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue by pickup date."""
    return questions.running_revenue(TripInputs(spark, data_dir).daily)


def revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue against the previous listed day."""
    return questions.revenue_change(TripInputs(spark, data_dir).daily)


# --- demand, routes, payments and time series -------------------------------------------------

def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup zone, date and hour."""
    return analytics.hourly_zone_demand(TripInputs(spark, data_dir).clean)


def weekday_period_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, share, mean fare and duration by day name and time of day."""
    return analytics.weekday_period_demand(TripInputs(spark, data_dir).clean)


def payment_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment label's share of each day's trips, with tips and revenue."""
    return analytics.payment_mix_daily(TripInputs(spark, data_dir).clean)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance between pickup and dropoff boroughs."""
    src = TripInputs(spark, data_dir)
    return analytics.borough_flow_matrix(src.clean, src.zones)


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed zone-id route: trips, revenue and means."""
    return analytics.route_stats(TripInputs(spark, data_dir).clean)


def zone_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each zone's pickups within its borough."""
    return analytics.zone_rank_in_borough(TripInputs(spark, data_dir).zone_performance)


def top_dropoffs_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent dropoff zones of each pickup zone."""
    return analytics.top_dropoffs_per_pickup_zone(TripInputs(spark, data_dir).clean)


def hourly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average travel speed per pickup hour."""
    return analytics.hourly_speed_profile(TripInputs(spark, data_dir).clean)


def revenue_rollup_borough_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips by borough and day with subtotals and a grand total."""
    src = TripInputs(spark, data_dir)
    return analytics.revenue_rollup_borough_day(src.clean, src.zones)


def revenue_cube_period_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue for every time period and payment label combination and subtotal."""
    return analytics.revenue_cube_period_payment(TripInputs(spark, data_dir).clean)


def route_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips each way per unordered zone pair, and the imbalance."""
    return analytics.route_symmetry(TripInputs(spark, data_dir).clean)


def duration_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile duration per pickup zone."""
    return analytics.duration_percentiles_by_zone(TripInputs(spark, data_dir).clean)


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much riders tip, per payment label."""
    return analytics.tip_rate_by_payment(TripInputs(spark, data_dir).clean)


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips to and from airport zones."""
    src = TripInputs(spark, data_dir)
    return analytics.airport_trip_summary(src.clean, src.zones)


def weekend_vs_weekday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per day for each pickup hour, weekdays against weekends."""
    return analytics.weekend_vs_weekday_hours(TripInputs(spark, data_dir).clean)


def revenue_by_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, trips and revenue share per pickup service zone."""
    src = TripInputs(spark, data_dir)
    return analytics.revenue_by_service_zone(src.clean, src.zones)


def vendor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and means per vendor and pickup date."""
    return analytics.vendor_daily_summary(TripInputs(spark, data_dir).clean)


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing revenue and trips per mart date."""
    return analytics.rolling_7day_revenue(TripInputs(spark, data_dir).daily)


def zone_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, each day's revenue against the zone's previous active day."""
    return analytics.zone_revenue_change(TripInputs(spark, data_dir).daily_zone)


def zone_anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, days more than two sample deviations from the zone's mean."""
    return analytics.zone_anomalous_days(TripInputs(spark, data_dir).daily_zone)


def idle_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones no valid trip starts or ends in."""
    src = TripInputs(spark, data_dir)
    return analytics.idle_zones(src.clean, src.zones)


def zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names shared by several ids."""
    return analytics.zone_name_collisions(TripInputs(spark, data_dir).zones)


def stray_date_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips outside January 2026, per date."""
    return analytics.stray_date_trips(TripInputs(spark, data_dir).clean)


def pickup_share_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative pickup share by zone, busiest first, with the 80-percent core."""
    return analytics.pickup_share_pareto(TripInputs(spark, data_dir).zone_performance)


# --- data quality and audit -------------------------------------------------------------------

def orphan_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids used by raw trips that the lookup does not know."""
    src = TripInputs(spark, data_dir)
    return quality.orphan_location_ids(src.bronze_trips, src.bronze_zones)


def duplicate_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records that arrive more than once, with their copy counts."""
    src = TripInputs(spark, data_dir)
    raw = src.raw_trips.select(*[F.col(f"`{c}`") for c in RAW_TRIP_COLUMNS])
    return quality.duplicate_raw_trips(raw, RAW_TRIP_COLUMNS)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, NaNs and distinct values of every raw trip column."""
    return quality.raw_column_profile(TripInputs(spark, data_dir).raw_trips)


def issue_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected trips per raw pickup date and error type."""
    return quality.issue_counts_by_day(TripInputs(spark, data_dir).classified)


def issue_rate_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vendor's raw trips that fail validation."""
    return quality.issue_rate_by_vendor(TripInputs(spark, data_dir).classified)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load-audit history, newest attempt first."""
    return audit_reports.audit_history(TripInputs(spark, data_dir).audit)


def audit_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target table, the latest attempt, latest success and failure count."""
    return audit_reports.audit_latest_status(TripInputs(spark, data_dir).audit)


# --- sketches, samples, graphs and models --------------------------------------------------------

def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destinations per pickup zone and distinct routes overall."""
    return sketches.approx_distinct_routes(TripInputs(spark, data_dir).clean)


def approx_duration_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup zone."""
    return sketches.approx_duration_quantiles_by_zone(TripInputs(spark, data_dir).clean)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed routes carrying at least one percent of valid trips."""
    return sketches.heavy_routes(TripInputs(spark, data_dir).clean)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of valid trips (stratified by zone in expectation)."""
    return sketches.stratified_trip_sample(TripInputs(spark, data_dir).clean)


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones in the trip-flow graph."""
    src = TripInputs(spark, data_dir)
    return graph.zone_flow_pagerank(src.clean, src.zones)


def route_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of zones linked by valid trips."""
    src = TripInputs(spark, data_dir)
    return graph.route_graph_components(src.clean, src.zones)


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of fare on distance and duration."""
    return models.fare_linear_model(TripInputs(spark, data_dir).clean)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and true duration of every later trip, learned from the earlier ones."""
    return models.trip_duration_model(TripInputs(spark, data_dir).clean)


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, trips forecast for the seven days after the history ends."""
    src = TripInputs(spark, data_dir)
    end = models.history_end(src.daily)
    return models.daily_demand_forecast(src.clean, src.zones, end)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones clustered by the shape of their hourly pickup profile."""
    return models.zone_demand_clusters(TripInputs(spark, data_dir).clean)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the largest number of trips under way at once, and when."""
    return fleet.peak_concurrent_trips(TripInputs(spark, data_dir).clean)


def zone_vehicle_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and date, the vehicles that must stand ready at midnight so that every pickup finds one."""
    return fleet.vehicle_shortfall(TripInputs(spark, data_dir).clean)


def zone_pair_duration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trip duration for every pair of pickup and dropoff boroughs."""
    return analytics.borough_pair_durations(TripInputs(spark, data_dir).enriched)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, the trips that arrived two days or more after their pickup."""
    src = TripInputs(spark, data_dir)
    return arrivals.late_arrivals(src.deliveries, src.delivered_trips)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip records that each redelivered file removed and added."""
    src = TripInputs(spark, data_dir)
    return arrivals.redelivery_changes(src.deliveries, src.delivered_trips)
