"""Warehouse jobs over a folder of input tables: each builds the layers in a fresh warehouse
under the session's shared folder and returns what it reads back from the published tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import constraints, gold, questions, silver
from tripmart.plans import deliveries, refresh
from tripmart.plans.inputs import LEGACY_TRIPS_FILE, TRIPS_FILE, ZONES_FILE, TripInputs
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import (
    BRONZE_TRIPS, BRONZE_ZONES, GOLD_DAILY_MART, GOLD_DAILY_VIEW, GOLD_ENRICHED,
    GOLD_ZONE_PERFORMANCE, PUBLISHED_RELATIONS, RAW_TRIP_COLUMNS, SILVER_ISSUES, SILVER_TRIPS, SILVER_ZONES,
)
from tripmart.session import new_run_dir
from tripmart.sources.conform import diff_columns
from tripmart.sources.trips import to_current_layout


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, purpose))


def _loaded(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Warehouse, TripInputs]:
    wh = new_warehouse(spark, purpose)
    src = TripInputs(spark, data_dir)
    refresh.load_bronze_trips(wh, src.path(TRIPS_FILE))
    refresh.load_bronze_zones(wh, src.path(ZONES_FILE))
    return wh, src


def load_bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip file into the bronze trip table and read the table back."""
    wh = new_warehouse(spark, "load-bronze-trips")
    refresh.load_bronze_trips(wh, TripInputs(spark, data_dir).path(TRIPS_FILE))
    return wh.table(BRONZE_TRIPS)


def load_bronze_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup into the bronze zone table and read the table back."""
    wh = new_warehouse(spark, "load-bronze-zones")
    refresh.load_bronze_zones(wh, TripInputs(spark, data_dir).path(ZONES_FILE))
    return wh.table(BRONZE_ZONES)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer from freshly loaded bronze tables; row count per written table."""
    wh, _ = _loaded(spark, data_dir, "silver-transform")
    refresh.require_non_empty(wh)
    counts = refresh.silver_transform(wh)
    return spark.createDataFrame([(name, int(n)) for name, n in counts.items()],
                                 "table_name string, row_count bigint")


def gold_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold; row count per gold relation."""
    wh, _ = _loaded(spark, data_dir, "gold-mart-build")
    refresh.require_non_empty(wh)
    refresh.silver_transform(wh)
    counts = refresh.gold_mart_build(wh)
    return spark.createDataFrame([(name, int(n)) for name, n in counts.items()],
                                 "relation string, row_count bigint")


def refresh_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end refresh; returns this run's audit rows."""
    wh = new_warehouse(spark, "refresh-medallion")
    src = TripInputs(spark, data_dir)
    return refresh.refresh_medallion(wh, src.path(TRIPS_FILE), src.path(ZONES_FILE))


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then publish every layer by name (twice, since publishing is repeatable)."""
    wh = new_warehouse(spark, "publish-layers")
    src = TripInputs(spark, data_dir)
    refresh.refresh_medallion(wh, src.path(TRIPS_FILE), src.path(ZONES_FILE))
    refresh.publish_layers(wh)
    return refresh.publish_layers(wh)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every declared rule on the published tables; raises if any is > 0."""
    wh = new_warehouse(spark, "check-constraints")
    src = TripInputs(spark, data_dir)
    refresh.refresh_medallion(wh, src.path(TRIPS_FILE), src.path(ZONES_FILE))
    violations = constraints.constraint_violations(
        wh.table(SILVER_ZONES), wh.table(SILVER_TRIPS), wh.table(SILVER_ISSUES),
        wh.table(GOLD_DAILY_MART))
    rows = constraints.raise_on_violations(violations)
    return spark.createDataFrame(rows, constraints.RESULT_SCHEMA)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer reconciliation checks: left and right values and whether they agree."""
    src = TripInputs(spark, data_dir)
    clean_n = src.clean.select(F.count(F.lit(1))).scalar()
    raw_n = src.raw_trips.select(F.count(F.lit(1))).scalar()
    split_n = clean_n + src.issues.select(F.count(F.lit(1))).scalar()
    zp = src.zone_performance
    last_running = (questions.running_revenue(src.daily).orderBy(F.desc("pickup_date")).limit(1)
                    .select("running_total_revenue").scalar())
    checks = [
        ("raw_vs_clean_plus_rejected", raw_n, split_n),
        ("clean_vs_daily", clean_n, src.daily.select(F.sum("total_trip")).scalar()),
        ("clean_vs_zone_pickups", clean_n, zp.select(F.sum("total_pickup_trip")).scalar()),
        ("clean_vs_zone_dropoffs", clean_n, zp.select(F.sum("total_dropoff_trip")).scalar()),
        ("clean_vs_enriched", clean_n, src.enriched.select(F.count(F.lit(1))).scalar()),
        ("running_vs_daily_revenue", last_running, src.daily.select(F.sum("total_revenue")).scalar()),
    ]
    one = spark.range(1)
    parts = [one.select(F.lit(name).alias("check_name"),
                        left.cast("decimal(38,2)").alias("left_value"),
                        right.cast("decimal(38,2)").alias("right_value"))
             for name, left, right in checks]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.coalesce(F.col("left_value") == F.col("right_value"),
                                               F.lit(False)))


def schema_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra columns of each incoming trip file against the raw layout."""
    src = TripInputs(spark, data_dir)
    rows = []
    for file_name in (TRIPS_FILE, LEGACY_TRIPS_FILE):
        columns = spark.read.parquet(src.path(file_name)).columns
        d = diff_columns(columns, RAW_TRIP_COLUMNS)
        table = file_name.removesuffix(".parquet")
        rows += [(table, c, "missing") for c in d.missing] + [(table, c, "extra") for c in d.extra]
    return spark.createDataFrame(rows, "file string, column_name string, issue string")


def business_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reporting questions in one run over freshly published gold and silver layers.

    One row per answer row: question number, question and the row as JSON text.
    """
    wh = new_warehouse(spark, "business-questions")
    src = TripInputs(spark, data_dir)
    refresh.refresh_medallion(wh, src.path(TRIPS_FILE), src.path(ZONES_FILE))
    daily = wh.table(GOLD_DAILY_VIEW)
    zp = wh.table(GOLD_ZONE_PERFORMANCE)
    answers = [
        (1, "Valid trips in January 2026", questions.trips_in_period(daily)),
        (2, "Busiest pickup date", questions.busiest_day(daily)),
        (3, "Busiest pickup zone", questions.busiest_pickup_zone(zp)),
        (4, "Top five routes by zone name", questions.top_routes(wh.table(GOLD_ENRICHED))),
        (5, "Quarantined trips per error type", questions.issue_counts(wh.table(SILVER_ISSUES))),
        (6, "Days with unusual trip counts", questions.anomalous_days(daily)),
        (7, "Top ten zones by revenue", questions.top_revenue_zones(zp)),
        (8, "Busy zones with low tips", questions.busy_low_tip_zones(
            gold.zone_performance(wh.table(SILVER_TRIPS), wh.table(SILVER_ZONES), exact_tip=True))),
        (9, "Running revenue by date", questions.running_revenue(daily)),
        (10, "Revenue against the previous day", questions.revenue_change(daily)),
    ]
    parts = [df.select(F.lit(n).alias("question_no"), F.lit(text).alias("question"),
                       F.to_json(F.struct(*df.columns)).alias("answer"))
             for n, text, df in answers]
    return reduce(DataFrame.unionByName, parts)


def _written(spark: SparkSession, data_dir: str, purpose: str, name: str, build, validate=None
             ) -> DataFrame:
    """Write one table as a full refresh in a fresh warehouse and return it read back."""
    wh = new_warehouse(spark, purpose)
    src = TripInputs(spark, data_dir)
    wh.replace_table(name, build(src), validate)
    return wh.table(name)


def _unique(table: str, key: str):
    def validate(df: DataFrame) -> None:
        constraints.raise_on_violations(constraints.primary_key(df, table, key))
    return validate


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver clean-trip table (trip_id checked unique) and read it back."""
    return _written(spark, data_dir, "clean-trips", SILVER_TRIPS, lambda s: s.clean,
                    _unique(SILVER_TRIPS, "trip_id"))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table (issue_id checked unique) and read it back."""
    return _written(spark, data_dir, "quarantine", SILVER_ISSUES, lambda s: s.issues,
                    _unique(SILVER_ISSUES, "issue_id"))


def dedupe_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver zone dimension (borough and service zone at most 100 characters)."""
    def build(src: TripInputs) -> DataFrame:
        refresh.check_zone_lengths(src.zones)
        return src.zones
    return _written(spark, data_dir, "zones", SILVER_ZONES, build, _unique(SILVER_ZONES, "location_id"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily trip mart as a full refresh and read it back sorted by date."""
    return _written(spark, data_dir, "daily-mart", GOLD_DAILY_MART, lambda s: s.daily,
                    _unique(GOLD_DAILY_MART, "pickup_date")).orderBy("pickup_date")


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers empty, query them, run the first refresh, and count the rows of each relation again."""
    wh = new_warehouse(spark, "first-load")
    src = TripInputs(spark, data_dir)
    refresh.create_layers(wh)
    names = [name for name, _ in PUBLISHED_RELATIONS]
    before = {name: wh.table(name).count() for name in names}
    refresh.refresh_medallion(wh, src.path(TRIPS_FILE), src.path(ZONES_FILE))
    rows = [(*name.split("."), len(wh.table(name).columns), before[name], wh.table(name).count()) for name in names]
    return spark.createDataFrame(rows, "namespace string, name string, column_count int, rows_before bigint, rows_after bigint")


def backfill_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current trip file and the one in the older layout; trips and money by date and file.

    Each file is a batch of its own in the bronze table, which tells where a trip came from.
    """
    wh = new_warehouse(spark, "backfill")
    src = TripInputs(spark, data_dir)
    batch = "legacy_trips"
    refresh.refresh_medallion(wh, src.path(TRIPS_FILE), src.path(ZONES_FILE))
    refresh.load_increment(wh, to_current_layout(spark.read.parquet(src.path(LEGACY_TRIPS_FILE))), batch)
    source = F.when(F.col("_metadata.file_path").contains(f"/batch-{batch}/"), batch).otherwise("taxi_trips")
    bronze = wh.table(BRONZE_TRIPS).select("*", source.alias("source"))
    valid = silver.classify_issues(bronze, wh.table(BRONZE_ZONES), keep=("source",)).where("error_type IS NULL")
    return valid.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "source").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum(F.coalesce("Airport_fee", F.lit(0.0))).alias("airport_fees"))


def _delivered(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    wh = new_warehouse(spark, purpose)
    src = TripInputs(spark, data_dir)
    deliveries.load_deliveries(wh, src.deliveries, src.delivered_trips, src.bronze_zones)
    return wh


def load_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered trip files, corrected files in place of earlier ones; the daily mart afterwards."""
    return _delivered(spark, data_dir, "deliveries").table(GOLD_DAILY_MART)


def daily_mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivered trip file changed the daily mart: trips and revenue of its dates before and after."""
    return deliveries.mart_restatements(_delivered(spark, data_dir, "restatements"))


def withdraw_deliveries(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2026, 1, 12),
                        end: dt.datetime = dt.datetime(2026, 1, 19)) -> DataFrame:
    """Load all deliveries, withdraw those that arrived from ``start`` until before ``end``; the mart before and after."""
    wh = _delivered(spark, data_dir, "withdrawal")
    before = wh.table(GOLD_DAILY_MART)
    arrived = F.col("arrived_at")
    period = (arrived >= F.lit(start).cast("timestamp_ntz")) & (arrived < F.lit(end).cast("timestamp_ntz"))
    deliveries.withdraw_deliveries(wh, deliveries.ledger(wh).where(period))
    return deliveries.mart_difference(before, wh.table(GOLD_DAILY_MART))
