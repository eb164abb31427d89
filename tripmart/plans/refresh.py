"""The medallion refresh: bronze loads, emptiness gate, silver and gold builds, with audit rows.

Each step writes new table versions and switches the catalog only after the write (and any
checks) succeeded, so a failure leaves the previous tables readable. A failed step appends a
``FAILED`` audit row with 0 rows and re-raises.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import constraints, gold, silver
from tripmart.plans.warehouse import FAILED, SUCCESS, Warehouse
from tripmart.schemas import (
    BRONZE_TRIPS, BRONZE_ZONES, GOLD_DAILY_MART, GOLD_DAILY_SUMS, GOLD_DAILY_VIEW, GOLD_ENRICHED,
    GOLD_ZONE_PERFORMANCE, PUBLISHED_RELATIONS, RAW_TRIP_SCHEMA, RAW_ZONE_FIELDS, REVERSED_CHARGE, SILVER_BOROUGH_MAX, SILVER_ISSUES,
    SILVER_SERVICE_ZONE_MAX,
    SILVER_TRIPS, SILVER_ZONES,
)
from tripmart.sources import trips as trip_source
from tripmart.sources import zones as zone_source


logger = logging.getLogger(__name__)


class EmptyInputError(RuntimeError):
    """A bronze table is empty, so the refresh stops before silver."""


# Spark SQL of the gold views over the published silver tables and the daily mart.
GOLD_VIEWS: dict[str, str] = {
    GOLD_ENRICHED: f"""
SELECT t.pickup_datetime, t.dropoff_datetime, t.pickup_date, t.pickup_hour, t.pickup_day_name,
       t.is_weekend, t.time_period, t.trip_duration_minutes, t.passenger_count, t.trip_distance,
       t.fare_amount, t.tip_amount, t.total_amount, t.payment_type_label,
       pu.borough AS pickup_borough, pu.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM {SILVER_TRIPS} t
LEFT JOIN {SILVER_ZONES} pu ON t.pickup_location_id = pu.location_id
LEFT JOIN {SILVER_ZONES} dz ON t.dropoff_location_id = dz.location_id""",
    # Every trip counts at both of its ends; one aggregation over the ends serves all measures.
    GOLD_ZONE_PERFORMANCE: f"""
WITH trip_ends AS (
  SELECT stack(2, pickup_location_id, true, total_amount, fare_amount, tip_amount,
                  dropoff_location_id, false, NULL, NULL, NULL)
         AS (location_id, is_start, revenue, fare, tip)
  FROM {SILVER_TRIPS}),
measures AS (
  SELECT location_id, count_if(is_start) AS starts, count_if(NOT is_start) AS stops,
         sum(revenue) AS revenue, avg(fare) AS fare, avg(tip) AS tip
  FROM trip_ends GROUP BY location_id)
SELECT location_id, borough, zone, ifnull(starts, 0L) AS total_pickup_trip,
       ifnull(stops, 0L) AS total_dropoff_trip, ifnull(revenue, 0D) AS total_revenue,
       ifnull(fare, 0D) AS average_fare, ifnull(tip, 0D) AS average_tip
FROM {SILVER_ZONES} LEFT JOIN measures USING (location_id)""",
    GOLD_DAILY_VIEW: f"SELECT * FROM {GOLD_DAILY_MART} ORDER BY pickup_date",
}


@dataclass
class RunLog:
    """Audit ids appended by one run, in order."""

    audit_ids: list[int] = field(default_factory=list)


def _audited(wh: Warehouse, log: RunLog, target: str, step):
    """Run ``step`` (returning a row count); audit SUCCESS with the count or FAILED with 0."""
    try:
        rows = step()
    except Exception:
        _note(wh, log, target, FAILED, 0)
        raise
    _note(wh, log, target, SUCCESS, rows)
    return rows


def _note(wh: Warehouse, log: RunLog, target: str, status: str, rows: int) -> None:
    """Append an audit row; a load neither fails nor hides its own error because the audit store is down."""
    try:
        log.audit_ids.append(wh.log_audit(target, status, rows))
    except Exception:
        logger.exception("could not record %s of %s (%d rows)", status, target, rows)


def load_bronze_trips(wh: Warehouse, trips: DataFrame | str, log: RunLog | None = None,
                      file_format: str = "parquet") -> int:
    """Check the trip file's columns by exact name, then replace the bronze trip table."""
    log = log or RunLog()

    def step() -> int:
        if isinstance(trips, str):
            df = trip_source.load_trips(wh.spark, trips, file_format)
        else:
            df = trip_source.conform_trips(trips)
        return wh.replace_table(BRONZE_TRIPS, df)

    return _audited(wh, log, BRONZE_TRIPS, step)


def load_bronze_zones(wh: Warehouse, zones: DataFrame | str, log: RunLog | None = None) -> int:
    """Normalise missing tokens, check names and lengths, then replace the bronze zone table."""
    log = log or RunLog()

    def step() -> int:
        if isinstance(zones, str):
            df = zone_source.load_zones(wh.spark, zones)
        else:
            df = zone_source.normalize_zones(zones)
            zone_source.check_text_length(df, {"Borough": 255, "Zone": 255, "service_zone": 255})
        return wh.replace_table(BRONZE_ZONES, df)

    return _audited(wh, log, BRONZE_ZONES, step)


def require_non_empty(wh: Warehouse, log: RunLog | None = None,
                      names: tuple[str, ...] = (BRONZE_TRIPS, BRONZE_ZONES)) -> None:
    """Stop before silver when a bronze table has no rows (reads at most one row each).

    The stop is audited as a failed load of the clean trips, which then doesn't take place.
    """
    empty = [n for n in names if wh.table(n).isEmpty()]
    if empty:
        _note(wh, log or RunLog(), SILVER_TRIPS, FAILED, 0)
        raise EmptyInputError(f"empty bronze table(s): {', '.join(empty)}")


def check_zone_lengths(zones: DataFrame) -> None:
    """Fail when a silver borough or service zone is longer than 100 characters."""
    zone_source.check_text_length(zones, {"borough": SILVER_BOROUGH_MAX,
                                          "service_zone": SILVER_SERVICE_ZONE_MAX})


def silver_transform(wh: Warehouse, log: RunLog | None = None,
                     loaded_at: dt.datetime | None = None, net_reversals: bool = False) -> dict[str, int]:
    """Build silver zones, clean trips and quarantine from the bronze tables.

    With ``net_reversals``, trips whose charges were reversed later go to the quarantine.

    All three are written as new versions, checked for keys, references, not-null and
    non-negative rules, and only then published together.
    """
    log = log or RunLog()
    spark = wh.spark
    loaded_at = loaded_at or dt.datetime.now()
    counts: dict[str, int] = {}

    def step() -> int:
        bronze_trips = wh.table(BRONZE_TRIPS)
        bronze_zones = wh.table(BRONZE_ZONES)
        zones = silver.dedupe_zones(bronze_zones)
        check_zone_lengths(zones)
        classified = silver.classify_issues(bronze_trips, bronze_zones)
        if net_reversals:
            classified = silver.cancel_reversed(classified)
        z_loc, counts[SILVER_ZONES] = wh.write_version(SILVER_ZONES, zones)
        t_loc, counts[SILVER_TRIPS] = wh.write_version(SILVER_TRIPS, silver.clean_trips(classified))
        i_loc, counts[SILVER_ISSUES] = wh.write_version(
            SILVER_ISSUES, silver.quarantine_rows(classified, F.lit(loaded_at)))
        read = spark.read.parquet
        checks = constraints.constraint_violations(read(z_loc), read(t_loc), read(i_loc))
        constraints.raise_on_violations(checks)
        wh.publish_versions({SILVER_ZONES: z_loc, SILVER_TRIPS: t_loc, SILVER_ISSUES: i_loc})
        return counts[SILVER_TRIPS]

    _audited(wh, log, SILVER_TRIPS, step)
    return counts


def daily_partial_sums(clean: DataFrame) -> DataFrame:
    """What one load adds to each date of the daily mart, with the largest ``trip_id`` it used."""
    ids = clean.groupBy("pickup_date").agg(F.max("trip_id").alias("last_trip_id"))
    return gold.daily_sums(clean).join(ids, "pickup_date")


def gold_mart_build(wh: Warehouse, log: RunLog | None = None) -> dict[str, int]:
    """Write the daily mart and publish the three gold views over the silver tables."""
    log = log or RunLog()

    def step() -> int:
        wh.replace_table(GOLD_DAILY_SUMS, daily_partial_sums(wh.table(SILVER_TRIPS)), made_from=SILVER_TRIPS)
        daily = gold.round_daily(gold.merge_daily_sums(wh.table(GOLD_DAILY_SUMS))).orderBy("pickup_date")

        def validate(mart: DataFrame) -> None:
            constraints.raise_on_violations(constraints.primary_key(mart, GOLD_DAILY_MART, "pickup_date"))

        rows = wh.replace_table(GOLD_DAILY_MART, daily, validate)
        for name, sql in GOLD_VIEWS.items():
            wh.create_view(name, sql)
        return rows

    _audited(wh, log, GOLD_DAILY_MART, step)
    return {name: wh.table(name).count() for name in
            (GOLD_ENRICHED, GOLD_ZONE_PERFORMANCE, GOLD_DAILY_MART, GOLD_DAILY_VIEW)}


def refresh_medallion(wh: Warehouse, trips: DataFrame | str, zones: DataFrame | str) -> DataFrame:
    """Bronze loads, emptiness gate, silver, gold; returns this run's audit rows.

    Stops at the first failing step, which is audited as FAILED with 0 rows, and re-raises.
    """
    log = RunLog()
    load_bronze_trips(wh, trips, log)
    load_bronze_zones(wh, zones, log)
    require_non_empty(wh, log)
    silver_transform(wh, log)
    gold_mart_build(wh, log)
    return run_audit(wh, log)


def run_audit(wh: Warehouse, log: RunLog) -> DataFrame:
    return wh.audit_rows(log.audit_ids).select("target_table", "status", "rows_processed")


def publish_layers(wh: Warehouse) -> DataFrame:
    """Register every layer by name (namespaces, latest table versions, views); repeatable.

    Tables that nothing has been loaded into yet are created empty.

    Returns one row per published relation: namespace, name and kind (table or view). Raises
    when a relation is missing or has the wrong kind after publishing.
    """
    create_layers(wh)
    rows = []
    for full_name, kind in PUBLISHED_RELATIONS:
        ns, name = full_name.split(".")
        found = {t.name: t for t in wh.spark.catalog.listTables(ns)}.get(name)
        actual = None if found is None else ("view" if found.tableType == "VIEW" else "table")
        if actual != kind:
            raise RuntimeError(f"{full_name}: expected a {kind}, found {actual or 'nothing'}")
        rows.append((ns, name, kind))
    return wh.spark.createDataFrame(rows, "namespace string, name string, kind string")


def load_increment(wh: Warehouse, batch: DataFrame, batch_id: str) -> DataFrame:
    """Add one batch of raw trips to all layers and bring the daily mart up to date.

    The batch's rows go to the bronze trips, its valid rows to the clean trips (ids continue after
    the largest one) and its rejects to the quarantine. The mart is the sum of what each load added to
    its dates, so no older trip is read. Each table version takes a batch id once: a load that failed at
    any point can be repeated with the same batch and adds only what is missing, a batch that was loaded
    before changes nothing, and after a full refresh it can be added again.
    """
    log = RunLog()
    first_id = wh.table(GOLD_DAILY_SUMS).select(F.max("last_trip_id")).first()[0] or 0
    first_issue = wh.table(SILVER_ISSUES).select(F.max("issue_id")).first()[0] or 0

    trips = trip_source.conform_trips(batch)
    classified = silver.classify_issues(trips, wh.table(BRONZE_ZONES))
    clean = silver.clean_trips(classified).withColumn("trip_id", F.col("trip_id") + first_id)

    def others() -> None:
        wh.add_batch(BRONZE_TRIPS, trips, batch_id)
        wh.add_batch(SILVER_ISSUES, silver.quarantine_rows(classified, F.lit(dt.datetime.now()))
                     .withColumn("issue_id", F.col("issue_id") + first_issue), batch_id)

    _add_clean(wh, log, clean, batch_id, others)
    return wh.table(GOLD_DAILY_MART)


def _add_clean(wh: Warehouse, log: RunLog, clean: DataFrame, batch_id: str, others: Callable[[], None] | None = None) -> None:
    """Add clean trips as one batch, after ``others`` has added what goes with them, and update the daily mart."""
    def add() -> int:
        if others is not None:
            others()
        return wh.add_batch(SILVER_TRIPS, clean, batch_id)

    def update() -> int:
        wh.add_batch(GOLD_DAILY_SUMS, daily_partial_sums(clean), batch_id)
        sums = gold.merge_daily_sums(wh.table(GOLD_DAILY_SUMS))
        return wh.replace_table(GOLD_DAILY_MART, gold.round_daily(sums).orderBy("pickup_date"))

    if not wh.has_batch(GOLD_DAILY_SUMS, batch_id):
        interrupted = wh.batch_rows(SILVER_TRIPS, batch_id) > 0
        _audited(wh, log, SILVER_TRIPS, add)
        if interrupted:  # the sums may have been rebuilt since, with this batch's trips or without
            gold_mart_build(wh, log)
    _audited(wh, log, GOLD_DAILY_MART, update)


def replay_quarantine(wh: Warehouse, zones: DataFrame | str) -> DataFrame:
    """Validate the quarantined trips again with another zone lookup; returns those that became clean trips.

    Trips are rebuilt from their stored records alone. Those now valid are added to the clean trips and the daily
    mart and leave the quarantine; the others stay with the first rule that they break now. The quarantine's
    version names the batch, so a replay that stopped can be repeated and moves each trip once.
    """
    log = RunLog()
    load_bronze_zones(wh, zones, log)
    lookup = wh.table(BRONZE_ZONES)
    dimension = silver.dedupe_zones(lookup)
    check_zone_lengths(dimension)
    issues = wh.table(SILVER_ISSUES)
    batch_id = f"replay of {wh.location(SILVER_ISSUES).rsplit('/', 1)[-1]}"
    kept = [c for c in issues.columns if c != "error_type"]
    classified = silver.classify_issues(silver.stored_records(issues).drop("error_type"), lookup, keep=tuple(kept))
    first_id = wh.table(GOLD_DAILY_SUMS).select(F.max("last_trip_id")).first()[0] or 0
    _add_clean(wh, log, silver.clean_trips(classified).withColumn("trip_id", F.col("trip_id") + first_id), batch_id)
    recovered = wh.batch(SILVER_TRIPS, batch_id)
    wh.replace_table(SILVER_ZONES, dimension)
    wh.replace_table(SILVER_ISSUES, classified.where("error_type IS NOT NULL").select(issues.columns), made_from=SILVER_ISSUES)
    return recovered.drop("trip_id")


def net_daily_revenue(wh: Warehouse, trips: DataFrame, zones: DataFrame | str) -> DataFrame:
    """Refresh all layers without trips whose charges were reversed; what each date kept and what was cancelled."""
    load_bronze_trips(wh, trips)
    load_bronze_zones(wh, zones)
    require_non_empty(wh)
    silver_transform(wh, net_reversals=True)
    gold_mart_build(wh)
    records = silver.stored_records(wh.table(SILVER_ISSUES).where(F.col("error_type") == REVERSED_CHARGE))
    cancelled = gold.round_daily(gold.daily_sums(silver.clean_columns(records))).select(
        "pickup_date", F.col("total_trip").alias("cancelled_trips"), F.col("total_revenue").alias("cancelled_revenue"))
    return (wh.table(GOLD_DAILY_MART).select("pickup_date", "total_trip", "total_revenue")
            .join(cancelled, "pickup_date", "full").fillna(0))


def create_layers(wh: Warehouse) -> None:
    """Create every table that the warehouse lacks, empty but with its columns and types, and the views.

    The types come from the operators that fill the tables. Tables that exist keep their rows.
    """
    spark, existing = wh.spark, wh.latest_versions()
    trips = spark.createDataFrame([], RAW_TRIP_SCHEMA)
    zones = spark.createDataFrame([], ", ".join(f"{n} {t.simpleString()}" for n, t in RAW_ZONE_FIELDS))
    classified = silver.classify_issues(trips, zones)
    clean = silver.clean_trips(classified)
    tables = {BRONZE_TRIPS: trips, BRONZE_ZONES: zones, SILVER_ZONES: silver.dedupe_zones(zones), SILVER_TRIPS: clean,
              SILVER_ISSUES: silver.quarantine_rows(classified), GOLD_DAILY_SUMS: daily_partial_sums(clean),
              GOLD_DAILY_MART: gold.round_daily(gold.daily_sums(clean))}
    missing = {name: wh.write_version(name, df)[0] for name, df in tables.items() if name not in existing}
    if missing:
        wh.publish_versions(missing)
    wh.publish(GOLD_VIEWS)
