"""Silver layer: zone dimension, rule-based classification, clean trips and the quarantine."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import calendar as cal
from tripmart.functions.dims import bounded_broadcast
from tripmart.functions.labels import payment_label, round_half_even_int
from tripmart.functions.sqltext import ident, literal
from tripmart.schemas import (
    INVALID_DATETIME_ORDER, INVALID_PASSENGERS, MONEY_COLUMNS, NEGATIVE_DISTANCE, NEGATIVE_FARE, NEGATIVE_TIP,
    NEGATIVE_TOTAL, NULL_DATETIME, NULL_LOCATION, NULL_METRIC, ORPHAN_LOCATION, QUARANTINE_SOURCE,
    RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, REVERSED_CHARGE,
)

_PU_KNOWN = "_pu_known"
_DO_KNOWN = "_do_known"


def dedupe_zones(raw_zones: DataFrame) -> DataFrame:
    """One row per non-NULL LocationID; conflicting rows resolve to the smallest
    (Borough, Zone, service_zone) tuple, NULL before text, text by code point."""
    best = F.min(F.struct(F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
                          F.col("service_zone").alias("service_zone"))).alias("z")
    return (raw_zones.where(F.col("LocationID").isNotNull())
            .groupBy(F.col("LocationID").alias("location_id"))
            .agg(best)
            .select("location_id", "z.borough", "z.zone", "z.service_zone"))


def known_zone_ids(raw_zones: DataFrame) -> DataFrame:
    """Distinct non-NULL zone ids of the raw lookup: a repeated id multiplies nothing."""
    return (raw_zones.where(F.col("LocationID").isNotNull())
            .select(F.col("LocationID").alias("_zone_id")).distinct())


def _flag_known(trips: DataFrame, ids: DataFrame, col: str, flag: str) -> DataFrame:
    lookup = ids.select(F.col("_zone_id").alias(f"{flag}_id"), F.lit(True).alias(flag))
    return (trips.join(lookup, trips[col] == lookup[f"{flag}_id"], "left")
            .drop(f"{flag}_id"))


def error_type_sql(pu_known: str = _PU_KNOWN, do_known: str = _DO_KNOWN) -> str:
    """The first rule a bronze trip breaks, in precedence order; NULL for a valid trip.

    Bronze rows already carry NULL for NaN, so the "NULL" checks also catch NaN values.
    """
    metrics = " OR ".join(f"{m} IS NULL" for m in
                          ["fare_amount", "trip_distance", "passenger_count", "total_amount", "tip_amount"])
    rules = [
        ("tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL", NULL_DATETIME),
        ("tpep_dropoff_datetime < tpep_pickup_datetime", INVALID_DATETIME_ORDER),
        ("PULocationID IS NULL OR DOLocationID IS NULL", NULL_LOCATION),
        (f"{pu_known} IS NULL OR {do_known} IS NULL", ORPHAN_LOCATION),
        (metrics, NULL_METRIC),
        ("passenger_count <= 0", INVALID_PASSENGERS),
        ("fare_amount < 0", NEGATIVE_FARE),
        ("trip_distance < 0", NEGATIVE_DISTANCE),
        ("total_amount < 0", NEGATIVE_TOTAL),
        ("tip_amount < 0", NEGATIVE_TIP),
    ]
    return "CASE " + " ".join(f"WHEN {cond} THEN {literal(label)}" for cond, label in rules) + " END"


def classify_issues(bronze_trips: DataFrame, raw_zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every bronze trip, unchanged, plus ``error_type`` (NULL when valid) and the columns of ``keep``.

    The zone-id set is broadcast behind a size check, so the fact table is never shuffled:
    two broadcast hash joins and one projection, all inside one codegen stage.
    """
    ids = bounded_broadcast(known_zone_ids(raw_zones))
    flagged = _flag_known(_flag_known(bronze_trips, ids, "PULocationID", _PU_KNOWN),
                          ids, "DOLocationID", _DO_KNOWN)
    return flagged.selectExpr(*[ident(c) for c in RAW_TRIP_COLUMNS],
                              f"{error_type_sql()} AS error_type", *map(ident, keep))


def cancel_reversed(classified: DataFrame) -> DataFrame:
    """Label valid trips whose charges were reversed, so that they are rejected like other issues.

    A reversal repeats a trip with all amounts negated, fare and total below 0; NULL matches NULL. It cancels one
    trip. Of equal trips, as many are labelled as there are reversals for them; other reversals cancel nothing.

    Only trips that have a reversal are grouped; equal ones are counted, then written out again.
    """
    negated = [f"-{ident(c)} AS {ident(c)}" if c in MONEY_COLUMNS else ident(c) for c in RAW_TRIP_COLUMNS]
    reversals = (classified.where("fare_amount < 0 AND total_amount < 0").selectExpr(*negated)
                 .groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_reversals")))
    lookup = bounded_broadcast(reversals.toDF(*[f"_r_{c}" for c in RAW_TRIP_COLUMNS], "_reversals"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in RAW_TRIP_COLUMNS], F.col("error_type").isNull())
    found = classified.join(lookup, same, "left").select(*classified.columns, "_reversals")
    counted = found.where("_reversals IS NOT NULL").groupBy(*RAW_TRIP_COLUMNS, "_reversals").agg(F.count(F.lit(1)).alias("_trips"))
    shares = counted.selectExpr(*map(ident, RAW_TRIP_COLUMNS), f"""stack(2,
        {literal(REVERSED_CHARGE)}, least(_trips, _reversals), NULL, _trips - least(_trips, _reversals)) AS (error_type, _copies)""")
    again = shares.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    return found.where("_reversals IS NULL").select(*RAW_TRIP_COLUMNS, "error_type").unionByName(
        again.select(*RAW_TRIP_COLUMNS, "error_type"))


def clean_columns(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, labelled and calendar columns of valid bronze trips (no trip_id), and the columns of ``keep``."""
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    hour = cal.pickup_hour(pickup)
    return valid.selectExpr(
        f"{round_half_even_int('VendorID')} AS vendor_id",
        f"{pickup} AS pickup_datetime",
        f"{dropoff} AS dropoff_datetime",
        "PULocationID AS pickup_location_id",
        "DOLocationID AS dropoff_location_id",
        f"{round_half_even_int('passenger_count')} AS passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        f"{payment_label('payment_type')} AS payment_type_label",
        f"{cal.pickup_date(pickup)} AS pickup_date",
        f"{hour} AS pickup_hour",
        f"{cal.day_name(pickup)} AS pickup_day_name",
        f"{cal.is_weekend(pickup)} AS is_weekend",
        f"{cal.time_period(hour)} AS time_period",
        f"{cal.duration_minutes(pickup, dropoff)} AS trip_duration_minutes",
        *map(ident, keep),
    )


def clean_trips(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver clean-trip rows: valid trips only, repeats kept, with a unique ``trip_id``.

    ``trip_id`` comes from ``monotonically_increasing_id`` (partition id in the high bits), so it
    is unique without a global sort or shuffle; ids are not consecutive.
    """
    typed = clean_columns(classified.where(F.col("error_type").isNull()), keep)
    return typed.select((F.monotonically_increasing_id() + 1).alias("trip_id"), *typed.columns)


def raw_record_json(cols: list[str] = RAW_TRIP_COLUMNS) -> str:
    """The raw record as a JSON object: original names, explicit nulls, microsecond times."""
    fields = ", ".join(ident(c) for c in cols)
    options = (f"map('ignoreNullFields', 'false', "
               f"'timestampNTZFormat', {literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")})")
    return f"to_json(struct({fields}), {options})"


def quarantine_rows(classified: DataFrame, created_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One quarantine row per rejected trip: id, source table, reason, raw JSON, load time."""
    loaded = created_at if created_at is not None else F.localtimestamp()
    rejected = classified.where(F.col("error_type").isNotNull())
    return rejected.select(
        (F.monotonically_increasing_id() + 1).alias("issue_id"),
        F.lit(QUARANTINE_SOURCE).alias("source_table"),
        F.col("error_type"),
        F.expr(raw_record_json()).alias("invalid_record_data"),
        loaded.cast("timestamp_ntz").alias("created_at"),
        *keep,
    )


def stored_records(issues: DataFrame) -> DataFrame:
    """Quarantine rows with the raw trip columns that their stored records hold, exactly as they were loaded."""
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST"}
    record = F.from_json("invalid_record_data", RAW_TRIP_SCHEMA, options)
    return issues.withColumn("_record", record).select(*issues.columns, "_record.*")
