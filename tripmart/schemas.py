"""Declared layouts of the raw inputs and the published tables, plus the label vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip file columns, in the bronze table's order, with their types. Names are matched exactly.
RAW_TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.DoubleType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
RAW_TRIP_COLUMNS: list[str] = [name for name, _ in RAW_TRIP_FIELDS]
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])

# Zone lookup columns, as in the CSV header.
RAW_ZONE_FIELDS: list[tuple[str, T.DataType]] = [
    ("LocationID", T.IntegerType()),
    ("Borough", T.StringType()),
    ("Zone", T.StringType()),
    ("service_zone", T.StringType()),
]

# Bronze zone text longer than this fails the load; silver narrows borough and service_zone.
BRONZE_TEXT_MAX = 255
SILVER_BOROUGH_MAX = 100
SILVER_SERVICE_ZONE_MAX = 100
SILVER_ZONE_MAX = 255

# Text values that a CSV reader treats as "missing" (pandas' default NA tokens plus the empty string).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Payment codes and their labels; any other code, or NULL, is "Unknown".
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}
PAYMENT_FALLBACK = "Unknown"

# Data-quality rules, in precedence order: the first rule a raw trip breaks is its error_type.
NULL_DATETIME = "Null Datetime"
INVALID_DATETIME_ORDER = "Invalid Datetime Order"
NULL_LOCATION = "Null LocationID"
ORPHAN_LOCATION = "Orphan LocationID"
NULL_METRIC = "Null Metric Value"
INVALID_PASSENGERS = "Invalid Passenger Count"
NEGATIVE_FARE = "Negative Fare Amount"
NEGATIVE_DISTANCE = "Negative Trip Distance"
NEGATIVE_TOTAL = "Negative Total Amount"
NEGATIVE_TIP = "Negative Tip Amount"
ERROR_TYPES: tuple[str, ...] = (
    NULL_DATETIME, INVALID_DATETIME_ORDER, NULL_LOCATION, ORPHAN_LOCATION, NULL_METRIC,
    INVALID_PASSENGERS, NEGATIVE_FARE, NEGATIVE_DISTANCE, NEGATIVE_TOTAL, NEGATIVE_TIP,
)

# Valid trips whose charges were reversed later, where reversals are netted.
REVERSED_CHARGE = "Reversed Charge"
MONEY_COLUMNS: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
)

# Time-of-day buckets by pickup hour: [start, end) -> label; other hours are "Night".
TIME_PERIODS: tuple[tuple[int, int, str], ...] = (
    (5, 12, "Morning"),
    (12, 17, "Afternoon"),
    (17, 21, "Evening"),
)
TIME_PERIOD_FALLBACK = "Night"

# The table the quarantine rows come from.
QUARANTINE_SOURCE = "bronze.raw_taxi_trips"

# Published relations: (namespace, name, kind).
BRONZE_TRIPS = "bronze.raw_taxi_trips"
BRONZE_ZONES = "bronze.raw_taxi_zones"
SILVER_ZONES = "silver.taxi_zones"
SILVER_TRIPS = "silver.taxi_trips_cleaned"
SILVER_ISSUES = "silver.data_quality_issues"
GOLD_ENRICHED = "gold.vw_trip_enriched"
GOLD_ZONE_PERFORMANCE = "gold.vw_zone_performance"
GOLD_DAILY_MART = "gold.mart_daily_trip_summary"
GOLD_DAILY_SUMS = "gold.daily_trip_sums"
GOLD_DAILY_VIEW = "gold.vw_daily_trip_summary"
AUDIT_TABLE = "audit.load_audit"
NAMESPACES: tuple[str, ...] = ("bronze", "silver", "gold", "audit")
PUBLISHED_RELATIONS: tuple[tuple[str, str], ...] = (
    (BRONZE_TRIPS, "table"),
    (BRONZE_ZONES, "table"),
    (SILVER_ZONES, "table"),
    (SILVER_TRIPS, "table"),
    (SILVER_ISSUES, "table"),
    (GOLD_ENRICHED, "view"),
    (GOLD_ZONE_PERFORMANCE, "view"),
    (GOLD_DAILY_MART, "table"),
    (GOLD_DAILY_VIEW, "view"),
    (AUDIT_TABLE, "table"),
)

AUDIT_SCHEMA = T.StructType([
    T.StructField("audit_id", T.LongType(), False),
    T.StructField("target_table", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_processed", T.LongType(), True),
    T.StructField("execution_time", T.TimestampNTZType(), True),
])

CLEAN_TRIP_COLUMNS: list[str] = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
    "total_amount", "payment_type_label", "pickup_date", "pickup_hour", "pickup_day_name",
    "is_weekend", "time_period", "trip_duration_minutes",
]
