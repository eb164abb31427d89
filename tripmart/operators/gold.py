"""Gold layer: enriched trips, zone performance and the daily marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.functions.money import micros, round_mean, round_sum

ENRICHED_TRIP_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "pickup_date", "pickup_hour", "pickup_day_name",
    "is_weekend", "time_period", "trip_duration_minutes", "passenger_count", "trip_distance",
    "fare_amount", "tip_amount", "total_amount", "payment_type_label",
]


def _zone_names(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.select(F.col("location_id").alias(f"{prefix}_zone_key"),
                        F.col("borough").alias(f"{prefix}_borough"),
                        F.col("zone").alias(f"{prefix}_zone"))


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips plus pickup/dropoff borough and zone names via two broadcast left joins."""
    dim = bounded_broadcast(zones)
    pu = _zone_names(dim, "pickup")
    do = _zone_names(dim, "dropoff")
    return (trips
            .join(pu, trips["pickup_location_id"] == pu["pickup_zone_key"], "left")
            .join(do, trips["dropoff_location_id"] == do["dropoff_zone_key"], "left")
            .drop("pickup_zone_key", "dropoff_zone_key"))


def trip_enriched(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """The enriched-trip view: calendar and payment columns plus zone names; ids dropped."""
    return with_zone_names(clean, zones).select(
        *ENRICHED_TRIP_COLUMNS, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def pickup_stats(clean: DataFrame, exact_tip: bool = False) -> DataFrame:
    """Per pickup zone: trips, revenue (sum of total_amount), mean fare and mean tip.

    With ``exact_tip`` it also carries ``tip_sum_exact``, the exact tip sum in micro-units, so a
    report can round the mean tip without the summation error of a double average.
    """
    extra = [F.expr(f"sum({micros('tip_amount')})").alias("tip_sum_exact")] if exact_tip else []
    return clean.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("total_pickup_trip"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("average_fare"),
        F.avg("tip_amount").alias("average_tip"),
        *extra,
    )


def dropoff_stats(clean: DataFrame) -> DataFrame:
    """Per dropoff zone: trips."""
    return clean.groupBy(F.col("dropoff_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("total_dropoff_trip"))


def zone_performance(clean: DataFrame, zones: DataFrame, exact_tip: bool = False) -> DataFrame:
    """Every zone of the dimension with pickup/dropoff measures, zeros for idle zones.

    The fact is aggregated first (partial aggregation absorbs hot zones) and only the
    per-zone results are joined, so there is no pickup x dropoff fan-out.
    """
    p = pickup_stats(clean, exact_tip)
    d = dropoff_stats(clean)
    extra = ([F.coalesce("tip_sum_exact", F.lit(0).cast("long")).alias("tip_sum_exact")]
             if exact_tip else [])
    zero = F.lit(0)
    return (zones.select("location_id", "borough", "zone")
            .join(p, "location_id", "left")
            .join(d, "location_id", "left")
            .select(
                "location_id", "borough", "zone",
                F.coalesce("total_pickup_trip", zero.cast("long")).alias("total_pickup_trip"),
                F.coalesce("total_dropoff_trip", zero.cast("long")).alias("total_dropoff_trip"),
                F.coalesce("total_revenue", zero.cast("double")).alias("total_revenue"),
                F.coalesce("average_fare", zero.cast("double")).alias("average_fare"),
                F.coalesce("average_tip", zero.cast("double")).alias("average_tip"),
                *extra,
            ))


#: Sums that the daily mart is made from, in micro-units where they hold money, miles or minutes.
DAILY_SUMS = ("total_trip", "sum_revenue", "sum_fare", "sum_distance", "sum_duration")
#: Daily mart columns from those sums: revenue and means rounded half-up to two places.
DAILY_COLUMNS = (
    "pickup_date",
    "CAST(total_trip AS BIGINT) AS total_trip",
    f"{round_sum('sum_revenue', 12)} AS total_revenue",
    f"{round_mean('sum_fare', 'total_trip')} AS average_fare",
    f"{round_mean('sum_distance', 'total_trip')} AS average_distance",
    f"{round_mean('sum_duration', 'total_trip')} AS average_duration",
)


def daily_sums(clean: DataFrame, *keys: str) -> DataFrame:
    """Exact sums for each date, and value of ``keys``, that the daily mart is rounded from.

    Kept separate so that loads and streams can add partial sums before rounding.
    """
    return (clean.where(F.col("pickup_date").isNotNull())
            .groupBy(*keys, "pickup_date").agg(
                F.count(F.lit(1)).alias("total_trip"),
                F.expr(f"sum({micros('total_amount')})").alias("sum_revenue"),
                F.expr(f"sum({micros('fare_amount')})").alias("sum_fare"),
                F.expr(f"sum({micros('trip_distance')})").alias("sum_distance"),
                F.expr(f"sum({micros('trip_duration_minutes')})").alias("sum_duration"),
            ))


def merge_daily_sums(partial: DataFrame) -> DataFrame:
    """One row for each date from partial sums."""
    return partial.groupBy("pickup_date").agg(*[F.sum(c).alias(c) for c in DAILY_SUMS])


def round_daily(sums: DataFrame) -> DataFrame:
    """Daily mart rows from exact sums."""
    return sums.selectExpr(*DAILY_COLUMNS)


def daily_summary(clean: DataFrame) -> DataFrame:
    """The daily trip mart, sorted by pickup_date."""
    return round_daily(daily_sums(clean)).orderBy("pickup_date")


def daily_zone_summary(clean: DataFrame) -> DataFrame:
    """Per (pickup_date, pickup zone): trips, revenue, mean fare and mean duration."""
    return clean.groupBy("pickup_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("total_trip"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("average_fare"),
        F.avg("trip_duration_minutes").alias("average_duration"),
    )
