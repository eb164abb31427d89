"""The ten fixed reporting questions, over the daily mart, zone performance, enriched trips and
the quarantine. Each is a lazy DataFrame; one-row statistics are scalar subqueries, never joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import round_mean_col
from tripmart.functions.stats import outside_k_sigma

PERIOD_START = dt.date(2026, 1, 1)
PERIOD_END = dt.date(2026, 2, 1)


def trips_in_period(daily: DataFrame, start: dt.date = PERIOD_START,
                    end: dt.date = PERIOD_END) -> DataFrame:
    """Valid trips picked up in [start, end); one row, NULL when no date falls in the period."""
    d = F.col("pickup_date")
    return (daily.where((d >= F.lit(start)) & (d < F.lit(end)))
            .agg(F.sum("total_trip").cast("long").alias("total_valid_trips")))


def busiest_day(daily: DataFrame) -> DataFrame:
    """The date with the most trips; ties go to the earliest date."""
    return (daily.select("pickup_date", "total_trip")
            .orderBy(F.desc("total_trip"), F.asc("pickup_date")).limit(1))


def busiest_pickup_zone(zone_perf: DataFrame) -> DataFrame:
    """Borough, zone and pickups of the busiest zone id; ties go to the smallest id."""
    return (zone_perf.orderBy(F.desc("total_pickup_trip"), F.asc("location_id")).limit(1)
            .select("borough", "zone", "total_pickup_trip"))


def top_routes(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent directed routes by zone name (ids sharing a name merge)."""
    return (enriched.groupBy("pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("total_trip"))
            .orderBy(F.desc("total_trip"), F.asc_nulls_last("pickup_zone"),
                     F.asc_nulls_last("dropoff_zone"))
            .limit(k))


def issue_counts(issues: DataFrame) -> DataFrame:
    """Rejected trips per error type, most frequent first, then by label."""
    return (issues.groupBy("error_type").agg(F.count(F.lit(1)).alias("issue_count"))
            .orderBy(F.desc("issue_count"), F.asc("error_type")))


def anomalous_days(daily: DataFrame, deviations: int = 2) -> DataFrame:
    """Dates whose trip count is strictly outside mean +- k sample standard deviations.

    Count, sum and sum of squares come from windows over the mart itself (one row per date),
    so the trips behind the mart are aggregated once; the comparison is exact integer
    arithmetic, and with fewer than two dates no row qualifies. The mean is shown rounded half
    away from zero to a whole number.
    """
    t = F.col("total_trip")
    every_date = Window.partitionBy()
    stats = daily.select("pickup_date", "total_trip",
                         F.count(F.lit(1)).over(every_date).alias("_n"),
                         F.sum(t).over(every_date).alias("_s"),
                         F.sum(t.cast("decimal(19,0)") * t).over(every_date).alias("_q"))
    n, total, squares = F.col("_n"), F.col("_s"), F.col("_q")
    mean = F.round(total.cast("decimal(38,0)") / n, 0).cast("double")
    return (stats.where(outside_k_sigma(t, n, total, squares, deviations))
            .select("pickup_date", "total_trip", mean.alias("average_trip")))


def top_revenue_zones(zone_perf: DataFrame, k: int = 10) -> DataFrame:
    """The k zone ids with the highest revenue (names not merged); ties to the smallest id."""
    return (zone_perf.orderBy(F.desc("total_revenue"), F.asc("location_id")).limit(k)
            .select("zone", "total_revenue"))


def busy_low_tip_zones(zone_perf: DataFrame) -> DataFrame:
    """Zones above the all-zone mean of pickups and below the all-zone mean of average tip.

    Both baselines are unweighted means over every zone, idle zones counted as 0, and the tip is
    compared unrounded. The shown tip is rounded half-up to two places from the exact
    mean when ``tip_sum_exact`` is present (see ``gold.zone_performance(exact_tip=True)``).
    """
    # Baselines are windows over the zone rows (bounded by the zone lookup), so the trips
    # behind zone_perf are aggregated once.
    every_zone = Window.partitionBy()
    zone_perf = zone_perf.select("*", F.avg("total_pickup_trip").over(every_zone).alias("_mp"),
                                 F.avg("average_tip").over(every_zone).alias("_mt"))
    mp, mt = F.col("_mp"), F.col("_mt")
    if "tip_sum_exact" in zone_perf.columns:
        shown = round_mean_col("tip_sum_exact", "total_pickup_trip", 20)
        shown = F.coalesce(shown, F.lit(0).cast("decimal(20,2)")).cast("double")
    else:
        shown = F.round("average_tip", 2)
    return (zone_perf.where((F.col("total_pickup_trip") > mp) & (F.col("average_tip") < mt))
            .orderBy(F.desc("total_pickup_trip"), F.asc("location_id"))
            .select("zone", "total_pickup_trip", shown.alias("average_tip")))


def _by_date() -> Window:
    # The daily mart has one row per date, so an unpartitioned window is a small, single-task
    # sort; it is never applied to trip-grain data.
    return Window.orderBy("pickup_date")


def running_revenue(daily: DataFrame) -> DataFrame:
    """Cumulative sum of the rounded daily revenue, by date."""
    w = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("pickup_date", "total_revenue",
                         F.sum("total_revenue").over(w).alias("running_total_revenue"))
            .orderBy("pickup_date"))


def revenue_change(daily: DataFrame) -> DataFrame:
    """Each day's revenue, the previous listed day's revenue and the difference."""
    prev = F.lag("total_revenue").over(_by_date())
    return (daily.select(
        "pickup_date",
        F.col("total_revenue").alias("revenue_hari_ini"),
        prev.alias("revenue_kemarin"),
        (F.col("total_revenue") - prev).alias("selisih_revenue"),
    ).orderBy("pickup_date"))
