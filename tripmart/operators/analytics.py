"""Demand, route, payment and time-series reports over clean trips and the gold marts.

Trip-grain data is always aggregated first (map-side partial aggregation absorbs hot zones);
windows and joins then run on the small aggregated results. Unpartitioned windows appear only
over per-date or per-zone results, whose size is bounded by the calendar or the zone lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.functions.stats import outside_k_sigma
from tripmart.operators.questions import PERIOD_END, PERIOD_START



def hourly_zone_demand(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per (pickup zone, date, hour) with trips."""
    return clean.groupBy("pickup_location_id", "pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_minutes").alias("average_duration"),
    )


def weekday_period_demand(clean: DataFrame) -> DataFrame:
    """Trips, share of all trips, mean fare and duration per (day name, time period)."""
    cells = clean.groupBy("pickup_day_name", "time_period").agg(
        F.bool_or("is_weekend").alias("is_weekend"),
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("average_fare"),
        F.avg("trip_duration_minutes").alias("average_duration"),
    )
    # At most 7 x 4 cells, so the all-cells window is tiny; the trips are scanned once.
    total = F.sum("trips").over(Window.partitionBy())
    return cells.select("pickup_day_name", "time_period", "is_weekend", "trips",
                        (F.col("trips") / total).alias("share"), "average_fare", "average_duration")


def payment_mix_daily(clean: DataFrame) -> DataFrame:
    """Per (date, payment label): trips, share of the date's trips, tips and revenue."""
    per = clean.groupBy("pickup_date", "payment_type_label").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("revenue"),
    )
    day_total = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return per.select("pickup_date", "payment_type_label", "trips",
                      (F.col("trips") / day_total).alias("day_share"), "tip_total", "revenue")


def route_totals(clean: DataFrame) -> DataFrame:
    """Per directed zone-id route: trips and the sums the route reports are built from."""
    return clean.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance_sum"),
        F.sum("trip_duration_minutes").alias("duration_sum"),
        F.sum("fare_amount").alias("fare_sum"),
    )


def route_stats(clean: DataFrame) -> DataFrame:
    """Per directed zone-id route: trips, revenue, mean distance, duration and fare."""
    return clean.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("average_distance"),
        F.avg("trip_duration_minutes").alias("average_duration"),
        F.avg("fare_amount").alias("average_fare"),
    )


def borough_flow_matrix(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per directed (pickup borough, dropoff borough).

    Routes are aggregated by zone id first, then named with a broadcast of the zone
    dimension and re-aggregated, so the trip fact never meets the join.
    """
    routes = route_totals(clean)
    dim = bounded_broadcast(zones.select("location_id", "borough"))
    pu = dim.select(F.col("location_id").alias("pu_id"), F.col("borough").alias("pickup_borough"))
    do = dim.select(F.col("location_id").alias("do_id"), F.col("borough").alias("dropoff_borough"))
    named = (routes.join(pu, routes["pickup_location_id"] == pu["pu_id"], "left")
             .join(do, routes["dropoff_location_id"] == do["do_id"], "left"))
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        (F.sum("distance_sum") / F.sum("trips")).alias("average_distance"),
    )


def zone_rank_in_borough(zone_perf: DataFrame) -> DataFrame:
    """Rank of each zone's pickups within its borough (ties share a rank, gaps follow)."""
    w = Window.partitionBy("borough").orderBy(F.desc("total_pickup_trip"))
    return zone_perf.select("borough", "location_id", "zone", "total_pickup_trip",
                            F.rank().over(w).alias("pickup_rank"))


def top_dropoffs_per_pickup_zone(clean: DataFrame, k: int = 3) -> DataFrame:
    """For each pickup zone, its k most frequent dropoff zones (ties to the smallest id)."""
    counts = clean.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_location_id").orderBy(F.desc("trips"),
                                                         F.asc("dropoff_location_id"))
    return (counts.withColumn("route_rank", F.row_number().over(w))
            .where(F.col("route_rank") <= k)
            .select("pickup_location_id", "route_rank", "dropoff_location_id", "trips"))


def hourly_speed_profile(clean: DataFrame) -> DataFrame:
    """Total miles over total hours driven per pickup hour, zero-duration trips left out."""
    moving = clean.where(F.col("trip_duration_minutes") > 0)
    agg = moving.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum(F.col("trip_duration_minutes") / 60.0).alias("hours"),
    )
    return agg.select("pickup_hour", "trips", "miles", "hours",
                      (F.col("miles") / F.col("hours")).alias("mph"))


def revenue_rollup_borough_day(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by (pickup borough, date), borough subtotals and a grand total."""
    per_zone_day = clean.groupBy("pickup_location_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"))
    dim = bounded_broadcast(zones.select(F.col("location_id").alias("pickup_location_id"),
                                         F.col("borough").alias("pickup_borough")))
    named = per_zone_day.join(dim, "pickup_location_id", "left")
    gid = F.grouping_id()
    return (named.rollup("pickup_borough", "pickup_date")
            .agg(F.sum("n").alias("trips"), F.sum("rev").alias("revenue"), gid.alias("_gid"))
            .select(F.when(F.col("_gid") == 0, "borough_day")
                    .when(F.col("_gid") == 1, "borough").otherwise("all").alias("level"),
                    "pickup_borough", "pickup_date", "trips", "revenue"))


def revenue_cube_period_payment(clean: DataFrame) -> DataFrame:
    """Trips, revenue and tips for every (time period, payment label) and all subtotals.

    The cube runs on the per-(period, label) aggregate, so Expand never multiplies trip rows.
    """
    base = clean.groupBy("time_period", "payment_type_label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"),
        F.sum("tip_amount").alias("tip"))
    return base.cube("time_period", "payment_type_label").agg(
        F.sum("n").alias("trips"), F.sum("rev").alias("revenue"), F.sum("tip").alias("tips"))


def route_symmetry(clean: DataFrame) -> DataFrame:
    """Per unordered zone pair: trips each way and (a_to_b - b_to_a) / (a_to_b + b_to_a)."""
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    counts = (clean.where(pu != do).groupBy(pu.alias("pu"), do.alias("do"))
              .agg(F.count(F.lit(1)).alias("n")))
    a, b = F.least("pu", "do"), F.greatest("pu", "do")
    pairs = counts.groupBy(a.alias("zone_a"), b.alias("zone_b")).agg(
        F.sum(F.when(F.col("pu") < F.col("do"), F.col("n")).otherwise(0)).alias("trips_a_to_b"),
        F.sum(F.when(F.col("pu") > F.col("do"), F.col("n")).otherwise(0)).alias("trips_b_to_a"),
    )
    ab, ba = F.col("trips_a_to_b"), F.col("trips_b_to_a")
    return pairs.select("zone_a", "zone_b", ab.cast("long").alias("trips_a_to_b"),
                        ba.cast("long").alias("trips_b_to_a"),
                        ((ab - ba) / (ab + ba)).alias("imbalance"))


def duration_percentiles_by_zone(clean: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)
                                 ) -> DataFrame:
    """Exact nearest-rank median and 90th percentile duration per pickup zone.

    The q-th value is the smallest duration v with at least ceil(q * n) of the zone's trips at
    or below v. It is found in two distributed passes so no task ever ranks a whole zone:

    1. trips are counted per (zone, whole-minute bucket) with map-side combining; a running
       count over each zone's buckets (one row per occupied minute) locates the bucket that
       holds each target rank and how many trips lie in earlier buckets;
    2. only the trips in those target buckets (a broadcast of at most zones x quantiles rows)
       are counted per exact duration and ranked inside their bucket.

    Target ranks are computed in decimal arithmetic, so q * n is never rounded.
    """
    d = F.col("trip_duration_minutes")
    zone = "pickup_location_id"
    per_bucket = clean.groupBy(zone, F.floor(d).alias("b")).agg(F.count(F.lit(1)).alias("c"))
    by_zone = Window.partitionBy(zone)
    running = by_zone.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(zone, "b", "c", F.sum("c").over(running).alias("cum"),
                            F.sum("c").over(by_zone).alias("n"))
    names = {0.5: "median_minutes", 0.9: "p90_minutes"}
    parts = []
    for q in quantiles:
        k = F.ceil(F.col("n").cast("decimal(20,0)") * F.lit(str(q)).cast("decimal(6,5)")).cast("long")
        parts.append(cum.withColumn("k", F.greatest(k, F.lit(1)))
                     .where(F.col("cum") >= F.col("k"))
                     .groupBy(zone).agg(F.min_by(F.struct("b", (F.col("cum") - F.col("c")).alias("before"),
                                                          "k", "n"), F.col("b")).alias("t"))
                     .select(zone, F.lit(q).alias("q"), "t.b", "t.before", "t.k", "t.n"))
    targets = parts[0]
    for p in parts[1:]:
        targets = targets.unionByName(p)
    targets = bounded_broadcast(targets)
    in_bucket = (clean.select(zone, d.alias("v"), F.floor(d).alias("b"))
                 .join(targets, [zone, "b"])
                 .groupBy(zone, "q", "v", "before", "k", "n").agg(F.count(F.lit(1)).alias("c")))
    within = Window.partitionBy(zone, "q").orderBy("v").rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
    picked = (in_bucket.withColumn("r", F.col("before") + F.sum("c").over(within))
              .where(F.col("r") >= F.col("k"))
              .groupBy(zone, "q").agg(F.min("v").alias("v"), F.first("n").alias("n")))
    return picked.groupBy(zone).agg(
        F.first("n").cast("long").alias("trips"),
        *[F.max(F.when(F.col("q") == F.lit(q), F.col("v"))).alias(names.get(q, f"p{int(q * 100)}_minutes"))
          for q in quantiles])


def tip_rate_by_payment(clean: DataFrame) -> DataFrame:
    """Per payment label: trips, tipped trips, tip-to-fare ratio and mean tip."""
    fare = F.sum("fare_amount")
    return clean.groupBy("payment_type_label").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.when(fare != 0, F.sum("tip_amount") / fare).alias("tip_to_fare"),
        F.avg("tip_amount").alias("average_tip"),
    )


def airport_trip_summary(clean: DataFrame, zones: DataFrame, service_zone: str = "Airport"
                         ) -> DataFrame:
    """Trips from and to airport zones with revenue, mean fare and mean duration.

    Each trip is expanded into its two roles in one scan (no union of two scans) and
    semi-joined with the broadcast set of airport zone ids.
    """
    airports = bounded_broadcast(zones.where(F.col("service_zone") == service_zone)
                                 .select(F.col("location_id")))
    roles = F.explode(F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), F.lit("from").alias("direction")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit("to").alias("direction")),
    )).alias("r")
    both = clean.select(roles, "total_amount", "fare_amount", "trip_duration_minutes") \
        .select("r.location_id", "r.direction", "total_amount", "fare_amount",
                "trip_duration_minutes")
    return (both.join(airports, "location_id", "left_semi")
            .groupBy("location_id", "direction").agg(
                F.count(F.lit(1)).alias("trips"),
                F.sum("total_amount").alias("revenue"),
                F.avg("fare_amount").alias("average_fare"),
                F.avg("trip_duration_minutes").alias("average_duration")))


def weekend_vs_weekday_hours(clean: DataFrame) -> DataFrame:
    """Per (is_weekend, hour): trips, trips per distinct day of that kind, mean fare."""
    per = clean.groupBy("is_weekend", "pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare_sum"))
    days = per.groupBy("is_weekend").agg(F.countDistinct("pickup_date").alias("days"))
    hours = per.groupBy("is_weekend", "pickup_hour").agg(
        F.sum("n").alias("trips"), F.sum("fare_sum").alias("fare_sum"))
    return (hours.join(days, "is_weekend")
            .select("is_weekend", "pickup_hour", "trips",
                    (F.col("trips") / F.col("days")).alias("trips_per_day"),
                    (F.col("fare_sum") / F.col("trips")).alias("average_fare")))


def revenue_by_service_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and revenue share per service zone of the pickup."""
    per_zone = clean.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"))
    dim = bounded_broadcast(zones.select("location_id", "service_zone"))
    per = (per_zone.join(dim, "location_id")
           .groupBy("service_zone").agg(F.sum("n").alias("trips"), F.sum("rev").alias("revenue")))
    # Every valid trip has a known pickup zone, so the service-zone rows hold all revenue; the
    # total is a window over those few rows rather than a second scan of the trips.
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("service_zone", "trips", "revenue",
                      (F.col("revenue") / total).alias("revenue_share"))


def vendor_daily_summary(clean: DataFrame) -> DataFrame:
    """Trips, revenue, mean duration and mean passengers per (vendor, pickup date)."""
    return clean.groupBy("vendor_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_minutes").alias("average_duration"),
        F.avg("passenger_count").alias("average_passengers"),
    )


def rolling_7day_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing calendar-window trips and revenue per mart date (missing days add nothing)."""
    w = Window.orderBy(F.unix_date("pickup_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "pickup_date",
        F.sum("total_trip").over(w).cast("long").alias("trips_7d"),
        F.sum("total_revenue").over(w).cast("decimal(22,2)").alias("revenue_7d"),
    ).select("pickup_date", "trips_7d", "revenue_7d",
             (F.col("revenue_7d").cast("double") / float(days)).alias("avg_daily_revenue_7d"))


def zone_revenue_change(daily_zone: DataFrame) -> DataFrame:
    """Per zone and date: revenue, the zone's previous active day's revenue and the change."""
    prev = F.lag("total_revenue").over(
        Window.partitionBy("pickup_location_id").orderBy("pickup_date"))
    return daily_zone.select(
        "pickup_location_id", "pickup_date", F.col("total_revenue").alias("revenue"),
        prev.alias("previous_revenue"), (F.col("total_revenue") - prev).alias("change"))


def zone_anomalous_days(daily_zone: DataFrame, deviations: int = 2) -> DataFrame:
    """Zone days whose trips lie strictly outside the zone's mean +- k sample deviations.

    Per-zone count, sum and sum of squares come from windows over the zone's day rows (one row
    per zone and active day), and the test is exact integer arithmetic.
    """
    w = Window.partitionBy("pickup_location_id")
    t = F.col("total_trip")
    stats = daily_zone.select(
        "pickup_location_id", "pickup_date", "total_trip",
        F.avg(t).over(w).alias("zone_mean"), F.count(F.lit(1)).over(w).alias("_n"),
        F.sum(t).over(w).alias("_s"), F.sum(t.cast("decimal(19,0)") * t).over(w).alias("_q"))
    outside = outside_k_sigma(t, F.col("_n"), F.col("_s"), F.col("_q"), deviations)
    return stats.where(outside).select("pickup_location_id", "pickup_date", "total_trip", "zone_mean")


def idle_zones(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones that no valid trip starts or ends in."""
    used = (clean.select(F.explode(F.array("pickup_location_id", "dropoff_location_id"))
                         .alias("location_id")).distinct())
    return zones.select("location_id", "borough", "zone").join(used, "location_id", "left_anti")


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Non-NULL zone names held by two or more ids, with the ids in ascending order."""
    return (zones.where(F.col("zone").isNotNull()).groupBy("zone")
            .agg(F.count(F.lit(1)).alias("id_count"),
                 F.sort_array(F.collect_list("location_id")).alias("location_ids"))
            .where(F.col("id_count") >= 2))


def stray_date_trips(clean: DataFrame, start: dt.date = PERIOD_START,
                     end: dt.date = PERIOD_END) -> DataFrame:
    """Trips and revenue per pickup date outside [start, end)."""
    d = F.col("pickup_date")
    return (clean.where((d < F.lit(start)) | (d >= F.lit(end)))
            .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"),
                                        F.sum("total_amount").alias("revenue")))


def pickup_share_pareto(zone_perf: DataFrame, core_share: float = 0.8) -> DataFrame:
    """Cumulative share of pickups by zone, busiest first, marking the 80-percent core.

    The window runs over one row per zone (bounded by the zone lookup), not over trips.
    """
    active = zone_perf.where(F.col("total_pickup_trip") > 0)
    order = Window.orderBy(F.desc("total_pickup_trip"), F.asc("location_id"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = active.select("location_id", "total_pickup_trip",
                           F.row_number().over(order).alias("pickup_order"),
                           F.sum("total_pickup_trip").over(running).alias("_cum"),
                           F.sum("total_pickup_trip").over(Window.partitionBy()).alias("_total"))
    # A zone is in the core while the pickups before it are below the share of all pickups;
    # compared in decimal arithmetic so a prefix at exactly 80 percent counts as reaching it.
    before = F.col("_cum") - F.col("total_pickup_trip")
    threshold = F.lit(str(core_share)).cast("decimal(12,10)") * F.col("_total").cast("decimal(20,0)")
    return shares.select("location_id", "total_pickup_trip", "pickup_order",
                         (F.col("_cum") / F.col("_total")).alias("cumulative_share"),
                         (before.cast("decimal(20,0)") < threshold).alias("in_core"))


def borough_pair_durations(enriched: DataFrame) -> DataFrame:
    """Trips and exact median duration (nearest rank) for each pair of pickup and dropoff boroughs.

    Spark counts equal durations before the shuffle, so a task keeps a pair's distinct durations, not its trips.
    """
    return enriched.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trip_duration_minutes)").alias("median_minutes"))
