"""Approximate and sampled summaries of clean trips, all in one distributed pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_routes(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct dropoff zones per pickup zone, plus a NULL-keyed total row.

    Per zone the estimate comes from a mergeable HLL sketch (Apache DataSketches, 2^lgK
    buckets: about 0.8 percent standard error at lgK 14, exact while a sketch is still a short
    list). Directed (pickup, dropoff) pairs are partitioned by pickup, so the distinct-pair
    total is the sum of the per-zone distinct counts: one aggregation serves both row kinds.
    """
    sketch = F.hll_sketch_agg("dropoff_location_id", lg_config_k)
    per_zone = clean.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(sketch).alias("distinct_dropoffs"))
    total = per_zone.agg(F.lit(None).cast("int").alias("pickup_location_id"),
                         F.sum("trips").cast("long").alias("trips"),
                         F.sum("distinct_dropoffs").cast("long").alias("distinct_dropoffs"))
    return per_zone.unionByName(total)


def approx_duration_quantiles_by_zone(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup zone.

    ``percentile_approx`` keeps a mergeable quantile summary per zone whose size depends on
    ``accuracy`` (rank error about 1/accuracy), not on the number of trips, and returns values
    that occur in the data.
    """
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    return (clean.groupBy("pickup_location_id")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("pickup_location_id", "trips", F.col("q")[0].alias("median_minutes"),
                    F.col("q")[1].alias("p90_minutes")))


def heavy_routes(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of all valid trips, with their counts.

    Counting is a hash aggregation with map-side combining; its memory per task is bounded by
    the number of distinct routes, itself bounded by the square of the zone lookup, and Spark
    spills to disk beyond that. Counts are exact, so the threshold is applied exactly.
    """
    routes = clean.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("estimated_trips"))
    # The total is a window over the route rows (bounded by the zone lookup squared), so the
    # trips are scanned once.
    total = F.sum("estimated_trips").over(Window.partitionBy())
    # Decimal arithmetic: share * total is exact (0.01 * 700 is 7, not 7.000000000000001).
    limit = F.lit(str(share)).cast("decimal(12,10)") * F.col("_total").cast("decimal(20,0)")
    return (routes.withColumn("_total", total)
            .where(F.col("estimated_trips").cast("decimal(20,0)") >= limit)
            .select("pickup_location_id", "dropoff_location_id", "estimated_trips"))


SAMPLE_COLUMNS = ["pickup_location_id", "dropoff_location_id", "pickup_datetime",
                  "dropoff_datetime", "trip_distance", "fare_amount", "total_amount"]


def stratified_trip_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each valid trip kept independently with probability ``fraction``.

    Independent per-row draws give every pickup zone a binomial share of its own trips, so the
    sample is stratified by zone without collecting per-zone fractions on the driver. The seed
    makes a rerun over the same input return the same rows.
    """
    return clean.select(*SAMPLE_COLUMNS).sample(withReplacement=False, fraction=fraction, seed=seed)
