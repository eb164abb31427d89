"""How many vehicles trips need: those under way at once, and those that must stand ready in a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast


def peak_concurrent_trips(clean: DataFrame) -> DataFrame:
    """For each date, the largest number of trips under way at one moment, and its earliest such moment.

    A trip is under way from its pickup until just before its dropoff, on every date that it touches.

    Starts count 1 and ends -1. They are added up for each moment before any shuffle, then for each minute; the
    running total over minutes gives the trips that are open when a minute begins. Within a minute the total goes
    on from there, so a task sorts no more than the moments of single minutes, however busy a day is.
    """
    changes = (clean.where("pickup_datetime < dropoff_datetime")
               .selectExpr("stack(2, pickup_datetime, 1L, dropoff_datetime, -1L) AS (at, change)")
               .groupBy("at").agg(F.sum("change").alias("change"))
               .withColumn("minute", F.expr("date_trunc('MINUTE', at)").cast("timestamp_ntz")))
    in_order = Window.orderBy("minute")  # over one row for each minute, not over trips
    minutes = (changes.groupBy("minute").agg(F.sum("change").alias("net"))
               .select("minute", "net", F.sum("net").over(in_order).alias("open_after"), F.lead("minute").over(in_order).alias("next")))
    # Midnights at which trips are under way; until the next change, nothing else marks those dates.
    midnights = minutes.where("open_after > 0 AND to_date(next) > to_date(minute)").selectExpr(
        "explode(sequence(date_add(to_date(minute), 1), to_date(next))) AS day", "open_after AS open")
    marks = midnights.selectExpr("CAST(day AS TIMESTAMP_NTZ) AS at", "0L AS change", "CAST(day AS TIMESTAMP_NTZ) AS minute", "open")
    opened = bounded_broadcast(minutes.select("minute", (F.col("open_after") - F.col("net")).alias("open")))
    within = Window.partitionBy("minute").orderBy("at")  # moments that are equal count together
    total = (changes.join(opened, "minute").select("at", "change", "minute", "open").unionByName(marks)
             .select("at", (F.col("open") + F.sum("change").over(within)).alias("trips")))
    return (total.where("trips > 0").groupBy(F.to_date("at").alias("trip_date"))
            .agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), F.col("at"))).alias("peak_start")))


def vehicle_shortfall(clean: DataFrame) -> DataFrame:
    """For each zone and date, how many vehicles must stand there at midnight so that every pickup finds one.

    A trip takes a vehicle from its pickup zone and leaves it in its dropoff zone. ``vehicles_needed`` is the most by
    which a date's pickups so far exceed its dropoffs so far, and ``needed_at`` the first moment when they do.

    Moves are added up for each moment before the shuffle, so one zone's date sorts its distinct moments only.
    """
    moves = (clean.selectExpr("stack(2, pickup_location_id, pickup_datetime, 1L, 0L, dropoff_location_id, dropoff_datetime, 0L, 1L)"
                              " AS (location_id, at, pickups, dropoffs)")
             .groupBy("location_id", "at").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
             .withColumn("service_date", F.to_date("at")))
    so_far = Window.partitionBy("location_id", "service_date").orderBy("at")
    gaps = moves.withColumn("gap", F.sum(F.col("pickups") - F.col("dropoffs")).over(so_far))
    return gaps.groupBy("location_id", "service_date").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
        F.greatest(F.max("gap"), F.lit(0)).alias("vehicles_needed"),
        F.min_by(F.when(F.col("gap") > 0, F.col("at")), F.struct(-F.col("gap"), F.col("at"))).alias("needed_at"))
