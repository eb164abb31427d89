"""Reports on trip files as they were delivered: how late trips came, and what corrected files changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.schemas import RAW_TRIP_COLUMNS
from tripmart.sources.trips import conform_delivered_trips


def late_arrivals(files: DataFrame, trips: DataFrame, late_days: int = 2) -> DataFrame:
    """For each delivery, its trips, those that came ``late_days`` times 24 hours or more after pickup, and the oldest of these.

    Deliveries without trips have zeros. A trip without a pickup time is never late.
    """
    pickup = F.col("tpep_pickup_datetime")
    late = F.col("arrived_at") >= pickup + F.make_dt_interval(F.lit(late_days))
    counts = (trips.select("load_id", pickup)
              .join(bounded_broadcast(files.select("load_id", "arrived_at")), "load_id")
              .groupBy("load_id").agg(F.count(F.lit(1)).alias("trips"), F.count_if(late).alias("late_trips"),
                                      F.min(F.when(late, pickup)).alias("oldest_late_pickup")))
    return (files.select("load_id", "file_name", "arrived_at").join(counts, "load_id", "left")
            .fillna(0, ["trips", "late_trips"]))


def redelivery_changes(files: DataFrame, trips: DataFrame) -> DataFrame:
    """Records whose number of copies differs between a delivery and the one of the same file that it replaced.

    A corrected trip appears as one record removed and one added. Missing numbers, NULL or NaN, are equal.

    Each distinct record counts for its own delivery and, as the earlier state, for the next one of the file, so one
    aggregation compares all deliveries and no record is joined with others.
    """
    in_order = Window.partitionBy("file_name").orderBy("arrived_at", "load_id")
    loads = files.select("load_id", F.lag("load_id").over(in_order).alias("previous"), F.lead("load_id").over(in_order).alias("next"))
    records = conform_delivered_trips(trips).groupBy("load_id", *RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    sides = (records.join(bounded_broadcast(loads.where("previous IS NOT NULL OR next IS NOT NULL")), "load_id")
             .selectExpr(*RAW_TRIP_COLUMNS, "stack(2, load_id, previous, 0L, copies, next, load_id, copies, 0L)"
                                            " AS (load_id, replaced_load_id, copies_before, copies_after)")
             .where("load_id IS NOT NULL AND replaced_load_id IS NOT NULL"))
    return (sides.groupBy("load_id", "replaced_load_id", *RAW_TRIP_COLUMNS)
            .agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
            .where("copies_before != copies_after"))
