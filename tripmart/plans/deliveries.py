"""Trip files as they are delivered, where a corrected file replaces all that its earlier version brought.

Every load writes its clean trips, its rejects and what it adds to each date of the daily mart as slices of
their own, marked with its id. One row in the ledger of loads then makes them visible together. The published
tables are views of the slices whose load is the latest of its file, so nothing is rewritten or removed when a
file comes again, and a load that stopped on its way is never seen. A load is withdrawn in the same way, by a row
in a list of withdrawn slices.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.functions.money import round_sum
from tripmart.operators import gold, silver
from tripmart.plans.refresh import GOLD_VIEWS, check_zone_lengths
from tripmart.plans.warehouse import FAILED, SUCCESS, Warehouse
from tripmart.schemas import (
    CLEAN_TRIP_COLUMNS, GOLD_DAILY_MART, SILVER_ISSUES, SILVER_TRIPS, SILVER_ZONES,
)
from tripmart.sources.trips import conform_delivered_trips

_LEDGER = "load_id long, file_name string, arrived_at timestamp_ntz, attempt string, valid_trips long, last_id long"
_WITHDRAWN = "load_id long, attempt string"
_SLICE = ("attempt", "load_id")
_ISSUE_COLUMNS = ("issue_id", "source_table", "error_type", "invalid_record_data", "created_at")


def _folder(wh: Warehouse, part: str) -> str:
    return f"{wh.root}/deliveries/{part}"


def _records(wh: Warehouse, part: str, schema: str) -> DataFrame:
    try:
        return wh.spark.read.schema(schema).parquet(_folder(wh, part))
    except AnalysisException:  # nothing has been written there yet
        return wh.spark.createDataFrame([], schema)


def ledger(wh: Warehouse) -> DataFrame:
    """One row for each finished load that has not been withdrawn."""
    return _records(wh, "loads", _LEDGER).join(_records(wh, "withdrawn", _WITHDRAWN), list(_SLICE), "left_anti")


def load_deliveries(wh: Warehouse, files: DataFrame, trips: DataFrame, raw_zones: DataFrame) -> None:
    """Load every delivery that has not been loaded yet, and publish the clean trips, rejects and daily mart.

    ``files`` has a row for each delivery: ``load_id``, ``file_name`` and ``arrived_at``. ``trips`` has the raw
    trip columns and ``load_id``; trips of deliveries that ``files`` lacks are left for later. The latest delivery
    of a file by arrival, then id, is the one that counts, in whatever order they are loaded. A delivery loaded
    before changes nothing, unless it was withdrawn since: then it is loaded again. After a failure the same call
    loads what is missing. Each load gets an audit row.

    All waiting deliveries are loaded by one pass over their trips, however many they are.
    """
    known = ledger(wh)
    waiting = files.select("load_id", "file_name", "arrived_at").join(known.select("load_id"), "load_id", "left_anti")
    try:
        zones = silver.dedupe_zones(raw_zones)
        check_zone_lengths(zones)
        if not waiting.isEmpty():
            _load(wh, waiting, known, trips, raw_zones)
        wh.replace_table(SILVER_ZONES, zones)
        publish_deliveries(wh)
    except Exception:
        wh.log_audit(SILVER_TRIPS, FAILED, 0)
        raise


def _load(wh: Warehouse, waiting: DataFrame, known: DataFrame, trips: DataFrame, raw_zones: DataFrame) -> None:
    spark, attempt = wh.spark, uuid.uuid4().hex
    first_id = _records(wh, "loads", _LEDGER).select(F.max("last_id")).first()[0] or 0
    raw = conform_delivered_trips(trips)
    raw = raw.join(bounded_broadcast(waiting.select("load_id")), "load_id", "left_semi").withColumn("attempt", F.lit(attempt))
    classified = silver.classify_issues(raw, raw_zones, keep=_SLICE)

    def write(part: str, df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(_folder(wh, part))
        return spark.read.schema(df.schema).parquet(_folder(wh, part)).where(F.col("attempt") == attempt)

    clean = write("trips", silver.clean_trips(classified, keep=_SLICE).withColumn("trip_id", F.col("trip_id") + first_id))
    issues = write("rejects", silver.quarantine_rows(classified, F.lit(dt.datetime.now()), keep=_SLICE)
                   .withColumn("issue_id", F.col("issue_id") + first_id))
    sums = write("sums", gold.daily_sums(clean, *_SLICE))
    last_id = max(clean.select(F.max("trip_id")).first()[0] or first_id, issues.select(F.max("issue_id")).first()[0] or first_id)
    counts = sums.groupBy("load_id").agg(F.sum("total_trip").alias("valid_trips"))
    done = waiting.join(counts, "load_id", "left").select(
        "load_id", "file_name", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), F.lit(attempt).alias("attempt"),
        F.coalesce("valid_trips", F.lit(0)).alias("valid_trips"), F.lit(last_id).cast("long").alias("last_id"))
    loaded = write("loads", done.coalesce(1))  # from here on the loads count
    wh.log_audits(loaded.orderBy("arrived_at", "load_id").select(
        F.lit(SILVER_TRIPS).alias("target_table"), F.lit(SUCCESS).alias("status"), F.col("valid_trips").alias("rows_processed")))


def withdraw_deliveries(wh: Warehouse, load_ids: DataFrame) -> None:
    """Take loads back, so that all tables are as if these had never arrived.

    For each file, the latest delivery that remains counts again. Only marks are written: no trip is read or moved.
    Withdrawing a load again changes nothing, and passing it to :func:`load_deliveries` brings it back. The audit
    row tells how many valid trips the withdrawn loads had brought.
    """
    gone = ledger(wh).join(load_ids.select("load_id"), "load_id", "left_semi")
    loads, trips = gone.agg(F.count(F.lit(1)), F.sum("valid_trips")).first()
    try:
        if loads:
            gone.select("load_id", "attempt").coalesce(1).write.mode("append").parquet(_folder(wh, "withdrawn"))
        publish_deliveries(wh)
    except Exception:
        wh.log_audit(SILVER_TRIPS, FAILED, 0)
        raise
    if loads:
        wh.log_audit(SILVER_TRIPS, SUCCESS, trips)


def mart_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips and revenue of every date in two states of the daily mart; 0 where a state lacks the date."""
    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select("pickup_date", F.col("total_trip").alias(f"trips_{name}"), F.col("total_revenue").alias(f"revenue_{name}"))

    return side(before, "before").join(side(after, "after"), "pickup_date", "full").select(
        "pickup_date", "trips_before", "trips_after", "revenue_before", "revenue_after").fillna(0)


def publish_deliveries(wh: Warehouse) -> None:
    """Publish the current slices as the silver tables and the daily mart, and the gold views over them."""
    if _records(wh, "loads", _LEDGER).isEmpty():
        return
    withdrawn = "" if _records(wh, "withdrawn", _WITHDRAWN).isEmpty() else (
        f"LEFT ANTI JOIN parquet.`{_folder(wh, 'withdrawn')}` USING (load_id, attempt)")
    current = f"""(SELECT latest.load_id, latest.attempt FROM (
        SELECT max_by(struct(load_id, attempt), struct(arrived_at, load_id, attempt)) AS latest
        FROM parquet.`{_folder(wh, "loads")}` {withdrawn} GROUP BY file_name))"""

    def slices(part: str, columns) -> str:
        return f"SELECT {', '.join(columns)} FROM parquet.`{_folder(wh, part)}` JOIN {current} USING (load_id, attempt)"

    wh.create_view(SILVER_TRIPS, slices("trips", CLEAN_TRIP_COLUMNS))
    wh.create_view(SILVER_ISSUES, slices("rejects", _ISSUE_COLUMNS))
    totals = ", ".join(f"sum({c}) AS {c}" for c in gold.DAILY_SUMS)
    wh.create_view(GOLD_DAILY_MART, f"""SELECT {', '.join(gold.DAILY_COLUMNS)} FROM (
        SELECT pickup_date, {totals} FROM ({slices("sums", ("pickup_date", *gold.DAILY_SUMS))}) GROUP BY pickup_date)""")
    for name, sql in GOLD_VIEWS.items():
        wh.create_view(name, sql)


def mart_restatements(wh: Warehouse) -> DataFrame:
    """Trips and revenue of each date before and after every load that changed them.

    A load adds its own sums and takes away those of the delivery that it replaces. These signed changes, added up
    in the order of arrival, give the mart as it was after each load; no trip is read.
    """
    arrival = F.struct("arrived_at", "load_id")
    loads = ledger(wh).withColumn("own", arrival).withColumn(
        "next", F.lead(arrival).over(Window.partitionBy("file_name").orderBy("arrived_at", "load_id")))
    sums = wh.spark.read.parquet(_folder(wh, "sums")).select(*_SLICE, "pickup_date", "total_trip", "sum_revenue")
    changes = (sums.join(loads.select(*_SLICE, "own", "next"), list(_SLICE))
               .selectExpr("pickup_date", "stack(2, own, total_trip, sum_revenue, next, -total_trip, -sum_revenue) AS (at, trips, revenue)")
               .where("at IS NOT NULL").groupBy("at", "pickup_date").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")))
    so_far = Window.partitionBy("pickup_date").orderBy("at")
    history = changes.select("pickup_date", "at", "trips", "revenue", F.sum("trips").over(so_far).alias("trips_after"),
                             F.sum("revenue").over(so_far).alias("revenue_so_far"))
    return history.selectExpr(
        "at.load_id AS load_id", "pickup_date", "trips_after - trips AS trips_before", "trips_after",
        f"{round_sum('(revenue_so_far - revenue)')} AS revenue_before", f"{round_sum('revenue_so_far')} AS revenue_after",
    ).where("trips_before != trips_after OR revenue_before != revenue_after")
