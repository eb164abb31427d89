"""Streaming jobs over a folder of input tables: the trip file is read as a file stream, the
query runs until the available input is processed (``availableNow``), and the job returns
what the sink holds afterwards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import silver
from tripmart.plans import refresh, stream_loads
from tripmart.plans.inputs import TRIPS_FILE, ZONES_FILE, TripInputs
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import BRONZE_TRIPS, BRONZE_ZONES, GOLD_DAILY_VIEW, SILVER_ZONES
from tripmart.session import new_run_dir
from tripmart.streaming import trips as streams


def _setup(spark: SparkSession, data_dir: str, purpose: str) -> tuple[TripInputs, str, str]:
    src = TripInputs(spark, data_dir)
    run_dir = new_run_dir(spark, purpose)
    return src, streams.single_file_glob(src.path(TRIPS_FILE)), run_dir


def warehouse_with_zones(spark: SparkSession, zones_file: str, run_dir: str) -> Warehouse:
    """A new warehouse whose tables are empty but for the zones, ready for a stream of trips."""
    wh = Warehouse(spark, os.path.join(run_dir, "warehouse"))
    refresh.create_layers(wh)
    refresh.load_bronze_zones(wh, zones_file)
    wh.replace_table(SILVER_ZONES, silver.dedupe_zones(wh.table(BRONZE_ZONES)))
    return wh


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw trip files into the bronze trip table; returns the table's rows."""
    _, source, run_dir = _setup(spark, data_dir, "stream-bronze")
    wh = Warehouse(spark, os.path.join(run_dir, "warehouse"))
    refresh.create_layers(wh)
    stream_loads.stream_into_bronze(wh, source, "trips", os.path.join(run_dir, "checkpoint")).awaitTermination()
    return wh.table(BRONZE_TRIPS)


def stream_clean_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split streamed trips into clean and quarantine sinks; rows per outcome."""
    src, source, run_dir = _setup(spark, data_dir, "stream-split")
    clean_sink = os.path.join(run_dir, "clean")
    issue_sink = os.path.join(run_dir, "quarantine")
    streams.clean_and_quarantine(spark, source, src.bronze_zones, clean_sink, issue_sink,
                                 os.path.join(run_dir, "checkpoint")).awaitTermination()
    valid = streams.read_sink(spark, clean_sink).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("Valid").alias("outcome"), "rows")
    rejected = (streams.read_sink(spark, issue_sink).groupBy(F.col("error_type").alias("outcome"))
                .agg(F.count(F.lit(1)).alias("rows")))
    return valid.where(F.col("rows") > 0).unionByName(rejected)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the published layers current from the trip stream; returns the final daily mart."""
    src, source, run_dir = _setup(spark, data_dir, "stream-daily")
    wh = warehouse_with_zones(spark, src.path(ZONES_FILE), run_dir)
    stream_loads.stream_into_layers(wh, source, "trips", os.path.join(run_dir, "checkpoint")).awaitTermination()
    return wh.table(GOLD_DAILY_VIEW)


def stream_hourly_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickup windows per zone from the trip stream."""
    src, source, run_dir = _setup(spark, data_dir, "stream-hourly")
    sink = os.path.join(run_dir, "hourly")
    streams.hourly_zone_windows(spark, source, src.bronze_zones, sink,
                                os.path.join(run_dir, "checkpoint")).awaitTermination()
    return streams.read_hourly_zone_windows(spark, sink)


def stream_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rejected-row counts per error type from the trip stream."""
    src, source, run_dir = _setup(spark, data_dir, "stream-issues")
    sink = os.path.join(run_dir, "issues")
    streams.issue_counts(spark, source, src.bronze_zones, sink,
                         os.path.join(run_dir, "checkpoint")).awaitTermination()
    return streams.read_issue_counts(spark, sink)


def stream_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone measures maintained from the trip stream, idle zones as zeros."""
    src, source, run_dir = _setup(spark, data_dir, "stream-zones")
    sink = os.path.join(run_dir, "zones")
    streams.zone_performance(spark, source, src.bronze_zones, sink,
                             os.path.join(run_dir, "checkpoint")).awaitTermination()
    return streams.read_zone_performance(spark, sink, src.zones)
