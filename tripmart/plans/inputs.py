"""The input tables of a folder and the layers derived from them, built lazily.

A folder holds ``taxi_trips.parquet`` (raw trips), ``taxi_zones.parquet`` (the zone lookup as
parsed from its CSV), and optionally ``legacy_trips.parquet``, ``load_audit.parquet``, and deliveries:
``trip_files.parquet`` with their trips in ``delivered_trips.parquet``.
Every property is a lazy DataFrame; nothing is computed until a job runs an action.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import gold, silver
from tripmart.sources import trips as trip_source
from tripmart.sources import zones as zone_source

TRIPS_FILE = "taxi_trips.parquet"
LEGACY_TRIPS_FILE = "legacy_trips.parquet"
ZONES_FILE = "taxi_zones.parquet"
DELIVERIES_FILE = "trip_files.parquet"
DELIVERED_TRIPS_FILE = "delivered_trips.parquet"
AUDIT_FILE = "load_audit.parquet"


class TripInputs:
    """Lazy bronze, silver and gold DataFrames over the tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, name)

    @cached_property
    def raw_trips(self) -> DataFrame:
        """The trip file exactly as stored (NaN kept)."""
        return self.spark.read.parquet(self.path(TRIPS_FILE))

    @cached_property
    def bronze_trips(self) -> DataFrame:
        return trip_source.conform_trips(self.raw_trips, TRIPS_FILE)

    @cached_property
    def bronze_zones(self) -> DataFrame:
        return zone_source.normalize_zones(self.spark.read.parquet(self.path(ZONES_FILE)), ZONES_FILE)

    @cached_property
    def zones(self) -> DataFrame:
        return silver.dedupe_zones(self.bronze_zones)

    @cached_property
    def classified(self) -> DataFrame:
        return silver.classify_issues(self.bronze_trips, self.bronze_zones)

    @cached_property
    def clean(self) -> DataFrame:
        return silver.clean_trips(self.classified)

    @cached_property
    def issues(self) -> DataFrame:
        return silver.quarantine_rows(self.classified)

    @cached_property
    def enriched(self) -> DataFrame:
        return gold.trip_enriched(self.clean, self.zones)

    @cached_property
    def zone_performance(self) -> DataFrame:
        return gold.zone_performance(self.clean, self.zones)

    @cached_property
    def daily(self) -> DataFrame:
        return gold.daily_summary(self.clean)

    @cached_property
    def daily_zone(self) -> DataFrame:
        return gold.daily_zone_summary(self.clean)

    @cached_property
    def audit(self) -> DataFrame:
        return self.spark.read.parquet(self.path(AUDIT_FILE))

    @cached_property
    def deliveries(self) -> DataFrame:
        """One row for each delivered trip file."""
        return self.spark.read.parquet(self.path(DELIVERIES_FILE))

    @cached_property
    def delivered_trips(self) -> DataFrame:
        return self.spark.read.parquet(self.path(DELIVERED_TRIPS_FILE))
