"""Streams of trip files: the clean/quarantine split and running totals in sinks of their own.

Sources are Parquet trip files read with the declared raw schema. Sinks are written with
``foreachBatch`` into ``batch_id=<n>`` folders, overwriting only that folder, so a batch that is
re-run after a failure replaces its own output and every input file counts exactly once; the
checkpoint records which files each batch took.

Aggregating sinks are upsert logs: each batch writes the new totals of the keys it touched
(update output mode, no watermark, so late rows still update their key), and a reader keeps the
row of the latest batch per key. Every ``BATCHES_PER_GENERATION`` batches a new generation of the log
begins with the latest row of every key, so a reader never scans more batches than that. The state is
one row per zone, zone-hour or label, which is bounded by the calendar and the zone lookup rather
than by the trip count.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.nulls import nans_to_nulls
from tripmart.operators import silver
from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from tripmart.sources.conform import MissingColumnsError, diff_columns

BATCH_COL = "batch_id"
GENERATION_COL = "generation"
BATCHES_PER_GENERATION = 50


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file (a stream source must be a folder or a pattern)."""
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, re.sub(r"\.", "[.]", tail))


def read_trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Raw trip files as a stream, with the 20 declared columns and types."""
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def batch_dir(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch: replaces only this batch's folder."""
    df.write.mode("overwrite").parquet(batch_dir(sink, batch_id))


def read_sink(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """All rows of an append sink (the batch folder column dropped)."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COL} bigint")
    return reader.parquet(sink).drop(BATCH_COL)


def write_upserts(df: DataFrame, sink: str, batch_id: int, keys: list[str], schema: str) -> None:
    """Add one batch to an upsert log; the first batch of a generation takes over the keys that it doesn't touch."""
    generation = batch_id // BATCHES_PER_GENERATION
    if generation and batch_id % BATCHES_PER_GENERATION == 0:
        earlier = _generation(df.sparkSession, sink, generation - 1, keys, schema)
        df = df.unionByName(earlier.join(df.select(*keys), keys, "left_anti"))
    write_batch(df, os.path.join(sink, f"{GENERATION_COL}={generation}"), batch_id)


def read_upserts(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """The current state of an upsert log: per key, the row written by the latest batch."""
    files = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sink).inputFiles()
    newest = max((int(n) for f in files for n in re.findall(rf"/{GENERATION_COL}=(\d+)/", f)), default=0)
    return _generation(spark, sink, newest, keys, schema)


def _generation(spark: SparkSession, sink: str, generation: int, keys: list[str], schema: str) -> DataFrame:
    log = spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(os.path.join(sink, f"{GENERATION_COL}={generation}"))
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def check_batch_files(batch: DataFrame, checked: set[str]) -> None:
    """Refuse any file of the batch that lacks a declared raw column (footer reads only)."""
    spark = batch.sparkSession
    files = [r[0] for r in batch.select(F.input_file_name()).distinct().collect()]
    for f in files:
        if f and f not in checked:
            missing = diff_columns(spark.read.parquet(f).columns, RAW_TRIP_COLUMNS).missing
            if missing:
                raise MissingColumnsError(f, missing)
            checked.add(f)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        output_mode: str = "append", available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query; with ``available_now`` it stops after the current input."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- clean and quarantine split -----------------------------------------------------------------

def classified_stream(spark: SparkSession, source: str, raw_zones: DataFrame,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed raw trips labelled by the batch rules (stream-static broadcast joins)."""
    raw = nans_to_nulls(read_trip_stream(spark, source, max_files_per_trigger))
    return silver.classify_issues(raw, raw_zones)


def _batch_ids(batch_id: int, id_col: str) -> Column:
    # Unique across batches: the batch number in the high bits, the in-batch id below.
    return F.lit(batch_id).cast("long") * F.lit(1 << 43) + F.col(id_col)


def clean_and_quarantine(spark: SparkSession, source: str, raw_zones: DataFrame,
                         clean_sink: str, quarantine_sink: str, checkpoint: str,
                         **kw) -> StreamingQuery:
    """Route each streamed row to exactly one sink: clean trips or the quarantine.

    Each sink reads the batch's files itself, which takes less than keeping every classified row for both.
    """
    stream = classified_stream(spark, source, raw_zones, kw.pop("max_files_per_trigger", None))

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = silver.clean_trips(batch).withColumn("trip_id", _batch_ids(batch_id, "trip_id"))
        issues = (silver.quarantine_rows(batch)
                  .withColumn("issue_id", _batch_ids(batch_id, "issue_id")))
        write_batch(clean, clean_sink, batch_id)
        write_batch(issues, quarantine_sink, batch_id)

    return run(stream, handle, checkpoint, **kw)


# --- streaming aggregates (upsert logs) ---------------------------------------------------------

def _upsert_handler(sink: str, keys: list[str], schema: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_upserts(batch, sink, batch_id, keys, schema)
    return handle


def _clean_stream(spark: SparkSession, source: str, raw_zones: DataFrame,
                  max_files_per_trigger: int | None) -> DataFrame:
    classified = classified_stream(spark, source, raw_zones, max_files_per_trigger)
    return silver.clean_columns(classified.where(F.col("error_type").isNull()))


HOURLY_KEYS = ["pickup_location_id", "window_start"]
HOURLY_SCHEMA = ("pickup_location_id int, window_start timestamp_ntz, window_end timestamp_ntz, "
                 "trips bigint, revenue double")


def hourly_zone_windows(spark: SparkSession, source: str, raw_zones: DataFrame, sink: str,
                        checkpoint: str, **kw) -> StreamingQuery:
    """Hour-long event-time windows of valid pickups per zone, updated as rows arrive."""
    clean = _clean_stream(spark, source, raw_zones, kw.pop("max_files_per_trigger", None))
    agg = clean.groupBy("pickup_location_id", F.window("pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    flat = agg.select("pickup_location_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "trips", "revenue")
    return run(flat, _upsert_handler(sink, HOURLY_KEYS, HOURLY_SCHEMA), checkpoint, output_mode="update", **kw)


def read_hourly_zone_windows(spark: SparkSession, sink: str) -> DataFrame:
    return read_upserts(spark, sink, HOURLY_KEYS, HOURLY_SCHEMA) \
        .select("pickup_location_id", "window_start", "window_end", "trips", "revenue")


ISSUE_SCHEMA = "error_type string, issue_count bigint"


def issue_counts(spark: SparkSession, source: str, raw_zones: DataFrame, sink: str,
                 checkpoint: str, **kw) -> StreamingQuery:
    """Running count of rejected rows per error type."""
    classified = classified_stream(spark, source, raw_zones, kw.pop("max_files_per_trigger", None))
    agg = (classified.where(F.col("error_type").isNotNull()).groupBy("error_type")
           .agg(F.count(F.lit(1)).alias("issue_count")))
    return run(agg, _upsert_handler(sink, ["error_type"], ISSUE_SCHEMA), checkpoint, output_mode="update", **kw)


def read_issue_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_upserts(spark, sink, ["error_type"], ISSUE_SCHEMA)


ZONE_SCHEMA = ("location_id int, pickups bigint, dropoffs bigint, revenue double, "
               "fare_sum double, tip_sum double")


def zone_performance(spark: SparkSession, source: str, raw_zones: DataFrame, sink: str,
                     checkpoint: str, **kw) -> StreamingQuery:
    """Per-zone pickup and dropoff counts and pickup money sums, kept current."""
    clean = _clean_stream(spark, source, raw_zones, kw.pop("max_files_per_trigger", None))
    roles = F.explode(F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), F.lit(True).alias("is_pickup")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit(False).alias("is_pickup")),
    )).alias("r")
    both = clean.select(roles, "total_amount", "fare_amount", "tip_amount")
    pu = F.col("r.is_pickup")
    agg = both.groupBy(F.col("r.location_id").alias("location_id")).agg(
        F.count_if(pu).alias("pickups"),
        F.count_if(~pu).alias("dropoffs"),
        F.sum(F.when(pu, F.col("total_amount"))).alias("revenue"),
        F.sum(F.when(pu, F.col("fare_amount"))).alias("fare_sum"),
        F.sum(F.when(pu, F.col("tip_amount"))).alias("tip_sum"),
    )
    return run(agg, _upsert_handler(sink, ["location_id"], ZONE_SCHEMA), checkpoint, output_mode="update", **kw)


def read_zone_performance(spark: SparkSession, sink: str, zones: DataFrame) -> DataFrame:
    """Every zone of the dimension with the streamed measures, zeros for idle zones."""
    m = read_upserts(spark, sink, ["location_id"], ZONE_SCHEMA)
    z = F.lit(0)
    n = F.col("pickups")
    return (zones.select("location_id", "borough", "zone").join(m, "location_id", "left")
            .select("location_id", "borough", "zone",
                    F.coalesce(n, z.cast("long")).alias("total_pickup_trip"),
                    F.coalesce("dropoffs", z.cast("long")).alias("total_dropoff_trip"),
                    F.coalesce(F.when(n > 0, F.col("revenue")), z.cast("double")).alias("total_revenue"),
                    F.coalesce(F.when(n > 0, F.col("fare_sum") / n), z.cast("double")).alias("average_fare"),
                    F.coalesce(F.when(n > 0, F.col("tip_sum") / n), z.cast("double")).alias("average_tip")))
