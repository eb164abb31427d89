"""Data-quality reports on the raw feed and on the classified trips."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.dims import bounded_broadcast
from tripmart.functions.nulls import nans_to_nulls
from tripmart.functions.sqltext import ident
from tripmart.operators.silver import known_zone_ids



def orphan_location_ids(bronze_trips: DataFrame, raw_zones: DataFrame) -> DataFrame:
    """Per (role, id): raw trips using a non-NULL location id that the lookup does not know."""
    roles = F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
    )).alias("r")
    used = bronze_trips.select(roles).select("r.role", "r.location_id") \
        .where(F.col("location_id").isNotNull())
    ids = bounded_broadcast(known_zone_ids(raw_zones))
    return (used.join(ids, used["location_id"] == ids["_zone_id"], "left_anti")
            .groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trip_count")))


def duplicate_raw_trips(raw_trips: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of identical raw rows (NULL = NULL, NaN = NaN) with more than one member.

    Most trips occur once, so hashes of the rows are counted first, and only rows whose hash occurs again are
    compared in full. Grouping runs on the raw values, so NaN and NULL stay different keys; NaN is shown as NULL
    only in the output. Map-side partial counts keep a heavily repeated row from piling up.
    """
    keys = [F.col(ident(c)) for c in columns]
    hashed = raw_trips.select(*keys, F.xxhash64(*keys).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")
    groups = (hashed.join(bounded_broadcast(again), "_hash", "left_semi").groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    return nans_to_nulls(groups)


#: Each input partition's values are counted in so many partitions, since nearly every trip has times of its own.
_PARTS = 8


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each column (by its place) holds each value in a batch of rows.

    ``number`` and ``text`` tell the values of one column apart: numbers by their bits, NaN as text.
    """
    for batch in batches:
        found = []
        for place, column in enumerate(batch.columns):
            values, counts = column.value_counts().flatten()
            number, text = pa.nulls(len(values), pa.int64()), pa.nulls(len(values), pa.string())
            if pa.types.is_floating(values.type):
                exact = values.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False) + 0.0  # makes -0.0 0.0
                nan = np.isnan(exact)
                number = pa.array(exact.view(np.int64), mask=nan | values.is_null().to_numpy(zero_copy_only=False))
                text = pc.if_else(pa.array(nan), "NaN", text)
            elif pa.types.is_integer(values.type) or pa.types.is_timestamp(values.type):
                number = values.cast(pa.int64())
            else:
                text = values.cast(pa.string())
            found.append(pa.table([pa.array(np.full(len(values), place, np.int32)), number, text, counts],
                                  ["place", "number", "text", "n"]))
        yield from pa.concat_tables(found).combine_chunks().to_batches()


def raw_column_profile(raw_trips: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, NaNs and distinct non-NULL values (all NaN as one).

    Values are counted in each batch of rows before the shuffle, so frequent ones don't pile up, then once for
    each column and value. A column of an empty table has counts of 0.
    """
    fields = raw_trips.schema.fields
    parts = _PARTS * raw_trips.rdd.getNumPartitions()
    key = ["place", "number", "text"]
    values = (raw_trips.mapInArrow(_value_counts, "place int, number bigint, text string, n bigint")
              .repartition(max(parts, 1), *key).groupBy(*key).agg(F.sum("n").alias("n")))
    none = raw_trips.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "CAST(id AS int) AS place", "CAST(NULL AS bigint) AS number", "CAST(NULL AS string) AS text", "0L AS n")
    name = F.get(F.array(*[F.lit(f.name) for f in fields]), F.col("place"))
    floating = [i for i, f in enumerate(fields) if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    missing = F.col("number").isNull() & F.col("text").isNull()
    nan = F.col("place").isin(floating) & F.col("text").isNotNull()
    return (values.unionByName(none).groupBy("place").agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(nan, F.col("n")).otherwise(0)).alias("nan_count"), F.count_if(~missing).alias("distinct_values"))
        .select(name.alias("column_name"), "rows", "null_count", "nan_count", "distinct_values"))


def issue_counts_by_day(classified: DataFrame) -> DataFrame:
    """Rejected raw trips per (raw pickup date, error type); NULL date when the time is NULL."""
    return (classified.where(F.col("error_type").isNotNull())
            .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "error_type")
            .agg(F.count(F.lit(1)).alias("issues")))


def issue_rate_by_vendor(classified: DataFrame) -> DataFrame:
    """Per raw VendorID: rows, rejected rows, reject rate and the most frequent error type.

    One aggregation per (vendor, error type) feeds both the totals and the top label, so the
    raw trips are scanned once.
    """
    per = classified.groupBy("VendorID", "error_type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("VendorID").orderBy(F.desc("n"), F.asc("error_type"))
    top = (per.where(F.col("error_type").isNotNull())
           .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
           .select("VendorID", F.col("error_type").alias("top_error_type")))
    totals = per.groupBy("VendorID").agg(
        F.sum("n").alias("raw_rows"),
        F.sum(F.when(F.col("error_type").isNotNull(), F.col("n")).otherwise(0)).alias("rejected_rows"))
    return (totals.join(top, totals["VendorID"].eqNullSafe(top["VendorID"]), "left")
            .select(totals["VendorID"], F.col("raw_rows").cast("long").alias("raw_rows"),
                    F.col("rejected_rows").cast("long").alias("rejected_rows"),
                    (F.col("rejected_rows") / F.col("raw_rows")).alias("reject_rate"),
                    "top_error_type"))
