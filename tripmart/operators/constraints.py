"""Declared constraints of the published tables, counted as violations.

Spark does not enforce keys, checks or references on Parquet tables, so each rule is an
aggregation that counts offending rows; a build publishes only when every count is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.dims import bounded_broadcast
from tripmart.schemas import (
    GOLD_DAILY_MART, SILVER_BOROUGH_MAX, SILVER_ISSUES, SILVER_SERVICE_ZONE_MAX, SILVER_TRIPS,
    SILVER_ZONE_MAX, SILVER_ZONES,
)

RESULT_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


class ConstraintViolation(RuntimeError):
    """At least one declared rule has violations; the message lists them."""


def primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row.

    Integer keys are first compared per range of 32,768 values: as many rows as distinct keys means
    no violation. This sends one short bitmap per range through the shuffle instead of every key;
    only the ranges that disagree, if any, are counted key by key.
    """
    suspects = df
    if isinstance(df.schema[key].dataType, T.IntegralType):
        value = F.col(key).cast("long")
        ranges = df.groupBy(F.bitmap_bucket_number(value).alias("_range")).agg(
            F.count(F.lit(1)).alias("_rows"),
            F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value))).alias("_keys"))
        unequal = ranges.where("_range IS NULL OR _rows != _keys").select("_range")
        if unequal.isEmpty():
            return df.sparkSession.range(1).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                F.lit("primary_key").alias("rule"), F.lit(0).cast("long").alias("violations"))
        suspects = df.join(unequal, F.bitmap_bucket_number(value).eqNullSafe(F.col("_range")), "left_semi")
    per_key = suspects.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
        F.lit("primary_key").alias("rule"), "violations")


def foreign_keys(df: DataFrame, table: str, columns: list[str], parent: DataFrame,
                 parent_key: str) -> DataFrame:
    """Per column: non-NULL values with no matching parent key (one scan for all columns)."""
    roles = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                for c in columns])).alias("r")
    used = df.select(roles).select("r.column_name", "r.v").where(F.col("v").isNotNull())
    keys = bounded_broadcast(parent.select(F.col(parent_key).alias("v")).distinct())
    orphans = used.join(keys, "v", "left_anti").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("violations"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(orphans, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", F.lit("foreign_key").alias("rule"),
        F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def row_rules(df: DataFrame, table: str, rules: list[tuple[str, str, object]]) -> DataFrame:
    """Single-pass counts of row-level rules: (column, rule name, condition that violates)."""
    counted = df.agg(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.count_if(cond).alias("violations"))
        for col, rule, cond in rules]).alias("found"))
    return counted.select(F.inline("found"))


def constraint_violations(zones: DataFrame, clean: DataFrame, issues: DataFrame,
                          daily: DataFrame | None = None) -> DataFrame:
    """Violation counts of every declared rule on the silver tables and, when given, the mart."""
    c = F.col
    parts = [
        primary_key(zones, SILVER_ZONES, "location_id"),
        primary_key(clean, SILVER_TRIPS, "trip_id"),
        primary_key(issues, SILVER_ISSUES, "issue_id"),
        *([primary_key(daily, GOLD_DAILY_MART, "pickup_date")] if daily is not None else []),
        foreign_keys(clean, SILVER_TRIPS, ["pickup_location_id", "dropoff_location_id"],
                     zones, "location_id"),
        row_rules(clean, SILVER_TRIPS,
                  [(m, "non_negative", c(m) < 0) for m in
                   ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]]
                  + [(m, "not_null", c(m).isNull()) for m in ["pickup_datetime", "dropoff_datetime"]]),
        row_rules(issues, SILVER_ISSUES, [("error_type", "not_null", c("error_type").isNull())]),
        row_rules(zones, SILVER_ZONES, [
            ("borough", "max_length", F.char_length("borough") > SILVER_BOROUGH_MAX),
            ("zone", "max_length", F.char_length("zone") > SILVER_ZONE_MAX),
            ("service_zone", "max_length", F.char_length("service_zone") > SILVER_SERVICE_ZONE_MAX),
        ]),
    ]
    return reduce(DataFrame.unionByName, parts)


def raise_on_violations(violations: DataFrame) -> list[tuple]:
    """Collect the (small) violation table and raise when any count is above 0."""
    rows = [tuple(r) for r in violations.collect()]
    bad = [r for r in rows if r[3] and r[3] > 0]
    if bad:
        raise ConstraintViolation("; ".join(f"{t}.{col} {rule}: {n}" for t, col, rule, n in bad))
    return rows
