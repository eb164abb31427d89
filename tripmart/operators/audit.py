"""Reports over the load-audit history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_history(audit: DataFrame) -> DataFrame:
    """Every audit row, newest attempt first; equal times by larger id; NULL times last."""
    return (audit.select("audit_id", "target_table", "status", "rows_processed", "execution_time")
            .orderBy(F.desc_nulls_last("execution_time"), F.desc("audit_id")))


def audit_latest_status(audit: DataFrame) -> DataFrame:
    """Per target table: the latest attempt, the latest success and attempt/failure counts.

    "Latest" is the largest (has a time, time, audit_id) tuple, so rows without a time win only
    when no row of that table has one.
    """
    latest = F.max(F.struct(
        F.col("execution_time").isNotNull().alias("timed"),
        F.col("execution_time").alias("t"),
        F.col("audit_id").alias("id"),
        F.col("status").alias("status"),
        F.col("rows_processed").alias("rows"),
    )).alias("latest")
    return (audit.groupBy("target_table").agg(
        latest,
        F.max(F.when(F.col("status") == "SUCCESS", F.col("execution_time"))).alias("last_success_time"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
    ).select("target_table", F.col("latest.status").alias("last_status"),
             F.col("latest.rows").alias("last_rows"), F.col("latest.t").alias("last_time"),
             "last_success_time", "attempts", "failures"))
