"""Physical-plan properties: JVM-only expressions, broadcast zone joins, pruned trip scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from tripmart.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
TRIP_QUERIES = ["classify_issues", "clean_trips", "trip_enriched", "zone_performance",
                "daily_summary", "top_routes", "route_stats", "borough_flow_matrix",
                "airport_trip_summary", "hourly_zone_demand", "duration_percentiles_by_zone",
                "revenue_rollup_borough_day", "orphan_location_ids", "issue_rate_by_vendor"]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", TRIP_QUERIES)
def test_no_python_and_no_sort_merge_join(spark, sf_small, name):
    text = plan(getattr(reports, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SortMergeJoin" not in text
    if name in ("classify_issues", "clean_trips", "trip_enriched"):
        assert text.count("BroadcastHashJoin") >= 2


def _trip_read_schema(text: str) -> str:
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "taxi_trips.parquet" in line:
            for follow in lines[i:i + 6]:
                if follow.startswith("ReadSchema"):
                    return follow
    raise AssertionError("no trip scan in plan")


def test_trip_scan_reads_only_needed_columns(spark, sf_small):
    schema = _trip_read_schema(plan(reports.top_routes(spark, sf_small)))
    for unused in ("store_and_fwd_flag", "RatecodeID", "extra", "mta_tax", "cbd_congestion_fee"):
        assert unused not in schema


def test_windows_run_on_aggregates_not_trips(spark, sf_small):
    text = plan(reports.running_revenue(spark, sf_small))
    physical = text.split("\n\n")[0]
    window_at = physical.index("Window")
    # Below the window (later in the tree text) there is the daily aggregation.
    assert "HashAggregate" in physical[window_at:]


def test_broadcast_guard_falls_back_above_bound(spark):
    from pyspark.sql import functions as F

    from tripmart.functions.dims import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumn("k", F.col("id") % 10)
        dim = spark.range(10).withColumnRenamed("id", "k")
        small = plan(facts.join(bounded_broadcast(dim, max_rows=100), "k"))
        large = plan(facts.join(bounded_broadcast(dim, max_rows=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large
