"""Row-level checks of loads, clean trips, the quarantine and the raw profile against DuckDB."""

from __future__ import annotations

import json

import pytest

from tests.helpers import assert_same, duck, rows
from tripmart.operators import quality, quality_sql
from tripmart.plans import layer_jobs, reports
from tripmart.schemas import RAW_TRIP_COLUMNS


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_bronze_loads(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(rows(layer_jobs.load_bronze_trips(spark, d)), duck(quality_sql.LOAD_BRONZE_TRIPS_SQL, d))
    assert_same(rows(layer_jobs.load_bronze_zones(spark, d)), duck(quality_sql.LOAD_BRONZE_ZONES_SQL, d))


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_raw_column_profile(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(rows(reports.raw_column_profile(spark, d)), duck(quality_sql.RAW_COLUMN_PROFILE_SQL, d))


def test_column_profile_copies_no_row_for_each_column(spark, capsys):
    """Made-up rows with both zeros, NaN, and text that looks like NaN; then none at all."""
    made = spark.sql("""SELECT * FROM VALUES (0D, 'NaN', 1), (-0D, 'NaN', 1), (double('NaN'), NULL, 2),
                        (double('NaN'), '', NULL), (NULL, 'a', 3) AS t(x, s, i)""")
    profile = quality.raw_column_profile(made)
    assert sorted(rows(profile)) == [("i", 5, 1, 0, 3), ("s", 5, 1, 0, 3), ("x", 5, 1, 2, 2)]
    assert sorted(rows(quality.raw_column_profile(made.limit(0)))) == [(c, 0, 0, 0, 0) for c in "isx"]
    profile.explain()
    assert "Expand" not in capsys.readouterr().out


def test_only_rows_with_an_equal_hash_are_compared_in_full(spark, capsys):
    """Made-up rows; hashes pass over NULL, so the first two have the same one."""
    made = spark.sql("SELECT * FROM VALUES (1, NULL), (NULL, 1), (2, 3), (2, 3), (4, 4), (NULL, NULL), (NULL, NULL) AS t(a, b)")
    copies = quality.duplicate_raw_trips(made, ["a", "b"])
    assert_same(rows(copies), [(2, 3, 2), (None, None, 2)])
    copies.explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_trip_csv_with_missing_value_tokens(spark, tmp_path):
    """Tokens among numbers, times and text of a made-up trip file load as NULL."""
    from tripmart.schemas import MISSING_TOKENS, RAW_TRIP_COLUMNS
    from tripmart.sources.trips import load_trips

    lines = [",".join(RAW_TRIP_COLUMNS)] + [",".join([token] * len(RAW_TRIP_COLUMNS)) for token in MISSING_TOKENS if token]
    (tmp_path / "trips.csv").write_text("\n".join(lines) + "\n")
    got = load_trips(spark, str(tmp_path / "trips.csv"), "csv").collect()
    assert len(got) == len(lines) - 1 and all(v is None for r in got for v in r)


def test_broadcast_bound_is_checked_again_when_a_file_grows(spark, tmp_path):
    from tripmart.functions.dims import bounded_broadcast

    path = str(tmp_path / "lookup")
    for n, hinted in ((3, True), (1000, False)):
        spark.range(n).coalesce(1).write.mode("overwrite").parquet(path)
        plan = bounded_broadcast(spark.read.parquet(path), max_rows=10)._jdf.queryExecution().logical().toString()
        assert ("ResolvedHint" in plan or "UnresolvedHint" in plan) == hinted


def test_unusual_days_with_billions_of_trips(spark):
    """Made-up counts whose squares exceed a long."""
    from tripmart.operators.questions import anomalous_days

    days = spark.range(30).selectExpr("date_add(DATE '2026-01-01', CAST(id AS INT)) AS pickup_date",
                                      "IF(id = 7, 9000000000, 4000000000 + id) AS total_trip")
    assert [r["total_trip"] for r in anomalous_days(days).collect()] == [9_000_000_000]
