"""Loads, refreshes, publishing, constraint checks and failure behaviour of the warehouse."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows
from tripmart.operators import constraints
from tripmart.plans import layer_jobs, refresh
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import BRONZE_TRIPS, GOLD_DAILY_MART, GOLD_DAILY_SUMS, SILVER_TRIPS
from tripmart.sources.conform import MissingColumnsError


def fresh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_bronze_trips_load_and_legacy_refusal(spark, sf_small):
    wh = fresh(spark)
    n = refresh.load_bronze_trips(wh, os.path.join(sf_small, "taxi_trips.parquet"))
    assert n == 4200
    before = rows(wh.table(BRONZE_TRIPS))
    with pytest.raises(MissingColumnsError, match="Airport_fee"):
        refresh.load_bronze_trips(wh, os.path.join(sf_small, "legacy_trips.parquet"))
    assert_same(rows(wh.table(BRONZE_TRIPS)), before)
    audit = [tuple(r)[1:4] for r in wh.table("audit.load_audit").orderBy("audit_id").collect()]
    assert audit == [(BRONZE_TRIPS, "SUCCESS", 4200), (BRONZE_TRIPS, "FAILED", 0)]
    nan_left = wh.table(BRONZE_TRIPS).where(F.isnan("fare_amount") | F.isnan("tip_amount")).count()
    assert nan_left == 0


def test_bronze_zones_tokens(spark, sf_small):
    got = layer_jobs.load_bronze_zones(spark, sf_small)
    assert got.count() == 269
    assert got.where(F.col("Zone") == "N/A").count() == 0
    assert got.where(F.col("LocationID").isNull()).count() == 1


def test_failed_gold_write_keeps_old_mart(spark, sf_small):
    wh = fresh(spark)
    trips = os.path.join(sf_small, "taxi_trips.parquet")
    zones = os.path.join(sf_small, "taxi_zones.parquet")
    refresh.refresh_medallion(wh, trips, zones)
    old = rows(wh.table(GOLD_DAILY_MART))

    class Boom(RuntimeError):
        pass

    original = wh.replace_table

    def failing(name, df, *args, **options):
        if name == GOLD_DAILY_MART:
            raise Boom("disk full")
        return original(name, df, *args, **options)

    wh.replace_table = failing
    with pytest.raises(Boom):
        refresh.gold_mart_build(wh)
    assert rows(wh.table(GOLD_DAILY_MART)) == old
    last = wh.table("audit.load_audit").orderBy(F.desc("audit_id")).first()
    assert (last["target_table"], last["status"], last["rows_processed"]) == (GOLD_DAILY_MART, "FAILED", 0)


def test_empty_bronze_stops_before_silver(spark, sf_small):
    wh = fresh(spark)
    empty = spark.read.parquet(os.path.join(sf_small, "taxi_trips.parquet")).limit(0)
    refresh.load_bronze_trips(wh, empty)
    refresh.load_bronze_zones(wh, os.path.join(sf_small, "taxi_zones.parquet"))
    with pytest.raises(refresh.EmptyInputError):
        refresh.require_non_empty(wh)


def test_publish_layers_twice(spark, sf_small):
    got = sorted(tuple(r) for r in layer_jobs.publish_layers(spark, sf_small).collect())
    assert len(got) == 10
    assert ("gold", "vw_trip_enriched", "view") in got
    assert ("audit", "load_audit", "table") in got


def test_check_constraints_pass_and_fail(spark, sf_small):
    got = layer_jobs.check_constraints(spark, sf_small).collect()
    assert len(got) == 17 and all(r["violations"] == 0 for r in got)
    # A made-up table with a repeated key and a negative fare must be refused.
    bad = spark.createDataFrame([(1, 5.0), (1, -2.0), (None, 1.0)], "trip_id bigint, fare_amount double")
    pk = constraints.primary_key(bad, "t", "trip_id")
    assert pk.first()["violations"] == 3
    with pytest.raises(constraints.ConstraintViolation):
        constraints.raise_on_violations(
            constraints.row_rules(bad, "t", [("fare_amount", "non_negative", F.col("fare_amount") < 0)]))


def test_silver_rejects_long_borough(spark, sf_small):
    wh = fresh(spark)
    refresh.load_bronze_trips(wh, os.path.join(sf_small, "taxi_trips.parquet"))
    # A made-up zone row whose borough is longer than the silver limit.
    zones = spark.createDataFrame([("1", "B" * 101, "Somewhere", "Core Zone")],
                                  "LocationID string, Borough string, Zone string, service_zone string")
    refresh.load_bronze_zones(wh, zones)
    with pytest.raises(Exception, match="borough"):
        refresh.silver_transform(wh)


def test_reconcile_and_schema_report(spark, sf_small):
    rec = {r["check_name"]: r["passed"] for r in layer_jobs.reconcile_counts(spark, sf_small).collect()}
    assert len(rec) == 6 and all(rec.values())
    report = sorted(tuple(r) for r in layer_jobs.schema_check_report(spark, sf_small).collect())
    assert report == [("legacy_trips", "Airport_fee", "missing"), ("legacy_trips", "airport_fee", "extra"),
                      ("legacy_trips", "ehail_fee", "extra")]


def test_table_jobs_write_and_read_back(spark, sf_small):
    from tripmart.plans import reports
    from tripmart.schemas import CLEAN_TRIP_COLUMNS

    daily = layer_jobs.daily_summary(spark, sf_small)
    assert rows(daily) == rows(reports.daily_summary(spark, sf_small))
    assert_same(rows(layer_jobs.dedupe_zones(spark, sf_small)), rows(reports.dedupe_zones(spark, sf_small)))
    cols = [c for c in CLEAN_TRIP_COLUMNS if c != "trip_id"]
    clean = layer_jobs.clean_trips(spark, sf_small)
    assert clean.select("trip_id").distinct().count() == clean.count()
    assert_same(rows(clean.select(*cols)), rows(reports.clean_trips(spark, sf_small).select(*cols)))
    issues = layer_jobs.quarantine_rows(spark, sf_small)
    assert issues.count() == reports.quarantine_rows(spark, sf_small).count()


def test_csv_trip_file_loads_like_parquet(spark, sf_small, tmp_path):
    from tripmart.sources import trips as trip_source

    parquet = os.path.join(sf_small, "taxi_trips.parquet")
    csv = str(tmp_path / "trips_csv")
    (spark.read.parquet(parquet).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv))
    assert_same(rows(trip_source.load_trips(spark, csv, "csv")),
                rows(trip_source.load_trips(spark, parquet)))
    with pytest.raises(ValueError, match="unsupported"):
        trip_source.load_trips(spark, parquet, "json")


def test_increment_survives_a_failure_after_each_write(spark, sf_small):
    """A load that stops after any of its writes and is repeated gives what one full refresh gives."""
    trips = spark.read.parquet(os.path.join(sf_small, "taxi_trips.parquet"))
    zones = os.path.join(sf_small, "taxi_zones.parquet")
    early = F.coalesce(F.dayofmonth("tpep_pickup_datetime") < 16, F.lit(True))
    wh = fresh(spark)
    refresh.refresh_medallion(wh, trips.where(early), zones)
    original = wh.mark_batch
    for failing in (refresh.BRONZE_TRIPS, refresh.SILVER_ISSUES, GOLD_DAILY_SUMS):
        def stop(name, batch_id, failing=failing):
            if name == failing:
                raise OSError("made up for the test")
            original(name, batch_id)

        wh.mark_batch = stop
        with pytest.raises(OSError):
            refresh.load_increment(wh, trips.where(~early), "late days")
    wh.mark_batch = original
    got = rows(refresh.load_increment(wh, trips.where(~early), "late days"))
    assert got == rows(refresh.load_increment(wh, trips.where(~early), "late days"))
    assert got == rows(layer_jobs.TripInputs(spark, sf_small).daily)
    split = wh.table(refresh.SILVER_TRIPS).count() + wh.table(refresh.SILVER_ISSUES).count()
    assert wh.table(refresh.BRONZE_TRIPS).count() == trips.count() == split


def test_gate_is_audited_and_a_broken_audit_store_is_survived(spark, sf_small):
    trips = spark.read.parquet(os.path.join(sf_small, "taxi_trips.parquet"))
    zones = os.path.join(sf_small, "taxi_zones.parquet")
    wh = fresh(spark)
    with pytest.raises(refresh.EmptyInputError):
        refresh.refresh_medallion(wh, trips.limit(0), zones)
    last = wh.table("audit.load_audit").orderBy(F.desc("audit_id")).first()
    assert (last["status"], last["rows_processed"]) == ("FAILED", 0)

    def broken(*_):
        raise OSError("made up for the test")

    wh.log_audit = broken
    assert refresh.load_bronze_trips(wh, trips) == trips.count()
    with pytest.raises(MissingColumnsError):
        refresh.load_bronze_trips(wh, trips.drop("fare_amount"))


def test_published_views_equal_the_operators(spark, sf_small):
    wh = fresh(spark)
    refresh.refresh_medallion(wh, os.path.join(sf_small, "taxi_trips.parquet"), os.path.join(sf_small, "taxi_zones.parquet"))
    src = layer_jobs.TripInputs(spark, sf_small)

    def rounded(df):
        return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())

    assert rounded(wh.table("gold.vw_zone_performance")) == rounded(src.zone_performance)
    assert rounded(wh.table("gold.vw_trip_enriched")) == rounded(src.enriched)


def test_repeated_keys_are_counted_across_ranges(spark):
    keys = spark.range(0, 100_000, 1, 4).union(spark.range(40_000, 40_003))
    assert constraints.primary_key(keys, "t", "id").first()["violations"] == 6
    assert constraints.primary_key(spark.range(100_000), "t", "id").first()["violations"] == 0


def test_reconciliation_fails_when_rows_are_doubled(spark, sf_small, monkeypatch):
    inputs = layer_jobs.TripInputs
    doubled = inputs(spark, sf_small).issues
    monkeypatch.setattr(inputs, "issues", doubled.union(doubled))
    passed = {r["check_name"]: r["passed"] for r in layer_jobs.reconcile_counts(spark, sf_small).collect()}
    assert not passed.pop("raw_vs_clean_plus_rejected") and all(passed.values())


def test_increment_after_a_new_refresh_is_added_again_and_reads_no_old_trip(spark, sf_small):
    trips = spark.read.parquet(os.path.join(sf_small, "taxi_trips.parquet"))
    zones = os.path.join(sf_small, "taxi_zones.parquet")
    early = F.coalesce(F.dayofmonth("tpep_pickup_datetime") < 16, F.lit(True))
    wh, marts = fresh(spark), []
    for _ in range(2):
        refresh.refresh_medallion(wh, trips.where(early), zones)
        marts.append(rows(refresh.load_increment(wh, trips.where(~early), "late days")))
    assert marts[0] == marts[1] == rows(layer_jobs.TripInputs(spark, sf_small).daily)
    refresh.gold_mart_build(wh)  # makes the sums anew, with the batch in them
    assert rows(refresh.load_increment(wh, trips.where(~early), "late days")) == marts[0]

    read = []
    table = wh.table
    wh.table = lambda name: read.append(name) or table(name)
    refresh.load_increment(wh, trips.where("VendorID = 1"), "another")
    counted = [n for n in read if n == SILVER_TRIPS]
    assert len(counted) <= 2  # only for the columns of the batch's own folder


def test_replayed_quarantine_equals_a_build_with_all_zones(spark, sf_small):
    from tripmart.schemas import SILVER_ISSUES, SILVER_ZONES

    trips = os.path.join(sf_small, "taxi_trips.parquet")
    zones = spark.read.parquet(os.path.join(sf_small, "taxi_zones.parquet"))
    wh, src = fresh(spark), layer_jobs.TripInputs(spark, sf_small)
    refresh.refresh_medallion(wh, trips, zones.where("service_zone != 'Airport'"))
    before = rows(wh.table(SILVER_TRIPS).drop("trip_id"))

    def same():
        assert_same(rows(wh.table(SILVER_TRIPS).drop("trip_id")), rows(src.clean.drop("trip_id")))
        columns = ["source_table", "error_type", "invalid_record_data"]
        assert_same(rows(wh.table(SILVER_ISSUES).select(*columns)), rows(src.issues.select(*columns)))
        assert_same(rows(wh.table(SILVER_ZONES)), rows(src.zones))
        assert rows(wh.table(GOLD_DAILY_MART)) == rows(src.daily)

    original = wh.replace_table

    def stop(name, *args, **options):
        if name == SILVER_ISSUES:
            raise OSError("made up for the test")
        return original(name, *args, **options)

    wh.replace_table = stop  # trips were added, but the quarantine still holds them
    with pytest.raises(OSError):
        refresh.replay_quarantine(wh, zones)
    wh.replace_table = original
    recovered = rows(refresh.replay_quarantine(wh, zones))
    same()
    assert_same(recovered + before, rows(src.clean.drop("trip_id")))
    assert refresh.replay_quarantine(wh, zones).count() == 0
    same()
    assert wh.table(SILVER_TRIPS).select("trip_id").distinct().count() == src.clean.count()


def test_layers_can_be_queried_before_the_first_load(spark, sf_small):
    wh = fresh(spark)
    assert refresh.publish_layers(wh).count() == 10
    kinds = {name: wh.table(name).dtypes for name, _ in refresh.PUBLISHED_RELATIONS}
    assert all(wh.table(name).count() == 0 for name in kinds)
    refresh.refresh_medallion(wh, os.path.join(sf_small, "taxi_trips.parquet"), os.path.join(sf_small, "taxi_zones.parquet"))
    assert kinds == {name: wh.table(name).dtypes for name in kinds}
    counts = {name: wh.table(name).count() for name in kinds}
    assert all(counts.values())
    refresh.create_layers(Warehouse(spark, wh.root))
    assert counts == {name: wh.table(name).count() for name in kinds}


def test_csv_with_line_breaks_decimals_and_misfits(spark, sf_small, tmp_path):
    from tripmart.schemas import RAW_TRIP_COLUMNS

    def load(number: int, **values: str) -> list:
        path = tmp_path / f"{number}.csv"
        given = {c: values.get(c, "NA") for c in RAW_TRIP_COLUMNS}
        path.write_bytes((",".join(given) + "\n" + ",".join(given.values()) + "\n").encode())
        refresh.load_bronze_trips(wh, str(path), file_format="csv")
        return wh.table(BRONZE_TRIPS).collect()

    wh = fresh(spark)
    flag = ' a,"b"\r\nc\n'
    quoted = '"' + flag.replace('"', '""') + '"'
    found = load(1, PULocationID="7.0", DOLocationID="8", VendorID="1e0", store_and_fwd_flag=quoted,
                 tpep_pickup_datetime="2026-01-02 03:04:05.000006")
    assert len(found) == 1 and (found[0].PULocationID, found[0].DOLocationID, found[0].VendorID) == (7, 8, 1.0)
    assert found[0].store_and_fwd_flag == flag and found[0].tpep_pickup_datetime.microsecond == 6
    assert found[0].fare_amount is None and found[0].tpep_dropoff_datetime is None
    for number, misfit in enumerate([{"PULocationID": "7.5"}, {"fare_amount": "ten"}, {"tpep_pickup_datetime": "soon"}, {"extra": "1,2"}], 2):
        with pytest.raises(Exception):
            load(number, **misfit)
        assert wh.table(BRONZE_TRIPS).collect() == found


def test_trips_of_both_layouts_add_up_to_the_mart(spark, sf_small):
    from collections import Counter

    found, total = layer_jobs.backfill_legacy_trips(spark, sf_small).collect(), Counter()
    for r in found:
        total[r.pickup_date] += r.trips
    assert {r.source for r in found} == {"taxi_trips", "legacy_trips"}
    assert total == {r.pickup_date: r.total_trip for r in spark.table(GOLD_DAILY_MART).collect()}
