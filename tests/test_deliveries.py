"""Delivered trip files: replacement, repeated and interrupted loads, and the history of the daily mart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows
from tripmart.operators import arrivals, gold, silver
from tripmart.plans import deliveries
from tripmart.plans.inputs import TripInputs
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import GOLD_DAILY_MART, RAW_TRIP_COLUMNS, SILVER_ISSUES, SILVER_TRIPS
from tripmart.sources.trips import conform_delivered_trips, conform_trips


@pytest.fixture(scope="module")
def given(spark, sf_small):
    read = spark.read.parquet
    return (read(os.path.join(sf_small, "trip_files.parquet")), read(os.path.join(sf_small, "delivered_trips.parquet")),
            TripInputs(spark, sf_small).bronze_zones)


def expected_layers(files, trips, zones):
    """Clean trips, rejects and mart of the latest delivery of each file, validated in one go."""
    newest = Window.partitionBy("file_name").orderBy(F.desc("arrived_at"), F.desc("load_id"))
    latest = files.withColumn("n", F.row_number().over(newest)).where("n = 1").select("load_id")
    classified = silver.classify_issues(conform_trips(trips.join(latest, "load_id", "left_semi")), zones)
    return silver.clean_trips(classified), silver.quarantine_rows(classified), gold.daily_summary(silver.clean_trips(classified))


def state(wh):
    return (rows(wh.table(SILVER_TRIPS).drop("trip_id")), rows(wh.table(SILVER_ISSUES).select("error_type", "invalid_record_data")),
            rows(wh.table(GOLD_DAILY_MART)))


def test_any_order_repeats_and_failures_give_the_same_tables(spark, given, monkeypatch):
    files, trips, zones = given
    clean, issues, mart = expected_layers(files, trips, zones)
    expected = rows(clean.drop("trip_id")), rows(issues.select("error_type", "invalid_record_data")), rows(mart)

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    deliveries.load_deliveries(wh, files.where("load_id % 2 = 1"), trips, zones)
    with monkeypatch.context() as patched:  # made up: the load stops when its slices are written but not yet listed
        patched.setattr(gold, "daily_sums", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
        with pytest.raises(OSError):
            deliveries.load_deliveries(wh, files, trips, zones)
    before = state(wh)
    deliveries.load_deliveries(wh, files.where("load_id % 2 = 1"), trips, zones)
    assert [sorted(map(str, t)) for t in state(wh)] == [sorted(map(str, t)) for t in before]
    deliveries.load_deliveries(wh, files, trips, zones)
    for found, wanted in zip(state(wh), expected):
        assert_same(found, wanted)
    assert wh.table(SILVER_TRIPS).select("trip_id").distinct().count() == len(expected[0])
    audit = wh.table("audit.load_audit").groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in audit} == {"SUCCESS": files.count(), "FAILED": 1}

    changes = deliveries.mart_restatements(wh).join(files, "load_id").orderBy("arrived_at", "load_id").collect()
    now = {}
    for r in changes:  # each load starts from what the one before left
        assert (r.trips_before, r.revenue_before) == now.get(r.pickup_date, (0, 0))
        assert (r.trips_before, r.revenue_before) != (r.trips_after, r.revenue_after)
        now[r.pickup_date] = r.trips_after, r.revenue_after
    assert {d: v for d, v in now.items() if v[0]} == {r[0]: (r[1], r[2]) for r in expected[2]}


def test_a_file_that_comes_again_empty_takes_its_trips_away(spark, given):
    _, trips, zones = given
    some = trips.where("load_id = 1").limit(20)
    files = spark.createDataFrame([(1, "a", "2026-01-02"), (2, "a", "2026-01-03"), (3, "b", "2026-01-03")],
                                  "load_id long, file_name string, arrived_at string").withColumn("arrived_at", F.to_timestamp_ntz("arrived_at"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    deliveries.load_deliveries(wh, files.where("load_id = 1"), some, zones)
    assert wh.table(SILVER_TRIPS).count() + wh.table(SILVER_ISSUES).count() == 20
    deliveries.load_deliveries(wh, files, some, zones)
    assert [len(t) for t in state(wh)] == [0, 0, 0]


def test_withdrawn_loads_leave_no_trace_and_can_come_back(spark, given):
    files, trips, zones = given
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    deliveries.load_deliveries(wh, files, trips, zones)
    full, before = state(wh), wh.table(GOLD_DAILY_MART)
    gone = files.where("load_id % 3 = 0")
    for _ in range(2):  # the second time changes nothing
        deliveries.withdraw_deliveries(wh, gone)
    clean, issues, mart = expected_layers(files.where("load_id % 3 != 0"), trips, zones)
    left = rows(clean.drop("trip_id")), rows(issues.select("error_type", "invalid_record_data")), rows(mart)
    for found, wanted in zip(state(wh), left):
        assert_same(found, wanted)
    assert wh.table("audit.load_audit").count() == files.count() + 1

    old, new = {r[0]: r[1:3] for r in full[2]}, {r[0]: r[1:3] for r in left[2]}
    assert {r[0]: (r[1:3], r[3:]) for r in rows(deliveries.mart_difference(before, wh.table(GOLD_DAILY_MART)))} == {
        d: ((old.get(d, (0, 0))[0], new.get(d, (0, 0))[0]), (old.get(d, (0, 0))[1], new.get(d, (0, 0))[1])) for d in {*old, *new}}

    deliveries.withdraw_deliveries(wh, files)
    assert [len(t) for t in state(wh)] == [0, 0, 0]
    deliveries.load_deliveries(wh, files, trips, zones)
    for found, wanted in zip(state(wh), full):
        assert_same(found, wanted)


def test_changes_turn_the_replaced_records_into_the_new_ones(spark, given):
    files, trips, _ = given
    by_load, names = {}, {}
    for r in conform_delivered_trips(trips).collect():
        by_load.setdefault(r[0], Counter())[tuple(r[1:])] += 1
    expected = Counter()
    for f in files.orderBy("arrived_at", "load_id").collect():
        old = names.get(f.file_name)
        if old is not None:
            a, b = by_load.get(old, Counter()), by_load.get(f.load_id, Counter())
            expected.update((f.load_id, old, *r, a[r], b[r]) for r in {*a, *b} if a[r] != b[r])
        names[f.file_name] = f.load_id
    assert expected and Counter(rows(arrivals.redelivery_changes(files, trips).select(
        "load_id", "replaced_load_id", *RAW_TRIP_COLUMNS, "copies_before", "copies_after"))) == expected


def test_late_trips(spark, given):
    files, trips, _ = given
    expected = []
    pickups = {}
    for r in trips.select("load_id", "tpep_pickup_datetime").collect():
        pickups.setdefault(r[0], []).append(r[1])
    for f in files.collect():
        late = [p for p in pickups.get(f.load_id, []) if p is not None and f.arrived_at - p >= dt.timedelta(days=2)]
        expected.append((f.load_id, f.file_name, f.arrived_at, len(pickups.get(f.load_id, [])), len(late), min(late, default=None)))
    assert_same(rows(arrivals.late_arrivals(files, trips)), expected)
    assert sum(r[4] for r in expected)
