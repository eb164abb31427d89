"""Small hand-built tables with answers worked out by hand.

All rows here are made up for the test: five zones (two sharing a name, one idle, one whose
names are missing tokens), seven valid trips and ten rejects, one per rule.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripmart.plans import reports
from tripmart.schemas import ERROR_TYPES, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from tripmart.sources import zones as zone_source

ZONES_CSV = """LocationID,Borough,Zone,service_zone
1,North,Alpha,Yellow
2,North,Beta,Yellow
3,South,Beta,Green
4,South,Gamma,Green
5,N/A,N/A,N/A
,South,Lost,Green
"""

BASE = dict(VendorID=1.0, tpep_pickup_datetime=dt.datetime(2025, 12, 31, 23, 50), seconds=1200,
            passenger_count=1.0, trip_distance=2.0, RatecodeID=1.0, store_and_fwd_flag="N",
            PULocationID=1, DOLocationID=2, payment_type=1.0, fare_amount=10.0, extra=0.0,
            mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=1.0,
            total_amount=13.0, congestion_surcharge=0.0, Airport_fee=0.0, cbd_congestion_fee=0.0)


def trip(**changes):
    v = dict(BASE, **changes)
    pickup = v["tpep_pickup_datetime"]
    if "tpep_dropoff_datetime" not in changes:
        v["tpep_dropoff_datetime"] = (None if pickup is None
                                      else pickup + dt.timedelta(seconds=v["seconds"]))
    return tuple(v[c] for c in RAW_TRIP_COLUMNS)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


VALID = [
    trip(),
    trip(tpep_pickup_datetime=ts("2026-01-02 04:59:59"), seconds=0, trip_distance=0.0,
         payment_type=2.0, fare_amount=0.0, tip_amount=0.0, total_amount=0.0),
    trip(tpep_pickup_datetime=ts("2026-01-02 05:00:00"), seconds=630, DOLocationID=3,
         passenger_count=2.0, trip_distance=1.25, payment_type=3.0, fare_amount=8.25,
         tip_amount=0.0, total_amount=9.5),
    trip(tpep_pickup_datetime=ts("2026-01-03 12:00:00"), seconds=900, passenger_count=2.5,
         trip_distance=3.0, payment_type=4.0, fare_amount=12.0, tip_amount=0.0, total_amount=14.0),
    trip(tpep_pickup_datetime=ts("2026-01-04 17:00:00"), seconds=1800, PULocationID=2,
         DOLocationID=1, passenger_count=3.5, trip_distance=8.0, payment_type=6.0,
         fare_amount=30.0, tip_amount=6.0, total_amount=40.0),
    trip(tpep_pickup_datetime=ts("2026-01-04 21:00:00"), seconds=300, PULocationID=3,
         DOLocationID=5, passenger_count=0.4, trip_distance=1.0, payment_type=None,
         fare_amount=5.0, tip_amount=1.0, total_amount=7.25),
]
VALID.append(VALID[-1])  # an exact copy, kept

REJECTS = [
    (trip(tpep_pickup_datetime=None, tpep_dropoff_datetime=ts("2026-01-01 00:10:00")), ERROR_TYPES[0]),
    (trip(tpep_dropoff_datetime=ts("2025-12-31 23:49:59"), fare_amount=-1.0), ERROR_TYPES[1]),
    (trip(PULocationID=None), ERROR_TYPES[2]),
    (trip(DOLocationID=999, passenger_count=None), ERROR_TYPES[3]),
    (trip(tip_amount=float("nan")), ERROR_TYPES[4]),
    (trip(passenger_count=0.0), ERROR_TYPES[5]),
    (trip(fare_amount=-5.0, total_amount=-6.5), ERROR_TYPES[6]),
    (trip(trip_distance=-1.0), ERROR_TYPES[7]),
    (trip(total_amount=-1.0, tip_amount=-1.0), ERROR_TYPES[8]),
    (trip(tip_amount=-1.0), ERROR_TYPES[9]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("fixture"))
    csv = os.path.join(d, "zones.csv")
    with open(csv, "w", encoding="utf-8") as fh:
        fh.write(ZONES_CSV)
    zone_source.read_raw(spark, csv).write.parquet(os.path.join(d, "taxi_zones.parquet"))
    rows = VALID + [r for r, _ in REJECTS]
    spark.createDataFrame(rows, RAW_TRIP_SCHEMA).write.parquet(os.path.join(d, "taxi_trips.parquet"))
    return d


def test_each_rule_labels_its_reject(spark, folder):
    got = reports.classify_issues(spark, folder).collect()
    labels = sorted([r["error_type"] for r in got if r["error_type"] is not None])
    assert labels == sorted(ERROR_TYPES)
    assert sum(1 for r in got if r["error_type"] is None) == len(VALID)


def test_clean_columns(spark, folder):
    rows = sorted(reports.clean_trips(spark, folder).collect(), key=lambda r: r["pickup_datetime"])
    assert len({r["trip_id"] for r in rows}) == len(rows) == 7
    assert [r["pickup_day_name"] for r in rows] == ["Wednesday", "Friday", "Friday", "Saturday",
                                                    "Sunday", "Sunday", "Sunday"]
    assert [r["time_period"] for r in rows] == ["Night", "Night", "Morning", "Afternoon",
                                                "Evening", "Night", "Night"]
    assert [r["payment_type_label"] for r in rows] == ["Credit Card", "Cash", "No Charge",
                                                       "Dispute", "Voided Trip", "Unknown", "Unknown"]
    assert [r["passenger_count"] for r in rows] == [1, 1, 2, 2, 4, 0, 0]
    assert [r["is_weekend"] for r in rows] == [False, False, False, True, True, True, True]
    assert rows[2]["trip_duration_minutes"] == 10.5


def test_daily_mart_rounding_and_windows(spark, folder):
    daily = [tuple(r) for r in reports.daily_summary(spark, folder).collect()]
    D = Decimal
    assert daily == [
        (dt.date(2025, 12, 31), 1, D("13.00"), D("10.00"), D("2.00"), D("20.00")),
        (dt.date(2026, 1, 2), 2, D("9.50"), D("4.13"), D("0.63"), D("5.25")),
        (dt.date(2026, 1, 3), 1, D("14.00"), D("12.00"), D("3.00"), D("15.00")),
        (dt.date(2026, 1, 4), 3, D("54.50"), D("13.33"), D("3.33"), D("13.33")),
    ]
    running = [r["running_total_revenue"] for r in reports.running_revenue(spark, folder).collect()]
    assert running == [D("13.00"), D("22.50"), D("36.50"), D("91.00")]
    change = [r["selisih_revenue"] for r in reports.revenue_change(spark, folder).collect()]
    assert change == [None, D("-3.50"), D("4.50"), D("40.50")]


def test_zone_performance_includes_idle_zones(spark, folder):
    got = {r[0]: tuple(r)[3:] for r in reports.zone_performance(spark, folder).collect()}
    assert got == {
        1: (4, 1, 36.5, 7.5625, 0.5),
        2: (1, 3, 40.0, 30.0, 6.0),
        3: (2, 1, 14.5, 5.0, 1.0),
        4: (0, 0, 0.0, 0.0, 0.0),
        5: (0, 2, 0.0, 0.0, 0.0),
    }


def test_questions(spark, folder):
    assert reports.trips_in_period(spark, folder).first()[0] == 6
    assert tuple(reports.busiest_day(spark, folder).first()) == (dt.date(2026, 1, 4), 3)
    assert tuple(reports.busiest_pickup_zone(spark, folder).first()) == ("North", "Alpha", 4)
    assert [tuple(r) for r in reports.top_routes(spark, folder).collect()] == [
        ("Alpha", "Beta", 4), ("Beta", None, 2), ("Beta", "Alpha", 1)]
    assert sorted(r[1] for r in reports.issue_counts(spark, folder).collect()) == [1] * 10
    assert reports.anomalous_days(spark, folder).count() == 0
    assert [tuple(r) for r in reports.top_revenue_zones(spark, folder).collect()] == [
        ("Beta", 40.0), ("Alpha", 36.5), ("Beta", 14.5), ("Gamma", 0.0), (None, 0.0)]
    assert [tuple(r) for r in reports.busy_low_tip_zones(spark, folder).collect()] == [
        ("Alpha", 4, 0.5), ("Beta", 2, 1.0)]


def test_quarantine_json_round_trip(spark, folder):
    import json

    got = reports.quarantine_rows(spark, folder).collect()
    assert len(got) == 10 and len({r["issue_id"] for r in got}) == 10
    assert len({r["created_at"] for r in got}) == 1
    by_label = {r["error_type"]: json.loads(r["invalid_record_data"]) for r in got}
    rec = by_label["Null Metric Value"]
    assert list(rec) == RAW_TRIP_COLUMNS
    assert rec["tip_amount"] is None and rec["Airport_fee"] == 0.0
    assert rec["tpep_pickup_datetime"] == "2025-12-31T23:50:00.000000"


def test_dedupe_zones_tokens_and_null_id(spark, folder):
    got = {r[0]: tuple(r)[1:] for r in reports.dedupe_zones(spark, folder).collect()}
    assert got[5] == (None, None, None)
    assert sorted(got) == [1, 2, 3, 4, 5]


def test_anomalous_days_sample_deviation(spark):
    from tripmart.operators import questions

    def run(counts):
        daily = spark.createDataFrame(
            [(dt.date(2026, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(counts)],
            "pickup_date date, total_trip bigint")
        return [(r[1], r[2]) for r in questions.anomalous_days(daily).collect()]

    assert run([10] * 9 + [100]) == [(100, 19.0)]
    assert run([100] * 9 + [10]) == [(10, 91.0)]
    assert run([10, 10, 10, 10, 13, 20]) == []
    assert run([5]) == []


def test_exact_percentile_rank_is_not_rounded(spark):
    from tripmart.operators import analytics

    # Made-up durations 1..70 minutes in one zone: 0.9 * 70 is 63 exactly, but not in floating
    # point, so a float comparison would return 64.
    clean = spark.createDataFrame([(7, float(m)) for m in range(1, 71)],
                                  "pickup_location_id int, trip_duration_minutes double")
    row = analytics.duration_percentiles_by_zone(clean).first()
    assert (row["trips"], row["median_minutes"], row["p90_minutes"]) == (70, 35.0, 63.0)


def test_durations_ignore_session_time_zone(spark):
    from tripmart.operators import silver

    # Made-up trip across a daylight-saving change in New York: wall-clock 01:30 to 03:30.
    row = trip(tpep_pickup_datetime=ts("2026-03-08 01:30:00"),
               tpep_dropoff_datetime=ts("2026-03-08 03:30:00"))
    raw = spark.createDataFrame([row], RAW_TRIP_SCHEMA).withColumn("error_type", F.lit(None).cast("string"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = silver.clean_trips(raw).first()
            assert got["trip_duration_minutes"] == 120.0
            assert got["pickup_date"] == dt.date(2026, 3, 8) and got["pickup_hour"] == 1
            assert got["pickup_day_name"] == "Sunday" and got["is_weekend"] is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                [tuple(r) for r in reports.daily_summary(spark, sf_small).collect()],
                sorted(tuple(r) for r in reports.busy_low_tip_zones(spark, sf_small).collect()),
                sorted(tuple(r) for r in reports.issue_counts(spark, sf_small).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_zone_csv_keeps_text_byte_for_byte(spark, tmp_path):
    # Made-up lookup rows: padded, accented and token-valued text.
    path = tmp_path / "zones.csv"
    path.write_text('LocationID,Borough,Zone,service_zone\n'
                    '11,Eastmoor,  Pier 9 ,Core Zone\n'
                    '5,North,Cañada Créek,NA\n'
                    'NA,South,"Quoted, Name",\n', encoding="utf-8")
    got = {r["Zone"]: tuple(r) for r in zone_source.load_zones(spark, str(path)).collect()}
    assert got == {"  Pier 9 ": (11, "Eastmoor", "  Pier 9 ", "Core Zone"),
                   "Cañada Créek": (5, "North", "Cañada Créek", None),
                   "Quoted, Name": (None, "South", "Quoted, Name", None)}
