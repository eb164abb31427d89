"""Vehicles and time that trips take, against counts at every moment and plain medians."""

from __future__ import annotations

import datetime as dt
import random

from tripmart.operators.analytics import borough_pair_durations
from tripmart.operators.fleet import peak_concurrent_trips, vehicle_shortfall

SCHEMA = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def plain(trips):
    found = {}
    trips = [(a, b) for a, b in trips if a < b]
    days = {a.date() + dt.timedelta(days=n) for a, b in trips for n in range((b.date() - a.date()).days + 1)}
    for day in days:
        midnight = dt.datetime.combine(day, dt.time())
        moments = sorted({midnight, *(a for a, _ in trips if a.date() == day)})
        counts = [(sum(a <= m < b for a, b in trips), m) for m in moments]
        most = max(n for n, _ in counts)
        if most:
            found[day] = most, min(m for n, m in counts if n == most)
    return found


def test_peaks_equal_a_count_at_every_moment(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 1, 1, 20)
    trips = []
    for _ in range(400):  # whole minutes make many moments equal, midnight among them
        a = start + dt.timedelta(minutes=rng.randrange(0, 4000, 5))
        trips.append((a, a + dt.timedelta(minutes=rng.choice([0, 5, 30, 30, 700]))))
    trips += [(dt.datetime(2026, 2, 1, 12), dt.datetime(2026, 2, 5))]  # over several midnights, to the last one exactly
    trips += [(dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 2, 0, 0, 0, 5))] * 2
    found = {r.trip_date: (r.peak_trips, r.peak_start) for r in peak_concurrent_trips(spark.createDataFrame(trips, SCHEMA)).collect()}
    assert found == plain(trips)
    assert dt.date(2026, 2, 4) in found and dt.date(2026, 2, 5) not in found


def test_no_trip_under_way(spark):
    now = dt.datetime(2026, 1, 1)
    assert peak_concurrent_trips(spark.createDataFrame([(now, now)], SCHEMA)).count() == 0
    assert peak_concurrent_trips(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vehicles_needed_equal_a_count_at_every_moment(spark):
    rng = random.Random(3)
    start, trips = dt.datetime(2026, 1, 1), []
    for _ in range(500):  # few zones and whole five minutes make many equal moments
        a = start + dt.timedelta(minutes=rng.randrange(0, 4000, 5))
        trips.append((rng.randrange(4), a, rng.randrange(5), a + dt.timedelta(minutes=rng.choice([0, 5, 30, 700]))))
    moves = [(z, t, 1) for z, t, _, _ in trips] + [(z, t, -1) for _, _, z, t in trips]
    expected = {}
    for key in {(z, t.date()) for z, t, _ in moves}:
        here = [(t, n) for z, t, n in moves if (z, t.date()) == key]
        gaps = {m: sum(n for t, n in here if t <= m) for m, _ in here}
        most = max(0, *gaps.values())
        expected[key] = (sum(n > 0 for _, n in here), sum(n < 0 for _, n in here), most,
                         min(m for m, g in gaps.items() if g == most) if most else None)
    schema = "pickup_location_id int, pickup_datetime timestamp_ntz, dropoff_location_id int, dropoff_datetime timestamp_ntz"
    found = vehicle_shortfall(spark.createDataFrame(trips, schema))
    assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == expected


def test_borough_pair_medians_are_nearest_ranks(spark):
    given = {("A", "B"): [5.0, 1.0, 1.5, 9.0], (None, "B"): [2.0], (None, None): [3.0, 3.0, 4.0], ("a", "B"): [7.0, 8.0]}
    trips = spark.createDataFrame([(*k, v) for k, vs in given.items() for v in vs],
                                  "pickup_borough string, dropoff_borough string, trip_duration_minutes double")
    assert {tuple(r[:2]): tuple(r[2:]) for r in borough_pair_durations(trips).collect()} == {
        k: (len(vs), sorted(vs)[(len(vs) - 1) // 2]) for k, vs in given.items()}
