"""Graph, sketch, sample and model queries against brute-force computations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows
from tripmart.operators import graph, models, sketches
from tripmart.plans import reports
from tripmart.plans.inputs import TripInputs


def test_pagerank_handles_dangling_and_isolated_nodes(spark):
    # Made-up graph: 3 -> nowhere (dangling), 4 isolated, a self loop on 1.
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id int")
    edges = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 1), (1, 1, 1)], "src int, dst int, w bigint")
    got = {r["id"]: r["r"] for r in graph.pagerank(nodes, edges).collect()}
    w = np.array([[1, 3, 0, 0], [1, 0, 1, 0], [0, 0, 0, 0], [0, 0, 0, 0]], dtype=float)
    out = w.sum(axis=1)
    r = np.full(4, 0.25)
    for _ in range(2000):
        flow = sum(r[i] * w[i] / out[i] for i in range(4) if out[i] > 0)
        r = 0.15 / 4 + 0.85 * (flow + r[out == 0].sum() / 4)
    for i in range(4):
        assert got[i + 1] == pytest.approx(r[i], rel=1e-6)


def test_components_on_made_up_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "id int")
    edges = spark.createDataFrame([(5, 2, 1), (2, 7, 1), (3, 4, 2), (6, 6, 1)], "src int, dst int, w bigint")
    got = {r["id"]: r["label"] for r in graph.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 5: 2, 7: 2, 3: 3, 4: 3, 6: 6}


def test_stratified_sample_bounds_and_repeatability(spark, sf_small):
    f = 0.01
    clean_rows = Counter(tuple(r) for r in TripInputs(spark, sf_small).clean
                         .select(*sketches.SAMPLE_COLUMNS).collect())
    sample = reports.stratified_trip_sample(spark, sf_small).collect()
    again = reports.stratified_trip_sample(spark, sf_small).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    got = Counter(tuple(r) for r in sample)
    assert all(clean_rows[k] >= v for k, v in got.items())
    per_zone = Counter(k[0] for k in clean_rows.elements())
    kept = Counter(k[0] for k in got.elements())
    for zone, n in per_zone.items():
        assert abs(kept[zone] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_duration_model_predicts_every_later_trip(spark, sf_small):
    split = "pickup_datetime < TIMESTAMP_NTZ'2026-01-25 00:00:00'"
    clean = TripInputs(spark, sf_small).clean
    got = reports.trip_duration_model(spark, sf_small).collect()
    columns = ["pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "trip_duration_minutes"]
    assert_same([tuple(r)[:5] for r in got], rows(clean.where(f"NOT ({split})").select(*columns)))
    median = clean.where(split).select(F.median("trip_duration_minutes")).first()[0]
    errors = [abs(r.predicted_minutes - r.trip_duration_minutes) for r in got]
    assert all(0 <= r.predicted_minutes < float("inf") for r in got)
    assert sum(errors) <= 0.75 * sum(abs(median - r.trip_duration_minutes) for r in got)


def test_durations_of_equal_and_unknown_trips(spark):
    import datetime as dt

    def trips(given):
        return spark.createDataFrame(
            [(day := dt.datetime(2026, 1, d, h), day.date(), h, a, b, miles, minutes) for d, h, a, b, miles, minutes in given],
            "pickup_datetime timestamp_ntz, pickup_date date, pickup_hour int, pickup_location_id int, dropoff_location_id int, "
            "trip_distance double, trip_duration_minutes double")

    known = trips([(5, 8, 1, 2, 2.0, 10.0)] * 40 + [(6, 9, 1, 3, 9.0, 30.0)] * 40 + [(6, 9, 3, 1, 0.0, 0.0)])
    asked = trips([(12, 8, 1, 2, 2.0, 99.0), (19, 8, 1, 2, 2.0, 1.0), (6, 9, 7, 8, 5000.0, 5.0), (6, 9, 3, 1, 0.0, 5.0)])
    found = [r.predicted_minutes for r in models.predict_durations(known, asked).orderBy("trip_distance", "pickup_datetime").collect()]
    assert found[0] == 0.0 and found[1] == found[2] == 10.0 and found[3] == 10.0


def test_demand_forecast_backtest_beats_zero(spark, sf_mid):
    import datetime as dt

    src = TripInputs(spark, sf_mid)
    end = models.history_end(src.daily)
    cut = end - dt.timedelta(days=7)
    fc = models.daily_demand_forecast(src.clean, src.zones, cut)
    actual = (src.clean.where((F.col("pickup_date") > F.lit(cut)) & (F.col("pickup_date") <= F.lit(end)))
              .groupBy("pickup_location_id", F.col("pickup_date").alias("forecast_date")).count())
    joined = fc.join(actual, ["pickup_location_id", "forecast_date"], "left").fillna(0, ["count"])
    err = F.col("forecast_trips") - F.col("count")
    row = joined.agg(F.avg(err * err).alias("mse"), F.avg(F.col("count") ** 2).alias("zero_mse"),
                     F.count(F.lit(1)).alias("n")).first()
    assert row["n"] == 7 * src.zones.count()
    assert row["mse"] < 0.5 * row["zero_mse"]
