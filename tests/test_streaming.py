"""Streaming jobs end in the same state as the batch jobs over the same table."""

from __future__ import annotations

import os

import pytest

from tests.helpers import assert_same, rows
from tripmart.plans import layer_jobs, reports, stream_jobs, stream_loads
from tripmart.plans.inputs import ZONES_FILE, TripInputs
from tripmart.plans.refresh import create_layers
from tripmart.plans.stream_loads import stream_into_bronze
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import BRONZE_TRIPS, GOLD_DAILY_MART, GOLD_DAILY_SUMS, SILVER_ISSUES, SILVER_TRIPS
from tripmart.streaming import trips as streams


def test_stream_bronze_equals_batch_load(spark, sf_small):
    assert_same(rows(stream_jobs.stream_bronze_ingest(spark, sf_small)),
                rows(layer_jobs.load_bronze_trips(spark, sf_small)))


def test_stream_daily_equals_batch_mart(spark, sf_small):
    assert_same(rows(stream_jobs.stream_daily_summary(spark, sf_small)),
                rows(reports.daily_summary(spark, sf_small)), ordered=True)


def test_stream_split_counts_equal_batch(spark, sf_small):
    got = dict(rows(stream_jobs.stream_clean_and_quarantine(spark, sf_small)))
    expected = dict(rows(reports.issue_counts(spark, sf_small)))
    expected["Valid"] = reports.clean_trips(spark, sf_small).count()
    assert got == expected


def test_stream_split_keeps_no_copy_of_a_batch(spark, sf_small, monkeypatch):
    kept, quarantine_rows = [], streams.silver.quarantine_rows

    def watched(batch):
        kept.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk)
        return quarantine_rows(batch)

    monkeypatch.setattr(streams.silver, "quarantine_rows", watched)
    stream_jobs.stream_clean_and_quarantine(spark, sf_small)
    assert kept == [False]


def test_stream_issue_counts(spark, sf_small):
    assert_same(rows(stream_jobs.stream_issue_counts(spark, sf_small)),
                rows(reports.issue_counts(spark, sf_small)))


def test_stream_zone_performance(spark, sf_small):
    assert_same(rows(stream_jobs.stream_zone_performance(spark, sf_small)),
                rows(reports.zone_performance(spark, sf_small)))


def test_stream_hourly_windows_count_every_trip(spark, sf_small):
    got = stream_jobs.stream_hourly_zone_windows(spark, sf_small)
    assert got.groupBy().sum("trips").first()[0] == reports.clean_trips(spark, sf_small).count()
    hourly = reports.hourly_zone_demand(spark, sf_small)
    assert got.count() == hourly.count()


def test_stream_refuses_file_without_declared_column(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    spark.read.parquet(os.path.join(sf_small, "legacy_trips.parquet")).write.parquet(landing)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    create_layers(wh)
    query = stream_into_bronze(wh, landing, "trips", str(tmp_path / "cp"))
    with pytest.raises(Exception, match="Airport_fee"):
        query.awaitTermination()
    assert wh.table(BRONZE_TRIPS).count() == 0


def test_streamed_layers_equal_a_refresh_and_merge_their_sums(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_loads, "MERGE_EVERY", 2)
    src = TripInputs(spark, sf_small)
    landing = str(tmp_path / "landing")
    src.raw_trips.repartition(3).write.parquet(landing)
    wh = stream_jobs.warehouse_with_zones(spark, src.path(ZONES_FILE), str(tmp_path))
    for _ in range(2):  # a second start finds nothing new
        stream_loads.stream_into_layers(wh, landing, "trips", str(tmp_path / "cp"), max_files_per_trigger=1).awaitTermination()
    assert_same(rows(wh.table(GOLD_DAILY_MART)), rows(src.daily))
    assert_same(rows(wh.table(SILVER_TRIPS).drop("trip_id")), rows(src.clean.drop("trip_id")))
    assert wh.table(SILVER_TRIPS).select("trip_id").distinct().count() == src.clean.count()
    assert wh.table(SILVER_ISSUES).count() == src.issues.count()
    sums = wh.table(GOLD_DAILY_SUMS)  # merged after the second batch, then one more
    assert sums.groupBy("pickup_date").count().agg({"count": "max"}).first()[0] <= 2
    stream_loads.load_increment(wh, spark.read.parquet(landing), "trips-0")  # a batch merged before isn't added again
    assert_same(rows(wh.table(GOLD_DAILY_MART)), rows(src.daily))


def test_upsert_log_starts_new_generations(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCHES_PER_GENERATION", 3)
    sink, schema, expected = str(tmp_path / "log"), "k string, n bigint", {}
    for batch_id in range(8):
        new = {f"k{batch_id % 5}": batch_id, "often": batch_id}
        for _ in range(2 if batch_id == 3 else 1):  # the first batch of a generation runs again
            streams.write_upserts(spark.createDataFrame(list(new.items()), schema), sink, batch_id, ["k"], schema)
        expected |= new
        found = streams.read_upserts(spark, sink, ["k"], schema)
        assert dict(rows(found)) == expected
    assert all("/generation=2/" in f for f in found.inputFiles())
