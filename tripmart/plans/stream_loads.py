"""Trip files streamed into the published tables as they arrive.

Every micro-batch is added as a batch of its own, by the same steps as a batch that is loaded by hand. A batch that
runs again after a failure therefore adds only what is missing, and the checkpoint records which files each one took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators import gold
from tripmart.plans.refresh import load_increment
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import BRONZE_TRIPS, GOLD_DAILY_SUMS
from tripmart.sources.trips import conform_trips
from tripmart.streaming import trips as streams

#: After so many micro-batches, what they added to the dates of the mart is merged into one row for each date.
MERGE_EVERY = 50


def stream_into_bronze(wh: Warehouse, source: str, name: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       **run_options) -> StreamingQuery:
    """Append every arriving raw trip once to the bronze trip table; a file without a declared column stops the stream.

    ``name`` tells this stream's batches from those of others: each checkpoint needs a name of its own.
    """
    checked: set[str] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        streams.check_batch_files(batch, checked)
        wh.add_batch(BRONZE_TRIPS, conform_trips(batch), f"{name}-{batch_id}")

    return streams.run(streams.read_trip_stream(wh.spark, source, max_files_per_trigger), handle, checkpoint, **run_options)


def stream_into_layers(wh: Warehouse, source: str, name: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       **run_options) -> StreamingQuery:
    """Load every arriving trip file into the bronze and silver tables and the daily mart.

    The tables must exist, with the zone lookup loaded. Trips count for their date however late they come. ``name``
    is used as in :func:`stream_into_bronze`. A reader of the mart always finds one complete table, and each update
    reads the sums of at most ``MERGE_EVERY`` batches beside those merged before.
    """
    checked: set[str] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        streams.check_batch_files(batch, checked)
        load_increment(wh, batch, f"{name}-{batch_id}")
        if (batch_id + 1) % MERGE_EVERY == 0:
            merge_stored_sums(wh)

    return streams.run(streams.read_trip_stream(wh.spark, source, max_files_per_trigger), handle, checkpoint, **run_options)


def merge_stored_sums(wh: Warehouse) -> None:
    """Replace what single loads added to the daily mart by one row for each date; the mart stays as it is."""
    sums = wh.table(GOLD_DAILY_SUMS)
    last_ids = sums.groupBy("pickup_date").agg(F.max("last_trip_id").alias("last_trip_id"))
    merged = gold.merge_daily_sums(sums).join(last_ids, "pickup_date").select(sums.columns)
    wh.replace_table(GOLD_DAILY_SUMS, merged.coalesce(1), made_from=GOLD_DAILY_SUMS)
