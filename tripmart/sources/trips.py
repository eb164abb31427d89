"""Raw trip files: read with the file's own schema, check names, cast, NaN to NULL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.functions.nulls import nans_to_nulls, tokens_to_nulls
from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_FIELDS
from tripmart.sources.conform import conform, read_csv, strict_casts

SUPPORTED_FORMATS = ("parquet", "csv")


def read_raw(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read a trip file as-is. Unknown formats raise; a missing path raises from Spark."""
    if file_format not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported file format {file_format!r}; expected one of {SUPPORTED_FORMATS}")
    return read_csv(spark, path) if file_format == "csv" else spark.read.parquet(path)


#: Names that other file layouts give to columns of the current one.
OTHER_LAYOUTS: tuple[dict[str, str], ...] = ({"airport_fee": "Airport_fee"},)


def to_current_layout(raw: DataFrame) -> DataFrame:
    """Rename the columns of a file in a known older layout; other files stay as they are.

    A layout fits when it has a name for every column that the file lacks. Names are matched exactly.
    """
    lacking = set(RAW_TRIP_COLUMNS) - set(raw.columns)
    for names in OTHER_LAYOUTS:
        if lacking and lacking <= {new for old, new in names.items() if old in raw.columns}:
            return raw.toDF(*[names.get(c, c) for c in raw.columns])
    return raw


def conform_trips(raw: DataFrame, source: str = "trip file") -> DataFrame:
    """Bronze trip rows: the 20 declared columns in order and types, NaN turned into NULL."""
    return nans_to_nulls(conform(raw, RAW_TRIP_FIELDS, source))


def conform_delivered_trips(raw: DataFrame) -> DataFrame:
    """Trips of many deliveries: ``load_id``, then the columns of bronze trip rows."""
    return nans_to_nulls(conform(raw, [("load_id", T.LongType()), *RAW_TRIP_FIELDS], "delivered trips"))


def load_trips(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read and conform a raw trip file (the bronze trip table's rows).

    In a CSV file missing-value tokens become NULL, whole numbers may be written as decimals (``7.0``), and any
    other value that doesn't fit its column fails the load.
    """
    raw, source = read_raw(spark, path, file_format), os.path.basename(path.rstrip("/"))
    return conform_trips(strict_casts(tokens_to_nulls(raw), RAW_TRIP_FIELDS) if file_format == "csv" else raw, source)
