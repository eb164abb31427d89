"""The zone lookup: text kept byte for byte, missing-value tokens turned into NULL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.nulls import tokens_to_nulls
from tripmart.schemas import BRONZE_TEXT_MAX, RAW_ZONE_FIELDS
from tripmart.sources.conform import conform, read_csv, strict_casts


class TextTooLongError(ValueError):
    """A text value exceeds the declared length of its column."""


def read_raw(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Read the lookup. CSV is read as text (no type inference, no NA parsing) with a header."""
    fmt = file_format or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv(spark, path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file format {fmt!r}")


def normalize_zones(raw: DataFrame, source: str = "zone file") -> DataFrame:
    """Bronze zone rows: exact-name check, text tokens to NULL, then the declared types.

    Tokens are replaced on the text before the cast, so a CSV id of ``NA`` becomes NULL rather
    than failing the integer cast.
    """
    text = conform(raw, [(n, T.StringType()) for n, _ in RAW_ZONE_FIELDS], source)
    return strict_casts(tokens_to_nulls(text), RAW_ZONE_FIELDS)


def check_text_length(zones: DataFrame, limits: dict[str, int]) -> None:
    """Raise :class:`TextTooLongError` naming each column whose longest value exceeds its limit."""
    row = zones.agg(*[F.max(F.char_length(F.col(c))).alias(c) for c in limits]).first()
    bad = [f"{c} ({row[c]} > {n})" for c, n in limits.items() if row[c] is not None and row[c] > n]
    if bad:
        raise TextTooLongError("text longer than allowed in: " + ", ".join(bad))


def load_zones(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Read, normalise and length-check the zone lookup (the bronze zone table's rows)."""
    zones = normalize_zones(read_raw(spark, path, file_format), os.path.basename(path.rstrip("/")))
    check_text_length(zones, {"Borough": BRONZE_TEXT_MAX, "Zone": BRONZE_TEXT_MAX,
                              "service_zone": BRONZE_TEXT_MAX})
    return zones
