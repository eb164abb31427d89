"""Exact money aggregation for the marts, as SQL text.

Each input is taken at six decimal places as a whole number of micro-units (a BIGINT), sums
are exact integer sums, and totals and means are rounded half away from zero to two places
from the exact integer quotient. Results therefore do not depend on row order or on how Spark
splits the aggregation across tasks, and the per-row work stays on primitive longs inside
whole-stage codegen. A sum beyond the BIGINT range raises (ANSI mode) rather than wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "DECIMAL(38,0)"


def micros(c: str) -> str:
    """The value in micro-units, rounded to the nearest whole micro-unit."""
    return f"CAST(rint({c} * 1000000D) AS BIGINT)"


def _half_up_div(a: str, b: str) -> str:
    """``round(a / b)`` half away from zero for integer ``a`` and positive integer ``b``.

    ``floor((2|a| + b) / 2b)`` in DECIMAL(38,0); ``x - pmod(x, y)`` is an exact multiple of
    ``y``, so the final division is exact and nothing rounds across a half-unit boundary.
    """
    x = f"CAST(abs(CAST({a} AS {_INT})) * 2 + CAST({b} AS {_INT}) AS {_INT})"
    y = f"CAST(CAST({b} AS {_INT}) * 2 AS {_INT})"
    q = f"CAST(({x} - pmod({x}, {y})) / {y} AS {_INT})"
    return f"(CASE WHEN {a} < 0 THEN -{q} ELSE {q} END)"


def round_sum(total_micros: str, precision: int = 12) -> str:
    """A micro-unit sum as a two-place decimal, rounded half away from zero."""
    cents = _half_up_div(total_micros, "10000")
    return f"CAST({cents} / 100 AS DECIMAL({precision},2))"


def round_mean(total_micros: str, count: str, precision: int = 10) -> str:
    """Exact ``total / count`` (total in micro-units) rounded half away from zero to two
    places; NULL when count is 0."""
    cents = _half_up_div(total_micros, f"CAST({count} AS {_INT}) * 10000")
    return f"CASE WHEN {count} > 0 THEN CAST({cents} / 100 AS DECIMAL({precision},2)) END"


def round_mean_col(total_micros: str, count: str, precision: int = 10) -> Column:
    return F.expr(round_mean(total_micros, count, precision))
