"""Broadcast a dimension only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A zone-style lookup above this many rows is joined with a shuffle instead of a broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Outcome of the size check per (application, analysed plan, size of its files): the same plan
# over unchanged files is checked once per application, and again when the files were replaced.
_checked: dict[tuple[str, int, str, int], bool] = {}


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(dim)`` when it provably has at most ``max_rows`` rows, else ``dim`` unchanged.

    The check runs ``dim.limit(max_rows + 1).count()``, which reads at most that many rows, so
    the broadcast can never ship an unbounded table to every executor. Above the bound the plain
    DataFrame is returned and Catalyst plans a shuffle join (with AQE skew handling).
    """
    if dim.isStreaming:
        return dim
    size = str(dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), size, max_rows)
    small = _checked.get(key)
    if small is None:
        small = dim.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return F.broadcast(dim) if small else dim
