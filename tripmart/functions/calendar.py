"""Calendar attributes of a wall-clock (time-zone free) pickup timestamp, as SQL text."""

from __future__ import annotations

from tripmart.schemas import TIME_PERIOD_FALLBACK, TIME_PERIODS


def pickup_date(ts: str) -> str:
    return f"to_date({ts})"


def pickup_hour(ts: str) -> str:
    return f"hour({ts})"


def day_name(ts: str) -> str:
    """English day name, unpadded: Monday ... Sunday."""
    return f"date_format({ts}, 'EEEE')"


def is_weekend(ts: str) -> str:
    """Saturday or Sunday (Spark's dayofweek numbers Sunday 1 and Saturday 7)."""
    return f"dayofweek({ts}) IN (1, 7)"


def time_period(hour: str) -> str:
    """Morning, Afternoon, Evening by hour ranges, otherwise Night."""
    arms = " ".join(f"WHEN {hour} >= {start} AND {hour} < {end} THEN '{label}'"
                    for start, end, label in TIME_PERIODS)
    return f"CASE {arms} ELSE '{TIME_PERIOD_FALLBACK}' END"


def duration_minutes(start: str, end: str) -> str:
    """Wall-clock difference in minutes, with microsecond precision and no time-zone shift."""
    return f"CAST(timestampdiff(MICROSECOND, {start}, {end}) AS DOUBLE) / 60000000D"
