"""Time features of a trip, computed on wall-clock values.

Durations subtract the two ``timestamp_ntz`` values and read the interval as
seconds, so no session time zone or daylight-saving change ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Fractional seconds from pickup to drop-off (NULL if either is NULL)."""
    interval = (dropoff - pickup).cast("interval second")
    return interval.cast("decimal(20,6)").cast("double")


def duration_minutes_sql(pickup: str, dropoff: str) -> str:
    """``duration_minutes`` as SQL text over two column names."""
    return (f"(CAST(CAST(CAST(`{dropoff}` - `{pickup}` AS INTERVAL SECOND) AS DECIMAL(20,6)) AS DOUBLE)"
            " / 60.0)")


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    return duration_seconds(pickup, dropoff) / F.lit(60.0)


def day_of_week(ts: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - F.lit(1)


def is_weekend(ts: Column) -> Column:
    return F.dayofweek(ts).isin(1, 7)


def is_rush_hour(ts: Column) -> Column:
    """Pickup hour 7-9 or 17-19 inclusive, weekends included."""
    return F.hour(ts).isin(*RUSH_HOURS)
