"""Charge-derived trip metrics."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def avg_speed_mph(distance: Column, duration_min: Column) -> Column:
    """Miles per hour, or 0 when the duration is not positive. Not capped."""
    return F.when(duration_min > 0, distance / (duration_min / F.lit(60.0))).otherwise(F.lit(0.0))


def tip_pct(tip: Column, fare: Column) -> Column:
    """Tip as a percentage of the fare when the fare is positive, else 0.

    Takes the values before defaults are filled, so a NULL tip on a positive
    fare stays NULL.
    """
    return F.when(fare > 0, tip / fare * F.lit(100.0)).otherwise(F.lit(0.0))


def avg_speed_mph_sql(distance: str, duration_min: str) -> str:
    """``avg_speed_mph`` as SQL text over column expressions."""
    return f"CASE WHEN {duration_min} > 0 THEN {distance} / ({duration_min} / 60.0) ELSE 0.0 END"


def tip_pct_sql(tip: str, fare: str) -> str:
    """``tip_pct`` as SQL text over column expressions."""
    return f"CASE WHEN {fare} > 0 THEN {tip} / {fare} * 100.0 ELSE 0.0 END"
