"""Validity rules of the wide table, as column predicates.

A NULL or NaN in a tested column fails its rule. The rules are checked in a
fixed order so a rejected row can be reported under the first rule it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tripwright.functions.timecols import duration_minutes_sql


MIN_DURATION_MIN = 1.0
MAX_DURATION_MIN = 1440.0
MAX_DISTANCE = 500.0
MAX_TOTAL = 10000.0
MAX_PASSENGERS = 9


def rule_checks(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime",
                distance: str = "trip_distance", total: str = "total_amount",
                passengers: str = "passenger_count") -> list[tuple[str, Column]]:
    """(rule name, passes) pairs, in the order rejections are attributed.

    Written as SQL text over the column names: one expression per rule.
    """
    p, d, dist, tot, pc = (f"`{c}`" for c in (pickup, dropoff, distance, total, passengers))
    minutes = duration_minutes_sql(pickup, dropoff)
    rules = [
        ("null_time", f"{p} IS NOT NULL AND {d} IS NOT NULL"),
        ("time_order", f"{p} < {d}"),
        ("duration", f"{minutes} BETWEEN {MIN_DURATION_MIN} AND {MAX_DURATION_MIN}"),
        ("distance", f"{dist} IS NOT NULL AND NOT isnan({dist}) AND {dist} >= 0 AND {dist} < {MAX_DISTANCE}"),
        ("total", f"{tot} IS NOT NULL AND NOT isnan({tot}) AND {tot} >= 0 AND {tot} < {MAX_TOTAL}"),
        ("passengers", f"{pc} IS NOT NULL AND {pc} > 0 AND {pc} <= {MAX_PASSENGERS}"),
    ]
    return [(name, F.expr(sql)) for name, sql in rules]


def is_valid_trip(**names: str) -> Column:
    """True only for a row passing every rule; never NULL."""
    cond = None
    for _, ok in rule_checks(**names):
        ok = F.coalesce(ok, F.lit(False))
        cond = ok if cond is None else cond & ok
    return cond


def first_failed_rule(**names: str) -> Column:
    """Name of the first rule a row fails, NULL if it passes all."""
    expr = None
    for name, ok in rule_checks(**names):
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def filter_valid_trips(trips: DataFrame, **names: str) -> DataFrame:
    """Keep rows passing every rule; repeated rows stay repeated."""
    return trips.where(is_valid_trip(**names))


def filter_periods(df: DataFrame, year_start: int, year_end: int, months=tuple(range(1, 13)),
                   services=None, year_col: str = "source_year", month_col: str = "source_month") -> DataFrame:
    """Rows of an inclusive year range crossed with a month list, for chosen services.

    The predicate is on the period columns, so on a period-partitioned table
    it prunes partitions.
    """
    cond = F.col(year_col).between(year_start, year_end) & F.col(month_col).isin(*months)
    if services is not None:
        cond = cond & F.col("service_type").isin(*services)
    return df.where(cond)
