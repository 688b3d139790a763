"""Exact quantiles that scale: count each value once, then find the ranks.

The rows of a group are first counted by value, which folds repeated values before
anything is shuffled. Groups of few distinct values then take Spark's exact
``percentile``, which keeps them in one buffer. The distinct values of larger groups
are dealt to narrow ranges: totals of the ranges tell which of them hold the wanted
ranks, and only those are sorted. Interpolation is linear at position p·(n − 1) of the
sorted values, counted from 0.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_ACCURACY = 10000

# Groups up to this many distinct values take Spark's exact ``percentile``, which
# keeps them in one buffer; the values of larger groups are dealt to ranges.
IN_MEMORY_GROUP_LIMIT = 2_000_000

# Ranges of values for each factor of e; more make each range smaller.
RANGES_PER_E_FOLD = 1024


def unpivot_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   name: str = "column", value: str = "value") -> DataFrame:
    """Long form (keys, column name, value as double) of several columns."""
    return df.unpivot(list(keys), [F.col(c).cast("double").alias(c) for c in columns], name, value)


def _clean(df: DataFrame, value: str) -> DataFrame:
    v = F.col(value)
    return df.where(v.isNotNull() & ~F.isnan(v))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of ``keys``: each distinct value (``_v``) and its rows (``_n``), NULL and NaN left out."""
    data = _clean(df.select(*keys, F.col(value).cast("double").alias("_v")), "_v")
    return data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, in_memory_limit: int = IN_MEMORY_GROUP_LIMIT) -> DataFrame:
    """Per group of ``keys``: n and the exact quantile of ``value`` at each prob.

    NULL and NaN values are ignored. Output columns: keys, n, then one column
    per prob named by ``names`` (default q0, q1, ...).
    """
    return quantiles_of_counts(value_counts(df, keys, value), keys, probs, names, in_memory_limit)


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float],
                        names: Sequence[str] | None = None, in_memory_limit: int = IN_MEMORY_GROUP_LIMIT) -> DataFrame:
    """``exact_quantiles`` of rows already counted by ``value_counts``; reads the counts more than once."""
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    largest = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0] or 0
    if largest > in_memory_limit:
        return _quantiles_by_range(counts, keys, probs, names)
    q = F.percentile("_v", F.array(*[F.lit(float(p)) for p in probs]), F.col("_n"))
    return counts.groupBy(*keys).agg(F.sum("_n").alias("n"), q.alias("_q")).select(
        *keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def _value_range(v: Column) -> Column:
    """A number that never falls as ``v`` rises: the range of ``v``, by its sign and logarithm."""
    # The smallest positive double has the logarithm -744.4.
    size = F.floor((F.ln(F.abs(v)) + 745.0) * RANGES_PER_E_FOLD)
    return F.coalesce(F.signum(v) * size, F.lit(0.0))


def _quantiles_by_range(counts: DataFrame, keys: list[str], probs: Sequence[float], names: list[str]) -> DataFrame:
    """Order statistics from the ranges of values that hold them, at any size of a group."""
    counts = counts.withColumn("_range", _value_range(F.col("_v")))
    group = Window.partitionBy(*keys)
    rows = F.col("_rows")
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_rows")).select(
        *keys, "_range", "_rows", F.sum(rows).over(group).alias("n"),
        (F.sum(rows).over(group.orderBy("_range")) - rows).alias("_before"))

    def position(p: float) -> Column:
        return F.lit(float(p)) * (F.col("n") - 1)

    def ranks(p: float) -> tuple[Column, Column]:
        lower = F.floor(position(p))
        return lower, F.least(lower + 1, F.col("n") - 1)

    def holds(rank: Column, size: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + size)

    wanted = ranges.where(functools.reduce(operator.or_, [holds(rank, rows) for p in probs for rank in ranks(p)]))
    # At most two ranges for each group and prob; NULL keys are groups too.
    on = [*keys, "_range"]
    wanted = wanted.select(*[F.col(c).alias(f"_on{i}") for i, c in enumerate(on)], "n", "_before")
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_on{i}")) for i, c in enumerate(on)])
    earlier = F.sum("_n").over(Window.partitionBy(*on).orderBy("_v")) - F.col("_n")
    values = counts.join(wanted, same).select(*keys, "n", "_v", "_n", (F.col("_before") + earlier).alias("_before"))

    def quantile(p: float) -> Column:
        lower, upper = (F.max(F.when(holds(rank, F.col("_n")), F.col("_v"))) for rank in ranks(p))
        share = F.first(position(p) - F.floor(position(p)))
        return F.when((share == 0) | (lower == upper), lower).otherwise((1 - share) * lower + share * upper)

    return values.groupBy(*keys).agg(F.first("n").alias("n"), *[quantile(p).alias(nm) for p, nm in zip(probs, names)])


def box_stats(df: DataFrame, keys: Sequence[str], value: str,
              in_memory_limit: int = IN_MEMORY_GROUP_LIMIT) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, outlier counts, mean and sample deviation.

    Output: keys, n, q1, median, q3, iqr, lower_whisker, upper_whisker,
    outliers_low, outliers_high, min, max, mean, std. The rows are read once:
    all statistics come from the counts of their distinct values, which are
    kept (memory, then disk) until the result, one row per group, is computed.
    """
    keys = list(keys)
    counts = value_counts(df, keys, value).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        v, n = F.col("_v"), F.col("_n")
        q = quantiles_of_counts(counts, keys, [0.25, 0.5, 0.75], ["q1", "median", "q3"], in_memory_limit)
        q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("_lf", F.col("q1") - 1.5 * F.col("iqr"))
              .withColumn("_uf", F.col("q3") + 1.5 * F.col("iqr")))
        mean = F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.sum(v * n) / F.sum(n))
        # Computed apart: a join of the counts with themselves would count the rows again.
        means = counts.groupBy(*keys).agg(mean.alias("mean"))
        fences = _materialize_small(q).join(_materialize_small(means), keys, "inner")
        # A row for each group: values are never gathered by the few keys.
        whiskers = (counts.join(F.broadcast(fences.select(*keys, "_lf", "_uf", "mean")), keys, "inner")
                        .groupBy(*keys).agg(
                            F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
                            F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
                            F.sum(F.when(v < F.col("_lf"), n).otherwise(0)).alias("outliers_low"),
                            F.sum(F.when(v > F.col("_uf"), n).otherwise(0)).alias("outliers_high"),
                            F.min(v).alias("min"), F.max(v).alias("max"),
                            F.sum(n * (v - F.col("mean")) * (v - F.col("mean"))).alias("_squares")))
        std = F.when(F.col("n") > 1, F.sqrt(F.col("_squares") / (F.col("n") - 1)))
        out = fences.join(whiskers, keys, "inner").select(
            *keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
            "outliers_low", "outliers_high", "min", "max", "mean", std.alias("std"))
        return _materialize_small(out)
    finally:
        counts.unpersist()


def _materialize_small(out: DataFrame) -> DataFrame:
    """Compute a per-group summary now, so inputs kept for it can be released."""
    return out.sparkSession.createDataFrame(out.collect(), out.schema)


def describe(df: DataFrame, keys: Sequence[str], value: str,
             accuracy: int = DEFAULT_ACCURACY, exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per group.

    With ``exact=False`` the quartiles come straight from the sketch: any
    value within n / accuracy ranks of the wanted one.
    """
    keys = list(keys)
    if exact:
        out = box_stats(df, keys, value).withColumnsRenamed({"n": "count", "q1": "q25", "median": "q50", "q3": "q75"})
    else:
        data = _clean(df.select(*keys, F.col(value).cast("double").alias("_v")), "_v")
        out = data.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("count"), F.avg("_v").alias("mean"),
            F.stddev_samp("_v").alias("std"), F.min("_v").alias("min"), F.max("_v").alias("max"),
            F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_pa")).select(
            "*", F.col("_pa")[0].alias("q25"), F.col("_pa")[1].alias("q50"), F.col("_pa")[2].alias("q75"))
    return out.select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")
