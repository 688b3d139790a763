"""How far the modelling data of each month has moved from the training year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripwright import schemas as S
from tripwright.session import ensure_checkpoint_dir

#: Columns compared by their distribution over ordered values; the others by their values' shares.
ORDERED = tuple(c for c in (S.TARGET, *S.NUMERIC_FEATURES) if c not in ("year", "month"))


def value_counts(frame: DataFrame) -> DataFrame:
    """Rows for each month, column and value (``number`` or ``label``)."""
    def cell(name: str) -> Column:
        ordered = name in ORDERED
        return F.struct(F.lit(name).alias("column"),
                        (F.col(name) if ordered else F.lit(None)).cast("double").alias("number"),
                        (F.lit(None) if ordered else F.col(name)).cast("string").alias("label"))

    cells = F.array(*[cell(name) for name in (*ORDERED, *S.CATEGORICAL_FEATURES)])
    return (frame.select("year", "month", F.inline(cells))
            .groupBy("year", "month", "column", "number", "label").agg(F.count("*").alias("n")))


def monthly_drift(frame: DataFrame, reference_year: int = 2023) -> DataFrame:
    """``drift`` and ``unseen_rows`` for each later month and column of the modelling frame.

    Drift runs from 0 (as in the reference year) to 1 (nothing shared). For ordered columns
    it is the largest gap between the two cumulative distributions, for the others half the
    sum of the differences between each value's shares; NULL counts as a value. ``unseen_rows``
    have a value that no reference row has. Without reference rows drift is NULL.

    The frame is read once. From then on there is a row for each distinct value, and the
    bounds of the frame keep those few however many trips there are.
    """
    key = ["year", "month", "column"]
    ensure_checkpoint_dir(frame.sparkSession)
    counts = value_counts(frame.where(F.col("year") >= reference_year)).checkpoint()
    later = counts.where(F.col("year") > reference_year)
    reference = (counts.where(F.col("year") == reference_year)
                 .groupBy("column", "number", "label").agg(F.sum("n").alias("reference")))
    months = later.select(*key).distinct()
    both = later.withColumn("reference", F.lit(0).cast("long")).unionByName(
        reference.join(F.broadcast(months), "column").withColumn("n", F.lit(0).cast("long")))

    values = both.groupBy(*key, "number", "label").agg(F.sum("n").alias("n"), F.sum("reference").alias("reference"))
    month, up_to = Window.partitionBy(*key), Window.partitionBy(*key).orderBy("number", "label")

    def gap(rows: WindowSpec) -> Column:
        """Difference between the month's and the reference's share of the rows in a window."""
        shares = [F.try_divide(F.sum(name).over(rows), F.sum(name).over(month)) for name in ("n", "reference")]
        return F.abs(shares[0] - shares[1])

    gaps = values.select(*key, "n", "reference", gap(up_to).alias("below"), gap(up_to.rowsBetween(0, 0)).alias("own"))
    drift = F.when(F.col("column").isin(*ORDERED), F.max("below")).otherwise(F.sum("own") / 2)
    return gaps.groupBy(*key).agg(drift.alias("drift"),
                                  F.sum(F.when(F.col("reference") == 0, F.col("n")).otherwise(0)).alias("unseen_rows"))
