"""The modelling frame: 14 columns cut from the wide table, its sample and splits."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window, functions as F

from tripwright import schemas as S

# Modelling bounds on the wide table's rows.
MAX_TOTAL = 500.0
MAX_DISTANCE = 100.0
MAX_PASSENGERS = 6

# Split of the frame by source year.
SPLIT_YEARS = {2023: "train", 2024: "validation", 2025: "test"}
SPLITS = ("train", "validation", "test")


def select_training_rows(obt: DataFrame) -> DataFrame:
    """Rows within modelling bounds, projected to the 14 frame columns."""
    t, d, p = F.col("total_amount"), F.col("trip_distance"), F.col("passenger_count")
    kept = obt.where((t > 0) & (t <= MAX_TOTAL) & (d > 0) & (d < MAX_DISTANCE) & (p > 0) & (p <= MAX_PASSENGERS))
    return kept.select(
        "total_amount", "trip_distance", "passenger_count", "pickup_hour", "day_of_week", "month",
        "year", F.col("is_weekend").cast("int").alias("is_weekend"),
        F.col("is_rush_hour").cast("int").alias("is_rush_hour"), "service_type", "vendor_id",
        "rate_code_desc", "pu_borough", "pu_zone")


def split_column(year: Column, split_years: dict = SPLIT_YEARS) -> Column:
    expr = None
    for y, name in split_years.items():
        expr = F.when(year == y, F.lit(name)) if expr is None else expr.when(year == y, F.lit(name))
    return expr


def split_by_year(frame: DataFrame, split_years: dict = SPLIT_YEARS) -> DataFrame:
    """Add ``split`` first; rows of other years are dropped."""
    return (frame.select(split_column(F.col("year"), split_years).alias("split"), *S.FRAME_NAMES)
                 .where(F.col("year").isin(*split_years)))


def dedup_splits(split_frame: DataFrame) -> DataFrame:
    """Identical rows kept once within each split (NULL equal to NULL).

    Partial aggregation folds copies on the map side, so a row repeated in a
    third of the data does not land whole in one task.
    """
    return split_frame.dropDuplicates(["split", *S.FRAME_NAMES])


def row_hash_unit(cols, seed: int) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the row's values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.abs(h % F.lit(1 << 53)).cast("double") / float(1 << 53))


# Copies of one row that are dealt to tasks together.
COPIES_PER_CHUNK = 10_000
# Bins of a period's random keys; the sample is cut at a bin's edge, then ranked within it.
KEY_BINS = 4096


def numbered_copies(frame: DataFrame) -> DataFrame:
    """``frame`` with ``_copy``: the number of a row among its identical copies.

    Identical rows are counted before the shuffle and written out again in chunks,
    so a very common row is spread over tasks.
    """
    counts = frame.groupBy(*S.FRAME_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    last = F.floor((F.col("_n") - 1) / COPIES_PER_CHUNK)
    chunks = counts.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    first = F.col("_chunk") * COPIES_PER_CHUNK
    copies = F.sequence(first, F.least(first + COPIES_PER_CHUNK, F.col("_n")) - 1)
    return chunks.withColumn("_copy", F.explode(copies)).select(*S.FRAME_NAMES, "_copy")


def sample_per_period(frame: DataFrame, n: int = 50000, seed: int = 42, quick: bool = False) -> DataFrame:
    """At most ``n`` uniformly drawn rows per (year, month), seeded.

    Every row, each copy of a repeated one included, has a random key: a seeded hash
    of its values and copy number. The sample of a month is the ``n`` rows with the
    smallest keys. A histogram of the keys gives the bin in which the ``n``-th lies, so
    only rows up to its edge are ranked. The same seed gives the same sample for any
    partitioning.
    """
    data = frame.where(F.col("month") == 1) if quick else frame
    keyed = numbered_copies(data).withColumn("_u", row_hash_unit([*[F.col(c) for c in S.FRAME_NAMES], F.col("_copy")], seed))
    keyed = keyed.withColumn("_bin", F.floor(F.col("_u") * KEY_BINS).cast("int"))
    bins = keyed.groupBy("year", "month", "_bin").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("year", "month").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cut = (bins.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).where(F.col("_before") < n)
           .groupBy("year", "month").agg(F.max("_bin").alias("_last")))
    # A row for each month: small at any size of the frame.
    candidates = keyed.join(F.broadcast(cut), ["year", "month"]).where(F.col("_bin") <= F.col("_last"))
    order = Window.partitionBy("year", "month").orderBy("_u", *S.FRAME_NAMES, "_copy")
    return (candidates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n)
            .select(*S.FRAME_NAMES))


def duplicate_counts(split_frame: DataFrame) -> DataFrame:
    """Per split: rows, rows beyond the first of each identical group, and the rest."""
    groups = split_frame.groupBy("split", *S.FRAME_NAMES).agg(F.count(F.lit(1)).alias("_k"))
    out = groups.groupBy("split").agg(F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.select("split", "rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                      "distinct_rows",
                      ((F.col("rows") - F.col("distinct_rows")) / F.col("rows") * 100.0).alias("duplicate_pct"))
