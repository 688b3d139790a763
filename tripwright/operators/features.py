"""Feature pipeline of the regressions, fitted on the train split only.

Fitting reads train once or twice and brings back only small statistics:
medians, means and deviations of eight numerics, and the category lists of
five categoricals (top 20 pickup zones). Applying it is a single projection
of column expressions, so feature rows never leave the JVM:

    [8 scaled numerics] + [one indicator per train category] + [3 polynomial terms]
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from tripwright import schemas as S
from tripwright.operators.quantiles import quantiles_of_counts, unpivot_values, value_counts

UNKNOWN = "Unknown"
OTHER = "Other"
TOP_K_ZONES = 20
POLY_NAMES = ("distance_sq", "distance_x_hour", "hour_sq")


def categorical_text(c: str) -> Column:
    """The categorical as text, NULL as 'Unknown'."""
    return F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN))


@dataclass
class FeatureModel:
    """Everything fitted on train; small enough to live on the driver."""
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    top_zones: list[str]
    zone_rank: dict[str, int]
    zone_train_rows: dict[str, int]
    categories: dict[str, list[str]]
    numeric: tuple = S.NUMERIC_FEATURES
    categorical: tuple = S.CATEGORICAL_FEATURES
    poly: tuple = ("trip_distance", "pickup_hour")
    extra: dict = field(default_factory=dict)

    def scale(self, c: str) -> float:
        s = self.stds[c]
        return s if s and s > 0 else 1.0

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={v}" for v in self.categories[c]]
        return names + list(POLY_NAMES)

    # --- column expressions -------------------------------------------------
    def imputed(self, c: str) -> Column:
        med = self.medians.get(c)
        col = F.col(c).cast("double")
        col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        return F.coalesce(col, F.lit(med)) if med is not None else col

    def scaled(self, c: str) -> Column:
        return (self.imputed(c) - F.lit(self.means[c])) / F.lit(self.scale(c))

    def encoded(self, c: str) -> Column:
        text = categorical_text(c)
        if c == "pu_zone":
            return F.when(text.isin(*self.top_zones), text).otherwise(F.lit(OTHER)) if self.top_zones else F.lit(OTHER)
        return text

    def indicators(self) -> list[Column]:
        out = []
        for c in self.categorical:
            enc = self.encoded(c)
            out += [F.when(enc == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in self.categories[c]]
        return out

    def poly_terms(self) -> list[Column]:
        a, b = self.scaled(self.poly[0]), self.scaled(self.poly[1])
        return [a * a, a * b, b * b]

    def vector(self) -> Column:
        return F.array(*[self.scaled(c) for c in self.numeric], *self.indicators(), *self.poly_terms())

    def transform(self, df: DataFrame, label: str = S.TARGET) -> DataFrame:
        """Add ``label`` (untransformed target) and ``features`` (array<double>)."""
        return df.withColumn("label", F.col(label).cast("double")).withColumn("features", self.vector())


def fit_features(train: DataFrame, numeric: Sequence[str] = S.NUMERIC_FEATURES,
                 categorical: Sequence[str] = S.CATEGORICAL_FEATURES, k: int = TOP_K_ZONES) -> FeatureModel:
    """Fit medians, scaling, top zones and category lists on ``train``."""
    numeric, categorical = tuple(numeric), tuple(categorical)
    counts = value_counts(unpivot_values(train, [], numeric), ["column"], "value").persist(StorageLevel.MEMORY_AND_DISK)
    medians = {r.column: r.median for r in quantiles_of_counts(counts, ["column"], [0.5], ["median"]).collect()}
    counts.unpersist()
    model = FeatureModel(medians=medians, means={}, stds={}, top_zones=[], zone_rank={},
                         zone_train_rows={}, categories={}, numeric=numeric, categorical=categorical)
    moments = train.agg(*[F.avg(model.imputed(c)).alias(f"m_{c}") for c in numeric],
                        *[F.stddev_pop(model.imputed(c)).alias(f"s_{c}") for c in numeric]).first()
    model.means = {c: moments[f"m_{c}"] for c in numeric}
    model.stds = {c: moments[f"s_{c}"] for c in numeric}
    # Category counts of train, every categorical in one aggregation.
    cats = train.select(*[categorical_text(c).alias(c) for c in categorical]).unpivot(
        [], list(categorical), "column", "value").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows")).collect()
    counts: dict[str, dict[str, int]] = {c: {} for c in categorical}
    for r in cats:
        counts[r.column][r.value] = r.rows
    if "pu_zone" in categorical:
        ranked = sorted(counts["pu_zone"].items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        model.zone_rank = {z: i + 1 for i, (z, _) in enumerate(ranked)}
        model.zone_train_rows = dict(counts["pu_zone"])
        model.top_zones = [z for z, _ in ranked[:k]]
    for c in categorical:
        if c == "pu_zone":
            values = set(model.top_zones) | ({OTHER} if len(counts[c]) > k else set())
        else:
            values = set(counts[c])
        model.categories[c] = sorted(values, key=lambda v: v.encode("utf-8"))
    return model


def zone_encoding_report(splits: DataFrame, model: FeatureModel) -> DataFrame:
    """Per zone text in any split: train rows and rank, its code, other splits' rows."""
    spark = splits.sparkSession
    z = categorical_text("pu_zone")
    counts = (splits.select("split", z.alias("pu_zone")).groupBy("pu_zone").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("rows_validation"),
        F.count_if(F.col("split") == "test").alias("rows_test")))
    ranks = spark.createDataFrame([(k, v) for k, v in model.zone_rank.items()] or [("", 0)],
                                  "pu_zone string, train_rank int")
    out = counts.join(F.broadcast(ranks), "pu_zone", "left")
    top = model.top_zones
    return out.select("pu_zone", "train_rows", "train_rank",
                      F.when(F.col("pu_zone").isin(*top), F.col("pu_zone")).otherwise(F.lit(OTHER)).alias("encoded")
                      if top else F.lit(OTHER).alias("encoded"),
                      "rows_validation", "rows_test")


def one_hot_report(splits: DataFrame, model: FeatureModel) -> DataFrame:
    """Per indicator: feature name, block, value, position and rows set per split."""
    spark = splits.sparkSession
    rows, pos = [], len(model.numeric)
    for c in model.categorical:
        for v in model.categories[c]:
            rows.append((f"{c}={v}", c, v, pos))
            pos += 1
    spec = spark.createDataFrame(rows, "feature string, column string, value string, position int")
    long = splits.select("split", *[model.encoded(c).alias(c) for c in model.categorical]).unpivot(
        ["split"], list(model.categorical), "column", "value")
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("split") == "train").alias("rows_train"),
        F.count_if(F.col("split") == "validation").alias("rows_validation"),
        F.count_if(F.col("split") == "test").alias("rows_test"))
    return (spec.join(counts, ["column", "value"], "left")
                .select("feature", "column", "value", "position",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                          for c in ("rows_train", "rows_validation", "rows_test")]))
