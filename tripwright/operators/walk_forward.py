"""Retraining a ridge regression month after month, from one pass over the rows.

The pass only adds up cross-products of raw columns for each month, and plain sums for each
pickup zone. Scaling, category lists and the grouping of rare zones differ from month to
month, but all of them are linear in those columns, so each model's own statistics follow
by algebra, and so do its errors: training a further month costs no further pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F

from tripwright import schemas as S
from tripwright.operators.features import TOP_K_ZONES, categorical_text
from tripwright.operators.linear import Stats, fit_ridge

ZONE = "pu_zone"
LISTED = tuple(c for c in S.CATEGORICAL_FEATURES if c != ZONE)
DISTANCE, HOUR = 1 + S.NUMERIC_FEATURES.index("trip_distance"), 1 + S.NUMERIC_FEATURES.index("pickup_hour")
#: Places of the constant, the numerics and the three products; indicators and the target follow.
PRODUCTS = 1 + len(S.NUMERIC_FEATURES)
INDICATORS = PRODUCTS + 3


@dataclass
class Products:
    """Cross-products of the raw columns over some rows, and their sums for each pickup zone."""
    all: np.ndarray
    zones: dict[str, np.ndarray] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return round(self.all[0, 0])

    def __add__(self, other: Products) -> Products:
        return Products(self.all + other.all,
                        {z: self.zones.get(z, 0) + other.zones.get(z, 0) for z in {*self.zones, *other.zones}})


@dataclass
class MonthlyModel:
    """A fitted model as weights of the raw columns; ``residual`` gives target minus prediction."""
    residual: np.ndarray
    zone_weights: dict[str, float]
    other_weight: float

    def rmse(self, products: Products) -> float:
        v = self.residual
        total = v @ products.all @ v
        for zone, sums in products.zones.items():
            weight = self.zone_weights.get(zone, self.other_weight)
            total += weight * (weight * sums[0] - 2 * sums @ v)
        return float(np.sqrt(max(0.0, total) / products.rows))


def monthly_products(frame: DataFrame) -> dict[tuple[int, int], Products]:
    """Products of every (year, month) of a modelling frame, whose numeric features have no NULL.

    A task sends one matrix for each month and one row of sums for each month and zone.
    """
    texts = frame.select(*[categorical_text(c).alias(c) for c in LISTED]).unpivot([], list(LISTED), "column", "value").distinct()
    listed = sorted(map(tuple, texts.collect()))
    first_year = frame.agg(F.min("year")).first()[0]
    # Years are counted from the first one, so that a constant year has a variance of exactly 0.
    numerics = [(F.col(c) - F.lit(first_year) if c == "year" else F.col(c)).cast("double") for c in S.NUMERIC_FEATURES]
    d, h = F.col("trip_distance").cast("double"), F.col("pickup_hour").cast("double")
    columns = [F.lit(1.0), *numerics, d * d, d * h, h * h,
               *[(categorical_text(c) == value).cast("double") for c, value in listed], F.col(S.TARGET).cast("double")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
            zones = batch.column(2).dictionary_encode()
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(), zones.indices.to_numpy()], axis=1)
            order = np.lexsort(keys.T[::-1])
            keys, rows, names = keys[order], rows[order], zones.dictionary.to_pylist()
            starts = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)
            for (year, month, zone), values in zip(keys[starts].tolist(), np.add.reduceat(rows, starts)):
                sums[year, month, names[zone]] = sums.get((year, month, names[zone]), 0) + values
            for part in np.split(np.arange(len(rows)), np.flatnonzero((keys[1:, :2] != keys[:-1, :2]).any(axis=1)) + 1):
                key = (*keys[part[0], :2].tolist(), None)
                sums[key] = sums.get(key, 0) + (rows[part].T @ rows[part]).ravel()
        if sums:
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([key[i] for key in sums], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.string()))),
                 pa.array([values.tolist() for values in sums.values()])], names=["year", "month", "zone", "sums"])

    rows = frame.select(F.col("year").cast("int"), F.col("month").cast("int"), categorical_text(ZONE).alias("zone"), F.array(*columns).alias("row"))
    added = (rows.mapInArrow(add_up, "year int, month int, zone string, sums array<double>").groupBy("year", "month", "zone")
             .agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect())
    months: dict[tuple[int, int], Products] = {}
    for year, month, zone, sums in sorted(added, key=lambda r: (r.year, r.month, r.zone is not None)):
        if zone is None:
            months[year, month] = Products(sums.toArray().reshape(len(columns), -1))
        else:
            months[year, month].zones[zone] = sums.toArray()
    return months


def fit_month(products: Products, alpha: float = 1.0, k: int = TOP_K_ZONES) -> MonthlyModel:
    """The default ridge model of all rows in ``products``, features and all fitted on these rows alone."""
    raw, n = products.all, products.all[0, 0]
    means = raw[0] / n
    spread = np.diag(raw) / n - means**2
    scale = np.sqrt(np.where(spread > 1e-12 * (1 + means**2), spread, 1.0))

    # Each feature as weights of the raw columns.
    features = np.zeros((len(raw), PRODUCTS - 1))
    for i in range(1, PRODUCTS):
        features[i, i - 1], features[0, i - 1] = 1 / scale[i], -means[i] / scale[i]
    terms = np.zeros((len(raw), 3))
    for j, (a, b) in enumerate([(DISTANCE, DISTANCE), (DISTANCE, HOUR), (HOUR, HOUR)]):
        terms[PRODUCTS + j, j] = 1.0
        terms[a, j] -= means[b]
        terms[b, j] -= means[a]
        terms[0, j] = means[a] * means[b]
        terms[:, j] /= scale[a] * scale[b]
    present = [i for i in range(INDICATORS, len(raw) - 1) if raw[0, i] > 0]
    weights = np.hstack([features, np.eye(len(raw))[:, present], terms])

    ranked = sorted(products.zones, key=lambda z: (-products.zones[z][0], z.encode()))
    groups = [products.zones[z] for z in ranked[:k]]
    if len(ranked) > k:
        groups.append(sum(products.zones[z] for z in ranked[k:]))
    zones = np.array(groups)
    across = zones @ weights
    stats = Stats(n, np.append(raw[0] @ weights, zones[:, 0]), raw[0, -1],
                  np.block([[weights.T @ raw @ weights, across.T], [across, np.diag(zones[:, 0])]]),
                  np.append(raw[-1] @ weights, zones[:, -1]), raw[-1, -1])
    model = fit_ridge(stats, alpha)
    split = weights.shape[1]
    residual = -weights @ model.coef[:split]
    residual[0] -= model.intercept
    residual[-1] += 1.0
    own = dict(zip(ranked[:k], model.coef[split:].tolist()))
    return MonthlyModel(residual, own, float(model.coef[split + k]) if len(ranked) > k else 0.0)


def backtest(frame: DataFrame, frozen_year: int = 2023) -> DataFrame:
    """Each month after ``frozen_year``: the error of a model of all earlier months, and of ``frozen_year``'s.

    Returns ``year``, ``month``, ``train_rows``, ``test_rows``, ``retrained_rmse`` and ``frozen_rmse``. A month's
    rows change no result of an earlier month. Errors are NULL where there are no rows to train on.
    """
    months = monthly_products(frame) if not frame.isEmpty() else {}
    frozen = [products for (year, _), products in months.items() if year == frozen_year]
    frozen_model = fit_month(sum(frozen[1:], frozen[0])) if frozen else None
    rows, earlier = [], None
    for (year, month), products in sorted(months.items(), key=lambda item: item[0]):
        if year > frozen_year:
            rows.append((year, month, earlier.rows if earlier else 0, products.rows,
                         fit_month(earlier).rmse(products) if earlier else None,
                         frozen_model.rmse(products) if frozen_model else None))
        earlier = earlier + products if earlier else products
    return frame.sparkSession.createDataFrame(
        rows, "year int, month int, train_rows bigint, test_rows bigint, retrained_rmse double, frozen_rmse double")
