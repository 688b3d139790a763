"""Regularised linear regressions trained as Spark jobs.

One pass over the feature rows gathers the sufficient statistics of a least-
squares problem (row count, sums, XᵀX, Xᵀy, yᵀy), computed per partition with
NumPy on Arrow batches and summed on the JVM. The driver then holds only p×p
numbers (p is a few dozen) and solves every grid point from them: ridge in
closed form, lasso and elastic net by covariance coordinate descent
(Friedman, Hastie and Tibshirani, 2010) followed by an exact solve on the
active set. The intercept is never penalised.

Objectives (n rows, RSS the residual sum of squares):
    ridge        RSS + alpha·‖w‖²
    lasso        RSS/(2n) + alpha·‖w‖₁
    elastic net  RSS/(2n) + alpha·rho·‖w‖₁ + alpha·(1 − rho)·‖w‖²/2
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F


@dataclass
class Stats:
    """Sufficient statistics of y ≈ X·w + b."""
    n: float
    sx: np.ndarray
    sy: float
    xtx: np.ndarray
    xty: np.ndarray
    yty: float

    @property
    def p(self) -> int:
        return len(self.sx)

    def __add__(self, other: "Stats") -> "Stats":
        return Stats(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.xtx + other.xtx,
                     self.xty + other.xty, self.yty + other.yty)

    def __sub__(self, other: "Stats") -> "Stats":
        return Stats(self.n - other.n, self.sx - other.sx, self.sy - other.sy, self.xtx - other.xtx,
                     self.xty - other.xty, self.yty - other.yty)

    def centered(self):
        mx, my = self.sx / self.n, self.sy / self.n
        sxx = self.xtx - self.n * np.outer(mx, mx)
        sxy = self.xty - self.n * mx * my
        syy = self.yty - self.n * my * my
        return mx, my, (sxx + sxx.T) / 2.0, sxy, syy

    def sse(self, w: np.ndarray, b: float) -> float:
        """Σ(y − x·w − b)² from the statistics alone."""
        return float(self.yty - 2 * w @ self.xty - 2 * b * self.sy + w @ self.xtx @ w
                     + 2 * b * (w @ self.sx) + self.n * b * b)

    @staticmethod
    def from_vector(v: np.ndarray, p: int) -> "Stats":
        n, sy, yty = v[0], v[1], v[2]
        sx = v[3:3 + p]
        xty = v[3 + p:3 + 2 * p]
        xtx = v[3 + 2 * p:].reshape(p, p)
        return Stats(float(n), sx, float(sy), xtx, xty, float(yty))


# Groups whose statistics a task hands over at a time.
GROUPS_PER_BATCH = 64


def _vector_batches(keys: dict, name: str, vectors: list[np.ndarray]):
    """Arrow batches of a few groups each: their keys and vectors, the numbers never made Python objects."""
    import pyarrow as pa
    keys = {k: pa.array(v) for k, v in keys.items()}
    for i in range(0, len(vectors), GROUPS_PER_BATCH):
        part = np.stack(vectors[i:i + GROUPS_PER_BATCH])
        ends = np.arange(len(part) + 1, dtype=np.int32) * part.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(part.ravel()))
        yield pa.RecordBatch.from_pydict({**{k: v.slice(i, len(part)) for k, v in keys.items()}, name: lists})


def _partial_stats(key_cols: Sequence[str]):
    def run(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            feats = batch.column("features")
            p = len(feats[0].as_py())
            x = np.asarray(feats.flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(-1, p)
            y = np.asarray(batch.column("label").to_numpy(zero_copy_only=False), dtype=float)
            if key_cols:
                import pandas as pd
                frame = pd.DataFrame({k: batch.column(k).to_pandas() for k in key_cols})
                idx = frame.groupby(list(key_cols), dropna=False, sort=False).indices
                parts = [((k,) if len(key_cols) == 1 else tuple(k), ix) for k, ix in idx.items()]
            else:
                parts = [((), None)]
            for k, ix in parts:
                xs, ys = (x, y) if ix is None else (x[ix], y[ix])
                v = np.concatenate([[len(ys), ys.sum(), ys @ ys], xs.sum(axis=0), xs.T @ ys,
                                    (xs.T @ xs).ravel()])
                acc[k] = acc[k] + v if k in acc else v
        if acc:
            cols = {kc: [k[i] for k in acc] for i, kc in enumerate(key_cols)}
            yield from _vector_batches(cols, "stats", list(acc.values()))
    return run


def gather_stats(df: DataFrame, by: Sequence[str] = ()) -> dict:
    """Statistics of (features, label), overall or per group of ``by``.

    Returns {group key tuple: Stats}. Each task emits one partial vector per
    group; the vectors are summed by a JVM aggregate.
    """
    by = list(by)
    schema = ", ".join([f"`{c}` {t}" for c, t in df.select(*by).dtypes] + ["stats array<double>"])
    partial = df.select(*by, "features", "label").mapInArrow(_partial_stats(by), schema)
    summed = partial.groupBy(*by).agg(Summarizer.sum(array_to_vector("stats")).alias("s")).collect()
    out = {}
    for r in summed:
        v = r.s.toArray()
        # len = 3 + 2p + p²
        p = int((-2 + np.sqrt(4 + 4 * (len(v) - 3))) / 2)
        out[tuple(r[c] for c in by)] = Stats.from_vector(v, p)
    return out


# Models with at most this many non-zero coefficients are scored term by term.
SPARSE_TERMS = 12


@dataclass
class LinearModel:
    """Coefficients and intercept of a fitted linear model."""
    coef: np.ndarray
    intercept: float
    family: str = "linear"
    params: dict | None = None
    epochs: int | None = None

    def prediction(self, features: str = "features") -> Column:
        """x·w + b as a JVM expression over the array column.

        A sparse model is written out term by term over its support; a dense
        one as a zip-and-fold over the array, which keeps the generated code
        small when many models are scored in one projection.
        """
        f = F.col(features)
        support = [j for j, c in enumerate(self.coef) if c != 0.0]
        if len(support) <= SPARSE_TERMS:
            expr = F.lit(float(self.intercept))
            for j in support:
                expr = expr + f[j] * F.lit(float(self.coef[j]))
            return expr
        w = F.array(*[F.lit(float(c)) for c in self.coef])
        prods = F.zip_with(f, w, lambda a, b: a * b)
        return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v) + F.lit(float(self.intercept))

    def n_nonzero(self, eps: float = 1e-10) -> int:
        return int(np.sum(np.abs(self.coef) >= eps))


def fit_ridge(stats: Stats, alpha: float) -> LinearModel:
    mx, my, sxx, sxy, _ = stats.centered()
    p = stats.p
    if alpha > 0:
        w = np.linalg.solve(sxx + alpha * np.eye(p), sxy)
    else:
        w = np.linalg.lstsq(sxx, sxy, rcond=None)[0]
    return LinearModel(w, float(my - mx @ w), "ridge", {"alpha": alpha})


def _soft(z: float, t: float) -> float:
    return np.sign(z) * max(abs(z) - t, 0.0)


def fit_elastic_net(stats: Stats, alpha: float, l1_ratio: float = 0.5, max_iter: int = 1000,
                    tol: float = 1e-4) -> LinearModel:
    """Minimise RSS/(2n) + alpha·rho·‖w‖₁ + alpha·(1 − rho)·‖w‖²/2 (rho = l1_ratio).

    Coordinate descent from w = 0 stops when a full pass moves the weights by
    less than ``tol`` in L1 norm, or after ``max_iter`` passes; the active set
    it found is then solved exactly and kept when it satisfies the optimality
    conditions. If it does not, descent goes on with a tighter tolerance.
    """
    mx, my, sxx, sxy, _ = stats.centered()
    n, p = stats.n, stats.p
    l1, l2 = n * alpha * l1_ratio, n * alpha * (1.0 - l1_ratio)
    diag = np.diag(sxx).copy()
    w = np.zeros(p)
    g = sxy.copy()  # sxy − sxx·w

    def sweeps(limit: int, eps: float) -> int:
        nonlocal w, g
        for it in range(limit):
            moved = 0.0
            for j in range(p):
                if diag[j] <= 0:
                    continue
                rho = g[j] + diag[j] * w[j]
                new = _soft(rho, l1) / (diag[j] + l2)
                d = new - w[j]
                if d != 0.0:
                    g -= sxx[:, j] * d
                    w[j] = new
                    moved += abs(d)
            if moved < eps:
                return it + 1
        return limit

    done = sweeps(max_iter, tol)
    for _ in range(4):
        polished = _active_set_solve(sxx, sxy, w, l1, l2)
        if polished is not None:
            w = polished
            break
        done += sweeps(max_iter, tol * 1e-4)
        g = sxy - sxx @ w
    w = np.where(np.abs(w) < 1e-15, 0.0, w)
    family = "lasso" if l1_ratio == 1.0 else "elastic_net"
    return LinearModel(w, float(my - mx @ w), family, {"alpha": alpha, "l1_ratio": l1_ratio}, done)


def _active_set_solve(sxx, sxy, w, l1, l2):
    """Exact minimiser on the support and signs of ``w``, if it is optimal."""
    active = np.flatnonzero(w != 0)
    out = np.zeros_like(w)
    if len(active):
        s = np.sign(w[active])
        a = sxx[np.ix_(active, active)] + l2 * np.eye(len(active))
        rhs = sxy[active] - l1 * s
        try:
            sol = np.linalg.solve(a, rhs)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(sol) != s):
            return None
        out[active] = sol
    grad = sxy - sxx @ out - l2 * out
    inactive = np.setdiff1d(np.arange(len(w)), active)
    if len(inactive) and np.any(np.abs(grad[inactive]) > l1 * (1 + 1e-9) + 1e-9):
        return None
    return out


def fit_lasso(stats: Stats, alpha: float, max_iter: int = 1000, tol: float = 1e-4) -> LinearModel:
    return fit_elastic_net(stats, alpha, 1.0, max_iter, tol)


def ridge_equivalent_of_sgd(stats: Stats, alpha: float) -> LinearModel:
    """Exact minimiser of mean (y − x·w − b)²/2 + alpha·‖w‖²/2: ridge with alpha·n."""
    m = fit_ridge(stats, alpha * stats.n)
    m.family = "sgd_ref"
    return m


def _partial_errors(weights: np.ndarray, intercepts: np.ndarray, key_cols: Sequence[str]):
    def run(batches):
        import pandas as pd
        import pyarrow as pa
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            feats = batch.column("features")
            p = len(feats[0].as_py())
            x = np.asarray(feats.flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(-1, p)
            y = np.asarray(batch.column("label").to_numpy(zero_copy_only=False), dtype=float)
            err = y[:, None] - (x @ weights + intercepts)       # rows × models
            if key_cols:
                frame = pd.DataFrame({k: batch.column(k).to_pandas() for k in key_cols})
                idx = frame.groupby(list(key_cols), dropna=False, sort=False).indices
                parts = [((k,) if len(key_cols) == 1 else tuple(k), ix) for k, ix in idx.items()]
            else:
                parts = [((), slice(None))]
            for k, ix in parts:
                e, yy = err[ix], y[ix]
                v = np.concatenate([[len(yy), yy.sum(), yy @ yy], (e * e).sum(axis=0), np.abs(e).sum(axis=0)])
                acc[k] = acc[k] + v if k in acc else v
        if acc:
            cols = {kc: [None if (isinstance(k[i], float) and np.isnan(k[i])) else k[i] for k in acc]
                    for i, kc in enumerate(key_cols)}
            cols["partial"] = [v.tolist() for v in acc.values()]
            yield pa.RecordBatch.from_pydict(cols)
    return run


def metrics(df: DataFrame, models: dict[str, LinearModel], by: Sequence[str] = (),
            label: str = "label") -> DataFrame:
    """RMSE, MAE and R² of several models in one pass over the rows.

    Each task scores every model at once as one matrix product on its Arrow
    batches and emits per-group partial sums (rows, Σy, Σy², Σe², Σ|e| per
    model), which a JVM aggregate adds up. R² uses each group's own mean
    label and is NULL when the labels are constant. Output: *by, model, n,
    rmse, mae, r2.
    """
    spark = df.sparkSession
    by = list(by)
    names = list(models)
    weights = np.column_stack([models[n].coef for n in names]) if names else np.zeros((0, 0))
    intercepts = np.array([models[n].intercept for n in names], dtype=float)
    rows = df.select(*by, "features", F.col(label).alias("label"))
    schema = ", ".join([f"`{c}` {t}" for c, t in df.select(*by).dtypes] + ["partial array<double>"])
    partial = rows.mapInArrow(_partial_errors(weights, intercepts, by), schema)
    summed = partial.groupBy(*by).agg(Summarizer.sum(array_to_vector("partial")).alias("s")).collect()
    out = []
    k = len(names)
    for r in summed:
        v = r.s.toArray()
        n, sy, syy = v[0], v[1], v[2]
        sse, sae = v[3:3 + k], v[3 + k:3 + 2 * k]
        var = syy / n - (sy / n) ** 2
        for i, name in enumerate(names):
            r2 = 1.0 - (sse[i] / n) / var if var > 1e-12 * max(1.0, syy / n) else None
            out.append((*[r[c] for c in by], name, int(n), float(np.sqrt(sse[i] / n)), float(sae[i] / n),
                        None if r2 is None else float(r2)))
    types = dict(df.select(*by).dtypes)
    return spark.createDataFrame(out, ", ".join([f"`{c}` {types[c]}" for c in by]
                                                + ["model string", "n bigint", "rmse double", "mae double",
                                                   "r2 double"]))


def coefficient_rows(model: LinearModel, names: Sequence[str]) -> list[tuple]:
    """(feature, position, coefficient) rows, the intercept last at position −1."""
    rows = [(n, i, float(c)) for i, (n, c) in enumerate(zip(names, model.coef))]
    return rows + [("(intercept)", -1, float(model.intercept))]
