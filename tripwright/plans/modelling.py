"""The modelling stage: frame, splits, features, tuning, selection and test.

Rows stay on executors throughout. The splits are checkpointed once to the
shared folder (cutting the long lineage back to the raw files); features are
column expressions; every solver works from sufficient statistics gathered in
one pass; scoring many models is one aggregation.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripwright import schemas as S
from tripwright.operators import frame as FR
from tripwright.operators import linear as L
from tripwright.operators import sgd as G
from tripwright.operators.features import FeatureModel, fit_features
from tripwright.plans import inputs
from tripwright.session import ensure_checkpoint_dir, narrow_file_splits

# Grids of the searches, in grid order.
RIDGE_GRID = [0.01, 0.1, 1.0, 10.0, 100.0]
LASSO_GRID = [0.01, 0.1, 1.0, 10.0]
ELASTIC_NET_GRID = [(a, r) for a in (0.1, 1.0, 10.0) for r in (0.3, 0.5, 0.7)]
SGD_GRID = [(lr, a) for lr in (0.001, 0.01) for a in (0.0001, 0.001, 0.01)]
SGD_SEARCH_EPOCHS = 500
SGD_SEARCH_PATIENCE = 20

# Month blocks of the three cross-validation folds.
FOLD_MONTHS = {0: (1, 2, 3, 4), 1: (5, 6, 7, 8), 2: (9, 10, 11, 12)}


def frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column modelling frame of the wide table."""
    return FR.select_training_rows(inputs.obt(spark, data_dir))


def splits(spark: SparkSession, data_dir: str, checkpoint: bool = True) -> DataFrame:
    """Train, validation and test, deduplicated within each split."""
    out = FR.dedup_splits(FR.split_by_year(frame(spark, data_dir)))
    if checkpoint:
        ensure_checkpoint_dir(spark)
        with narrow_file_splits(spark):
            out = out.checkpoint(eager=True)
    return out


def fold_of(month) -> F.Column:
    expr = None
    for k, months in FOLD_MONTHS.items():
        expr = F.when(month.isin(*months), F.lit(k)) if expr is None else expr.when(month.isin(*months), F.lit(k))
    return expr


@dataclass
class Workspace:
    """The fitted features and statistics one modelling run shares."""
    spark: SparkSession
    splits: DataFrame
    model: FeatureModel
    fm: DataFrame
    stats: dict
    names: list
    cache: dict = field(default_factory=dict)

    def split_stats(self, split: str) -> L.Stats:
        acc = None
        for (s, _), st in self.stats.items():
            if s == split:
                acc = st if acc is None else acc + st
        return acc

    def fold_stats(self, fold: int) -> L.Stats:
        return self.stats[("train", fold)]

    def rows(self, split: str) -> DataFrame:
        return self.fm.where(F.col("split") == split)


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return workspace_from_splits(spark, splits(spark, data_dir))


def workspace_from_splits(spark: SparkSession, sp: DataFrame) -> Workspace:
    """Fit the features on the train split and gather per-(split, fold) statistics."""
    model = fit_features(sp.where(F.col("split") == "train"))
    fm = model.transform(sp).withColumn("fold", fold_of(F.col("month")))
    stats = L.gather_stats(fm, ["split", "fold"])
    return Workspace(spark, sp, model, fm, stats, model.feature_names)


def coefficients_frame(spark: SparkSession, model: L.LinearModel, names) -> DataFrame:
    return spark.createDataFrame(L.coefficient_rows(model, names), "feature string, position int, coefficient double")


def baseline_model(ws: Workspace) -> L.LinearModel:
    tr = ws.split_stats("train")
    return L.LinearModel(np.zeros(len(ws.names)), tr.sy / tr.n, "baseline", {})


# --- single fits ------------------------------------------------------------

def fit_sgd_default(ws: Workspace, train: str = "train", learning_rate: float = 0.01, alpha: float = 1e-4,
                    max_iter: int = 1000, n_iter_no_change: int = 10, extra: DataFrame | None = None):
    rows = ws.rows(train) if extra is None else extra
    fit = G.SgdFit(learning_rate, alpha)
    G.fit_sgd_many(rows, [fit], S.FRAME_NAMES + ["split"], max_iter=max_iter,
                   n_iter_no_change=n_iter_no_change)
    return fit


# --- searches ---------------------------------------------------------------

def _validation_metrics(ws: Workspace, models: dict) -> dict:
    rows = L.metrics(ws.rows("validation"), models).collect()
    return {r.model: r for r in rows}


def _close(a: float, b: float, rel: float) -> bool:
    return abs(a - b) <= rel * max(abs(a), abs(b))


def _argmin_first(values, rel: float) -> int | None:
    """Index of the lowest value; values within ``rel`` of it go to the earliest."""
    finite = [v for v in values if v is not None and math.isfinite(v)]
    if not finite:
        return None
    lo = min(finite)
    for i, v in enumerate(values):
        if v is not None and math.isfinite(v) and _close(v, lo, rel):
            return i
    return None


def holdout_search(ws: Workspace, family: str) -> list[dict]:
    """Fit each grid point on train, score on validation; one row per point."""
    key = ("holdout", family)
    if key in ws.cache:
        return ws.cache[key]
    tr = ws.split_stats("train")
    points, models, seconds = [], {}, []
    if family == "ridge":
        grid = [{"alpha": a} for a in RIDGE_GRID]
        for i, g in enumerate(grid):
            t = time.perf_counter()
            models[str(i)] = L.fit_ridge(tr, g["alpha"])
            seconds.append(time.perf_counter() - t)
    elif family == "lasso":
        grid = [{"alpha": a} for a in LASSO_GRID]
        for i, g in enumerate(grid):
            t = time.perf_counter()
            models[str(i)] = L.fit_lasso(tr, g["alpha"])
            seconds.append(time.perf_counter() - t)
    elif family == "elastic_net":
        grid = [{"alpha": a, "l1_ratio": r} for a, r in ELASTIC_NET_GRID]
        for i, g in enumerate(grid):
            t = time.perf_counter()
            models[str(i)] = L.fit_elastic_net(tr, g["alpha"], g["l1_ratio"])
            seconds.append(time.perf_counter() - t)
    elif family == "sgd":
        grid = [{"learning_rate": lr, "alpha": a} for lr, a in SGD_GRID]
        fits = [G.SgdFit(g["learning_rate"], g["alpha"]) for g in grid]
        t = time.perf_counter()
        G.fit_sgd_many(ws.rows("train"), fits, S.FRAME_NAMES + ["split"], max_iter=SGD_SEARCH_EPOCHS,
                       n_iter_no_change=SGD_SEARCH_PATIENCE)
        elapsed = (time.perf_counter() - t) / len(fits)
        for i, f in enumerate(fits):
            seconds.append(elapsed)
            if not f.failed:
                models[str(i)] = G.to_model(f)
        ws.cache[("sgd_fits", "holdout")] = fits
        for g, f in zip(grid, fits):
            # The same fit on the same rows is reused by the cross-validated refit.
            ws.cache[("sgd_train_fit", g["learning_rate"], g["alpha"])] = f
    else:
        raise ValueError(family)
    scored = _validation_metrics(ws, models) if models else {}
    rmses = [scored[str(i)].rmse if str(i) in scored else None for i in range(len(grid))]
    rel = 1e-9 if family == "ridge" else 1e-6
    best = _argmin_first(rmses, rel)
    for i, g in enumerate(grid):
        m = models.get(str(i))
        r = scored.get(str(i))
        points.append({"grid_index": i, **g, "model": m, "rmse": r.rmse if r else None,
                       "mae": r.mae if r else None, "r2": r.r2 if r else None,
                       "n_nonzero": m.n_nonzero() if m else None, "is_best": i == best,
                       "fit_seconds": seconds[i], "epochs": m.epochs if m else
                       (ws.cache.get(("sgd_fits", "holdout"))[i].epochs if family == "sgd" else None)})
    ws.cache[key] = points
    return points


def best_point(points: list[dict]) -> dict:
    return next(p for p in points if p["is_best"])


def _fit_family(stats: L.Stats, family: str, g: dict) -> L.LinearModel:
    if family == "ridge":
        return L.fit_ridge(stats, g["alpha"])
    if family == "lasso":
        return L.fit_lasso(stats, g["alpha"])
    if family == "elastic_net":
        return L.fit_elastic_net(stats, g["alpha"], g["l1_ratio"])
    raise ValueError(family)


def cv_search(ws: Workspace) -> list[dict]:
    """Three-fold search over all four grids; each family's winner refitted on train.

    Folds without rows are left out; with fewer than two there is nothing to compare, and no winner.
    """
    if "cv" in ws.cache:
        return ws.cache["cv"]
    folds = [k for k in sorted(FOLD_MONTHS) if ("train", k) in ws.stats]
    folds = folds if len(folds) > 1 else []
    tr = ws.split_stats("train")
    grids = {"ridge": [{"alpha": a} for a in RIDGE_GRID], "lasso": [{"alpha": a} for a in LASSO_GRID],
             "elastic_net": [{"alpha": a, "l1_ratio": r} for a, r in ELASTIC_NET_GRID],
             "sgd": [{"learning_rate": lr, "alpha": a} for lr, a in SGD_GRID]}
    rows = []
    winners = {}
    for family, grid in grids.items():
        cv = []
        if not folds:
            cv = [None] * len(grid)
        elif family == "sgd":
            fits = [G.SgdFit(g["learning_rate"], g["alpha"], frozenset(f for f in folds if f != k))
                    for g in grid for k in folds]
            G.fit_sgd_many(ws.rows("train"), fits, S.FRAME_NAMES + ["split"], max_iter=SGD_SEARCH_EPOCHS,
                           n_iter_no_change=SGD_SEARCH_PATIENCE, fold_col="fold")
            for gi, _ in enumerate(grid):
                errs = []
                for ki, k in enumerate(folds):
                    f = fits[gi * len(folds) + ki]
                    held = ws.fold_stats(k)
                    if f.failed:
                        errs.append(None)
                        continue
                    errs.append(math.sqrt(held.sse(f.best_w, f.best_b) / held.n))
                cv.append(None if any(e is None for e in errs) else float(np.mean(errs)))
        else:
            for g in grid:
                errs = []
                for k in folds:
                    held = ws.fold_stats(k)
                    m = _fit_family(tr - held, family, g)
                    errs.append(math.sqrt(held.sse(m.coef, m.intercept) / held.n))
                cv.append(float(np.mean(errs)))
        best = _argmin_first(cv, 1e-6)
        for i, g in enumerate(grid):
            rows.append({"family": family, "grid_index": i, "alpha": g.get("alpha"),
                         "l1_ratio": g.get("l1_ratio"), "learning_rate": g.get("learning_rate"),
                         "cv_rmse": cv[i], "is_best": i == best, "val_rmse": None})
        if best is not None:
            g = grid[best]
            if family == "sgd":
                fit = ws.cache.get(("sgd_train_fit", g["learning_rate"], g["alpha"]))
                if fit is None:
                    fit = fit_sgd_default(ws, learning_rate=g["learning_rate"], alpha=g["alpha"],
                                          max_iter=SGD_SEARCH_EPOCHS, n_iter_no_change=SGD_SEARCH_PATIENCE)
                winners[family] = (G.to_model(fit) if not fit.failed else None, g)
            else:
                winners[family] = (_fit_family(tr, family, g), g)
    models = {f: m for f, (m, _) in winners.items() if m is not None}
    scored = _validation_metrics(ws, models) if models else {}
    for r in rows:
        if r["is_best"] and r["family"] in scored:
            r["val_rmse"] = scored[r["family"]].rmse
    ws.cache["cv"] = rows
    ws.cache["cv_winners"] = winners
    return rows


def params_text(family: str, g: dict) -> str:
    def num(v):
        return f"{v:g}"
    if family == "baseline":
        return ""
    if family in ("ridge", "lasso"):
        return f"alpha={num(g['alpha'])}"
    if family == "elastic_net":
        return f"alpha={num(g['alpha'])},l1_ratio={num(g['l1_ratio'])}"
    return f"learning_rate={num(g['learning_rate'])},alpha={num(g['alpha'])}"


def tuned_models(ws: Workspace) -> dict:
    """The eight tuned models: {name: (family, params, model)}."""
    out = {}
    for family in ("ridge", "lasso", "elastic_net", "sgd"):
        bp = best_point(holdout_search(ws, family)) if any(p["is_best"] for p in holdout_search(ws, family)) else None
        if bp is not None and bp["model"] is not None:
            g = {k: bp[k] for k in ("alpha", "l1_ratio", "learning_rate") if k in bp}
            out[family] = (family, g, bp["model"])
    cv_search(ws)
    for family, (m, g) in ws.cache["cv_winners"].items():
        if m is not None:
            out[f"{family}_cv"] = (family, g, m)
    return out


def leaderboard(ws: Workspace) -> list[dict]:
    if "leaderboard" in ws.cache:
        return ws.cache["leaderboard"]
    tuned = tuned_models(ws)
    models = {"baseline": baseline_model(ws), **{k: v[2] for k, v in tuned.items()}}
    scored = _validation_metrics(ws, models)
    rows = []
    for name, m in models.items():
        family, g = ("baseline", {}) if name == "baseline" else tuned[name][:2]
        r = scored[name]
        rows.append({"model": name, "family": family, "grid": g, "params": params_text(family, g),
                     "rmse": r.rmse, "mae": r.mae, "r2": r.r2,
                     "n_nonzero": 0 if name == "baseline" else m.n_nonzero(), "fitted": m})
    ordered = sorted(rows, key=lambda r: (r["rmse"], r["model"]))
    # rmse values within 1e-9 relative of a group's first are tied; ties go by name.
    group, first = 0, None
    for r in ordered:
        if first is not None and not _close(r["rmse"], first, 1e-9):
            group += 1
            first = r["rmse"]
        if first is None:
            first = r["rmse"]
        r["_group"] = group
    rank_order = sorted(ordered, key=lambda r: (r["_group"], r["model"]))
    for i, r in enumerate(rank_order):
        r["rank"] = i + 1
    ws.cache["leaderboard"] = rank_order
    return rank_order


def select_best(ws: Workspace) -> dict:
    rows = [r for r in leaderboard(ws) if r["model"] != "baseline"]
    lo = min(r["rmse"] for r in rows)
    tied = sorted([r for r in rows if _close(r["rmse"], lo, 1e-6)], key=lambda r: r["model"])
    best = tied[0]
    base = next(r for r in leaderboard(ws) if r["model"] == "baseline")
    return {**best, "beats_baseline": best["rmse"] < base["rmse"]}


def refit(ws: Workspace, choice: dict) -> L.LinearModel:
    """Refit the chosen family and parameters on train and validation together."""
    family, g = choice["family"], choice["grid"]
    both = ws.split_stats("train") + ws.split_stats("validation")
    if family == "sgd":
        rows = ws.fm.where(F.col("split").isin("train", "validation"))
        # Both SGD searches ran with their own epochs and patience; the refit keeps them.
        fit = fit_sgd_default(ws, extra=rows, learning_rate=g["learning_rate"], alpha=g["alpha"],
                              max_iter=SGD_SEARCH_EPOCHS, n_iter_no_change=SGD_SEARCH_PATIENCE)
        return G.to_model(fit)
    return _fit_family(both, family, g)
