"""Stochastic gradient descent for linear regression, in mini-batches of hashed rows.

A seeded hash deals every training row to one of ``BUCKETS`` buckets, and one pass
gathers each bucket's sufficient statistics. The gradient of a bucket's mean squared
error follows from its statistics alone, so the steps of all epochs, grid points and
folds are taken on the driver from a table of fixed size, whatever the number of rows.

An epoch visits the buckets in a seeded random order with a constant step, and its
model is the average of its iterates (Polyak and Juditsky, 1992), which removes most of
the noise that a constant step leaves. Losses are exact, from the same statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, functions as F

from tripwright.operators.frame import row_hash_unit
from tripwright.operators.linear import LinearModel, Stats, gather_stats

# Mini-batches of an epoch.
BUCKETS = 512
HOLDOUT = -1


@dataclass
class SgdFit:
    """One fit's settings and state."""
    learning_rate: float
    alpha: float
    folds: frozenset | None = None  # training folds (None: all rows)
    best_loss: float = math.inf
    best_w: np.ndarray | None = None
    best_b: float = 0.0
    patience_loss: float = math.inf
    no_improve: int = 0
    epochs: int = 0
    done: bool = False
    failed: bool = False
    history: list = field(default_factory=list)

    def record(self, w: np.ndarray, b: float, train: Stats, holdout: Stats | None, tol: float,
               patience: int) -> None:
        """Take note of an epoch's model and decide whether to go on."""
        self.epochs += 1
        train_mse = train.sse(w, b) / train.n
        hold_mse = holdout.sse(w, b) / holdout.n if holdout else train_mse
        self.history.append((self.epochs, train_mse, hold_mse))
        if not (math.isfinite(train_mse) and math.isfinite(hold_mse)):
            self.failed = self.done = True
            return
        if hold_mse < self.best_loss:
            self.best_loss, self.best_w, self.best_b = hold_mse, w, b
        if hold_mse < self.patience_loss - tol:
            self.patience_loss, self.no_improve = hold_mse, 0
        else:
            self.no_improve += 1
            self.done = holdout is not None and self.no_improve >= patience


def holdout_flag(df: DataFrame, columns: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Mark a seeded ``fraction`` of rows as holdout by a hash of their values."""
    return df.withColumn("_holdout", row_hash_unit([F.col(c) for c in columns], seed + 7919) < fraction)


def descend(fit: SgdFit, batches: list[Stats], holdout: Stats | None, max_iter: int, tol: float,
            patience: int, seed: int) -> None:
    """Run one fit to its end over the statistics of its mini-batches.

    A bucket's step is scaled by its share of an average bucket's rows, so rows
    weigh the same wherever the hash puts them.
    """
    train = sum(batches[1:], batches[0])
    mean_rows = train.n / len(batches)
    # Means with a column of ones: one matrix gives the gradients of weights and intercept.
    curves = np.array([np.block([[s.xtx, s.sx[:, None]], [s.sx[None, :], np.array([[s.n]])]]) for s in batches]) / mean_rows
    slopes = np.array([np.append(s.xty, s.sy) for s in batches]) / mean_rows
    decay = np.append(np.full(train.p, fit.learning_rate * fit.alpha), 0.0)
    steps = np.eye(train.p + 1) - fit.learning_rate * curves - np.diag(decay)
    pulls = fit.learning_rate * slopes
    weights = np.zeros(train.p + 1)
    rng = np.random.default_rng(seed)
    averages: list[np.ndarray] = []
    while not fit.done and fit.epochs < max_iter:
        total = np.zeros_like(weights)
        for i in rng.permutation(len(batches)):
            weights = steps[i] @ weights + pulls[i]
            total += weights
        averages.append(total / len(batches))
        # The last quarter of the epochs is averaged, which drops the way there.
        average = np.mean(averages[3 * len(averages) // 4:], axis=0)
        fit.record(average[:-1], float(average[-1]), train, holdout, tol, patience)


def fit_sgd_many(train: DataFrame, fits: list[SgdFit], id_columns: Sequence[str], max_iter: int = 1000,
                 tol: float = 1e-4, early_stopping: bool = True, validation_fraction: float = 0.1,
                 n_iter_no_change: int = 10, seed: int = 42, fold_col: str | None = None) -> list[SgdFit]:
    """Run several SGD fits over ``train`` (features, label[, fold]) from one pass.

    With early stopping, a seeded ``validation_fraction`` of the rows (by a
    hash of ``id_columns``) is held out; a fit stops after
    ``n_iter_no_change`` epochs without its holdout loss improving by more
    than ``tol`` and keeps the model of its best holdout epoch, also when
    ``max_iter`` is reached. A fit whose loss turns non-finite, or that has no
    rows, is marked failed. The result is the same for any partitioning, up to
    rounding.
    """
    cols = ["features", "label"] + ([fold_col] if fold_col else [])
    data = holdout_flag(train.select(*cols, *[c for c in id_columns if c not in cols]), id_columns,
                        validation_fraction if early_stopping else 0.0, seed)
    bucket = F.floor(row_hash_unit([F.col(c) for c in id_columns], seed) * BUCKETS).cast("int")
    data = data.withColumn("_bucket", F.when(F.col("_holdout"), HOLDOUT).otherwise(bucket))
    stats = gather_stats(data, ["_bucket"] + ([fold_col] if fold_col else []))
    for fit in fits:
        batches: dict[int, Stats] = {}
        for key, part in sorted(stats.items()):
            if fit.folds is None or key[1] in fit.folds:
                batches[key[0]] = batches[key[0]] + part if key[0] in batches else part
        holdout = batches.pop(HOLDOUT, None)
        if batches:
            descend(fit, list(batches.values()), holdout, max_iter, tol, n_iter_no_change, seed)
        else:
            fit.failed = fit.done = True
    return fits


def to_model(f: SgdFit) -> LinearModel:
    """The model of the best holdout epoch."""
    if f.failed:
        raise FloatingPointError("SGD loss became non-finite")
    return LinearModel(f.best_w.copy(), float(f.best_b), "sgd",
                       {"learning_rate": f.learning_rate, "alpha": f.alpha}, f.epochs)
