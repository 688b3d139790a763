"""The regressions written out with NumPy and pandas, to compare the jobs with."""

import numpy as np
import pandas as pd

from tripwright import schemas as S


def texts_of(train, rows):
    """Category texts of both frames by column: NULL is 'Unknown', rare zones are 'Other'."""
    def text(value):
        return value if isinstance(value, str) else "Unknown" if pd.isna(value) else str(int(value))

    texts = {c: (train[c].map(text), rows[c].map(text)) for c in S.CATEGORICAL_FEATURES}
    counts = texts["pu_zone"][0].value_counts()
    top = sorted(counts.index, key=lambda z: (-counts[z], z.encode()))[:20]
    texts["pu_zone"] = tuple(t.where(t.isin(top), "Other") for t in texts["pu_zone"])
    return texts


def design(train, rows):
    """Features of ``rows`` with everything fitted on ``train``, column by column."""
    x = {}
    for c in S.NUMERIC_FEATURES:
        std = train[c].std(ddof=0)
        x[c] = (rows[c] - train[c].mean()) / (std if std > 0 else 1.0)
    columns = [*x.values()]
    for known, text in texts_of(train, rows).values():
        columns += [(text == value).astype(float) for value in sorted(set(known), key=str.encode)]
    columns += [x["trip_distance"]**2, x["trip_distance"] * x["pickup_hour"], x["pickup_hour"]**2]
    return np.column_stack(columns)


def ridge(x, y, alpha):
    """Coefficients and intercept, by least squares over one extra row for each coefficient."""
    p = x.shape[1]
    rows = np.vstack([np.column_stack([x, np.ones(len(x))]), np.column_stack([np.sqrt(alpha) * np.eye(p), np.zeros(p)])])
    w = np.linalg.lstsq(rows, np.append(y, np.zeros(p)), rcond=None)[0]
    return w[:-1], w[-1]


def elastic_net(x, y, alpha, l1_ratio=1.0):
    """Coefficients and intercept: accelerated gradient steps with soft thresholds find the signs, then one exact solve."""
    mx, my, l1 = x.mean(axis=0), y.mean(), alpha * l1_ratio
    g, c = (x - mx).T @ (x - mx) / len(x) + alpha * (1 - l1_ratio) * np.eye(x.shape[1]), (x - mx).T @ (y - my) / len(x)
    step = 1 / np.linalg.eigvalsh(g)[-1]
    w = ahead = np.zeros(x.shape[1])
    t = 1.0
    for i in range(1, 600_001):
        moved = ahead - step * (g @ ahead - c)
        new = np.sign(moved) * np.maximum(0, np.abs(moved) - step * l1)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (before - 1) / t * (new - w)
        if np.dot(ahead - new, new - w) > 0:
            t, ahead = 1.0, new
        w = new
        if i % 2000 == 0:
            used, exact = w != 0, np.zeros(len(w))
            exact[used] = np.linalg.lstsq(g[np.ix_(used, used)], c[used] - l1 * np.sign(w[used]), rcond=None)[0]
            if (exact * w >= 0).all() and (np.abs(c - g @ exact) <= l1 * (1 + 1e-7)).all():
                w = exact
                break
    return w, my - mx @ w


def rmse(x, y, model):
    return float(np.sqrt(np.mean((y - x @ model[0] - model[1])**2)))
