"""Features, searches, selection and the final test, against models written out with NumPy."""

import numpy as np
import pytest

from tests.numpy_models import design, elastic_net, ridge, rmse, texts_of
from tripwright import schemas as S
from tripwright.plans import model_queries as MQ
from tripwright.plans import modelling as M
from tripwright.plans import splits_store as ST

FOLDS = [(1, 2, 3, 4), (5, 6, 7, 8), (9, 10, 11, 12)]


@pytest.fixture(scope="module")
def job(spark, sf_small):
    """Runs a job; all share one search, which takes most of the time."""
    ws = M.workspace(spark, sf_small)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(M, "workspace", lambda *_: ws)
        patch.setattr(M, "workspace_from_splits", lambda *_: ws)
        yield lambda query: query(spark, sf_small).collect()


@pytest.fixture(scope="module")
def data(spark, sf_small):
    """Features and targets of each split, and the rows they come from."""
    rows = M.splits(spark, sf_small).toPandas()
    train = rows[rows.split == "train"]
    return {split: (design(train, part), part.total_amount.to_numpy(), part) for split, part in rows.groupby("split")}


def fit(family, x, y, alpha, l1_ratio=None):
    return ridge(x, y, alpha) if family == "ridge" else elastic_net(x, y, alpha, 1.0 if l1_ratio is None else l1_ratio)


def chosen(params):
    return {name: float(value) for name, value in (part.split("=") for part in params.split(","))}


def test_feature_matrix(spark, sf_small):
    found = MQ.feature_matrix(spark, sf_small).toPandas()
    expected = design(found[found.split == "train"], found)
    assert np.allclose(np.stack(found.features), expected, rtol=1e-9, atol=1e-9)
    assert (found.label == found.total_amount).all()


def test_one_hot_encode(job, data):
    found = {r.feature: tuple(r)[1:] for r in job(MQ.one_hot_encode)}
    texts = {split: texts_of(data["train"][2], part) for split, (_, _, part) in data.items()}
    expected, position = {}, len(S.NUMERIC_FEATURES)
    for c in S.CATEGORICAL_FEATURES:
        for value in sorted(set(texts["train"][c][0]), key=str.encode):
            counts = [int((texts[split][c][1] == value).sum()) for split in ("train", "validation", "test")]
            expected[f"{c}={value}"] = (c, value, position, *counts)
            position += 1
    assert found == expected


def test_default_ridge(job, data):
    model = ridge(*data["train"][:2], 1.0)
    for r in job(MQ.regression_metrics):
        x, y, _ = data[r.split]
        errors = y - x @ model[0] - model[1]
        assert r.n == len(y)
        assert (r.rmse, r.mae, r.r2) == pytest.approx((rmse(x, y, model), np.abs(errors).mean(), 1 - (errors**2).sum() / ((y - y.mean())**2).sum()), rel=1e-6)
    x, y, _ = data["test"]
    found = sorted((r.total_amount, r.prediction) for r in job(MQ.predict_total_amount))
    assert np.allclose(found, sorted(zip(y, x @ model[0] + model[1])), rtol=1e-6, atol=1e-6)


def test_cross_validated_search(job, data):
    x, y, rows = data["train"]
    found = job(MQ.cv_grid_search)
    assert len(found) == 24
    for r in found:
        if r.family != "sgd":
            errors = []
            for months in FOLDS:
                held = rows.month.isin(months).to_numpy()
                errors.append(rmse(x[held], y[held], fit(r.family, x[~held], y[~held], r.alpha, r.l1_ratio)))
            assert r.cv_rmse == pytest.approx(np.mean(errors), rel=1e-4), r
    for family in ("ridge", "lasso", "elastic_net", "sgd"):
        points = sorted((r for r in found if r.family == family), key=lambda r: r.grid_index)
        best = [r for r in points if r.is_best]
        assert best == [next(r for r in points if r.cv_rmse <= min(p.cv_rmse for p in points) * (1 + 1e-6))]
        assert [r.val_rmse for r in points if not r.is_best] == [None] * (len(points) - 1)
        if family != "sgd":
            assert best[0].val_rmse == pytest.approx(rmse(*data["validation"][:2], fit(family, x, y, best[0].alpha, best[0].l1_ratio)), rel=1e-4)


def test_leaderboard_and_selection(job, data):
    board = {r.model: r for r in job(MQ.model_leaderboard)}
    assert set(board) == {"baseline", *(f + s for f in ("ridge", "lasso", "elastic_net", "sgd") for s in ("", "_cv"))}
    assert [r.model for r in sorted(board.values(), key=lambda r: r["rank"])] == [
        r.model for r in sorted(board.values(), key=lambda r: (round(r.rmse, 9), r.model))]
    x, y, _ = data["validation"]
    assert board["baseline"].rmse == pytest.approx(np.sqrt(np.mean((y - data["train"][1].mean())**2)))
    assert (board["baseline"].params, board["baseline"].n_nonzero) == ("", 0)
    for family, grid in (("ridge", M.RIDGE_GRID), ("lasso", M.LASSO_GRID)):
        errors = [rmse(x, y, fit(family, *data["train"][:2], alpha)) for alpha in grid]
        assert board[family].rmse == pytest.approx(min(errors), rel=1e-4)
        assert chosen(board[family].params) == {"alpha": grid[int(np.argmin(errors))]}
    [best] = job(MQ.select_best_model)
    others = [r for r in board.values() if r.model != "baseline"]
    assert best.rmse == min(r.rmse for r in others) and best.params == board[best.model].params
    assert best.beats_baseline == (best.rmse < board["baseline"].rmse)


def test_coefficient_reports(job, data):
    x, y, _ = data["train"]
    board = {r.model: r for r in job(MQ.model_leaderboard)}
    for r in job(MQ.coefficient_sparsity):
        assert (r.n_coefficients, r.n_zero) == (x.shape[1], x.shape[1] - board[r.model].n_nonzero)
        assert r.pct_zero == pytest.approx(100 * r.n_zero / x.shape[1])
    top = job(MQ.top_coefficients)
    largest = sorted(np.abs(ridge(x, y, chosen(board["ridge"].params)["alpha"])[0]))[::-1][:20]
    found = sorted((r for r in top if r.model == "ridge"), key=lambda r: r["rank"])
    assert [r.abs_coefficient for r in found] == pytest.approx(largest, rel=1e-4)
    assert all(abs(r.coefficient) == r.abs_coefficient for r in top) and len(top) == 40
    path = job(MQ.lasso_path)
    for alpha in M.LASSO_GRID:
        own = [r.coefficient for r in path if r.alpha == alpha and r.feature != "(intercept)"]
        best = elastic_net(x, y, alpha)[0]
        costs = [np.var(y - x @ w) / 2 + alpha * np.abs(w).sum() for w in (np.array(own), best)]
        assert costs[0] <= costs[1] * (1 + 1e-6)
    assert all(r.is_zero == (abs(r.coefficient) < 1e-10) for r in path)


def test_final_test_and_errors_by_group(job, data):
    [best] = job(MQ.select_best_model)
    refit = {r.position: r.coefficient for r in job(MQ.refit_best_model)}
    model = np.array([refit[i] for i in range(len(refit) - 1)]), refit[-1]
    x, y = (np.concatenate([data["train"][i], data["validation"][i]]) for i in (0, 1))
    family = best.model.removesuffix("_cv")
    if family != "sgd":
        assert rmse(x, y, model) == pytest.approx(rmse(x, y, fit(family, x, y, **chosen(best.params))), rel=1e-5)
    x, y, _ = data["test"]
    report = {r.model: r for r in job(MQ.test_holdout_report)}
    mean = np.zeros(x.shape[1]), data["train"][1].mean()
    assert report[best.model].rmse == pytest.approx(rmse(x, y, model)) and report["baseline"].rmse == pytest.approx(rmse(x, y, mean))
    assert report[best.model].rmse_improvement_pct == pytest.approx(100 * (1 - rmse(x, y, model) / rmse(x, y, mean)))
    assert report["baseline"].rmse_improvement_pct is None
    groups = job(MQ.service_split_errors)
    part = data["validation"][2]
    assert {(r.service_type, r.pu_borough): r.n for r in groups} == part.groupby(["service_type", "pu_borough"], dropna=False).size().to_dict()
    assert sum(r.n * r.rmse**2 for r in groups) / len(part) == pytest.approx(best.rmse**2)


def test_whole_run(job):
    run = {(r.section, r.model, r.metric): r.value for r in job(ST.train_and_evaluate)}
    for r in job(MQ.model_leaderboard):
        assert run["leaderboard", r.model, "rmse"] == r.rmse
    for r in job(MQ.test_holdout_report):
        assert run["test", r.model, "rmse"] == pytest.approx(r.rmse)
