import os

import numpy as np
import pytest

from tripwright.plans import modelling as M
from tripwright.plans.saved_search import complete_searches, search_name, with_saved_search


@pytest.fixture(scope="module")
def splits(spark, sf_small):
    return M.splits(spark, sf_small)


@pytest.fixture(autouse=True)
def short_searches(monkeypatch):
    monkeypatch.setattr(M, "SGD_GRID", [(0.01, 0.001)])
    monkeypatch.setattr(M, "SGD_SEARCH_EPOCHS", 20)


def test_one_search_serves_later_runs(spark, splits, tmp_path, monkeypatch):
    root = str(tmp_path)
    first = with_saved_search(M.workspace_from_splits(spark, splits), root)
    monkeypatch.setattr(M, "tuned_models", None)   # a second search would fail
    shuffled = splits.repartition(5)
    again = with_saved_search(M.workspace_from_splits(spark, shuffled), root)
    assert len(M.leaderboard(again)) == 9
    for a, b in zip(M.leaderboard(first), M.leaderboard(again)):
        for key in ("model", "family", "grid", "params", "rmse", "mae", "r2", "n_nonzero", "rank"):
            assert a[key] == b[key], key
        assert np.array_equal(a["fitted"].coef, b["fitted"].coef) and a["fitted"].intercept == b["fitted"].intercept
    a, b = M.select_best(first), M.select_best(again)
    assert (a["model"], a["beats_baseline"]) == (b["model"], b["beats_baseline"])
    assert np.allclose(M.refit(first, a).coef, M.refit(again, b).coef)
    with pytest.raises(TypeError):
        with_saved_search(M.workspace_from_splits(spark, splits.union(splits.limit(1))), root)


def test_other_grids_have_another_name(spark, splits, monkeypatch):
    ws = M.workspace_from_splits(spark, splits)
    name = search_name(ws)
    assert name == search_name(ws)
    monkeypatch.setattr(M, "RIDGE_GRID", [0.5])
    assert search_name(ws) != name


def test_stopped_writes_do_not_count(spark, tmp_path):
    folder = str(tmp_path)
    assert complete_searches(spark, f"{folder}/none") == []
    os.makedirs(f"{folder}/stopped/_temporary")
    assert complete_searches(spark, folder) == []
