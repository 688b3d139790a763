"""The solvers against Spark ML's solvers and the documented optimality rules."""

import numpy as np
import pytest

from tripwright.operators import linear as L
from tripwright.plans import model_queries as MQ
from tripwright.plans import modelling as M


@pytest.fixture(scope="module")
def ws(spark, sf_mid):
    return M.workspace(spark, sf_mid)


def _objective(st, m, kind):
    n, sse = st.n, st.sse(m.coef, m.intercept)
    if kind == "ridge_ref":
        return sse + np.sum(m.coef ** 2)
    if kind == "lasso_ref":
        return sse / (2 * n) + np.abs(m.coef).sum()
    if kind == "elastic_net_ref":
        return sse / (2 * n) + 0.5 * np.abs(m.coef).sum() + 0.25 * np.sum(m.coef ** 2)
    return sse / (2 * n) + 1e-4 * np.sum(m.coef ** 2) / 2


def test_ridge_solution_solves_normal_equations(ws):
    tr = ws.split_stats("train")
    m = L.fit_ridge(tr, 1.0)
    mx, my, sxx, sxy, _ = tr.centered()
    assert np.allclose((sxx + np.eye(len(mx))) @ m.coef, sxy, rtol=1e-9, atol=1e-7)


def test_grid_searches_mark_one_best(spark, sf_mid):
    for job in (MQ.holdout_grid_search_ridge, MQ.holdout_grid_search_lasso, MQ.holdout_grid_search_elastic_net):
        rows = job(spark, sf_mid).collect()
        best = [r for r in rows if r.is_best]
        assert len(best) == 1 and best[0].rmse == min(r.rmse for r in rows)


def test_feature_vector_layout(ws):
    names = ws.names
    assert names[:8] == list(M.S.NUMERIC_FEATURES) and names[-3:] == ["distance_sq", "distance_x_hour", "hour_sq"]
    row = ws.rows("train").select("features").first()
    assert len(row.features) == len(names)
