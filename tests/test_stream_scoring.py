"""Scoring of monthly files made up here, with a model trained on the small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripwright.plans import modelling as M
from tripwright.streaming import scoring


@pytest.fixture(scope="module")
def workspace(spark, sf_small):
    return M.workspace(spark, sf_small)


def test_ridge_of_both_years_equals_numpy(workspace):
    rows = workspace.fm.where(F.col("split") != "test").select("features", "label").collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    centred = x - x.mean(0)
    exact = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    model = scoring.train_for_scoring(workspace)
    assert np.allclose(x @ model.coef + model.intercept, centred @ exact + y.mean(), rtol=1e-6)
