"""Operator tests on small rows built here, with brute-force or closed-form answers."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripwright import schemas as S
from tripwright.operators import frame as FR
from tripwright.operators import linear as L
from tripwright.operators import sgd as G
from tripwright.operators.features import fit_features
from tripwright.operators.quantiles import box_stats, describe, exact_quantiles


def _xy(spark, xs, ys):
    rows = [([float(v) for v in (x if isinstance(x, (list, tuple)) else [x])], float(y)) for x, y in zip(xs, ys)]
    return spark.createDataFrame(rows, "features array<double>, label double")


def test_closed_form_fits(spark):
    st = L.gather_stats(_xy(spark, [1, 2, 3, 4], [3, 5, 7, 9]))[()]
    cases = [(L.fit_ridge(st, 0.0), 2.0, 1.0), (L.fit_ridge(st, 5.0), 1.0, 3.5),
             (L.fit_lasso(st, 0.5), 1.6, 2.0), (L.fit_lasso(st, 3.0), 0.0, 6.0),
             (L.fit_elastic_net(st, 1.0, 0.5), 8 / 7, 22 / 7)]
    for model, w, b in cases:
        assert model.coef[0] == pytest.approx(w, abs=1e-9)
        assert model.intercept == pytest.approx(b, abs=1e-9)


def test_mean_baseline_metrics(spark):
    df = _xy(spark, [1, 2, 3, 4], [3, 5, 7, 9])
    base = L.LinearModel(np.zeros(1), 6.0)
    r = L.metrics(df, {"baseline": base}).first()
    assert r.rmse == pytest.approx(math.sqrt(5))
    assert r.mae == pytest.approx(2.0)
    assert r.r2 == pytest.approx(0.0, abs=1e-12)


def _random_problem(spark, n=400, p=6, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    x[:, 1] = x[:, 0] * 0.8 + rng.normal(scale=0.3, size=n)  # correlated pair
    w = np.array([3.0, -2.0, 0.0, 0.5, 0.0, 1.0])[:p]
    y = x @ w + 4.0 + rng.normal(scale=0.5, size=n)
    return x, y, _xy(spark, x.tolist(), y.tolist())


def test_ridge_matches_numpy(spark):
    x, y, df = _random_problem(spark)
    st = L.gather_stats(df.repartition(5))[()]
    m = L.fit_ridge(st, 3.0)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 3.0 * np.eye(x.shape[1]), xc.T @ yc)
    assert np.allclose(m.coef, w, rtol=1e-8, atol=1e-10)
    assert m.intercept == pytest.approx(y.mean() - x.mean(0) @ w)


@pytest.mark.parametrize("alpha,rho", [(0.05, 1.0), (0.3, 1.0), (0.2, 0.5), (1.0, 0.3)])
def test_elastic_net_optimality(spark, alpha, rho):
    x, y, df = _random_problem(spark)
    st = L.gather_stats(df)[()]
    m = L.fit_elastic_net(st, alpha, rho)
    n = len(y)
    r = y - x @ m.coef - m.intercept
    grad = x.T @ r / n - alpha * (1 - rho) * m.coef  # = alpha*rho*sign(w) on the support
    for j, wj in enumerate(m.coef):
        if wj != 0:
            assert grad[j] == pytest.approx(alpha * rho * np.sign(wj), abs=1e-8)
        else:
            assert abs(grad[j]) <= alpha * rho + 1e-8
    assert abs(r.mean()) < 1e-9


def test_sgd_close_to_exact_minimiser(spark):
    x, y, df = _random_problem(spark, n=3000)
    df = df.withColumn("id", F.monotonically_increasing_id())
    fit = G.SgdFit(0.01, 1e-4)
    G.fit_sgd_many(df, [fit], ["id"], max_iter=200, n_iter_no_change=10)
    model = G.to_model(fit)
    st = L.gather_stats(df)[()]
    exact = L.ridge_equivalent_of_sgd(st, 1e-4)

    def rmse(m):
        return math.sqrt(np.mean((y - x @ m.coef - m.intercept) ** 2))
    assert rmse(model) <= 1.05 * rmse(exact)
    assert fit.epochs >= 1 and len(fit.history) == fit.epochs


def test_sgd_non_finite_fails(spark):
    x, y, df = _random_problem(spark, n=500)
    df = df.withColumn("id", F.monotonically_increasing_id())
    fit = G.SgdFit(5.0, 0.0)  # a step far too large for these rows
    G.fit_sgd_many(df, [fit], ["id"], max_iter=50)
    assert fit.failed
    with pytest.raises(FloatingPointError):
        G.to_model(fit)


@pytest.mark.parametrize("limit", [0, 10**9], ids=["sketch_and_bracket", "in_memory"])
def test_exact_quantiles_against_numpy(spark, limit):
    rng = np.random.default_rng(0)
    rows = [("hot", float(v)) for v in rng.normal(size=30000)]
    rows += [("ties", float(v)) for v in rng.integers(0, 3, size=5000)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 4.0), ("four", 1.0), ("four", 2.0), ("four", 4.0), ("four", 10.0)]
    rows += [("hot", None), ("four", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, in_memory_limit=limit).collect()}
    by = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            by.setdefault(g, []).append(v)
    for g, vals in by.items():
        want = np.quantile(np.array(vals), probs)
        for i, q in enumerate(want):
            assert getattr(got[g], f"q{i}") == pytest.approx(q, abs=1e-12), (g, probs[i])
        assert got[g].n == len(vals)
    assert got["four"].q2 == pytest.approx(3.0) and got["four"].q1 == pytest.approx(1.75)


def test_box_stats_constant_and_outliers(spark):
    rows = [("c", 5.0)] * 10 + [("o", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100]]
    b = {r.g: r for r in box_stats(spark.createDataFrame(rows, "g string, v double"), ["g"], "v",
                                   in_memory_limit=0).collect()}
    c = b["c"]
    assert (c.q1, c.median, c.q3, c.lower_whisker, c.upper_whisker) == (5.0, 5.0, 5.0, 5.0, 5.0)
    assert c.outliers_low == 0 and c.outliers_high == 0
    o = b["o"]
    assert o.upper_whisker == 8.0 and o.outliers_high == 1 and o.lower_whisker == 1.0


def _counted_reads(spark, df):
    """``df`` and a count of the rows that jobs read from it."""
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), reads


@pytest.mark.parametrize("summary", [describe, box_stats])
def test_summaries_read_rows_once(spark, summary):
    df, reads = _counted_reads(spark, spark.range(1000).selectExpr("id % 2 AS g", "id % 10 / 2.0D AS v"))
    assert sorted(r.g for r in summary(df, ["g"], "v").collect()) == [0, 1]
    assert reads.value == 1000


def test_describe_moments_against_numpy(spark):
    values = np.random.default_rng(1).normal(1e6, 0.5, size=2000).round(2)
    rows = [("many", float(v)) for v in values] + [("same", 0.1)] * 3 + [("one", 4.0)]
    got = {r.g: r for r in describe(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert got["many"]["mean"] == pytest.approx(values.mean(), rel=1e-12)
    assert got["many"]["std"] == pytest.approx(values.std(ddof=1), rel=1e-9)
    assert (got["same"]["mean"], got["same"]["std"], got["one"]["std"]) == (0.1, 0.0, None)


def test_quantiles_of_extreme_values_and_null_keys(spark):
    values = [-math.inf, -1e300, -2.5, -5e-324, 0.0, 5e-324, 1.0, 1e300, math.inf]
    df = spark.createDataFrame([(None, v) for v in values], "g string, v double")
    probs = [i / 8 for i in range(9)]
    for limit in (0, 100):
        row = exact_quantiles(df, ["g"], "v", probs, in_memory_limit=limit).first()
        assert list(row)[2:] == values, limit


def test_features_read_train_rows_three_times(spark):
    train = spark.range(100).selectExpr(
        "CAST(id AS double) AS trip_distance", *[f"CAST(id % 5 AS int) AS {c}" for c in S.NUMERIC_FEATURES[1:]],
        *[f"CAST(id % 3 AS string) AS {c}" for c in S.CATEGORICAL_FEATURES])
    df, reads = _counted_reads(spark, train)
    assert fit_features(df).medians["trip_distance"] == 49.5
    assert reads.value == 300  # medians, scaling, categories


def test_partial_statistics_of_many_groups_stay_small():
    groups, p = 500, 50
    rows = pa.RecordBatch.from_pydict({"g": list(range(groups)), "features": [[1.0] * p] * groups, "label": [1.0] * groups})
    vectors = groups * (3 + 2 * p + p * p) * 8
    tracemalloc.start()
    try:
        n = sum(batch.num_rows for batch in L._partial_stats(["g"])([rows]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == groups and peak < 2 * vectors


def _frame_rows(spark, months):
    rows = []
    for (y, m), count in months.items():
        for i in range(count):
            rows.append((float(i % 50 + 5), 1.0, 1, 10, 2, m, y, 0, 0, "yellow", 2, "Standard rate", "B", f"Z{i % 7}"))
    from tripwright import schemas as S
    return spark.createDataFrame(rows, S.struct(S.FRAME_COLUMNS))


def test_sample_per_period_counts_and_determinism(spark):
    frame = _frame_rows(spark, {(2023, 1): 300, (2023, 2): 40, (2024, 5): 120})
    a = FR.sample_per_period(frame, n=100, seed=42)
    counts = {(r.year, r.month): r["count"] for r in a.groupBy("year", "month").count().collect()}
    assert counts == {(2023, 1): 100, (2023, 2): 40, (2024, 5): 100}
    b = FR.sample_per_period(frame.repartition(11), n=100, seed=42)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(a) == key(b)
    c = FR.sample_per_period(frame, n=100, seed=7)
    assert key(a) != key(c)
    quick = FR.sample_per_period(frame, n=100, seed=42, quick=True)
    assert {r.month for r in quick.collect()} == {1}
