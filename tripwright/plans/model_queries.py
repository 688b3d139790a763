"""Modelling jobs, each taking (spark, data_dir): frame, splits, profile,
features, fits, searches, selection and the final test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripwright import schemas as S
from tripwright.operators import drift as D
from tripwright.operators import features as FE
from tripwright.operators import frame as FR
from tripwright.operators import linear as L
from tripwright.operators import profile as P
from tripwright.operators import sgd as G
from tripwright.operators.walk_forward import backtest
from tripwright.plans import modelling as M
from tripwright.plans.saved_search import with_saved_search
from tripwright.plans.trip_sql import with_obt

FRAME_SQL_COLUMNS = ("total_amount, trip_distance, passenger_count, pickup_hour, day_of_week, month, year, "
                     "CAST(is_weekend AS INTEGER) AS is_weekend, CAST(is_rush_hour AS INTEGER) AS is_rush_hour, "
                     "service_type, vendor_id, rate_code_desc, pu_borough, pu_zone")
FRAME_WHERE_SQL = ("total_amount > 0 AND total_amount <= 500 AND trip_distance > 0 AND trip_distance < 100 "
                   "AND passenger_count > 0 AND passenger_count <= 6")


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column modelling frame within modelling bounds."""
    return M.frame(spark, data_dir)


SELECT_TRAINING_ROWS_SQL = with_obt(f"SELECT {FRAME_SQL_COLUMNS} FROM obt WHERE {FRAME_WHERE_SQL}")

# The deduplicated splits, as a CTE body for the profile statements.
SPLITS_SQL = with_obt(f"""
SELECT DISTINCT CASE year WHEN 2023 THEN 'train' WHEN 2024 THEN 'validation' WHEN 2025 THEN 'test' END AS split,
  {FRAME_SQL_COLUMNS}
FROM obt WHERE {FRAME_WHERE_SQL} AND year IN (2023, 2024, 2025)
""")


def with_splits(select: str) -> str:
    return f"WITH splits AS ({SPLITS_SQL})\n{select}"


def sample_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 50,000 seeded random frame rows per source month."""
    return FR.sample_per_period(M.frame(spark, data_dir), 50000, 42)


def dedup_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 2023, validation 2024, test 2025, identical rows kept once per split."""
    return M.splits(spark, data_dir, checkpoint=False)


DEDUP_TRAINING_ROWS_SQL = SPLITS_SQL


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: frame rows, rows beyond the first of each identical group, and the rest."""
    return FR.duplicate_counts(FR.split_by_year(M.frame(spark, data_dir)))


DUPLICATE_COUNT_SQL = with_obt(f"""
, s AS (SELECT CASE year WHEN 2023 THEN 'train' WHEN 2024 THEN 'validation' WHEN 2025 THEN 'test' END AS split,
          {FRAME_SQL_COLUMNS} FROM obt WHERE {FRAME_WHERE_SQL} AND year IN (2023, 2024, 2025)),
g AS (SELECT split, COUNT(*) AS k FROM s GROUP BY ALL)
SELECT split, CAST(SUM(k) AS BIGINT) AS rows, CAST(SUM(k) - COUNT(*) AS BIGINT) AS duplicate_rows,
  COUNT(*) AS distinct_rows, (SUM(k) - COUNT(*)) * 100.0 / SUM(k) AS duplicate_pct
FROM g GROUP BY split
""").replace("SELECT split, COUNT(*) AS k FROM s GROUP BY ALL", "SELECT *, COUNT(*) AS k FROM s GROUP BY ALL")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULL cells per split and frame column."""
    return P.null_counts(M.splits(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of the target and numerics per split."""
    return P.describe_columns(M.splits(spark, data_dir))


def _describe_sql(exact: bool) -> str:
    parts = []
    for c in P.NUMERIC_WITH_TARGET:
        parts.append(f"""SELECT split, '{c}' AS column, COUNT({c}) AS count, AVG({c}) AS mean,
  STDDEV_SAMP({c}) AS std, CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25,
  quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max
FROM splits GROUP BY split""")
    return with_splits("\nUNION ALL\n".join(parts))


DESCRIBE_COLUMNS_SQL = _describe_sql(True)


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of the target and of its log per split."""
    return P.shape_moments(M.splits(spark, data_dir))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the target per split, empty bins included."""
    return P.histogram(M.splits(spark, data_dir), F.col("total_amount"))


def log_target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of ln(1 + target) per split, empty bins included."""
    return P.histogram(M.splits(spark, data_dir), F.log1p("total_amount"))


def _histogram_sql(expr: str) -> str:
    return with_splits(f"""
, v AS (SELECT split, CAST({expr} AS DOUBLE) AS v FROM splits WHERE total_amount IS NOT NULL),
r AS (SELECT split, MIN(v) AS lo, MAX(v) AS hi FROM v GROUP BY split),
b AS (SELECT v.split, CASE WHEN hi = lo THEN 0 ELSE LEAST(CAST(floor((v - lo) / ((hi - lo) / 50)) AS INTEGER), 49) END AS bin
      FROM v JOIN r ON v.split = r.split),
c AS (SELECT split, bin, COUNT(*) AS rows FROM b GROUP BY split, bin),
grid AS (SELECT r.split, lo, hi, CAST(g.bin AS INTEGER) AS bin FROM r, range(0, 50) g(bin) WHERE hi > lo OR g.bin = 0)
SELECT grid.split, grid.bin,
  CASE WHEN hi = lo THEN lo ELSE lo + grid.bin * ((hi - lo) / 50) END AS lower,
  CASE WHEN hi = lo THEN hi WHEN grid.bin = 49 THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / 50) END AS upper,
  COALESCE(c.rows, 0) AS rows
FROM grid LEFT JOIN c ON c.split = grid.split AND c.bin = grid.bin
""")


TARGET_HISTOGRAM_SQL = _histogram_sql("total_amount")
LOG_TARGET_HISTOGRAM_SQL = _histogram_sql("ln(1 + total_amount)")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of the target and numerics per split."""
    return P.box_stats(M.splits(spark, data_dir))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of each categorical per split, and whether NULL occurs."""
    return P.categorical_cardinality(M.splits(spark, data_dir))


CATEGORICAL_CARDINALITY_SQL = with_splits("\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, COUNT(DISTINCT {c}) AS distinct_values, BOOL_OR({c} IS NULL) AS has_null "
    f"FROM splits GROUP BY split" for c in S.CATEGORICAL_FEATURES))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of target and numerics on train, NULL for constant columns."""
    return P.correlation_matrix(M.splits(spark, data_dir).where(F.col("split") == "train"))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numerics ranked by their correlation with the target on train."""
    return P.target_correlations(M.splits(spark, data_dir).where(F.col("split") == "train"))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each categorical per split, with counts and shares."""
    return P.top_values(M.splits(spark, data_dir))


TOP_VALUES_SQL = with_splits("""
, long AS (""" + "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, CAST({c} AS VARCHAR) AS value FROM splits" for c in S.CATEGORICAL_FEATURES) + """),
tot AS (SELECT split, COUNT(*) AS n FROM splits GROUP BY split),
cnt AS (SELECT split, "column", value, COUNT(*) AS count,
          ROW_NUMBER() OVER (PARTITION BY split, "column" ORDER BY COUNT(*) DESC, value) AS rank
        FROM long WHERE value IS NOT NULL GROUP BY split, "column", value)
SELECT cnt.split, "column", CAST(rank AS INTEGER) AS rank, value, count, count * 100.0 / n AS share_pct
FROM cnt JOIN tot ON cnt.split = tot.split WHERE rank <= 10
""")


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_columns with quartiles straight from a bounded sketch, for very large splits."""
    return P.describe_columns(M.splits(spark, data_dir), exact=False)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of each categorical per split."""
    return P.approx_cardinality(M.splits(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pre-modelling profile of every split in one long table."""
    return P.profile_report(M.splits(spark, data_dir))


def materialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample, split, deduplicate and save the modelling data; reuse it when complete."""
    from tripwright.plans.splits_store import materialize
    from tripwright.session import new_run_dir
    path = new_run_dir(spark, "splits")
    return materialize(spark, path, lambda: M.frame(spark, data_dir))


# --- features --------------------------------------------------------------

def _ws(spark, data_dir) -> M.Workspace:
    return M.workspace(spark, data_dir)


def _tuned(spark, data_dir) -> M.Workspace:
    """The workspace with its tuned models; reports on the same rows share one search."""
    return with_saved_search(_ws(spark, data_dir))


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, column and original value: the text it becomes and its rows."""
    sp = M.splits(spark, data_dir)
    long = sp.unpivot(["split"], [F.col(c).cast("string").alias(c) for c in S.CATEGORICAL_FEATURES],
                      "column", "original")
    return (long.groupBy("split", "column", "original").agg(F.count(F.lit(1)).alias("rows"))
                .select("split", "column", "original",
                        F.coalesce(F.col("original"), F.lit(FE.UNKNOWN)).alias("imputed"), "rows"))


IMPUTE_CATEGORICAL_SQL = with_splits("\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, CAST({c} AS VARCHAR) AS original, COALESCE(CAST({c} AS VARCHAR), 'Unknown') AS imputed, "
    f"COUNT(*) AS rows FROM splits GROUP BY split, {c}" for c in S.CATEGORICAL_FEATURES))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train medians of the numerics and the NULLs they fill in each split."""
    sp = M.splits(spark, data_dir)
    model = FE.fit_features(sp.where(F.col("split") == "train"))
    nulls = P.null_counts(sp, S.NUMERIC_FEATURES)
    med = spark.createDataFrame([(c, float(model.medians[c]) if model.medians.get(c) is not None else None)
                                 for c in S.NUMERIC_FEATURES], "column string, median_used double")
    return nulls.join(F.broadcast(med), "column").select("split", "column", "median_used",
                                                         F.col("nulls").alias("nulls_filled"))


IMPUTE_MEDIAN_SQL = with_splits("\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, (SELECT quantile_cont({c}, 0.5) FROM splits WHERE split = 'train') AS median_used, "
    f"COUNT(*) - COUNT({c}) AS nulls_filled FROM splits GROUP BY split" for c in S.NUMERIC_FEATURES))


def top_k_zone_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train counts and ranks of pickup zones and the code each gets: itself in the top 20, else Other."""
    sp = M.splits(spark, data_dir)
    model = FE.fit_features(sp.where(F.col("split") == "train"))
    return FE.zone_encoding_report(sp, model)


TOP_K_ZONE_ENCODE_SQL = with_splits("""
, z AS (SELECT split, COALESCE(pu_zone, 'Unknown') AS pu_zone FROM splits),
c AS (SELECT pu_zone, COUNT(*) FILTER (WHERE split = 'train') AS train_rows,
        COUNT(*) FILTER (WHERE split = 'validation') AS rows_validation,
        COUNT(*) FILTER (WHERE split = 'test') AS rows_test FROM z GROUP BY pu_zone),
r AS (SELECT pu_zone, CAST(ROW_NUMBER() OVER (ORDER BY train_rows DESC, pu_zone) AS INTEGER) AS train_rank
      FROM c WHERE train_rows > 0)
SELECT c.pu_zone, train_rows, train_rank, CASE WHEN train_rank <= 20 THEN c.pu_zone ELSE 'Other' END AS encoded,
  rows_validation, rows_test
FROM c LEFT JOIN r ON c.pu_zone = r.pu_zone
""")


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train mean, population std and scale of each numeric, and the scaled split means."""
    sp = M.splits(spark, data_dir)
    model = FE.fit_features(sp.where(F.col("split") == "train"))
    means = sp.groupBy("split").agg(*[F.avg(model.scaled(c)).alias(c) for c in S.NUMERIC_FEATURES])
    long = means.unpivot(["split"], list(S.NUMERIC_FEATURES), "column", "scaled_mean")
    spec = spark.createDataFrame([(c, float(model.means[c]), float(model.stds[c]), float(model.scale(c)))
                                  for c in S.NUMERIC_FEATURES], "column string, mean double, std double, scale double")
    return long.join(F.broadcast(spec), "column").select("split", "column", "mean", "std", "scale", "scaled_mean")


STANDARDIZE_NUMERIC_SQL = with_splits(", tr AS (SELECT " + ", ".join(
    f"AVG({c}) AS m_{c}, STDDEV_POP({c}) AS s_{c}" for c in S.NUMERIC_FEATURES) + " FROM splits WHERE split = 'train')\n"
    + "\nUNION ALL\n".join(
        f"SELECT split, '{c}' AS column, m_{c} AS mean, s_{c} AS std, CASE WHEN s_{c} > 0 THEN s_{c} ELSE 1.0 END AS scale, "
        f"AVG(({c} - m_{c}) / CASE WHEN s_{c} > 0 THEN s_{c} ELSE 1.0 END) AS scaled_mean "
        f"FROM splits, tr GROUP BY split, m_{c}, s_{c}" for c in S.NUMERIC_FEATURES))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator columns built from train categories, their vector positions and rows set per split."""
    sp = M.splits(spark, data_dir)
    model = FE.fit_features(sp.where(F.col("split") == "train"))
    return FE.one_hot_report(sp, model)


def polynomial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared and cross terms of scaled distance and pickup hour for every split row."""
    sp = M.splits(spark, data_dir)
    model = FE.fit_features(sp.where(F.col("split") == "train"))
    a, b, c = model.poly_terms()
    return sp.select("split", *S.FRAME_NAMES, a.alias("distance_sq"), b.alias("distance_x_hour"),
                     c.alias("hour_sq"))


POLYNOMIAL_TERMS_SQL = with_splits("""
, tr AS (SELECT AVG(trip_distance) AS md, CASE WHEN STDDEV_POP(trip_distance) > 0 THEN STDDEV_POP(trip_distance) ELSE 1.0 END AS sd,
                AVG(pickup_hour) AS mh, CASE WHEN STDDEV_POP(pickup_hour) > 0 THEN STDDEV_POP(pickup_hour) ELSE 1.0 END AS sh
         FROM splits WHERE split = 'train')
SELECT splits.*, ((trip_distance - md) / sd) * ((trip_distance - md) / sd) AS distance_sq,
  ((trip_distance - md) / sd) * ((pickup_hour - mh) / sh) AS distance_x_hour,
  ((pickup_hour - mh) / sh) * ((pickup_hour - mh) / sh) AS hour_sq
FROM splits, tr
""")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input of every split row: label and feature vector, fitted on train only."""
    sp = M.splits(spark, data_dir)
    model = FE.fit_features(sp.where(F.col("split") == "train"))
    return model.transform(sp).select("split", *S.FRAME_NAMES, "label", "features")


# --- fits --------------------------------------------------------------------

def _coef(spark, ws, model):
    return M.coefficients_frame(spark, model, ws.names)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 1) coefficients fitted on train, one row per feature and the intercept."""
    ws = _ws(spark, data_dir)
    return _coef(spark, ws, L.fit_ridge(ws.split_stats("train"), 1.0))


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (alpha 1) coefficients fitted on train to convergence."""
    ws = _ws(spark, data_dir)
    return _coef(spark, ws, L.fit_lasso(ws.split_stats("train"), 1.0))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net (alpha 1, l1 ratio 0.5) coefficients fitted on train to convergence."""
    ws = _ws(spark, data_dir)
    return _coef(spark, ws, L.fit_elastic_net(ws.split_stats("train"), 1.0, 0.5))


def fit_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """SGD coefficients (step 0.01, alpha 1e-4) with early stopping on a held-out tenth of train."""
    ws = _ws(spark, data_dir)
    return _coef(spark, ws, G.to_model(M.fit_sgd_default(ws)))


def sgd_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: training and holdout mean squared error, and the best epoch so far."""
    ws = _ws(spark, data_dir)
    fit = M.fit_sgd_default(ws)
    best, rows = float("inf"), []
    for epoch, tr, ho in fit.history:
        best = min(best, ho)
        rows.append((epoch, float(tr), float(ho), float(best), ho == best))
    return spark.createDataFrame(rows, "epoch int, train_mse double, holdout_mse double, best_holdout_mse double, "
                                       "is_best_so_far boolean")


def reference_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four comparison models at their optimum, all fitted by Spark ML's own solvers.

    Nothing here comes from the solvers they are compared with.
    """
    from tripwright.operators.reference_models import reference_fits
    ws = _ws(spark, data_dir)
    rows = [(name, *r) for name, m in reference_fits(ws.rows("train")).items()
            for r in L.coefficient_rows(m, ws.names)]
    return spark.createDataFrame(rows, "model string, feature string, position int, coefficient double")


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients at each alpha of the grid, showing which features enter as the penalty falls."""
    ws = _ws(spark, data_dir)
    tr = ws.split_stats("train")
    rows = []
    for a in M.LASSO_GRID:
        m = L.fit_lasso(tr, a)
        for feature, _, c in L.coefficient_rows(m, ws.names):
            rows.append((a, feature, c, abs(c) < 1e-10))
    return spark.createDataFrame(rows, "alpha double, feature string, coefficient double, is_zero boolean")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train-mean baseline scored on every split."""
    ws = _ws(spark, data_dir)
    base = M.baseline_model(ws)
    scored = L.metrics(ws.fm, {"baseline": base}, by=["split"])
    return scored.select("split", "n", F.lit(float(base.intercept)).alias("prediction"), "rmse", "mae", "r2")


MEAN_BASELINE_SQL = with_splits("""
, m AS (SELECT AVG(total_amount) AS p FROM splits WHERE split = 'train')
SELECT split, COUNT(*) AS n, p AS prediction, SQRT(AVG((total_amount - p) * (total_amount - p))) AS rmse,
  AVG(ABS(total_amount - p)) AS mae,
  CASE WHEN VAR_POP(total_amount) > 0 THEN 1 - AVG((total_amount - p) * (total_amount - p)) / VAR_POP(total_amount) END AS r2
FROM splits, m GROUP BY split, p
""")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of the default ridge model on every split."""
    ws = _ws(spark, data_dir)
    m = L.fit_ridge(ws.split_stats("train"), 1.0)
    return L.metrics(ws.fm, {"ridge": m}, by=["split"]).select("split", "n", "rmse", "mae", "r2")


def predict_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted total of every test trip by the default ridge model."""
    ws = _ws(spark, data_dir)
    m = L.fit_ridge(ws.split_stats("train"), 1.0)
    return ws.rows("test").select("split", *S.FRAME_NAMES, m.prediction().alias("prediction"))


# --- searches and selection --------------------------------------------------

def _grid_frame(spark, points, family):
    if family == "ridge":
        rows = [(p["grid_index"], p["alpha"], p["rmse"], p["mae"], p["r2"], p["is_best"], p["fit_seconds"])
                for p in points]
        return spark.createDataFrame(rows, "grid_index int, alpha double, rmse double, mae double, r2 double, "
                                           "is_best boolean, fit_seconds double")
    if family == "lasso":
        rows = [(p["grid_index"], p["alpha"], p["rmse"], p["mae"], p["r2"], p["n_nonzero"], p["is_best"],
                 p["fit_seconds"]) for p in points]
        return spark.createDataFrame(rows, "grid_index int, alpha double, rmse double, mae double, r2 double, "
                                           "n_nonzero int, is_best boolean, fit_seconds double")
    if family == "elastic_net":
        rows = [(p["grid_index"], p["alpha"], p["l1_ratio"], p["rmse"], p["mae"], p["r2"], p["n_nonzero"],
                 p["is_best"], p["fit_seconds"]) for p in points]
        return spark.createDataFrame(rows, "grid_index int, alpha double, l1_ratio double, rmse double, mae double, "
                                           "r2 double, n_nonzero int, is_best boolean, fit_seconds double")
    rows = [(p["grid_index"], p["learning_rate"], p["alpha"], p["rmse"], p["mae"], p["r2"], p["epochs"],
             p["is_best"], p["fit_seconds"]) for p in points]
    return spark.createDataFrame(rows, "grid_index int, learning_rate double, alpha double, rmse double, mae double, "
                                       "r2 double, epochs int, is_best boolean, fit_seconds double")


def holdout_grid_search_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge alphas fitted on train and scored on validation; the winner marked."""
    return _grid_frame(spark, M.holdout_search(_ws(spark, data_dir), "ridge"), "ridge")


def holdout_grid_search_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso alphas fitted on train and scored on validation; the winner marked."""
    return _grid_frame(spark, M.holdout_search(_ws(spark, data_dir), "lasso"), "lasso")


def holdout_grid_search_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net alphas and l1 ratios scored on validation; the winner marked."""
    return _grid_frame(spark, M.holdout_search(_ws(spark, data_dir), "elastic_net"), "elastic_net")


def holdout_grid_search_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """SGD steps and penalties scored on validation; the winner marked."""
    return _grid_frame(spark, M.holdout_search(_ws(spark, data_dir), "sgd"), "sgd")


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold month-block search over all four grids; each family's winner refitted and validated."""
    rows = M.cv_search(_ws(spark, data_dir))
    return spark.createDataFrame(
        [(r["family"], r["grid_index"], r["alpha"], r["l1_ratio"], r["learning_rate"], r["cv_rmse"], r["is_best"],
          r["val_rmse"]) for r in rows],
        "family string, grid_index int, alpha double, l1_ratio double, learning_rate double, cv_rmse double, "
        "is_best boolean, val_rmse double")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and the eight tuned models ranked by validation RMSE."""
    board = M.leaderboard(_tuned(spark, data_dir))
    return spark.createDataFrame([(r["model"], r["params"], r["rmse"], r["mae"], r["r2"], r["n_nonzero"], r["rank"])
                                  for r in board],
                                 "model string, params string, rmse double, mae double, r2 double, n_nonzero int, rank int")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best non-baseline model of the leaderboard and whether it beats the baseline."""
    b = M.select_best(_tuned(spark, data_dir))
    return spark.createDataFrame([(b["model"], b["params"], b["rmse"], b["beats_baseline"])],
                                 "model string, params string, rmse double, beats_baseline boolean")


def top_coefficients(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty largest coefficients of the tuned ridge and lasso models."""
    ws = _ws(spark, data_dir)
    rows = []
    for family in ("ridge", "lasso"):
        bp = M.best_point(M.holdout_search(ws, family))
        coefs = sorted(zip(ws.names, bp["model"].coef), key=lambda t: (-abs(t[1]), t[0]))[:k]
        rows += [(family, i + 1, n, float(c), float(abs(c))) for i, (n, c) in enumerate(coefs)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, coefficient double, abs_coefficient double")


def coefficient_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero coefficients of each tuned model, comparing the shrinkage of the penalties."""
    ws = _tuned(spark, data_dir)
    rows = []
    for r in M.leaderboard(ws):
        if r["model"] == "baseline":
            continue
        coef = r["fitted"].coef
        zero = int(np.sum(np.abs(coef) < 1e-10))
        rows.append((r["model"], len(coef), zero, zero / len(coef) * 100.0))
    return spark.createDataFrame(rows, "model string, n_coefficients int, n_zero int, pct_zero double")


def refit_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected model refitted on train and validation with its own family and parameters."""
    ws = _tuned(spark, data_dir)
    choice = M.select_best(ws)
    model = M.refit(ws, choice)
    rows = [(choice["model"], *r) for r in L.coefficient_rows(model, ws.names)]
    return spark.createDataFrame(rows, "model string, feature string, position int, coefficient double")


def test_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refitted model against the baseline on the test year, with improvements."""
    ws = _tuned(spark, data_dir)
    choice = M.select_best(ws)
    model = M.refit(ws, choice)
    scored = {r.model: r for r in L.metrics(ws.rows("test"), {"baseline": M.baseline_model(ws),
                                                               choice["model"]: model}).collect()}
    base, best = scored["baseline"], scored[choice["model"]]

    def pct(b, m):
        return (b - m) / b * 100.0 if b else None
    rows = [("baseline", base.n, base.rmse, base.mae, base.r2, None, None),
            (choice["model"], best.n, best.rmse, best.mae, best.r2, pct(base.rmse, best.rmse), pct(base.mae, best.mae))]
    return spark.createDataFrame(rows, "model string, n bigint, rmse double, mae double, r2 double, "
                                       "rmse_improvement_pct double, mae_improvement_pct double")


def service_split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors of the selected model per service and pickup borough."""
    ws = _tuned(spark, data_dir)
    model = M.select_best(ws)["fitted"]
    p = model.prediction()
    e = p - F.col("label")
    return (ws.rows("validation").groupBy("service_type", "pu_borough")
              .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
                   F.avg(e).alias("mean_error")))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole modelling stage in one run; returns the final report.

    Rows: the leaderboard (section 'leaderboard') and the test report
    (section 'test'), as (section, model, params, metric, value).
    """
    from tripwright.plans.splits_store import train_and_evaluate as run
    return run(spark, data_dir)


NULL_COUNTS_SQL = with_splits("\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    f"(COUNT(*) - COUNT({c})) * 100.0 / COUNT(*) AS null_pct FROM splits GROUP BY split"
    for c in S.FRAME_NAMES))

SHAPE_MOMENTS_SQL = with_splits("""
, v AS (SELECT split, 'total_amount' AS column, total_amount AS v FROM splits
        UNION ALL SELECT split, 'log1p_total_amount', ln(1 + total_amount) FROM splits)
SELECT split, "column", COUNT(v) AS n,
  CASE WHEN COUNT(v) >= 4 AND MIN(v) < MAX(v) THEN skewness(v) END AS skewness,
  CASE WHEN COUNT(v) >= 4 AND MIN(v) < MAX(v) THEN kurtosis(v) END AS kurtosis
FROM v WHERE v IS NOT NULL GROUP BY split, "column"
""")

BOX_STATS_SQL = with_splits("""
, long AS (""" + "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, CAST({c} AS DOUBLE) AS v FROM splits" for c in P.NUMERIC_WITH_TARGET) + """),
q AS (SELECT split, "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL GROUP BY split, "column")
SELECT q.split, q."column", q1, median, q3,
  MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)) AS outliers_low,
  COUNT(*) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM q JOIN long l ON l.split = q.split AND l."column" = q."column"
GROUP BY q.split, q."column", q1, median, q3
""")

CORRELATION_MATRIX_SQL = with_splits("""
, t AS (SELECT * FROM splits WHERE split = 'train'),
long AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN VAR_SAMP(CAST({a} AS DOUBLE)) > 0 AND VAR_SAMP(CAST({b} AS DOUBLE)) > 0 "
    f"THEN GREATEST(-1.0, LEAST(1.0, COVAR_SAMP({a}, {b}) / SQRT(VAR_SAMP(CAST({a} AS DOUBLE)) * VAR_SAMP(CAST({b} AS DOUBLE))))) END AS corr FROM t"
    for a in P.NUMERIC_WITH_TARGET for b in P.NUMERIC_WITH_TARGET) + """)
SELECT * FROM long
""")

TARGET_CORRELATIONS_SQL = with_splits("""
, t AS (SELECT * FROM splits WHERE split = 'train'),
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, CASE WHEN VAR_SAMP(CAST({c} AS DOUBLE)) > 0 AND VAR_SAMP(total_amount) > 0 "
    f"THEN GREATEST(-1.0, LEAST(1.0, COVAR_SAMP(total_amount, {c}) / SQRT(VAR_SAMP(total_amount) * VAR_SAMP(CAST({c} AS DOUBLE))))) "
    f"END AS corr FROM t" for c in S.NUMERIC_FEATURES) + """)
SELECT col AS "column", corr, CAST(ROW_NUMBER() OVER (ORDER BY corr DESC NULLS LAST, col) AS INTEGER) AS rank FROM c
""")


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's target and features have moved from the training year."""
    return D.monthly_drift(M.frame(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a model retrained each month on all earlier ones, beside that of a model left as it is."""
    return backtest(M.splits(spark, data_dir))
