"""Monthly retraining, against models that NumPy fits anew for each month."""

import pytest
from pyspark.sql import functions as F

from tests.numpy_models import design, ridge, rmse
from tripwright.operators.walk_forward import backtest
from tripwright.plans import model_queries as MQ
from tripwright.plans import modelling as M


def refitted_rmse(train, rows):
    """Error on ``rows`` of the exact ridge minimiser for ``train``."""
    return rmse(design(train, rows), rows.total_amount, ridge(design(train, train), train.total_amount, 1.0))


def test_errors_equal_those_of_refitted_models(spark, sf_small):
    frame = M.splits(spark, sf_small).toPandas()
    frame["at"] = frame.year * 12 + frame.month
    found = MQ.walk_forward_backtest(spark, sf_small).collect()
    assert [(r.year, r.month) for r in found] == sorted({(y, m) for y, m in zip(frame.year, frame.month) if y > 2023})
    for r in found:
        earlier, rows = frame[frame["at"] < r.year * 12 + r.month], frame[frame["at"] == r.year * 12 + r.month]
        assert (r.train_rows, r.test_rows) == (len(earlier), len(rows))
        assert r.retrained_rmse == pytest.approx(refitted_rmse(earlier, rows), rel=1e-6)
        assert r.frozen_rmse == pytest.approx(refitted_rmse(frame[frame.year == 2023], rows), rel=1e-6)
    assert found[0].retrained_rmse == pytest.approx(found[0].frozen_rmse, rel=1e-12)


def test_later_rows_change_no_earlier_month(spark, sf_small):
    frame = M.splits(spark, sf_small).where("year < 2024 OR month < 4").checkpoint()
    changed = frame.withColumn("total_amount", F.when(F.expr("year = 2025 AND month = 2"), F.col("total_amount") * 9).otherwise(F.col("total_amount")))
    changed = changed.withColumn("pu_zone", F.when(F.expr("year = 2025 AND month = 2"), F.lit("Made-up zone")).otherwise(F.col("pu_zone")))
    before, after = backtest(frame).collect(), backtest(changed).collect()
    assert len(before) == 6 and before[4] != after[4]
    for a, b in zip(before[:4], after[:4]):
        assert tuple(a) == pytest.approx(tuple(b), rel=1e-9)


def test_without_rows_to_train_on(spark, sf_small):
    frame = M.splits(spark, sf_small)
    assert backtest(frame.limit(0)).collect() == []
    found = backtest(frame.where("year = 2024 AND month < 3")).collect()
    assert (found[0].train_rows, found[0].retrained_rmse, found[0].frozen_rmse) == (0, None, None)
    assert found[1].retrained_rmse > 0 and found[1].frozen_rmse is None
