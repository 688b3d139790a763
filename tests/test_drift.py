"""Monthly drift against a worked example and a brute-force comparison. The small rows are made up."""

import numpy as np
import pytest

from tripwright import schemas as S
from tripwright.operators.drift import ORDERED, monthly_drift
from tripwright.plans import model_queries, modelling


def _row(year, amount, zone):
    return (amount, 1.0, 1, 8, 2, 1, year, 0, 1, "yellow", 1, "Standard", "Queens", zone)


def test_worked_example(spark):
    rows = [_row(2023, 2.0, "A"), _row(2023, 3.0, None), _row(2024, 1.0, "a"), _row(2024, 2.0, None)]
    found = {r["column"]: r for r in monthly_drift(spark.createDataFrame(rows, S.struct(S.FRAME_COLUMNS))).collect()}
    assert len(found) == 12
    assert (found["total_amount"].drift, found["total_amount"].unseen_rows) == (0.5, 1)
    assert (found["pu_zone"].drift, found["pu_zone"].unseen_rows) == (0.5, 1)
    assert (found["trip_distance"].drift, found["trip_distance"].unseen_rows) == (0, 0)


def test_without_reference_rows(spark):
    rows = monthly_drift(spark.createDataFrame([_row(2024, 1.0, "A")], S.struct(S.FRAME_COLUMNS))).collect()
    assert {(r.drift, r.unseen_rows) for r in rows} == {(None, 1)}


def test_query_matches_brute_force(spark, sf_small):
    frame = modelling.frame(spark, sf_small).toPandas()
    reference = frame[frame.year == 2023]
    found = {(r.year, r.month, r.column): r for r in model_queries.feature_drift_by_month(spark, sf_small).collect()}
    months = list(frame[frame.year > 2023].groupby(["year", "month"]))
    assert len(found) == 12 * len(months)
    for (year, month), rows in months:
        for column in (*ORDERED, *S.CATEGORICAL_FEATURES):
            ours, theirs = (f[column].astype(object).where(f[column].notna(), "no value").to_numpy() for f in (rows, reference))
            values = set(ours) | set(theirs)
            if column in ORDERED:
                ours, theirs = ours.astype(float), theirs.astype(float)
                drift = max(abs(np.mean(ours <= x) - np.mean(theirs <= x)) for x in values)
            else:
                drift = sum(abs(np.mean(ours == x) - np.mean(theirs == x)) for x in values) / 2
            result = found[year, month, column]
            assert result.drift == pytest.approx(drift, abs=1e-9)
            assert result.unseen_rows == sum(x not in set(theirs) for x in ours)
