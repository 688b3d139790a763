import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same
from tests.conftest import duck_views
from tripwright.operators import demand
from tripwright.plans import demand_queries as Q


@pytest.mark.parametrize("job,sql", [(Q.peak_concurrent_trips, Q.PEAK_CONCURRENT_TRIPS_SQL),
                                     (Q.route_fare_outliers, Q.ROUTE_FARE_OUTLIERS_SQL)], ids=["peak", "outliers"])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_views(data_dir).execute(sql).df())


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_daily_demand_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_views(data_dir)
    con.register("found", Q.daily_zone_demand(spark, data_dir).toArrow())
    rounded = "SELECT * REPLACE (round(avg_last_7_days, 9) AS avg_last_7_days) FROM"
    con.execute(f"CREATE TABLE wanted AS {Q.DAILY_ZONE_DEMAND_SQL}")
    assert con.execute("SELECT count(*) FROM wanted").fetchone() == con.execute("SELECT count(*) FROM found").fetchone()
    assert con.execute(f"({rounded} found) EXCEPT ALL ({rounded} wanted)").fetchall() == []


def test_trips_past_midnight_and_overlaps(spark):
    """Made-up trips: three that overlap in pairs, one past midnight, one that ends at midnight."""
    at = lambda day, hour, minute: dt.datetime(2024, 5, day, hour, minute)
    trips = [(at(1, 10, 0), at(1, 10, 30)), (at(1, 10, 20), at(1, 10, 40)), (at(1, 10, 30), at(1, 10, 50)),
             (at(2, 23, 0), at(3, 1, 0)), (at(3, 22, 0), at(4, 0, 0))]
    rows = spark.createDataFrame([("green", *t) for t in trips],
                                 "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {r.day.day: (r.peak_trips, r.peak_at, round(r.trip_hours, 9))
             for r in demand.peak_concurrent_trips(rows).collect()}
    assert found == {1: (2, at(1, 10, 20), round(7 / 6, 9)), 2: (1, at(2, 23, 0), 1.0), 3: (1, at(3, 0, 0), 3.0)}


def test_forecast_beats_the_zones_recent_mean(spark, sf_mid):
    found = Q.zone_demand_forecast(spark, sf_mid).toPandas()
    history = duck_views(sf_mid).execute(f"SELECT service_type, location_id, day, pickups FROM ({Q.DAILY_ZONE_DEMAND_SQL})").df()
    assert np.isfinite(found.forecast).all() and (found.forecast >= 0).all()
    errors = plain_errors = 0.0
    for service, rows in history.groupby("service_type"):
        past = rows.pivot(index="day", columns="location_id", values="pickups").sort_index()
        past.index = pd.to_datetime(past.index)
        made = found[found.service_type == service].pivot(index="day", columns="location_id", values="forecast")
        made.index = pd.to_datetime(made.index)
        assert list(made.index) == [*past.index[-28:], *pd.date_range(past.index[-1], periods=8)[1:]]
        for day in past.index[-28:]:
            plain = past[past.index <= day - pd.Timedelta(days=7)].tail(28).mean()
            errors += ((past.loc[day] - made.loc[day]) ** 2).sum()
            plain_errors += ((past.loc[day] - plain) ** 2).sum()
    assert errors < plain_errors


def test_forecast_knows_nothing_of_the_last_week(spark):
    """Made-up demand of two zones over 60 days; one without any trip."""
    day = lambda i: dt.date(2024, 3, 1) + dt.timedelta(days=i)
    rows = [("green", zone, day(i), (i % 7 + 1) * (zone == 1)) for i in range(60) for zone in (1, 2)]
    changed = [(*row[:3], 1000) if row[2] == day(50) else row for row in rows]
    schema = "service_type string, location_id int, day date, pickups long"
    before, after = [{(r.location_id, r.day): r.forecast for r in demand.zone_demand_forecast(spark.createDataFrame(d, schema)).collect()}
                     for d in (rows, changed)]
    assert len(before) == 2 * 35
    assert {key[1] for key in before if before[key] != after[key]} == {day(i) for i in range(57, 67)}
    assert all(before[2, day(i)] == 0 for i in range(32, 67))
    assert before[1, day(62)] == pytest.approx(62 % 7 + 1, rel=0.05)
