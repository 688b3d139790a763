import pytest

from tests.compare import assert_same
from tests.conftest import duck_views
from tripwright.plans import trip_queries as Q

CASES = [
    (Q.filter_valid_trips, Q.FILTER_VALID_TRIPS_SQL),
    (Q.trip_fingerprint, Q.TRIP_FINGERPRINT_SQL),
    (Q.trip_time_features, Q.TRIP_TIME_FEATURES_SQL),
    (Q.trip_code_labels, Q.TRIP_CODE_LABELS_SQL),
    (Q.enrich_zones_query, Q.ENRICH_ZONES_SQL),
    (Q.trip_money_metrics, Q.TRIP_MONEY_METRICS_SQL),
    (Q.build_obt, Q.BUILD_OBT_SQL),
    (Q.trips_kpi_by_borough_month, Q.TRIPS_KPI_BY_BOROUGH_MONTH_SQL),
    (Q.zone_pair_flows, Q.ZONE_PAIR_FLOWS_SQL),
    (Q.hourly_demand_profile, Q.HOURLY_DEMAND_PROFILE_SQL),
    (Q.tip_pct_by_payment, Q.TIP_PCT_BY_PAYMENT_SQL),
    (Q.vendor_share_by_period, Q.VENDOR_SHARE_BY_PERIOD_SQL),
    (Q.rate_code_mix, Q.RATE_CODE_MIX_SQL),
    (Q.rush_weekend_summary, Q.RUSH_WEEKEND_SUMMARY_SQL),
    (Q.fare_components_by_month, Q.FARE_COMPONENTS_BY_MONTH_SQL),
    (Q.speed_box_stats_by_borough, Q.SPEED_BOX_STATS_BY_BOROUGH_SQL),
    (Q.top_pickup_zones_by_month, Q.TOP_PICKUP_ZONES_BY_MONTH_SQL),
    (Q.obt_period_counts, Q.OBT_PERIOD_COUNTS_SQL),
    (Q.trip_id_collisions, Q.TRIP_ID_COLLISIONS_SQL),
    (Q.zone_enrichment_gaps, Q.ZONE_ENRICHMENT_GAPS_SQL),
    (Q.airport_trip_summary, Q.AIRPORT_TRIP_SUMMARY_SQL),
    (Q.monthly_revenue_trend, Q.MONTHLY_REVENUE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    expected = duck_views(data_dir).execute(sql).df()
    assert_same(job(spark, data_dir), expected)


from tripwright.plans import raw_queries as RQ

RAW_CASES = [
    (RQ.raw_period_counts, RQ.RAW_PERIOD_COUNTS_SQL),
    (RQ.distinct_source_periods, RQ.DISTINCT_SOURCE_PERIODS_SQL),
    (RQ.missing_periods, RQ.MISSING_PERIODS_SQL),
    (RQ.late_trip_report, RQ.LATE_TRIP_REPORT_SQL),
    (RQ.duplicate_raw_rows, RQ.DUPLICATE_RAW_ROWS_SQL),
    (RQ.rejected_trips_by_rule, RQ.REJECTED_TRIPS_BY_RULE_SQL),
    (RQ.schema_drift_report, RQ.SCHEMA_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", RAW_CASES, ids=[c[0].__name__ for c in RAW_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_raw_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    expected = duck_views(data_dir).execute(sql).df()
    assert_same(job(spark, data_dir), expected)


def test_missing_periods_of_the_input(spark, sf_mid):
    got = [tuple(r) for r in RQ.missing_periods(spark, sf_mid).collect()]
    assert got == [("green", 2024, 7, "green_tripdata_2024-07.parquet"),
                   ("yellow", 2025, 12, "yellow_tripdata_2025-12.parquet")]


def test_schema_drift_report(spark, sf_mid):
    rows = {(r.service_type, r.source_year, r.source_month): r
            for r in RQ.schema_drift_report(spark, sf_mid).collect()}
    feb = rows[("yellow", 2023, 2)]
    assert feb.absent_columns == ["airport_fee", "cbd_congestion_fee"]
    assert feb.renamed_columns == ["Airport_fee", "DOLocationID", "PULocationID", "RatecodeID", "VendorID"]
    assert feb.recast_columns == ["passenger_count", "payment_type", "ratecodeid"]
    assert rows[("yellow", 2025, 3)].absent_columns == []
    green = rows[("green", 2024, 1)]
    assert green.absent_columns == ["cbd_congestion_fee"]
    assert green.renamed_columns == ["DOLocationID", "PULocationID", "RatecodeID", "VendorID"]
    assert green.recast_columns == ["ehail_fee", "passenger_count", "payment_type", "ratecodeid"]
