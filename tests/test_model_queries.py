import pytest

from tests.compare import assert_same
from tests.conftest import duck_views
from tripwright.plans import model_queries as MQ

CASES = [
    (MQ.select_training_rows, MQ.SELECT_TRAINING_ROWS_SQL),
    (MQ.dedup_training_rows, MQ.DEDUP_TRAINING_ROWS_SQL),
    (MQ.duplicate_count, MQ.DUPLICATE_COUNT_SQL),
    (MQ.null_counts, MQ.NULL_COUNTS_SQL),
    (MQ.describe_columns, MQ.DESCRIBE_COLUMNS_SQL),
    (MQ.shape_moments, MQ.SHAPE_MOMENTS_SQL),
    (MQ.target_histogram, MQ.TARGET_HISTOGRAM_SQL),
    (MQ.log_target_histogram, MQ.LOG_TARGET_HISTOGRAM_SQL),
    (MQ.box_stats, MQ.BOX_STATS_SQL),
    (MQ.categorical_cardinality, MQ.CATEGORICAL_CARDINALITY_SQL),
    (MQ.correlation_matrix, MQ.CORRELATION_MATRIX_SQL),
    (MQ.top_values, MQ.TOP_VALUES_SQL),
    (MQ.impute_categorical, MQ.IMPUTE_CATEGORICAL_SQL),
    (MQ.impute_median, MQ.IMPUTE_MEDIAN_SQL),
    (MQ.top_k_zone_encode, MQ.TOP_K_ZONE_ENCODE_SQL),
    (MQ.standardize_numeric, MQ.STANDARDIZE_NUMERIC_SQL),
    (MQ.polynomial_terms, MQ.POLYNOMIAL_TERMS_SQL),
    (MQ.mean_baseline, MQ.MEAN_BASELINE_SQL),
    (MQ.target_correlations, MQ.TARGET_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_jobs_match_reference_sql(spark, sf_mid, job, sql):
    expected = duck_views(sf_mid).execute(sql).df()
    assert_same(job(spark, sf_mid), expected, digits=7)
