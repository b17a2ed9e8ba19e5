from pathlib import Path

import duckdb
import pytest

from outskirts.queries import (
    encoding,
    encoding_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    tuning,
    tuning_sql,
)
from tests.compare import assert_same_rows

REFERENCE_SQL = {
    profiling.missing_ratio: profiling_sql.MISSING_RATIO,
    profiling.cardinality: profiling_sql.CARDINALITY,
    profiling.detect_dates: profiling_sql.DATE_COLUMNS,
    profiling.column_roles: profiling_sql.COLUMN_ROLES,
    profiling.drop_sparse: profiling_sql.SPARSE_COLUMNS,
    encoding.union_by_name: encoding_sql.PAYMENTS_AND_FEED,
    encoding.encode_boolean: encoding_sql.BOOLEAN_CODES,
    encoding.expand_datetime: encoding_sql.DATE_PARTS,
    encoding.label_encode: encoding_sql.LABEL_CODES,
    encoding.frequency_encode: encoding_sql.FREQUENCY_CODES,
    encoding.impute_mode: encoding_sql.MODE_FILLED,
    encoding.impute_median: encoding_sql.MEDIAN_FILLED,
    encoding.standardize: encoding_sql.STANDARD_SCORES,
    features.feature_variance: features_sql.FEATURE_VARIANCES,
    features.correlation_matrix: features_sql.CHANNEL_CORRELATIONS,
    features.drop_low_variance: features_sql.FLAT_CHANNELS,
    features.drop_correlated: features_sql.REDUNDANT_CHANNELS,
    features.selection_sweep: features_sql.FEATURES_BY_LIMITS,
    features.prepare_features: features_sql.PREPARED_PAYMENTS,
    features.prepare_new_rows: features_sql.PREPARED_MESSAGES,
    features.feature_shift: features_sql.FEATURE_SHIFT,
    scoring.anomaly_score: scoring_sql.READING_SCORES,
    scoring.anomaly_flag: scoring_sql.READING_FLAGS,
    scoring.contamination_sweep: scoring_sql.LOAD_BY_CONTAMINATION,
    tuning.detection_quality: tuning_sql.DETECTION_QUALITY,
    tuning.cutoff_from_reviews: tuning_sql.BEST_CUTOFF,
    incremental.stream_anomaly_rates: incremental_sql.DAILY_ALERT_RATES,
    incremental.stream_column_profile: incremental_sql.CHANNEL_PROFILE,
    incremental.result_merge: incremental_sql.MERGED_RESULTS,
    incremental.category_lookup_merge: incremental_sql.MERGED_LOOKUP,
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_job_matches_reference_sql(spark, data_dir, database, query, confined):
    actual = confined(query)(spark, data_dir).toArrow()
    expected = database.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)
