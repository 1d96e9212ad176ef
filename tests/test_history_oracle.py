"""History jobs equal their reference SQL on small and odd tables."""

import pytest

from tests.compare import assert_same, data_dir, run_sql, spark_pdf
from txpulse.plans import history as H

CASES = [
    ("clean_transactions", H.clean_transactions, H.CLEAN_TRANSACTIONS_SQL),
    ("history_refresh", H.history_refresh, H.HISTORY_REFRESH_SQL),
    ("invalid_time_quarantine", H.invalid_time_quarantine, H.INVALID_TIME_QUARANTINE_SQL),
    ("duplicate_rows", H.duplicate_rows, H.DUPLICATE_ROWS_SQL),
    ("near_duplicate_rows", H.near_duplicate_rows, H.NEAR_DUPLICATE_ROWS_SQL),
    ("profile_schema", H.profile_schema, H.PROFILE_SCHEMA_SQL),
    ("profile_shape", H.profile_shape, H.PROFILE_SHAPE_SQL),
    ("preview_rows", H.preview_rows, H.PREVIEW_ROWS_SQL),
    ("profile_numeric", H.profile_numeric, H.PROFILE_NUMERIC_SQL),
    ("profile_nulls", H.profile_nulls, H.PROFILE_NULLS_SQL),
    ("distinct_transaction_types", H.distinct_transaction_types, H.DISTINCT_TRANSACTION_TYPES_SQL),
    ("label_spelling_audit", H.label_spelling_audit, H.LABEL_SPELLING_AUDIT_SQL),
    ("daily_channel_summary", H.daily_channel_summary, H.DAILY_CHANNEL_SUMMARY_SQL),
    ("daily_failure_trend", H.daily_failure_trend, H.DAILY_FAILURE_TREND_SQL),
    ("code_failure_ranking", H.code_failure_ranking, H.CODE_FAILURE_RANKING_SQL),
    ("hourly_failure_profile", H.hourly_failure_profile, H.HOURLY_FAILURE_PROFILE_SQL),
    ("failure_rollup", H.failure_rollup, H.FAILURE_ROLLUP_SQL),
    ("response_code_mix", H.response_code_mix, H.RESPONSE_CODE_MIX_SQL),
    ("silent_channel_gaps", H.silent_channel_gaps, H.SILENT_CHANNEL_GAPS_SQL),
    ("busiest_minutes", H.busiest_minutes, H.BUSIEST_MINUTES_SQL),
    ("approx_top_codes", H.approx_top_codes, H.APPROX_TOP_CODES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(spark_pdf(job(spark, folder)), run_sql(sql, folder))
