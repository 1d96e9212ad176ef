"""Dictionaries and features equal their reference SQL."""

import pytest

from tests.compare import assert_same, data_dir, run_sql, spark_pdf
from txpulse.plans import risk

CASES = [
    ("category_codes", risk.category_codes, risk.CATEGORY_CODES_SQL),
    ("feature_matrix", risk.feature_matrix, risk.FEATURE_MATRIX_SQL),
    ("score_batch_features", risk.score_batch_features, risk.SCORE_BATCH_FEATURES_SQL),
    ("feature_drift", risk.feature_drift, risk.FEATURE_DRIFT_SQL),
    ("unseen_category_labels", risk.unseen_category_labels, risk.UNSEEN_CATEGORY_LABELS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(spark_pdf(job(spark, folder)), run_sql(sql, folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_decay_counts_every_later_day(spark, scale):
    found = spark_pdf(risk.model_decay_by_day(spark, data_dir(scale), params={"maxIter": 10}))
    assert_same(found, run_sql(risk.MODEL_DECAY_DAYS_SQL, data_dir(scale)))
    if (found["failures"] >= 100).all():
        assert found["auc"].mean() >= 0.6
