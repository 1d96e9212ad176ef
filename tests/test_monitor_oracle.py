"""The monitor's outputs equal their reference SQL on small and odd tables."""

import pytest

from tests.compare import assert_same, data_dir, run_sql, spark_pdf
from txpulse.plans import monitor

CASES = [
    ("trailing_channel_metrics", monitor.trailing_channel_metrics, monitor.TRAILING_CHANNEL_METRICS_SQL),
    ("channel_baselines", monitor.channel_baselines, monitor.CHANNEL_BASELINES_SQL),
    ("channel_anomalies", monitor.channel_anomalies, monitor.CHANNEL_ANOMALIES_SQL),
    ("global_minute_dashboard", monitor.global_minute_dashboard, monitor.GLOBAL_MINUTE_DASHBOARD_SQL),
    ("channel_minute_dashboard", monitor.channel_minute_dashboard, monitor.CHANNEL_MINUTE_DASHBOARD_SQL),
    ("hot_channel_snapshot", monitor.hot_channel_snapshot, monitor.HOT_CHANNEL_SNAPSHOT_SQL),
    ("hour_grain_channel_metrics", monitor.hour_grain_channel_metrics, monitor.HOUR_GRAIN_CHANNEL_METRICS_SQL),
    ("cleaned_channel_anomalies", monitor.cleaned_channel_anomalies, monitor.CLEANED_CHANNEL_ANOMALIES_SQL),
    ("anomaly_episodes", monitor.anomaly_episodes, monitor.ANOMALY_EPISODES_SQL),
    ("episode_causes", monitor.episode_causes, monitor.EPISODE_CAUSES_SQL),
    ("anomaly_counts_by_channel_day", monitor.anomaly_counts_by_channel_day, monitor.ANOMALY_COUNTS_BY_CHANNEL_DAY_SQL),
    ("channel_health_scorecard", monitor.channel_health_scorecard, monitor.CHANNEL_HEALTH_SCORECARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_same(spark_pdf(job(spark, folder)), run_sql(sql, folder))
