"""Saved results follow the data, and writes replace what an earlier run left."""

import shutil

from pyspark.sql import functions as F

from tests.compare import data_dir
from txpulse.plans import history, monitor, risk

MONITOR_JOBS = [
    monitor.trailing_channel_metrics, monitor.channel_baselines, monitor.channel_anomalies,
    monitor.global_minute_dashboard, monitor.channel_minute_dashboard, monitor.hot_channel_snapshot,
    monitor.hour_grain_channel_metrics, monitor.cleaned_channel_anomalies, monitor.anomaly_episodes,
    monitor.episode_causes, monitor.anomaly_counts_by_channel_day, monitor.channel_health_scorecard,
    history.approx_trailing_volume_quantiles,
]


def test_every_monitor_output_follows_a_replaced_log(spark, workdir):
    source, log = f"{data_dir('sf0.001')}/trx_log.parquet", f"{workdir}/trx_log.parquet"
    half, held = spark.read.parquet(source), set(spark.sparkContext._jsc.getPersistentRDDs())
    last = half.agg(F.max("row_id")).first()[0]
    half.where(F.col("row_id") <= last // 2).toPandas().to_parquet(log)
    before = [sorted(map(str, job(spark, workdir).collect())) for job in MONITOR_JOBS]
    shutil.copyfile(source, log)
    for job, old in zip(MONITOR_JOBS, before):
        now = sorted(map(str, job(spark, workdir).collect()))
        assert now == sorted(map(str, job(spark, data_dir("sf0.001")).collect())) and now != old, job.__name__
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held, "a job leaves a cache behind"


def test_a_replaced_history_gets_a_new_model(spark, workdir, monkeypatch):
    # Few rounds: this checks which model is used, not its quality.
    monkeypatch.setitem(risk.DEFAULT_PARAMS, "maxIter", 2)
    source = f"{data_dir('sf0.001')}/trx_log.parquet"
    shutil.copyfile(source, f"{workdir}/trx_log.parquet")
    shutil.copyfile(f"{data_dir('sf0.001')}/score_batch.parquet", f"{workdir}/score_batch.parquet")
    old = risk.failure_model(spark, workdir)
    assert risk.failure_model(spark, workdir) is old

    alerts = risk.score_transaction_batch(spark, workdir, threshold=0.0, out=f"{workdir}/batch")
    assert alerts.count() == spark.read.text(f"{workdir}/batch/alerts_json").count() > 0
    days = f"{workdir}/history"
    assert risk.score_history_risk(spark, workdir, out=days, threshold=0.0).count() > 0
    assert risk.score_history_risk(spark, workdir, out=days, threshold=1.0).count() == 0

    renamed = spark.read.parquet(source).withColumn("channel", F.concat(F.lit("NEW_"), "channel")).toPandas()
    renamed.to_parquet(f"{workdir}/trx_log.parquet")
    new = risk.failure_model(spark, workdir)
    labels = {r["label"] for r in new.codes.where("column_name = 'channel'").collect()}
    assert new is not old and "NEW_APP" in labels and "APP" not in labels
