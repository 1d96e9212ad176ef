"""The command-line entry runs the monitor job and writes its outputs."""

import os

from pyspark.ml.linalg import Vectors

from tests.compare import data_dir
from txpulse import schema as S
from txpulse.__main__ import main


def test_monitor_command_writes_outputs(spark, workdir):
    log = os.path.join(data_dir("sf0.001"), "trx_log.parquet")
    assert main(["monitor", "--trx-log", log, "--out", f"{workdir}/monitor"]) == 0
    for name in ("metrics", "baselines", "anomalies", "global_minute_dashboard", "channel_minute_dashboard",
                 "hot_snapshot"):
        assert spark.read.parquet(f"{workdir}/monitor/{name}").count() > 0


def test_score_command_uses_a_saved_model(spark, workdir):
    from txpulse.model.train import fit_failure_model
    from txpulse.plans.risk import cleaned_history
    # Few rounds: this checks the command, not the model's quality.
    fit_failure_model(cleaned_history(spark, data_dir("sf0.001")), {"maxIter": 2}).model.save(f"{workdir}/model")
    batch = os.path.join(data_dir("sf0.001"), "score_batch.parquet")
    assert main(["score", "--model", f"{workdir}/model", "--score-batch", batch, "--out", f"{workdir}/scored"]) == 0
    assert spark.read.parquet(f"{workdir}/scored/alerts").count() == spark.read.text(f"{workdir}/scored/alerts_json").count()
    # The same batch as CSV, without the outcomes, gives the same alerts.
    from txpulse.sources.csv import csv_sink
    csv_sink(spark.read.parquet(batch), f"{workdir}/batch.csv", drop=("responsecode",))
    assert main(["score", "--model", f"{workdir}/model", "--score-batch", f"{workdir}/batch.csv",
                 "--out", f"{workdir}/from_csv"]) == 0
    columns = ["request_id", "channel", "transaction_id", "failure_probability"]
    first, second = (spark.read.parquet(f"{workdir}/{d}/alerts").select(columns) for d in ("scored", "from_csv"))
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_columns_that_the_batch_lacks_are_missing_features(spark):
    from txpulse.model.train import fit_failure_model
    from txpulse.plans.risk import cleaned_batch, cleaned_history
    model = fit_failure_model(cleaned_history(spark, data_dir("sf0.001")), {"maxIter": 2}).model
    rows = cleaned_batch(spark, data_dir("sf0.001")).where("transaction_datetime IS NOT NULL")
    for r in model.score(rows, tuple(S.CATEGORY_COLUMNS)).limit(20).collect():
        features = Vectors.dense([-999] * 4 + [r["hour"], r["minute"], r["finaltrxday"], r["finaltrxmonth"]])
        assert abs(r["probability_failure"] - model.trees_model.predictProbability(features)[1]) < 1e-12
