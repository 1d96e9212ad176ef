"""The failure model: save and reload give identical probabilities; features align."""

from pyspark.sql import functions as F

from tests.compare import data_dir
from txpulse import schema as S
from txpulse.model import features as FE
from txpulse.model.train import PROBABILITY, FailureModel, fit_failure_model
from txpulse.plans import risk


def test_save_reload_identical(spark, workdir):
    cleaned = risk.cleaned_history(spark, data_dir("sf0.001"))
    # Few rounds: this checks the save/load mechanism, not model quality.
    training = fit_failure_model(cleaned, {"maxIter": 5})
    training.model.save(f"{workdir}/m")
    loaded = FailureModel.load(spark, f"{workdir}/m")
    assert loaded.features == FE.FEATURES
    a = training.model.score(cleaned).select("row_id", F.col(PROBABILITY).alias("a"))
    b = loaded.score(cleaned).select("row_id", F.col(PROBABILITY).alias("b"))
    assert a.join(b, "row_id").filter(F.col("a") != F.col("b")).count() == 0
    assert training.train_rows + training.test_rows == cleaned.count()


def test_split_is_stable_and_near_a_quarter(spark):
    cleaned = risk.cleaned_history(spark, data_dir("sf0.01"))
    a = FE.holdout_split(cleaned)
    b = FE.holdout_split(cleaned.repartition(7))
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.agg(F.avg("is_test")).first()[0]
    assert abs(share - 0.25) <= 0.005 + 3 * (0.1875 / n) ** 0.5


def test_unseen_labels_get_dictionary_size(spark):
    codes = spark.createDataFrame([("channel", "ATM", 0), ("channel", "NEG", 1), ("devicenameid", "APP", 0),
                                   ("transactioncode", "0320", 0), ("transactiontype", "nan", 0)],
                                  "column_name string, label string, code int")
    # Made-up batch rows: one unseen channel, one missing code.
    batch = spark.createDataFrame([(1, "NFC", "APP", None, None, 10, 5, 15, 3)],
                                  "request_id bigint, channel string, devicenameid string, transactioncode string, "
                                  "transactiontype string, hour int, minute int, finaltrxday int, finaltrxmonth int")
    row = FE.feature_matrix(batch, codes, "request_id", with_target=False).first()
    assert (row["channel_encoded"], row["devicenameid_encoded"], row["transactioncode_encoded"],
            row["transactiontype_encoded"]) == (2, 0, 1, 0)


def test_align_features_fills_and_orders(spark):
    # Made-up encoded rows without the hour column.
    df = spark.createDataFrame([(1, 3, None, 15, 3)], "request_id bigint, channel_encoded int, minute int, "
                                                      "finaltrxday int, finaltrxmonth int")
    full = FE.align_features(df, FE.FEATURES, keep=["request_id"]).first()
    assert list(full.asDict()) == ["request_id"] + FE.FEATURES
    assert full["hour"] == -999 and full["minute"] == -999 and full["channel_encoded"] == 3
    short = FE.align_features(df).first()
    assert list(short.asDict()) == ["channel_encoded", "finaltrxday", "finaltrxmonth"]


def test_alert_precision_backtest_laws(spark):
    folder = data_dir("sf0.001")
    rows = {r["severity"]: r for r in risk.alert_precision_by_severity(spark, folder).collect()}
    alerts = risk.score_history_risk(spark, folder, as_of="2025-03-18T00:00:00")
    by_sev = {r["severity"]: r["count"] for r in alerts.groupBy("severity").count().collect()}
    assert {k: v["alerts"] for k, v in rows.items()} == by_sev
    assert all(0.0 <= v["precision"] <= 1.0 and v["failed"] <= v["alerts"] for v in rows.values())


def test_history_alerts_written_by_day(spark, workdir):
    import os
    folder = data_dir("sf0.001")
    out = f"{workdir}/alerts"
    written = risk.score_history_risk(spark, folder, as_of="2025-03-18T00:00:00", out=out)
    days = [d for d in os.listdir(out) if d.startswith("day=")]
    assert written.count() == risk.score_history_risk(spark, folder, as_of="2025-03-18T00:00:00").count()
    assert written.count() == 0 or len(days) > 0
    assert "day" not in written.columns and set(written.columns) >= {"row_id", "severity", "failure_probability"}


def test_absent_columns_score_as_missing_features(spark):
    folder = data_dir("sf0.001")
    model, rows = risk.failure_model(spark, folder, {"maxIter": 5}), risk.cleaned_batch(spark, folder)
    scored = model.score(rows, (S.DEVICE, S.CODE)).select(S.REQUEST_ID, PROBABILITY)
    encoded = rows
    for stage in model.pipeline.stages[:-2]:
        encoded = stage.transform(encoded)
    encoded = encoded.withColumns({f"{c}_encoded": F.lit(-999) for c in (S.DEVICE, S.CODE)})
    plain = {r[S.REQUEST_ID]: model.trees_model.predictProbability(r.features)[1]
             for r in model.pipeline.stages[-2].transform(encoded).select(S.REQUEST_ID, "features").collect()}
    assert {r[0]: r[1] for r in scored.collect()} == plain
