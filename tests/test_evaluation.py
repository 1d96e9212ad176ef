"""Evaluation metrics, alerts and z-score flags on hand-made scored rows."""

import json
from pyspark.sql import functions as F

from txpulse.model import alerts as AL
from txpulse.operators.anomalies import channel_baselines, flag_seconds

# Made-up scored rows: targets with failure probabilities.
SCORED = [(1, 0.9), (1, 0.7), (1, 0.5), (1, 0.3), (0, 0.71), (0, 0.5), (0, 0.3), (0, 0.2), (0, 0.1), (0, 0.05)]


def _scored(spark):
    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(SCORED)], "row_id bigint, target int, probability double")
    return df.withColumn("prediction", (F.col("probability") > 0.5).cast("int")) \
        .withColumn("channel", F.lit(None).cast("string")).withColumn("transactioncode", F.lit("7900"))


def test_alert_grading_and_json(spark):
    alerts = AL.risk_alerts(_scored(spark), "row_id", "probability", "2025-03-18T00:00:00")
    sev = {r["row_id"]: r["severity"] for r in alerts.collect()}
    assert sev == {0: "HIGH", 4: "HIGH", 1: "MEDIUM", 2: "MEDIUM", 5: "MEDIUM"}
    doc = json.loads(AL.alert_json(alerts, "row_id").filter("row_id = 0").first()["alert_json"])
    assert doc["details"] == {"transaction_id": "7900", "channel": "unknown", "failure_probability": 0.9,
                              "reason": AL.REASON}
    assert doc["type"] == "TRANSACTION_RISK" and doc["timestamp"] == "2025-03-18T00:00:00"
    higher = AL.risk_alerts(_scored(spark), "row_id", "probability", "x", threshold=0.6)
    assert set(r["row_id"] for r in higher.collect()) <= set(sev)


def _z_input(spark):
    data = []
    for ch, values in [("A", [0] * 10 + [100]), ("B", [0] * 9 + [100]), ("C", [100] * 10 + [0]), ("D", [7] * 5),
                       ("E", [3]), (None, [0] * 10 + [100])]:
        for i, v in enumerate(values):
            data.append((ch, i, 1, v, float(v)))
    return spark.createDataFrame(
        data, "channel string, transaction_time_seconds bigint, rows bigint, transactions_per_minute bigint, "
              "error_rate double")


def test_z_score_edges(spark):
    per_second = _z_input(spark)
    flagged = flag_seconds(per_second, channel_baselines(per_second)).collect()
    hits = sorted((r["channel"], r["transactions_per_minute"]) for r in flagged if r["volume_anomaly"] == 1)
    assert hits == [("A", 100), ("C", 0)]
    assert all(r["volume_anomaly"] == r["error_anomaly"] for r in flagged)
    assert {r["channel"] for r in flagged} == {"A", "B", "C", "D", "E"}
    e = [r for r in channel_baselines(per_second).collect() if r["channel"] == "E"][0]
    assert e["stddev_tpm"] is None and e["rows"] == 1


def _brute_auc(pairs):
    pos = [s for t, s in pairs if t == 1]
    neg = [s for t, s in pairs if t == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
