"""Incidents and their causes on small tables whose rows and results are written by hand."""

import datetime as dt

from txpulse.operators.anomalies import anomaly_episodes, episode_causes

MIDNIGHT = 1_741_046_400  # 2025-03-04T00:00:00Z


def _at(second: int) -> str:
    return dt.datetime.fromtimestamp(MIDNIGHT + second, dt.timezone.utc).strftime("%d %H:%M:%S")


def _flagged(spark, *rows):
    return spark.createDataFrame(
        [(channel, MIDNIGHT + s, n, volume, error) for channel, s, n, volume, error in rows],
        "channel STRING, transaction_time_seconds LONG, rows LONG, volume_anomaly INT, error_anomaly INT")


def _episodes(frame):
    rows = frame.selectExpr("*", "date_format(episode_start, 'dd HH:mm:ss') AS s",
                            "date_format(episode_end, 'dd HH:mm:ss') AS e").collect()
    return {(r["channel"], r["s"], r["e"], r["rows"], r["volume_flags"], r["error_flags"]) for r in rows}


def test_episodes_go_on_over_midnight(spark):
    flagged = _flagged(
        spark, ("A", -400, 1, 1, 0), ("A", -99, 2, 1, 1), ("A", 201, 3, 0, 1), ("A", 502, 1, 1, 0),
        ("A", 86_399, 1, 1, 0), ("A", 86_400 + 299, 1, 1, 0), ("A", 2 * 86_400 + 299, 5, 0, 1),
        ("B", 0, 1, 1, 0), ("B", 100, 9, 0, 0))
    assert _episodes(anomaly_episodes(flagged)) == {
        ("A", _at(-99), _at(201), 5, 2, 5), ("A", _at(-400), _at(-400), 1, 1, 0), ("A", _at(502), _at(502), 1, 1, 0),
        ("A", _at(86_399), _at(86_699), 2, 2, 0), ("A", _at(173_099), _at(173_099), 5, 0, 5),
        ("B", _at(0), _at(0), 1, 1, 0)}


def test_causes_reach_a_minute_back_and_compare_with_quiet_times(spark):
    episodes = anomaly_episodes(_flagged(spark, ("A", 30, 1, 0, 1), ("A", 40, 1, 0, 1), ("C", 0, 1, 1, 0)))
    rows = spark.createDataFrame(
        [("A", MIDNIGHT - 31, 0), ("A", MIDNIGHT - 30, 91), ("A", MIDNIGHT + 40, 91), ("A", MIDNIGHT + 40, None),
         ("A", MIDNIGHT + 41, 91), ("A", MIDNIGHT + 9000, 0), ("A", MIDNIGHT + 9001, 0), ("C", MIDNIGHT, 5),
         ("A", None, 7), (None, MIDNIGHT, 7)], "channel STRING, s LONG, responsecode INT",
    ).selectExpr("channel", "timestamp_seconds(s) AS transaction_datetime", "responsecode")
    found = {(r["channel"], r["responsecode"], r["rows"], round(r["share"], 3), r["usual_share"])
             for r in episode_causes(rows, episodes).collect()}
    assert found == {("A", 91, 2, 0.667, 0.25), ("A", None, 1, 0.333, 0.0), ("C", 5, 1, 1.0, None)}
