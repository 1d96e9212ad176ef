"""Approximate summaries stay within their stated error; split and model bounds hold."""

import math

from pyspark.sql import functions as F

from tests.compare import data_dir
from txpulse import schema as S
from txpulse.functions import number, utc_day
from txpulse.model import features as FE
from txpulse.operators.clean import add_clock, clean_transactions, deduplicate, parse_numbers
from txpulse.plans import history, inputs, monitor, risk


def _rank_ok(sorted_values, reported, q, slack):
    """``reported`` is a value whose rank lies within slack * n of q(n-1); at
    least one rank position is allowed, since small n leaves no integer rank
    inside a narrower band."""
    n = len(sorted_values)
    target = q * (n - 1)
    return any(v == reported and abs(i - target) <= max(slack * n, 1) for i, v in enumerate(sorted_values))


def test_profile_numeric_approx_within_rank_error(spark):
    folder = data_dir("sf0.01")
    exact = {r["column_name"]: r for r in history.profile_numeric(spark, folder).collect()}
    approx = {r["column_name"]: r for r in history.profile_numeric_approx(spark, folder).collect()}
    raw = inputs.trx_log(spark, folder)
    assert set(exact) == set(approx) == set(S.NUMERIC_PARTS)
    for c in S.NUMERIC_PARTS:
        for k in ("count", "mean", "stddev", "min", "max"):
            assert math.isclose(exact[c][k], approx[c][k], rel_tol=1e-9)
        values = sorted(float(r[0]) for r in raw.select(number(c, S.NUMERIC_TYPES[c])).collect()
                        if r[0] is not None)
        for q in (0.25, 0.5, 0.75):
            assert _rank_ok(values, approx[c][f"p{int(q * 100)}"], q, 0.01)


def test_trailing_volume_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r["channel"]: r for r in history.approx_trailing_volume_quantiles(spark, folder).collect()}
    metrics = monitor.trailing_channel_metrics(spark, folder).filter(
        F.col("channel").isNotNull() & F.col(S.TPM).isNotNull())
    per = {}
    for r in metrics.select("channel", S.TPM).collect():
        per.setdefault(r[0], []).append(r[1])
    assert set(per) == set(got)
    for ch, vals in per.items():
        vals.sort()
        assert got[ch]["n"] == len(vals)
        assert got[ch]["p50"] <= got[ch]["p90"] <= got[ch]["p99"]
        for q in (0.5, 0.9, 0.99):
            assert _rank_ok(vals, got[ch][f"p{int(round(q * 100))}"], q, 0.01)


def test_distinct_vouchers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r["day"]: r for r in history.approx_distinct_vouchers(spark, folder).collect()}
    survivors = add_clock(parse_numbers(deduplicate(inputs.trx_log(spark, folder))))
    exact = survivors.filter(F.col(S.DATETIME).isNotNull() & F.col(S.VOUCHER).isNotNull()).groupBy(
        utc_day(S.DATETIME).alias("day")).agg(F.count("*").alias("rows"), F.count_distinct(S.VOUCHER).alias("d"))
    for r in exact.collect():
        assert approx[r["day"]]["rows"] == r["rows"]
        assert abs(approx[r["day"]]["distinct_vouchers"] - r["d"]) <= 0.05 * r["d"]


def test_holdout_share_per_channel(spark):
    cleaned = clean_transactions(inputs.trx_log(spark, data_dir("sf0.1")))
    split = cleaned.select(S.CHANNEL, FE.holdout_flag(S.ROW_ID).alias("t"))
    for r in split.groupBy(S.CHANNEL).agg(F.count("*").alias("n"), F.avg("t").alias("s")).collect():
        if r["n"] >= 1000:
            assert abs(r["s"] - 0.25) <= 0.005 + 3 * math.sqrt(0.1875 / r["n"]), r


def test_model_quality_bar(spark):
    folder = data_dir("sf0.01")
    summary = risk.train_failure_model(spark, folder).first()
    failures = risk.failure_predictions(spark, folder).filter("target = 1").count()
    assert failures >= 100 and summary["auc"] >= 0.70
    assert summary["train_rows"] + summary["test_rows"] == clean_transactions(inputs.trx_log(spark, folder)).count()
    rounds = risk.auc_by_round(spark, folder).orderBy("round").collect()
    assert len(rounds) == 100 and math.isclose(rounds[-1]["auc"], summary["auc"], rel_tol=1e-9)
    top = risk.top_features(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert math.isclose(sum(r["importance"] for r in top), 1.0, rel_tol=1e-9)
