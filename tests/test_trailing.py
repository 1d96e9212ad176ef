"""The trailing frame: fixed edge cases and a brute-force property check."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.operators.anomalies import channel_baselines
from txpulse.operators.trailing import row_metrics, second_metrics

SCHEMA = "row_id bigint, channel string, transaction_datetime timestamp, transaction_time_seconds bigint, " \
         "is_successful int, transaction_category string"


def _rows(spark, items):
    """Made-up monitor rows: (channel, seconds after midnight or None, success flag)."""
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    data = []
    for i, (ch, sec, ok) in enumerate(items):
        ts = None if sec is None else (base + dt.timedelta(seconds=sec)).replace(tzinfo=None)
        epoch = None if sec is None else int(base.timestamp()) + sec
        data.append((i, ch, ts, epoch, ok, "NON_FINANCIAL"))
    return spark.createDataFrame(data, SCHEMA)


def _metrics(spark, items, bucket=3600):
    rows = _rows(spark, items)
    out = row_metrics(rows, second_metrics(rows, bucket_seconds=bucket)).orderBy("row_id").collect()
    return [(r[S.TPM], None if r[S.SUCCESS_RATE] is None else round(r[S.SUCCESS_RATE], 3)) for r in out]


EDGES = [(0, 1), (0, 0), (60, 1), (61, 0), (121, 1), (182, 1)]
EXPECTED = [(2, 50.0), (2, 50.0), (3, 66.667), (2, 50.0), (2, 50.0), (1, 100.0)]


def test_frame_edges(spark):
    assert _metrics(spark, [("A", s, ok) for s, ok in EDGES]) == EXPECTED


def test_frame_edges_across_hour_bucket_and_null_channel(spark):
    shifted = [(None, s + 3570, ok) for s, ok in EDGES]
    assert _metrics(spark, shifted) == EXPECTED


def test_untimed_rows_get_null_metrics_and_stay_out_of_frames(spark):
    got = _metrics(spark, [("A", 0, 1), ("A", None, 0), ("A", None, 1), ("A", 10, 0)])
    assert got == [(1, 100.0), (None, None), (None, None), (2, 50.0)]


def test_baselines_count_only_rows_with_a_time(spark):
    rows = _rows(spark, [("A", 0, 1), ("A", 100, 0), ("A", 86400, 0), ("A", None, 0), ("B", None, 1), (None, 5, 1)])
    got = {r["channel"]: tuple(r)[1:] for r in channel_baselines(second_metrics(rows)).collect()}
    assert got["B"] == (0, None, None, None, None) and got[None] == (1, 1.0, None, 0.0, None)
    assert got["A"][:3] == (3, 1.0, 0.0) and abs(got["A"][3] - 200 / 3) < 1e-9
    assert abs(got["A"][4] - (10000 / 3) ** 0.5) < 1e-9


def test_rates_sum_to_100(spark):
    rows = _rows(spark, [("A", s, ok) for s, ok in EDGES])
    m = row_metrics(rows, second_metrics(rows))
    assert m.filter(F.abs(F.col(S.SUCCESS_RATE) + F.col(S.ERROR_RATE) - 100) > 1e-9).count() == 0


def _brute(items):
    out = []
    for ch, sec, _ in items:
        if sec is None:
            out.append((None, None))
            continue
        frame = [ok for c, s, ok in items if c == ch and s is not None and sec - 60 <= s <= sec]
        out.append((len(frame), round(100.0 * sum(frame) / len(frame), 3)))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=400)),
                          st.integers(min_value=0, max_value=1)), min_size=1, max_size=40))
def test_bucketed_frame_equals_brute_force(spark, items):
    # Small buckets make many rows cross bucket edges.
    assert _metrics(spark, items, bucket=97) == _brute(items)


def test_plain_hour_mode_frames_hold_one_hour(spark):
    from txpulse.operators.trailing import monitor_rows, trailing_metrics
    from txpulse.sources.tables import apply_reading_rule
    # Made-up log rows whose time column holds a plain hour.
    raw = apply_reading_rule(spark.createDataFrame(
        [(1, "ATM", "2025", "3", "3", "10", "0"), (2, "ATM", "2025", "3", "3", "10", "51"),
         (3, "ATM", "2025", "3", "3", "10", "0"), (4, "ATM", "2025", "3", "3", "11", "0"),
         (5, "ATM", "2025", "3", "3", "12345678", "0")],
        "row_id bigint, channel string, finaltrxyear string, finaltrxmonth string, finaltrxday string, "
        "finaltrxhour string, responsecode string").withColumn("transactiontype", F.lit("Monetaria")))
    got = {r["row_id"]: r[S.TPM] for r in trailing_metrics(monitor_rows(raw, "hour")).collect()}
    assert got == {1: 3, 2: 3, 3: 3, 4: 1, 5: None}
