"""Dashboard minutes corrected by late records, and the dashboard after that."""

import datetime as dt

import pytest

from tests.compare import assert_same, data_dir, run_sql, spark_pdf
from txpulse.operators.dashboards import late_corrections, minute_dashboard
from txpulse.operators.trailing import monitor_rows, second_metrics
from txpulse.plans import feed

START = dt.datetime(2025, 3, 17, 10)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrected_dashboard_is_that_of_all_records(spark, scale, workdir):
    rows = feed.dashboard_backfill(spark, data_dir(scale), f"{workdir}/out")
    assert_same(spark_pdf(rows), run_sql(feed.DASHBOARD_BACKFILL_SQL, data_dir(scale)))
    records = feed.complete_feed(feed.cleaned_feed(spark, data_dir(scale)))
    whole = minute_dashboard(second_metrics(monitor_rows(records)), ["channel"])
    assert_same(spark_pdf(spark.read.parquet(f"{workdir}/out/dashboard")), spark_pdf(whole))


def test_late_record_reaches_into_the_next_minute(spark):
    # Made-up records: (second after 10:00, succeeded, late).
    records = [(10, True, False), (50, False, True), (70, True, False), (130, True, False)]
    df = spark.createDataFrame(
        [(i, None, "Monetaria", START + dt.timedelta(seconds=s), 0 if ok else 51, late)
         for i, (s, ok, late) in enumerate(records)],
        "row_id bigint, channel string, transactiontype string, transaction_datetime timestamp, responsecode int, late boolean")
    live = second_metrics(monitor_rows(df.where("NOT late")))
    got = late_corrections(second_metrics(monitor_rows(df)), live, minute_dashboard(live, ["channel"]))
    rows = got.selectExpr("minute(window_start)", "late_records", "avg_tpm", "published_tpm",
                          "avg_error_rate", "published_error_rate").orderBy("window_start").collect()
    # The record of 10:00:50 is counted at 10:00:50 (two in the frame) and at 10:01:10 (three).
    assert [tuple(r) for r in rows] == [(0, 1, 1.5, 1.0, 25.0, 0.0), (1, 0, 3.0, 2.0, 100 - 200 / 3, 0.0)]
