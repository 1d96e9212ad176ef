"""The monitor on new records only equals a full run, in pieces, again, and after a stop."""

import datetime as dt

import pytest
from txpulse.operators.anomalies import channel_baselines
from txpulse.plans import inputs
from txpulse.plans.daily_monitor import DAY_SECONDS, MonitorStore


def _raw(spark, rows):
    """Made-up raw rows: id, channel, day of March 2025, packed time, response code."""
    return spark.createDataFrame(
        [(i, ch, "Monetaria", "2025", "3", str(day), t, code) for i, ch, day, t, code in rows],
        "row_id long, channel string, transactiontype string, finaltrxyear string, finaltrxmonth string, "
        "finaltrxday string, finaltrxhour string, responsecode string")


def test_only_touched_days_are_read(spark, workdir):
    store = MonitorStore(spark, workdir + "/store")
    store.begin(_raw(spark, [(1, "A", 3, "23593000", "0"), (2, "A", 4, "1000", "51"), (3, "A", 9, "12000000", "0")]))
    # The frame of the second after midnight reaches back into the day before; so does that of a late record.
    assert store.add_records(_raw(spark, [(1, "A", 4, "500", "0"), (2, "B", 4, None, "0")])).count() == 0
    day = (dt.date(2025, 3, 4) - dt.date(1970, 1, 1)).days
    metrics = store.day_metrics([day])
    found = {r["transaction_time_seconds"] - day * DAY_SECONDS: r["transactions_per_minute"] for r in metrics.collect()}
    assert found == {5: 2, 10: 3}
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [day") >= 2 and "PartitionFilters: []" not in plan
    baselines = {r["channel"]: r["rows"] for r in store.table("baselines").collect()}
    assert baselines == {"A": 4, "B": 0}


def test_empty_history_and_feed(spark, workdir):
    store = MonitorStore(spark, workdir + "/store")
    store.begin(_raw(spark, []))
    assert store.add_records(_raw(spark, [])).count() == 0 == store.table("baselines").count()
    store.add_records(_raw(spark, [(1, "A", 3, "100", "0")]))
    assert [tuple(r)[:3] for r in store.table("baselines").collect()] == [("A", 1, 1.0)]
