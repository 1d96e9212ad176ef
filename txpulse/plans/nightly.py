"""The nightly run after a live day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse.plans import inputs
from txpulse.plans import sql_fragments as Q
from txpulse.plans.daily_monitor import MONITOR_NEW_DAY_SQL, MonitorStore, monitor_new_day
from txpulse.plans.feed import FEED_CTES, dashboard_backfill
from txpulse.plans.history import HISTORY_REFRESH_SQL, history_refresh
from txpulse.session import scratch_path


def close_live_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bring every stored table up to date with the finished live day; returns
    ``output`` and ``rows`` of each.

    Under ``out``, or a fresh folder, lie ``history`` (the records so far),
    ``monitor`` (baselines and the day's anomalies) and ``dashboard`` (the day's
    channel minutes, late records put in).  Both inputs are opened and checked
    first.  Each part adds only what is not there yet, so a run that was stopped
    is finished by starting it again, and a second run changes nothing.
    """
    inputs.trx_log(spark, data_dir)
    inputs.trx_feed(spark, data_dir)
    out = out or scratch_path(spark, "live-day")
    tables = {"history": history_refresh(spark, data_dir, f"{out}/history")}
    dashboard_backfill(spark, data_dir, f"{out}/dashboard")
    tables["dashboard"] = spark.read.parquet(f"{out}/dashboard/dashboard")
    tables["anomalies"] = monitor_new_day(spark, data_dir, f"{out}/monitor")
    tables["baselines"] = MonitorStore(spark, f"{out}/monitor").table("baselines")
    counts = [table.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows")) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


CLOSE_LIVE_DAY_SQL = f"""SELECT 'history' AS output, count(*) AS rows FROM ({HISTORY_REFRESH_SQL})
UNION ALL SELECT 'anomalies', count(*) FROM ({MONITOR_NEW_DAY_SQL})
UNION ALL SELECT 'dashboard', count(*) FROM ({FEED_CTES} SELECT DISTINCT channel, date_trunc('minute', transaction_datetime)
  FROM firsts WHERE transaction_datetime IS NOT NULL)
UNION ALL SELECT 'baselines', count(*) FROM (
  SELECT {Q.read_null('channel')} AS channel FROM trx_log UNION
  (WITH {Q.raw_cte('raw_feed', 'trx_feed', extra=['arrived_at'])}
   SELECT channel FROM (SELECT * FROM raw_feed QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) = 1)))"""
