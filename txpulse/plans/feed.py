"""Batch jobs on the live feed: arrival delays, re-sent records, rows dropped for
arriving behind the watermark, and the dashboard's correction by those rows.  The arrival rules are those of the
streaming job (:mod:`txpulse.streaming.arrivals`), applied to the whole feed at
once, which gives exactly the per-arrival result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import utc_day
from txpulse.operators.clean import clean_rows
from txpulse.operators.dashboards import DASHBOARD_COLUMNS, late_corrections, minute_dashboard
from txpulse.operators.trailing import monitor_rows, second_metrics
from txpulse.plans import inputs
from txpulse.plans import sql_fragments as Q
from txpulse.session import scratch_path
from txpulse.streaming import arrivals as AR

ACCEPTED_COLUMNS = S.CLEAN_COLUMNS + [S.ARRIVED_AT]


def cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(inputs.trx_feed(spark, data_dir), [S.ROW_ID, S.ARRIVED_AT])


def complete_feed(feed_rows: DataFrame, delay_seconds: int = AR.DELAY_SECONDS) -> DataFrame:
    """The earliest copy of each record, if it has a time, and whether it was
    too ``late`` for the live ingest."""
    marked = AR.mark_late(feed_rows, AR.arrival_watermarks(feed_rows, None, delay_seconds))
    return AR.earliest_copies(marked).filter(F.col(S.DATETIME).isNotNull()).select(*ACCEPTED_COLUMNS, "late")


def accepted_feed(feed_rows: DataFrame, delay_seconds: int = AR.DELAY_SECONDS) -> DataFrame:
    """Rows the live ingest keeps: earliest copy per record, with a time, not late."""
    return complete_feed(feed_rows, delay_seconds).filter(~F.col("late")).drop("late")


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: how long after their own time records arrive."""
    return AR.arrival_delays(cleaned_feed(spark, data_dir))


def feed_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once."""
    return AR.resend_report(inputs.trx_feed(spark, data_dir))


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that arrived behind the two-minute watermark."""
    rows = cleaned_feed(spark, data_dir)
    return AR.late_report(AR.mark_late(rows, AR.arrival_watermarks(rows)))


def replace_minutes(spark: SparkSession, dashboard: str, corrected: DataFrame) -> None:
    """Put corrected rows into the channel dashboard in the folder ``dashboard``,
    a table partitioned by ``day``; only days with corrected minutes are rewritten."""
    rows = corrected.select(S.CHANNEL, *DASHBOARD_COLUMNS, utc_day("window_start").alias("day"))
    touched = rows.select(F.col(S.CHANNEL).alias("_channel"), F.col("window_start").alias("_start"))
    published = spark.read.parquet(dashboard)
    others = (published.join(rows.select("day").distinct(), "day", "left_semi")
              .join(touched, F.col(S.CHANNEL).eqNullSafe(F.col("_channel"))
                    & (F.col("window_start") == F.col("_start")), "left_anti"))
    (others.unionByName(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(dashboard))


def dashboard_backfill(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The channel minutes that late records change, with the figures published
    live.  Under ``out`` or a fresh folder, ``dashboard`` is the live day's
    channel dashboard with these minutes replaced and ``corrections`` has the rows returned."""
    out = out or scratch_path(spark, "dashboard-backfill")
    complete_feed(cleaned_feed(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    live = second_metrics(monitor_rows(records.filter(~F.col("late"))))
    (minute_dashboard(live, [S.CHANNEL]).withColumn("day", utc_day("window_start"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{out}/dashboard"))
    corrections = late_corrections(second_metrics(monitor_rows(records)), live, spark.read.parquet(f"{out}/dashboard"))
    corrections.write.mode("overwrite").parquet(f"{out}/corrections")
    corrections = spark.read.parquet(f"{out}/corrections")
    replace_minutes(spark, f"{out}/dashboard", corrections)
    return corrections


# Reference SQL.

FEED_CTES = ("WITH " + Q.raw_cte("raw_feed", "trx_feed", "row_id", extra=["arrived_at"]) + ",\n"
             + Q.parsed_cte("feed", "raw_feed", "row_id, arrived_at") + """,
arrivals AS (SELECT arrived_at, max(epoch(transaction_datetime)) AS latest FROM feed GROUP BY arrived_at),
marks AS (SELECT arrived_at, max(latest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 120 AS watermark_s FROM arrivals),
marked AS (SELECT f.*, m.watermark_s,
                  transaction_datetime IS NOT NULL AND m.watermark_s IS NOT NULL
                  AND epoch(transaction_datetime) <= m.watermark_s AS late
           FROM feed f JOIN marks m USING (arrived_at)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) AS rn FROM marked)
           WHERE rn = 1),
accepted AS (SELECT row_id, channel, devicenameid, transactioncode, transactiontype, finaltrxyear, finaltrxmonth,
                    finaltrxday, finaltrxhour, responsecode, hour, minute, second, transaction_datetime, arrived_at
             FROM firsts WHERE transaction_datetime IS NOT NULL AND NOT late)
""")

FEED_ARRIVAL_DELAYS_SQL = FEED_CTES + """SELECT channel, count(*) AS records,
       avg(epoch(arrived_at) - epoch(transaction_datetime)) AS mean_delay,
       CAST(max(epoch(arrived_at) - epoch(transaction_datetime)) AS BIGINT) AS max_delay,
       count(*) FILTER (WHERE epoch(arrived_at) - epoch(transaction_datetime) > 120) AS over_watermark
FROM firsts WHERE transaction_datetime IS NOT NULL GROUP BY channel"""

FEED_RESEND_REPORT_SQL = """SELECT row_id, count(*) AS copies, count(DISTINCT arrived_at) AS arrivals,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM trx_feed GROUP BY row_id HAVING count(*) >= 2"""

LATE_FEED_ROWS_SQL = FEED_CTES + """SELECT row_id, arrived_at, any_value(transaction_datetime) AS transaction_datetime,
       to_timestamp(any_value(watermark_s)) AS watermark,
       CAST(any_value(watermark_s) - epoch(any_value(transaction_datetime)) AS BIGINT) AS behind_seconds,
       count(*) AS copies
FROM marked WHERE late GROUP BY row_id, arrived_at"""


def _minutes_sql(metrics: str) -> str:
    return f"""SELECT channel, date_trunc('minute', transaction_datetime) AS window_start,
       avg(transactions_per_minute) AS tpm, avg(success_rate) AS success_rate, avg(error_rate) AS error_rate
FROM {metrics} GROUP BY 1, 2"""


DASHBOARD_BACKFILL_SQL = FEED_CTES.rstrip() + f""",
complete AS (SELECT * FROM firsts WHERE transaction_datetime IS NOT NULL),
{Q.metrics_ctes("accepted", "live")},
{Q.metrics_ctes("complete", "whole")},
published AS ({_minutes_sql("live")}),
corrected AS ({_minutes_sql("whole")}),
touched AS (SELECT DISTINCT c.channel, date_trunc('minute', c.transaction_datetime) AS window_start
            FROM complete c JOIN complete l ON l.late AND c.channel IS NOT DISTINCT FROM l.channel
             AND epoch(c.transaction_datetime) - epoch(l.transaction_datetime) BETWEEN 0 AND 60)
SELECT t.channel, t.window_start, t.window_start + INTERVAL 1 MINUTE AS window_end,
       (SELECT count(*) FROM complete l WHERE l.late AND l.channel IS NOT DISTINCT FROM t.channel
         AND date_trunc('minute', l.transaction_datetime) = t.window_start) AS late_records,
       c.tpm AS avg_tpm, c.success_rate AS avg_success_rate, c.error_rate AS avg_error_rate,
       p.tpm AS published_tpm, p.success_rate AS published_success_rate, p.error_rate AS published_error_rate
FROM touched t
JOIN corrected c ON c.channel IS NOT DISTINCT FROM t.channel AND c.window_start = t.window_start
LEFT JOIN published p ON p.channel IS NOT DISTINCT FROM t.channel AND p.window_start = t.window_start"""
