"""The channel monitor: trailing metrics, baselines, anomalies, dashboards and
stores, on the raw log (repeats included, labels as written) or on cleaned
history.

:class:`Monitor` computes the compact per-second metrics once and derives every
output from them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.operators import anomalies as A
from txpulse.operators import dashboards as D
from txpulse.operators.clean import clean_transactions, parse_parts
from txpulse.operators.trailing import monitor_rows, row_metrics, second_metrics
from txpulse.plans import inputs
from txpulse.plans import sql_fragments as Q
from txpulse.session import scratch_path, written_table
from txpulse.sources.cache import hot_cache


@dataclass
class Monitor:
    """The monitor over one set of rows.

    ``rows`` are :func:`monitor_rows` output.  Outputs that read the per-second
    metrics more than once write them as a table first (:meth:`keep`), so that no
    result comes from a cache that outlives its data.
    """

    rows: DataFrame
    key: str = S.CHANNEL
    _per_second: DataFrame | None = field(default=None, repr=False)
    _baselines: DataFrame | None = field(default=None, repr=False)
    _kept: bool = False
    cached_rows: int | None = None

    @classmethod
    def on_raw_log(cls, raw: DataFrame, time_mode: str = "packed") -> "Monitor":
        return cls(monitor_rows(raw, time_mode))

    @classmethod
    def on_cleaned(cls, cleaned: DataFrame) -> "Monitor":
        """``cleaned`` is read several times; pass a written table, see :func:`cleaned_table`."""
        return cls(monitor_rows(cleaned))

    @property
    def per_second(self) -> DataFrame:
        if self._per_second is None:
            self._per_second = second_metrics(self.rows, self.key)
        return self._per_second

    def keep(self) -> "Monitor":
        """Write the per-second metrics as a table, once, for outputs that read them several times."""
        if not self._kept:
            self._per_second, self._kept = written_table(self.per_second, "second-metrics"), True
        return self

    def warm(self) -> int:
        """Keep the per-second metrics in the hot store and return how many
        transactions they cover.  The caller releases them with ``per_second.unpersist()``."""
        cached, _ = hot_cache(self.keep().per_second)
        self._per_second = cached
        self.cached_rows = int(cached.agg(F.sum("rows")).first()[0] or 0)
        logging.getLogger(__name__).info("hot store holds the metrics of %d transactions", self.cached_rows)
        return self.cached_rows

    def metrics(self) -> DataFrame:
        return row_metrics(self.rows, self.per_second, self.key).select(*S.METRIC_COLUMNS)

    def baselines(self) -> DataFrame:
        if self._baselines is None:
            self._baselines = A.channel_baselines(self.per_second, self.key)
        return self._baselines

    def flagged(self) -> DataFrame:
        self.keep()
        return A.flag_seconds(self.per_second, self.baselines(), self.key)

    def anomalies(self) -> DataFrame:
        return A.anomaly_rows(self.rows, self.flagged(), self.key).select(*A.ANOMALY_COLUMNS)

    def global_dashboard(self) -> DataFrame:
        return D.minute_dashboard(self.per_second)

    def channel_dashboard(self) -> DataFrame:
        return D.minute_dashboard(self.per_second, [self.key])

    def snapshot(self) -> DataFrame:
        return D.latest_snapshot(self.per_second, self.key)


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned history, written under the shared folder, so that repeat
    removal runs once for all that reads it and no executor has to keep it."""
    return written_table(clean_transactions(inputs.trx_log(spark, data_dir)), "cleaned-rows")


def raw_monitor(spark: SparkSession, data_dir: str) -> Monitor:
    return Monitor.on_raw_log(inputs.trx_log(spark, data_dir))


def trailing_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction of the raw log: the channel's trailing 60-second volume,
    success rate and error rate (the monitor's metrics table)."""
    return raw_monitor(spark, data_dir).metrics()


def channel_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: mean and sample deviation of trailing volume and error rate."""
    return raw_monitor(spark, data_dir).baselines()


def channel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions made while their channel's trailing volume or error rate was
    more than three deviations from its norm."""
    return raw_monitor(spark, data_dir).anomalies()


def global_minute_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar minute: mean trailing volume, success and error rate."""
    return raw_monitor(spark, data_dir).global_dashboard()


def channel_minute_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and calendar minute: mean trailing volume, success and error rate."""
    return raw_monitor(spark, data_dir).channel_dashboard()


def hot_channel_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per channel: the metrics of its most recent transaction.  The hot store,
    ``out`` or a fresh folder under the shared one, then holds these rows in
    place of the earlier ones."""
    out = out or scratch_path(spark, "hot-store")
    raw_monitor(spark, data_dir).snapshot().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hour_grain_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing metrics with the time column read as a plain hour."""
    m = Monitor.on_raw_log(inputs.trx_log(spark, data_dir), time_mode="hour")
    return m.metrics()


def cleaned_channel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly monitor on cleaned history (no repeats, unified labels)."""
    return Monitor.on_cleaned(cleaned_table(spark, data_dir)).anomalies()


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents: runs of anomalies on one channel with gaps of at most 300 s."""
    return A.anomaly_episodes(raw_monitor(spark, data_dir).flagged())


def episode_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What went wrong in each incident: its response codes against the channel's usual mix."""
    rows = parse_parts(inputs.trx_log(spark, data_dir)).select(S.CHANNEL, S.DATETIME, S.RESPONSE)
    return A.episode_causes(rows, anomaly_episodes(spark, data_dir))


def anomaly_counts_by_channel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily anomalous transactions per channel, by kind."""
    return A.anomaly_counts_by_day(raw_monitor(spark, data_dir).flagged())



# Reference SQL of the monitor's outputs, stated row by row (see sql_fragments).

TRAILING_CHANNEL_METRICS_SQL = Q.WITH_RAW_METRICS + "SELECT * FROM metrics"

CHANNEL_BASELINES_SQL = Q.WITH_RAW_METRICS.rstrip() + ",\n" + Q.baselines_cte() + "\nSELECT * FROM baselines"

CHANNEL_ANOMALIES_SQL = (Q.WITH_RAW_ANOMALIES + f"SELECT {Q.ANOMALY_SELECT} FROM flagged "
                         "WHERE volume_anomaly = 1 OR error_anomaly = 1")

GLOBAL_MINUTE_DASHBOARD_SQL = Q.WITH_RAW_METRICS + """SELECT date_trunc('minute', transaction_datetime) AS window_start,
       date_trunc('minute', transaction_datetime) + INTERVAL 1 MINUTE AS window_end,
       avg(transactions_per_minute) AS avg_tpm, avg(success_rate) AS avg_success_rate, avg(error_rate) AS avg_error_rate
FROM metrics WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2"""

CHANNEL_MINUTE_DASHBOARD_SQL = Q.WITH_RAW_METRICS + """SELECT channel, date_trunc('minute', transaction_datetime) AS window_start,
       date_trunc('minute', transaction_datetime) + INTERVAL 1 MINUTE AS window_end,
       avg(transactions_per_minute) AS avg_tpm, avg(success_rate) AS avg_success_rate, avg(error_rate) AS avg_error_rate
FROM metrics WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2, 3"""

HOT_CHANNEL_SNAPSHOT_SQL = Q.WITH_RAW_METRICS + """SELECT channel, row_id, transaction_datetime, transactions_per_minute,
       success_rate, error_rate
FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY transaction_time_seconds DESC, row_id DESC) AS rn
      FROM metrics WHERE transaction_datetime IS NOT NULL)
WHERE rn = 1"""

HOUR_GRAIN_CHANNEL_METRICS_SQL = "WITH " + ",\n".join([
    Q.RAW_LOG,
    f"""hour_parsed AS (
  SELECT row_id, channel, transactiontype, {Q.num('responsecode', 'INTEGER')} AS responsecode,
         CASE WHEN {Q.num('finaltrxhour', 'BIGINT')} BETWEEN 0 AND 23
              THEN try(make_timestamp({Q.num('finaltrxyear', 'INTEGER')}, {Q.num('finaltrxmonth', 'INTEGER')},
                                      {Q.num('finaltrxday', 'INTEGER')}, {Q.num('finaltrxhour', 'BIGINT')}, 0, 0)) END
           AS transaction_datetime
  FROM raw_log)""",
    Q.metrics_ctes("hour_parsed"),
]) + "\nSELECT * FROM metrics"

CLEANED_CHANNEL_ANOMALIES_SQL = ("WITH " + ",\n".join([Q.CLEAN_CTES, Q.metrics_ctes("clean"), Q.baselines_cte(),
                                                       Q.flagged_cte()])
                                 + f"\nSELECT {Q.ANOMALY_SELECT} FROM flagged WHERE volume_anomaly = 1 OR error_anomaly = 1")

_WITH_EPISODES = Q.WITH_RAW_ANOMALIES.rstrip() + """,
hits AS (SELECT * FROM flagged WHERE volume_anomaly = 1 OR error_anomaly = 1),
gaps AS (SELECT *, CASE WHEN lag(transaction_datetime) OVER (PARTITION BY channel ORDER BY transaction_datetime) IS NULL
                          OR epoch(transaction_datetime) - epoch(lag(transaction_datetime) OVER (PARTITION BY channel
                               ORDER BY transaction_datetime)) > 300 THEN 1 ELSE 0 END AS new_episode
         FROM hits),
numbered AS (SELECT *, sum(new_episode) OVER (PARTITION BY channel ORDER BY transaction_datetime
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
             FROM gaps),
episodes AS (SELECT channel, min(transaction_datetime) AS episode_start, max(transaction_datetime) AS episode_end,
       count(*) AS rows, sum(volume_anomaly) AS volume_flags, sum(error_anomaly) AS error_flags
FROM numbered GROUP BY channel, episode)"""

ANOMALY_EPISODES_SQL = _WITH_EPISODES + "\nSELECT * FROM episodes"

EPISODE_CAUSES_SQL = _WITH_EPISODES + """,
spans AS (SELECT r.channel, r.responsecode, e.episode_start, e.episode_end
          FROM raw_parsed r LEFT JOIN episodes e ON r.channel = e.channel
           AND r.transaction_datetime BETWEEN e.episode_start - INTERVAL 60 SECOND AND e.episode_end
          WHERE r.channel IS NOT NULL AND r.transaction_datetime IS NOT NULL),
usual AS (SELECT channel, responsecode, count(*) AS n FROM spans WHERE episode_start IS NULL GROUP BY ALL),
totals AS (SELECT channel, sum(n) AS n FROM usual GROUP BY channel),
mix AS (SELECT channel, episode_start, episode_end, responsecode, count(*) AS rows
        FROM spans WHERE episode_start IS NOT NULL GROUP BY ALL)
SELECT m.channel, m.episode_start, m.episode_end, m.responsecode, m.rows,
       m.rows / sum(m.rows) OVER (PARTITION BY m.channel, m.episode_start) AS share,
       CASE WHEN t.n > 0 THEN coalesce(u.n, 0) / t.n END AS usual_share
FROM mix m LEFT JOIN totals t ON t.channel = m.channel
LEFT JOIN usual u ON u.channel = m.channel AND u.responsecode IS NOT DISTINCT FROM m.responsecode"""

ANOMALY_COUNTS_BY_CHANNEL_DAY_SQL = Q.WITH_RAW_ANOMALIES + """SELECT channel, CAST(transaction_datetime AS DATE) AS day,
       count(*) AS flagged, sum(volume_anomaly) AS volume_flags, sum(error_anomaly) AS error_flags,
       sum(volume_anomaly * error_anomaly) AS both_flags
FROM flagged WHERE volume_anomaly = 1 OR error_anomaly = 1 GROUP BY 1, 2"""


def warm_metrics_append(spark: SparkSession, data_dir: str, url: str, table: str,
                        properties: dict | None = None) -> tuple[DataFrame, int]:
    """Append the raw log's trailing metrics to the relational ``table`` at
    ``url``, skipping rows already there (by ``row_id``), so that replaying a
    batch adds nothing.  Returns the metrics and the number of rows appended."""
    from txpulse.sources.jdbc import jdbc_append_once
    metrics = trailing_channel_metrics(spark, data_dir)
    return metrics, jdbc_append_once(metrics, url, table, S.ROW_ID, properties)


def channel_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per channel and UTC day of the cleaned history: transactions,
    failure rate, transactions flagged by the anomaly monitor and the longest
    silence (seconds to the channel's next transaction, counted on the day the
    silence starts; null on a channel's last second)."""
    from txpulse.functions import utc_day
    from txpulse.operators import reports
    cleaned = cleaned_table(spark, data_dir)
    mon = Monitor.on_cleaned(cleaned)
    day = utc_day(F.timestamp_seconds(F.col(S.SECONDS)))
    hits = A.anomalous_seconds(mon.flagged())
    flagged = hits.groupBy(S.CHANNEL, day.alias("day")).agg(F.sum("rows").cast("bigint").alias("flagged"))
    timed = mon.per_second.filter(F.col(S.CHANNEL).isNotNull() & F.col(S.SECONDS).isNotNull())
    gaps = (reports.channel_gaps(timed.select(S.CHANNEL, F.col(S.SECONDS).alias("_s")))
            .groupBy(S.CHANNEL, utc_day(F.timestamp_seconds("_s")).alias("day"))
            .agg(F.max(F.col("_next") - F.col("_s")).cast("bigint").alias("longest_gap_seconds")))
    summary = reports.daily_channel_summary(cleaned).filter(F.col(S.CHANNEL).isNotNull()).select(
        S.CHANNEL, "day", "transactions", "failure_rate")
    return (summary.join(flagged, [S.CHANNEL, "day"], "left").join(gaps, [S.CHANNEL, "day"], "left")
            .select(S.CHANNEL, "day", "transactions", "failure_rate",
                    F.coalesce(F.col("flagged"), F.lit(0)).cast("bigint").alias("flagged"), "longest_gap_seconds"))


CHANNEL_HEALTH_SCORECARD_SQL = ("WITH " + ",\n".join([Q.CLEAN_CTES, Q.metrics_ctes("clean"), Q.baselines_cte(),
                                                     Q.flagged_cte()]) + f""",
daily AS (SELECT channel, CAST(transaction_datetime AS DATE) AS day, count(*) AS transactions,
                 sum({Q.FAILURE}) / count(*) AS failure_rate
          FROM clean WHERE transaction_datetime IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2),
hits AS (SELECT channel, CAST(transaction_datetime AS DATE) AS day, count(*) AS flagged FROM flagged
         WHERE volume_anomaly = 1 OR error_anomaly = 1 GROUP BY 1, 2),
secs AS (SELECT DISTINCT channel, CAST(epoch(transaction_datetime) AS BIGINT) AS s FROM clean
         WHERE transaction_datetime IS NOT NULL AND channel IS NOT NULL),
nexts AS (SELECT channel, s, lead(s) OVER (PARTITION BY channel ORDER BY s) - s AS gap FROM secs),
gaps AS (SELECT channel, CAST(to_timestamp(s) AT TIME ZONE 'UTC' AS DATE) AS day, max(gap) AS longest_gap_seconds
         FROM nexts GROUP BY 1, 2)
SELECT d.channel, d.day, d.transactions, d.failure_rate, coalesce(h.flagged, 0) AS flagged, g.longest_gap_seconds
FROM daily d LEFT JOIN hits h USING (channel, day) LEFT JOIN gaps g USING (channel, day)""")
