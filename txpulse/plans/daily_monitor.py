"""The channel monitor on new records only.

:class:`MonitorStore` keeps what later runs need of the transactions seen so far:

* ``history``: transactions and successes per channel and second, by day;
* ``records``: the records added since, by day;
* ``moments``: mean and squared distances of each channel's metrics, by day;
* ``baselines``: the moments of all days merged, one row per channel.

A new record changes the metrics of its own second and of the 60 seconds after
it.  So a run reads the days that its records touch, with 60 seconds of lead-in
from the days before, and replaces the moments of these days.  Every table but
``records`` follows from the others, and a record is added only once, so a run
that was stopped is repaired by starting it again with the same records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.operators import anomalies as A
from txpulse.operators.trailing import FRAME_SECONDS, LAST_ROW_ID, ROWS, SUCCESSES
from txpulse.operators.trailing import frame_metrics, monitor_rows, second_counts
from txpulse.plans import inputs
from txpulse.plans import sql_fragments as Q
from txpulse.session import scratch_path, written_table
from txpulse.sources.tables import path_exists
from txpulse.streaming.arrivals import earliest_copies

DAY = "day"
DAY_SECONDS = 86400

# Columns of the tables that are kept by day; a table without rows has no file to tell them.
SCHEMAS = {
    "history": f"{S.CHANNEL} string, {S.SECONDS} bigint, {ROWS} bigint, {SUCCESSES} bigint, {LAST_ROW_ID} bigint, day int",
    "records": f"{S.ROW_ID} bigint, {S.CHANNEL} string, {S.DATETIME} timestamp, {S.SECONDS} bigint, {S.SUCCESS} int, "
               f"{S.CATEGORY} string, day int",
    "moments": f"{S.CHANNEL} string, rows bigint, mean_tpm double, mean_error double, squares_tpm double, "
               "squares_error double, day int",
}


def epoch_day(seconds: str = S.SECONDS) -> Column:
    """Days since 1970 of a time in epoch seconds; null for null."""
    return F.floor(F.col(seconds) / DAY_SECONDS).cast("int")


def within_days(days: list[int | None], lead_in: int = 0) -> Column:
    """Rows of the given days (None: rows without a time) and of the ``lead_in``
    seconds before each; as a filter on ``day``, it prunes partitions."""
    timed = [d for d in days if d is not None]
    before = [d - 1 for d in timed] if lead_in else []
    near_end = F.col(S.SECONDS) >= (F.col(DAY) + 1) * DAY_SECONDS - lead_in
    kept = F.col(DAY).isin(timed + before) & (F.col(DAY).isin(timed) | near_end)
    return kept | F.col(DAY).isNull() if None in days else kept


@dataclass
class MonitorStore:
    """The monitor's tables under the folder ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else self.spark.read
        return reader.parquet(self.path(name))

    def _write_days(self, df: DataFrame, name: str, mode: str, replaced: str = "static") -> None:
        # One file for each day, however busy: a day has one row per channel and second at most.
        (df.repartition(DAY).write.mode(mode).option("partitionOverwriteMode", replaced)
         .partitionBy(DAY).parquet(self.path(name)))

    def _write_baselines(self) -> None:
        A.merge_moments(self.table("moments")).write.mode("overwrite").parquet(self.path("baselines"))

    def begin(self, log: DataFrame) -> None:
        """Monitor the whole history ``log`` once, unless this store already has."""
        if path_exists(self.spark, self.path("begun")):
            return
        counts = second_counts(monitor_rows(log)).withColumn(DAY, epoch_day())
        self._write_days(counts, "history", "overwrite")
        self._write_days(A.day_moments(frame_metrics(self.table("history").drop(DAY))), "moments", "overwrite")
        self._write_baselines()
        self.spark.range(1).write.mode("overwrite").parquet(self.path("begun"))

    def _add(self, rows: DataFrame) -> None:
        """Add the records whose ``row_id`` is new; stored ids outside the range of the given ones are not read."""
        if path_exists(self.spark, self.path("records")):
            span = rows.agg(F.min(S.ROW_ID), F.max(S.ROW_ID)).first()
            known = self.table("records").where(F.col(S.ROW_ID).between(*span)).select(S.ROW_ID)
            rows = rows.join(known, S.ROW_ID, "left_anti")
        rows.write.mode("append").partitionBy(DAY).parquet(self.path("records"))

    def day_metrics(self, days: list[int | None]) -> DataFrame:
        """Trailing metrics per channel and second of the given days."""
        counts = [S.CHANNEL, S.SECONDS, ROWS, SUCCESSES, LAST_ROW_ID]
        near = within_days(days, FRAME_SECONDS)
        seconds = self.table("history").where(near).select(*counts).unionByName(
            second_counts(self.table("records").where(near)).select(*counts))
        merged = seconds.groupBy(S.CHANNEL, S.SECONDS).agg(
            F.sum(ROWS).alias(ROWS), F.sum(SUCCESSES).alias(SUCCESSES), F.max(LAST_ROW_ID).alias(LAST_ROW_ID))
        return frame_metrics(merged).withColumn(DAY, epoch_day()).where(within_days(days)).drop(DAY)

    def add_records(self, feed: DataFrame) -> DataFrame:
        """Add ``feed``, raw rows with one for each record, and return the anomalies among them.

        Baselines are those of all records so far, these included; the anomalies
        are kept in ``anomalies`` until the next run.  Records given before are
        not added again, and are judged as they were first given.
        """
        given = written_table(monitor_rows(feed).withColumn(DAY, epoch_day()), "new-records")
        self._add(given)
        ids = given.select(S.ROW_ID)
        later = F.floor((F.col(S.SECONDS) + FRAME_SECONDS) / DAY_SECONDS).cast("int")
        days = [r[0] for r in given.select(F.explode(F.array(DAY, later))).distinct().collect()]
        metrics = written_table(self.day_metrics(days), "touched-seconds")
        self._write_days(A.day_moments(metrics), "moments", "overwrite", "dynamic")
        self._write_baselines()
        records = self.table("records").where(within_days(days)).join(ids, S.ROW_ID, "left_semi")
        flagged = A.flag_seconds(metrics, self.table("baselines"))
        (A.anomaly_rows(records, flagged).select(*A.ANOMALY_COLUMNS)
         .write.mode("overwrite").parquet(self.path("anomalies")))
        return self.table("anomalies")


def monitor_new_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Anomalies among the live day's records, judged with the history and by
    baselines that include them.  The store in ``out``, or in a fresh folder,
    monitors the history on its first run only."""
    store = MonitorStore(spark, out or scratch_path(spark, "monitor-store"))
    store.begin(inputs.trx_log(spark, data_dir))
    return store.add_records(earliest_copies(inputs.trx_feed(spark, data_dir)))


# Reference SQL: the full run over history and new records together; ``row_id.new`` tells them apart.
MONITOR_NEW_DAY_SQL = "WITH " + ",\n".join([
    Q.RAW_LOG, Q.RAW_PARSED, Q.raw_cte("raw_feed", "trx_feed", extra=["arrived_at"]),
    "first_copies AS (SELECT * FROM raw_feed QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) = 1)",
    Q.parsed_cte("feed_parsed", "first_copies", "row_id", clean_type=False),
    """records AS (
  SELECT {'new': 0, 'id': row_id} AS row_id, channel, transaction_datetime, responsecode, transactiontype FROM raw_parsed
  UNION ALL
  SELECT {'new': 1, 'id': row_id}, channel, transaction_datetime, responsecode, transactiontype FROM feed_parsed)""",
    Q.metrics_ctes("records"), Q.baselines_cte(), Q.flagged_cte()]) + f"""
SELECT {Q.ANOMALY_SELECT.replace('row_id', 'row_id.id AS row_id', 1)}
FROM flagged WHERE row_id.new = 1 AND (volume_anomaly = 1 OR error_anomaly = 1)"""
