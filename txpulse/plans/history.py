"""Jobs on the transaction history: cleaning, profiling, repeat reports,
operational reports and cheap summaries.  Each takes ``(spark, data_dir)``;
jobs with a sink also accept an output path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txpulse import schema as S
from txpulse.functions import utc_day
from txpulse.operators import approx, profile, reports
from txpulse.operators import clean as C
from txpulse.operators.day_profiles import day_profiles, merge_profiles
from txpulse.plans import inputs
from txpulse.plans import sql_fragments as Q
from txpulse.plans.monitor import raw_monitor
from txpulse.plans.record_store import RecordStore
from txpulse.session import scratch_path
from txpulse.sources.csv import csv_scan, csv_sink
from txpulse.sources.tables import path_exists
from txpulse.streaming.arrivals import earliest_copies


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_transactions(inputs.trx_log(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned history: repeats and voucher dropped, parts parsed, timestamp
    built, type spellings unified.  The table is written as headed CSV
    (overwriting, trailing spaces kept) to ``out`` or a fresh folder under the
    shared one, and the written table is returned."""
    cleaned, out = cleaned_history(spark, data_dir), out or scratch_path(spark, "cleaned-history")
    csv_sink(cleaned, out)
    schema = T.StructType([cleaned.schema[c] for c in S.CLEAN_COLUMNS])
    return csv_scan(spark, out, schema)


def history_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The cleaned history with the live day added, late and untimed records
    too.  Its records are kept in ``out``, or a fresh folder; the log is added on
    the first run only, and adding the same day again leaves them as they were."""
    log, feed = inputs.trx_log(spark, data_dir), inputs.trx_feed(spark, data_dir)
    out = out or scratch_path(spark, "history")
    store = RecordStore(spark, f"{out}/records")
    if not path_exists(spark, f"{out}/log-added"):
        store.add(log, "log")
        spark.range(1).write.mode("overwrite").parquet(f"{out}/log-added")
    store.add(earliest_copies(feed), "feed")
    return store.cleaned()


def _written(rows: DataFrame, out: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(out)
    return rows.sparkSession.read.parquet(out)


def invalid_time_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cleaned rows without a timestamp, with the first reason and the raw time
    texts; written to ``out`` or a fresh folder under the shared one."""
    rows = C.invalid_time_quarantine(inputs.trx_log(spark, data_dir))
    return _written(rows, out or scratch_path(spark, "invalid-times"))


def duplicate_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows dropped as repeats, with the row kept instead and the group size;
    written to ``out`` or a fresh folder under the shared one."""
    rows = C.duplicate_rows(inputs.trx_log(spark, data_dir))
    return _written(rows, out or scratch_path(spark, "duplicate-rows"))


def near_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating another in every field but the voucher."""
    return C.near_duplicate_rows(inputs.trx_log(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_schema(inputs.trx_log(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_shape(inputs.trx_log(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(inputs.trx_log(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_numeric(inputs.trx_log(spark, data_dir))


def profile_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_numeric_approx(inputs.trx_log(spark, data_dir))


def recent_numeric_profile(spark: SparkSession, data_dir: str, days: int = 7, out: str | None = None) -> DataFrame:
    """The numeric profile of the history's last ``days`` days, merged from the
    profiles of single days.  These are written to ``out``, or a fresh folder,
    where the profile of any other range can be had without the history."""
    out = out or scratch_path(spark, "day-profiles")
    day_profiles(inputs.trx_log(spark, data_dir)).write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    last = F.lit(stored.agg(F.max("day")).first()[0]).cast("date")
    return merge_profiles(stored.where(F.col("day") > F.date_sub(last, days)))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_nulls(inputs.trx_log(spark, data_dir))


def distinct_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(inputs.trx_log(spark, data_dir), S.TYPE)


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_spelling_audit(inputs.trx_log(spark, data_dir))


def daily_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_channel_summary(cleaned_history(spark, data_dir))


def daily_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_failure_trend(reports.daily_channel_summary(cleaned_history(spark, data_dir)))


def code_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.code_failure_ranking(cleaned_history(spark, data_dir))


def hourly_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_failure_profile(cleaned_history(spark, data_dir))


def failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_rollup(cleaned_history(spark, data_dir))


def response_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.response_code_mix(cleaned_history(spark, data_dir))


def silent_channel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silent_channel_gaps(cleaned_history(spark, data_dir))


def busiest_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_minutes(cleaned_history(spark, data_dir))


def approx_trailing_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of each channel's trailing volume."""
    return approx.trailing_volume_quantiles(raw_monitor(spark, data_dir).per_second)


def approx_distinct_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of cleaned, timed rows: rows and estimated distinct vouchers.

    Repeat removal keeps the voucher in its group key, so each surviving row
    still carries its own voucher and no join back to the log is needed."""
    survivors = C.deduplicate(inputs.trx_log(spark, data_dir))
    timed = C.add_clock(C.parse_numbers(survivors)).filter(F.col(S.DATETIME).isNotNull())
    return approx.distinct_vouchers_by_day(timed.withColumn("day", utc_day(S.DATETIME)))


def approx_top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent operation codes of the raw log."""
    return approx.top_values(inputs.trx_log(spark, data_dir), S.CODE, 10)


# Reference SQL, stated row by row over the views trx_log, trx_feed, score_batch.

CLEAN_TRANSACTIONS_SQL = Q.WITH_CLEAN + f"SELECT {Q.CLEAN_SELECT} FROM clean"

HISTORY_REFRESH_SQL = "WITH " + ",\n".join([
    Q.RAW_LOG, Q.raw_cte("raw_feed", "trx_feed", extra=["arrived_at"])]) + f""",
records AS (SELECT 'log' AS source, row_id, {', '.join(Q.TEXT_COLUMNS)} FROM raw_log
            UNION ALL
            SELECT 'feed', row_id, {', '.join(Q.TEXT_COLUMNS)} FROM raw_feed
            QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY arrived_at) = 1),
firsts AS (SELECT * FROM records
           QUALIFY row_number() OVER (PARTITION BY {', '.join(Q.TEXT_COLUMNS)} ORDER BY source DESC, row_id) = 1),
{Q.parsed_cte("refreshed", "firsts", "source, row_id")}
SELECT source, {Q.CLEAN_SELECT} FROM refreshed"""

INVALID_TIME_QUARANTINE_SQL = Q.WITH_CLEAN + """SELECT c.row_id,
       CASE WHEN c.finaltrxyear IS NULL OR c.finaltrxmonth IS NULL OR c.finaltrxday IS NULL OR c.finaltrxhour IS NULL
                 OR c.finaltrxhour < 0 THEN 'unparsed'
            WHEN c.hour IS NULL THEN 'hour_out_of_range'
            WHEN c.minute > 59 OR c.second > 59 THEN 'clock_out_of_range'
            ELSE 'no_such_date' END AS reason,
       d.finaltrxyear, d.finaltrxmonth, d.finaltrxday, d.finaltrxhour
FROM clean c JOIN dedup d ON c.row_id = d.row_id
WHERE c.transaction_datetime IS NULL"""

_GROUP_ALL = ("channel, devicenameid, transactioncode, transactiontype, finaltrxyear, finaltrxmonth, finaltrxday, "
              "finaltrxhour, responsecode")

DUPLICATE_ROWS_SQL = "WITH " + Q.RAW_LOG + f""",
g AS (SELECT row_id, min(row_id) OVER (PARTITION BY {_GROUP_ALL}, transactionvouchernumber) AS kept_row_id,
             count(*) OVER (PARTITION BY {_GROUP_ALL}, transactionvouchernumber) AS group_size FROM raw_log)
SELECT row_id, kept_row_id, group_size FROM g WHERE row_id <> kept_row_id"""

NEAR_DUPLICATE_ROWS_SQL = "WITH " + Q.RAW_LOG + f""",
g AS (SELECT row_id, min(row_id) OVER (PARTITION BY {_GROUP_ALL}) AS first_row_id,
             count(DISTINCT transactionvouchernumber) OVER (PARTITION BY {_GROUP_ALL})
             + max(CASE WHEN transactionvouchernumber IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY {_GROUP_ALL})
               AS vouchers
      FROM raw_log)
SELECT row_id, first_row_id, vouchers FROM g WHERE vouchers >= 2"""

_RAW_COLS = ["row_id"] + Q.TEXT_COLUMNS

PROFILE_SCHEMA_SQL = "WITH " + Q.RAW_LOG + "\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{'bigint' if c == 'row_id' else 'string'}' AS data_type, "
    f"count({c}) AS non_null FROM raw_log" for i, c in enumerate(_RAW_COLS))

PROFILE_SHAPE_SQL = "SELECT count(*) AS row_count, 10 AS column_count FROM trx_log"

PREVIEW_ROWS_SQL = "WITH " + Q.RAW_LOG + "\nSELECT * FROM raw_log ORDER BY row_id LIMIT 5"

_NUM_TYPES = {"finaltrxyear": "INTEGER", "finaltrxmonth": "INTEGER", "finaltrxday": "INTEGER",
              "finaltrxhour": "BIGINT", "responsecode": "INTEGER"}

_NUMERIC_LONG = "WITH " + Q.RAW_LOG + ",\nlong AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({Q.num(c, t)} AS DOUBLE) AS value FROM raw_log"
    for c, t in _NUM_TYPES.items()) + ")\n"

PROFILE_NUMERIC_SQL = _NUMERIC_LONG + """SELECT column_name, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY column_name"""

PROFILE_NULLS_SQL = "WITH " + Q.RAW_LOG + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {Q.num(c, _NUM_TYPES[c]) if c in _NUM_TYPES else c} IS NULL) AS parsed_null_count "
    f"FROM raw_log" for c in _RAW_COLS)

DISTINCT_TRANSACTION_TYPES_SQL = "WITH " + Q.RAW_LOG + """,
f AS (SELECT transactiontype, min(row_id) AS first_row_id FROM raw_log GROUP BY transactiontype)
SELECT CAST(row_number() OVER (ORDER BY first_row_id) AS INTEGER) AS ord, transactiontype, first_row_id FROM f"""

LABEL_SPELLING_AUDIT_SQL = "WITH " + Q.RAW_LOG + f""",
f AS (SELECT transactiontype, count(*) AS rows FROM raw_log GROUP BY transactiontype)
SELECT transactiontype, {Q.TYPE_CLEAN} AS normalized_type, {Q.CATEGORY} AS transaction_category,
       CASE WHEN upper(trim(transactiontype)) = 'MONETARIA' THEN 'FINANCIAL' ELSE 'NON_FINANCIAL' END AS label_category,
       rows
FROM f"""

DAILY_CHANNEL_SUMMARY_SQL = Q.WITH_CLEAN + f"""SELECT CAST(transaction_datetime AS DATE) AS day, channel,
       count(*) AS transactions, sum({Q.FAILURE}) AS failures, sum({Q.FAILURE}) / count(*) AS failure_rate,
       count(DISTINCT transactioncode) AS distinct_codes,
       sum(CASE WHEN contains(transactiontype, 'MONETARIA') THEN 1 ELSE 0 END) AS financial
FROM clean WHERE transaction_datetime IS NOT NULL GROUP BY 1, 2"""

DAILY_FAILURE_TREND_SQL = Q.WITH_CLEAN + f""", s AS (
SELECT CAST(transaction_datetime AS DATE) AS day, channel, sum({Q.FAILURE}) / count(*) AS failure_rate
FROM clean WHERE transaction_datetime IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2)
SELECT channel, day, failure_rate, lag(day) OVER w AS prev_day, lag(failure_rate) OVER w AS prev_failure_rate,
       failure_rate - lag(failure_rate) OVER w AS change
FROM s WINDOW w AS (PARTITION BY channel ORDER BY day)"""

CODE_FAILURE_RANKING_SQL = Q.WITH_CLEAN + f""", c AS (
SELECT transactioncode, count(*) AS rows, sum({Q.FAILURE}) AS failures, sum({Q.FAILURE}) / count(*) AS failure_rate
FROM clean WHERE transactioncode IS NOT NULL GROUP BY 1 HAVING count(*) >= 30)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY failure_rate DESC, rows DESC, transactioncode) AS INTEGER) AS rank,
                      transactioncode, rows, failures, failure_rate FROM c) WHERE rank <= 20"""

HOURLY_FAILURE_PROFILE_SQL = Q.WITH_CLEAN + f"""SELECT channel, hour, count(*) AS rows, sum({Q.FAILURE}) AS failures,
       sum({Q.FAILURE}) / count(*) AS failure_rate
FROM clean WHERE hour IS NOT NULL GROUP BY 1, 2"""

FAILURE_ROLLUP_SQL = Q.WITH_CLEAN + f"""SELECT CASE grouping(channel, devicenameid) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END
         AS level, channel, devicenameid, count(*) AS rows, sum({Q.FAILURE}) AS failures,
       sum({Q.FAILURE}) / count(*) AS failure_rate
FROM clean GROUP BY ROLLUP (channel, devicenameid)"""

RESPONSE_CODE_MIX_SQL = Q.WITH_CLEAN + """, c AS (SELECT channel, responsecode, count(*) AS rows FROM clean GROUP BY 1, 2)
SELECT channel, responsecode, rows, rows / sum(rows) OVER (PARTITION BY channel) AS share FROM c"""

SILENT_CHANNEL_GAPS_SQL = Q.WITH_CLEAN + """, t AS (
SELECT DISTINCT channel, transaction_datetime FROM clean WHERE channel IS NOT NULL AND transaction_datetime IS NOT NULL),
n AS (SELECT channel, transaction_datetime AS gap_start,
             lead(transaction_datetime) OVER (PARTITION BY channel ORDER BY transaction_datetime) AS gap_end FROM t)
SELECT channel, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM n WHERE epoch(gap_end) - epoch(gap_start) > 900"""

BUSIEST_MINUTES_SQL = Q.WITH_CLEAN + """, m AS (
SELECT date_trunc('minute', transaction_datetime) AS minute_start, count(*) AS transactions,
       count(DISTINCT channel) AS channels
FROM clean WHERE transaction_datetime IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY transactions DESC, minute_start) AS INTEGER) AS rank,
                      minute_start, transactions, channels FROM m) WHERE rank <= 10"""

APPROX_TOP_CODES_SQL = "WITH " + Q.RAW_LOG + """, c AS (
SELECT transactioncode, count(*) AS estimated_rows FROM raw_log WHERE transactioncode IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY estimated_rows DESC, transactioncode) AS INTEGER) AS rank,
                      transactioncode, estimated_rows FROM c) WHERE rank <= 10"""
