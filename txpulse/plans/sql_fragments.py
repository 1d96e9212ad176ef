"""Building blocks of the reference SQL that states what each job returns.

The reference SQL is plain ANSI-style SQL as DuckDB runs it, over the tables
registered as views under their own names (``trx_log``, ``trx_feed``,
``score_batch``).  It restates the rules row by row (a plain window per
channel, plain averages) so that tests can compare the Spark jobs, which
compute the same results by other plans, against an independent statement.
"""

from __future__ import annotations

TEXT_COLUMNS = ["channel", "devicenameid", "transactioncode", "transactiontype", "finaltrxyear",
                "finaltrxmonth", "finaltrxday", "finaltrxhour", "responsecode", "transactionvouchernumber"]
SCORING_TEXT = TEXT_COLUMNS[:-1]


def read_null(c: str) -> str:
    """Reading rule: '' and 'NA' are null."""
    return f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END"


def num(c: str, t: str) -> str:
    """Number rule N(x): decimal text truncated toward zero, else null."""
    return f"TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,9))) AS {t})"


def raw_cte(name: str, table: str, label: str = "row_id", columns=None, extra=()) -> str:
    cols = ", ".join([label, *[f"{read_null(c)} AS {c}" for c in (columns or TEXT_COLUMNS)], *extra])
    return f"{name} AS (SELECT {cols} FROM {table})"


TYPE_CLEAN = ("CASE transactiontype WHEN 'No Monetaria' THEN 'No monetaria' WHEN 'No monetaria ' THEN 'No monetaria' "
              "WHEN 'No_monetaria' THEN 'No monetaria' ELSE transactiontype END")


def parsed_cte(name: str, source: str, keep: str, clean_type: bool = True) -> str:
    """Numbers, clock parts and timestamp of ``source``; ``keep`` lists the
    columns passed through in front."""
    type_expr = TYPE_CLEAN if clean_type else "transactiontype"
    return f"""{name}_n AS (
  SELECT {keep}, channel, devicenameid, transactioncode, {type_expr} AS transactiontype,
         {num('finaltrxyear', 'INTEGER')} AS finaltrxyear, {num('finaltrxmonth', 'INTEGER')} AS finaltrxmonth,
         {num('finaltrxday', 'INTEGER')} AS finaltrxday, {num('finaltrxhour', 'BIGINT')} AS finaltrxhour,
         {num('responsecode', 'INTEGER')} AS responsecode
  FROM {source}),
{name}_c AS (
  SELECT *,
         CASE WHEN finaltrxhour >= 0 AND finaltrxhour // 1000000 BETWEEN 0 AND 23
              THEN CAST(finaltrxhour // 1000000 AS INTEGER) END AS hour,
         CASE WHEN finaltrxhour >= 0 THEN CAST((finaltrxhour // 10000) % 100 AS INTEGER) END AS minute,
         CASE WHEN finaltrxhour >= 0 THEN CAST((finaltrxhour // 100) % 100 AS INTEGER) END AS second
  FROM {name}_n),
{name} AS (
  SELECT *, CASE WHEN minute <= 59 AND second <= 59
                 THEN try(make_timestamp(finaltrxyear, finaltrxmonth, finaltrxday, hour, minute, second)) END
              AS transaction_datetime
  FROM {name}_c)"""


# The raw log under the reading rule, and the cleaned history.
RAW_LOG = raw_cte("raw_log", "trx_log")
DEDUP = ("dedup AS (SELECT min(row_id) AS row_id, channel, devicenameid, transactioncode, transactiontype, "
         "finaltrxyear, finaltrxmonth, finaltrxday, finaltrxhour, responsecode, transactionvouchernumber "
         "FROM raw_log GROUP BY ALL)")
CLEAN = parsed_cte("clean", "dedup", "row_id")
CLEAN_CTES = ",\n".join([RAW_LOG, DEDUP, CLEAN])
WITH_CLEAN = "WITH " + CLEAN_CTES + "\n"

CLEAN_SELECT = ("row_id, channel, devicenameid, transactioncode, transactiontype, finaltrxyear, finaltrxmonth, "
                "finaltrxday, finaltrxhour, responsecode, hour, minute, second, transaction_datetime")

SUCCESS = "CASE WHEN responsecode IS NOT DISTINCT FROM 0 THEN 1 ELSE 0 END"
FAILURE = "CASE WHEN responsecode IS NOT DISTINCT FROM 0 THEN 0 ELSE 1 END"
CATEGORY = "CASE WHEN contains(transactiontype, 'MONETARIA') THEN 'FINANCIAL' ELSE 'NON_FINANCIAL' END"


def metrics_ctes(source: str, name: str = "metrics") -> str:
    """Trailing 60-second metrics of ``source`` rows (row_id, channel,
    transaction_datetime, responsecode, transactiontype): a plain RANGE window
    per channel over timed rows; untimed rows get null metrics."""
    return f"""{name}_in AS (
  SELECT row_id, channel, transaction_datetime, CAST(epoch(transaction_datetime) AS BIGINT) AS transaction_time_seconds,
         {SUCCESS} AS is_successful, {CATEGORY} AS transaction_category
  FROM {source}),
{name}_t AS (
  SELECT *, count(*) OVER w AS transactions_per_minute,
         100.0 * sum(is_successful) OVER w / count(*) OVER w AS success_rate
  FROM {name}_in WHERE transaction_time_seconds IS NOT NULL
  WINDOW w AS (PARTITION BY channel ORDER BY transaction_time_seconds RANGE BETWEEN 60 PRECEDING AND CURRENT ROW)),
{name} AS (
  SELECT row_id, channel, transaction_datetime, transaction_time_seconds, is_successful, transaction_category,
         CAST(transactions_per_minute AS BIGINT) AS transactions_per_minute, CAST(success_rate AS DOUBLE) AS success_rate,
         CAST(100.0 - success_rate AS DOUBLE) AS error_rate
  FROM {name}_t
  UNION ALL
  SELECT row_id, channel, transaction_datetime, transaction_time_seconds, is_successful, transaction_category,
         CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM {name}_in WHERE transaction_time_seconds IS NULL)"""


def baselines_cte(metrics: str = "metrics", name: str = "baselines") -> str:
    return f"""{name} AS (
  SELECT channel, count(transactions_per_minute) AS rows, avg(transactions_per_minute) AS avg_tpm,
         stddev_samp(transactions_per_minute) AS stddev_tpm, avg(error_rate) AS avg_error,
         stddev_samp(error_rate) AS stddev_error
  FROM {metrics} GROUP BY channel)"""


def flagged_cte(metrics: str = "metrics", baselines: str = "baselines", name: str = "flagged") -> str:
    return f"""{name} AS (
  SELECT m.row_id, m.channel, m.transaction_datetime, m.transactions_per_minute, m.success_rate, m.error_rate,
         b.avg_tpm, b.stddev_tpm, b.avg_error, b.stddev_error,
         CASE WHEN b.stddev_tpm > 0 AND abs(m.transactions_per_minute - b.avg_tpm) / b.stddev_tpm > 3 THEN 1 ELSE 0 END
           AS volume_anomaly,
         CASE WHEN b.stddev_error > 0 AND abs(m.error_rate - b.avg_error) / b.stddev_error > 3 THEN 1 ELSE 0 END
           AS error_anomaly
  FROM {metrics} m JOIN {baselines} b ON m.channel = b.channel)"""


RAW_PARSED = parsed_cte("raw_parsed", "raw_log", "row_id", clean_type=False)
WITH_RAW_METRICS = "WITH " + ",\n".join([RAW_LOG, RAW_PARSED, metrics_ctes("raw_parsed")]) + "\n"
WITH_RAW_ANOMALIES = ("WITH " + ",\n".join([RAW_LOG, RAW_PARSED, metrics_ctes("raw_parsed"), baselines_cte(),
                                            flagged_cte()]) + "\n")
ANOMALY_SELECT = ("row_id, channel, transaction_datetime, transactions_per_minute, success_rate, error_rate, avg_tpm, "
                  "stddev_tpm, avg_error, stddev_error, volume_anomaly, error_anomaly")
