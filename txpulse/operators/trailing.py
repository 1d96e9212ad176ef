"""Trailing per-channel metrics: volume, success rate and error rate over the
61 whole seconds ending at each transaction's own second.

The frame of a row is every row of the same channel whose second lies from 60
before to equal to its own (``RANGE BETWEEN 60 PRECEDING AND CURRENT ROW``).
A plain ``Window.partitionBy(channel)`` would put each channel, however hot, in
one task.  Instead:

1. rows are folded to one row per (channel, second) with a partially
   aggregated group-by, so the shuffle carries counts, not transactions;
2. each second is also copied into the next hour bucket when its frame reaches
   it, and the frame runs per (channel, hour bucket): many small window
   partitions, at most 3,660 seconds each;
3. per-row results join the compact per-second table back on (channel, second).

Every metric of a row depends only on its (channel, second), so baselines,
anomaly flags, dashboards and snapshots are all computed from the compact
table, and only outputs that list transactions touch the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import category, epoch_seconds, hour_timestamp, success_flag
from txpulse.operators.clean import add_clock, parse_numbers

FRAME_SECONDS = 60
BUCKET_SECONDS = 3600

# Columns of the compact per-second table.
ROWS = "rows"              # transactions in the (channel, second)
SUCCESSES = "successes"    # of which successful
LAST_ROW_ID = "last_row_id"


def monitor_rows(df: DataFrame, time_mode: str = "packed") -> DataFrame:
    """Per-row monitor inputs: ``row_id, channel, transaction_datetime,
    transaction_time_seconds, is_successful, transaction_category``.

    ``df`` is either the raw log (text parts, reading rule applied) or the
    cleaned history (which already carries ``transaction_datetime``).
    ``time_mode`` selects how raw text is read: ``"packed"`` decodes HHMMSSCC
    clock times; ``"hour"`` reads the column as a plain hour, giving on-the-hour
    timestamps.  Cleaned input is always taken as is.
    """
    if S.DATETIME not in df.columns:
        if time_mode not in ("packed", "hour"):
            raise ValueError(f"time_mode must be 'packed' or 'hour', not {time_mode!r}")
        parts = df.select(S.ROW_ID, S.CHANNEL, S.TYPE, *[c for c in S.NUMERIC_PARTS])
        parsed = parse_numbers(parts)
        if time_mode == "packed":
            df = add_clock(parsed)
        else:
            df = parsed.withColumn(S.DATETIME, hour_timestamp(S.YEAR, S.MONTH, S.DAY, S.PACKED_TIME))
    out = df.select(
        F.col(S.ROW_ID), F.col(S.CHANNEL), F.col(S.DATETIME),
        success_flag(S.RESPONSE).alias(S.SUCCESS), category(S.TYPE).alias(S.CATEGORY),
    )
    return out.withColumn(S.SECONDS, epoch_seconds(S.DATETIME)).select(
        S.ROW_ID, S.CHANNEL, S.DATETIME, S.SECONDS, S.SUCCESS, S.CATEGORY)


def second_counts(rows: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """``rows``, ``successes`` and ``last_row_id`` of every (key, second).  Rows
    without a time form one group per key with a null second."""
    return rows.groupBy(key, S.SECONDS).agg(
        F.count(F.lit(1)).alias(ROWS),
        F.sum(S.SUCCESS).cast("bigint").alias(SUCCESSES),
        F.max(S.ROW_ID).alias(LAST_ROW_ID),
    )


def second_metrics(rows: DataFrame, key: str = S.CHANNEL, frame_seconds: int = FRAME_SECONDS,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Compact trailing metrics of transactions: :func:`frame_metrics` over their :func:`second_counts`."""
    return frame_metrics(second_counts(rows, key), key, frame_seconds, bucket_seconds)


def frame_metrics(per_second: DataFrame, key: str = S.CHANNEL, frame_seconds: int = FRAME_SECONDS,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Compact trailing metrics: one row per (key, second) holding transactions.

    Columns: ``key, transaction_time_seconds, rows, successes, last_row_id,
    transactions_per_minute, success_rate, error_rate``.  The group without a
    time has null metrics, so that counts per key stay complete; it rides
    through the window in its own (key, null) partition.
    """
    if bucket_seconds <= frame_seconds:
        raise ValueError("bucket_seconds must exceed frame_seconds")
    home = F.floor(F.col(S.SECONDS) / bucket_seconds)
    reach = F.floor((F.col(S.SECONDS) + frame_seconds) / bucket_seconds)
    spread = per_second.withColumn("_home", home).withColumn(
        "_bucket", F.explode_outer(F.sequence(F.col("_home"), reach)))
    w = Window.partitionBy(key, "_bucket").orderBy(S.SECONDS).rangeBetween(-frame_seconds, 0)
    timed = F.col(S.SECONDS).isNotNull()
    framed = (spread
              .withColumn(S.TPM, F.when(timed, F.sum(ROWS).over(w)))
              .withColumn("_frame_successes", F.when(timed, F.sum(SUCCESSES).over(w)))
              .filter(F.col("_bucket").eqNullSafe(F.col("_home"))))
    success_rate = F.lit(100.0) * F.col("_frame_successes") / F.col(S.TPM)
    return framed.select(
        key, S.SECONDS, ROWS, SUCCESSES, LAST_ROW_ID, F.col(S.TPM).cast("bigint").alias(S.TPM),
        success_rate.alias(S.SUCCESS_RATE),
    ).withColumn(S.ERROR_RATE, F.lit(100.0) - F.col(S.SUCCESS_RATE))


# Untimed rows join on a negative key that no second has, spread over this many
# values so that they never gather in one task.
UNTIMED_SPREAD = 4096


def row_metrics(rows: DataFrame, per_second: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """Per-row trailing metrics: each row left-joins its (key, second).

    Rows without a time get a negative join key (spread by a hash of the row
    label) that matches nothing, so they keep null metrics without a second
    pass over the rows and without gathering under one null key.
    """
    join_key = F.coalesce(F.col(S.SECONDS), -1 - F.pmod(F.xxhash64(S.ROW_ID), F.lit(UNTIMED_SPREAD)))
    r = rows.withColumn("_k", join_key).alias("r")
    p = per_second.select(key, F.col(S.SECONDS).alias("_k"), S.TPM, S.SUCCESS_RATE, S.ERROR_RATE).alias("p")
    joined = r.join(p, F.col(f"r.{key}").eqNullSafe(F.col(f"p.{key}")) & (F.col("r._k") == F.col("p._k")), "left")
    return joined.select(*[F.col(f"r.{c}") for c in rows.columns],
                         F.col(f"p.{S.TPM}"), F.col(f"p.{S.SUCCESS_RATE}"), F.col(f"p.{S.ERROR_RATE}"))


def trailing_metrics(rows: DataFrame, key: str = S.CHANNEL, frame_seconds: int = FRAME_SECONDS,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per-row trailing metrics of :func:`monitor_rows` output, in the column
    order of the monitor's metrics table."""
    per_second = second_metrics(rows, key, frame_seconds, bucket_seconds)
    return row_metrics(rows, per_second, key).select(*S.METRIC_COLUMNS)
