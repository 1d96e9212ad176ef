"""Operational reports on cleaned history: daily and hourly failure figures,
code rankings, roll-ups, response-code mixes, silences and busy minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import epoch_seconds, is_failure, utc_day


def _failures():
    return F.sum(is_failure(S.RESPONSE).cast("int")).cast("bigint")


def daily_channel_summary(cleaned: DataFrame) -> DataFrame:
    """Per UTC day and channel: transactions, failures, failure rate, distinct
    codes and financial transactions, over rows with a timestamp."""
    timed = cleaned.filter(F.col(S.DATETIME).isNotNull())
    agg = timed.groupBy(utc_day(S.DATETIME).alias("day"), F.col(S.CHANNEL)).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        _failures().alias("failures"),
        F.count_distinct(S.CODE).cast("bigint").alias("distinct_codes"),
        F.count_if(F.col(S.TYPE).contains("MONETARIA")).cast("bigint").alias("financial"),
    )
    return agg.select("day", S.CHANNEL, "transactions", "failures",
                      (F.col("failures") / F.col("transactions")).alias("failure_rate"), "distinct_codes", "financial")


def daily_failure_trend(summary: DataFrame) -> DataFrame:
    """Day-over-day change of each channel's failure rate (days without rows are
    skipped).  The window runs per channel over its days only."""
    w = Window.partitionBy(S.CHANNEL).orderBy("day")
    s = summary.filter(F.col(S.CHANNEL).isNotNull())
    out = s.select(S.CHANNEL, "day", "failure_rate",
                   F.lag("day").over(w).alias("prev_day"), F.lag("failure_rate").over(w).alias("prev_failure_rate"))
    return out.withColumn("change", F.col("failure_rate") - F.col("prev_failure_rate"))


def code_failure_ranking(cleaned: DataFrame, min_rows: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` operation codes with the highest failure rate among codes with
    at least ``min_rows`` rows; ties by rows (desc) then code (binary order)."""
    per_code = cleaned.filter(F.col(S.CODE).isNotNull()).groupBy(S.CODE).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), _failures().alias("failures"))
    ranked = (per_code.filter(F.col("rows") >= min_rows)
              .withColumn("failure_rate", F.col("failures") / F.col("rows"))
              .orderBy(F.desc("failure_rate"), F.desc("rows"), F.asc(S.CODE))
              .limit(k))
    w = Window.orderBy(F.desc("failure_rate"), F.desc("rows"), F.asc(S.CODE))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), S.CODE, "rows", "failures", "failure_rate")


def hourly_failure_profile(cleaned: DataFrame) -> DataFrame:
    """Failure rate per channel and validated hour of day, days pooled."""
    agg = cleaned.filter(F.col(S.HOUR).isNotNull()).groupBy(S.CHANNEL, S.HOUR).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), _failures().alias("failures"))
    return agg.withColumn("failure_rate", F.col("failures") / F.col("rows"))


def failure_rollup(cleaned: DataFrame) -> DataFrame:
    """Failure counts per (channel, device), per channel and in total, with
    ``level`` telling subtotal nulls (1, 2) from data nulls (0)."""
    agg = cleaned.rollup(S.CHANNEL, S.DEVICE).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).cast("bigint").alias("rows"), _failures().alias("failures"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), S.CHANNEL, S.DEVICE, "rows", "failures",
                      (F.col("failures") / F.col("rows")).alias("failure_rate"))


def response_code_mix(cleaned: DataFrame) -> DataFrame:
    """Share of each parsed response code within its channel."""
    counts = cleaned.groupBy(S.CHANNEL, S.RESPONSE).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(S.CHANNEL))
    return counts.select(S.CHANNEL, S.RESPONSE, "rows", (F.col("rows") / total).alias("share"))


def channel_gaps(seconds: DataFrame) -> DataFrame:
    """``channel, _s, _next``: each second with transactions and the channel's
    next one, null after the last.

    seconds: distinct ``channel, _s``.  The next second is sought within each
    (channel, day); for a day's last second it comes from the days' first and
    last ones, in a row of its own.
    """
    secs = seconds.withColumn("_day", F.floor(F.col("_s") / 86400))
    within = secs.withColumn("_next", F.lead("_s").over(Window.partitionBy(S.CHANNEL, "_day").orderBy("_s")))
    days = secs.groupBy(S.CHANNEL, "_day").agg(F.min("_s").alias("_first"), F.max("_s").alias("_s"))
    across = days.withColumn("_next", F.lead("_first").over(Window.partitionBy(S.CHANNEL).orderBy("_day")))
    return within.where(F.col("_next").isNotNull()).select(S.CHANNEL, "_s", "_next").unionAll(
        across.select(S.CHANNEL, "_s", "_next"))


def silent_channel_gaps(cleaned: DataFrame, min_gap_seconds: int = 900) -> DataFrame:
    """Per channel, consecutive distinct transaction times more than
    ``min_gap_seconds`` apart."""
    secs = (cleaned.filter(F.col(S.CHANNEL).isNotNull() & F.col(S.DATETIME).isNotNull())
            .select(S.CHANNEL, epoch_seconds(S.DATETIME).alias("_s")).distinct())
    gaps = channel_gaps(secs).filter(F.col("_next") - F.col("_s") > min_gap_seconds)
    return gaps.select(S.CHANNEL, F.timestamp_seconds("_s").alias("gap_start"),
                       F.timestamp_seconds("_next").alias("gap_end"),
                       (F.col("_next") - F.col("_s")).cast("bigint").alias("gap_seconds"))


def busiest_minutes(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` whole minutes with the most transactions (earlier first on ties),
    with the number of distinct channels active in each."""
    timed = cleaned.filter(F.col(S.DATETIME).isNotNull())
    start = F.floor(epoch_seconds(S.DATETIME) / 60) * 60
    per_minute = timed.groupBy(start.alias("_m")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.count_distinct(S.CHANNEL).cast("bigint").alias("channels"))
    top = per_minute.orderBy(F.desc("transactions"), F.asc("_m")).limit(k)
    w = Window.orderBy(F.desc("transactions"), F.asc("_m"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.timestamp_seconds("_m").alias("minute_start"),
                      "transactions", "channels")
