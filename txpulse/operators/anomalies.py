"""Per-channel baselines and z-score anomaly flags.

A channel's baseline is the mean and sample standard deviation of its rows'
trailing volume and error rate over the whole history.  A row is anomalous
when either metric lies strictly more than three deviations from the mean.
Everything is computed on the compact per-second table, weighting each second
by its number of rows, which gives exactly the row-level statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import utc_day
from txpulse.functions.clock import epoch_seconds
from txpulse.operators.trailing import ROWS, SUCCESSES

Z_LIMIT = 3.0

BASELINE_COLUMNS = ["avg_tpm", "stddev_tpm", "avg_error", "stddev_error"]
ANOMALY_COLUMNS = [S.ROW_ID, S.CHANNEL, S.DATETIME, S.TPM, S.SUCCESS_RATE, S.ERROR_RATE,
                   *BASELINE_COLUMNS, "volume_anomaly", "error_anomaly"]


# Moments of trailing volume and error rate: a mean and the squared distances to it.
MOMENTS = {"tpm": S.TPM, "error": S.ERROR_RATE}


def day_moments(per_second: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """Per key and ``day`` (days since 1970, null for rows without a time): the
    number of ``rows`` with metrics, and for volume and error rate their mean and
    the sum of squared distances to it.  Days can be merged in any order.

    Distances are taken to the day's own mean, which keeps them numerically
    stable; a window holds at most the 86,400 seconds of one key and day.
    """
    w, group = F.col(ROWS), Window.partitionBy(key, "day")
    has = F.col(S.TPM).isNotNull()
    seconds = per_second.withColumn("day", F.floor(F.col(S.SECONDS) / 86400).cast("int"))
    centred = seconds.withColumns({f"mean_{m}": F.sum(w * F.col(c)).over(group) / F.sum(F.when(has, w)).over(group)
                                   for m, c in MOMENTS.items()})
    return centred.groupBy(key, "day").agg(
        F.coalesce(F.sum(F.when(has, w)), F.lit(0)).alias("rows"),
        *[F.max(f"mean_{m}").alias(f"mean_{m}") for m in MOMENTS],
        *[F.sum(w * F.pow(F.col(c) - F.col(f"mean_{m}"), 2)).alias(f"squares_{m}") for m, c in MOMENTS.items()])


def merge_moments(moments: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """Baselines from :func:`day_moments`: one row per key value (null included)
    with ``rows``, mean and sample deviation of volume and error rate.  Rows
    without metrics do not count; a deviation over fewer than two rows is null."""
    w, group = F.col("rows"), Window.partitionBy(key)
    centred = moments.withColumns({
        f"_{m}": F.try_divide(F.sum(w * F.col(f"mean_{m}")).over(group), F.sum(w).over(group)) for m in MOMENTS})
    n = F.sum(w)

    def deviation(m: str) -> Column:
        apart = w * F.pow(F.col(f"mean_{m}") - F.col(f"_{m}"), 2)
        return F.when(n >= 2, F.sqrt(F.sum(F.col(f"squares_{m}") + apart) / (n - 1)))

    return centred.groupBy(key).agg(
        n.cast("bigint").alias("rows"),
        F.max("_tpm").alias("avg_tpm"), deviation("tpm").alias("stddev_tpm"),
        F.max("_error").alias("avg_error"), deviation("error").alias("stddev_error"))


def channel_baselines(per_second: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """Mean and sample deviation of each key's volume and error rate over its whole history."""
    return merge_moments(day_moments(per_second, key), key)


def z_flag(value, mean, deviation, limit: float = Z_LIMIT):
    """1 if |value - mean| / deviation > limit (strict, two-sided), else 0; a
    null value, or a null or zero deviation, gives 0."""
    value, mean, deviation = (F.col(c) if isinstance(c, str) else c for c in (value, mean, deviation))
    return F.when((deviation > 0) & (F.abs(value - mean) / deviation > limit), 1).otherwise(0)


def flag_seconds(per_second: DataFrame, baselines: DataFrame, key: str = S.CHANNEL,
                 limit: float = Z_LIMIT) -> DataFrame:
    """Per (key, second) with metrics: its baseline and both flags.  Rows with a
    null key drop out of the inner join, as in the monitor."""
    p = per_second.filter(F.col(S.TPM).isNotNull() & F.col(key).isNotNull()).alias("p")
    b = baselines.filter(F.col(key).isNotNull()).select(key, *BASELINE_COLUMNS).alias("b")
    j = p.join(b, F.col(f"p.{key}") == F.col(f"b.{key}"), "inner").select(
        "p.*", *[F.col(f"b.{c}") for c in BASELINE_COLUMNS])
    return j.withColumns({
        "volume_anomaly": z_flag(S.TPM, "avg_tpm", "stddev_tpm", limit),
        "error_anomaly": z_flag(S.ERROR_RATE, "avg_error", "stddev_error", limit),
    })


def anomalous_seconds(flagged: DataFrame) -> DataFrame:
    """Seconds where either flag is set."""
    return flagged.filter((F.col("volume_anomaly") == 1) | (F.col("error_anomaly") == 1))


def anomaly_rows(rows: DataFrame, flagged: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """The transactions of anomalous seconds, with metrics, baselines and flags.

    Only the anomalous seconds meet the rows: the flagged set is the hash
    side of a shuffled join (never the rows), and adaptive execution turns it
    into a broadcast when it is measured small.
    """
    hits = anomalous_seconds(flagged).drop(ROWS, SUCCESSES, "last_row_id").hint("shuffle_hash").alias("a")
    r = rows.filter(F.col(key).isNotNull() & F.col(S.SECONDS).isNotNull()).alias("r")
    j = r.join(hits, (F.col(f"r.{key}") == F.col(f"a.{key}")) & (F.col(f"r.{S.SECONDS}") == F.col(f"a.{S.SECONDS}")),
               "inner")
    return j.select(
        F.col(f"r.{S.ROW_ID}").alias(S.ROW_ID), F.col(f"r.{key}").alias(key), F.col(f"r.{S.DATETIME}").alias(S.DATETIME),
        *[F.col(f"a.{c}").alias(c) for c in ANOMALY_COLUMNS[3:]],
    )


def anomaly_counts_by_day(flagged: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """Per key and UTC day: flagged transactions, split by kind."""
    hits = anomalous_seconds(flagged)
    day = utc_day(F.timestamp_seconds(F.col(S.SECONDS)))
    w = F.col(ROWS)
    return hits.groupBy(F.col(key), day.alias("day")).agg(
        F.sum(w).alias("flagged"),
        F.sum(w * F.col("volume_anomaly")).alias("volume_flags"),
        F.sum(w * F.col("error_anomaly")).alias("error_flags"),
        F.sum(w * F.col("volume_anomaly") * F.col("error_anomaly")).alias("both_flags"),
    ).select(key, "day", *[F.col(c).cast("bigint").alias(c)
                           for c in ("flagged", "volume_flags", "error_flags", "both_flags")])


def _join_runs(runs: DataFrame, within: list[str], gap_seconds: int, totals: list[str]) -> DataFrame:
    """Join runs (``first`` to ``last``, in seconds) of one group that start at
    most ``gap_seconds`` after the one before has ended, adding up ``totals``."""
    order = Window.partitionBy(*within).orderBy("first")
    apart = F.col("first") - F.lag("last").over(order) > gap_seconds
    numbered = runs.withColumn("_apart", F.when(apart, 1).otherwise(0)).withColumn(
        "_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*within, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in totals]).drop("_run")


def anomaly_episodes(flagged: DataFrame, gap_seconds: int = 300, key: str = S.CHANNEL) -> DataFrame:
    """Incidents: per key, maximal runs of anomalous seconds in which each lies
    at most ``gap_seconds`` after the previous one.

    Rows of one second always share an episode, so seconds are joined, with
    their rows as weights: first within each key and day, then the few runs of
    the days, so that no task holds all seconds of a busy key.
    """
    w, second = F.col(ROWS), F.col(S.SECONDS)
    totals = {"rows": w, "volume_flags": w * F.col("volume_anomaly"), "error_flags": w * F.col("error_anomaly")}
    seconds = anomalous_seconds(flagged).select(
        key, F.floor(second / 86400).alias("_day"), second.alias("first"), second.alias("last"),
        *[value.alias(name) for name, value in totals.items()])
    by_day = _join_runs(seconds, [key, "_day"], gap_seconds, list(totals))
    return _join_runs(by_day, [key], gap_seconds, list(totals)).select(
        key, F.timestamp_seconds("first").alias("episode_start"), F.timestamp_seconds("last").alias("episode_end"),
        *[F.col(c).cast("bigint").alias(c) for c in totals])


def episode_causes(rows: DataFrame, episodes: DataFrame, frame_seconds: int = 60, key: str = S.CHANNEL) -> DataFrame:
    """Response codes of each episode's transactions beside the key's usual mix.

    rows: transactions with the key, a timestamp and a parsed response code.  An
    episode's transactions reach back ``frame_seconds`` before its start, since
    the trailing metrics of its first second cover them.  ``usual_share`` comes
    from the key's timed rows outside all episodes: 0 for a code that is absent
    there, null without such rows.

    Rows are counted per key, second and code first; the counts meet the
    episodes on key and hour.
    """
    code, hour = S.RESPONSE, F.floor(F.col("_s") / 3600)
    counts = (rows.where(F.col(key).isNotNull() & F.col(S.DATETIME).isNotNull())
              .groupBy(key, epoch_seconds(S.DATETIME).alias("_s"), code).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("_hour", hour))
    begin, end = epoch_seconds("episode_start") - frame_seconds, epoch_seconds("episode_end")
    spans = episodes.select(key, "episode_start", "episode_end", begin.alias("_begin"), end.alias("_end"),
                            F.explode(F.sequence(F.floor(begin / 3600), F.floor(end / 3600))).alias("_hour"))
    c, e = counts.alias("c"), spans.alias("e")
    inside = ((F.col(f"c.{key}") == F.col(f"e.{key}")) & (F.col("c._hour") == F.col("e._hour"))
              & F.col("c._s").between(F.col("e._begin"), F.col("e._end")))
    mix = (c.join(e, inside, "left").groupBy(f"c.{key}", "e.episode_start", "e.episode_end", f"c.{code}")
           .agg(F.sum("c.rows").alias("rows")))
    # Codes of one key: the usual rows have no episode, and there is one such row for each code.
    usual = F.col("episode_start").isNull()
    usual_rows = F.sum(F.when(usual, F.col("rows")))
    shares = mix.withColumns({
        "share": F.col("rows") / F.sum("rows").over(Window.partitionBy(key, "episode_start")),
        "_code_rows": F.coalesce(usual_rows.over(Window.partitionBy(key, code)), F.lit(0)),
        "_usual_rows": usual_rows.over(Window.partitionBy(key)),
    })
    return shares.where(~usual).select(key, "episode_start", "episode_end", code, "rows", "share",
                                       (F.col("_code_rows") / F.col("_usual_rows")).alias("usual_share"))
