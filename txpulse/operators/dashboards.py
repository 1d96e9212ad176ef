"""Dashboard feeds and live-status snapshots from the compact per-second table.

A minute's figures are plain means of its transactions' trailing metrics (an
average of per-row values, not a count of the minute's rows).  Weighting each
second by its row count gives exactly those means without touching the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.operators.trailing import LAST_ROW_ID, ROWS

DASHBOARD_COLUMNS = ["window_start", "window_end", "avg_tpm", "avg_success_rate", "avg_error_rate"]
SNAPSHOT_COLUMNS = [S.CHANNEL, S.ROW_ID, S.DATETIME, S.TPM, S.SUCCESS_RATE, S.ERROR_RATE]


def minute_dashboard(per_second: DataFrame, by: list[str] | None = None, minutes: int = 1,
                     more: dict[str, Column] | None = None) -> DataFrame:
    """Tumbling-window means of volume, success and error rate per ``by`` keys
    (none: global).  Windows are aligned to whole minutes; empty ones give no
    row, and rows without a time are left out.  ``more`` adds aggregates of a
    window's seconds, by name."""
    more = more or {}
    by = list(by or [])
    width = 60 * minutes
    timed = per_second.filter(F.col(S.SECONDS).isNotNull())
    start = F.floor(F.col(S.SECONDS) / width) * width
    w = F.col(ROWS)
    agg = timed.groupBy(*by, start.alias("_start")).agg(
        (F.sum(w * F.col(S.TPM)) / F.sum(w)).alias("avg_tpm"),
        (F.sum(w * F.col(S.SUCCESS_RATE)) / F.sum(w)).alias("avg_success_rate"),
        (F.sum(w * F.col(S.ERROR_RATE)) / F.sum(w)).alias("avg_error_rate"),
        *[aggregate.alias(name) for name, aggregate in more.items()],
    )
    return agg.select(
        *by,
        F.timestamp_seconds(F.col("_start")).alias("window_start"),
        F.timestamp_seconds(F.col("_start") + width).alias("window_end"),
        "avg_tpm", "avg_success_rate", "avg_error_rate", *more,
    )


def latest_snapshot(per_second: DataFrame, key: str = S.CHANNEL) -> DataFrame:
    """Per key (null included), the metrics of its latest row: greatest second,
    ties broken by greatest row label."""
    timed = per_second.filter(F.col(S.SECONDS).isNotNull())
    order = F.struct(F.col(S.SECONDS), F.col(LAST_ROW_ID))
    latest = timed.groupBy(key).agg(F.max_by(
        F.struct(LAST_ROW_ID, S.SECONDS, S.TPM, S.SUCCESS_RATE, S.ERROR_RATE), order).alias("_l"))
    return latest.select(
        F.col(key),
        F.col(f"_l.{LAST_ROW_ID}").alias(S.ROW_ID),
        F.timestamp_seconds(F.col(f"_l.{S.SECONDS}")).alias(S.DATETIME),
        F.col(f"_l.{S.TPM}").alias(S.TPM),
        F.col(f"_l.{S.SUCCESS_RATE}").alias(S.SUCCESS_RATE),
        F.col(f"_l.{S.ERROR_RATE}").alias(S.ERROR_RATE),
    )


def late_corrections(complete: DataFrame, live: DataFrame, published: DataFrame) -> DataFrame:
    """Channel minutes whose figures change once late records are counted.

    complete, live: per-second metrics with and without the late records.
    published: the channel dashboard made from ``live``.  A late record lies in
    a second's frame exactly if the trailing volume there differs, or if the
    live metrics lack the second.
    """
    seconds = complete.alias("c").join(
        live.select(F.col(S.CHANNEL), F.col(S.SECONDS), F.col(ROWS).alias("_live_rows"), F.col(S.TPM).alias("_live_tpm"))
        .alias("l"),
        F.col(f"c.{S.CHANNEL}").eqNullSafe(F.col(f"l.{S.CHANNEL}")) & (F.col(f"c.{S.SECONDS}") == F.col(f"l.{S.SECONDS}")),
        "left").select("c.*", "_live_rows", "_live_tpm")
    minutes = minute_dashboard(seconds, [S.CHANNEL], more={
        "late_records": F.sum(F.col(ROWS) - F.coalesce("_live_rows", F.lit(0))).cast("bigint"),
        "_changed": F.max(~F.col(S.TPM).eqNullSafe(F.col("_live_tpm"))),
    }).filter("_changed")
    means = ["avg_tpm", "avg_success_rate", "avg_error_rate"]
    before = published.select(F.col(S.CHANNEL).alias("_channel"), F.col("window_start").alias("_start"),
                              *[F.col(c).alias(c.replace("avg", "published")) for c in means])
    return (minutes.join(before, F.col(S.CHANNEL).eqNullSafe(F.col("_channel"))
                         & (F.col("window_start") == F.col("_start")), "left")
            .select(S.CHANNEL, "window_start", "window_end", "late_records", *means,
                    *[c.replace("avg", "published") for c in means]))
