"""Graded risk alerts from failure probabilities, and their JSON form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txpulse import schema as S

ALERT_TYPE = "TRANSACTION_RISK"
REASON = "The model expects this transaction to be declined"
THRESHOLD = 0.3
HIGH_MARK = 0.7
UNKNOWN = "unknown"

ALERT_COLUMNS = ["type", "severity", "timestamp", "transaction_id", "channel", "failure_probability", "reason"]


def now_iso() -> str:
    """The current UTC time as ISO text, used as an alert's default time."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None).isoformat()


def risk_alerts(scored: DataFrame, id_col: str, probability: str, as_of: str, threshold: float = THRESHOLD,
                high_mark: float = HIGH_MARK, reason: str = REASON, keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert per row with probability strictly above ``threshold``:
    ``HIGH`` above ``high_mark`` (before rounding), else ``MEDIUM``; the
    probability is rounded half-even to 4 decimals; a missing code or channel
    reads ``unknown``; ``timestamp`` is the ``as_of`` text.  Columns named in ``keep`` are carried along."""
    p = F.col(probability)
    kept = scored.filter(p > threshold)
    return kept.select(
        F.col(id_col),
        F.lit(ALERT_TYPE).alias("type"),
        F.when(p > high_mark, F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("severity"),
        F.lit(as_of).cast("string").alias("timestamp"),
        F.coalesce(F.col(S.CODE), F.lit(UNKNOWN)).alias("transaction_id"),
        F.coalesce(F.col(S.CHANNEL), F.lit(UNKNOWN)).alias("channel"),
        F.bround(p, 4).alias("failure_probability"),
        F.lit(reason).alias("reason"),
        *keep,
    )


def alert_json(alerts: DataFrame, id_col: str) -> DataFrame:
    """``id, alert_json``: each alert as one JSON object with its details
    nested; null fields are written, not dropped."""
    doc = F.struct(
        F.col("type"), F.col("severity"), F.col("timestamp"),
        F.struct("transaction_id", "channel", "failure_probability", "reason").alias("details"))
    return alerts.select(F.col(id_col), F.to_json(doc, {"ignoreNullFields": "false"}).alias("alert_json"))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per channel and severity."""
    return alerts.groupBy("channel", "severity").agg(F.count(F.lit(1)).cast("bigint").alias("alerts"))
