"""Cleaning of the raw transaction history.

Order matters: exact repeats go first
(the voucher still counts, so rows that differ only by voucher both survive),
then the voucher is dropped, date parts and the packed clock time are parsed,
a timestamp is built and the type label is unified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import decode_packed_time, normalize_type, number
from txpulse.functions.clock import packed_clock_timestamp


def data_columns(df: DataFrame, label: str = S.ROW_ID) -> list[str]:
    """Every column but the row label: the columns that define a repeat."""
    return [c for c in df.columns if c != label]


def deduplicate(raw: DataFrame, label: str = S.ROW_ID) -> DataFrame:
    """Keep one row per group of rows equal in every data column (null equal to
    null), labelled with the group's lowest ``label``.

    One hash aggregation: its map-side partial aggregation folds repeats before
    the shuffle, so even a group holding a large share of the table costs one
    row per map task.
    """
    keys = data_columns(raw, label)
    return raw.groupBy(*keys).agg(F.min(label).alias(label)).select(label, *keys)


def parse_parts(df: DataFrame) -> DataFrame:
    """Add the numeric date parts, decoded clock parts and timestamp, and unify
    the type label.  Works on any frame with the business text columns; other
    columns pass through in front."""
    parsed = parse_numbers(df).withColumn(S.TYPE, normalize_type(S.TYPE))
    return add_clock(parsed)


def parse_numbers(df: DataFrame) -> DataFrame:
    """Replace the five number texts by N of their text."""
    return df.withColumns({
        S.YEAR: number(S.YEAR, "int"), S.MONTH: number(S.MONTH, "int"), S.DAY: number(S.DAY, "int"),
        S.PACKED_TIME: number(S.PACKED_TIME, "bigint"), S.RESPONSE: number(S.RESPONSE, "int"),
    })


def add_clock(parsed: DataFrame) -> DataFrame:
    """Add hour, minute, second and the timestamp to parsed numbers, each part
    in its own projection so that it is computed once."""
    hour, minute, second = decode_packed_time(S.PACKED_TIME)
    return parsed.withColumns({
        S.HOUR: hour, S.MINUTE: minute, S.SECOND: second,
        S.DATETIME: packed_clock_timestamp(S.YEAR, S.MONTH, S.DAY, S.PACKED_TIME),
    })


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Cleaned history: repeats dropped (lowest ``row_id`` kept), voucher
    dropped, numbers parsed, clock decoded, timestamp built, type unified."""
    survivors = deduplicate(raw).drop(S.VOUCHER)
    return parse_parts(survivors).select(*S.CLEAN_COLUMNS)


def clean_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """Per-row cleaning without repeat removal (feed and scoring batches):
    ``keep`` columns first, then the cleaned business columns."""
    cleaned = parse_parts(df)
    return cleaned.select(*keep, *[c for c in S.CLEAN_COLUMNS if c != S.ROW_ID and c in cleaned.columns])


# Reasons a cleaned row has no timestamp, in the order they are tested.
UNPARSED = "unparsed"
HOUR_OUT_OF_RANGE = "hour_out_of_range"
CLOCK_OUT_OF_RANGE = "clock_out_of_range"
NO_SUCH_DATE = "no_such_date"

TIME_PARTS = [S.YEAR, S.MONTH, S.DAY, S.PACKED_TIME]


def invalid_time_quarantine(raw: DataFrame) -> DataFrame:
    """Cleaned rows without a timestamp, with the first reason found and the
    raw text of the four time parts."""
    survivors = deduplicate(raw).select(S.ROW_ID, *TIME_PARTS)
    texts = {c: f"_text_{c}" for c in TIME_PARTS}
    kept = survivors.withColumns({t: F.col(c) for c, t in texts.items()})
    parsed = add_clock(kept.withColumns({
        S.YEAR: number(S.YEAR, "int"), S.MONTH: number(S.MONTH, "int"), S.DAY: number(S.DAY, "int"),
        S.PACKED_TIME: number(S.PACKED_TIME, "bigint"),
    }))
    c = F.col
    reason = (F.when(c(S.YEAR).isNull() | c(S.MONTH).isNull() | c(S.DAY).isNull() | c(S.PACKED_TIME).isNull()
                     | (c(S.PACKED_TIME) < 0), F.lit(UNPARSED))
              .when(c(S.HOUR).isNull(), F.lit(HOUR_OUT_OF_RANGE))
              .when((c(S.MINUTE) > 59) | (c(S.SECOND) > 59), F.lit(CLOCK_OUT_OF_RANGE))
              .otherwise(F.lit(NO_SUCH_DATE)))
    return (parsed.filter(c(S.DATETIME).isNull())
            .select(S.ROW_ID, reason.alias("reason"), *[c(t).alias(p) for p, t in texts.items()]))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows that repeat removal drops, each with the row kept instead and the
    size of its group.

    Groups are counted with a partially aggregated group-by; only groups of two
    or more rows are joined back to the rows (null-safe on every column), so the
    join's build side holds just the repeated groups, and adaptive execution
    splits a hot group across tasks.
    """
    keys = data_columns(raw)
    groups = (raw.groupBy(*keys)
              .agg(F.min(S.ROW_ID).alias("kept_row_id"), F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") > 1))
    joined = raw.join(groups, _null_safe_on(raw, groups, keys), "inner")
    return (joined.filter(raw[S.ROW_ID] != groups["kept_row_id"])
            .select(raw[S.ROW_ID], groups["kept_row_id"], groups["group_size"]))


def near_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows of groups that agree on everything but the voucher while holding two
    or more distinct vouchers (a missing voucher is one value)."""
    keys = [c for c in data_columns(raw) if c != S.VOUCHER]
    groups = (raw.groupBy(*keys)
              .agg(F.min(S.ROW_ID).alias("first_row_id"),
                   (F.count_distinct(S.VOUCHER) + F.max(F.col(S.VOUCHER).isNull().cast("int"))).alias("vouchers"))
              .filter(F.col("vouchers") >= 2))
    joined = raw.join(groups, _null_safe_on(raw, groups, keys), "inner")
    return joined.select(raw[S.ROW_ID], groups["first_row_id"], groups["vouchers"].cast("bigint").alias("vouchers"))
