"""Cheap summaries for large histories: quantiles, distinct counts and top codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.operators.trailing import ROWS

VOLUME_QUANTILES = (0.5, 0.9, 0.99)


def trailing_volume_quantiles(per_second: DataFrame, qs=VOLUME_QUANTILES, key: str = S.CHANNEL) -> DataFrame:
    """Per key: rows with a trailing volume, and the volume at rank
    round(q(n-1)) for each q.

    Trailing volumes are small integers, so a (key, volume) histogram weighted
    by rows is tiny even for huge histories; quantiles read off its running
    count are exact, which is within any approximation bound.
    """
    timed = per_second.filter(F.col(key).isNotNull() & F.col(S.TPM).isNotNull())
    hist = timed.groupBy(key, S.TPM).agg(F.sum(ROWS).alias("_c"))
    w = Window.partitionBy(key).orderBy(S.TPM).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("_end", F.sum("_c").over(w))
              .withColumn("_start", F.col("_end") - F.col("_c"))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(key))))
    picks = []
    for q in qs:
        target = F.floor(F.lit(q) * (F.col("_n") - 1) + 0.5)
        picks.append(F.max(F.when((F.col("_start") <= target) & (target < F.col("_end")), F.col(S.TPM)))
                     .cast("bigint").alias(f"p{int(round(q * 100))}"))
    return ranked.groupBy(key).agg(F.first("_n").cast("bigint").alias("n"), *picks)


def distinct_vouchers_by_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: rows, and an HyperLogLog++ estimate of distinct vouchers
    (relative standard deviation ``rsd``).  ``rows`` needs ``day`` and the
    voucher column; null vouchers are left out."""
    v = rows.filter(F.col(S.VOUCHER).isNotNull())
    return v.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                F.approx_count_distinct(S.VOUCHER, rsd).cast("bigint").alias("distinct_vouchers"))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values with their counts, in one scan.

    Counting is a partially aggregated group-by (each task ships one count per
    value it saw), and the top ``k`` is a take-ordered; counts are exact.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("estimated_rows"))
    top = counts.orderBy(F.desc("estimated_rows"), F.asc(column)).limit(k)
    w = Window.orderBy(F.desc("estimated_rows"), F.asc(column))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, "estimated_rows")
