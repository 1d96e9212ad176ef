"""Data profiles of a raw table, each one aggregation pass returning a DataFrame.

Per-column statistics are computed by unpivoting the columns into
``(column_name, value)`` rows and grouping, never by one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import category, label_category, normalize_type, number
from txpulse.operators.ranges import value_ranges
from txpulse.session import written_table

QUARTILES = (0.25, 0.5, 0.75)
NUMERIC_STATS = ["column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def profile_schema(df: DataFrame) -> DataFrame:
    """Position (from 1), name, lower-case type name and non-null count of
    every column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"))
        for i, f in enumerate(fields)])).alias("p"))
    return stack.select("p.*")


def profile_shape(df: DataFrame, label: str = S.ROW_ID) -> DataFrame:
    """Rows (repeats included) and data columns (the row label not counted)."""
    n_cols = len([c for c in df.columns if c != label])
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn(
        "column_count", F.lit(n_cols).cast("int"))


def preview_rows(df: DataFrame, n: int = 5, label: str = S.ROW_ID) -> DataFrame:
    """The ``n`` rows with the lowest label (file order).  Planned as a
    take-ordered: each task keeps its own top ``n``."""
    return df.orderBy(label).limit(n)


def _numeric_long(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every non-null N(text) of ``columns``."""
    parsed = df.select(*[number(c, S.NUMERIC_TYPES.get(c, "bigint")).cast("double").alias(c) for c in columns])
    long = parsed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("kv"))
    return long.select("kv.*").filter(F.col("value").isNotNull())


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))


def _histogram_moments(histogram: DataFrame) -> DataFrame:
    """As :func:`_moments`, from ``column_name, value, n``.  Deviations are taken
    from the mean itself, so that large values lose no digits."""
    totals = histogram.groupBy("column_name").agg(
        F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    squares = histogram.join(totals, "column_name").groupBy("column_name").agg(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), F.lit(2))).alias("_squares"))
    return totals.join(squares, "column_name").withColumn(
        "stddev", F.sqrt(F.try_divide("_squares", F.col("count") - 1)))


def histogram_quantiles(histogram: DataFrame, qs=QUARTILES, ranges: int = 64) -> DataFrame:
    """Linearly interpolated quantiles (position q(n-1) among the sorted values)
    of each column, from ``column_name, value, n``.

    The values are cut into up to ``ranges`` ranges.  Sums of each column's range
    totals tell which ranges hold the wanted positions; only their values are
    put in order, each range by itself.
    """
    positions = [F.lit(q) * (F.col("_n") - 1) for q in qs]
    ranged = value_ranges(histogram, "value", ranges)
    before = Window.partitionBy("column_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("column_name", "_range").agg(F.sum("n").alias("_in_range")).select(
        "column_name", "_range", F.coalesce(F.sum("_in_range").over(before), F.lit(0)).alias("_before"),
        "_in_range", F.sum("_in_range").over(Window.partitionBy("column_name")).alias("_n"))
    holds = [(F.col("_before") <= at) & (at < F.col("_before") + F.col("_in_range"))
             for p in positions for at in (F.floor(p), F.ceil(p))]
    inside = Window.partitionBy("column_name", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.join(totals.where(reduce(Column.__or__, holds)), ["column_name", "_range"])
              .withColumn("_end", F.col("_before") + F.sum("n").over(inside))
              .withColumn("_start", F.col("_end") - F.col("n")))
    picks, quantiles = [], []
    for i, (q, place) in enumerate(zip(qs, positions)):
        for side, at in (("low", F.floor(place)), ("high", F.ceil(place))):
            picks.append(F.max(F.when((F.col("_start") <= at) & (at < F.col("_end")), F.col("value"))).alias(f"_{side}{i}"))
        picks.append(F.first(place - F.floor(place)).alias(f"_part{i}"))
        quantiles.append((F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}")))
                         .alias(f"p{round(q * 100)}"))
    return placed.groupBy("column_name").agg(*picks).select("column_name", *quantiles)


def profile_numeric(df: DataFrame, columns=tuple(S.NUMERIC_PARTS)) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max
    of N(text) of each column; junk and nulls are left out.  The rows are read
    once, for a histogram of each column's values."""
    histogram = written_table(_numeric_long(df, list(columns)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")), "value-histogram")
    return _histogram_moments(histogram).join(histogram_quantiles(histogram), "column_name").select(*NUMERIC_STATS)


def profile_numeric_approx(df: DataFrame, columns=tuple(S.NUMERIC_PARTS), accuracy: int = 10000) -> DataFrame:
    """As :func:`profile_numeric` with approximate quartiles (rank error about
    1/accuracy of the count), for histories too large to sort per column."""
    long = _numeric_long(df, list(columns))
    approx = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
    approx = approx.select("column_name", *[F.col("_q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUARTILES)])
    return _moments(long).join(approx, "column_name").select(*NUMERIC_STATS)


def profile_nulls(df: DataFrame, numeric=tuple(S.NUMERIC_PARTS)) -> DataFrame:
    """Missing values per column, and after number parsing for ``numeric``."""
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        parsed = number(c, S.NUMERIC_TYPES.get(c, "bigint")) if c in numeric else F.col(c)
        aggs.append(F.count_if(parsed.isNull()).alias(f"p{i}"))
    counts = df.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"),
                 F.col(f"p{i}").cast("bigint").alias("parsed_null_count"))
        for i, c in enumerate(cols)])).alias("p")).select("p.*")


def distinct_values(df: DataFrame, column: str = S.TYPE, label: str = S.ROW_ID) -> DataFrame:
    """Distinct values of ``column`` (null included) in order of first
    appearance: ``ord, <column>, first_row_id``.  The final numbering runs over
    the distinct values only."""
    firsts = df.groupBy(column).agg(F.min(label).alias("first_row_id"))
    return firsts.select(
        F.row_number().over(Window.orderBy("first_row_id")).cast("int").alias("ord"), column, "first_row_id")


def label_spelling_audit(df: DataFrame) -> DataFrame:
    """Per raw type spelling: rows, clean-up result, the monitor's category and
    the stricter label category."""
    counts = df.groupBy(S.TYPE).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.select(
        S.TYPE, normalize_type(S.TYPE).alias("normalized_type"), category(S.TYPE).alias("transaction_category"),
        label_category(S.TYPE).alias("label_category"), "rows")
