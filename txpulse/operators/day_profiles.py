"""Numeric profiles by day that can be merged, so that the profile of any range of
days comes from a few small rows instead of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import number, utc_day
from txpulse.operators.clean import parse_parts
from txpulse.operators.profile import NUMERIC_STATS, QUARTILES

#: Size of a day's quantile sketch; 1,000 keeps merged ranks within half a percent.
SKETCH_SIZE = 1000


def day_profiles(raw: DataFrame, columns: tuple[str, ...] = tuple(S.NUMERIC_PARTS)) -> DataFrame:
    """Per ``day`` (null for rows without a time) and ``column_name``: count, mean,
    squared distances to it, minimum, maximum and a quantile sketch of the
    numbers in raw rows; junk and nulls are left out."""
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), number(c, S.NUMERIC_TYPES[c]).cast("double").alias("value"))
                      for c in columns])
    days = parse_parts(raw.withColumn("_texts", texts)).select(utc_day(S.DATETIME).alias("day"), F.inline("_texts"))
    n = F.count("value")
    return days.where(F.col("value").isNotNull()).groupBy("day", "column_name").agg(
        n.alias("count"), F.avg("value").alias("mean"), (F.var_pop("value") * n).alias("squares"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per column from those of its days, with the columns of
    :func:`txpulse.operators.profile.profile_numeric`; quartiles are values whose
    rank is within one percent."""
    n, group = F.col("count"), Window.partitionBy("column_name")
    centred = profiles.withColumn("_mean", F.sum(n * F.col("mean")).over(group) / F.sum(n).over(group))
    squares = F.sum(F.col("squares") + n * F.pow(F.col("mean") - F.col("_mean"), 2))
    merged = centred.groupBy("column_name").agg(
        F.sum("count").alias("count"), F.max("_mean").alias("mean"),
        F.when(F.sum("count") > 1, F.sqrt(squares / (F.sum("count") - 1))).alias("stddev"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch").alias("_sketch"))
    return merged.withColumns({f"p{round(q * 100)}": F.kll_sketch_get_quantile_double("_sketch", F.lit(q))
                               for q in QUARTILES}).select(*NUMERIC_STATS)
