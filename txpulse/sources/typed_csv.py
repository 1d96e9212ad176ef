"""Headed CSV files whose column types are not known.

A column gets a type only if every value of it can be written back unchanged, so
codes such as ``0320`` stay text.  Values are tested where they lie, in one pass
over the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse.sources.csv import csv_scan
from txpulse.sources.tables import apply_reading_rule

#: Digits that a double always keeps.
DOUBLE_DIGITS = 15

_WHOLE = r"-?(0|[1-9][0-9]*)"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _all_of(value: Column, pattern: str) -> Column:
    """Whether the pattern matches the whole text, a last line break included."""
    return value.rlike(rf"\A{pattern}\z")


def fits(value: Column) -> dict[str, Column]:
    """For each type, in the order in which they are tried, whether a text is a value of it."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "bigint": _all_of(value, _WHOLE) & value.try_cast("bigint").isNotNull(),
        "double": _all_of(value, _WHOLE + r"(\.[0-9]+)?") & (digits <= DOUBLE_DIGITS),
        "date": _all_of(value, _DATE) & value.try_cast("date").isNotNull(),
        "timestamp": _all_of(value, _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}") & value.try_cast("timestamp_ntz").isNotNull(),
    }


def column_types(texts: DataFrame) -> DataFrame:
    """One row per column of an all-text table: ``position`` from 1, ``column_name``,
    ``data_type`` and ``non_null``.  The type is the first that fits all values,
    else ``string``, as for a column without values."""
    def tested(position: int, name: str) -> Column:
        value = F.col(f"`{name}`")
        values = F.count(value)
        kind = F.lit("string")
        for data_type, fit in reversed(fits(value).items()):
            kind = F.when((values > 0) & (F.count_if(fit) == values), data_type).otherwise(kind)
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"),
                        kind.alias("data_type"), values.alias("non_null"))
    found = [tested(i + 1, name) for i, name in enumerate(texts.columns)]
    return texts.agg(F.array(*found).alias("columns")).select(F.inline("columns"))


def import_typed_csv(spark: SparkSession, path: str, out: str, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV, write its rows to ``out`` as a table with the types that
    fit them, and return these, as :func:`column_types` does.  Empty text and
    ``NA`` are null.  See :func:`csv_scan` for ``line_breaks``."""
    texts = apply_reading_rule(csv_scan(spark, path, line_breaks=line_breaks))
    types = column_types(texts).collect()
    typed = texts.select(*[F.col(f"`{t['column_name']}`").cast(t["data_type"]).alias(t["column_name"]) for t in types])
    typed.write.mode("overwrite").parquet(out)
    return spark.createDataFrame(types, "position int, column_name string, data_type string, non_null bigint")
