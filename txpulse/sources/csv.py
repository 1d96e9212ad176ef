"""Headed CSV files: scans and the overwrite sink of the cleaned history.

A quote inside a quoted text is doubled, and a backslash is a plain character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txpulse.sources.tables import apply_reading_rule

CSV_OPTIONS = {"header": True, "escape": '"'}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV.  With ``schema`` the columns are matched by header
    name; without it every column is read as text (no inference scan).

    Quoted texts may hold line breaks, so each file is read by one task; for
    huge single files without such texts, ``line_breaks=False`` lets Spark
    split them."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks)
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    return reader.csv(path)


def csv_scan_indexed(spark: SparkSession, path: str, label: str = "row_id", line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV whose first column labels the rows.

    The first column (whatever its header, even empty) becomes ``label`` as a
    long; the other columns stay text and get the reading rule.
    """
    raw = csv_scan(spark, path, line_breaks=line_breaks)
    first = raw.columns[0]
    rest = [c for c in raw.columns[1:]]
    df = raw.select(F.col(f"`{first}`").try_cast("bigint").alias(label), *[F.col(f"`{c}`") for c in rest])
    return apply_reading_rule(df)


def csv_sink(df: DataFrame, path: str, drop: tuple[str, ...] = ()) -> None:
    """Overwrite ``path`` with a headed CSV of ``df``, keeping leading and
    trailing spaces of text values (the default writer trims them)."""
    out = df.drop(*drop) if drop else df
    (out.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path))
