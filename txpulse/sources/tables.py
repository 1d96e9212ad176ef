"""Readers for the transaction log, the live feed and the scoring batch.

Each reader declares the table's schema instead of inferring it, checks the
file's footer for the required columns first (so a job fails before it writes
anything), and applies the reading rule to every text column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txpulse import schema as S
from txpulse.functions.text import read_null


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def require_columns(available, required, what: str) -> None:
    missing = [c for c in required if c not in set(available)]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def apply_reading_rule(df: DataFrame) -> DataFrame:
    """Empty text and the exact text NA become null in every text column."""
    return df.select(*[
        read_null(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def read_table(spark: SparkSession, path: str, declared: T.StructType, required=None,
               fmt: str | None = None) -> DataFrame:
    """Read a table with a declared schema after checking its columns.

    ``fmt`` is ``parquet`` or ``csv``; by default it follows the path's ending.
    Parquet footers are read without scanning data.  A CSV has a header and its
    first column labels the rows, whatever its name.  Columns of the declared
    schema that the file lacks and that are not required come back as nulls.
    """
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    required = required if required is not None else declared.fieldNames()
    if fmt == "parquet":
        require_columns(spark.read.parquet(path).schema.fieldNames(), required, path)
        return apply_reading_rule(spark.read.schema(declared).parquet(path))
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    from txpulse.sources.csv import csv_scan_indexed
    rows = csv_scan_indexed(spark, path, declared.fieldNames()[0])
    require_columns(rows.columns, required, path)
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
                         for f in declared.fields])


def lacking_columns(spark: SparkSession, path: str, names: list[str]) -> list[str]:
    """Which of ``names`` a Parquet table or headed CSV does not have."""
    csv = path.rstrip("/").endswith(".csv")
    there = (spark.read.option("header", True).csv(path) if csv else spark.read.parquet(path)).columns
    return [n for n in names if n not in there]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_trx_log(spark: SparkSession, path: str) -> DataFrame:
    """Transaction history: ``row_id`` plus ten text columns."""
    return read_table(spark, path, S.TRX_LOG_SCHEMA,
                      required=[S.ROW_ID] + [c for c in S.BUSINESS_COLUMNS if c != S.VOUCHER])


def read_trx_feed(spark: SparkSession, path: str) -> DataFrame:
    """Live feed rows with their file's arrival time."""
    return read_table(spark, path, S.TRX_FEED_SCHEMA,
                      required=[S.ROW_ID, S.ARRIVED_AT] + [c for c in S.BUSINESS_COLUMNS if c != S.VOUCHER])


def read_score_batch(spark: SparkSession, path: str) -> DataFrame:
    """Transactions to score.  Only ``request_id`` is required: absent business
    columns are filled with nulls and become missing features."""
    return read_table(spark, path, S.SCORE_BATCH_SCHEMA, required=[S.REQUEST_ID])
