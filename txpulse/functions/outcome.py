"""Outcome rules: a response code of 0 is success, anything else (missing and
junk included) is a failure."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def success_flag(code) -> Column:
    """1 if the parsed response code equals 0, else 0 (null-safe)."""
    return _col(code).eqNullSafe(F.lit(0)).cast("int")


def failure_label(code) -> Column:
    """1 if the parsed response code is not 0 (null counts as failure), else 0."""
    return (~_col(code).eqNullSafe(F.lit(0))).cast("int")


def is_failure(code) -> Column:
    """Boolean form of :func:`failure_label`."""
    return ~_col(code).eqNullSafe(F.lit(0))
