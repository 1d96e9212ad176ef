"""Date and clock rules.

The log stores a date as three number texts and the clock time packed into one
number ``HHMMSSCC`` (hundredths last, leading zeros dropped).  All times are
wall-clock UTC; building them with an explicit ``'UTC'`` zone keeps results
independent of the session time zone.

These functions take column *names* of already parsed numbers: each part is
then computed once in its own projection instead of being re-derived inside
every expression that uses it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_packed_time(packed: str) -> tuple[Column, Column, Column]:
    """Split the packed ``HHMMSSCC`` number column ``packed`` into (hour,
    minute, second) integers, by exact integer division.

    Negative or null input gives null parts.  The hour is null outside 0..23
    (so nine-digit values lose their hour); minute and second are not
    range-checked here, only when a timestamp is built.
    """
    p = f"`{packed}`"
    hour = F.expr(f"CASE WHEN {p} >= 0 AND {p} < 24000000 THEN CAST({p} div 1000000 AS INT) END")
    minute = F.expr(f"CASE WHEN {p} >= 0 THEN CAST(({p} div 10000) % 100 AS INT) END")
    second = F.expr(f"CASE WHEN {p} >= 0 THEN CAST(({p} div 100) % 100 AS INT) END")
    return hour, minute, second


def packed_clock_timestamp(year: str, month: str, day: str, packed: str) -> Column:
    """Timestamp of a date and a packed ``HHMMSSCC`` clock time, straight from
    the packed number: null if a part is missing, the value is negative, the
    hour exceeds 23, minute or second exceeds 59, or the date does not exist.

    Equal to :func:`packed_timestamp` over :func:`decode_packed_time`, but it
    names the packed value fewer times, which keeps the expression small when
    the optimizer inlines it into pushed-down filters.
    """
    p = f"`{packed}`"
    return F.expr(
        f"CASE WHEN {p} >= 0 AND {p} < 24000000 AND ({p} div 10000) % 100 < 60 AND ({p} div 100) % 100 < 60 "
        f"THEN try_make_timestamp(`{year}`, `{month}`, `{day}`, CAST({p} div 1000000 AS INT), "
        f"CAST(({p} div 10000) % 100 AS INT), CAST(({p} div 100) % 100 AS INT), 'UTC') END")


def hour_timestamp(year, month, day, plain_hour) -> Column:
    """On-the-hour timestamp when the time column holds a plain hour (0..23)."""
    h = _col(plain_hour)
    return F.when(
        h.between(0, 23),
        F.try_make_timestamp(_col(year), _col(month), _col(day), h, F.lit(0), F.lit(0), F.lit(UTC)),
    )


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(_col(ts))


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
