"""Reading rule and number rule for text fields.

The channel systems write every field as text.  Two rules turn that text into
values:

* the reading rule: empty text and the exact text ``NA`` mean "missing";
* the number rule ``N(x)``: the text, surrounding white space ignored, read as
  a decimal number and truncated toward zero; anything else is missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the channel systems write for a missing value.
NULL_TOKENS = ["", "NA"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_null(c) -> Column:
    """Apply the reading rule: ``''`` and ``'NA'`` become null, other text stays."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def number(c, data_type: str = "bigint") -> Column:
    """The number rule N(x), as ``data_type``; junk, overflow and null give null.

    Spark's text-to-number casts ignore surrounding white space.  Plain
    integers take the direct integer cast; only text it rejects (fractions such
    as ``2025.0``, exponent forms such as ``1e3``, junk) goes through the
    slower decimal cast, whose cast to the integer type then truncates toward
    zero; longer fractions are cut to 18 digits first, with or without an
    exponent behind them, as the decimal cast would round them up.  All casts
    are ``try_`` casts, so junk never raises under ANSI mode.
    """
    c = _col(c)
    cut = F.regexp_replace(c, r"^(\s*[+-]?\d*\.\d{18})\d+", "$1")
    return F.coalesce(c.try_cast(data_type), cut.try_cast("decimal(38,18)").try_cast(data_type))
