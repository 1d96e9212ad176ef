"""Transaction type clean-up and the monitor's category rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dirty spellings of the non-monetary label and the clean form they map to.
# Matching is exact; every other value passes unchanged.
TYPE_SPELLINGS = {
    "No Monetaria": "No monetaria",
    "No monetaria ": "No monetaria",
    "No_monetaria": "No monetaria",
}

# Marker text of financial transactions.
FINANCIAL_MARKER = "MONETARIA"
FINANCIAL = "FINANCIAL"
NON_FINANCIAL = "NON_FINANCIAL"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_type(c) -> Column:
    """Map the known dirty spellings of the type label to their clean form."""
    c = _col(c)
    expr = c
    for dirty, clean in TYPE_SPELLINGS.items():
        expr = F.when(c == F.lit(dirty), F.lit(clean)).otherwise(expr)
    return expr


def category(c, marker: str = FINANCIAL_MARKER) -> Column:
    """FINANCIAL if the text contains the marker (case-sensitive), else
    NON_FINANCIAL; a missing type is NON_FINANCIAL."""
    return F.when(_col(c).contains(marker), F.lit(FINANCIAL)).otherwise(F.lit(NON_FINANCIAL))


def label_category(c, marker: str = FINANCIAL_MARKER) -> Column:
    """Stricter category: FINANCIAL only when the trimmed, upper-cased label
    equals the marker."""
    return F.when(F.upper(F.trim(_col(c))) == F.lit(marker), F.lit(FINANCIAL)).otherwise(F.lit(NON_FINANCIAL))
