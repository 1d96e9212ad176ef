"""Column expressions: the per-row rules of the library, all JVM-side.

Each function takes and returns ``pyspark.sql.Column`` objects, so callers can
use them inside ``select``/``withColumn`` and keep whole-stage code generation.
"""

from txpulse.functions.text import read_null, number
from txpulse.functions.clock import (
    decode_packed_time, hour_timestamp, epoch_seconds, utc_day,
)
from txpulse.functions.labels import normalize_type, category, label_category, TYPE_SPELLINGS
from txpulse.functions.outcome import success_flag, failure_label, is_failure

__all__ = [
    "read_null", "number",
    "decode_packed_time", "hour_timestamp", "epoch_seconds", "utc_day",
    "normalize_type", "category", "label_category", "TYPE_SPELLINGS",
    "success_flag", "failure_label", "is_failure",
]
