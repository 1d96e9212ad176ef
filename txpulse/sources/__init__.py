"""Sources and sinks: the transaction tables, CSV, JDBC and JSON lines."""

from txpulse.sources.tables import (
    read_trx_log, read_trx_feed, read_score_batch, read_table, apply_reading_rule, require_columns,
    MissingColumnsError,
)
from txpulse.sources.csv import csv_scan, csv_scan_indexed, csv_sink
from txpulse.sources.cache import hot_cache

__all__ = [
    "read_trx_log", "read_trx_feed", "read_score_batch", "read_table", "apply_reading_rule", "require_columns",
    "MissingColumnsError", "csv_scan", "csv_scan_indexed", "csv_sink", "hot_cache",
    
]
