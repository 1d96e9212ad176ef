"""The hot store: keep a result in executor memory (spilling to disk) for reuse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def hot_cache(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> tuple[DataFrame, int]:
    """Persist ``df`` and materialise it; returns the cached frame and its row count.

    A lost executor only costs recomputing its cached blocks from lineage.
    """
    cached = df.persist(level)
    return cached, cached.count()
