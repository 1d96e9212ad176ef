"""txpulse: transaction-log analytics on Apache Spark.

The library turns the raw log of a payments switch into cleaned history,
per-channel trailing volume and error rates, z-score anomalies, one-minute
dashboard feeds, a boosted-tree failure model with graded risk alerts, and
Structured Streaming versions of the live parts.  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst plans it and the cluster scales it.
"""

__version__ = "0.1.0"
