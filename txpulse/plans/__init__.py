"""Jobs: each public function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``
(``trx_log``, ``trx_feed``, ``score_batch``).  The functions compose the
operators of :mod:`txpulse.operators` and :mod:`txpulse.model`; nothing runs
until the caller acts on the returned DataFrame, unless a job has a side
effect (a sink, a saved model) that it performs first.
"""
