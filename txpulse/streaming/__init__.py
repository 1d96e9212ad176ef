"""Structured Streaming jobs over the live feed.

:mod:`txpulse.streaming.arrivals` holds the arrival rules as plain DataFrame
functions (usable in batch); :mod:`txpulse.streaming.feed` runs them, and the
monitor, dashboards, anomaly flags, tiered stores and risk alerts, as one
streaming query with a checkpoint.
"""
