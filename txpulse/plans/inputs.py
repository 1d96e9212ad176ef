"""Shared inputs of the jobs: the tables of a data folder, read once per call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txpulse.sources.tables import read_score_batch, read_trx_feed, read_trx_log, table_path

TRX_LOG = "trx_log"
TRX_FEED = "trx_feed"
SCORE_BATCH = "score_batch"


def trx_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trx_log(spark, table_path(data_dir, TRX_LOG))


def trx_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trx_feed(spark, table_path(data_dir, TRX_FEED))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_batch(spark, table_path(data_dir, SCORE_BATCH))
