"""Sources and sinks: CSV round trips, early failure on missing columns, JDBC idempotence."""

import os

import pytest
from pyspark.sql import types as T

from tests.compare import data_dir
from txpulse.plans import history
from txpulse.sources.csv import csv_scan, csv_scan_indexed, csv_sink
from txpulse.sources.tables import MissingColumnsError, read_trx_log


def test_csv_sink_keeps_trailing_spaces(spark, workdir):
    df = spark.createDataFrame([(1, "No monetaria "), (2, " Monetaria")], "row_id bigint, transactiontype string")
    csv_sink(df, f"{workdir}/out")
    back = csv_scan(spark, f"{workdir}/out", T.StructType([T.StructField("row_id", T.LongType()),
                                                           T.StructField("transactiontype", T.StringType())]))
    assert sorted(r["transactiontype"] for r in back.collect()) == [" Monetaria", "No monetaria "]


def test_csv_keeps_line_breaks(spark, workdir):
    texts = ["one\ntwo", 'quote " and\r\nbreak', "plain"]
    csv_sink(spark.createDataFrame(list(enumerate(texts)), "row_id bigint, text string"), f"{workdir}/out")
    assert sorted(r["text"] for r in csv_scan(spark, f"{workdir}/out").collect()) == sorted(texts)


def test_log_from_csv_equals_log_from_parquet(spark, workdir):
    log = read_trx_log(spark, os.path.join(data_dir("sf0.001"), "trx_log.parquet"))
    csv_sink(log, f"{workdir}/trx_log.csv")
    assert read_trx_log(spark, f"{workdir}/trx_log.csv").exceptAll(log).count() == 0


def test_indexed_csv_scan(spark, workdir):
    path = os.path.join(workdir, "in.csv")
    with open(path, "w") as f:
        # Made-up rows with an unnamed label column and NA / empty values.
        f.write(",channel,devicenameid,transactioncode\n0,NEG,APP,0320\n1,,NA,369\n")
    got = csv_scan_indexed(spark, path).orderBy("row_id").collect()
    assert [tuple(r) for r in got] == [(0, "NEG", "APP", "0320"), (1, None, None, "369")]


def test_clean_job_writes_csv_and_reads_back(spark, workdir):
    out = f"{workdir}/cleaned"
    back = history.clean_transactions(spark, data_dir("sf0.001"), out=out)
    assert back.count() == history.clean_transactions(spark, data_dir("sf0.001")).count()
    assert any(name.endswith(".csv") for name in os.listdir(out))


def test_missing_column_fails_before_reading_data(spark, workdir):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "trx_log.parquet")).drop("responsecode")
    src.write.parquet(f"{workdir}/bad.parquet")
    with pytest.raises(MissingColumnsError):
        read_trx_log(spark, f"{workdir}/bad.parquet")
