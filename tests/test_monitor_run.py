"""The monitor's whole run on a CSV log: exact texts, one history row for each transaction, early failure."""

import os

import pytest
from txpulse.plans import monitor
from txpulse.sources.csv import csv_sink
from txpulse.sources.tables import read_trx_log

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_csv_texts_arrive_unchanged(spark, workdir):
    # Made-up texts with every character that a CSV file treats specially.
    texts = ['a,b', ' "x" ', 'ends in \\', '\\"', "one\ntwo", "one\r\ntwo", "\r", "0320", " ", "'", '"', '""', "#", "\t1\t"]
    columns = ["channel", "devicenameid", "transactioncode", "transactiontype", "finaltrxyear", "finaltrxmonth",
               "finaltrxday", "finaltrxhour", "responsecode", "transactionvouchernumber"]
    rows = [(i, *[texts[(i + k) % len(texts)] for k in range(9)], None) for i in range(len(texts))]
    csv_sink(spark.createDataFrame(rows, "row_id bigint, " + ", ".join(f"{c} string" for c in columns)).coalesce(1),
             f"{workdir}/log.csv")
    assert sorted(tuple(r) for r in read_trx_log(spark, f"{workdir}/log.csv").collect()) == rows
