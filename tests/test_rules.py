"""Per-row rules on hand-made dirty rows (all values made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.functions import category, label_category, normalize_type, number, read_null, success_flag
from txpulse.operators.clean import clean_transactions, invalid_time_quarantine
from txpulse.sources.tables import apply_reading_rule

COLS = ["row_id"] + S.BUSINESS_COLUMNS

# Made-up dirty log rows: repeats, voucher-only differences, junk parts, bad clocks.
DIRTY = [
    (0, "NEG", "APP", "7900", "No Monetaria", "2024", "10", "15", "12345678", "500", "1"),
    (1, "NEG", "APP", "7900", "No Monetaria", "2024", "10", "15", "12345678", "500", "1"),
    (2, "NEG", "APP", "7900", "No Monetaria", "2024", "10", "15", "12345678", "500", "2"),
    (3, "NEG", "APP", "2462", "Administrativa", "2024", "10", "15", "87654321", "0", "3"),
    (4, "NEG", "APP", "0320", "No monetaria ", "2024", "10", "15", "9050301", "0", "4"),
    (5, "WEB", "APP", "369", "No_monetaria", "2024", "2", "30", "10000000", "0", "5"),
    (6, "WEB", "APP", "369", "Monetaria", "abc", "10", "15", "10000000", "0", "6"),
    (7, "WEB", "APP", "369", "NO MONETARIA", "2024", "10", "15", "", "", "7"),
    (8, "", "APP", "369", "MONETARIA", "2024", "10", "15", "0", "0", "8"),
    (9, "WEB", "APP", "369", None, "2024", "10", "15", "23596000", "51", "9"),
    (10, "WEB", "NA", "369", "No monetaria", "2024.0", "10", "15", "123456789", "0", "10"),
    (11, "WEB", "APP", "369", "No monetaria", " 2025", "03", "3", "15255234.0", "00", "11"),
    (12, "WEB", "APP", "369", "No monetaria", "2025", "3", "3", "-1", "E91", "12"),
    (13, "WEB", "APP", "369", "No monetaria", "2025", "3", "3", "12:34:56", "05", "13"),
]


def _raw(spark):
    return apply_reading_rule(spark.createDataFrame(DIRTY, ", ".join(
        f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in COLS)))


def test_cleaning_golden(spark):
    out = {r["row_id"]: r for r in clean_transactions(_raw(spark)).collect()}
    assert sorted(out) == [0, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13]
    assert (out[0]["hour"], out[0]["minute"], out[0]["second"]) == (12, 34, 56)
    assert out[0]["transaction_datetime"] == dt.datetime(2024, 10, 15, 12, 34, 56)
    assert out[0]["transactiontype"] == "No monetaria"
    assert (out[3]["hour"], out[3]["minute"], out[3]["second"], out[3]["transaction_datetime"]) == (None, 65, 43, None)
    assert (out[4]["hour"], out[4]["minute"], out[4]["second"]) == (9, 5, 3)
    assert out[4]["transactioncode"] == "0320" and out[4]["transactiontype"] == "No monetaria"
    assert out[5]["transaction_datetime"] is None and out[5]["hour"] == 10
    assert out[6]["finaltrxyear"] is None and out[6]["transaction_datetime"] is None
    assert out[7]["hour"] is None and out[7]["responsecode"] is None
    assert out[8]["channel"] is None and out[8]["transaction_datetime"] == dt.datetime(2024, 10, 15)
    assert (out[9]["second"], out[9]["transaction_datetime"], out[9]["transactiontype"]) == (60, None, None)
    assert (out[10]["hour"], out[10]["finaltrxyear"], out[10]["devicenameid"]) == (None, 2024, None)
    assert out[11]["finaltrxhour"] == 15255234 and out[11]["responsecode"] == 0
    assert out[11]["transaction_datetime"] == dt.datetime(2025, 3, 3, 15, 25, 52)
    assert out[12]["finaltrxhour"] == -1 and out[12]["hour"] is None and out[12]["minute"] is None
    assert out[12]["responsecode"] is None
    assert out[13]["finaltrxhour"] is None and out[13]["responsecode"] == 5


def test_quarantine_reasons(spark):
    got = {r["row_id"]: r["reason"] for r in invalid_time_quarantine(_raw(spark)).collect()}
    assert got == {3: "hour_out_of_range", 5: "no_such_date", 6: "unparsed", 7: "unparsed", 9: "clock_out_of_range",
                   10: "hour_out_of_range", 12: "unparsed", 13: "unparsed"}


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("No Monetaria",), ("No monetaria ",), ("No_monetaria",), ("NO MONETARIA",), (" Monetaria",),
         ("monetaria",), (None,), ("NA",), ("",)], "t string")
    rows = df.select(read_null("t").alias("r"), normalize_type("t").alias("n"), category("t").alias("c"),
                     label_category("t").alias("l")).collect()
    assert [r["n"] for r in rows[:3]] == ["No monetaria"] * 3
    assert rows[3]["c"] == "FINANCIAL" and rows[3]["l"] == "NON_FINANCIAL"
    assert rows[4]["c"] == "NON_FINANCIAL" and rows[4]["l"] == "FINANCIAL"
    assert rows[5]["l"] == "FINANCIAL" and rows[6]["c"] == "NON_FINANCIAL"
    assert rows[7]["r"] is None and rows[8]["r"] is None


def test_number_and_flags(spark):
    df = spark.createDataFrame([(x,) for x in ["0", "00", "05", "E91", None, " 7 ", "-1.9", "2025.", "x"]], "v string")
    got = df.select(number("v", "int").alias("n"), success_flag(number("v", "int")).alias("s")).collect()
    assert [r["n"] for r in got] == [0, 0, 5, None, None, 7, -1, 2025, None]
    assert [r["s"] for r in got] == [1, 1, 0, 0, 0, 0, 0, 0, 0]


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        secs = clean_transactions(_raw(spark)).filter(F.col("row_id") == 0).select(
            F.unix_seconds("transaction_datetime")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == int(dt.datetime(2024, 10, 15, 12, 34, 56, tzinfo=dt.timezone.utc).timestamp())


def test_numbers_are_truncated_toward_zero(spark):
    texts = {"0.9999999999": 0, "-0.9999999999": 0, "59.9999999999": 59, " 7.5 ": 7, "12.x": None, "2025.0": 2025, "1e3": 1000,
             "1.99999999999e0": 1, "9.9999999999999e0": 9, "-2.59E1 ": -25, "0.00125e3": 1, "e3": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts
