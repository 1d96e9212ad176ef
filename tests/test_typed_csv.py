"""Column types of CSV files, on made-up columns with edge values."""

from txpulse.sources.csv import csv_sink
from txpulse.sources.typed_csv import import_typed_csv

COLUMNS = {
    "whole": (["1", "-20", "0", "9223372036854775807"], "bigint"),
    "too_big": (["1", "9223372036854775808", None, "2"], "string"),
    "code": (["320", "0320", "1", "2"], "string"),
    "fraction": (["1", "-0.50", "3.25", "NA"], "double"),
    "too_long": (["1.5", "0.123456789012345678", "1", "2"], "string"),
    "exponent": (["1.5", "1e3", "1", "2"], "string"),
    "plus": (["+1", "1", "1", "2"], "string"),
    "spaced": ([" 1", "1", "1", "2"], "string"),
    "line": (["1\n", "1", "1", "2"], "string"),
    "day": (["2024-02-29", "2025-03-01", "", None], "date"),
    "no_day": (["2025-02-29", "2025-03-01", "", None], "string"),
    "time": (["2025-03-01 23:59:59", None, None, None], "timestamp"),
    "no_time": (["2025-03-01 24:00:00", None, None, None], "string"),
    "mixed": (["2025-03-01", "2025-03-01 10:00:00", "1", None], "string"),
    "nothing": ([None, "", "NA", None], "string"),
    "a.b c": (["x,y", 'q"', "\\", "é"], "string"),
}


def test_types_keep_every_value(spark, workdir):
    rows = list(zip(*[values for values, _ in COLUMNS.values()]))
    csv_sink(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in COLUMNS)), f"{workdir}/in.csv")
    found = import_typed_csv(spark, f"{workdir}/in.csv", f"{workdir}/out").orderBy("position").collect()
    assert {r["column_name"]: r["data_type"] for r in found} == {c: kind for c, (_, kind) in COLUMNS.items()}
    assert [r["position"] for r in found] == list(range(1, len(COLUMNS) + 1))
    assert found[-2]["non_null"] == 0 and found[3]["non_null"] == 3
    table = spark.read.parquet(f"{workdir}/out")
    assert dict(table.dtypes) == {c: kind for c, (_, kind) in COLUMNS.items()}
    assert {r["code"] for r in table.collect()} == {"320", "0320", "1", "2"}
    assert {r["line"] for r in table.collect()} == {"1\n", "1", "2"}
