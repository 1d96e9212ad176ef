"""Profiles merged from days against the numbers of the rows themselves."""

import bisect
import statistics

import pytest

from tests.compare import data_dir
from txpulse import schema as S
from txpulse.functions import utc_day
from txpulse.operators.clean import parse_parts
from txpulse.plans import history, inputs


@pytest.mark.parametrize("scale,days", [("sf0.001", 7), ("odd", 3), ("sf0.001", 1000)])
def test_merged_days_equal_their_rows(spark, scale, days):
    rows = parse_parts(inputs.trx_log(spark, data_dir(scale))).withColumn("day", utc_day(S.DATETIME)).where(
        "day is not null").select("day", *S.NUMERIC_PARTS).toPandas()
    last = max(rows["day"])
    recent = rows[[(last - d).days < days for d in rows["day"]]]
    found = {r["column_name"]: r for r in history.recent_numeric_profile(spark, data_dir(scale), days).collect()}
    assert set(found) == set(S.NUMERIC_PARTS)
    for column, row in found.items():
        values = sorted(float(v) for v in recent[column].dropna())
        n = len(values)
        assert (row["count"], row["min"], row["max"]) == (n, values[0], values[-1])
        assert row["mean"] == pytest.approx(statistics.fmean(values))
        assert row["stddev"] == pytest.approx(statistics.stdev(values), rel=1e-9, abs=1e-9)
        for q in (25, 50, 75):
            low, high = bisect.bisect_left(values, row[f"p{q}"]), bisect.bisect_right(values, row[f"p{q}"]) - 1
            assert low <= high, "a quartile is one of the values"
            place = q / 100 * (n - 1)
            assert max(low - place, place - high, 0) <= max(0.01 * n, 0.5)
