from __future__ import annotations

from collections import Counter

import pytest

from adtide.operators.snapshots import CURRENT_COLUMNS, current_as_of
from adtide.operators.version_history import report_version_history, restored
from adtide.schema import declared_schema
from adtide.sources.tables import read_table


def _rows(df) -> Counter:
    return Counter(map(str, df.select(CURRENT_COLUMNS).collect()))


@pytest.mark.parametrize("day", ["2026-01-01", "2026-01-20", "2026-02-17", "2026-04-01"])
def test_any_days_current_table_comes_back(spark, small_dir, day):
    raw = read_table(spark, small_dir, "insights")
    assert _rows(restored(report_version_history(raw), day)) == _rows(current_as_of(raw, day))


def test_content_that_vanishes_and_returns(spark):
    # Made-up deliveries: a clicks value per row; snapshot 4 lacks the date.
    deliveries = {"1": ["5", "6"], "2": ["5", "5"], "3": ["5", "5"], "5": ["5", "5", "6"], "6": ["6"]}
    names = declared_schema(("snapshot", "dt"))
    values = [{"clicks": clicks, "snapshot": snapshot, "dt": "d"} for snapshot, rows in deliveries.items() for clicks in rows]
    raw = spark.createDataFrame([tuple(row.get(name) for name in names.names) for row in [*values, {"snapshot": "4", "dt": "e"}]], names)
    found = report_version_history(raw).where("dt = 'd'").select("clicks", "copies", "valid_from", "valid_to")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("5", 1, "1", "2"), ("5", 2, "2", "6"), ("6", 1, "1", "2"), ("6", 1, "5", None)], key=str
    )
