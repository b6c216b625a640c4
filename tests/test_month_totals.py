"""Monthly totals followed through snapshots that restate, add and remove rows."""

from __future__ import annotations

import glob
import os

from adtide.operators.month_totals import MonthTotals, delivered_sums

ROWS = [
    ("s1", "2026-01-31", "a", "1", 1.0), ("s1", "2026-01-31", "a", "1", 1.0), ("s1", "2026-02-01", "a", "2", 2.0), ("s1", "2026-02-01", "b", "x", None),
    ("s2", "2026-02-01", "a", " 5 ", 3.0), ("s2", "2026-02-02", None, None, 4.0),
]


def test_only_restated_months_are_written(spark, scratch_dir):
    rows = [(snapshot, dt, campaign, number, number, None, spend) for snapshot, dt, campaign, number, spend in ROWS]
    kind = "snapshot string, dt string, campaign_id string, impressions string, clicks string, total_actions string, spend double"
    totals = MonthTotals(delivered_sums(spark.createDataFrame(rows, kind)), scratch_dir)

    def state() -> set[tuple]:
        return {(r.month, r.campaign_id, r.impressions, r.spend, r.newest_snapshot) for r in totals.read(spark).collect()}

    def january() -> list[str]:
        return glob.glob(os.path.join(scratch_dir, "month=2026-01", "*"))

    totals.follow("s1", ["2026-01", "2026-02"])
    first = ("2026-01", "a", 1, 1.0, "s1")
    assert state() == {first, ("2026-02", "a", 2, 2.0, "s1"), ("2026-02", "b", 0, 0.0, "s1")}
    files = january()
    for _ in range(2):
        totals.follow("s2", ["2026-02"])
        assert state() == {first, ("2026-02", "a", 5, 3.0, "s2"), ("2026-02", None, 0, 4.0, "s2")}
        assert january() == files
    totals.follow_all()
    assert state() == {first, ("2026-02", "a", 5, 3.0, "s2"), ("2026-02", None, 0, 4.0, "s2")}
