"""The whole report agrees with the separate report jobs on every shared measure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtide.plans import report_jobs

from .compare import normalized
from adtide.schema import REPORT_COLUMN_NAMES

GRAIN = ["dt", "ad_id", "impression_device", "placement"]


def _keyed(df, cols):
    return {tuple(r[c] for c in GRAIN): tuple(r[c] for c in cols) for r in df.select(*GRAIN, *cols).collect()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_full_report_matches_component_jobs(spark, request, which):
    root = request.getfixturevalue(which)
    full = report_jobs.full_insights_report(spark, root).withColumn("ad_id", F.col("ad_id").cast("long"))
    assert full.columns == REPORT_COLUMN_NAMES + ["dt"]
    checks = [
        (report_jobs.breakdown_report(spark, root), ["impressions", "clicks", "social_impressions", "inline_link_clicks"]),
        (report_jobs.unique_metrics(spark, root), ["reach", "unique_clicks", "unique_inline_link_clicks", "social_reach"]),
    ]
    for part, cols in checks:
        want = _keyed(part.select(*GRAIN, *[F.col(c).cast("string").alias(c) for c in cols]), cols)
        got = _keyed(full, cols)
        assert got == want
    want_spend = _keyed(report_jobs.breakdown_report(spark, root), ["spend"])
    got_spend = _keyed(full, ["spend"])
    assert want_spend.keys() == got_spend.keys()
    assert all(abs(got_spend[k][0] - want_spend[k][0]) < 1e-6 for k in want_spend)
    totals = report_jobs.action_totals(spark, root)
    want = _keyed(totals.select(*GRAIN, F.col("total_actions").cast("string").alias("total_actions")), ["total_actions"])
    got = {k: v for k, v in _keyed(full, ["total_actions"]).items() if v[0] is not None}
    assert got == want
    cols = ["actions", "action_values", "unique_actions"]
    arrays = report_jobs.action_arrays(spark, root).select(*GRAIN, *cols)
    credited = full.where(F.col("actions").isNotNull()).select(*GRAIN, *cols)
    assert normalized(credited.collect()) == normalized(arrays.collect())


def test_full_report_ratios_follow_their_parts(spark, small_dir):
    full = report_jobs.full_insights_report(spark, small_dir)
    bad = full.where(
        (F.col("reach").cast("long") > 0)
        & (F.abs(F.col("frequency") - F.col("impressions").cast("long") / F.col("reach").cast("long")) > 1e-9)
    )
    assert bad.count() == 0
    assert full.where((F.col("reach").cast("long") == 0) & F.col("frequency").isNotNull()).count() == 0
    assert full.where(F.col("date_start") != F.col("dt")).count() == 0
