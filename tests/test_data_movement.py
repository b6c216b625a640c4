"""How often jobs read, parse and move their input, which decides how they scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from adtide.operators.sessions import sessions
from adtide.operators.snapshot_build import build_snapshots
from adtide.plans import report_jobs
from adtide.plans.fetch_jobs import stage_lines, staged_lines
from adtide.sources.report_service import TASKS_PER_CORE, Patience, read_reports
from adtide.sources.tables import read_table


def plan(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


def moves(rows) -> int:
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_events_move_once_for_all_snapshots(spark, small_dir):
    events = read_table(spark, small_dir, "ad_events")
    assert moves(build_snapshots(events, "2026-01-02", "2026-04-01", "2026-01-01", "2026-03-31")) == 1


def test_events_move_once_by_hour_and_sessions_once_by_person(spark, small_dir):
    assert moves(sessions(read_table(spark, small_dir, "ad_events"))) == 2


def test_connectors_share_the_folders_of_a_day(spark, scratch_dir):
    def stage(connectors, text):
        fetches = spark.createDataFrame([("2026-04-01", api, "2026-03-31") for api in connectors], "snapshot string, api_id long, dt string")
        return stage_lines(fetches.withColumn("line", F.lit(text)), fetches, scratch_dir)

    assert stage(range(40), ' { "ad_id":"1"}').count() == 40
    assert sum(name.endswith(".gz") for _, _, names in os.walk(f"{scratch_dir}/data") for name in names) < 40
    # Staged again, a fetch is replaced; all others stay.
    stage([3], "{}")
    found = {row.api_id: row.line for row in staged_lines(spark, scratch_dir).collect()}
    assert found == {api: '{"api_id":3}' if api == 3 else f'{{"api_id":{api},"ad_id":"1"}}' for api in range(40)}


def test_many_dates_share_tasks(spark):
    most = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    pending = spark.range(most + 5).select(F.col("id").alias("api_id"), F.lit("day").alias("dt"))
    found = read_reports(spark, pending, [1], lambda api_id, account, dt, attempt: [str(api_id)], Patience())
    assert found.rdd.getNumPartitions() <= most
    assert found.select("api_id").distinct().count() == most + 5


@pytest.mark.parametrize("job", [report_jobs.all_levels_report, report_jobs.campaign_daily_report])
def test_events_are_not_multiplied_before_they_are_moved(spark, small_dir, job):
    assert "Expand" not in plan(job(spark, small_dir))
