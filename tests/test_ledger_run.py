"""What one run leaves in its log, run record and marks, on a made-up ledger."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adtide.plans.fetch_jobs import run_ledger

RUN, AT = "2026-04-01", "2026-04-01 12:00:00"
TODAY, BEFORE = datetime(2026, 4, 1, 6), datetime(2026, 3, 20)
#: call_id, api_id, dt, created_at, required, downloaded, uploaded
CALLS = [
    (1, 1, "2026-03-30", TODAY, 0, 0, 0),
    (2, 1, "2026-03-30", TODAY, 0, 0, 0),  # the same date again: the higher id is worked on
    (3, 2, "2026-03-01", BEFORE, 1, 0, 0),  # older required date: downloaded, but no upload is pending then
    (4, 3, "2026-03-31", TODAY, 0, 0, 0),  # one account never answers
    (5, 3, "2026-03-30", TODAY, 0, 1, 0),
    (6, 4, "2026-03-31", TODAY, 0, 1, 1),  # nothing to do
    (7, 5, "2026-03-31", TODAY, 0, 0, 0),  # already marked, so it isn't fetched again
]
ANSWERS = [(1, "2026-03-30", True), (2, "2026-03-01", True), (3, "2026-03-31", False), (5, "2026-03-31", True)]


@pytest.fixture
def tables(spark):
    calls = spark.createDataFrame(CALLS, "call_id long, api_id long, dt string, created_at timestamp_ntz, required int, downloaded int, uploaded int")
    marks = [(1, 3, RUN, "2026-03-30"), (2, 5, RUN, "2026-03-31")]
    answers = [
        (api, account, RUN, dt, attempt, "Job Completed" if fine or account == 8 else "Job Failed", ['{"ad_id":"1"}'])
        for api, dt, fine in ANSWERS for account in (8, 9) for attempt in (1, 2)
    ]
    return [
        calls,
        spark.createDataFrame(marks, "mark_id long, writer_id long, snapshot string, dt string"),
        spark.createDataFrame(answers, "api_id long, account_id long, snapshot string, dt string, attempt int, status string, body array<string>"),
        spark.createDataFrame([(8, 1), (9, 1), (10, 2)], "account_id long, account_status int"),
    ]


def test_a_run_records_its_work(spark, tables, scratch_dir):
    base = f"{scratch_dir}/run"
    rows = {r.call_id: tuple(r)[3:] for r in run_ledger(*tables, RUN, AT, base).collect()}
    assert rows == {
        1: (False, 0, False, 0), 2: (True, 1, True, 1), 3: (True, 1, False, 0), 4: (True, 0, False, 0), 5: (False, 1, True, 1), 6: (False, 1, False, 1), 7: (True, 1, True, 1),
    }
    log = spark.read.parquet(f"{base}/transitions").select("stage", "phase", "call_id").collect()
    assert sorted(map(tuple, log)) == [
        *(("download", "end", key) for key in (2, 3, 7)), *(("download", "start", key) for key in (2, 3, 4, 7)),
        *(("upload", phase, key) for phase in ("end", "start") for key in (2, 5, 7)),
    ]
    runs = spark.read.parquet(f"{base}/runs").select("api_id", "phase").collect()
    assert sorted(map(tuple, runs)) == [(api, phase) for api in (1, 2, 3, 5) for phase in ("end", "start")]
    marks = spark.read.parquet(f"{base}/marks").select("writer_id", F.coalesce("dt", F.lit("all")), "row_count").collect()
    # Connector 1 still has the lower id of its date pending, connector 3 the date that failed.
    assert sorted(map(tuple, marks), key=str) == [(1, "2026-03-30", 2), (2, "2026-03-01", 2), (2, "all", None), (5, "all", None)]


def test_a_run_that_breaks_off_stays_open(spark, tables, scratch_dir):
    tables[2] = tables[2].withColumn("body", F.array(F.raise_error(F.lit("service lost")).cast("string")))
    with pytest.raises(Exception, match="service lost"):
        run_ledger(*tables, RUN, AT, f"{scratch_dir}/run")
    assert {row.phase for row in spark.read.parquet(f"{scratch_dir}/run/runs").collect()} == {"start"}


def test_without_pending_work_there_is_no_run(spark, tables, scratch_dir):
    tables[0] = tables[0].where("call_id = 6")
    run_ledger(*tables, RUN, AT, f"{scratch_dir}/run")
    assert spark.read.parquet(f"{scratch_dir}/run/runs").count() == 0
