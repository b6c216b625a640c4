"""Daily runs on a made-up ledger against a made-up service: a date that fails on the first run arrives on the second."""

from __future__ import annotations

from datetime import datetime

from adtide.plans.fetch_jobs import daily_ingest
from adtide.sources.report_service import FetchError, Patience

RUN, AT = "2026-04-01", "2026-04-01 12:00:00"
AT_ONCE = Patience(pauses=(0, 0, 0, 0), poll=0, deadline=0)


def service(broken: str):
    def request(api_id: int, account: int, dt: str, attempt: int) -> list[str]:
        if dt == broken:
            raise FetchError("gave up")
        return [] if dt == "2026-03-30" else [f'{{"ad_id":\n"{account}","date_start":"{dt}"}}']

    return request


def test_two_runs(spark, scratch_dir):
    calls = [(5, 1, "2026-03-31", datetime(2026, 3, 20), 0, 1, 1)]
    kind = "call_id long, api_id long, dt string, created_at timestamp_ntz, required int, downloaded int, uploaded int"
    ledger, marks = spark.createDataFrame(calls, kind), spark.createDataFrame([], "writer_id long, snapshot string, dt string")
    staging, current = f"{scratch_dir}/staging", f"{scratch_dir}/current"

    def run(number: int, ledger, marks, broken: str) -> dict:
        base = f"{scratch_dir}/run{number}"
        rows = daily_ingest(ledger, marks, [8, 9], service(broken), RUN, AT, base, staging, current, AT_ONCE).collect()
        return {row.dt: (row.downloaded, row.uploaded) for row in rows if row.call_id != 5}

    def published() -> set:
        return {(str(r.dt), r.ad_id) for r in spark.read.parquet(current).select("dt", "ad_id").collect()}

    first = run(1, ledger, marks, "2026-03-31")
    assert len(first) == 28 and {dt for dt, done in first.items() if done != (1, 1)} == {"2026-03-31"}
    assert published() == {(dt, ad) for dt in first for ad in "89" if dt not in ("2026-03-30", "2026-03-31")}

    after = spark.read.parquet(f"{scratch_dir}/run1/ledger").selectExpr(
        "call_id", "api_id", "dt", f"timestamp_ntz'{AT}' AS created_at", "0 AS required", "downloaded", "uploaded"
    )
    kept = spark.read.parquet(f"{staging}/marks")
    assert kept.count() == 27 and {r.row_count for r in kept.where("dt = '2026-03-30'").collect()} == {0}
    second = run(2, after.where("call_id != 5"), kept, "none")
    assert set(second.values()) == {(1, 1)} and len(second) == 28
    assert published() == {(dt, ad) for dt in second for ad in "89" if dt != "2026-03-30"}
    assert {r.phase for r in spark.read.parquet(f"{scratch_dir}/run2/runs").collect()} == {"start", "end"}
    assert spark.read.parquet(f"{scratch_dir}/run2/marks").where("dt is null").count() == 1
