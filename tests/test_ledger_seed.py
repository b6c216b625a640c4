"""Seeding the ledger: the right (connector, date) rows, fresh ids, and nothing the second time."""

from __future__ import annotations

import pytest

from adtide.operators import ledger
from adtide.plans import ledger_jobs

from .compare import duck_rows

EXPECTED = """
WITH days AS (
    SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2026-03-04', DATE '2026-03-31', INTERVAL 1 DAY) t(d)
),
apis AS (SELECT DISTINCT api_id FROM api_calls)
SELECT a.api_id, d.dt FROM apis a, days d
WHERE NOT EXISTS (
    SELECT 1 FROM api_calls c
    WHERE c.api_id = a.api_id AND c.dt = d.dt AND CAST(c.created_at AS DATE) = DATE '2026-04-01'
)
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_seed_rows_ids_and_second_seed(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    seed = ledger_jobs.ledger_seed(spark, root)
    rows = seed.collect()
    _, want = duck_rows(root, EXPECTED)
    assert sorted((r.api_id, r.dt) for r in rows) == sorted(want)
    assert all((r.required, r.downloaded, r.uploaded) == (0, 0, 0) for r in rows)
    assert all(str(r.created_date) == "2026-04-01" for r in rows)
    ids = [r.call_id for r in rows]
    used = {r.call_id for r in spark.read.parquet(f"{root}/api_calls.parquet").select("call_id").collect()}
    assert len(set(ids)) == len(ids) and not (set(ids) & used)
    # Appending the seed and seeding again adds nothing.
    calls = spark.read.parquet(f"{root}/api_calls.parquet")
    path = f"{scratch_dir}/ledger"
    calls.write.parquet(path)
    ledger_jobs.append_seed(seed, path, "2026-04-01 06:00:00")
    assert ledger.ledger_seed(spark.read.parquet(path), "2026-04-01", ledger.LOOKBACK_DAYS).count() == 0
