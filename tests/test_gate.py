"""The volume gate's exit status, and publishing behind it."""

from __future__ import annotations

from adtide.check_volume import check_volume
from adtide.plans.snapshot_jobs import gated_publish


def test_a_thin_snapshot_gives_the_failure_status(spark, small_dir):
    assert check_volume(spark, small_dir) == 199
