"""Check the volume of every delivered snapshot: ``python -m adtide.check_volume FOLDER``.

Prints each snapshot's codes and ends with status 199 if any of them fails.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from adtide.operators.quality import gate_exit_code
from adtide.plans.delivery_jobs import quality_gate
from adtide.sources.tables import run_dir, saved


def check_volume(spark: SparkSession, root: str) -> int:
    gate = saved(quality_gate(spark, root), run_dir(spark, "volume"))
    gate.orderBy("snapshot").show(gate.count(), truncate=False)
    return gate.agg(gate_exit_code(gate)).first()[0]


if __name__ == "__main__":
    sys.exit(check_volume(SparkSession.builder.appName("check-volume").getOrCreate(), sys.argv[1]))
