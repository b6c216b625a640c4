"""Reference SQL (DuckDB dialect) that states what a job returns, one file per job.

Each file reads the input tables registered as views under their own names.
The test suite runs them against the same tables and compares the results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return (_HERE / f"{name}.sql").read_text()
