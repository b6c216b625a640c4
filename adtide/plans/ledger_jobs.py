"""Ledger jobs: what the daily ingest run must fetch, deliver, recover and record.

Each job takes a SparkSession, the folder holding the ledger tables and the
run date (default: the date the tables were last run on), and returns a
DataFrame. The input tables are never changed: what a job appends to the
ledger, its transition log or the marks goes to tables in a new run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators import ledger
from adtide.sources.tables import read_table, run_dir, saved

RUN_DATE = "2026-04-01"
# The moment the ledger was read on the run date, for stuck-work checks.
READ_AT = "2026-04-01 12:00:00"


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_calls")


def _transitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_transitions")


def _marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "commit_marks")


def ledger_seed(spark: SparkSession, root: str, run_date: str = RUN_DATE, lookback_days: int = ledger.LOOKBACK_DAYS) -> DataFrame:
    """The run date's new ledger rows, one per connector and look-back date not yet seeded today, appended to the ledger."""
    base = run_dir(spark, "seeded")
    seed = saved(ledger.ledger_seed(_calls(spark, root), run_date, lookback_days), f"{base}/seed")
    append_seed(seed, f"{base}/ledger", run_date)
    return seed


def append_seed(seed: DataFrame, ledger_path: str, created_at: str) -> None:
    """Append seeded rows to a Parquet ledger."""
    ledger.seed_as_ledger_rows(seed, created_at).write.mode("append").parquet(ledger_path)


def pending_downloads(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Ledger rows the run date must download."""
    return ledger.pending_downloads(_calls(spark, root), run_date)


def pending_uploads(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Downloaded rows not yet delivered, flagging those created on the run date."""
    return ledger.pending_uploads(_calls(spark, root), run_date)


def ledger_dedup(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """One pending id per connector and data date, with the number collapsed."""
    return ledger.ledger_dedup(_calls(spark, root), run_date)


def ordered_worklist(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Each connector's pending dates, oldest first, numbered."""
    return ledger.ordered_worklist(_calls(spark, root), run_date)


def completed_id_lookup(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Pending downloads that ended on the run date, mapped to their ledger ids."""
    return ledger.completed_id_lookup(_calls(spark, root), _transitions(spark, root), run_date)


def staged_file_match(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Pending uploads with whether a staged data file exists for their date."""
    return ledger.staged_file_match(_calls(spark, root), read_table(spark, root, "file_listing"), run_date)


def completed_union(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Ids recovered from marks and freshly downloaded; the end of each one's download is recorded."""
    base = run_dir(spark, "completed")
    ids = saved(ledger.completed_union(_calls(spark, root), _marks(spark, root), _transitions(spark, root), run_date), f"{base}/ids")
    record_transitions(ids.select("call_id").distinct(), "download", "end", READ_AT, f"{base}/transitions")
    return ids


def record_transitions(ids: DataFrame, stage: str, phase: str, at: str, log_path: str) -> None:
    """Append one transition row per id to a Parquet transition log."""
    rows = ids.select(
        "call_id", F.lit(stage).alias("stage"), F.lit(phase).alias("phase"),
        F.lit(at).cast("timestamp_ntz").alias("recorded_at"),
    )
    rows.write.mode("append").parquet(log_path)


def ledger_state(spark: SparkSession, root: str) -> DataFrame:
    """Each ledger row's state folded from the transition log."""
    return ledger.ledger_state(_calls(spark, root), _transitions(spark, root))


def stuck_calls(spark: SparkSession, root: str, at: str = READ_AT) -> DataFrame:
    """Calls whose download or upload started and never ended by ``at``."""
    return ledger.stuck_calls(_calls(spark, root), _transitions(spark, root), at)


def day_completion(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Per connector, whether downloads and uploads are finished for the run date; finished ones get their snapshot mark."""
    base = run_dir(spark, "day-completion")
    days = saved(ledger.day_completion(_calls(spark, root), run_date), f"{base}/connectors")
    ledger.snapshot_marks(days.where("finished"), run_date, READ_AT).write.parquet(f"{base}/marks")
    return days


def run_metrics(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Per connector, the run date's work counts for the run log."""
    return ledger.run_metrics(_calls(spark, root), _marks(spark, root), _transitions(spark, root), run_date)


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per run of the ingest job: start, end, duration and whether it crashed open."""
    return ledger.run_durations(read_table(spark, root, "run_log"))


def ledger_backlog(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Per connector, backlog the daily selection misses or keeps."""
    return ledger.ledger_backlog(_calls(spark, root), run_date)


def resume_after_stop(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """After an interrupted run: the dates to fetch again, whose start is recorded, and those whose end only was missing."""
    base = run_dir(spark, "resumed")
    work = saved(ledger.resume_after_stop(_calls(spark, root), _marks(spark, root), run_date), f"{base}/work")
    record_transitions(work.where("action = 'recover'"), "download", "end", READ_AT, f"{base}/transitions")
    record_transitions(work.where("action = 'fetch'"), "download", "start", READ_AT, f"{base}/transitions")
    return work


def completed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates each writer completed per snapshot, and whether it finished the snapshot."""
    return ledger.completed_dates(_marks(spark, root))


def key_format(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Staged data, marker and legacy paths of every date to fetch."""
    return ledger.key_format(_calls(spark, root), run_date)
