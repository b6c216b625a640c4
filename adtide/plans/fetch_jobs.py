"""Fetch jobs: the daily run's download step over recorded answers, and the ledger it leaves."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.operators import fetch
from adtide.operators.ledger import (
    day_completion,
    is_pending_download,
    is_pending_upload,
    kept_downloads,
    ledger_seed,
    marked_dates,
    seed_as_ledger_rows,
    snapshot_marks,
)
from adtide.operators.snapshots import clustered, write_partitions
from adtide.plans.ledger_jobs import READ_AT, RUN_DATE, record_transitions
from adtide.schema import REPORT_COLUMN_NAMES
from adtide.sources.raw_json import is_object_line, parse_objects
from adtide.sources.report_service import Patience, Request, read_reports
from adtide.sources.tables import read_table, run_dir, saved


def partial_ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each account's outcome in every attempt of every fetch, and whether attempt and date succeeded."""
    return fetch.fetch_outcomes(read_table(spark, root, "service_responses"), read_table(spark, root, "ad_accounts"))


MARKS = "writer_id bigint, snapshot string, dt string, row_count bigint, marked_at timestamp_ntz, batch string"


def _with_connector(line: Column, api_id: Column) -> Column:
    """A report object with its connector's id as first key, by which ``_stored_lines`` knows it again."""
    rest = F.regexp_replace(line, r"^\s*\{\s*", "")
    return F.concat(F.lit('{"api_id":'), api_id.cast("string"), F.when(rest.startswith("}"), "").otherwise(","), rest)


def _stored_lines(spark: SparkSession, base: str) -> DataFrame:
    """All report objects staged under ``base``, with their fetch and the ``batch`` that staged them."""
    kind = "line string, snapshot string, dt string, batch string"
    # Until something is staged there are no folders, from which the partition columns are read.
    empty = "batch" not in spark.read.text(f"{base}/data").columns
    found = spark.createDataFrame([], kind) if empty else spark.read.schema(kind).text(f"{base}/data")
    api_id = F.regexp_extract("line", r'^\{"api_id":(-?[0-9]+)', 1).cast("bigint")
    return found.withColumns({"api_id": api_id, "snapshot": F.coalesce("snapshot", F.lit("")), "dt": F.coalesce("dt", F.lit(""))})


def staged_lines(spark: SparkSession, base: str) -> DataFrame:
    """The report objects of every marked fetch under ``base``, as it was staged last."""
    marks = spark.read.schema(MARKS).parquet(f"{base}/marks").where("batch is not null")
    last = marks.groupBy(F.col("writer_id").alias("api_id"), "snapshot", "dt").agg(F.max("batch").alias("batch"))
    return _stored_lines(spark, base).join(F.broadcast(last), [*fetch.FETCH, "batch"], "left_semi").select("line", *fetch.FETCH)


def stage_lines(lines: DataFrame, complete: DataFrame, base: str, at: str | None = None) -> DataFrame:
    """Stage report objects as gzip JSON lines, then mark every ``complete`` fetch. Gives the staged lines.

    ``lines`` has ``line`` and the complete fetch that it belongs to. All
    connectors share the folders of a snapshot and data date, so the number of
    files follows the days and the amount of data, not the number of
    connectors. Each call stages a batch in folders of its own. Marks are counted
    from the staged files, written after all data, and name the batch: what an
    earlier call staged stays valid until the same fetch is marked again.
    """
    spark = lines.sparkSession
    batch = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    staged = lines.where(is_object_line(F.col("line"))).withColumn("batch", F.lit(batch))
    staged = staged.repartitionByRange("snapshot", "dt", "api_id", F.xxhash64("line"))
    staged = staged.select(_with_connector(F.col("line"), F.col("api_id")).alias("line"), "snapshot", "dt", "batch")
    write_partitions(staged, f"{base}/data", ["snapshot", "dt", "batch"], "text", compression="gzip")
    stored = _stored_lines(spark, base).where(F.col("batch") == batch).select("line", *fetch.FETCH)
    counts = stored.groupBy(*fetch.FETCH).agg(F.count(F.lit(1)).alias("row_count"))
    marks = complete.join(counts, fetch.FETCH, "left").select(
        F.col("api_id").alias("writer_id"), "snapshot", "dt", F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.lit(at).cast("timestamp_ntz").alias("marked_at"), F.lit(batch).alias("batch"),
    )
    marks.write.mode("append").parquet(f"{base}/marks")
    return stored


def stage_reports(responses: DataFrame, outcomes: DataFrame, base: str, at: str | None = None) -> DataFrame:
    """Stage and mark the report objects of every complete fetch among recorded answers; dates that failed have neither."""
    complete = saved(outcomes.where("date_succeeded").select(*fetch.FETCH).distinct(), run_dir(responses.sparkSession, "complete-fetches"))
    return stage_lines(fetch.fetched_objects(responses, outcomes), complete, base, at)


def report_source_replay(spark: SparkSession, root: str) -> DataFrame:
    """The report rows of every complete fetch, staged with their marks and read back."""
    stored = stage_reports(read_table(spark, root, "service_responses"), partial_ingest_outcomes(spark, root), run_dir(spark, "fetched"))
    return parse_objects(stored.withColumnRenamed("line", "_text"), ["api_id"]).select("snapshot", "api_id", *REPORT_COLUMN_NAMES, "dt")


def ledger_after_run(spark: SparkSession, root: str, run_date: str = RUN_DATE, at: str = READ_AT) -> DataFrame:
    """Carry a run's downloads and uploads through the ledger, recording them in a log of its own."""
    tables = [read_table(spark, root, name) for name in ("api_calls", "commit_marks", "service_responses", "ad_accounts")]
    return run_ledger(*tables, run_date, at, run_dir(spark, "ledger-run"))


def run_ledger(
    api_calls: DataFrame, commit_marks: DataFrame, responses: DataFrame, accounts: DataFrame, run_date: str, at: str, base: str
) -> DataFrame:
    """A run, as ``carry_out`` does it, whose fetches are answered from recorded ``responses``."""

    def fetched(wanted: DataFrame) -> DataFrame:
        outcomes = fetch.fetch_outcomes(responses.where(F.col("snapshot") == run_date), accounts)
        stage_reports(responses, outcomes.join(wanted, ["api_id", "dt"], "left_semi"), base, at)
        # An upload may be of a date that an earlier fetch of this run day brought.
        return outcomes.where("date_succeeded").select("api_id", "dt")

    return carry_out(api_calls, commit_marks, fetched, run_date, at, base)


def carry_out(
    api_calls: DataFrame, commit_marks: DataFrame, fetched: Callable[[DataFrame], DataFrame], run_date: str, at: str, base: str,
    deliver: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Every ledger row as the run leaves it; what the run records goes to tables under ``base``.

    ``fetched`` is given the dates to fetch (``api_id``, ``dt``), stages and marks
    those that succeed, and returns the dates that are there. ``deliver`` is
    given the dates to upload.

    Each connector with pending work gets a start in ``runs`` before anything
    else and an end after everything else, so a run that breaks off stays open.
    A date is there if it has its mark already or its fetch succeeds.
    ``transitions`` has a start for each id worked on, and an end for each that
    is done. Last, a connector with nothing pending any more gets its snapshot
    mark.
    """
    pending = api_calls.where(is_pending_download(run_date) | is_pending_upload(run_date))
    worked = saved(pending.select("api_id").distinct(), f"{base}/connectors")

    def record_runs(phase: str) -> None:
        rows = worked.select("api_id", F.lit(phase).alias("phase"), F.lit(at).cast("timestamp_ntz").alias("recorded_at"))
        rows.write.mode("append").parquet(f"{base}/runs")

    record_runs("start")
    marked = marked_dates(commit_marks, run_date)
    wanted = kept_downloads(api_calls, run_date)
    record_transitions(wanted, "download", "start", at, f"{base}/transitions")
    staged = marked.union(fetched(wanted.join(marked, ["api_id", "dt"], "left_anti").select("api_id", "dt")))

    rows = saved(fetch.ledger_after_run(api_calls, staged, run_date), f"{base}/ledger")
    record_transitions(rows.where("download_started and downloaded = 1"), "download", "end", at, f"{base}/transitions")
    record_transitions(rows.where("upload_started"), "upload", "start", at, f"{base}/transitions")
    uploads = rows.where("upload_started and uploaded = 1")
    if deliver is not None:
        deliver(uploads.select("api_id", "dt").distinct())
    record_transitions(uploads, "upload", "end", at, f"{base}/transitions")

    after = api_calls.drop("downloaded", "uploaded").join(rows.select("call_id", "downloaded", "uploaded"), "call_id")
    finished = day_completion(after, run_date).where("finished").join(worked, "api_id", "left_semi")
    snapshot_marks(finished, run_date, at).withColumn("row_count", F.lit(None).cast("bigint")).write.mode("append").parquet(f"{base}/marks")
    record_runs("end")
    return rows


def replace_reports(rows: DataFrame, current: str, kept: str) -> None:
    """Replace the reports of each connector and date in ``rows`` in the table under ``current``, which has a folder per date.

    What other connectors have for these dates is set aside under ``kept``, as its folders are written anew.
    """
    replaced = rows.select("api_id", "dt").distinct()
    try:
        held = rows.sparkSession.read.schema(rows.schema).parquet(current)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        others = held.join(F.broadcast(replaced.select("dt").distinct()), "dt", "left_semi")
        others = others.join(F.broadcast(replaced), ["api_id", "dt"], "left_anti")
        rows = rows.unionByName(saved(others.select(rows.columns), kept))
    write_partitions(clustered(rows, ["dt"]), current, ["dt"])


def daily_ingest(
    api_calls: DataFrame, commit_marks: DataFrame, accounts: Sequence[int], request: Request, run_date: str, at: str, base: str, staging: str,
    current: str, patience: Patience | None = None,
) -> DataFrame:
    """The whole daily run against a reporting service; returns every ledger row as the run leaves it.

    The run day's missing ledger rows are seeded, and all pending dates are
    fetched with ``request``, as ``read_reports`` describes it. Complete dates
    are staged and marked under ``staging``, which all runs share, and their
    reports replace those of the same connector and date under ``current``. What
    the run adds to the ledger is in ``seed``, ``transitions`` and ``runs`` under
    ``base``, a new folder for each run. A date without any report object keeps
    what ``current`` has for it.
    """
    spark = api_calls.sparkSession
    seed = seed_as_ledger_rows(saved(ledger_seed(api_calls, run_date), f"{base}/seed"), run_date)
    calls = api_calls.select(seed.columns).unionByName(seed)

    def answered(api_id: int, account: int, dt: str, attempt: int) -> Sequence[str] | None:
        # A blank line shows that a date without reports was fetched; it is not staged.
        found = request(api_id, account, dt, attempt)
        return found if found is None else found or [""]

    def fetched(wanted: DataFrame) -> DataFrame:
        pending = wanted.where("dt is not null")
        lines = saved(read_reports(spark, pending, accounts, answered, patience), f"{base}/reports").withColumn("snapshot", F.lit(run_date))
        complete = saved(lines.select(*fetch.FETCH).distinct(), f"{base}/complete")
        stage_lines(lines.withColumn("line", F.translate("line", "\r\n", "  ")), complete, staging, at)
        return complete.select("api_id", "dt")

    def deliver(dates: DataFrame) -> None:
        staged = staged_lines(spark, staging).where(F.col("snapshot") == run_date).join(F.broadcast(dates), ["api_id", "dt"], "left_semi")
        rows = parse_objects(staged.withColumnRenamed("line", "_text"), ["api_id"]).select("api_id", *REPORT_COLUMN_NAMES, "dt")
        replace_reports(saved(rows, f"{base}/delivered"), current, f"{base}/kept")

    return carry_out(calls, commit_marks, fetched, run_date, at, base, deliver)
