"""The ingest ledger: which data dates each connector still has to fetch or deliver.

The ledger (``api_calls``) holds one row per connector, data date and seeding
day with 0/1 flags. Progress is appended to a transition log
(``call_transitions``) and to completion marks (``commit_marks``), never
updated in place, so every state here is a fold over append-only tables.

All selections take an explicit ``run_date`` (yyyy-MM-dd) and test "created on
the run date" as a timestamp range, which the Parquet scan can push down.
Per-connector work lists are grouped aggregations; the only windows are
partitioned by connector over the already deduplicated pending rows, which
hold at most one row per data date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.events import micros
from adtide.functions.paths import DATA_SUFFIX, MARKER_SUFFIX, dt_of, is_data_file, snapshot_of

LOOKBACK_DAYS = 28


def day_start(day: str) -> Column:
    return F.lit(day).cast("date").cast("timestamp_ntz")


def on_day(ts: Column, day: str) -> Column:
    """ts falls on the calendar day (from 00:00 inclusive to the next 00:00 exclusive)."""
    start = day_start(day)
    return (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))


def _flag(name: str, value: int) -> Column:
    return F.coalesce(F.col(name) == value, F.lit(False))


def is_pending_download(run_date: str) -> Column:
    """Not downloaded, and created on the run date or required backlog; NULL flags never qualify."""
    created_today = F.coalesce(on_day(F.col("created_at"), run_date), F.lit(False))
    return _flag("downloaded", 0) & (created_today | _flag("required", 1))


def is_pending_upload(run_date: str, include_required: bool = False) -> Column:
    """Downloaded, not uploaded and created on the run date (optionally also required rows)."""
    created_today = F.coalesce(on_day(F.col("created_at"), run_date), F.lit(False))
    when = (created_today | _flag("required", 1)) if include_required else created_today
    return _flag("downloaded", 1) & _flag("uploaded", 0) & when


def pending_downloads(api_calls: DataFrame, run_date: str) -> DataFrame:
    return api_calls.where(is_pending_download(run_date)).select(
        "call_id", "api_id", "dt", "created_at", "required"
    )


def pending_uploads(api_calls: DataFrame, run_date: str) -> DataFrame:
    """Uploads pending under the wider selection, flagging the rows created on the run date.

    Only the flagged rows are what the daily run delivers; the others are
    downloaded required backlog that no run would ever upload.
    """
    created_today = F.coalesce(on_day(F.col("created_at"), run_date), F.lit(False))
    return api_calls.where(is_pending_upload(run_date, include_required=True)).select(
        "call_id", "api_id", "dt", created_today.alias("created_today")
    )


def ledger_dedup(api_calls: DataFrame, run_date: str) -> DataFrame:
    """One pending id per (connector, data date): the highest call_id wins."""
    return (
        api_calls.where(is_pending_download(run_date))
        .groupBy("api_id", "dt")
        .agg(F.max("call_id").alias("call_id"), F.count(F.lit(1)).alias("duplicates"))
    )


def kept_downloads(api_calls: DataFrame, run_date: str) -> DataFrame:
    """Deduplicated pending downloads: call_id, api_id, dt."""
    return ledger_dedup(api_calls, run_date).select("call_id", "api_id", "dt")


def ordered_worklist(api_calls: DataFrame, run_date: str) -> DataFrame:
    """Per connector, the deduplicated pending dates oldest first, numbered from 1."""
    kept = kept_downloads(api_calls, run_date)
    w = Window.partitionBy("api_id").orderBy("dt", "call_id")
    return kept.select("api_id", F.row_number().over(w).cast("int").alias("position"), "dt", "call_id")


def transitions(call_transitions: DataFrame, stage: str, phase: str) -> DataFrame:
    return call_transitions.where((F.col("stage") == stage) & (F.col("phase") == phase))


def ended_on(call_transitions: DataFrame, stage: str, run_date: str) -> DataFrame:
    """call_id with its earliest end of the stage recorded on the run date."""
    ends = transitions(call_transitions, stage, "end").where(on_day(F.col("recorded_at"), run_date))
    return ends.groupBy("call_id").agg(F.min("recorded_at").alias("ended_at"))


def completed_id_lookup(api_calls: DataFrame, call_transitions: DataFrame, run_date: str) -> DataFrame:
    """Kept pending downloads whose download ended on the run date; failed dates drop out."""
    kept = kept_downloads(api_calls, run_date)
    return kept.join(ended_on(call_transitions, "download", run_date), "call_id").select(
        "call_id", "api_id", "dt", "ended_at"
    )


def marked_dates(commit_marks: DataFrame, snapshot: str) -> DataFrame:
    """(api_id, dt) pairs with a date mark in the given snapshot."""
    return (
        commit_marks.where((F.col("snapshot") == snapshot) & F.col("dt").isNotNull())
        .select(F.col("writer_id").alias("api_id"), "dt")
        .distinct()
    )


def recovered_ids(api_calls: DataFrame, commit_marks: DataFrame, run_date: str) -> DataFrame:
    """Kept pending downloads already marked in the run date's snapshot."""
    kept = kept_downloads(api_calls, run_date)
    return kept.join(marked_dates(commit_marks, run_date), ["api_id", "dt"], "left_semi")


def completed_union(
    api_calls: DataFrame, commit_marks: DataFrame, call_transitions: DataFrame, run_date: str
) -> DataFrame:
    """Ids to record as downloaded: recovered from marks plus freshly downloaded (bag union)."""
    recovered = recovered_ids(api_calls, commit_marks, run_date).select(
        "call_id", F.lit("recovered").alias("source"), "api_id", "dt"
    )
    fresh = completed_id_lookup(api_calls, call_transitions, run_date).select(
        "call_id", F.lit("downloaded").alias("source"), "api_id", "dt"
    )
    return recovered.unionByName(fresh)


def resume_after_stop(api_calls: DataFrame, commit_marks: DataFrame, run_date: str) -> DataFrame:
    """Per kept pending (connector, date): 'recover' when already marked today, else 'fetch'."""
    kept = kept_downloads(api_calls, run_date)
    marked = marked_dates(commit_marks, run_date).withColumn("marked", F.lit(True))
    out = kept.join(marked, ["api_id", "dt"], "left")
    return out.select(
        "api_id", "dt", "call_id",
        F.when(F.col("marked"), F.lit("recover")).otherwise(F.lit("fetch")).alias("action"),
    )


def staged_files(file_listing: DataFrame, snapshot: str) -> DataFrame:
    """Non-empty staged data files of one snapshot, counted per data date."""
    files = file_listing.where(is_data_file(F.col("path")) & (F.col("bytes") > 0))
    files = files.where(snapshot_of(F.col("path")) == snapshot)
    return files.groupBy(dt_of(F.col("path")).alias("dt")).agg(F.count(F.lit(1)).alias("files"))


def staged_file_match(api_calls: DataFrame, file_listing: DataFrame, run_date: str) -> DataFrame:
    """Each upload pending on the run date with the number of staged files for its date."""
    pending = api_calls.where(is_pending_upload(run_date)).select("call_id", "api_id", "dt")
    out = pending.join(staged_files(file_listing, run_date), "dt", "left")
    files = F.coalesce(F.col("files"), F.lit(0)).cast("long")
    return out.select("call_id", "api_id", "dt", files.alias("files"), (files > 0).alias("found"))


def ledger_state(api_calls: DataFrame, call_transitions: DataFrame) -> DataFrame:
    """Each ledger row's download and upload state folded from the transition log."""
    t = call_transitions.select("call_id", "stage", "phase", "recorded_at")

    def has(stage: str, phase: str) -> Column:
        return F.max((F.col("stage") == stage) & (F.col("phase") == phase))

    folded = t.groupBy("call_id").agg(
        F.count_distinct(F.when((F.col("stage") == "download") & (F.col("phase") == "start"), F.col("recorded_at"))).alias(
            "download_attempts"
        ),
        has("download", "end").alias("downloaded"),
        has("upload", "start").alias("upload_started"),
        has("upload", "end").alias("uploaded"),
        F.max("recorded_at").alias("last_at"),
    )
    ledger = api_calls.select(
        "call_id", "api_id", "dt", F.col("downloaded").alias("l_down"), F.col("uploaded").alias("l_up")
    )
    out = ledger.join(folded, "call_id", "left")
    down = F.coalesce(F.col("downloaded"), F.lit(False))
    up = F.coalesce(F.col("uploaded"), F.lit(False))
    agrees = F.coalesce(
        (F.col("l_down") == down.cast("int")) & (F.col("l_up") == up.cast("int")), F.lit(False)
    )
    return out.select(
        "call_id", "api_id", "dt",
        F.coalesce(F.col("download_attempts"), F.lit(0)).cast("long").alias("download_attempts"),
        down.alias("downloaded"),
        F.coalesce(F.col("upload_started"), F.lit(False)).alias("upload_started"),
        up.alias("uploaded"),
        "last_at",
        agrees.alias("ledger_agrees"),
    )


def stuck_calls(api_calls: DataFrame, call_transitions: DataFrame, at: str, grace_minutes: int = 60) -> DataFrame:
    """Calls whose latest start of a stage (up to ``at``) is older than the grace period and unanswered.

    An end answers the start when it lies in [last_start, at]; that holds exactly
    when the latest end up to ``at`` is not earlier than the latest start, so one
    grouped pass per (call, stage) decides it.
    """
    t_at = F.lit(at).cast("timestamp_ntz")
    t = call_transitions.where(F.col("recorded_at") <= t_at)
    per = t.groupBy("call_id", "stage").agg(
        F.max(F.when(F.col("phase") == "start", F.col("recorded_at"))).alias("last_start"),
        F.max(F.when(F.col("phase") == "end", F.col("recorded_at"))).alias("last_end"),
    )
    per = per.where(F.col("stage").isin("download", "upload"))
    stuck = per.where(
        F.col("last_start").isNotNull()
        & (F.col("last_start") < t_at - F.make_dt_interval(mins=F.lit(grace_minutes)))
        & ~F.coalesce(F.col("last_end") >= F.col("last_start"), F.lit(False))
    )
    return stuck.join(api_calls.select("call_id", "api_id", "dt"), "call_id").select(
        "call_id", "stage", "api_id", "dt", "last_start"
    )


def day_completion(api_calls: DataFrame, run_date: str) -> DataFrame:
    """Per connector, pending download and upload counts and whether the day is finished."""
    out = api_calls.groupBy("api_id").agg(
        F.count_if(is_pending_download(run_date)).alias("downloads_pending"),
        F.count_if(is_pending_upload(run_date)).alias("uploads_pending"),
    )
    return out.select(
        "api_id", "downloads_pending", "uploads_pending",
        (F.col("downloads_pending") == 0).alias("download_finished"),
        (F.col("uploads_pending") == 0).alias("upload_finished"),
        ((F.col("downloads_pending") == 0) & (F.col("uploads_pending") == 0)).alias("finished"),
    )


def run_metrics(
    api_calls: DataFrame, commit_marks: DataFrame, call_transitions: DataFrame, run_date: str
) -> DataFrame:
    """Per connector, the run date's planned, recovered, remaining, downloaded and uploaded counts."""
    kept = kept_downloads(api_calls, run_date)
    marked = marked_dates(commit_marks, run_date).withColumn("marked", F.lit(True))
    down = ended_on(call_transitions, "download", run_date).withColumn("down", F.lit(True))
    k = kept.join(marked, ["api_id", "dt"], "left").join(down.select("call_id", "down"), "call_id", "left")
    per_kept = k.groupBy("api_id").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.coalesce(F.col("marked"), F.lit(False))).alias("recovered"),
        F.count_if(F.coalesce(F.col("down"), F.lit(False))).alias("downloaded"),
    )
    up = ended_on(call_transitions, "upload", run_date).select("call_id", F.lit(True).alias("up"))
    today = api_calls.where(on_day(F.col("created_at"), run_date)).select("call_id", "api_id")
    per_up = today.join(up, "call_id").groupBy("api_id").agg(F.count(F.lit(1)).alias("uploaded"))
    apis = api_calls.select("api_id").distinct()
    out = apis.join(per_kept, "api_id", "left").join(per_up, "api_id", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "api_id", z("planned").alias("planned"), z("recovered").alias("recovered"),
        (z("planned") - z("recovered")).alias("remaining"), z("downloaded").alias("downloaded"),
        z("uploaded").alias("uploaded"),
    )


def run_durations(run_log: DataFrame) -> DataFrame:
    """Per run: start, first end at or after it, duration in seconds, and whether it stayed open."""
    starts = (
        run_log.where(F.col("phase") == "start")
        .groupBy("execution_id")
        .agg(F.min_by(F.struct("recorded_at", "api_id"), "recorded_at").alias("s"))
        .select("execution_id", F.col("s.api_id").alias("api_id"), F.col("s.recorded_at").alias("started_at"))
    )
    ends = run_log.where(F.col("phase") == "end").select("execution_id", F.col("recorded_at").alias("end_at"))
    j = starts.join(ends, "execution_id", "left").where(
        F.col("end_at").isNull() | (F.col("end_at") >= F.col("started_at"))
    )
    first_end = j.groupBy("execution_id", "api_id", "started_at").agg(F.min("end_at").alias("ended_at"))
    # A run whose only ends precede its start lost its rows in the filter above.
    out = starts.join(first_end.select("execution_id", "ended_at"), "execution_id", "left")
    seconds = (micros("ended_at") - micros("started_at")) / F.lit(1e6)
    return out.select(
        "execution_id", "api_id", "started_at", "ended_at", seconds.alias("seconds"),
        F.col("ended_at").isNull().alias("open"),
    )


def ledger_backlog(api_calls: DataFrame, run_date: str) -> DataFrame:
    """Per connector: required dates not downloaded, stranded downloads and stale failures."""
    before = F.coalesce(F.col("created_at") < day_start(run_date), F.lit(False))
    req_pending = _flag("required", 1) & _flag("downloaded", 0)
    return api_calls.groupBy("api_id").agg(
        F.count_if(req_pending).alias("required_pending"),
        F.min(F.when(req_pending, F.col("dt"))).alias("oldest_required_dt"),
        F.count_if(_flag("downloaded", 1) & _flag("uploaded", 0) & before).alias("stranded"),
        F.count_if(_flag("required", 0) & _flag("downloaded", 0) & before).alias("stale_failed"),
    )


def completed_dates(commit_marks: DataFrame) -> DataFrame:
    """Per writer, snapshot and data date: marks, the latest mark's row count, and snapshot completion."""
    dated = commit_marks.where(F.col("dt").isNotNull())
    per = dated.groupBy("writer_id", "snapshot", "dt").agg(
        F.count(F.lit(1)).alias("marks"),
        F.max_by("row_count", F.struct("marked_at", "mark_id")).alias("row_count"),
    )
    done = (
        commit_marks.where(F.col("dt").isNull())
        .select("writer_id", "snapshot")
        .distinct()
        .withColumn("snapshot_finished", F.lit(True))
    )
    out = per.join(done, ["writer_id", "snapshot"], "left")
    return out.select(
        "writer_id", "snapshot", "dt", "marks", "row_count",
        F.coalesce(F.col("snapshot_finished"), F.lit(False)).alias("snapshot_finished"),
    )


def snapshot_marks(connectors: DataFrame, snapshot: str, at: str) -> DataFrame:
    """The marks, without a data date, that say each connector's whole snapshot is there."""
    return connectors.select(
        F.col("api_id").alias("writer_id"), F.lit(snapshot).alias("snapshot"), F.lit(None).cast("string").alias("dt"),
        F.lit(at).cast("timestamp_ntz").alias("marked_at"),
    )


def staged_paths(snapshot: str, dt: Column) -> dict[str, Column]:
    """Data, marker and legacy paths of one data date in a snapshot."""
    return {
        "data_path": F.concat(F.lit(f"snapshot={snapshot}/dt="), dt, F.lit("/"), dt, F.lit(DATA_SUFFIX)),
        "marker_path": F.concat(F.lit(f"snapshot={snapshot}/dt="), dt, F.lit("/"), dt, F.lit(MARKER_SUFFIX)),
        "legacy_path": F.concat(F.lit(f"snapshot_date={snapshot}/date="), dt, F.lit("/"), dt, F.lit(DATA_SUFFIX)),
    }


def key_format(api_calls: DataFrame, run_date: str) -> DataFrame:
    """The staged paths of every date the run date must fetch."""
    kept = kept_downloads(api_calls, run_date)
    paths = staged_paths(run_date, F.col("dt"))
    return kept.select("call_id", "api_id", "dt", *[c.alias(n) for n, c in paths.items()])


def ledger_seed(api_calls: DataFrame, run_date: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The run date's new ledger rows: every connector times every look-back date not yet seeded today.

    New ids continue after the ledger's largest id. The connector list is
    small (one row per connector), so numbering it needs no data shuffle.
    """
    run = F.lit(run_date).cast("date")
    apis = api_calls.select("api_id").distinct()
    apis = apis.withColumn("api_no", F.row_number().over(Window.orderBy("api_id")) - 1)
    days = apis.select(
        "api_id", "api_no",
        F.posexplode(F.sequence(F.date_sub(run, lookback_days), F.date_sub(run, 1))).alias("day_no", "day"),
    ).withColumn("dt", F.date_format("day", "yyyy-MM-dd"))
    seeded_today = api_calls.where(on_day(F.col("created_at"), run_date)).select("api_id", "dt")
    fresh = days.join(seeded_today, ["api_id", "dt"], "left_anti")
    base = api_calls.select(F.coalesce(F.max("call_id"), F.lit(0))).scalar()
    call_id = base + 1 + F.col("api_no") * lookback_days + F.col("day_no")
    return fresh.select(
        call_id.cast("long").alias("call_id"), "api_id", "dt", run.alias("created_date"),
        F.lit(0).alias("required"), F.lit(0).alias("downloaded"), F.lit(0).alias("uploaded"),
    )


def seed_as_ledger_rows(seed: DataFrame, created_at: str) -> DataFrame:
    """Seed rows in the ledger's own layout, ready to append."""
    return seed.select(
        "call_id", "api_id", "dt", F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
        "required", "downloaded", "uploaded",
    )
