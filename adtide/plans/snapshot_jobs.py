"""Snapshot jobs: land, gate, publish and compare deliveries of the report.

Jobs that write take their output folders from the session's shared folder
(``spark.checkpoint.dir``), one fresh folder per run, and return what they
wrote read back from storage, so the result shows what a reader of the
published table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from adtide.operators import analytics, month_totals, projection, quality, snapshot_build, snapshots, version_history
from adtide.schema import declared_schema
from adtide.sources import raw_json
from adtide.sources.catalog_tables import register_current_table
from adtide.sources.tables import read_table, run_dir, saved

# The delivery compared or published by default, and the as-of date of the current table.
PUBLISH_SNAPSHOT = "2026-03-30"
AS_OF = "2026-03-31"
# The period the service covers: data days and the snapshot days that restate them.
FIRST_DT, LAST_DT = "2026-01-01", "2026-03-31"
FIRST_SNAPSHOT, LAST_SNAPSHOT = "2026-01-02", "2026-04-01"
LOOKBACK_DAYS = 3

LANDED_SCHEMA = StructType([
    StructField("ad_id", StringType()), StructField("impression_device", StringType()),
    StructField("placement", StringType()), StructField("impressions", LongType()),
    StructField("clicks", LongType()), StructField("spend", DoubleType()), StructField("reach", LongType()),
    StructField("snapshot", StringType()), StructField("dt", StringType()),
])


def _insights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "insights")


def current_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The current table after publishing every snapshot up to ``as_of`` in order."""
    return snapshots.current_as_of(_insights(spark, root), as_of)


def publish_snapshot(spark: SparkSession, root: str, snapshot: str = PUBLISH_SNAPSHOT) -> DataFrame:
    """Publish one snapshot over the current table left by the snapshots before it.

    Returns the current table's rows for the dates the snapshot holds, read
    back after the publish.
    """
    raw = _insights(spark, root)
    current = run_dir(spark, "current")
    snapshots.publish_latest(raw.where(F.col("snapshot") < snapshot), current)
    table = f"current_report_{current.rstrip('/').rsplit('/', 1)[-1][:12]}"
    register_current_table(spark, table, current)
    snapshots.publish_snapshot(spark, raw, snapshot, current, table=table)
    dates = raw.where(F.col("snapshot") == snapshot).select("dt").distinct()
    return spark.table(table).join(dates, "dt", "left_semi").select(*snapshots.CURRENT_COLUMNS)


def gated_publish(spark: SparkSession, root: str, floors: quality.VolumeFloors = quality.VolumeFloors()) -> DataFrame:
    """Parse raw deliveries, gate each snapshot, publish the passing ones in order, read back.

    Failing snapshots are left out of the publish; the table ``gate`` beside the
    current table has every snapshot's codes. Where none passes, the current
    table is written without rows.
    """
    lines = read_table(spark, root, "report_lines")
    base = run_dir(spark, "gated")
    quality.quality_gate(read_table(spark, root, "file_listing"), lines, floors).write.parquet(f"{base}/gate")
    passing = spark.read.parquet(f"{base}/gate").where(F.col("passed")).select("snapshot")
    parsed = raw_json.parse_report(lines).join(passing, "snapshot", "left_semi").select(*snapshots.CURRENT_COLUMNS, "snapshot")
    snapshots.publish_latest(parsed, f"{base}/current")
    return spark.read.schema(parsed.drop("snapshot").schema).parquet(f"{base}/current")


def jsonl_gzip_export(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Export the current table as gzip JSON lines per dt and read it back under the declared schema."""
    out = run_dir(spark, "export")
    snapshots.export_jsonl_gzip(current_as_of(spark, root, as_of), out)
    back = snapshots.read_jsonl(spark, out, declared_schema(("dt",)))
    return back.select(*snapshots.CURRENT_COLUMNS)


def daily_snapshot_build(spark: SparkSession, root: str, snapshot: str = PUBLISH_SNAPSHOT, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One snapshot's breakdown rows built from the events that had arrived by its day."""
    return snapshot_build.build_snapshot(read_table(spark, root, "ad_events"), snapshot, lookback_days).select(
        *snapshot_build.BUILD_COLUMNS
    )


def land_snapshots(built: DataFrame, landing: str, marks: str, marked_at: str, new: bool = False) -> None:
    """Write built snapshots as gzip JSON under snapshot=S/dt=D, then one date mark per written dt.

    Only the (snapshot, dt) folders present are replaced. Marks are counted
    from the landed files themselves and appended after the data. A ``new``
    landing area holds nothing else, so ``built`` isn't built again to find its dates.
    """
    snapshots.write_partitions(built, landing, ["snapshot", "dt"], "json", compression="gzip")
    landed = built.sparkSession.read.schema(LANDED_SCHEMA).json(landing)
    if not new:
        landed = landed.join(built.select("snapshot", "dt").distinct(), ["snapshot", "dt"], "left_semi")
    landed.groupBy("snapshot", "dt").agg(F.count(F.lit(1)).alias("row_count")).select(
        "snapshot", "dt", "row_count", F.lit(marked_at).cast("timestamp_ntz").alias("marked_at")
    ).write.mode("append").parquet(marks)


def snapshot_landing(spark: SparkSession, root: str, snapshot: str = PUBLISH_SNAPSHOT) -> DataFrame:
    """Land one built snapshot and read it back from the landing area."""
    base = run_dir(spark, "landing")
    built = daily_snapshot_build(spark, root, snapshot)
    land_snapshots(built, f"{base}/data", f"{base}/marks", f"{snapshot} 00:00:00", new=True)
    back = spark.read.schema(LANDED_SCHEMA).json(f"{base}/data").where(F.col("snapshot") == snapshot)
    return back.select(*snapshot_build.BUILD_COLUMNS)


def restated_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Build, land and publish every daily snapshot of the period, then total each dt of the current table."""
    base = run_dir(spark, "restated")
    built = snapshot_build.build_snapshots(
        read_table(spark, root, "ad_events"), FIRST_SNAPSHOT, LAST_SNAPSHOT, FIRST_DT, LAST_DT, LOOKBACK_DAYS
    )
    land_snapshots(built, f"{base}/landing", f"{base}/marks", f"{LAST_SNAPSHOT} 00:00:00", new=True)
    landed = spark.read.schema(LANDED_SCHEMA).json(f"{base}/landing")
    current = f"{base}/current"
    # The marks name every landed folder, so the landed files are read only for their rows.
    chosen = snapshots.newest_holding(spark.read.parquet(f"{base}/marks"))
    # Each landed file has rows of one date, so they are published without being moved.
    snapshots.write_partitions(snapshots.rows_of(landed, chosen).drop("snapshot"), current, ["dt"])
    cur = spark.read.parquet(current).withColumn("dt", F.col("dt").cast("string"))
    return cur.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
    )


def field_projection(spark: SparkSession, root: str) -> DataFrame:
    """The 45 requested fields of every raw row."""
    return snapshots.field_projection(_insights(spark, root))


def return_on_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    """Cost per action and return on spend per campaign, action type and attribution window."""
    return snapshots.return_on_ad_spend(read_table(spark, root, "insights"))


def action_array_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per action array element of the raw table."""
    return snapshots.action_array_flatten(_insights(spark, root))


def restatement_diff(spark: SparkSession, root: str, snapshot: str = PUBLISH_SNAPSHOT) -> DataFrame:
    """Grains added, removed or restated between a snapshot and the one before it."""
    return snapshots.restatement_diff(_insights(spark, root), snapshot)


def restatement_projection(spark: SparkSession, root: str) -> DataFrame:
    """What dates still being restated will finally show, for every snapshot, beside what they came to."""
    return projection.restatement_projection(_insights(spark, root))


def report_version_history(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots as row versions with the time in which each one was current."""
    return version_history.report_version_history(_insights(spark, root))


def restatement_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each data date followed through the snapshots that restate it."""
    return snapshots.restatement_drift_by_day(_insights(spark, root))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: covered dates, rows and completion marks."""
    return snapshots.snapshot_coverage(_insights(spark, root), read_table(spark, root, "commit_marks"))


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot days without a delivery and data days without rows."""
    return snapshots.missing_dates(_insights(spark, root), FIRST_SNAPSHOT, LAST_SNAPSHOT, FIRST_DT, LAST_DT)


def duplicate_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Grains delivered more than once within a snapshot."""
    return snapshots.duplicate_report_rows(_insights(spark, root))


def breakdown_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows that break the laws of their measures."""
    return snapshots.breakdown_consistency_check(_insights(spark, root))


def commit_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Recorded row counts against the rows the raw table holds."""
    return snapshots.commit_count_check(read_table(spark, root, "commit_marks"), _insights(spark, root))


def spend_reconciliation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Published spend per account and day against spend recomputed from events."""
    return analytics.spend_reconciliation(
        current_as_of(spark, root, as_of), read_table(spark, root, "ad_events"), read_table(spark, root, "ad_catalog")
    )


def campaign_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly campaign totals for billing, kept up to date from snapshot to snapshot."""
    base = run_dir(spark, "month-totals")
    totals = month_totals.MonthTotals(saved(month_totals.delivered_sums(_insights(spark, root)), f"{base}/sums"), f"{base}/totals")
    totals.follow_all()
    return totals.read(spark)
