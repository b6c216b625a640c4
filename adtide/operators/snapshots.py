"""Snapshots of the report and the current table built from them.

Every delivery is kept as a snapshot: the raw table is partitioned by
(snapshot, dt) and one data date appears in many snapshots as the service
restates it. Publishing a snapshot replaces, in the current table, every dt
partition the snapshot holds, whole; it is a partition replacement, not an
upsert, so a row missing from the newer snapshot vanishes.

Choosing "the newest snapshot holding each dt" is decided on the partition
list, which has one row per (snapshot, dt) and is bounded by the number of
delivered days, never by the data volume; it is then joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.schema import REPORT_COLUMN_NAMES, declared_schema

CURRENT_COLUMNS = REPORT_COLUMN_NAMES + ["dt"]
GRAIN = ["dt", "ad_id", "impression_device", "placement"]


def partition_list(raw: DataFrame) -> DataFrame:
    """The distinct (snapshot, dt) pairs holding rows."""
    return raw.select("snapshot", "dt").distinct()


def newest_holding(raw: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per dt, the greatest snapshot (text order) that holds rows for it, up to ``as_of``."""
    rows = raw if as_of is None else raw.where(F.col("snapshot") <= as_of)
    return rows.groupBy("dt").agg(F.max("snapshot").alias("snapshot"))


def rows_of(raw: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the chosen (snapshot, dt) partitions.

    ``chosen`` has at most one row per dt, so it is broadcast: the join then
    runs inside the scan tasks of the raw table without moving its rows.
    """
    return raw.join(F.broadcast(chosen.select("snapshot", "dt")), ["snapshot", "dt"], "left_semi")


def current_as_of(insights: DataFrame, as_of: str) -> DataFrame:
    """The current table after publishing every snapshot up to ``as_of`` in order."""
    rows = insights.where(F.col("snapshot") <= as_of)
    return rows_of(rows, newest_holding(rows)).select(*CURRENT_COLUMNS)


def snapshot_rows(raw: DataFrame, snapshot: str) -> DataFrame:
    """The rows of one snapshot as the current table lays them out (no snapshot column)."""
    return raw.where(F.col("snapshot") == snapshot).select(*[c for c in raw.columns if c != "snapshot"])


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows range-partitioned on the partition columns, then on the report grain.

    Each write task then covers a contiguous run of partitions, so few files
    are opened per task, and a partition holding a large share of all rows is
    split over several tasks by its grain instead of landing in one.
    """
    extra = [c for c in GRAIN + ["snapshot"] if c in df.columns and c not in partition_by]
    return df.repartitionByRange(*partition_by, *extra)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options) -> None:
    """Replace only the partitions present in ``df`` under ``path``, keeping all others.

    The dynamic overwrite mode is set on this write alone. Empty input
    replaces nothing.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def publish_snapshot(
    spark: SparkSession, raw: DataFrame, snapshot: str, current_path: str, table: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Publish one snapshot: every dt it holds is replaced whole; other dts keep their rows.

    Publishing an older snapshot afterwards rolls its dates back. When a
    catalog table is named, its partitions are refreshed so the written ones
    become visible.
    """
    rows = snapshot_rows(raw, snapshot).select(*CURRENT_COLUMNS)
    write_partitions(clustered(rows, ["dt"]), current_path, ["dt"], fmt)
    if table is not None:
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)


def publish_latest(raw: DataFrame, current_path: str, fmt: str = "parquet", held: DataFrame | None = None) -> None:
    """Publish several snapshots at once with the effect of publishing them in ascending order.

    Each publish replaces whole dts, so after an ordered replay every dt holds
    the rows of the greatest snapshot holding it; that state is written in a
    single pass, replacing only those dts. ``held``, the (snapshot, dt) pairs to
    publish, saves looking for them in ``raw`` where they are known.
    """
    rows = rows_of(raw, newest_holding(raw if held is None else held)).select(*CURRENT_COLUMNS)
    write_partitions(clustered(rows, ["dt"]), current_path, ["dt"], fmt)


def read_current(spark: SparkSession, current_path: str, fmt: str = "parquet") -> DataFrame:
    """The current table written under ``current_path``."""
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.schema(declared_schema(("dt",)))
    else:
        reader = reader.option("basePath", current_path)
    df = reader.load(current_path)
    return df.withColumn("dt", F.col("dt").cast("string")).select(*CURRENT_COLUMNS)


def export_jsonl_gzip(df: DataFrame, path: str, partition_by: str = "dt") -> None:
    """Write rows as gzip JSON lines, one folder per ``partition_by`` value, replacing ``path`` whole.

    NULL fields are left out of each object; struct field names are kept as
    they are, including those that start with a digit.
    """
    (
        clustered(df, [partition_by]).write.mode("overwrite").option("compression", "gzip")
        .partitionBy(partition_by).json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON lines under ``path`` read under a fixed schema (partition columns included)."""
    return spark.read.schema(schema).json(path)


def int_text(c: Column) -> Column:
    """A text counter read as an integer: NULL for NULL or non-integer text."""
    return F.when(F.trim(c).rlike(r"^[-+]?[0-9]+$"), F.trim(c).try_cast("bigint"))


def restatement_diff(insights: DataFrame, new_snapshot: str) -> DataFrame:
    """Per report grain, the previous snapshot's sums against the new one's: added, removed, same or changed.

    Only dts held by both snapshots are compared.
    """
    old_snapshot = insights.where(F.col("snapshot") < new_snapshot).select(F.max("snapshot")).scalar()
    pair = insights.where((F.col("snapshot") == new_snapshot) | (F.col("snapshot") == old_snapshot))
    both = (
        pair.groupBy("dt").agg(F.count_distinct("snapshot").alias("n")).where(F.col("n") == 2).select("dt")
    )
    rows = pair.join(F.broadcast(both), "dt", "left_semi")
    is_new = F.col("snapshot") == new_snapshot
    imps = int_text(F.col("impressions"))
    per = rows.groupBy(*GRAIN).agg(
        F.max(~is_new).alias("in_old"),
        F.max(is_new).alias("in_new"),
        F.sum(F.when(~is_new, imps)).alias("old_impressions"),
        F.sum(F.when(is_new, imps)).alias("new_impressions"),
        F.sum(F.when(~is_new, F.col("spend"))).alias("old_spend"),
        F.sum(F.when(is_new, F.col("spend"))).alias("new_spend"),
    )
    same = F.col("old_impressions").eqNullSafe(F.col("new_impressions")) & F.col("old_spend").eqNullSafe(
        F.col("new_spend")
    )
    change = (
        F.when(~F.col("in_old"), F.lit("added"))
        .when(~F.col("in_new"), F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per.select(
        *GRAIN, "old_impressions", "new_impressions", "old_spend", "new_spend", change.alias("change")
    )


def restatement_drift_by_day(insights: DataFrame) -> DataFrame:
    """Each (snapshot, dt) with its age, rows, sums and the change since the previous delivery of that dt."""
    from pyspark.sql import Window

    per = insights.groupBy("snapshot", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(int_text(F.col("impressions"))).alias("impressions"),
        F.sum("spend").alias("spend"),
    )
    # One row per (snapshot, dt): the window per dt holds one row per delivery of that date.
    w = Window.partitionBy("dt").orderBy("snapshot")
    age = F.datediff(F.try_to_date("snapshot", "yyyy-MM-dd"), F.try_to_date("dt", "yyyy-MM-dd"))
    return per.select(
        "snapshot", "dt", age.cast("int").alias("age_days"), "rows", "impressions", "spend",
        F.lag("snapshot").over(w).alias("prev_snapshot"),
        (F.col("impressions") - F.lag("impressions").over(w)).alias("impressions_delta"),
    )


def snapshot_coverage(insights: DataFrame, commit_marks: DataFrame) -> DataFrame:
    """Per delivered snapshot: date range, dates, rows, and whether writers marked it finished."""
    per = insights.groupBy("snapshot").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("dates"), F.count(F.lit(1)).alias("rows"),
    )
    done = (
        commit_marks.where(F.col("dt").isNull()).groupBy("snapshot")
        .agg(F.count_distinct("writer_id").alias("writers_finished"))
    )
    out = per.join(done, "snapshot", "left")
    return out.select(
        "snapshot", "first_dt", "last_dt", "dates", "rows",
        F.col("writers_finished").isNotNull().alias("finished"),
        F.coalesce(F.col("writers_finished"), F.lit(0)).cast("long").alias("writers_finished"),
    )


def missing_dates(
    insights: DataFrame, first_snapshot: str, last_snapshot: str, first_dt: str, last_dt: str
) -> DataFrame:
    """Calendar days without a delivered snapshot ('no_snapshot') or without any row ('no_data')."""
    spark = insights.sparkSession

    def calendar(start: str, end: str) -> DataFrame:
        return spark.range(1).select(
            F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
        )

    snaps = insights.select(F.col("snapshot").alias("text")).distinct()
    dts = insights.select(F.col("dt").alias("text")).distinct()

    def missing(days: DataFrame, seen: DataFrame, kind: str) -> DataFrame:
        text = days.withColumn("text", F.date_format("day", "yyyy-MM-dd"))
        return text.join(seen, "text", "left_anti").select("day", F.lit(kind).alias("kind"))

    return missing(calendar(first_snapshot, last_snapshot), snaps, "no_snapshot").unionByName(
        missing(calendar(first_dt, last_dt), dts, "no_data")
    )


def duplicate_report_rows(insights: DataFrame) -> DataFrame:
    """Report grains delivered more than once in one snapshot: exact copies or conflicting versions.

    Grains are counted first, from their own columns. Whole rows are read and
    compared only where a grain is repeated, which few are.
    """
    keys = ["snapshot"] + GRAIN
    repeated = insights.groupBy(*keys).count().where("count > 1").alias("repeated")
    same = [F.col(f"row.{k}").eqNullSafe(F.col(f"repeated.{k}")) for k in keys]
    rows = insights.alias("row").join(repeated, same, "left_semi")
    whole = F.struct(*[F.col(c) for c in insights.columns])
    per = rows.select(*keys, F.to_json(whole).alias("_row")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("versions")
    )
    return per.select(
        *keys, "rows", "versions",
        F.when(F.col("versions") == 1, F.lit("copies")).otherwise(F.lit("conflict")).alias("kind"),
    )


def breakdown_consistency_check(insights: DataFrame) -> DataFrame:
    """Every (snapshot, grain, rule) broken by some delivered row."""
    reach, imps = int_text(F.col("reach")), int_text(F.col("impressions"))
    uclicks, clicks = int_text(F.col("unique_clicks")), int_text(F.col("clicks"))
    total = int_text(F.col("total_actions"))
    acts = F.col("actions")

    not_nested = F.exists(
        acts,
        lambda x: F.coalesce(x["1d_click"] > x["7d_click"], F.lit(False))
        | F.coalesce(x["7d_click"] > x["28d_click"], F.lit(False))
        | F.coalesce(x["1d_view"] > x["7d_view"], F.lit(False))
        | F.coalesce(x["7d_view"] > x["28d_view"], F.lit(False)),
    )
    value_sum = F.aggregate(
        acts, F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x["value"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x["value"]),
    )
    rules = [
        ("reach_gt_impressions", reach > imps),
        ("unique_clicks_gt_clicks", uclicks > clicks),
        ("windows_not_nested", not_nested),
        ("total_actions_mismatch", total != value_sum),
        ("date_range", (F.col("date_start") != F.col("dt")) | (F.col("date_stop") != F.col("dt"))),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    keys = ["snapshot"] + GRAIN
    out = insights.select(*keys, F.explode(broken).alias("rule"))
    return out.distinct()


def commit_count_check(commit_marks: DataFrame, insights: DataFrame) -> DataFrame:
    """Rows the writers recorded per (snapshot, dt) against the rows the raw table holds."""
    dated = commit_marks.where(F.col("dt").isNotNull())
    latest = dated.groupBy("writer_id", "snapshot", "dt").agg(
        F.max_by("row_count", F.struct("marked_at", "mark_id")).alias("row_count")
    )
    marked = latest.groupBy("snapshot", "dt").agg(
        F.count_distinct("writer_id").alias("writers"), F.sum("row_count").alias("marked_rows")
    )
    actual = insights.groupBy("snapshot", "dt").agg(F.count(F.lit(1)).alias("actual_rows"))
    out = marked.join(actual, ["snapshot", "dt"], "full")
    return out.select(
        "snapshot", "dt",
        F.coalesce(F.col("writers"), F.lit(0)).cast("long").alias("writers"),
        "marked_rows",
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long").alias("actual_rows"),
        F.coalesce(F.col("marked_rows") == F.coalesce(F.col("actual_rows"), F.lit(0)), F.lit(False)).alias("matches"),
    )


def field_projection(insights: DataFrame) -> DataFrame:
    """The 45 requested fields under their requested names, with snapshot and dt."""
    from adtide.schema import REQUESTED_SPELLING

    cols = [
        F.col(n).alias(REQUESTED_SPELLING.get(n, n))
        for n in REPORT_COLUMN_NAMES
        if n not in ("buying_type", "impression_device", "placement")
    ]
    return insights.select(*cols, "snapshot", "dt")


def return_on_ad_spend(insights: DataFrame) -> DataFrame:
    """Per campaign, action type and attribution window: conversions and their value against the campaign's spend.

    Counts the rows of the newest snapshot of each date; rows delivered twice
    count once. Spend covers all rows of the campaign, also those without actions.
    """
    windows = ["1d_click", "7d_click", "28d_click", "1d_view", "7d_view", "28d_view"]
    rows = rows_of(insights, newest_holding(insights)).distinct()
    spend = rows.groupBy("campaign_id").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    found = []
    for measure in ("actions", "action_values"):
        elements = rows.select("campaign_id", F.explode(measure).alias("e")).where("e is not null")
        per_window = F.explode(F.array(*[
            F.struct(F.lit(w).alias("attribution_window"), F.col(f"e.`{w}`").cast("double").alias(measure)) for w in windows
        ]))
        found.append(elements.select("campaign_id", "e.action_type", per_window.alias("w")).select("campaign_id", "action_type", "w.*"))
    grain = ["campaign_id", "action_type", "attribution_window"]
    sums = found[0].unionByName(found[1], allowMissingColumns=True).groupBy(*grain).agg(
        F.coalesce(F.sum("actions"), F.lit(0)).cast("bigint").alias("actions"),
        F.coalesce(F.sum("action_values"), F.lit(0.0)).alias("action_value"),
    )
    spend = spend.withColumnRenamed("campaign_id", "campaign")
    out = sums.join(spend, F.col("campaign_id").eqNullSafe(F.col("campaign")))
    return out.select(
        *grain, "spend", "actions", "action_value",
        F.expr("spend / nullif(actions, 0)").alias("cost_per_action"),
        F.expr("action_value / nullif(spend, 0)").alias("return_on_spend"),
    )


def action_array_flatten(insights: DataFrame) -> DataFrame:
    """One row per element of the three action arrays, measures as double, matched by name."""
    fields = ["value", "1d_click", "7d_click", "28d_click", "1d_view", "7d_view", "28d_view"]
    parts = []
    for measure in ("actions", "unique_actions", "action_values"):
        e = insights.select(
            "snapshot", "dt", "ad_id", "impression_device", "placement",
            F.lit(measure).alias("measure"), F.explode(measure).alias("e"),
        )
        parts.append(
            e.select(
                "snapshot", "dt", "ad_id", "impression_device", "placement", "measure",
                F.col("e.action_type").alias("action_type"),
                *[F.col(f"e.`{f}`").cast("double").alias(f) for f in fields],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
