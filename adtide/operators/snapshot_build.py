"""Building report snapshots from events, as the remote service would deliver them.

A snapshot taken on day S restates the ``lookback`` days before S from the
events that had *arrived* by S 00:00. Building every snapshot of a period at
once does not loop over days: each touch is sent to the (at most
``lookback``) snapshots that include it, and one grouped aggregation builds
all of them. The fan-out per event is a fixed constant, not a pairing of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.functions.events import delivered_events, is_click, is_impression
from adtide.schema import TOUCH_TYPES

SNAPSHOT_GRAIN = ["snapshot", "dt", "ad_id", "impression_device", "placement"]
BUILD_COLUMNS = SNAPSHOT_GRAIN + ["impressions", "clicks", "spend", "reach"]


def _touch_rows(ad_events: DataFrame) -> DataFrame:
    """Touches in the order of their days, those of one report row together in one task.

    Copies of an event meet there too. So dropping them, building the report rows
    of every snapshot and writing these by day all work without moving rows again.
    """
    columns = ["ts", "received_at", "user_id", "ad_id", "device", "placement", "cost"]
    rows = delivered_events(ad_events, types=TOUCH_TYPES, require_ad=True, columns=columns)
    return rows.repartitionByRange("dt", "ad_id", "device", "placement").distinct()


def _aggregate(rows: DataFrame) -> DataFrame:
    """Breakdown rows per snapshot grain; reach goes through a per-user stage."""
    keys = ["snapshot", "dt", "ad_id", "device", "placement"]
    per_user = rows.groupBy(*keys, "user_id").agg(
        F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"),
        F.sum("cost").alias("spend"),
    )
    out = per_user.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("impressions") > 0)).alias("reach"),
    )
    return out.select(
        "snapshot", "dt", F.col("ad_id").cast("string").alias("ad_id"),
        F.col("device").alias("impression_device"), "placement", "impressions", "clicks", "spend", "reach",
    )


def build_snapshot(ad_events: DataFrame, snapshot: str, lookback_days: int = 3) -> DataFrame:
    """One snapshot's breakdown rows: dt in the look-back, events received before the snapshot day."""
    s = F.lit(snapshot).cast("date")
    first = F.date_format(F.date_sub(s, lookback_days), "yyyy-MM-dd")
    last = F.date_format(F.date_sub(s, 1), "yyyy-MM-dd")
    ev = ad_events.where(F.col("received_at") < s.cast("timestamp_ntz"))
    rows = _touch_rows(ev).where(F.col("dt").between(first, last)).withColumn("snapshot", F.lit(snapshot))
    return _aggregate(rows)


def build_snapshots(
    ad_events: DataFrame, first_snapshot: str, last_snapshot: str, first_dt: str, last_dt: str, lookback_days: int = 3
) -> DataFrame:
    """Every daily snapshot from ``first_snapshot`` to ``last_snapshot`` in one pass.

    A touch of day d received on day r belongs to the snapshots S with
    max(d, r) < S <= d + lookback inside the snapshot range.
    """
    rows = _touch_rows(ad_events).where(F.col("dt").between(first_dt, last_dt))
    d = F.to_date("dt")
    r = F.to_date("received_at")
    lo = F.greatest(F.date_add(d, 1), F.date_add(r, 1), F.lit(first_snapshot).cast("date"))
    hi = F.least(F.date_add(d, lookback_days), F.lit(last_snapshot).cast("date"))
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    rows = rows.withColumn("snapshot", F.explode(days)).withColumn("snapshot", F.date_format("snapshot", "yyyy-MM-dd"))
    return _aggregate(rows)

