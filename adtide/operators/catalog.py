"""The versioned ad catalog: latest version per ad and the report's status filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.schema import REPORT_STATUSES

CATALOG_COLUMNS = [
    "ad_id", "adset_id", "campaign_id", "account_id", "ad_name", "adset_name", "campaign_name",
    "objective", "buying_type", "effective_status", "updated_at",
]


def latest_catalog(ad_catalog: DataFrame, with_history: bool = False) -> DataFrame:
    """One row per ad: the version with the greatest updated_at.

    Rows equal in (ad_id, updated_at) are copies, so max_by picks any of them.
    A single grouped aggregation with map-side partial aggregation; the
    versions of one ad never need to meet in one task as a list.
    """
    others = [c for c in CATALOG_COLUMNS if c != "ad_id"]
    aggs = [F.max_by(F.struct(*others), "updated_at").alias("v")]
    if with_history:
        aggs += [
            F.count_distinct("updated_at").alias("versions"),
            F.min("updated_at").alias("first_seen_at"),
        ]
    out = ad_catalog.groupBy("ad_id").agg(*aggs)
    cols = ["ad_id"] + [F.col(f"v.{c}").alias(c) for c in others]
    if with_history:
        cols += ["versions", "first_seen_at"]
    return out.select(*cols)


def status_kept(status: Column) -> Column:
    """The report's status filter: exact match against the kept statuses."""
    return status.isin(REPORT_STATUSES)


def kept_ads(ad_catalog: DataFrame) -> DataFrame:
    """Latest catalog rows of ads that pass the status filter."""
    return latest_catalog(ad_catalog).where(status_kept(F.col("effective_status")))


def catalog_latest(ad_catalog: DataFrame) -> DataFrame:
    """Each ad's current attributes with its version count and first version time."""
    return latest_catalog(ad_catalog, with_history=True)


def status_filter(touch_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Per touched ad: touch count, latest status, and whether the filter keeps it."""
    counts = touch_events.groupBy("ad_id").agg(F.count(F.lit(1)).alias("touches"))
    latest = latest_catalog(ad_catalog).select("ad_id", "effective_status")
    return counts.join(latest, "ad_id", "left").select(
        "ad_id", "touches", "effective_status",
        F.coalesce(status_kept(F.col("effective_status")), F.lit(False)).alias("kept"),
    )
