"""Visits and click bursts: runs of a person's events that lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.events import clean_events, is_click, is_impression, micros, spend_sum
from adtide.schema import CONVERSION_TYPES

SESSION_GAP_MINUTES = 30
MINUTE_US = 60_000_000
COUNTS = ("events", "impressions", "clicks", "conversions")


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session of cleaned events; a gap of more than ``gap_minutes`` starts a new one."""
    rows = events.where("user_id is not null").select("user_id", "ts", "event_type", "cost", F.date_trunc("hour", "ts").alias("hour"))
    # A person's events of an hour come together once, for all steps within the hour.
    moments = rows.repartition("user_id", "hour").groupBy("user_id", "ts", "hour").agg(
        F.count("*").alias("events"),
        F.count_if(is_impression()).alias("impressions"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(F.col("event_type").isin(CONVERSION_TYPES)).alias("conversions"),
        spend_sum().alias("spend"),
    )
    moments = moments.withColumn("session_start", F.col("ts")).withColumnRenamed("ts", "session_end")
    # First within each hour, so that a very active user is spread over many tasks.
    return joined_sessions(joined_sessions(moments, gap_minutes, "hour"), gap_minutes)


def joined_sessions(parts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, *within: str) -> DataFrame:
    """Sessions from parts of sessions, in any order, which may overlap; parts that lie close enough are one session."""
    in_order = Window.partitionBy("user_id", *within).orderBy("session_start")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("before", before)
    opens = F.coalesce(micros("session_start") - micros("before") > gap_minutes * MINUTE_US, F.lit(True))
    number = F.sum(opens.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return parts.withColumn("number", number).groupBy("user_id", *within, "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in COUNTS),
        F.sum("spend").alias("spend"),
    ).select("user_id", *within, "session_start", "session_end", *COUNTS, "spend")


def click_bursts(ad_events: DataFrame, clicks: int = 5, hours: int = 24) -> DataFrame:
    """Bursts of clicks by one person: any ``clicks`` neighbours within ``hours`` belong to one, with all that share a click.

    Neighbours are looked up by their place, so a user's clicks are sorted once and never paired.
    """
    rows = clean_events(ad_events, ["click"], require_user=True, columns=["user_id", "ts", "ad_id", "cost"]).withColumn("us", micros("ts"))
    in_order = Window.partitionBy("user_id").orderBy("us", "event_id")
    dense = F.coalesce(F.lead("us", clicks - 1).over(in_order) - F.col("us") <= hours * 60 * MINUTE_US, F.lit(False))
    rows = rows.withColumn("dense", dense)
    # A click is in a burst if a dense run starts at it or shortly before, and in that of the click before if one holds both.
    rows = rows.withColumns({
        "inside": F.max("dense").over(in_order.rowsBetween(1 - clicks, 0)),
        "follows": F.coalesce(F.max("dense").over(in_order.rowsBetween(1 - clicks, -1)), F.lit(False)),
    }).where("inside")
    burst = F.count_if(~F.col("follows")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("burst", burst).groupBy("user_id", "burst").agg(
        F.min("ts").alias("first_click"),
        F.max("ts").alias("last_click"),
        F.count("*").alias("clicks"),
        F.count_distinct("ad_id").alias("ads"),
        spend_sum().alias("cost"),
    ).drop("burst")
