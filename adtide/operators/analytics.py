"""Analyses over the event table: pacing, trailing KPIs, rankings, frequency and arrival profiles.

Like the report, each analysis aggregates the (large) cleaned events at its
own grain first and joins the catalog only to that much smaller aggregate.
Distinct-person measures go through a per-(group, user) stage, so a heavy
user or a heavy ad is a large *count* in one row, never a list in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.events import clean_events, is_click, is_impression, micros, normalized_type, spend_sum, touches
from adtide.functions.paths import day_text
from adtide.operators.catalog import kept_ads, latest_catalog, status_kept

FREQUENCY_BUCKETS = [(1, 1, "1"), (2, 2, "2"), (3, 3, "3"), (4, 4, "4"), (5, 5, "5"), (6, 10, "6-10"), (11, None, "11+")]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _kept_daily(ad_events: DataFrame, ad_catalog: DataFrame, keys: list[str]) -> DataFrame:
    """Per (dt, ad_id): impressions, clicks and spend of kept ads, with catalog columns ``keys``."""
    daily = touches(ad_events, ["ad_id", "cost"]).groupBy("dt", "ad_id").agg(
        _count_if(is_impression()).alias("impressions"),
        _count_if(is_click()).alias("clicks"),
        spend_sum().alias("spend"),
    )
    return daily.join(kept_ads(ad_catalog).select("ad_id", *keys), "ad_id")


def spend_pacing(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Per campaign and day: spend, running spend, and the running share of the campaign total.

    The windows run over one row per (campaign, day), so a campaign's
    partition holds at most one row per calendar day.
    """
    per = _kept_daily(ad_events, ad_catalog, ["campaign_id"]).groupBy("campaign_id", "dt").agg(
        F.sum("spend").alias("spend")
    )
    run = Window.partitionBy("campaign_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("campaign_id")
    cum = F.sum("spend").over(run)
    total = F.sum("spend").over(whole)
    return per.select(
        "campaign_id", "dt", "spend", cum.alias("cumulative_spend"),
        F.when(total != 0, cum / total).alias("share"),
    )


def kpi_moving_average(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Per ad and active day: impressions, clicks and CTR over the trailing seven calendar days."""
    per = _kept_daily(ad_events, ad_catalog, []).withColumn("day", F.to_date("dt"))
    per = per.withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("ad_id").orderBy("dn").rangeBetween(-6, 0)
    imps = F.sum("impressions").over(w)
    clicks = F.sum("clicks").over(w)
    return per.select(
        "ad_id", "dt", imps.alias("impressions_7d"), clicks.alias("clicks_7d"),
        F.when(imps != 0, clicks / imps).alias("ctr_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_active_7d"),
    )


def top_ads_by_spend(ad_events: DataFrame, ad_catalog: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k kept ads with the highest spend (ties by ad_id), ranked from 1.

    The rank is a per-day window over one row per (day, ad), cut to k rows.
    """
    per = _kept_daily(ad_events, ad_catalog, ["ad_name"])
    w = Window.partitionBy("dt").orderBy(F.desc("spend"), F.asc("ad_id"))
    ranked = per.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select("dt", F.col("rank").cast("int").alias("rank"), "ad_id", "ad_name", "spend", "impressions")


def impressions_per_person(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """(campaign_id, user_id, n): impressions per person and campaign over all days, no status filter.

    Impressions are counted per (ad, user) first, then joined to the catalog
    and summed per campaign.
    """
    imps = clean_events(ad_events, types=["impression"], require_ad=True, require_user=True, columns=["ad_id", "user_id"])
    per_ad = imps.groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    ads = latest_catalog(ad_catalog).select("ad_id", "campaign_id")
    return per_ad.join(ads, "ad_id").groupBy("campaign_id", "user_id").agg(F.sum("n").alias("n"))


def frequency_distribution(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Per campaign, people and impressions in fixed frequency buckets."""
    n = F.col("n")
    bucket = None
    for lo, hi, label in FREQUENCY_BUCKETS:
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    per = impressions_per_person(ad_events, ad_catalog)
    return per.groupBy("campaign_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("impressions")
    )


def approx_frequency_quantiles(ad_events: DataFrame, ad_catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per campaign: people reached, and approximate median and 90th percentile of impressions per person.

    ``percentile_approx`` keeps a bounded quantile sketch per campaign and
    merges partial sketches, so a campaign with a third of all people is not
    sorted in one task; relative rank error is about 1 / accuracy.
    """
    per = impressions_per_person(ad_events, ad_catalog)
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    out = per.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
    return out.select("campaign_id", "users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_daily_reach(ad_events: DataFrame, ad_catalog: DataFrame, precision: int = 14) -> DataFrame:
    """Per day and account: exact impressions and a HyperLogLog estimate of distinct people.

    Each ad and day gets a sketch with ``2 ** precision`` registers, and an
    account's sketches are merged after the catalog join. So people are never
    shuffled one by one. The standard error is below 1 % at the default.
    """
    imps = clean_events(ad_events, types=["impression"], require_ad=True, columns=["ad_id", "user_id"])
    per = imps.groupBy("dt", "ad_id").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("user_id", precision).alias("people"))
    ads = latest_catalog(ad_catalog).select("ad_id", "account_id")
    out = per.join(ads, "ad_id").groupBy("dt", "account_id").agg(
        F.sum("n").alias("impressions"), F.hll_sketch_estimate(F.hll_union_agg("people")).alias("reach")
    )
    return out.select("dt", "account_id", "impressions", F.col("reach").cast("double").alias("reach_estimate"))


def late_arrival_profile(ad_events: DataFrame) -> DataFrame:
    """Per event day and delay bucket: events and their greatest delay in seconds."""
    first = ad_events.groupBy("event_id").agg(F.min("ts").alias("ts"), F.min("received_at").alias("received_at"))
    delay = (micros("received_at") - micros("ts")) / F.lit(1e6)
    d = first.select(day_text(F.col("ts")).alias("dt"), delay.alias("delay"))
    bucket = (
        F.when(F.col("delay") < 0, "early")
        .when(F.col("delay") < 3600, "<1h")
        .when(F.col("delay") < 24 * 3600, "1h-24h")
        .when(F.col("delay") < 72 * 3600, "1d-3d")
        .otherwise("3d+")
    )
    return d.groupBy("dt", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"), F.max("delay").alias("max_delay_seconds")
    )


def event_dedup(ad_events: DataFrame) -> DataFrame:
    """One row per event id: normalised type, day, number of deliveries and first arrival."""
    out = ad_events.groupBy("event_id").agg(
        F.first("event_type").alias("event_type"), F.min("ts").alias("ts"),
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at"),
    )
    return out.select(
        "event_id", normalized_type(F.col("event_type")).alias("event_type"), day_text(F.col("ts")).alias("dt"),
        "copies", "first_received_at",
    )


def scope_filter(ad_events: DataFrame, ad_catalog: DataFrame, accounts: DataFrame, since: str, until: str) -> DataFrame:
    """Events of the given accounts' ads with since <= dt <= until.

    ``accounts`` holds the configured account_id values (one row each, a
    configuration-sized list); the date test runs before deduplication.
    """
    ev = ad_events.where(F.col("ad_id").isNotNull() & day_text(F.col("ts")).between(since, until))
    ev = clean_events(ev, require_ad=True, columns=["ad_id"])
    ads = latest_catalog(ad_catalog).select("ad_id", "account_id")
    ads = ads.join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    return ev.join(ads, "ad_id").select("event_id", "account_id", "ad_id", "event_type", "dt")


def status_as_of(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Per (dt, ad) with touches: the status the catalog showed at the end of that day.

    The catalog is first reduced to one row per (ad, day of change), the last
    version of that day; each touched (dt, ad) then takes the latest such row
    not after dt, found with a window over the union of both, ordered by day.
    """
    per = touches(ad_events, ["ad_id"]).groupBy("dt", "ad_id").agg(F.count(F.lit(1)).alias("touches"))
    versions = ad_catalog.select(
        "ad_id", day_text(F.col("updated_at")).alias("dt"), "updated_at", "effective_status"
    ).groupBy("ad_id", "dt").agg(F.max_by("effective_status", "updated_at").alias("status"))
    both = per.select("ad_id", "dt", "touches", F.lit(None).cast("string").alias("status"), F.lit(1).alias("side"))
    both = both.unionByName(
        versions.select("ad_id", "dt", F.lit(None).cast("long").alias("touches"), "status", F.lit(0).alias("side"))
    )
    w = Window.partitionBy("ad_id").orderBy("dt", "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = both.select("*", F.last("status", ignorenulls=True).over(w).alias("effective_status")).where(F.col("side") == 1)
    return out.select(
        "dt", "ad_id", "touches", "effective_status",
        F.coalesce(status_kept(F.col("effective_status")), F.lit(False)).alias("kept"),
    )


def spend_reconciliation(current: DataFrame, ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Per (dt, account): published spend against spend recomputed from events."""
    report = current.groupBy("dt", "account_id").agg(F.sum("spend").alias("report_spend"))
    ev = _kept_daily(ad_events, ad_catalog, ["account_id"]).groupBy(
        "dt", F.col("account_id").cast("string").alias("account_id")
    ).agg(F.sum("spend").alias("event_spend"))
    out = report.join(ev, ["dt", "account_id"], "full")
    return out.select(
        "dt", "account_id", "report_spend", "event_spend",
        (F.col("report_spend") - F.col("event_spend")).alias("difference"),
    )
