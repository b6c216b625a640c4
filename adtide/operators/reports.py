"""The daily ad report computed from events: additive, distinct and ratio measures.

All report operators share one shape: clean the touches, aggregate them at
the report grain (map-side partial aggregation first), and only then join
the much smaller aggregate to the catalog. Distinct-person measures are
computed in two grouped stages, first per (grain, user) and then per grain,
which avoids one expanded copy of the data per distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.events import is_click, is_impression, spend_sum, touches, touches_by
from adtide.operators.catalog import kept_ads, latest_catalog

GRAIN = ["dt", "ad_id", "impression_device", "placement"]

TOUCH_COLUMNS = [
    "ts", "user_id", "ad_id", "device", "placement", "feed_position", "click_target", "social", "cost",
]


def report_touches(ad_events: DataFrame) -> DataFrame:
    """Deduplicated touches with the device column under its report name."""
    return touches(ad_events, TOUCH_COLUMNS).withColumnRenamed("device", "impression_device")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _social() -> Column:
    return F.col("social") == F.lit(True)


def _target(name: str) -> Column:
    return F.col("click_target") == name


def _feed() -> Column:
    return F.col("placement") == "feed"


def additive_measures() -> list[Column]:
    """Additive measures over touches, in level-report order."""
    return [
        _count_if(is_impression()).alias("impressions"),
        _count_if(is_click()).alias("clicks"),
        spend_sum().alias("spend"),
        _count_if(is_impression() & _social()).alias("social_impressions"),
        _count_if(is_click() & _social()).alias("social_clicks"),
        _count_if(is_impression() & _feed()).alias("newsfeed_impressions"),
        _count_if(is_click() & _feed()).alias("newsfeed_clicks"),
        _count_if(is_click() & _target("link")).alias("inline_link_clicks"),
        _count_if(is_click() & _target("app_store")).alias("app_store_clicks"),
        _count_if(is_click() & _target("call_to_action")).alias("call_to_action_clicks"),
        _count_if(is_click() & _target("deeplink")).alias("deeplink_clicks"),
        _count_if(is_click() & _target("website")).alias("website_clicks"),
    ]


def _kept(df: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    return df.join(kept_ads(ad_catalog).select("ad_id"), "ad_id", "left_semi")


def level_report(ad_events: DataFrame, ad_catalog: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Daily additive measures per kept ad, with parent ids and names."""
    daily = report_touches(ad_events).groupBy("dt", "ad_id").agg(*additive_measures())
    ads = kept_ads(ad_catalog).select(
        "ad_id", "account_id", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_name", "objective"
    )
    accounts = ad_accounts.select("account_id", "account_name").dropDuplicates(["account_id"])
    out = daily.join(ads, "ad_id").join(accounts, "account_id", "left")
    return out.select(
        "dt", "account_id", "account_name", "campaign_id", "campaign_name", "adset_id", "adset_name",
        "ad_id", "ad_name", "objective", "impressions", "clicks", "spend", "social_impressions",
        "social_clicks", "newsfeed_impressions", "newsfeed_clicks", "inline_link_clicks",
        "app_store_clicks", "call_to_action_clicks", "deeplink_clicks", "website_clicks",
    )


def breakdown_report(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Daily measures per kept ad, device and placement, with mean feed position."""
    feed_pos = F.when(is_impression() & _feed(), F.col("feed_position"))
    out = report_touches(ad_events).groupBy(*GRAIN).agg(
        _count_if(is_impression()).alias("impressions"),
        _count_if(is_click()).alias("clicks"),
        spend_sum().alias("spend"),
        _count_if(is_impression() & _social()).alias("social_impressions"),
        _count_if(is_click() & _social()).alias("social_clicks"),
        _count_if(is_click() & _target("link")).alias("inline_link_clicks"),
        F.avg(feed_pos).alias("newsfeed_avg_position"),
    )
    return _kept(out, ad_catalog).select(
        *GRAIN, "impressions", "clicks", "spend", "social_impressions", "social_clicks",
        "inline_link_clicks", "newsfeed_avg_position",
    )


def person_measures(touch_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per grain, event counts and distinct-person counts in two grouped stages.

    Stage one groups by (keys, user_id) and keeps per-person counts and flags;
    stage two sums the counts and counts the flagged persons. A NULL user is a
    stage-one group of its own whose events count but whose person does not.
    """
    per_user = touch_rows.groupBy(*keys, "user_id").agg(
        *additive_measures(),
        F.sum(F.when(is_impression() & _feed(), F.col("feed_position"))).alias("feed_pos_sum"),
        F.count(F.when(is_impression() & _feed(), F.col("feed_position"))).alias("feed_pos_n"),
        _count_if(is_click() & _social()).alias("u_social_click"),
        F.sum(F.when(_social(), F.col("cost"))).alias("social_spend"),
    )
    known = F.col("user_id").isNotNull()
    sums = [
        F.sum(c).alias(c)
        for c in [
            "impressions", "clicks", "social_impressions", "social_clicks", "newsfeed_impressions",
            "newsfeed_clicks", "inline_link_clicks", "app_store_clicks", "call_to_action_clicks",
            "deeplink_clicks", "website_clicks", "feed_pos_sum", "feed_pos_n",
        ]
    ]
    return per_user.groupBy(*keys).agg(
        *sums,
        F.sum("spend").alias("spend"),
        F.coalesce(F.sum("social_spend"), F.lit(0.0)).alias("social_spend"),
        F.count_if(known & (F.col("impressions") > 0)).alias("reach"),
        F.count_if(known & (F.col("clicks") > 0)).alias("unique_clicks"),
        F.count_if(known & (F.col("inline_link_clicks") > 0)).alias("unique_inline_link_clicks"),
        F.count_if(known & (F.col("social_impressions") > 0)).alias("social_reach"),
        F.count_if(known & (F.col("u_social_click") > 0)).alias("unique_social_clicks"),
    )


def unique_metrics(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Distinct-person measures per kept ad, day, device and placement."""
    m = person_measures(report_touches(ad_events), GRAIN)
    return _kept(m, ad_catalog).select(
        *GRAIN, "reach", "unique_clicks", "unique_inline_link_clicks", "social_reach", "unique_social_clicks"
    )


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den (times scale), NULL when the denominator is 0 or NULL."""
    return F.when(den > 0, num * F.lit(scale) / den)


def ratio_metrics(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Frequency and unique click-through rates from aggregated parts."""
    m = person_measures(report_touches(ad_events), GRAIN)
    return _kept(m, ad_catalog).select(
        *GRAIN, "impressions", "reach",
        ratio(F.col("impressions"), F.col("reach")).alias("frequency"),
        ratio(F.col("unique_clicks"), F.col("reach"), 100.0).alias("unique_ctr"),
        ratio(F.col("unique_inline_link_clicks"), F.col("reach"), 100.0).alias("unique_inline_link_clicks_ctr"),
    )


def reach_across_breakdowns(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Daily reach per ad across all breakdowns next to the sum of breakdown reach."""
    imps = report_touches(ad_events).where(is_impression())
    imps = imps.join(kept_ads(ad_catalog).select("ad_id"), "ad_id", "left_semi")
    # One row per (dt, ad, device, placement, user) seen; NULL users kept so
    # that groups holding only NULL users still appear with reach 0.
    people = imps.groupBy(*GRAIN, "user_id").agg(F.lit(1).alias("one"))
    per_group = people.groupBy(*GRAIN).agg(F.count("user_id").alias("group_reach"))
    summed = per_group.groupBy("dt", "ad_id").agg(F.sum("group_reach").alias("breakdown_reach_sum"))
    whole = people.groupBy("dt", "ad_id").agg(F.count_distinct("user_id").alias("reach"))
    out = whole.join(summed, ["dt", "ad_id"])
    return out.select(
        "dt", "ad_id", "reach", "breakdown_reach_sum",
        (F.col("breakdown_reach_sum") - F.col("reach")).alias("overlap"),
    )


def campaign_daily_report(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Daily campaign totals with reach recounted across the campaign's ads.

    Persons and ads are counted as groups of their own. A campaign's names are
    numbered in text order, so that the events carry a number and are summed up
    without being sorted.
    """
    ads = kept_ads(ad_catalog).select("ad_id", "campaign_id", "campaign_name")
    in_order = Window.partitionBy("campaign_id").orderBy("campaign_name")
    names = ads.select("campaign_id", "campaign_name").where("campaign_name is not null").distinct().withColumn("name", F.row_number().over(in_order))
    same = F.col("ad.campaign_id").eqNullSafe(F.col("known.campaign_id")) & (F.col("ad.campaign_name") == F.col("known.campaign_name"))
    ads = ads.alias("ad").join(names.alias("known"), same, "left").select("ad_id", "ad.campaign_id", "name")

    t = touches_by(ad_events, ["ad_id", "user_id", "cost"], ads, "dt", "campaign_id")
    sums = ["impressions", "clicks", "spend"]
    per_user = t.groupBy("dt", "campaign_id", "ad_id", "name", "user_id").agg(
        _count_if(is_impression()).alias("impressions"), _count_if(is_click()).alias("clicks"), spend_sum().alias("spend")
    )
    counted = F.inline(F.array(
        F.struct(F.lit(True).alias("person"), F.col("user_id").alias("id"), *sums),
        F.struct(F.lit(False).alias("person"), F.col("ad_id").alias("id"), *(F.lit(0).cast(per_user.schema[c].dataType).alias(c) for c in sums)),
    ))
    groups = per_user.select("dt", "campaign_id", "name", counted).groupBy("dt", "campaign_id", "person", "id").agg(
        F.min("name").alias("name"), *(F.sum(c).alias(c) for c in sums)
    )
    out = groups.groupBy("dt", "campaign_id").agg(
        F.min("name").alias("name"), *(F.sum(c).alias(c) for c in sums),
        F.count_if(F.col("person") & F.col("id").isNotNull() & (F.col("impressions") > 0)).alias("reach"),
        F.count_if(~F.col("person")).alias("ads"),
    )
    same = F.col("day.campaign_id").eqNullSafe(F.col("known.campaign_id")) & (F.col("day.name") == F.col("known.name"))
    return out.alias("day").join(names.alias("known"), same, "left").select("dt", "day.campaign_id", "campaign_name", *sums, "reach", "ads")


def account_daily_rollup(ad_events: DataFrame, ad_catalog: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """Daily account totals with trimmed account name and currency."""
    t = report_touches(ad_events)
    ads = kept_ads(ad_catalog).select("ad_id", "account_id", "campaign_id")
    per_user = t.groupBy("dt", "ad_id", "user_id").agg(
        _count_if(is_impression()).alias("impressions"),
        _count_if(is_click()).alias("clicks"),
        F.sum("cost").alias("spend"),
    )
    j = per_user.join(ads, "ad_id")
    out = j.groupBy("dt", "account_id").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        F.count_distinct(F.when(F.col("impressions") > 0, F.col("user_id"))).alias("reach"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )
    accounts = ad_accounts.select(
        "account_id", F.regexp_replace("account_name", r"^\s+|\s+$", "").alias("account_name"), "currency"
    ).dropDuplicates(["account_id"])
    return out.join(accounts, "account_id", "left").select(
        "dt", "account_id", "account_name", "currency", "impressions", "clicks", "spend", "reach", "campaigns"
    )


def catalog_join(rows: DataFrame, ad_catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Attach columns of each ad's latest catalog row; ads absent from it drop out."""
    return rows.join(latest_catalog(ad_catalog).select("ad_id", *columns), "ad_id")
