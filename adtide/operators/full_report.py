"""The whole 48-column report per ad, day, device and placement, computed from events.

Touch measures (additive, distinct-person, ratio) come out of one two-stage
aggregation over (grain, user); the attributed measures out of the credit
pipeline, aggregated to the same grain. The two meet in one join on the
grain, and the catalog and account attributes are attached last, so the
large event side is shuffled only for its own aggregations. Events are rid of
copies once and written; both sides read that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.events import clean_events, tasks_for
from adtide.operators import attribution
from adtide.operators.catalog import kept_ads
from adtide.operators.reports import GRAIN, TOUCH_COLUMNS, person_measures, ratio
from adtide.schema import CONVERSION_TYPES, REPORT_COLUMNS, TOUCH_TYPES, spark_type
from adtide.sources.tables import run_dir, saved


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _join_on_grain(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the report grain where NULL devices or placements match each other."""
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in GRAIN]
    return left.alias("l").join(right.alias("r"), cond, how).select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in GRAIN],
        *[F.col(f"l.{c}") for c in left.columns if c not in GRAIN],
        *[F.col(f"r.{c}") for c in right.columns if c not in GRAIN],
    )


def full_report(ad_events: DataFrame, ad_catalog: DataFrame, ad_accounts: DataFrame) -> DataFrame:
    """All report columns in table order, then dt, for ads passing the status filter."""
    ads = kept_ads(ad_catalog).select(
        "ad_id", "account_id", "campaign_id", "campaign_name", "adset_id", "adset_name", "ad_name",
        "objective", "buying_type",
    )
    columns = dict.fromkeys(TOUCH_COLUMNS + attribution.CREDIT_COLUMNS)
    events = clean_events(ad_events, types=TOUCH_TYPES + CONVERSION_TYPES, columns=columns)
    events = saved(events, run_dir(ad_events.sparkSession, "clean-events"))
    touches = events.where(F.col("event_type").isin(TOUCH_TYPES) & F.col("ad_id").isNotNull()).withColumnRenamed("device", "impression_device")
    # An ad's day comes together in one task, so persons and grains are grouped without moving wide sums.
    touches = touches.select("event_type", "dt", "impression_device", *(c for c in TOUCH_COLUMNS if c not in ("ts", "device"))).repartition(tasks_for(ad_events), "dt", "ad_id")
    m = person_measures(touches, GRAIN).join(ads.select("ad_id"), "ad_id", "left_semi")
    credits = attribution.credit_clean_events(events).where(F.col("touch_type").isNotNull()).join(
        ads.select("ad_id"), "ad_id", "left_semi"
    )
    arrays = attribution.action_measures_from_credits(credits)
    accounts = ad_accounts.select("account_id", "account_name").dropDuplicates(["account_id"])
    rows = _join_on_grain(m, arrays, "left").join(ads, "ad_id").join(accounts, "account_id", "left")
    reach = F.col("reach")
    values = {
        "account_id": _text("account_id"),
        "account_name": F.col("account_name"),
        "action_values": F.col("action_values"),
        "actions": F.col("actions"),
        "ad_id": _text("ad_id"),
        "ad_name": F.col("ad_name"),
        "adset_id": _text("adset_id"),
        "adset_name": F.col("adset_name"),
        "app_store_clicks": _text("app_store_clicks"),
        "buying_type": F.col("buying_type"),
        "call_to_action_clicks": F.col("call_to_action_clicks"),
        "campaign_id": _text("campaign_id"),
        "campaign_name": F.col("campaign_name"),
        "clicks": _text("clicks"),
        "date_start": F.col("dt"),
        "date_stop": F.col("dt"),
        "deeplink_clicks": _text("deeplink_clicks"),
        "frequency": ratio(F.col("impressions"), reach),
        "impressions": _text("impressions"),
        "impression_device": F.col("impression_device"),
        "inline_link_clicks": _text("inline_link_clicks"),
        "inline_post_engagement": F.lit(None),
        "newsfeed_avg_position": F.when(F.col("feed_pos_n") > 0, F.col("feed_pos_sum") / F.col("feed_pos_n")),
        "newsfeed_clicks": _text("newsfeed_clicks"),
        "newsfeed_impressions": _text("newsfeed_impressions"),
        "objective": F.col("objective"),
        "placement": F.col("placement"),
        "place_page_name": F.lit(None),
        "reach": _text("reach"),
        "relevance_score": F.lit(None),
        "social_clicks": _text("social_clicks"),
        "social_impressions": _text("social_impressions"),
        "social_reach": _text("social_reach"),
        "social_spend": F.col("social_spend"),
        "spend": F.col("spend"),
        "total_action_value": F.col("total_action_value"),
        "total_actions": _text("total_actions"),
        "total_unique_actions": _text("total_unique_actions"),
        "unique_actions": F.col("unique_actions"),
        "unique_clicks": _text("unique_clicks"),
        "unique_ctr": ratio(F.col("unique_clicks"), reach, 100.0),
        "unique_impressions": _text("reach"),
        "unique_inline_link_clicks": _text("unique_inline_link_clicks"),
        "unique_inline_link_clicks_ctr": ratio(F.col("unique_inline_link_clicks"), reach, 100.0),
        "unique_link_clicks_ctr": ratio(F.col("unique_inline_link_clicks"), reach, 100.0),
        "unique_social_clicks": _text("unique_social_clicks"),
        "unique_social_impressions": _text("social_reach"),
        "website_clicks": _text("website_clicks"),
    }
    return rows.select(
        *[values[name].cast(spark_type(t)).alias(name) for name, t in REPORT_COLUMNS], F.col("dt")
    )
