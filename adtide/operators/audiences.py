"""People behind the campaigns: audiences that campaigns share, and what the people they brought in spend later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.events import clean_events, micros, normalized_type
from adtide.operators.catalog import latest_catalog
from adtide.schema import TOUCH_TYPES

#: Campaigns of one person that are paired in one row.
BLOCK = 64
WEEK_US = 7 * 24 * 3600 * 1_000_000


def _campaigns(ad_catalog: DataFrame) -> DataFrame:
    return latest_catalog(ad_catalog).select("ad_id", "campaign_id")


def _blocks(items: Column) -> Column:
    """A non-empty array cut into arrays of ``BLOCK`` elements."""
    return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda at: F.slice(items, at, F.lit(BLOCK)))


def audience_overlap(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """For every two campaigns that reached a common person, how many people each and both of them reached.

    People who saw the same campaigns are counted before any campaigns are
    paired, so the pairs grow with the different audiences and not with the
    people. A person who saw very many campaigns is cut into pairs of blocks,
    which are spread over the tasks. A campaign paired with itself gives the
    size of its audience in the same pass.
    """
    seen = ad_events.where((normalized_type(F.col("event_type")) == "impression") & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull())
    seen = seen.select("user_id", "ad_id").distinct().join(_campaigns(ad_catalog), "ad_id")
    people = seen.groupBy("user_id").agg(F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))

    blocks = people.select(_blocks(F.col("campaigns")).alias("blocks"))
    blocks = blocks.select("blocks", F.posexplode("blocks").alias("at", "left"))
    meetings = blocks.select("left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
    meetings = meetings.groupBy("left", "right").agg(F.count("*").alias("people"))
    pairs = meetings.select(F.explode("left").alias("campaign_a"), "right", "people")
    pairs = pairs.select("campaign_a", F.explode(F.filter("right", lambda other: other >= F.col("campaign_a"))).alias("campaign_b"), "people")
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("people").alias("shared"))

    sizes = shared.where("campaign_a = campaign_b")
    found = shared.where("campaign_a < campaign_b")
    for side in ("a", "b"):
        found = found.join(sizes.select(F.col("campaign_a").alias(f"campaign_{side}"), F.col("shared").alias(f"users_{side}")), f"campaign_{side}")
    overlap = F.col("shared") / F.least("users_a", "users_b")
    return found.select("campaign_a", "campaign_b", "users_a", "users_b", "shared", overlap.alias("overlap"))


def first_touches(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Each person's first touch with an ad: ``user_id``, its time ``first_us``, and the cohort that it puts them in."""
    touches = ad_events.where(normalized_type(F.col("event_type")).isin(TOUCH_TYPES) & F.col("user_id").isNotNull() & F.col("ad_id").isNotNull())
    # Copies of an event are equal, so the earliest is the same with and without them.
    first = touches.groupBy("user_id").agg(F.min(F.struct("ts", "event_id", "ad_id")).alias("first"))
    first = first.select("user_id", F.col("first.ts").alias("ts"), F.col("first.ad_id").alias("ad_id"))
    week = F.trunc(F.to_date("ts"), "week").alias("cohort_week")
    return first.join(_campaigns(ad_catalog), "ad_id", "left").select("user_id", micros("ts").alias("first_us"), week, "campaign_id")


def customer_value_by_campaign(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Purchases of each cohort of people in every week since their first touch.

    A cohort is the people whose first touch fell into the same calendar week
    and came from the same campaign. Purchases are summed per person and week
    first, so buyers are counted without a distinct count.
    """
    people = first_touches(ad_events, ad_catalog)
    bought = clean_events(ad_events, ["purchase"], require_user=True, columns=["ts", "user_id", "action_value"])
    bought = bought.select("user_id", micros("ts").alias("us"), "action_value").join(people, "user_id").where("us >= first_us")
    week = F.floor((F.col("us") - F.col("first_us")) / WEEK_US).cast("int").alias("week")
    value = F.coalesce(F.sum("action_value"), F.lit(0.0)).alias("value")
    buyers = bought.groupBy("cohort_week", "campaign_id", week, "user_id").agg(F.count("*").alias("purchases"), value)
    weeks = buyers.groupBy("cohort_week", "campaign_id", "week").agg(
        F.count("*").alias("buyers"), F.sum("purchases").alias("purchases"), F.sum("value").alias("value")
    )
    so_far = Window.partitionBy("cohort_week", "campaign_id").orderBy("week")
    weeks = weeks.withColumn("value_to_date", F.sum("value").over(so_far))

    cohorts = people.groupBy("cohort_week", "campaign_id").agg(F.count("*").alias("users")).alias("cohort")
    same = (F.col("cohort.cohort_week") == F.col("weeks.cohort_week")) & F.col("cohort.campaign_id").eqNullSafe(F.col("weeks.campaign_id"))
    return weeks.alias("weeks").join(cohorts, same).select(
        "weeks.cohort_week", "weeks.campaign_id", "week", "users", "buyers", "purchases", "value", "value_to_date"
    )
