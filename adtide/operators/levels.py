"""Reports on all levels of the account hierarchy at once: ads, ad sets, campaigns and accounts.

Persons can't be added up: one who saw two ads of a campaign is one person
reached by the campaign. So they are counted anew on every level, either exactly
from the events or from small daily summaries that can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.events import clean_events, is_click, is_impression, spend_sum, tasks_for, touches_by
from adtide.operators.catalog import kept_ads, latest_catalog

#: The levels and the catalog column that names an entity of each.
LEVELS = {"ad": "ad_id", "adset": "adset_id", "campaign": "campaign_id", "account": "account_id"}
MEASURES = ["impressions", "clicks", "spend"]
#: Registers of a reach summary, as a power of two: estimates are off by 0.8 % in the mean.
SUMMARY_BITS = 14


def _level_measures(persons: DataFrame, *levels: str) -> DataFrame:
    """Measures of the entities on ``levels``, from what each person did per ad, device and placement.

    The last level's entities are whole in one task, or each person's rows of
    them are; the levels before lie within it.
    """
    home = LEVELS[levels[-1]]
    nothing = F.lit(None).cast("string")
    views = [
        F.struct(F.lit(level).alias("level"), F.col(LEVELS[level]).alias("entity_id"), F.lit(split).alias("split"), device.alias("impression_device"), place.alias("place"))
        for level in levels for split, device, place in ((False, nothing, nothing), (True, F.col("device"), F.col("placement")))
    ]
    keys = ["dt", home, "level", "entity_id", "split", "impression_device", "place"]
    rows = persons.select("dt", F.col(home), "user_id", *MEASURES, F.inline(F.array(*views)))
    rows = rows.groupBy(*keys, "user_id").agg(*(F.sum(name).alias(name) for name in MEASURES))
    known = F.col("user_id").isNotNull()
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES),
        F.count_if(known & (F.col("impressions") > 0)).alias("reach"),
        F.count_if(known & (F.col("clicks") > 0)).alias("unique_clicks"),
    ).drop(home).withColumnRenamed("place", "placement")


def all_levels_report(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Daily measures of every entity on every level, with and without the split by device and placement.

    Events are brought together by day and ad set, which is enough for ads and
    ad sets. What each person did is then brought together by campaign, and by
    account and person. So events are moved once per step, not once per level
    and split, and no task holds all persons of a large account.
    """
    ads = kept_ads(ad_catalog).select(*LEVELS.values())
    events = touches_by(ad_events, ["ad_id", "user_id", "device", "placement", "cost"], ads, "dt", "adset_id")
    counts = [F.count_if(is_impression()).alias("impressions"), F.count_if(is_click()).alias("clicks"), spend_sum().alias("spend")]
    persons = events.groupBy("dt", *LEVELS.values(), "user_id", "device", "placement").agg(*counts)

    def gathered(rows: DataFrame, *keys: str) -> DataFrame:
        sums = rows.groupBy("dt", "adset_id", *keys, "user_id", "device", "placement").agg(*(F.sum(name).alias(name) for name in MEASURES))
        return sums.drop("adset_id")

    tasks = tasks_for(ad_events)
    campaigns = gathered(persons, "campaign_id").repartition(tasks, "dt", "campaign_id")
    accounts = gathered(persons, "account_id").repartition(tasks, "dt", "account_id", "user_id")
    found = _level_measures(persons, "ad", "adset").unionByName(_level_measures(campaigns, "campaign")).unionByName(_level_measures(accounts, "account"))
    return found.select("dt", "level", "entity_id", "split", "impression_device", "placement", *MEASURES, "reach", "unique_clicks")


def reach_summaries(ad_events: DataFrame) -> DataFrame:
    """Per day and ad, the number of impressions and a sketch of the persons who saw them, without their ids."""
    seen = clean_events(ad_events, types=["impression"], require_ad=True, columns=["ad_id", "user_id"])
    return seen.groupBy("dt", "ad_id").agg(F.count("*").alias("impressions"), F.hll_sketch_agg("user_id", SUMMARY_BITS).alias("persons"))


def reach(summaries: DataFrame, ad_catalog: DataFrame, period: Column) -> DataFrame:
    """Impressions and estimated reach per level, entity and ``period``, from daily summaries alone.

    ``period`` may be any expression of the day ``dt``, such as its month or a
    range of days that holds it. Days where it is null are left out. Ads without
    a catalog row are left out too.
    """
    entities = F.inline(F.array(*(F.struct(F.lit(name).alias("level"), F.col(entity).alias("entity_id")) for name, entity in LEVELS.items())))
    daily = summaries.withColumn("period_start", period).where("period_start is not null")
    known = daily.join(latest_catalog(ad_catalog).select(*LEVELS.values()), "ad_id")
    rows = known.select("period_start", "impressions", "persons", entities)
    return rows.groupBy("level", "entity_id", "period_start").agg(
        F.sum("impressions").alias("impressions"), F.hll_sketch_estimate(F.hll_union_agg("persons")).cast("double").alias("reach_estimate")
    )


def period_reach(summaries: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly reach on every level."""
    found = [
        reach(summaries, ad_catalog, F.date_trunc(period, F.col("dt").cast("date")).cast("date")).withColumn("period", F.lit(period))
        for period in ("week", "month")
    ]
    return found[0].unionByName(found[1]).select("level", "entity_id", "period", "period_start", "impressions", "reach_estimate")
