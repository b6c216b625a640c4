"""Report jobs over the event tables.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.events import touches
from adtide.operators import analytics, attribution, audiences, catalog, conversion_paths, levels, removal_effect, reports, sessions
from adtide.sources.tables import read_table, run_dir, saved


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_events")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_catalog")


def level_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily additive measures per kept ad with parent ids and names."""
    return reports.level_report(_events(spark, root), _catalog(spark, root), read_table(spark, root, "ad_accounts"))


def breakdown_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures per kept ad, device and placement."""
    return reports.breakdown_report(_events(spark, root), _catalog(spark, root))


def unique_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct-person measures per kept ad, day, device and placement."""
    return reports.unique_metrics(_events(spark, root), _catalog(spark, root))


def ratio_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and unique click-through rates per report grain."""
    return reports.ratio_metrics(_events(spark, root), _catalog(spark, root))


def reach_across_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Daily reach per ad across all breakdowns against the summed breakdown reach."""
    return reports.reach_across_breakdowns(_events(spark, root), _catalog(spark, root))


def campaign_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily campaign totals with reach recounted across the campaign's ads."""
    return reports.campaign_daily_report(_events(spark, root), _catalog(spark, root))


def account_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily account totals with account name and currency."""
    return reports.account_daily_rollup(
        _events(spark, root), _catalog(spark, root), read_table(spark, root, "ad_accounts")
    )


def catalog_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each ad's current catalog row with its version count."""
    return catalog.catalog_latest(_catalog(spark, root))


def status_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per touched ad, whether the status filter keeps it."""
    return catalog.status_filter(touches(_events(spark, root), ["ad_id"]), _catalog(spark, root))


def attribution_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each conversion with its credited touch and lag."""
    return attribution.attribution_windows(_events(spark, root))


def action_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The report's action arrays per grain."""
    return attribution.action_arrays(_events(spark, root), _catalog(spark, root))


def action_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total credited actions, value and converters per grain."""
    return attribution.action_totals(_events(spark, root), _catalog(spark, root))


def conversion_lag_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Credited conversions per action type, touch type and window band."""
    return attribution.conversion_lag_histogram(_events(spark, root))


def spend_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Running spend per campaign with each day's cumulative share."""
    return analytics.spend_pacing(_events(spark, root), _catalog(spark, root))


def kpi_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing impressions, clicks and CTR per ad."""
    return analytics.kpi_moving_average(_events(spark, root), _catalog(spark, root))


def top_ads_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten ads with the highest spend."""
    return analytics.top_ads_by_spend(_events(spark, root), _catalog(spark, root))


def approx_frequency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, approximate median and 90th percentile of impressions per person."""
    return analytics.approx_frequency_quantiles(_events(spark, root), _catalog(spark, root))


def approx_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per day and account, exact impressions and estimated reach."""
    return analytics.approx_daily_reach(_events(spark, root), _catalog(spark, root))


def frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, people and impressions by frequency bucket."""
    return analytics.frequency_distribution(_events(spark, root), _catalog(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, how late events arrive."""
    return analytics.late_arrival_profile(_events(spark, root))


def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id with its delivery count."""
    return analytics.event_dedup(_events(spark, root))


# The report's configured scope: one day, and the accounts in this status.
SCOPE_DAY = "2026-03-15"
ACTIVE_ACCOUNT_STATUS = 1


def scope_filter(spark: SparkSession, root: str, since: str = SCOPE_DAY, until: str = SCOPE_DAY) -> DataFrame:
    """Events of the active accounts' ads within the date range."""
    accounts = read_table(spark, root, "ad_accounts").where(F.col("account_status") == ACTIVE_ACCOUNT_STATUS)
    return analytics.scope_filter(_events(spark, root), _catalog(spark, root), accounts, since, until)


def status_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Per touched ad and day, the status the catalog showed at the end of the day."""
    return analytics.status_as_of(_events(spark, root), _catalog(spark, root))


def full_insights_report(spark: SparkSession, root: str) -> DataFrame:
    """All 48 report columns per kept ad, day, device and placement, computed from events."""
    from adtide.operators.full_report import full_report

    return full_report(_events(spark, root), _catalog(spark, root), read_table(spark, root, "ad_accounts"))


def all_levels_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures of ads, ad sets, campaigns and accounts, with and without the split by device and placement."""
    return levels.all_levels_report(_events(spark, root), _catalog(spark, root))


def period_reach(spark: SparkSession, root: str) -> DataFrame:
    """Store daily reach summaries, and answer weekly and monthly reach on every level from them."""
    summaries = saved(levels.reach_summaries(_events(spark, root)), run_dir(spark, "reach"))
    return levels.period_reach(summaries, _catalog(spark, root))


def assisted_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Per ad and action type, the conversion paths that the ad opened, assisted and closed."""
    return conversion_paths.assisted_conversions(_events(spark, root))


def removal_effect_credit(spark: SparkSession, root: str) -> DataFrame:
    """Conversions shared among placements by how many would be lost without each."""
    return removal_effect.removal_effect_credit(_events(spark, root))


def click_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of at least five clicks by one person within a day, with what they cost."""
    return sessions.click_bursts(_events(spark, root))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many people every two campaigns both reached, to find campaigns that compete for one audience."""
    return audiences.audience_overlap(_events(spark, root), _catalog(spark, root))


def customer_value_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """What the people each campaign brought in spend, week by week since their first touch."""
    return audiences.customer_value_by_campaign(_events(spark, root), _catalog(spark, root))
