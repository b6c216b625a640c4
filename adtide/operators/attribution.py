"""Attribution: credit each conversion to the user's latest earlier touch.

A conversion is credited to the latest click of the same user that is
strictly earlier and at most 28 x 24 hours earlier; failing that, to the
latest such impression ('view'); equal times go to the higher event_id.

The as-of match is a window, but one window per user would put a very
active user (a bot) into a single task. Each user's timeline is therefore
cut into fixed time buckets:

1. inside a (user, bucket) partition, a range window gives each conversion
   the latest strictly earlier click and impression of that bucket;
2. a per-(user, bucket) summary holds the bucket's latest click and
   impression; a window over these small rows carries the latest of all
   earlier buckets forward;
3. the two are combined with ``greatest`` on (ts, event_id) structs.

Because only the latest earlier touch matters, a touch older than the
window means none qualifies, so no pairs of touches and conversions are
ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.functions.events import clean_events, micros
from adtide.schema import ATTRIBUTION_DAYS, CONVERSION_TYPES, TOUCH_TYPES

#: What attribution reads of an event, besides its id, type and day.
CREDIT_COLUMNS = ["ts", "user_id", "ad_id", "device", "placement", "action_value"]


def _touch_struct() -> Column:
    return F.struct(
        F.col("us"), F.col("event_id"), F.col("ad_id"), F.col("impression_device"),
        F.col("placement"), F.col("dt"),
    )


def credited_conversions(ad_events: DataFrame, bucket_seconds: int = 3600, window_days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """One row per conversion with its credited touch (NULL touch when uncredited).

    Columns: event_id, user_id, action_type, action_value, conv_dt, touch_type,
    touch_event_id, ad_id, impression_device, placement, dt (the touch's day),
    lag_seconds.
    """
    events = clean_events(ad_events, types=TOUCH_TYPES + CONVERSION_TYPES, require_user=True, columns=CREDIT_COLUMNS)
    return credit_clean_events(events, bucket_seconds, window_days)


def credit_clean_events(events: DataFrame, bucket_seconds: int = 3600, window_days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """``credited_conversions`` over touches and conversions that ``clean_events`` has cleaned already."""
    bucket_us = bucket_seconds * 1_000_000
    events = events.where(
        F.col("user_id").isNotNull() & (F.col("event_type").isin(CONVERSION_TYPES) | F.col("ad_id").isNotNull())
    ).withColumnRenamed("device", "impression_device")
    events = events.withColumn("us", micros("ts")).withColumn("bucket", F.floor(F.col("us") / bucket_us))
    is_conv = F.col("event_type").isin(CONVERSION_TYPES)
    click = F.when(F.col("event_type") == "click", _touch_struct())
    view = F.when(F.col("event_type") == "impression", _touch_struct())

    # 1. Latest strictly earlier touch within the same (user, bucket).
    inside = Window.partitionBy("user_id", "bucket").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    within = events.select(
        "event_id", "user_id", "bucket", "us", "event_type", "action_value", "dt",
        F.max(click).over(inside).alias("in_click"),
        F.max(view).over(inside).alias("in_view"),
    ).where(is_conv)

    # 2. Latest touch of all earlier buckets, carried over small summary rows.
    summary = (
        events.groupBy("user_id", "bucket")
        .agg(F.max(click).alias("b_click"), F.max(view).alias("b_view"), F.max(is_conv).alias("converts"))
    )
    before = Window.partitionBy("user_id").orderBy("bucket").rangeBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "user_id", "bucket", "converts",
        F.max("b_click").over(before).alias("prior_click"),
        F.max("b_view").over(before).alias("prior_view"),
    ).where("converts").drop("converts")

    # 3. Combine and keep touches within the attribution window.
    j = within.join(carried, ["user_id", "bucket"], "left")
    limit_us = window_days * 24 * 3600 * 1_000_000
    best_click = F.greatest(F.col("in_click"), F.col("prior_click"))
    best_view = F.greatest(F.col("in_view"), F.col("prior_view"))
    j = j.select(
        "event_id", "user_id", "us", "action_value",
        F.col("event_type").alias("action_type"), F.col("dt").alias("conv_dt"),
        F.when(F.col("us") - best_click["us"] <= limit_us, best_click).alias("c"),
        F.when(F.col("us") - best_view["us"] <= limit_us, best_view).alias("v"),
    )
    touch = F.coalesce(F.col("c"), F.col("v"))
    out = j.select(
        "event_id", "user_id", "action_type", "action_value", "conv_dt",
        F.when(F.col("c").isNotNull(), F.lit("click")).when(F.col("v").isNotNull(), F.lit("view")).alias("touch_type"),
        touch["event_id"].alias("touch_event_id"),
        touch["ad_id"].alias("ad_id"),
        touch["impression_device"].alias("impression_device"),
        touch["placement"].alias("placement"),
        touch["dt"].alias("dt"),
        ((F.col("us") - touch["us"]) / F.lit(1e6)).alias("lag_seconds"),
    )
    return out


def attribution_windows(ad_events: DataFrame) -> DataFrame:
    """Every conversion with its credited touch and lag."""
    c = credited_conversions(ad_events)
    return c.select(
        "event_id", "action_type", "touch_type", "touch_event_id", "ad_id", "impression_device",
        "placement", F.col("dt").alias("touch_dt"), "lag_seconds",
    )


def _credits_for_report(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Credited conversions booked on touches of ads that pass the status filter."""
    from adtide.operators.catalog import kept_ads

    c = credited_conversions(ad_events).where(F.col("touch_type").isNotNull())
    return c.join(kept_ads(ad_catalog).select("ad_id"), "ad_id", "left_semi")


GRAIN = ["dt", "ad_id", "impression_device", "placement"]
_DAY = 24 * 3600


def _in_window(kind: str, days: int) -> Column:
    return (F.col("touch_type") == kind) & (F.col("lag_seconds") <= days * _DAY)


def _window_sets() -> dict[str, Column]:
    sets = {"value": F.lit(True)}
    for days in (1, 7, 28):
        sets[f"{days}d_click"] = _in_window("click", days)
        sets[f"{days}d_view"] = _in_window("view", days)
    return sets


def _per_user_type(credits: DataFrame) -> DataFrame:
    """Per (grain, action type, user): conversions and value sums of each window set."""
    sets = _window_sets()
    return credits.groupBy(*GRAIN, "action_type", "user_id").agg(
        *[F.count_if(cond).alias(f"n_{name}") for name, cond in sets.items()],
        *[F.sum(F.when(cond, F.col("action_value"))).alias(f"s_{name}") for name, cond in sets.items()],
        F.count("action_value").alias("valued"),
    )


def _arrays_from_per_user(per_user: DataFrame) -> DataFrame:
    from adtide.schema import AMOUNT_STRUCT_FIELDS, COUNT_STRUCT_FIELDS

    sets = _window_sets()
    per_type = per_user.groupBy(*GRAIN, "action_type").agg(
        *[F.sum(f"n_{name}").cast("int").alias(f"n_{name}") for name in sets],
        *[F.count_if(F.col(f"n_{name}") > 0).cast("int").alias(f"u_{name}") for name in sets],
        *[F.sum(f"s_{name}").alias(f"s_{name}") for name in sets],
        F.sum("valued").alias("valued"),
    )

    def counts(prefix: str) -> Column:
        return F.struct(*[
            F.col("action_type") if f == "action_type" else F.col(f"{prefix}_{f}").alias(f)
            for f in COUNT_STRUCT_FIELDS
        ])

    amounts = F.struct(*[
        F.col("action_type") if f == "action_type" else F.col(f"s_{f}").alias(f)
        for f in AMOUNT_STRUCT_FIELDS
    ])
    grouped = per_type.groupBy(*GRAIN).agg(
        F.array_sort(F.collect_list(F.struct(F.col("action_type").alias("k"), counts("n").alias("s")))).alias("a"),
        F.array_sort(F.collect_list(F.struct(F.col("action_type").alias("k"), counts("u").alias("s")))).alias("u"),
        F.array_sort(F.collect_list(
            F.when(F.col("valued") > 0, F.struct(F.col("action_type").alias("k"), amounts.alias("s")))
        )).alias("v"),
    )
    values = F.transform("v", lambda x: x["s"])
    return grouped.select(
        *GRAIN,
        F.transform("a", lambda x: x["s"]).alias("actions"),
        F.when(F.size("v") > 0, values).alias("action_values"),
        F.transform("u", lambda x: x["s"]).alias("unique_actions"),
    )


def action_arrays_from_credits(credits: DataFrame) -> DataFrame:
    """The report's three action arrays per grain from credited conversions.

    Per (grain, action type, user) the conversions of each window set are
    counted and their values summed; a second stage adds them up and counts
    the users, and a third gathers the at most one struct per action type
    of a grain (five types) into sorted arrays.
    """
    return _arrays_from_per_user(_per_user_type(credits))


def action_measures_from_credits(credits: DataFrame) -> DataFrame:
    """Action arrays and totals per grain in two grouped stages, with no join.

    The action types are the five known conversion types, so the first stage
    groups by (grain, user) and keeps every (type, window set) measure as its
    own column; the second groups by grain, sums them, counts the users per
    column and in all, and builds one struct per type that has credits.
    Arrays and totals thus come out of the same two shuffles.
    """
    from adtide.schema import AMOUNT_STRUCT_FIELDS, COUNT_STRUCT_FIELDS

    sets = _window_sets()
    types = sorted(CONVERSION_TYPES)
    is_type = {t: F.col("action_type") == t for t in types}
    per_user = credits.groupBy(*GRAIN, "user_id").agg(
        *[F.count_if(is_type[t] & c).alias(f"n|{t}|{w}") for t in types for w, c in sets.items()],
        *[F.sum(F.when(is_type[t] & c, F.col("action_value"))).alias(f"s|{t}|{w}") for t in types for w, c in sets.items()],
        *[F.count(F.when(is_type[t], F.col("action_value"))).alias(f"valued|{t}") for t in types],
        F.count(F.lit(1)).alias("n_all"),
        F.sum("action_value").alias("s_all"),
    )

    def col(name: str) -> Column:
        return F.col(f"`{name}`")

    per_grain = per_user.groupBy(*GRAIN).agg(
        *[F.sum(col(f"n|{t}|{w}")).cast("int").alias(f"n|{t}|{w}") for t in types for w in sets],
        *[F.count_if(col(f"n|{t}|{w}") > 0).cast("int").alias(f"u|{t}|{w}") for t in types for w in sets],
        *[F.sum(col(f"s|{t}|{w}")).alias(f"s|{t}|{w}") for t in types for w in sets],
        *[F.sum(col(f"valued|{t}")).alias(f"valued|{t}") for t in types],
        F.sum("n_all").alias("total_actions"),
        F.sum("s_all").alias("total_action_value"),
        F.count(F.lit(1)).alias("total_unique_actions"),
    )

    def struct_of(prefix: str, t: str, fields: list[str]) -> Column:
        return F.struct(*[F.lit(t).alias(f) if f == "action_type" else col(f"{prefix}|{t}|{f}").alias(f) for f in fields])

    def present(items: list[Column]) -> Column:
        return F.filter(F.array(*items), lambda x: x.isNotNull())

    actions = present([F.when(col(f"n|{t}|value") > 0, struct_of("n", t, COUNT_STRUCT_FIELDS)) for t in types])
    uniques = present([F.when(col(f"n|{t}|value") > 0, struct_of("u", t, COUNT_STRUCT_FIELDS)) for t in types])
    values = present([F.when(col(f"valued|{t}") > 0, struct_of("s", t, AMOUNT_STRUCT_FIELDS)) for t in types])
    return per_grain.select(
        *GRAIN,
        actions.alias("actions"),
        F.when(F.size(values) > 0, values).alias("action_values"),
        uniques.alias("unique_actions"),
        "total_actions", "total_action_value", "total_unique_actions",
    )


def action_arrays(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Credited conversions, their values and distinct converters per action type and window."""
    return action_arrays_from_credits(_credits_for_report(ad_events, ad_catalog))


def action_totals_from_credits(credits: DataFrame) -> DataFrame:
    per_user = credits.groupBy(*GRAIN, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("action_value").alias("s")
    )
    return per_user.groupBy(*GRAIN).agg(
        F.sum("n").alias("total_actions"),
        F.sum("s").alias("total_action_value"),
        F.count(F.lit(1)).alias("total_unique_actions"),
    )


def action_totals(ad_events: DataFrame, ad_catalog: DataFrame) -> DataFrame:
    """Total credited actions, their value and distinct converters per grain."""
    return action_totals_from_credits(_credits_for_report(ad_events, ad_catalog))


def conversion_lag_histogram(ad_events: DataFrame) -> DataFrame:
    """Credited conversions per action type, touch type and window band, with the lower median lag."""
    from adtide.operators.quantiles import lower_quantile

    c = credited_conversions(ad_events).where(F.col("touch_type").isNotNull())
    c = c.withColumn(
        "band",
        F.when(F.col("lag_seconds") <= _DAY, "0-1d").when(F.col("lag_seconds") <= 7 * _DAY, "1d-7d").otherwise("7d-28d"),
    ).withColumn("lag_hours", F.col("lag_seconds") / 3600.0)
    keys = ["action_type", "touch_type", "band"]
    counts = c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("conversions"), F.count_distinct("user_id").alias("users")
    )
    med = lower_quantile(c, keys, "lag_hours", 0.5, bin_width=1.0 / 60).withColumnRenamed("q", "median_lag_hours")
    return counts.join(med, keys).select(*keys, "conversions", "users", "median_lag_hours")
