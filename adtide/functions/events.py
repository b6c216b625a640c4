"""Event cleaning: one row per event id, normalised type, calendar day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.functions.paths import day_text
from adtide.schema import CONVERSION_TYPES, TOUCH_TYPES


#: Events that one task groups in several ways at once.
ROWS_PER_TASK = 100_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone, whatever the session's time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {ts})")


def normalized_type(c: Column) -> Column:
    """Event type with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def delivered_events(
    ad_events: DataFrame,
    types: Iterable[str] | None = None,
    require_ad: bool = False,
    require_user: bool = False,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Events with normalised type and calendar day, as often as they were delivered."""
    df = ad_events.withColumn("event_type", normalized_type(F.col("event_type")))
    if types is not None:
        df = df.where(F.col("event_type").isin(list(types)))
    if require_ad:
        df = df.where(F.col("ad_id").isNotNull())
    if require_user:
        df = df.where(F.col("user_id").isNotNull())
    df = df.withColumn("dt", day_text(F.col("ts")))
    if columns is not None:
        wanted = ["event_id", "event_type", "dt"] + [c for c in columns if c not in ("event_id", "event_type", "dt")]
        df = df.select(*wanted)
    return df


def clean_events(
    ad_events: DataFrame,
    types: Iterable[str] | None = None,
    require_ad: bool = False,
    require_user: bool = False,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Delivered events reduced to one row per event_id.

    Copies of an event are identical rows, so filters on row values are
    applied before the deduplication: the shuffle on event_id then only moves
    rows that survive them, and only the requested columns.
    """
    return delivered_events(ad_events, types, require_ad, require_user, columns).distinct()


def tasks_for(table: DataFrame) -> int:
    """Tasks to deal a table to, so that what one of them keeps in memory doesn't grow with the table."""
    return max(table.count() // ROWS_PER_TASK + 1, table.sparkSession.sparkContext.defaultParallelism)


def touches_by(ad_events: DataFrame, columns: Iterable[str], ads: DataFrame, *keys: str) -> DataFrame:
    """Touches with the columns of ``ads``, rows of equal ``keys`` together in one task.

    Copies of an event have equal keys. So they meet there too, and neither
    dropping them nor grouping by the keys and more moves the rows again.
    """
    rows = delivered_events(ad_events, types=TOUCH_TYPES, require_ad=True, columns=columns)
    return rows.join(ads, "ad_id").repartition(tasks_for(ad_events), *keys).distinct()


def touches(ad_events: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Impression and click events that name an ad."""
    return clean_events(ad_events, types=TOUCH_TYPES, require_ad=True, columns=columns)


def conversions(ad_events: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Conversion events of a known user."""
    return clean_events(ad_events, types=CONVERSION_TYPES, require_user=True, columns=columns)


def is_impression() -> Column:
    return F.col("event_type") == "impression"


def is_click() -> Column:
    return F.col("event_type") == "click"


def spend_sum() -> Column:
    """Sum of cost with NULL costs counted as 0."""
    return F.coalesce(F.sum("cost"), F.lit(0.0))
