"""Report row layout: one field list that yields the declared and wire schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Attribution windows of the report, as (days, touch type) pairs.
WINDOW_FIELDS = ["1d_click", "7d_click", "28d_click", "1d_view", "7d_view", "28d_view"]

# Field order of the action structs as the report service declares them.
# The amount struct (double measures) and the count struct (int measures)
# order their fields differently, so they are always matched by name.
AMOUNT_STRUCT_FIELDS = [
    "28d_click", "28d_view", "7d_view", "value", "1d_click", "1d_view", "action_type", "7d_click",
]
COUNT_STRUCT_FIELDS = [
    "28d_click", "28d_view", "7d_view", "1d_view", "value", "1d_click", "action_type", "7d_click",
]


def _struct(fields: list[str], measure_type) -> StructType:
    return StructType(
        [StructField(f, StringType() if f == "action_type" else measure_type) for f in fields]
    )


AMOUNT_STRUCT = _struct(AMOUNT_STRUCT_FIELDS, DoubleType())
COUNT_STRUCT = _struct(COUNT_STRUCT_FIELDS, IntegerType())
AMOUNT_ARRAY = ArrayType(AMOUNT_STRUCT)
COUNT_ARRAY = ArrayType(COUNT_STRUCT)

# The 48 report columns in table order with their declared types
# ("string", "int", "double", or an array type).
S, I, D = "string", "int", "double"
REPORT_COLUMNS: list[tuple[str, object]] = [
    ("account_id", S), ("account_name", S), ("action_values", AMOUNT_ARRAY), ("actions", COUNT_ARRAY),
    ("ad_id", S), ("ad_name", S), ("adset_id", S), ("adset_name", S), ("app_store_clicks", S),
    ("buying_type", S), ("call_to_action_clicks", I), ("campaign_id", S), ("campaign_name", S),
    ("clicks", S), ("date_start", S), ("date_stop", S), ("deeplink_clicks", S), ("frequency", D),
    ("impressions", S), ("impression_device", S), ("inline_link_clicks", S),
    ("inline_post_engagement", S), ("newsfeed_avg_position", D), ("newsfeed_clicks", S),
    ("newsfeed_impressions", S), ("objective", S), ("placement", S), ("place_page_name", S),
    ("reach", S), ("relevance_score", S), ("social_clicks", S), ("social_impressions", S),
    ("social_reach", S), ("social_spend", D), ("spend", D), ("total_action_value", D),
    ("total_actions", S), ("total_unique_actions", S), ("unique_actions", COUNT_ARRAY),
    ("unique_clicks", S), ("unique_ctr", D), ("unique_impressions", S),
    ("unique_inline_link_clicks", S), ("unique_inline_link_clicks_ctr", D),
    ("unique_link_clicks_ctr", D), ("unique_social_clicks", S), ("unique_social_impressions", S),
    ("website_clicks", S),
]
REPORT_COLUMN_NAMES = [name for name, _ in REPORT_COLUMNS]
ARRAY_COLUMNS = ["action_values", "actions", "unique_actions"]
INT_COLUMNS = [n for n, t in REPORT_COLUMNS if t == I]
DOUBLE_COLUMNS = [n for n, t in REPORT_COLUMNS if t == D]
NUMERIC_COLUMNS = [n for n, t in REPORT_COLUMNS if t in (I, D)]
STRING_COLUMNS = [n for n, t in REPORT_COLUMNS if t == S]

# The service spells one requested field differently from the table column.
REQUESTED_SPELLING = {"unique_inline_link_clicks_ctr": "unique_inline_link_click_ctr"}
ALIASES = {v: k for k, v in REQUESTED_SPELLING.items()}

# Breakdowns of the report and the level it is requested at.
BREAKDOWNS = ["impression_device", "placement"]
LEVEL = "ad"

# Effective statuses that the report's filter keeps (IN over effective_status).
REPORT_STATUSES = ["ACTIVE", "PAUSED", "DELETED", "ARCHIVED", "CAMPAIGN_PAUSED", "ADSET_PAUSED"]

# The 45 requested fields: every report column except buying_type and the two
# breakdowns, with unique_inline_link_clicks_ctr under its requested spelling.
REQUESTED_FIELDS = [
    REQUESTED_SPELLING.get(n, n)
    for n in REPORT_COLUMN_NAMES
    if n not in ("buying_type", "impression_device", "placement")
]

# Event types that count as conversions in attribution.
CONVERSION_TYPES = ["purchase", "add_to_cart", "signup", "lead", "app_install"]
TOUCH_TYPES = ["impression", "click"]
ATTRIBUTION_DAYS = 28


def spark_type(t):
    return {S: StringType(), I: IntegerType(), D: DoubleType()}.get(t, t)


def declared_schema(partition_keys: tuple[str, ...] = ()) -> StructType:
    """The report table's schema, optionally followed by string partition keys."""
    fields = [StructField(n, spark_type(t)) for n, t in REPORT_COLUMNS]
    fields += [StructField(k, StringType()) for k in partition_keys]
    return StructType(fields)


def type_ddl(t) -> str:
    """DDL text of a declared type, for casts written as SQL."""
    return spark_type(t).simpleString()


def quoted_ddl(t) -> str:
    """DDL text with every struct field name backquoted (names may start with a digit)."""
    if isinstance(t, ArrayType):
        return f"array<{quoted_ddl(t.elementType)}>"
    if isinstance(t, StructType):
        inner = ",".join(f"`{f.name}`:{quoted_ddl(f.dataType)}" for f in t.fields)
        return f"struct<{inner}>"
    return spark_type(t).simpleString()
