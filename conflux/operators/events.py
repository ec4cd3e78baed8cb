"""Clickstream: redelivery dedup, member enrichment, windowed counts, segments and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.functions.text import strip_ws
from conflux.functions.times import utc_date

EVENT_COLUMNS = [
    "event_id", "user_id", "session_id", "event_type", "page_url", "link_url",
    "device", "country", "props", "event_time", "received_at",
]
EVENT_SCHEMA = (
    "event_id string, user_id bigint, session_id string, event_type string, page_url string, link_url string, "
    "device string, country string, props string, event_time timestamp, received_at timestamp"
)
ENRICHED_SCHEMA = EVENT_SCHEMA + ", member_country string"


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the earliest received copy, ties by the other columns (nulls first).

    ``min`` over a struct led by ``received_at`` is an ordinary aggregate, so
    copies are combined map-side before the shuffle on event_id.
    """
    order = ["received_at"] + [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    picked = events.groupBy("event_id").agg(F.min(F.struct(*order)).alias("_e"))
    return picked.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"]).select(*EVENT_COLUMNS)


def member_countries(members: DataFrame) -> DataFrame:
    """Per user: the trimmed non-null country of the earliest signup (then smallest by code point)."""
    country = strip_ws(F.col("country"))
    rows = members.where(F.col("country").isNotNull()).select("user_id", F.struct(F.col("signup_date").isNull().alias("no_date"), "signup_date", country.alias("c")).alias("k"))
    return rows.groupBy("user_id").agg(F.min("k").alias("k")).select("user_id", F.col("k.c").alias("member_country"))


def enrich_events(events: DataFrame, members: DataFrame) -> DataFrame:
    """Attach ``member_country`` (null for anonymous or unknown users)."""
    countries = member_countries(members)
    return events.join(countries, "user_id", "left").select(*EVENT_COLUMNS, "member_country")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def event_metrics_by_window(events: DataFrame) -> DataFrame:
    """Page views, link clicks and distinct users per hourly window and page, late events included."""
    views = events.where(F.col("event_type").isin("page_view", "link_click"))
    return views.groupBy(hour_start(F.col("event_time")).alias("window_start"), "page_url").agg(
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.count_if(F.col("event_type") == "link_click").alias("link_clicks"),
        F.count_distinct("user_id").alias("users"),
    )


def credited_clicks(events: DataFrame) -> DataFrame:
    """(event_id, purchases) of each link click that led to purchases.

    A purchase is credited to its user's latest click at or before it (ties:
    the larger event id). Clicks are looked up within the hour of the purchase
    first and among the last clicks of earlier hours otherwise, so no task
    sorts more than one hour of a user's events or one row for each hour.
    """
    click = F.when(F.col("event_type") == "link_click", F.struct("event_time", "event_id"))
    known = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_type").isin("link_click", "purchase"))
    known = known.select("user_id", hour_start(F.col("event_time")).alias("hour"), "event_time", "event_type", click.alias("click"))
    # A range frame, so that clicks at the very time of a purchase count too.
    so_far = Window.partitionBy("user_id", "hour").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    purchases = known.withColumn("same_hour", F.max("click").over(so_far)).where(F.col("event_type") == "purchase").select("user_id", "hour", "same_hour")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = known.groupBy("user_id", "hour").agg(F.max("click").alias("last")).select("user_id", "hour", F.max("last").over(earlier).alias("before"))
    credited = purchases.join(hours, ["user_id", "hour"]).select(F.coalesce("same_hour", "before").alias("click")).where(F.col("click").isNotNull())
    return credited.groupBy(F.col("click.event_id").alias("event_id")).agg(F.count(F.lit(1)).alias("purchases"))


def link_conversions(events: DataFrame) -> DataFrame:
    """Clicks, visitors and credited purchases per UTC day, link and member country.

    ``events`` are deduplicated and enriched; see :func:`credited_clicks` for
    which click a purchase counts for.
    """
    credited = credited_clicks(events).withColumnRenamed("event_id", "_click")
    clicks = events.where(F.col("event_type") == "link_click").join(credited, F.col("event_id").eqNullSafe(F.col("_click")), "left")
    per_link = clicks.groupBy(utc_date(F.col("event_time")).alias("day"), "link_url", "member_country").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("user_id").alias("visitors"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
        F.count("purchases").alias("converting_clicks"),
    )
    return per_link.withColumn("conversion_rate", F.col("converting_clicks") / F.col("clicks"))


def segment_users(events: DataFrame, heavy: int = 1000, engaged: int = 20) -> DataFrame:
    """Per known user: event counts, active days and a segment by the first matching rule."""
    known = events.where(F.col("user_id").isNotNull())
    stats = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_distinct(utc_date(F.col("event_time"))).alias("active_days"),
        F.coalesce(F.bool_or(F.col("device") == "bot"), F.lit(False)).alias("_bot"),
    )
    segment = (
        F.when((F.col("events") >= heavy) | F.col("_bot"), "automated")
        .when(F.col("purchases") >= 1, "buyer")
        .when(F.col("events") >= engaged, "engaged")
        .otherwise("casual")
    )
    return stats.select("user_id", "events", "purchases", "active_days", segment.alias("segment"))


def approx_daily_visitors(events: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct events and distinct visitors per UTC day and page.

    A visitor is the user id, or the session id for anonymous events.
    ``method="exact"`` (default) counts visitors with Spark's two-phase
    distinct aggregation: partial aggregation first removes repeats inside
    each task, so a hot page shuffles one row per distinct visitor and task.
    This meets any per-row error bound, including for groups of a handful of
    visitors, where a HyperLogLog register collision alone is a 25% error.
    ``method="sketch"`` uses HyperLogLog++ (``approx_count_distinct``), whose
    fixed-size, mergeable sketch is cheaper for very large groups but only
    bounds the error statistically.
    """
    visitor = F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))).otherwise(F.concat(F.lit("s:"), F.col("session_id")))
    if method == "exact":
        visitors = F.count_distinct(visitor)
    elif method == "sketch":
        visitors = F.approx_count_distinct(visitor, rsd)
    else:
        raise ValueError(f"method must be 'exact' or 'sketch', not {method!r}")
    return events.groupBy(utc_date(F.col("event_time")).alias("day"), "page_url").agg(
        F.count_distinct("event_id").alias("events"),
        visitors.alias("visitors"),
    )


def late_arrival_report(events: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per UTC day of event time: rows, late rows, largest lag and redelivered copies."""
    lag = ((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("bigint")
    # First arrival per event id as an aggregate joined back (not a window), so
    # an id with very many copies is combined map-side and its join can be split.
    first_seen = events.groupBy("event_id").agg(F.min("received_at").alias("first_seen"))
    rows = events.join(first_seen, "event_id").select("event_time", lag.alias("lag"), (F.col("received_at") > F.col("first_seen")).alias("redelivered"))
    return rows.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > late_after_s).alias("late_rows"),
        F.max("lag").alias("max_lag_s"),
        F.count_if("redelivered").alias("redelivered"),
    )
