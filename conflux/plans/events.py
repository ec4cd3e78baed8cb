"""Clickstream jobs over landed web events and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.operators import events as ops
from conflux.plans.paths import table_path
from conflux.publish import replace_table
from conflux.session import materialize, new_output_dir
from conflux.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events").select(*ops.EVENT_COLUMNS)


def dedup_enrich_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Redelivered copies removed, member country attached; written as the clean events table."""
    clean = ops.enrich_events(ops.dedup_events(_events(spark, root)), read_table(spark, root, "members"))
    path = target or table_path(spark, root, "clean_events")
    replace_table(clean, path)
    return spark.read.schema(ops.ENRICHED_SCHEMA).parquet(path)


def event_metrics_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views, link clicks and users per page over deduplicated events."""
    return ops.event_metrics_by_window(ops.dedup_events(_events(spark, root)))


def segment_users(spark: SparkSession, root: str, heavy: int = 1000, engaged: int = 20) -> DataFrame:
    """A segment per known user from deduplicated event counts."""
    return ops.segment_users(ops.dedup_events(_events(spark, root)), heavy, engaged)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors and exact distinct events per day and page."""
    return ops.approx_daily_visitors(_events(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late events land per day, redeliveries included."""
    return ops.late_arrival_report(_events(spark, root))


def link_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, visitors and credited purchases per day, tracked link and member country."""
    clean = ops.enrich_events(ops.dedup_events(_events(spark, root)), read_table(spark, root, "members"))
    used = clean.where("event_type IN ('link_click', 'purchase')").select("event_id", "user_id", "event_type", "link_url", "event_time", "member_country")
    return ops.link_conversions(materialize(used, new_output_dir(spark, "clicks_and_purchases")))
