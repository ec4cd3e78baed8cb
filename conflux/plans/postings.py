"""Posting jobs: crawl pages to cards, the posting state, scores and alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators import postings as ops
from conflux.operators import scoring
from conflux.plans.paths import table_path
from conflux.publish import replace_table
from conflux.session import new_output_dir
from conflux.sources.tables import read_if_exists, read_table

RECEIPT_SCHEMA = "job_id string, sent boolean, channel string"

PAGE_COLUMNS = ["page_id", "crawl_id", "kind", "term", "page_no", "url", "fetched_at", "http_status", "html"]


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_pages").select(*PAGE_COLUMNS)


def _state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posting_state").select(*ops.STATE_COLUMNS)


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")


def latest_time(df: DataFrame, column: str):
    """Default run time of a job: the latest time in its input, so reruns give the same rows."""
    return df.agg(F.max(column)).first()[0]


def usable_search_pages(spark: SparkSession, root: str, pages_limit: int = 3) -> DataFrame:
    """Search result pages fetched before the first failed or empty page of their term."""
    return ops.usable_search_pages(_pages(spark, root), pages_limit)


def _cards(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root)
    return ops.extract_cards(pages, ops.usable_search_pages(pages))


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """Job cards of usable search pages."""
    return _cards(spark, root)


def key_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every card link with its clean link and posting id."""
    return ops.key_urls(_pages(spark, root))


def new_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose posting is not yet in the state."""
    return ops.new_cards(_cards(spark, root), _state(spark, root))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Description text of each fetched detail page."""
    return ops.extract_main_text(_pages(spark, root))


def _attach(spark: SparkSession, root: str, only_new: bool) -> DataFrame:
    pages = _pages(spark, root)
    cards = ops.extract_cards(pages, ops.usable_search_pages(pages))
    if only_new:
        cards = ops.new_cards(cards, _state(spark, root))
    return ops.attach_details(cards, pages, ops.extract_main_text(pages))


def attach_details(spark: SparkSession, root: str) -> DataFrame:
    """New postings with their descriptions; postings without one wait for a later run."""
    return _attach(spark, root, only_new=True)


def upsert_postings(spark: SparkSession, root: str, run_ts=None, target: str | None = None) -> DataFrame:
    """The crawl merged into the posting state, written as a new snapshot and read back."""
    pages = _pages(spark, root)
    ts = run_ts if run_ts is not None else latest_time(pages, "fetched_at")
    state = ops.upsert_postings(_state(spark, root), _attach(spark, root, only_new=False), ts)
    path = target or table_path(spark, root, "posting_state_upserted")
    replace_table(state, path)
    return spark.read.schema(ops.STATE_SCHEMA).parquet(path)


def select_by_status(spark: SparkSession, root: str, status: str = "scraped") -> DataFrame:
    """Postings waiting in ``status``."""
    return ops.select_by_status(_state(spark, root), status)


def lookup_by_key(spark: SparkSession, root: str, ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Full posting rows for requested ids; by default, every posting id met in the crawl's cards."""
    if ids is None:
        ids = _cards(spark, root).select("job_id")
    elif isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "job_id string")
    return ops.lookup_by_key(_state(spark, root), ids)


def score_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based scores of the queued postings."""
    return scoring.score_rules(ops.queue(_state(spark, root)))


def parse_model_replies(spark: SparkSession, root: str) -> DataFrame:
    """Structured scoring replies with a validity flag."""
    return scoring.parse_model_replies(_replies(spark, root)).drop("requested_at")


def choose_scores(spark: SparkSession, root: str) -> DataFrame:
    """One valid model score per queued posting that has one."""
    return scoring.choose_scores(ops.queue(_state(spark, root)), scoring.parse_model_replies(_replies(spark, root)))


def model_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Scores of queued postings from the primary model, else the secondary, else the rules."""
    return scoring.model_enrich(ops.queue(_state(spark, root)), scoring.parse_model_replies(_replies(spark, root)))


def apply_scores(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The state with chosen scores written in and those postings moved to scored."""
    replies = _replies(spark, root)
    ts = run_ts if run_ts is not None else latest_time(replies, "requested_at")
    state = _state(spark, root)
    scores = scoring.choose_scores(ops.queue(state), scoring.parse_model_replies(replies))
    return ops.apply_scores(state, scores, ts)


def convert_tag_column(spark: SparkSession, root: str) -> DataFrame:
    """The state's JSON-text tags as an array, with the raw text kept."""
    return ops.parse_tag_column(_state(spark, root))


def route_by_threshold(spark: SparkSession, root: str, threshold: int = 8, run_ts=None, sent: bool = False) -> DataFrame:
    """Final status of scored postings by threshold."""
    state = _state(spark, root)
    ts = run_ts if run_ts is not None else latest_time(state, "updated_at")
    return ops.route_by_threshold(state, ts, threshold, sent).select("job_id", "match_score", "status", "updated_at")


def _alerts(state: DataFrame, threshold: int) -> DataFrame:
    return scoring.format_alerts(state.join(ops.parse_tag_column(state).drop("tags_valid"), "job_id"), threshold)


def format_alerts(spark: SparkSession, root: str, threshold: int = 8) -> DataFrame:
    """HTML and text alerts for scored postings that reach the threshold."""
    return _alerts(_state(spark, root), threshold)


def deliver_alerts(spark: SparkSession, root: str, threshold: int = 8, sender=None, outbox: str | None = None) -> DataFrame:
    """Send due alerts once per posting and keep the receipts in an outbox table; return all receipts.

    Postings already in the outbox are not sent again, so a rerun after a
    stop only sends what is missing.
    """
    path = outbox or table_path(spark, root, "alert_outbox")
    alerts = _alerts(_state(spark, root), threshold)
    done = read_if_exists(spark, path, RECEIPT_SCHEMA)
    if done is not None:
        alerts = alerts.join(done.select("job_id"), "job_id", "left_anti")
    scoring.deliver_alerts(alerts, sender).write.mode("append").parquet(path)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(path)


def stage_counts(spark: SparkSession, root: str, threshold: int = 8) -> DataFrame:
    """Postings ingested, scored and alerted by one refresh run."""
    ingested = attach_details(spark, root).agg(F.count(F.lit(1)).alias("ingested"))
    chosen = choose_scores(spark, root).agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("match_score") >= threshold).alias("alerted"),
    )
    # Both parts are one-row aggregates; stacking them and summing gives one row.
    parts = ingested.unionByName(chosen, allowMissingColumns=True)
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("ingested", "scored", "alerted")])


def detail_postings(pages: DataFrame) -> DataFrame:
    """Postings described by detail pages alone: id, title and company from the page header, link, text."""
    return ops.detail_postings(pages)


def fallback_if_empty(spark: SparkSession, root: str, seeds: DataFrame | None = None) -> DataFrame:
    """The rows a refresh stores: its new postings, or, when there are none, the seeds not yet in the state.

    By default the seeds are the postings described by fetched detail pages.
    """
    pages = _pages(spark, root)
    state = _state(spark, root)
    new = _attach(spark, root, only_new=True)
    seeds = seeds if seeds is not None else ops.detail_postings(pages)
    return ops.fallback_if_empty(new, seeds, state)


def _stage(spark: SparkSession, path: str, schema: str, build) -> DataFrame:
    """Read a committed stage output, or build and publish it first.

    Each stage of a refresh commits its result before the next reads it, so
    a rerun after a stop resumes at the first stage that did not commit, and
    outside calls (model, sender) made by finished stages are not repeated.
    """
    if read_if_exists(spark, path, schema) is None:
        replace_table(build(), path)
    return spark.read.schema(schema).parquet(path)


def postings_refresh(
    spark: SparkSession,
    root: str,
    run_ts=None,
    threshold: int = 8,
    sender=None,
    seeds: DataFrame | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """One refresh: crawl and prior state to the new state, scores and alerts; returns the new state.

    Stages, each committed to ``run_dir`` before the next starts:
    1. ingest: new cards with descriptions (or, with ``seeds`` and no new
       card, the seeds not yet stored) merged into the state as ``scraped``;
    2. score: queued postings take their valid model score and become
       ``scored``; postings without one stay queued;
    3. deliver: due alerts are sent once per posting and receipts kept;
    4. route: scored postings become notified, notified_console or skipped.
    A rerun with the same ``run_dir`` resumes after the last committed stage.
    Without one each call is a new run, so other settings never meet old stages.
    """
    pages = _pages(spark, root)
    prior = _state(spark, root)
    replies = _replies(spark, root)
    ts = run_ts if run_ts is not None else latest_time(pages, "fetched_at")
    base = run_dir or new_output_dir(spark, "postings_refresh")

    def ingest() -> DataFrame:
        new = _attach(spark, root, only_new=True)
        if seeds is not None:
            new = ops.fallback_if_empty(new, seeds, prior).drop("origin")
        return ops.upsert_postings(prior, new, ts)

    ingested = _stage(spark, os.path.join(base, "1_ingested"), ops.STATE_SCHEMA, ingest)

    def score() -> DataFrame:
        chosen = scoring.choose_scores(ops.queue(ingested), scoring.parse_model_replies(replies))
        return ops.apply_scores(ingested, chosen, ts)

    scored = _stage(spark, os.path.join(base, "2_scored"), ops.STATE_SCHEMA, score)
    receipts = _stage(spark, os.path.join(base, "3_receipts"), RECEIPT_SCHEMA, lambda: scoring.deliver_alerts(_alerts(scored, threshold), sender))
    return _stage(spark, os.path.join(base, "4_routed"), ops.STATE_SCHEMA, lambda: ops.route_by_threshold(scored, ts, threshold, receipts))
