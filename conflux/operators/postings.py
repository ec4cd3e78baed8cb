"""Job postings: crawled pages to cards and descriptions, and the posting state table.

The state is a keyed table (``job_id``) that changes only through pure
functions ``(state, batch) -> state``; jobs write each new state as a new
snapshot and never overwrite the one they read.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.functions import html as H
from conflux.functions.picks import first_per_key, latest_per_key
from conflux.session import ship_package

STATE_SCHEMA = (
    "job_id string, title string, company string, link string, description string, match_score int, "
    "key_technologies string, fit_reasons string, action_item string, status string, created_at timestamp, updated_at timestamp"
)
STATE_COLUMNS = [c.split()[0] for c in STATE_SCHEMA.split(", ")]

CARD_SCHEMA = "page_id bigint, card_pos int, href string, title string, company string, location string"
TEXT_SCHEMA = "page_id bigint, title string, company string, description string"
HREF_SCHEMA = "page_id bigint, href string"

# Posting ids in links: the first digit run after '/view/', else the digits of a currentJobId parameter.
VIEW_ID = r"(?s)/view/.*?([0-9]+)"
QUERY_ID = r"currentJobId=([0-9]+)"


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def job_id_from(url: Column) -> Column:
    """Posting id of a link, or null."""
    return F.coalesce(_nonempty(F.regexp_extract(url, VIEW_ID, 1)), _nonempty(F.regexp_extract(url, QUERY_ID, 1)))


def clean_link(url: Column) -> Column:
    """The link without its query string."""
    return F.substring_index(url, "?", 1)


def _is_bad() -> Column:
    return F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("html").isNull() | ~F.coalesce(F.col("html").rlike(r"(?i)<li[\s>/]"), F.lit(False))


def first_bad_pages(pages: DataFrame) -> DataFrame:
    """The number of the first failed or empty result page of each (crawl, term) that has one."""
    bad = pages.where((F.col("kind") == "search") & _is_bad())
    return bad.groupBy("crawl_id", "term").agg(F.min("page_no").alias("first_bad"))


def usable_search_pages(pages: DataFrame, pages_limit: int = 3, first_bad: DataFrame | None = None) -> DataFrame:
    """Per (crawl, term), the result pages before the first failed or empty one, below ``pages_limit``.

    Repeated fetches of one page are bad if any copy is bad; otherwise the
    latest copy is kept. Everything is aggregation, so a term with very many
    pages never sorts in one task. ``first_bad`` (see :func:`first_bad_pages`)
    may be given when it takes in pages that arrived earlier.
    """
    search = pages.where(F.col("kind") == "search")
    per_page = search.groupBy("crawl_id", "term", "page_no").agg(
        F.bool_or(_is_bad()).alias("any_bad"),
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"),
    )
    first_bad = first_bad_pages(pages) if first_bad is None else first_bad
    good = per_page.where(~F.col("any_bad") & (F.col("page_no") < pages_limit))
    cond = [good["crawl_id"] == first_bad["crawl_id"], good["term"].eqNullSafe(first_bad["term"])]
    kept = good.join(first_bad, cond, "left").where(first_bad["first_bad"].isNull() | (good["page_no"] < first_bad["first_bad"]))
    return kept.select(good["page_id"], good["crawl_id"], good["term"], good["page_no"])


def _cards_of(batches):
    for pdf in batches:
        rows = [dict(page_id=pid, **card) for pid, html in zip(pdf["page_id"], pdf["html"]) for card in H.cards(html)]
        yield pd.DataFrame(rows, columns=["page_id", "card_pos", "href", "title", "company", "location"])


def _hrefs_of(batches):
    for pdf in batches:
        rows = [(pid, href) for pid, html in zip(pdf["page_id"], pdf["html"]) for href in H.link_hrefs(html)]
        yield pd.DataFrame(rows, columns=["page_id", "href"])


def _texts_of(batches):
    for pdf in batches:
        parsed = [H.detail(h) for h in pdf["html"]]
        yield pd.DataFrame(
            {
                "page_id": pdf["page_id"],
                "title": [p["title"] for p in parsed],
                "company": [p["company"] for p in parsed],
                "description": [p["description"] for p in parsed],
            }
        )


def extract_cards(pages: DataFrame, usable: DataFrame) -> DataFrame:
    """Cards of usable search pages that yield a link and an id.

    Only (page_id, html) crosses into Python; the id and link rules run as
    native expressions afterwards.
    """
    ship_package(pages.sparkSession)
    html = pages.join(usable.select("page_id"), "page_id", "left_semi").select("page_id", "html")
    raw = html.mapInPandas(_cards_of, CARD_SCHEMA)
    link = clean_link(F.col("href"))
    out = raw.where(F.col("href").isNotNull()).select("page_id", "card_pos", job_id_from(link).alias("job_id"), "title", "company", "location", link.alias("link"))
    return out.where(F.col("job_id").isNotNull())


def key_urls(pages: DataFrame) -> DataFrame:
    """Every distinct card-link href of search pages with its clean link and posting id."""
    ship_package(pages.sparkSession)
    html = pages.where((F.col("kind") == "search") & F.col("html").isNotNull()).select("page_id", "html")
    hrefs = html.mapInPandas(_hrefs_of, HREF_SCHEMA).select("href").distinct()
    return hrefs.select("href", clean_link(F.col("href")).alias("clean_link"), job_id_from(F.col("href")).alias("job_id"))


def new_cards(cards: DataFrame, state: DataFrame) -> DataFrame:
    """Cards whose posting id is not in the state in any status."""
    return cards.join(state.select("job_id"), "job_id", "left_anti").select("page_id", "card_pos", "job_id", "title", "company", "link")


def _detail_pages(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    detail = pages.where((F.col("kind") == "detail") & (F.col("http_status") == 200) & F.col("html").isNotNull())
    texts = detail.select("page_id", "html").mapInPandas(_texts_of, TEXT_SCHEMA)
    meta = detail.select("page_id", job_id_from(F.col("url")).alias("job_id"), "fetched_at", clean_link(F.col("url")).alias("link"))
    return meta.join(texts, "page_id")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Description text of each successfully fetched detail page."""
    return _detail_pages(pages).select("page_id", "job_id", "fetched_at", "description")


def detail_postings(pages: DataFrame) -> DataFrame:
    """Postings described by detail pages alone (latest fetch per id, non-empty description)."""
    rows = _detail_pages(pages).where(F.col("job_id").isNotNull() & (F.length("description") > 0))
    latest = latest_per_key(rows.select("job_id", "page_id", "fetched_at", "title", "company", "link", "description"), ["job_id"], ["fetched_at", "page_id"])
    return latest.select("job_id", "title", "company", "link", "description")


def fallback_if_empty(new: DataFrame, seeds: DataFrame, state: DataFrame) -> DataFrame:
    """``new`` when it has rows; otherwise the seed postings not yet in the state.

    The emptiness test reads at most one row. ``origin`` says which set was used.
    """
    cols = ["job_id", "title", "company", "link", "description"]
    if new.limit(1).count() > 0:
        return new.select(*cols, F.lit("crawl").alias("origin"))
    fresh = seeds.join(state.select("job_id"), "job_id", "left_anti")
    return fresh.select(*cols, F.lit("seed").alias("origin"))


def latest_descriptions(texts: DataFrame) -> DataFrame:
    """Per posting id, the description of its latest detail fetch (then larger page id)."""
    return latest_per_key(texts.where(F.col("job_id").isNotNull()).select("job_id", "page_id", "fetched_at", "description"), ["job_id"], ["fetched_at", "page_id"])


def attach_details(cards: DataFrame, pages: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per posting id: its first card (by page fetch time, page, position) with a description.

    Cards with no detail page, or an empty description, are left out so a
    later run retries them.
    """
    desc = latest_descriptions(texts).select("job_id", "description").where(F.length("description") > 0)
    with_desc = cards.join(desc, "job_id").join(pages.select("page_id", F.col("fetched_at").alias("page_fetched_at")), "page_id")
    first = first_per_key(
        with_desc.select("job_id", "page_fetched_at", "page_id", "card_pos", "title", "company", "link", "description"),
        ["job_id"],
        ["page_fetched_at", "page_id", "card_pos"],
    )
    return first.select("job_id", "title", "company", "link", "description")


def upsert_postings(state: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Merge crawled postings into the state: insert new ids, refresh known ones.

    A known id takes the batch's title, company and link, keeps its old
    description when the batch has none, and keeps status, score fields and
    created_at. Rows with a null title, company or link are rejected.
    """
    ts = F.lit(run_ts).cast("timestamp")
    b = batch.where(F.col("title").isNotNull() & F.col("company").isNotNull() & F.col("link").isNotNull()).select(
        "job_id", *[F.col(c).alias(f"b_{c}") for c in ("title", "company", "link", "description")], F.lit(True).alias("in_batch")
    )
    joined = state.join(b, "job_id", "full_outer")
    known = F.col("status").isNotNull()
    hit = F.coalesce(F.col("in_batch"), F.lit(False))

    def pick(c: str) -> Column:
        return F.when(hit, F.col(f"b_{c}")).otherwise(F.col(c))

    return joined.select(
        "job_id",
        pick("title").alias("title"),
        pick("company").alias("company"),
        pick("link").alias("link"),
        F.when(hit, F.coalesce(F.col("b_description"), F.col("description"))).otherwise(F.col("description")).alias("description"),
        "match_score",
        "key_technologies",
        "fit_reasons",
        "action_item",
        F.when(known, F.col("status")).otherwise(F.lit("scraped")).alias("status"),
        F.when(known, F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(hit, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def select_by_status(state: DataFrame, status: str = "scraped") -> DataFrame:
    """Postings waiting in ``status`` (exact, case-sensitive)."""
    return state.where(F.col("status") == F.lit(status))


def lookup_by_key(state: DataFrame, ids: DataFrame) -> DataFrame:
    """Full rows for the requested ids (a one-column ``job_id`` table); repeats give one row."""
    return state.join(ids.select("job_id"), "job_id", "left_semi")


def queue(state: DataFrame) -> DataFrame:
    """The scoring queue: scraped postings with a non-empty description."""
    return state.where((F.col("status") == "scraped") & (F.length("description") > 0))


def parse_tag_column(state: DataFrame) -> DataFrame:
    """``tags``: the JSON-text technology tags as an array of strings, or null when not valid."""
    v = F.try_parse_json("key_technologies")
    ok = F.coalesce(F.schema_of_variant(v).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
    items = F.variant_get(v, "$", "array<string>")
    tags = F.when(ok & ~F.exists(items, F.isnull), items)
    return state.select("job_id", tags.alias("tags"), F.col("key_technologies").alias("tags_raw"), tags.isNotNull().alias("tags_valid"))


def apply_scores(state: DataFrame, scores: DataFrame, run_ts) -> DataFrame:
    """Write scores into matching state rows and mark them scored; unknown ids add nothing."""
    s = scores.select(
        "job_id",
        F.col("match_score").alias("s_score"),
        F.to_json("key_technologies").alias("s_tags"),
        F.col("fit_reasons").alias("s_reasons"),
        F.col("action_item").alias("s_action"),
        F.lit(True).alias("scored_now"),
    )
    j = state.join(s, "job_id", "left")
    hit = F.coalesce(F.col("scored_now"), F.lit(False))
    ts = F.lit(run_ts).cast("timestamp")
    return j.select(
        "job_id", "title", "company", "link", "description",
        F.when(hit, F.col("s_score")).otherwise(F.col("match_score")).alias("match_score"),
        F.when(hit, F.col("s_tags")).otherwise(F.col("key_technologies")).alias("key_technologies"),
        F.when(hit, F.col("s_reasons")).otherwise(F.col("fit_reasons")).alias("fit_reasons"),
        F.when(hit, F.col("s_action")).otherwise(F.col("action_item")).alias("action_item"),
        F.when(hit, F.lit("scored")).otherwise(F.col("status")).alias("status"),
        "created_at",
        F.when(hit, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def route_by_threshold(state: DataFrame, run_ts, threshold: int = 8, sent: bool | DataFrame = False) -> DataFrame:
    """Final status of scored postings: alerted at or above ``threshold``, skipped below.

    ``sent`` is either a flag for all (a sender is configured or not) or a
    receipt table (job_id, sent) from a delivery; an alert not sent becomes
    ``notified_console``.
    """
    ts = F.lit(run_ts).cast("timestamp")
    if isinstance(sent, DataFrame):
        state = state.join(sent.select("job_id", F.col("sent").alias("_sent")), "job_id", "left")
        was_sent = F.coalesce(F.col("_sent"), F.lit(False))
    else:
        was_sent = F.lit(bool(sent))
    scored = F.col("status") == "scored"
    reach = F.coalesce(F.col("match_score") >= threshold, F.lit(False))
    status = F.when(scored & reach & was_sent, "notified").when(scored & reach, "notified_console").when(scored, "skipped").otherwise(F.col("status"))
    out = state.withColumn("updated_at", F.when(scored, ts).otherwise(F.col("updated_at"))).withColumn("status", status)
    return out.select(*STATE_COLUMNS)
