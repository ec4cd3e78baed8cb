"""Posting state changes: insert, refresh, queue, score, route; and HTML card parsing."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from conflux.functions import html as H
from conflux.operators import postings as ops

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def _state(spark, rows):
    return spark.createDataFrame(rows, ops.STATE_SCHEMA)


def test_state_flow_insert_queue_score_route(spark):
    state = _state(spark, [("1", "Old", "Acme", "l1", "old text", 7, '["SQL"]', "r", "a", "scored", T0, T0)])
    batch = spark.createDataFrame(
        [("1", "New", "Acme", "l1b", None), ("2", "DE", "Beta", "l2", "python dbt"), ("3", None, "Gamma", "l3", "x")],
        "job_id string, title string, company string, link string, description string",
    )
    merged = {r.job_id: r for r in ops.upsert_postings(state, batch, T1).collect()}
    assert set(merged) == {"1", "2"}
    assert merged["1"].title == "New" and merged["1"].description == "old text" and merged["1"].status == "scored"
    assert merged["1"].match_score == 7 and merged["1"].created_at == T0 and merged["1"].updated_at == T1
    assert merged["2"].status == "scraped" and merged["2"].created_at == T1 and merged["2"].match_score is None
    new_state = spark.createDataFrame(list(merged.values()), ops.STATE_SCHEMA)
    queue = ops.queue(new_state)
    assert [r.job_id for r in queue.collect()] == ["2"]
    scores = spark.createDataFrame([("2", 9, ["Python", "dbt"], "fit", "apply"), ("99", 5, [], "", "")],
                                   "job_id string, match_score int, key_technologies array<string>, fit_reasons string, action_item string")
    scored = {r.job_id: r for r in ops.apply_scores(new_state, scores, T1).collect()}
    assert set(scored) == {"1", "2"}
    assert scored["2"].status == "scored" and scored["2"].key_technologies == '["Python","dbt"]'
    assert ops.queue(spark.createDataFrame(list(scored.values()), ops.STATE_SCHEMA)).count() == 0
    routed = {r.job_id: r.status for r in ops.route_by_threshold(spark.createDataFrame(list(scored.values()), ops.STATE_SCHEMA), T1, 8, False).collect()}
    assert routed == {"1": "skipped", "2": "notified_console"}


def test_tag_column_parsing(spark):
    rows = [("a", '["x", "y"]'), ("b", "not json"), ("c", "[1, 2]"), ("d", None), ("e", ""), ("f", "[]"), ("g", '{"a": 1}')]
    df = spark.createDataFrame([(k, None, None, None, None, None, v, None, None, "scraped", T0, T0) for k, v in rows], ops.STATE_SCHEMA)
    out = {r.job_id: r for r in ops.parse_tag_column(df).collect()}
    assert out["a"].tags == ["x", "y"] and out["a"].tags_valid
    assert out["f"].tags == []
    for k in "bcdeg":
        assert out[k].tags is None and not out[k].tags_valid
    # Exporting the parsed tags back to text and parsing again gives the same arrays.
    exported = ops.parse_tag_column(df).where("tags_valid").select("job_id", F.to_json("tags").alias("key_technologies"))
    back = df.drop("key_technologies").join(exported, "job_id").select(*ops.STATE_COLUMNS)
    assert {r.job_id: r.tags for r in ops.parse_tag_column(back).collect()} == {"a": ["x", "y"], "f": []}


# A made-up search page: a navigation item, a full card with entities, a card with only a title link,
# and a card without any link.
PAGE = """<html><head><script>var x = "<li>";</script></head><body><ul>
<li class="nav">Home</li>
<li><div><a class="base-card__full-link  other" href="https://j.test/jobs/view/a-b-77?x=1&amp;y=2">t</a>
<h3 class="base-search-card__title"> Data &amp; Analytics Engineer </h3>
<h4 class="base-search-card__subtitle"><a class="hidden-nested-link">Acme</a></h4>
<span class="job-search-card__location">Haifa</span></div></li>
<li><a class="base-search-card__title-link" href="https://j.test/jobs/search/?currentJobId=88">t</a></li>
<li><h3 class="base-search-card__title">No link</h3></li>
</ul></body></html>"""


def test_cards_follow_selectors_and_defaults():
    cards = H.cards(PAGE)
    assert [c["card_pos"] for c in cards] == [0, 1, 2, 3]
    assert cards[0]["href"] is None
    assert cards[1] == {"card_pos": 1, "href": "https://j.test/jobs/view/a-b-77?x=1&y=2", "title": "Data & Analytics Engineer", "company": "Acme", "location": "Haifa"}
    assert cards[2]["title"] == "Unknown Title" and cards[2]["company"] == "Unknown Company" and cards[2]["location"] == "Israel"
    assert cards[3]["href"] is None


def test_main_text_prefers_description_blocks():
    page = '<html><body><h1>T</h1><!-- note --><section class="description">S</section><div class="description__text x"><p>a</p>\n<style>.a{}</style><p>b &lt; c</p></div></body></html>'
    assert H.main_text(page) == "a\n\n\nb < c"
    assert H.main_text('<html><body><div class="show-more-less-html__markup"></div></body></html>') == ""
    assert H.main_text("<p>only</p><script>x</script>") == "only"


def test_extract_cards_keeps_only_cards_with_ids(spark):
    pages = spark.createDataFrame([(1, 1, "search", "t", 0, "u", T0, 200, PAGE)], "page_id bigint, crawl_id bigint, kind string, term string, page_no int, url string, fetched_at timestamp, http_status int, html string")
    cards = ops.extract_cards(pages, ops.usable_search_pages(pages)).collect()
    assert [(c.card_pos, c.job_id, c.link) for c in cards] == [(1, "77", "https://j.test/jobs/view/a-b-77")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attach_and_upsert_match_brute_force(spark, folder):
    from folders import data_root

    root = data_root(folder)
    pages = spark.read.parquet(f"{root}/crawl_pages.parquet")
    state = spark.read.parquet(f"{root}/posting_state.parquet").select(*ops.STATE_COLUMNS)
    cards = ops.extract_cards(pages, ops.usable_search_pages(pages))
    texts = ops.extract_main_text(pages)
    c = cards.toPandas().merge(pages.select("page_id", "fetched_at").toPandas(), on="page_id")
    t = texts.toPandas()
    latest = t.dropna(subset=["job_id"]).sort_values(["fetched_at", "page_id"]).groupby("job_id").tail(1)
    desc = dict(zip(latest["job_id"], latest["description"]))
    c["description"] = c["job_id"].map(desc)
    c = c[c["description"].fillna("").str.len() > 0].sort_values(["fetched_at", "page_id", "card_pos"])
    first = c.groupby("job_id").head(1)
    known = {r.job_id for r in state.select("job_id").collect()}
    new_only = first[~first["job_id"].isin(known)]
    got = {r.job_id: (r.title, r.company, r.link, r.description) for r in ops.attach_details(ops.new_cards(cards, state), pages, texts).collect()}
    assert got == {r.job_id: (r.title, r.company, r.link, r.description) for r in new_only.itertuples()}

    merged = {r.job_id: r for r in ops.upsert_postings(state, ops.attach_details(cards, pages, texts), T1).collect()}
    before = {r.job_id: r for r in state.collect()}
    batch = {r.job_id: r for r in first.itertuples()}
    assert set(merged) == set(before) | set(batch)
    for job_id, row in merged.items():
        if job_id in batch:
            b = batch[job_id]
            assert (row.title, row.company, row.link, row.description, row.updated_at) == (b.title, b.company, b.link, b.description, T1)
            if job_id in before:
                old = before[job_id]
                assert (row.status, row.match_score, row.created_at) == (old.status, old.match_score, old.created_at)
            else:
                assert row.status == "scraped" and row.created_at == T1
        else:
            assert row == before[job_id]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_urls_match_an_independent_extraction(spark, folder):
    import html
    import re

    from folders import data_root

    pages = spark.read.parquet(f"{data_root(folder)}/crawl_pages.parquet")
    anchor = re.compile(r"<a\s([^>]*)>", re.IGNORECASE | re.DOTALL)
    attr = re.compile(r'([a-zA-Z_:-]+)\s*=\s*(?:"([^"]*)"|\'([^\']*)\')')
    wanted = {"base-card__full-link", "base-search-card__title-link"}
    hrefs = set()
    for r in pages.where("kind = 'search' AND html IS NOT NULL").select("html").collect():
        for m in anchor.finditer(r.html):
            attrs = {k.lower(): (a if a is not None else b) for k, a, b in attr.findall(m.group(1))}
            if set(attrs.get("class", "").split()) & wanted and "href" in attrs:
                hrefs.add(html.unescape(attrs["href"]))

    def job_id(href):
        m = re.search(r"/view/.*?([0-9]+)", href, re.DOTALL) or re.search(r"currentJobId=([0-9]+)", href)
        return m.group(1) if m else None

    got = {r.href: (r.clean_link, r.job_id) for r in ops.key_urls(pages).collect()}
    assert got == {h: (h.split("?", 1)[0], job_id(h)) for h in hrefs}
