"""Fetching over fake in-process transports: retries, failures as rows, paging stops."""

import json

from pyspark.sql import functions as F

from conflux.sources import http


def test_fetch_requests_retries_and_records_failures(spark):
    def flaky(url, params):
        # A made-up transport: one URL is always rate-limited, one raises, one is missing.
        if url.endswith("/ok"):
            return 200, json.dumps({"n": params.get("n")})
        if url.endswith("/limited"):
            return 429, None
        if url.endswith("/boom"):
            raise TimeoutError("made-up timeout")
        return 404, "<html>missing</html>"

    reqs = spark.createDataFrame(
        [("a", "https://api.test/ok", '{"n": 1}'), ("b", "https://api.test/limited", None), ("c", "https://api.test/boom", None), ("d", "https://api.test/x", None)],
        "request_id string, url string, params string",
    )
    rows = http.fetch_requests(reqs, flaky, retries=3, backoff_s=0.0).collect()
    by = {}
    for r in rows:
        by.setdefault(r.request_id, []).append(r)
    assert [(r.attempt, r.http_status) for r in by["a"]] == [(1, 200)] and json.loads(by["a"][0].body) == {"n": 1}
    assert [r.http_status for r in by["b"]] == [429, 429, 429, 429]
    assert len(by["c"]) == 4 and all(r.http_status is None and "TimeoutError" in r.error for r in by["c"])
    assert [(r.attempt, r.http_status) for r in by["d"]] == [(1, 404)]


def test_fetch_pages_stops_at_first_bad_page(spark):
    def pages(url, params):
        # A made-up board: term "a" has two pages of cards then an empty page; "b" fails on its first page.
        if "q=b" in url:
            return 503, None
        start = int(url.split("start=")[1])
        return 200, ("<ul><li>card</li></ul>" if start < 50 else "<ul></ul>")

    terms = spark.createDataFrame([("a",), ("b",), ("a",)], "term string")
    out = http.fetch_pages(terms, pages, "https://board.test/search?q={term}&start={start}", pages_limit=5)
    got = sorted((r.term, r.page_no, r.http_status, r.usable) for r in out.collect())
    assert got == [("a", 0, 200, True), ("a", 1, 200, True), ("a", 2, 200, False), ("b", 0, 503, False)]
    assert out.where(F.col("term") == "a").where("html LIKE '%<li>%'").count() == 2


def test_answers_are_handed_on_before_the_next_requests_are_sent():
    # Made-up answers of 1 MB each: only a few may be held at a time.
    sent = []

    def answers():
        for i in range(20):
            sent.append(i)
            yield str(i), 1, 200, 0, None, "x" * 1_000_000

    seen = []
    for batch in http._in_batches(answers(), http.ATTEMPT_SCHEMA):
        seen += batch.column("request_id").to_pylist()
        assert len(sent) == len(seen) and batch.num_rows <= 4
    assert seen == [str(i) for i in range(20)]
