"""A search that ended in one micro-batch stays ended in the next."""

from datetime import datetime

from conflux.operators import postings as ops
from conflux.streaming.postings import PAGE_SCHEMA, PostingStreamStore


def test_bad_page_ends_the_search_for_later_batches(spark, tmp_path):
    # Made-up pages: the first result page fails, and the second arrives a batch later with one card.
    card = '<ul><li><a class="base-card__full-link" href="https://jobs.test/jobs/view/77">Engineer</a></li></ul>'
    at = datetime(2024, 1, 1)
    failed = spark.createDataFrame([(1, 5, "search", "spark", 0, "u", at, 503, None)], PAGE_SCHEMA)
    later = spark.createDataFrame([(2, 5, "search", "spark", 1, "u", at, 200, card), (3, 6, "search", "spark", 0, "u", at, 200, card)], PAGE_SCHEMA)
    store = PostingStreamStore(spark, str(tmp_path / "store"))
    store.initialise(spark.createDataFrame([], ops.STATE_SCHEMA))
    store.process(failed, 0)
    store.process(later, 1)
    assert [r.page_id for run in store.cards.before(3) for r in run.collect()] == [3]
    ended = [tuple(r) for run in store.ended.before(3) for r in run.collect()]
    assert ended == [(5, "spark", 0)]


def test_cards_and_descriptions_meet_in_any_order_and_only_new_rows_are_written(spark, tmp_path):
    # Made-up pages: a card and its description arrive in different batches, in both orders.
    at = datetime(2024, 1, 1)

    def search(page, job):
        card = f'<ul><li><a class="base-card__full-link" href="https://jobs.test/jobs/view/{job}">x</a><h3 class="base-search-card__title">Engineer</h3><h4 class="base-search-card__subtitle">Firm</h4></li></ul>'
        return (page, page, "search", "spark", 0, "u", at, 200, card)

    def detail(page, job):
        text = f'<div class="show-more-less-html__markup">Text of {job}</div>'
        return (page, page, "detail", None, None, f"https://jobs.test/jobs/view/{job}", at, 200, text)

    store = PostingStreamStore(spark, str(tmp_path / "store"))
    store.initialise(spark.createDataFrame([(str(i), "T", "C", "l", "d", None, None, None, None, "scored", at, at) for i in range(50)], ops.STATE_SCHEMA))
    sizes = []
    for batch, pages in enumerate([[search(1, 101), detail(2, 102)], [detail(3, 101)], [search(4, 102), search(5, 7), detail(6, 7)]]):
        store.process(spark.createDataFrame(pages, PAGE_SCHEMA), batch)
        sizes.append(spark.table(store.state.names[batch + 1, batch + 1]).count())
    assert sizes == [0, 1, 1]
    state = {r.job_id: (r.description, r.status) for r in store.state.read().collect()}
    assert len(state) == 52 and state["7"] == ("d", "scored")
    assert state["101"] == ("Text of 101", "scraped") and state["102"] == ("Text of 102", "scraped")
