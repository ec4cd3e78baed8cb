"""Crawled pages as a stream into the posting state.

Each micro-batch of landed pages yields cards and detail texts; a posting never
seen before is stored once a card and a description of it are known, in whichever
order they arrive. Batches write what is new only, into runs that are merged now
and then, and look up earlier rows of the postings they touch.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.picks import first_per_key
from conflux.functions.runs import LatestRows, SortedRuns
from conflux.operators import postings as ops
from conflux.session import materialize, new_output_dir

PAGE_SCHEMA = (
    "page_id bigint, crawl_id bigint, kind string, term string, page_no int, url string, "
    "fetched_at timestamp, http_status int, html string"
)
CARD_SCHEMA = "job_id string, title string, company string, link string, page_fetched_at timestamp, page_id bigint, card_pos int"
DETAIL_SCHEMA = "job_id string, page_id bigint, fetched_at timestamp, description string"
ENDED_SCHEMA = "crawl_id bigint, term string, first_bad int"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _matching(runs: list[DataFrame], keys: DataFrame, key: str) -> DataFrame:
    """The rows of all runs whose key is among ``keys``; the runs stay where they are."""
    return reduce(DataFrame.union, [run.join(keys, key, "left_semi") for run in runs])


class PostingStreamStore:
    """Tables of one posting stream under ``base_dir``: state, cards, descriptions and ended searches."""

    def __init__(self, spark: SparkSession, base_dir: str, buckets: int = 8):
        self.spark = spark
        self.state = LatestRows(spark, os.path.join(base_dir, "state"), ops.STATE_SCHEMA, "job_id", buckets)
        self.cards = SortedRuns(spark, os.path.join(base_dir, "cards"), CARD_SCHEMA, "job_id", buckets)
        self.details = SortedRuns(spark, os.path.join(base_dir, "details"), DETAIL_SCHEMA, "job_id", buckets)
        self.ended = SortedRuns(spark, os.path.join(base_dir, "ended"), ENDED_SCHEMA, "crawl_id", buckets)
        self.checkpoint = os.path.join(base_dir, "checkpoint")

    def initialise(self, initial_state: DataFrame) -> None:
        """Store the prior state ahead of all batches, unless the store already exists."""
        if not self.state.names:
            self.state.put(initial_state.select(*ops.STATE_COLUMNS), 0)

    def process(self, pages: DataFrame, batch_id: int) -> None:
        """Fold one batch of pages into the store."""
        number = batch_id + 1  # the prior state comes first
        for table in (self.cards, self.details, self.ended):
            table.merge(number)
        texts = ops.extract_main_text(pages).where(F.col("job_id").isNotNull())
        new_texts = self.details.add(texts.select(*_names(DETAIL_SCHEMA)), number)

        # A bad page also ends its search for the pages that later batches bring.
        self.ended.add(ops.first_bad_pages(pages), number)
        crawls = pages.select("crawl_id").distinct()
        first_bad = _matching(self.ended.before(number + 1), crawls, "crawl_id").groupBy("crawl_id", "term").agg(F.min("first_bad").alias("first_bad"))

        cards = ops.extract_cards(pages, ops.usable_search_pages(pages, first_bad=first_bad))
        complete = cards.where("title IS NOT NULL AND company IS NOT NULL AND link IS NOT NULL")
        times = pages.select("page_id", F.col("fetched_at").alias("page_fetched_at"))
        new_cards = self.cards.add(complete.join(times, "page_id").select(*_names(CARD_SCHEMA)), number)

        touched = new_texts.select("job_id").union(new_cards.select("job_id")).distinct()
        unknown = reduce(lambda ids, run: ids.join(run, "job_id", "left_anti"), self.state.before(number), touched)
        unknown = materialize(unknown, new_output_dir(self.spark, "touched_postings"))
        found = ops.latest_descriptions(_matching(self.details.before(number + 1), unknown, "job_id"))
        described = _matching(self.cards.before(number + 1), unknown, "job_id").join(found.where(F.length("description") > 0).select("job_id", "description"), "job_id")
        stored = first_per_key(described, ["job_id"], ["page_fetched_at", "page_id", "card_pos"])
        at = pages.agg(F.max("fetched_at")).first()[0]
        nothing = self.spark.createDataFrame([], ops.STATE_SCHEMA)
        self.state.put(ops.upsert_postings(nothing, stored, at), number)


def stream_postings_ingest(spark: SparkSession, landing_dir: str, initial_state: DataFrame, base_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Ingest landed crawl pages as a stream into the posting state; return the latest state.

    Progress is checkpointed; rerunning with the same ``base_dir`` resumes
    after the last committed batch.
    """
    store = PostingStreamStore(spark, base_dir)
    store.initialise(initial_state)
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pages = reader.parquet(landing_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        store.process(batch.persist(), batch_id)
        batch.unpersist()

    query = pages.writeStream.foreachBatch(fold).option("checkpointLocation", store.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return store.state.read()
