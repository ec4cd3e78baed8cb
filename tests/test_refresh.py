"""The end-to-end posting refresh: resumable, and the seed fallback when nothing is new."""

import datetime as dt

from folders import data_root
from pyspark.sql import functions as F

from conflux.operators import postings as ops
from conflux.plans import postings


def test_refresh_rerun_gives_the_same_state(spark, tmp_path):
    run_dir = str(tmp_path / "run")
    first = postings.postings_refresh(spark, data_root(), run_dir=run_dir)
    again = postings.postings_refresh(spark, data_root(), run_dir=run_dir)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    prior = spark.read.parquet(f"{data_root()}/posting_state.parquet")
    # Every prior posting survives; scored postings were routed, none is left 'scored'.
    assert prior.join(first, "job_id", "left_anti").count() == 0
    assert first.where(F.col("status") == "scored").count() == 0
    assert first.select("job_id").distinct().count() == first.count()


def test_seeds_load_only_when_nothing_is_new(spark):
    t = dt.datetime(2024, 1, 1)
    state = spark.createDataFrame([("1", "T", "C", "l", "d", None, None, None, None, "scraped", t, t)], ops.STATE_SCHEMA)
    cols = "job_id string, title string, company string, link string, description string"
    seeds = spark.createDataFrame([("1", "T", "C", "l", "d"), ("2", "S", "C", "l2", "seed text")], cols)
    nothing = spark.createDataFrame([], cols)
    loaded = ops.fallback_if_empty(nothing, seeds, state).collect()
    assert [(r.job_id, r.origin) for r in loaded] == [("2", "seed")]
    new = spark.createDataFrame([("3", "N", "C", "l3", "new text")], cols)
    assert [(r.job_id, r.origin) for r in ops.fallback_if_empty(new, seeds, state).collect()] == [("3", "crawl")]
