"""Scalar helpers: Python-like strip and title case, numeric coercion, posting ids in links, slugs."""

from pyspark.sql import functions as F
from conflux.functions.text import clean_key, strip_ws, title_case
from conflux.operators.documents import hyphen_slug, underscore_slug
from conflux.operators.postings import clean_link, job_id_from


def _one(spark, col, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_strip_and_clean_key_match_python(spark):
    values = [" Man City ", "\tA\n", " x　", "", None, "  ", "a b"]
    assert _one(spark, strip_ws, values) == [None if v is None else v.strip() for v in values]
    assert _one(spark, clean_key, values) == [None if v is None else v.strip().lower() for v in values]


def test_title_case_matches_python_title(spark):
    values = ["st. mary's a-b 1st", "manchester city", "", "élan-vital", "x2y", None]
    assert _one(spark, title_case, values) == [None if v is None else v.title() for v in values]


def test_posting_ids_from_every_link_shape(spark):
    links = [
        "https://jobs.board.test/jobs/view/data-engineer-at-acme-3700000001?refId=x",
        "https://jobs.board.test/jobs/view/3700000001/",
        "https://jobs.board.test/jobs/view/3700000001",
        "https://jobs.board.test/jobs/search/?currentJobId=3700000001&geoId=1",
        "https://jobs.board.test/jobs/search/?keywords=data",
        "https://jobs.board.test/jobs/view/web3-dev-12345",
    ]
    ids = _one(spark, job_id_from, links)
    assert ids == ["3700000001", "3700000001", "3700000001", "3700000001", None, "3"]
    # The clean link drops the query, which hides a currentJobId parameter.
    assert _one(spark, lambda c: job_id_from(clean_link(c)), links[3:4]) == [None]


def test_slugs(spark):
    names = ["Helio & Partners", "  Ołówek Data--42 ", "a__b"]
    assert _one(spark, underscore_slug, names) == ["helio___partners", "__ołówek_data__42_", "a__b"]
    assert _one(spark, hyphen_slug, names) == ["helio-partners", "o-wek-data-42", "a-b"]
