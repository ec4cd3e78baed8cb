"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline
from conflux.sources.tables import read_table

# The start of the Universal Declaration of Human Rights in Polish, Finnish, Russian and Greek, and made-up gibberish.
UNLEARNED = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα.",
    "xqv zzkw pfgh jjwq bvxk qqzt wkjx hgfp vvbn zxcq " * 5,
]


def test_only_texts_in_unlearned_languages_go(spark, root):
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(UNLEARNED)], documents.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, documents.unionByName(added), "").collect()}
    assert kept == {r.doc_id for r in documents.collect()}


def test_texts_stay_when_no_language_is_labelled(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, documents, "").collect()] == [1]


def test_one_row_stays_of_repeated_rows(spark):
    text, other = " ".join(f"word{i}" for i in range(60)), " ".join(f"other{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text), (2, other), (2, "a third text"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", text, other, "a third text"])
    cleaned = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert {text, other} <= {r.text for r in cleaned.collect()}


def test_repeated_passages_of_short_words_go_and_phrases_stay(spark):
    passage = " ".join("abcdefghijklmnopqrstuvwxyz"[i * i % 26] for i in range(51))
    phrase = "an ordinary phrase of well over one hundred bytes that two different authors happen to have written alike"
    values = [f"first {passage} one", f"second {passage} two", f"third {phrase}", f"fourth {phrase}", f"fifth {passage[:-2]}"]
    documents = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    rows = sorted(corpus_pipeline.drop_repeated_passages(spark, documents, "").collect())
    assert [r.text for r in rows] == ["first  one", "second  two", *values[2:]]
