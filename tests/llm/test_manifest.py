"""Roots and witnesses against a tree that is built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from conflux.llm.manifest import folded, row_digest, with_witnesses, witness_digest


def digest(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def tree(nodes):
    """The root, and for every leaf its siblings from the lowest level up."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    siblings[leaf] += [nodes[other] for other in run if other != node]
        nodes = [digest([nodes[i] for i in run]) for run in runs]
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_witnesses_match_a_tree_in_memory(spark, levels):
    languages = {None: 1, "": 9, "de": 64, "en": 150, "é": 8}
    rows = [(i, lang) for lang, number in languages.items() for i in range(number)]
    table = spark.createDataFrame([(i, lang, "x") for i, lang in rows], "doc_id long, lang string, place string")
    leaves = table.repartition(3).withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang")))
    columns = ["lang", "doc_id", "place", "leaf", "subroot", "root", witness_digest(F.col("witness")), folded(F.col("witness"), F.col("leaf"))]
    got = {row[:2]: row[2:] for row in with_witnesses(leaves, "leaf", "lang", "doc_id", levels=levels).select(*columns).collect()}
    leaf = {(lang, i): sha256(f"{len(str(i))}:{i}{'-' if lang is None else f'{len(lang.encode())}:{lang}'}".encode()).hexdigest() for i, lang in rows}
    trees = {lang: tree([leaf[lang, i] for i in range(number)]) for lang, number in languages.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    for nth, (lang, (subroot, siblings)) in enumerate(trees.items()):
        for i, own in enumerate(siblings):
            assert got[lang, i] == ("x", leaf[lang, i], subroot, root, digest(own + above[nth]), root)


def test_a_changed_leaf_leads_elsewhere(spark):
    table = spark.createDataFrame([(i, "en") for i in range(20)], "doc_id long, lang string").withColumn("leaf", row_digest(F.col("doc_id")))
    changed = folded(F.col("witness"), row_digest(F.col("doc_id") + 1))
    assert with_witnesses(table, "leaf", "lang", "doc_id").where(changed == F.col("root")).count() == 0


def test_single_repeated_and_no_rows(spark):
    one = spark.createDataFrame([(None, None)], "doc_id long, lang string").withColumn("leaf", row_digest(F.col("doc_id")))
    row = with_witnesses(one, "leaf", "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root and row.witness == []
    twice = with_witnesses(one.union(one), "leaf", "lang", "doc_id").collect()
    assert {r.root for r in twice} == {digest([row.leaf, row.leaf])} and len(twice) == 2
    assert with_witnesses(one.limit(0), "leaf", "lang", "doc_id").count() == 0
