"""Near duplicates, repeated passages and vector search against brute force."""

import random
from hashlib import sha256

import numpy as np
import pytest

from conflux.llm import near_duplicates, repeated_spans, vector_search


def _prose(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho".split()) + str(rng.randrange(30)) for _ in range(n))


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _components(values, width, percent):
    sets = []
    for v in values:
        words = (v or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return sets, label


@pytest.mark.parametrize("block", [256, 7])
def test_components_equal_all_pairs(texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    rng = random.Random(3)
    values = [None, "", " \n", "One two", "one TWO", "one", "É x y z"]
    for _ in range(12):
        base = _prose(rng, rng.choice([4, 9, 40, 150]))
        values += [base] + [_edited(rng, base, rng.randrange(6)) for _ in range(rng.randrange(12))]
    sets, label = _components(values, 3, 85)
    rows = near_duplicates.near_duplicate_groups(texts(*values), width=3, percent=85).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)


def test_rows_without_id_are_kept_and_empty_tables_stay_empty(spark, texts):
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(1, 1, True), (1, 1, True)]
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_duplicates.near_duplicate_groups(texts("x").limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_bytes_equal_brute_force(texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    rng, width = random.Random(5), 40
    passages = [_prose(rng, 12), "é" * 30, "ab" * 40]
    values = [None, "", "short", passages[2]]
    for _ in range(30):
        values.append(" ".join(_prose(rng, rng.randrange(8)) + (p[rng.randrange(9) :] if rng.random() < 0.5 else "") for p in passages))
    values += [values[6], values[6][5:]]
    data = [(v or "").encode() for v in values]
    places = {}
    for i, d in enumerate(data):
        for s in range(len(d) - width + 1):
            places.setdefault(d[s : s + width], []).append((i, s))
    gone = [np.zeros(len(d) + 2, bool) for d in data]
    for found in places.values():
        for i, s in found if len(found) > 1 else []:
            gone[i][s + 1 : s + width + 1] = True
    rows = repeated_spans.repeated_text_report(texts(*values), width).collect()
    assert len(rows) == len(values)
    for r in rows:
        mask = gone[r.doc_id]
        kept = bytes(np.frombuffer(data[r.doc_id], np.uint8)[~mask[1:-1]])
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data[r.doc_id]), mask.sum(), (np.diff(mask.astype(int)) == 1).sum())
        assert r.kept_sha256 == sha256(kept).hexdigest()


def test_cleaned_rows_keep_their_columns(texts):
    shared = "x" + "".join(map(chr, range(97, 123))) * 3
    rows = {r.doc_id: r for r in repeated_spans.without_repeated_text(texts(f"one {shared}", f"two {shared}", None), 40).collect()}
    assert rows[0].asDict() == {"doc_id": 0, "text": "one" if rows[0].text == "one" else "one ", "start": 0}
    assert rows[2].text == ""


@pytest.mark.parametrize("bucket", [4096, 16])
def test_best_products_equal_all_products(spark, monkeypatch, bucket):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", bucket)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)) * rng.choice([0.1, 1, 3], size=(300, 1))
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (400, [None] * 8), (500, [float("nan")] * 8), (600, [float("inf")] * 8), rows[7]]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=10, k=5).collect()
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float))
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == [(n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert len(found) == 150


def test_large_components_give_exact_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-2.5e6, 2.5e6), *(rng.uniform(-9, 9) for _ in range(3))]) for i in range(60)] + [(60, [1e300, 0.0, 0.0, 0.0])]
    found = vector_search.top_inner_products(spark.createDataFrame(rows[:60], "vec_id long, embedding array<double>"), every=10, k=3).collect()
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows[:60]}
    for query in range(0, 60, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:3]
        assert sorted((r["rank"], r.vec_id, -r.score) for r in found if r.query_id == query) == [(n + 1, i, s) for n, (s, i) in enumerate(scores)]
    assert vector_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10, k=3).count() == 21


def test_passages_of_four_hundred_bytes_go_and_shorter_ones_stay(texts):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz "
    passages = ["".join(rng.choice(letters) for _ in range(n)) for n in (399, 400, 401, 700)]
    values = [f"{i}A{p}B{i}" for i, p in enumerate(passages)] + [f"{i}C{p}D{i}" for i, p in enumerate(passages)] + ["a page of its own " * 3]
    rows = {r.doc_id: r for r in repeated_spans.repeated_text_report(texts(*values), 400).collect()}
    for i, value in enumerate(values):
        removed = (0, 400, 401, 700)[i % 4] if i < 8 else 0
        kept = value if not removed else value.replace(passages[i % 4], "")
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].kept_sha256) == (len(value), removed, sha256(kept.encode()).hexdigest())
