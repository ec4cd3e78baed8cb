"""Trained models by held-out accuracy, rules and personal data by plain Python versions."""

import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np

from conflux.llm import language, personal_data, quality_network, quality_rules, training
from conflux.sources.tables import read_table


def _numeric_gradient(loss, weights, key, index, step=1e-2):
    kept = weights[key][index]
    weights[key][index] = kept + step
    up = loss()
    weights[key][index] = kept - step
    down = loss()
    weights[key][index] = kept
    return (up - down) / (2 * step)


def test_gradients_match_small_changes_of_the_weights():
    rng = np.random.default_rng(0)
    recurrent, labels = language.ByteLanguageModel(["a", "b"]), np.array([0, 1, 1])
    steps = rng.integers(97, 101, (6, 3)).astype(np.uint8)
    convolution, good = quality_network.ByteQualityModel(), np.array([0, 1, 1])
    chunks = rng.integers(97, 101, (3, 20)).astype(np.uint8)
    for model, data, target, keys in (
        (recurrent, steps, labels, [("re_f", (1, 2)), ("re_b", (0, 14)), ("in_f", (98, 3)), ("in_b", (99, 9)), ("out", (2, 1))]),
        (convolution, chunks, good, [("inner", (2, 1)), ("outer", (3,)), ("inner_bias", (0,))]),
    ):
        gradients = model.gradients(data, target)[0]
        for key, index in keys:
            assert abs(gradients[key][index] - _numeric_gradient(lambda: model.gradients(data, target)[1], model.weights, key, index)) < 2e-3


def test_languages_of_held_out_documents(spark, root):
    documents = read_table(spark, root, "documents")
    truth = {r.doc_id: r.lang for r in documents.collect()}
    found = [r for r in language.identify_languages(documents).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(texts):
    model = language.ByteLanguageModel(["en", "fr"])
    rows = {r.doc_id: r for r in language.detect_language(texts(None, "", "12 !?", "word"), model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3 and rows[3].lang_pred in ("en", "fr")
    assert [r.doc_id for r in language.with_known_language(texts(None, "1", "word"), model).collect()] == [2]
    assert language.detect_language(texts("word"), None).first().lang_pred == "und"


def test_quality_of_held_out_documents(spark, root):
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = quality_network.grade_documents(documents, labels).collect()
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]) > 0.95


def test_samples_are_even_and_bounded(spark):
    # 900 texts of one label, a third of them the same row, five of another and some that cannot be used.
    rows = [(i if i % 3 else 0, f"text {i if i % 3 else 0}", "a") for i in range(900)] + [(1000 + i, f"other {i}", "b") for i in range(5)] + [(1, None, "a"), (2, "", "b"), (3, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = training.labelled_sample(table, "lang", 50)
    assert [label for _, label in sample] == ["a"] * 50 + ["b"] * 5 and len(set(sample)) == 55
    assert training.labelled_sample(table.repartition(7), "lang", 50) == sample
    assert training.labelled_sample(table.limit(0), "lang", 50) == []


def test_labels_are_joined_without_the_texts(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 80)], "doc_id long, quality int")
    expected = training.labelled_sample(documents.join(labels, "doc_id"), "quality", 5)
    kind, joined = type(documents), []
    join = kind.join
    monkeypatch.setattr(kind, "join", lambda self, other, *how: joined.append((self.columns, other.columns)) or join(self, other, *how))
    monkeypatch.setattr(quality_network.ByteQualityModel, "fit", lambda self, texts, qualities: list(zip(texts, qualities, strict=True)))
    assert quality_network.train(documents, labels, 5) == expected and len(expected) == 10
    assert [left for left, right in joined if "quality" in right] == [["doc_id", "rank"]]


def test_quality_scores_do_not_depend_on_neighbours():
    model = quality_network.ByteQualityModel()
    values = ["", None, "short", "word " * 100, "x" * 129]
    assert np.allclose(model.score(values), [model.score([v])[0] for v in values], atol=1e-5)


def test_base_counts_equal_plain_python(texts):
    prose = "the cat and the dog sat on the mat in the sun with a hat for the rat"
    values = [None, "", " ", "a b c a b c", "x\nx\n\n \ny\nx ", "Hest " * 60, f"{prose}\n" * 5, "### $$ %|<>", "a\x0bb\x1cc\xa0d"]
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(texts(*values).selectExpr("*", "'en' lang")).collect()}
    for i, value in enumerate(values):
        words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        uses = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if uses[w] > 1 for j in range(3)})
        lines = [x for x in (value or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value or "")), len(lines) - len(set(lines)), repeated)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))


def test_junk_is_told_from_prose(spark, root):
    rows = quality_rules.apply_quality_rules(read_table(spark, root, "documents")).collect()
    truth = {r.doc_id: r.quality for r in read_table(spark, root, "labels").collect()}
    kept = {q: np.mean([r.kept for r in rows if not r.base_failed and truth.get(r.doc_id) == q]) for q in (0, 1)}
    assert kept[1] > 0.99 and kept[0] < 0.2


def test_any_labelled_language_has_common_words(spark):
    # Texts made up of Polish words in random order, and gibberish.
    rng = random.Random(5)
    frequent, others = "i w na z się nie do to że jest".split(), "dom kot pies woda okno lampa droga miasto rzeka las drzewo stół krzesło szkoła książka zegar most ogród".split()
    prose = lambda: " ".join(rng.choice(frequent if rng.random() < 0.5 else others) for _ in range(80))
    gibberish = " ".join("".join(rng.choices("bcdfghjkXQ#1", k=6)) for _ in range(80))
    rows = [(i, prose(), "pl") for i in range(40)] + [(100, prose(), None), (101, gibberish, None), (102, gibberish, "pl"), (103, "", "xx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    words = quality_rules.common_words(documents)
    assert set(frequent) <= set(words["pl"]) and words["xx"] == []
    dropped = {r.doc_id for r in quality_rules.apply_quality_rules(documents).collect() if not r.kept}
    assert dropped == {101, 102, 103}


def test_common_words_are_counted_in_all_texts(spark):
    # Random texts over words that are about equally frequent, so that leaving any texts out changes the ranks.
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    texts = [rng.choices(vocabulary, k=60) for _ in range(3000)]
    rows = [(i, " ".join(words), "en") for i, words in enumerate(texts)] + [(3000 + i, "short text", "en") for i in range(2000)]
    uses = Counter(word for words in texts for word in words)
    found = quality_rules.common_words(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert found == {"en": sorted(uses, key=lambda word: (-uses[word], word))[: quality_rules.COMMON_WORDS]}


def test_rules_on_tables_without_rows_or_languages(spark):
    schema = "doc_id long, text string, lang string"
    assert quality_rules.apply_quality_rules(spark.createDataFrame([], schema)).count() == 0
    prose = " ".join(f"word{i}" for i in range(60))
    rows = quality_rules.apply_quality_rules(spark.createDataFrame([(1, prose, None), (1, prose, None), (2, None, None)], schema)).collect()
    assert sorted((r.doc_id, r.kept) for r in rows) == [(1, True), (1, True), (2, False)]


# Addresses, numbers and keys below are made up for the test.
PRIVATE = [
    "a@b.c@d.e x@y.z_q@w.e",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4 9.9.9",
    "4111 1111 1111 1111 then 4111-1111-1111-1112",
    "+1 (743) 555-3824. +12 +1234567890123456",
    "é😀 a.b+c@x-y.org, 10.0.0.1 and +44 20 7946 0958",
    "@@a@b..c a@b. .@.",
    "4" * 3000,
    "",
    None,
]


def test_strict_spans_equal_plain_patterns(texts):
    def luhn(digits):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    rows = {r.doc_id: r for r in personal_data.find_personal_data(texts(*PRIVATE)).collect()}
    for i, value in enumerate(PRIVATE):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, (p, valid) in patterns.items() for m in re.finditer(p, value or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert rows[i].base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert rows[i].n_email + rows[i].n_ip + rows[i].n_card + rows[i].n_phone == len(spans)
        assert set(spans) <= set(rows[i].spans.split(",") if rows[i].spans else [])


def test_votes_agreeing_with_the_majority_count_more():
    belief = personal_data.estimate_reliabilities([((1, 1, 1, 1), 40), ((1, 1, 1, 0), 10), ((0, 0, 0, 0), 60), ((0, 0, 0, 1), 20)])
    assert belief[1, 1, 1, 0] > 0.9 > 0.1 > belief[0, 0, 0, 1]


def test_redaction_keeps_rows_and_columns(texts):
    rows = {r.doc_id: r for r in personal_data.redact_personal_data(texts("mail a@b.org, now", "clean", None)).collect()}
    assert [rows[i].text for i in range(3)] == ["mail [email], now", "clean", None]
    assert rows[1].start == 1


def test_overlapping_spans_go_as_a_whole(texts):
    # Made-up numbers and addresses.
    rows = personal_data.redact_personal_data(texts("call +1 555 123 4567 4jane@x.com now", "10.0.0.1.bob@x.com", "a@b.org 10.0.0.1")).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == ["call [phone] now", "[ip]", "[email] [ip]"]


def test_redaction_of_texts_full_of_data_takes_seconds(spark):
    # Addresses and numbers made up for the test.
    parts = [f"é{i}@site.test (212) 555-{i % 10000:04}" for i in range(30_000)]
    rows = [(1, " ".join(parts) + " end", 7, "a"), (2, None, 8, "b"), (3, "clean", 9, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, __spans int, `row` string")
    started = time.monotonic()
    found = {r.doc_id: r for r in personal_data.redact_personal_data(documents).collect()}
    assert time.monotonic() - started < 60
    assert found[1].text == "é[email] [phone] " * 30_000 + "end"
    assert found[2] == (2, None, 8, "b") and found[3] == (3, "clean", 9, "c")


def test_long_access_keys_are_found(texts):
    # Made-up keys.
    keys = [sha256(str(i).encode()).hexdigest() * 2 for i in range(20)]
    rows = personal_data.find_personal_data(texts(*[f"key {k} end" for k in keys])).collect()
    assert {r.spans for r in rows} == {"secret:4:132"}
    assert {r.text for r in personal_data.redact_personal_data(texts(*[f"key {k} end" for k in keys])).collect()} == {"key [secret] end"}


def test_a_text_full_of_addresses_takes_seconds(spark):
    # Addresses made up for the test.
    parts = [f"é{i}@site{i % 7}.test" for i in range(100_000)]
    table = spark.createDataFrame([(1, " ".join(parts))], "doc_id long, text string")
    started = time.monotonic()
    row = personal_data.find_personal_data(table).first()
    assert time.monotonic() - started < 60
    place, spans = 0, []
    for part in parts:
        spans.append(f"email:{place + 1}:{place + len(part)}")  # é is no letter of an address
        place += len(part) + 1
    assert row.n_email == 100_000 and row.spans == ",".join(spans)
