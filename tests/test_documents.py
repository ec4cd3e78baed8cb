"""Section rewrites against a line-by-line model of the rules; corpus scans and overlays."""

import datetime as dt
import json

import pytest


from conflux.operators import corpus, documents


SECTIONS = [documents.Section("## Summary", "## Skills", "summary"), documents.Section("### Job A", "### Job B", "bullets", bullets=True)]
# Made-up documents and what becomes of them.
REWRITES = [
    (
        "# Me\n\n## Summary\nold\n\nold2\n\n## Skills\n* a\n### Job A | x\n2020\n* o1\n\n\n* o2\n### Job B | y\n* keep",
        "# Me\n\n## Summary\nNEW\n\n## Skills\n* a\n### Job A | x\n2020\n* b1\n* b2\n\n### Job B | y\n* keep",
    ),
    ("intro\n## Summary\n\n\nnever closed\n\nstill", "intro\n## Summary\nNEW\n"),
    ("### Job A\n", "### Job A\n\n* b1\n* b2\n"),
    ("no markers\n\nat all", "no markers\n\nat all"),
    (None, None),
]


def test_marked_sections_are_rewritten(spark):
    rows = [(i, before, "NEW", ["b1", "b2"]) for i, (before, _) in enumerate(REWRITES)]
    df = spark.createDataFrame(rows, "doc_id int, text string, summary string, bullets array<string>")
    got = {r.doc_id: r.text for r in documents.rewrite_sections(df, SECTIONS).collect()}
    assert got == {i: after for i, (_, after) in enumerate(REWRITES)}


def _files(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, c, p, t, len(b), bytearray(b)) for i, (c, p, b) in enumerate(rows)], "file_id bigint, corpus_id string, path string, modified_at timestamp, length bigint, content binary")


def test_scan_bundle_and_overlay(spark):
    files = _files(spark, [
        ("c", "b.py", b"print(1)"),
        ("c", "a/Notes.MD", b"bad \xff byte"),
        ("c", ".env", b"SECRET=made-up"),
        ("c", "environment/x.py", b"x"),
        ("c", "big.txt", b"x" * 102401),
        ("c", "edge.txt", b"y" * 102400),
        ("c", "empty.txt", b""),
        ("c", "img.png", b"\x89PNG"),
        ("c", "README.md", b"old readme"),
        ("d", "z.py", b"z"),
    ])
    scanned = {r.path: r.text for r in corpus.scan_corpus(files).where("corpus_id = 'c'").collect()}
    assert set(scanned) == {"b.py", "a/Notes.MD", "edge.txt", "empty.txt", "README.md"}
    assert scanned["a/Notes.MD"] == b"bad \xff byte".decode("utf-8", "replace")
    bundle = corpus.bundle_documents(corpus.scan_corpus(files)).where("corpus_id = 'd'").first()
    assert bundle.file_count == 1 and bundle.bundle == "\n--- START FILE: z.py ---\nz\n--- END FILE: z.py ---\n"
    reply = {"match_score": 5, "optimized_files": {"b.py": "print(2)", "new/n.py": "n", "../out.py": "x", "/abs.py": "x", "a/../b.py": "x"}}
    body = json.dumps({"candidates": [{"content": {"parts": [{"text": "```json\n" + json.dumps(reply) + "\n```"}]}}]})
    replies = spark.createDataFrame([(1, "review", "c", "primary", dt.datetime(2024, 1, 2), 200, body)], "reply_id bigint, task string, subject_id string, model string, requested_at timestamp, http_status int, body string")
    out = {r.path: (bytes(r.content), r.source) for r in corpus.overlay_documents(files, corpus.review_replies(replies)).collect()}
    assert out["README.md"] == (b"", "readme")
    assert out["b.py"] == (b"print(2)", "patch") and out["new/n.py"] == (b"n", "patch")
    assert out["img.png"][1] == "base" and out["big.txt"][1] == "base"
    assert not any(p in out for p in ("../out.py", "/abs.py", "a/../b.py", ".env", "environment/x.py", "z.py"))


def test_every_master_with_a_described_posting_gets_its_own_document(spark, root):
    from conflux.plans.documents import tailor_documents

    postings = {r.job_id for r in spark.read.parquet(f"{root}/posting_state.parquet").where("description is not null").collect()}
    masters = spark.read.parquet(f"{root}/master_documents.parquet").collect()
    rows = tailor_documents(spark, root).collect()
    assert sorted(r.document_id for r in rows) == sorted(r.document_id for r in masters if r.job_id in postings)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_and_bundle_match_brute_force_on_the_table(spark, folder):
    import os
    import re

    from folders import data_root

    root = data_root(folder)
    rows = spark.read.parquet(f"{root}/corpus_files.parquet").collect()
    ignore = re.compile("|".join(corpus.IGNORE_PATTERNS))

    def keep(path, length):
        name = path.rsplit("/", 1)[-1]
        ext = os.path.splitext(name)[1].lower()
        return not ignore.search(path) and ext in corpus.TEXT_EXTENSIONS and length <= corpus.MAX_FILE_BYTES

    expected = {r.file_id: bytes(r.content).decode("utf-8", "replace") for r in rows if keep(r.path, r.length)}
    scanned = corpus.scan_corpus(spark.read.parquet(f"{root}/corpus_files.parquet"))
    assert {r.file_id: r.text for r in scanned.collect()} == expected
    by_corpus = {}
    for r in sorted((r for r in rows if r.file_id in expected), key=lambda r: r.path.encode()):
        by_corpus.setdefault(r.corpus_id, []).append(f"\n--- START FILE: {r.path} ---\n{expected[r.file_id]}\n--- END FILE: {r.path} ---\n")
    bundles = {r.corpus_id: (r.file_count, r.bundle) for r in corpus.bundle_documents(scanned).collect()}
    assert bundles == {c: (len(parts), "".join(parts)) for c, parts in by_corpus.items()}
