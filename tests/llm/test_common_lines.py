"""Common lines against a plain version that holds all documents."""

import pytest

from conflux.llm.common_lines import without_common_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {code: code + 32 for code in range(65, 91)}
FOOTER = "All rights reserved by the makers of this page"
ACCENTS = "É" * 40


def plainly(rows, least):
    """The same from (doc_id, text) rows, in memory."""
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(BLANKS).translate(LOWER), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = line.strip(BLANKS).translate(LOWER)
            last = max(holders[key], key=lambda d: (d is not None, d or 0))
            if len(key) < 40 or len(holders[key]) < least or doc == last:
                kept.append(line)
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_lines_go_from_all_but_the_last_document(spark, batches):
    rows = [(i, f"line of its own {i}\n  {FOOTER.upper() if i % 2 else FOOTER}\r\nend") for i in range(7)]
    rows += [(10 + i, f"{FOOTER}\n{FOOTER}\n{ACCENTS}") for i in range(5)]  # é is not lower-cased, É stays apart
    rows += [(20 + i, ACCENTS.lower()) for i in range(4)]
    rows += [(30, None), (31, ""), (32, "\n\n"), (33, "short\nshort"), (34, "x" * 200_000)]
    rows += [(40, FOOTER), (40, FOOTER), (None, FOOTER), (None, ACCENTS)]
    table = spark.createDataFrame([(*row, "a") for row in rows], "doc_id long, text string, n_lines string")
    got = without_common_lines(table, batches=batches).select("doc_id", "n_lines", "n_dropped", "text")
    assert sorted(map(tuple, got.collect()), key=repr) == plainly(rows, 5)


def test_copies_of_one_document_are_not_many_documents(spark):
    table = spark.createDataFrame([(1, FOOTER)] * 6 + [(2, FOOTER)], "doc_id long, text string")
    assert without_common_lines(table).agg({"n_dropped": "sum"}).first()[0] == 0
    assert without_common_lines(table, min_documents=2).where("doc_id = 1 and n_dropped = 1 and text = ''").count() == 6


def test_empty_table(spark):
    assert without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
