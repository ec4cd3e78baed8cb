"""Token counts, encodings and packing against the tokenizer library."""

import os
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from conflux.llm.bpe_codec import Codec, encode_documents, encoding_digests
from conflux.llm.packing import best_fit_plan, cut, pack_documents
from conflux.llm.token_counts import count_tokens, counter
from conflux.llm.vocabulary import load_vocabulary

BYTE, WORD = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
ODD = [
    None,
    "",
    " ",
    "  \n\n\t x",
    "Don't WON'T it's",
    "café ÀÉ ½ ² Σας ΑΣ İstanbul",
    "日本語 и русский ’quoted’",
    "a<|endoftext|>b <|startoftext|>",
    "a" * 3000,
    "\x1c\x1d a\x85b\xa0\xa0c",
]


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(list("abethn' \n12.,!éßΣ日’")), max_size=40))
def test_any_text_is_tokenized_like_the_library(text):
    library = Tokenizer.from_file(BYTE)
    assert counter(load_vocabulary(BYTE))(text) == len(library.encode(text, add_special_tokens=False).ids)
    library, codec = Tokenizer.from_file(WORD), Codec(load_vocabulary(WORD))
    ids = codec.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_counts_of_odd_texts(texts):
    library = Tokenizer.from_file(BYTE)
    got = {r.doc_id: r for r in count_tokens(texts(*ODD), BYTE, limit=5).collect()}
    for i, text in enumerate(ODD):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (expected, len((text or "").encode()), expected > 5)


def test_encodings_round_trip_and_keep_repeated_rows(texts):
    documents = texts(*ODD)
    rows = encode_documents(documents.unionByName(documents), WORD).collect()
    assert len(rows) == 2 * len(ODD)
    library = Tokenizer.from_file(WORD)
    for r in rows:
        assert r.ids == library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)
    assert encoding_digests(documents.limit(0), WORD).count() == 0


def test_only_the_first_piece_of_a_long_document_is_shorter():
    assert list(cut(10, 4)) == [(0, 2), (2, 4), (6, 4)]
    assert list(cut(8, 4)) == [(0, 4), (4, 4)]
    assert list(cut(3, 4)) == [(0, 3)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_plan_equals_best_fit_one_document_at_a_time(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, g in enumerate(gaps) if g >= n]
        if fitting:
            gaps[min(fitting, key=lambda i: gaps[i])] -= n
        else:
            gaps.append(12 - n)
    plan = best_fit_plan(counts, 12)
    used = {}
    for length, first, sequence, each, offset in plan:
        following = [r for n, r, *_ in plan if n == length and r > first]
        for nth in range(min(following, default=counts[length]) - first):
            used.setdefault(sequence + nth // each, []).append((offset + nth % each * length, length))
    for places in used.values():
        places.sort()
        assert [p for p, _ in places] == np.cumsum([0, *[n for _, n in places[:-1]]]).tolist()
        assert sum(n for _, n in places) <= 12
    assert len(used) == len(gaps)


def test_packed_pieces_hold_the_documents(texts):
    values = [*ODD, "one two three " * 40, "x"]
    rows = pack_documents(texts(*values), BYTE, capacity=50, end_id=2).collect()
    library = Tokenizer.from_file(BYTE)
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(values):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        pieces = sorted(by_document[i], key=lambda r: r.piece)
        assert [(p.start, p.length) for p in pieces] == list(cut(len(ids), 50))
        assert [p.ids_crc32 for p in pieces] == [crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *[p.length for p in pieces[:-1]]]).tolist()
    assert pack_documents(texts("x").limit(0), BYTE).count() == 0
