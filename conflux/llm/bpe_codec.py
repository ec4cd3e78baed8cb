"""Encode texts to token ids and decode them again.

The merges of a piece are found with a segment tree over the ranks of its
adjacent pairs: the root names the leftmost pair of lowest rank, and a merge
updates the leaves beside it in logarithmic time until nothing can be merged.
"""

from __future__ import annotations

import os
from array import array
from hashlib import sha256

from pyspark.sql import DataFrame

from conflux.llm.batches import map_texts
from conflux.llm.vocabulary import PieceCache, Vocabulary, load_vocabulary

NO_PAIR = (1 << 62, 0)


class PairTree:
    """Minimum of (rank, position) over the adjacent pairs, with point updates."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.nodes = [NO_PAIR] * self.size + leaves + [NO_PAIR] * (self.size - len(leaves))
        for i in range(self.size - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    def lowest(self) -> tuple[int, int]:
        return self.nodes[1]

    def update(self, position: int, leaf: tuple[int, int]) -> None:
        nodes, i = self.nodes, self.size + position
        nodes[i] = leaf
        while i > 1:
            i >>= 1
            lowest = min(nodes[2 * i], nodes[2 * i + 1])
            if nodes[i] == lowest:
                break
            nodes[i] = lowest


def merge_piece(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """The tokens that ``symbols`` merge into."""
    n = len(symbols)
    if n < 2:
        return symbols
    leaves = [(ranks.get((symbols[i], symbols[i + 1]), NO_PAIR[0]), i) for i in range(n - 1)]
    tree = PairTree(leaves)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while (found := tree.lowest())[0] < NO_PAIR[0]:
        i = found[1]
        j = after[i]
        symbols[i] += symbols[j]
        symbols[j] = ""
        k = after[i] = after[j]
        if j < n - 1:
            tree.update(j, NO_PAIR)
        if k < n:
            before[k] = i
            tree.update(i, (ranks.get((symbols[i], symbols[k]), NO_PAIR[0]), i))
        else:
            tree.update(i, NO_PAIR)
        h = before[i]
        if h >= 0:
            tree.update(h, (ranks.get((symbols[h], symbols[i]), NO_PAIR[0]), h))
    return [s for s in symbols if s]


class Codec:
    """Encoder and decoder of one vocabulary; ids and token texts are kept per piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cache = PieceCache(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.vocabulary.ids
        return id_bytes([ids[t] for t in merge_piece(self.vocabulary.symbols(piece), self.vocabulary.ranks)])

    def encode_bytes(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        vocabulary = self.vocabulary
        parts = []
        for section in vocabulary.sections(text or ""):
            if section in vocabulary.special:
                parts.append(id_bytes([vocabulary.special[section]]))
            else:
                parts.extend(map(self.cache.__getitem__, vocabulary.pieces(section)))
        return b"".join(parts)

    def encode(self, text: str | None) -> list[int]:
        return memoryview(self.encode_bytes(text)).cast("I").tolist()

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by single blanks, as vocabularies without a decoder define it."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids))


def id_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ids (array of int) and decoded text of every document.

    One row per input row, repeated rows included; null and empty texts encode
    to no ids and decode to the empty text. ``tokenizer`` is the vocabulary
    file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = _default_path(tokenizer)

    def make():
        codec = Codec(load_vocabulary(path))

        def apply(texts):
            ids = [codec.encode(t) for t in texts]
            return [ids, [codec.decode(i) for i in ids]]

        return apply

    return map_texts(documents, make, "ids array<int>, decoded string")


def encoding_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 digests of the ids and of the decoded text.

    The same encoding as :func:`encode_documents`, digested inside the task so
    that ids and texts need not leave it.
    """
    path = _default_path(tokenizer)

    def make():
        codec = Codec(load_vocabulary(path))

        def apply(texts):
            counts, id_digests, text_digests = [], [], []
            for text in texts:
                raw = codec.encode_bytes(text)
                counts.append(len(raw) // 4)
                id_digests.append(sha256(raw).hexdigest())
                text_digests.append(sha256(codec.decode(memoryview(raw).cast("I")).encode()).hexdigest())
            return [counts, id_digests, text_digests]

        return apply

    return map_texts(documents, make, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _default_path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
