"""Count the tokens of every text without producing token ids.

Each piece of a text is merged with a heap of adjacent pairs over a linked list
of symbols: the pair of lowest rank (leftmost first) is popped and joined until
none is left. The count is the number of initial symbols minus the merges.
"""

from __future__ import annotations

import os
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.llm.batches import map_texts
from conflux.llm.vocabulary import PieceCache, Vocabulary, load_vocabulary


def count_piece(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Tokens left after merging ``symbols``; the list is used up."""
    n = len(symbols)
    if n < 2:
        return n
    heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapify(heap)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    merges = 0
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if j >= n or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # the pair changed since it was queued
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (r, i))
        h = before[i]
        if h >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (r, h))
    return n - merges


def counter(vocabulary: Vocabulary):
    """A function from a text to its number of tokens."""
    cache = PieceCache(lambda piece: count_piece(vocabulary.symbols(piece), vocabulary.ranks))

    def count(text: str | None) -> int:
        if not text:
            return 0
        total = 0
        for section in vocabulary.sections(text):
            total += 1 if section in vocabulary.special else sum(map(cache.__getitem__, vocabulary.pieces(section)))
        return total

    return count


def count_tokens(documents: DataFrame, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Token and byte counts per document: doc_id, n_bytes, n_tokens, over_limit.

    One row per input row, repeated rows included; null and empty texts have 0
    bytes and 0 tokens. Columns other than doc_id and text are ignored.
    ``tokenizer`` is the vocabulary file, by default ``byte_bpe_50k.json`` in
    the folder TOKENIZER_DIR; ``over_limit`` marks more than ``limit`` tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def make():
        count = counter(load_vocabulary(path))
        return lambda texts: [[count(t) for t in texts]]

    counted = map_texts(documents, make, "n_tokens long", keep={"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")})
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
