"""Pack tokenized documents into sequences of a fixed length by best fit.

Documents of one length are interchangeable, so they are matched with gaps in
bulk. Lengths are taken from the longest down; in each superstep all documents
of one length look up their successor gap (the smallest one that holds them),
ties are resolved by rank, the gaps are updated and the next length follows.
Only the number of documents of each length takes part in the matching, at most
``capacity`` numbers; every document then finds its own place from its length
and its rank among documents of that length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conflux.llm.batches import map_texts
from conflux.llm.vocabulary import PieceCache, load_vocabulary
from conflux.session import materialize, new_output_dir

RANK_BITS = 48


def library_encoder(path: str):
    """A function from a text to its ids as little-endian 32-bit integers.

    The tokenizer library encodes each distinct piece once; special tokens
    written in a text count as themselves.
    """
    from tokenizers import Tokenizer

    vocabulary = load_vocabulary(path)
    tokenizer = Tokenizer.from_file(path)
    cache = PieceCache(lambda piece: array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes())

    def encode(text: str | None) -> bytes:
        parts = []
        for section in vocabulary.sections(text or ""):
            if section in vocabulary.special:
                parts.append(cache[section])
            else:
                parts.extend(map(cache.__getitem__, vocabulary.pieces(section)))
        return b"".join(parts)

    return encode


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter."""
    start, size = 0, length % capacity or capacity
    while start < length:
        yield start, size
        start, size = start + size, capacity


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id and an array of pieces (piece, start, length, ids_crc32, task, nth).

    ``nth`` counts the pieces of one length within a task, so that ranks over
    all tasks need only the counts of each task.
    """

    def make():
        encode = library_encoder(tokenizer)
        end = array("I", [end_id]).tobytes()
        task = TaskContext.get().partitionId()
        seen: defaultdict[int, int] = defaultdict(int)

        def pieces(text):
            raw = encode(text) + end
            out = []
            for number, (start, length) in enumerate(cut(len(raw) // 4, capacity)):
                out.append({"piece": number, "start": start, "length": length, "ids_crc32": crc32(raw[4 * start : 4 * (start + length)]), "task": task, "nth": seen[length]})
                seen[length] += 1
            return out

        return lambda texts: [[pieces(t) for t in texts]]

    return map_texts(documents, make, "pieces array<struct<piece:int,start:long,length:long,ids_crc32:long,task:int,nth:long>>")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where documents go, as (length, first rank, first sequence, documents per sequence, offset).

    A row holds for the ranks from its first one to that of the next row of the
    same length. Sequences with equal gaps are kept as ranges, so the number of
    rows depends on ``capacity`` alone and not on the number of documents.
    """
    plan = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> ranges (first sequence, number)
    sizes: list[int] = []  # the gaps in use, sorted
    opened = 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, number = capacity, opened, -(-(total - rank) // (capacity // length))
                opened += number
            each = gap // length
            full = min(number, (total - rank) // each)
            if full:
                plan.append((length, rank, first, each, capacity - gap))
                rank += full * each
                add(gap - each * length, first, full)
            if full < number and rank < total:  # fewer documents are left than the next gap holds
                left = total - rank
                plan.append((length, rank, first + full, left, capacity - gap))
                rank = total
                add(gap - left * length, first + full, 1)
                full += 1
            add(gap, first + full, number - full)
    return plan


def place(pieces: DataFrame, plan: list[tuple[int, int, int, int, int]]) -> DataFrame:
    """Add sequence_id and offset to pieces that carry their length and rank."""
    rows = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)
    schema = pieces.drop("rank").schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (rows[:, 0] << RANK_BITS) + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            found = rows[np.searchsorted(keys, (length << RANK_BITS) + rank, side="right") - 1]
            nth = rank - found[:, 1]
            new = {"sequence_id": found[:, 2] + nth // found[:, 3], "offset": found[:, 4] + nth % found[:, 3] * length}
            yield pa.RecordBatch.from_pydict({f.name: new[f.name] if f.name in new else batch.column(f.name) for f in schema.fields})

    return pieces.mapInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every document is its token ids followed by ``end_id``; those longer than
    ``capacity`` are cut into pieces, of which only the first may be shorter.
    Null and empty texts hold the end id alone. Repeated rows are packed once
    for each row. Columns other than doc_id and text are ignored. An empty
    table gives no rows. ``tokenizer`` is by default ``byte_bpe_50k.json`` in
    the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Ranks refer to the tasks that counted them, so the pieces are written once.
    tokenized = document_pieces(documents, path, capacity, end_id).select("doc_id", F.inline("pieces"))
    pieces = materialize(tokenized, new_output_dir(spark, "pieces"))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("number"))
    counts = {r["length"]: r["number"] for r in per_task.groupBy("length").agg(F.sum("number").alias("number")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return place(ranked.select(*columns, "rank"), best_fit_plan(counts, capacity))
