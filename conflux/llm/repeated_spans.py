"""Remove every passage that also stands somewhere else, byte for byte.

Suffixes are sorted by induction from a sample of them:

1. In each window of ``width`` bytes the gram of lowest hash is its anchor. The
   choice depends on the window's bytes alone, so equal windows have equal
   anchors at equal places, and only suffixes at anchors are sorted at first.
2. Spans between two anchors that are equal as a whole are settled by counting.
   The others with a common anchor (the edges of repeated passages) become
   suffix tuples, which Spark's external sort brings together on disk.
3. There the anchors' suffixes are sorted with their common-prefix lengths, and
   the order one byte further left is induced from the order found before, as
   far as windows reach. A neighbour sharing ``width`` bytes marks a repeat.

An anchor with more tuples than one task should hold has its windows counted by
hash over all tasks instead, which gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from conflux.llm.batches import map_texts
from conflux.llm.spans_hash import SpanHashes, mix
from conflux.session import materialize, new_output_dir

POSITION_BITS = 24
SEGMENT = 4_000_000  # bytes of one text looked at together
CROWD = 20_000  # suffix tuples of one anchor sorted in one task
TOGETHER = 4_000  # tuples of several anchors sorted at once
TUPLES = "document struct<doc_id:long,version:long>, anchor_hash long, first int, anchor int, data binary"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, in two passes over blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    to_left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    to_right = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(to_left[: n - width + 1], to_right[width - 1 : n])


def anchored_spans(text: bytes, width: int) -> list[np.ndarray]:
    """anchor_hash, span_hash, first, last and anchor of each run of windows with one anchor."""
    gram = max(1, width // 3)
    found = [np.zeros((5, 0), np.int64)]
    for start in range(0, max(0, len(text) - width + 1), SEGMENT):
        data = np.frombuffer(text, np.uint8)[start : start + SEGMENT + width - 1]
        hashes = SpanHashes(data)
        grams = hashes.windows(gram)
        low = np.uint64((1 << POSITION_BITS) - 1)
        anchors = (sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), width - gram + 1) & low).astype(np.int64)
        last = np.r_[np.flatnonzero(np.diff(anchors)), len(anchors) - 1]
        first = np.r_[0, last[:-1] + 1]
        anchor = anchors[last]
        span = mix(hashes.of(first, last + width) + (anchor - first).astype(np.uint64))
        found.append(np.stack([grams[anchor].astype(np.int64), span.astype(np.int64), first + start, last + start, anchor + start]))
    return list(np.concatenate(found, axis=1))


def spans_by_anchor(documents: DataFrame, width: int) -> DataFrame:
    fields = ["anchor_hash", "span_hash", "first", "last", "anchor"]

    def make():
        def spans(text):
            return [dict(zip(fields, row, strict=True)) for row in zip(*(c.tolist() for c in anchored_spans(text, width)), strict=True)]

        return lambda texts: [[spans((t or "").encode("utf-8", "surrogatepass")) for t in texts]]

    spans = map_texts(documents, make, "spans array<struct<anchor_hash:long,span_hash:long,first:int,last:int,anchor:int>>", keep={"document": F.col("document")})
    return spans.select("document", F.inline("spans"))


def suffix_tuples(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The bytes of each wanted span, with its anchor's place."""
    per_document = wanted.groupBy("document").agg(F.collect_list(F.struct("anchor_hash", "first", "last", "anchor")).alias("spans"))
    joined = documents.join(per_document, "document")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"].encode("utf-8", "surrogatepass")
                rows = [{"document": row["document"], "anchor_hash": s["anchor_hash"], "first": s["first"], "anchor": s["anchor"], "data": text[s["first"] : s["last"] + width]} for s in row["spans"]]
                yield pa.RecordBatch.from_pylist(rows, schema=TUPLES_ARROW)

    return joined.select("document", "text", "spans").mapInArrow(run, TUPLES)


_document = pa.struct([("doc_id", pa.int64()), ("version", pa.int64())])
TUPLES_ARROW = pa.schema([("document", _document), ("anchor_hash", pa.int64()), ("first", pa.int32()), ("anchor", pa.int32()), ("data", pa.binary())])
SPANS_ARROW = pa.schema([("document", _document), ("start", pa.int32()), ("end", pa.int32())])


def induced_repeats(groups: np.ndarray, texts: list[bytes], anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, window start) of every window that another row of its group holds too.

    ``anchors`` is the place of the anchor in each text; rows of one group have
    the same gram there.
    """
    n = len(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    reach = int(anchors.max()) + 1
    data = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    begin = np.cumsum(sizes) - sizes
    right = data[np.minimum(begin + anchors, len(data) - width)[:, None] + np.arange(width)]
    ahead = sizes - anchors
    right[np.arange(width) >= ahead[:, None]] = 0
    order = np.lexsort((right.view(f"S{width}").ravel(), groups))
    # common[i]: bytes that the suffixes order[i - 1] and order[i] share.
    differs = right[order[1:]] != right[order[:-1]]
    same = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common = np.r_[0, np.minimum(same, np.minimum(ahead[order[1:]], ahead[order[:-1]]))]
    common[1:][groups[order[1:]] != groups[order[:-1]]] = 0
    rows, starts = [], []
    for left in range(reach):
        if left:
            # Stable sorting by the byte in front induces the order of the longer suffixes.
            inside = anchors[order] >= left
            kept = np.flatnonzero(inside)
            if len(kept) < 2:
                break
            key = groups[order[kept]] * 256 + data[begin[order[kept]] + anchors[order[kept]] - left]
            by = np.argsort(key, kind="stable")
            place, key = kept[by], key[by]
            pairs = np.stack([np.minimum(place[:-1] + 1, n_common := len(common)), place[1:] + 1], axis=1).ravel()
            between = np.minimum.reduceat(np.r_[common, 0], np.minimum(pairs, n_common))[::2]
            common = np.r_[0, np.where(key[1:] == key[:-1], between + 1, 0)]
            order = order[place]
        hit = common >= width
        hit[:-1] |= hit[1:]
        rows.append(order[hit].astype(np.int32))
        starts.append((anchors[order[hit]] - left).astype(np.int32))
    return np.concatenate(rows), np.concatenate(starts)


def _runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts of a row as (row, first, last)."""
    by = np.lexsort((starts, rows))
    rows, starts = rows[by], starts[by]
    new = np.r_[True, (np.diff(rows) != 0) | (np.diff(starts) > 1)] if len(rows) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(rows)][: len(first)] - 1
    return rows[first], starts[first], starts[last]


def induced_spans(tuples: DataFrame, width: int) -> DataFrame:
    """(document, start, end) of the repeats among tuples with a common anchor."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        keys, offset = table.column("anchor_hash").to_numpy(), table.column("first").to_numpy().astype(np.int64)
        groups = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
        rows, starts = induced_repeats(groups, table.column("data").to_pylist(), table.column("anchor").to_numpy() - offset, width)
        row, first, last = _runs(rows, starts)
        documents = table.column("document").take(pa.array(row)).combine_chunks()
        return pa.RecordBatch.from_arrays([documents, pa.array(first + offset[row], pa.int32()), pa.array(last + offset[row] + width, pa.int32())], schema=SPANS_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= min(TOGETHER, CROWD):  # all groups but the last one are complete
                table = pa.Table.from_batches(held)
                keys = table.column("anchor_hash").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield spans(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                size -= whole
        if size:
            yield spans(pa.Table.from_batches(held))

    together = tuples.repartition("anchor_hash").sortWithinPartitions("anchor_hash")
    return together.mapInArrow(run, "document struct<doc_id:long,version:long>, start int, end int")


def counted_spans(tuples: DataFrame, width: int) -> DataFrame:
    """The same for anchors with very many tuples, by counting window hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("document", _document), ("start", pa.int32()), ("window", pa.int64())])
        for batch in batches:
            for i, data in enumerate(batch.column("data").to_pylist()):
                windows = SpanHashes(np.frombuffer(data, np.uint8)).windows(width).astype(np.int64)
                documents = batch.column("document").take(pa.array(np.full(len(windows), i)))
                starts = np.arange(len(windows), dtype=np.int32) + batch.column("first")[i].as_py()
                yield pa.RecordBatch.from_arrays([documents, pa.array(starts), pa.array(windows)], schema=schema)

    windows = tuples.select("document", "first", "data").mapInArrow(run, "document struct<doc_id:long,version:long>, start int, window long")
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("window")
    return windows.join(repeated, "window").select("document", "start", (F.col("start") + width).alias("end"))


def repeated_spans(documents: DataFrame, width: int) -> DataFrame:
    """(document, start, end) byte spans, overlapping, that cover every repeated window."""
    spark = documents.sparkSession
    anchors = spans_by_anchor(documents, width)
    repeated = anchors.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("anchor_hash")
    repeated = materialize(repeated, new_output_dir(spark, "anchors"))
    # Most anchors stand in one place only, so finding the others' spans anew is cheaper than storing all.
    spans = materialize(anchors.join(repeated, "anchor_hash", "left_semi"), new_output_dir(spark, "anchored"))
    distinct = spans.groupBy("anchor_hash", "span_hash").agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct("document", "first", "last", "anchor")).alias("one"))
    distinct = materialize(distinct, new_output_dir(spark, "spans"))
    whole = distinct.where("uses > 1").select("anchor_hash", "span_hash")
    settled = spans.join(whole, ["anchor_hash", "span_hash"]).select("document", F.col("first").alias("start"), (F.col("last") + width).alias("end"))
    shared = distinct.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("tuples")).where("tuples > 1")
    wanted = distinct.join(shared, "anchor_hash").select("anchor_hash", "one.*", (F.col("tuples") > CROWD).alias("crowded"))
    tuples = materialize(suffix_tuples(documents, wanted, width), new_output_dir(spark, "tuples"))
    crowds = wanted.where("crowded").select("anchor_hash").distinct()
    quiet = tuples.join(crowds, "anchor_hash", "left_anti")
    crowded = tuples.join(crowds, "anchor_hash", "left_semi")
    return settled.unionByName(induced_spans(quiet, width)).unionByName(counted_spans(crowded, width))


def short_runs(text: bytes, words: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of each run of ``words`` words that takes less than ``width`` bytes."""
    data = np.frombuffer(text, np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    starts, ends = edges[::2], edges[1::2]
    starts, ends = starts[: max(0, len(starts) - words + 1)], ends[words - 1 :]
    short = ends - starts < width
    starts, ends = starts[short], ends[short]
    return starts, ends, SpanHashes(data).of(starts, ends).astype(np.int64) if len(starts) else starts


def repeated_short_runs(documents: DataFrame, words: int, width: int) -> DataFrame:
    """(document, start, end) of the runs of ``words`` words under ``width`` bytes that stand in several places."""

    def make():
        def runs(text):
            return [{"start": s, "end": e, "run": h} for s, e, h in zip(*(c.tolist() for c in short_runs(text, words, width)), strict=True)]

        return lambda texts: [[runs((t or "").encode("utf-8", "surrogatepass")) for t in texts]]

    found = map_texts(documents, make, "runs array<struct<start:int,end:int,run:long>>", keep={"document": F.col("document")})
    found = materialize(found.select("document", F.inline("runs")), new_output_dir(documents.sparkSession, "short_runs"))
    repeated = found.groupBy("run").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("run")
    return found.join(repeated, "run").select("document", "start", "end")


def _identified(documents: DataFrame) -> DataFrame:
    """Adds the key ``__document``: rows that repeat an id with another text are other documents."""
    return documents.withColumn("__document", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version")))


def _without(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes left, the number removed and the number of removed runs."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kept, at, runs, removed = [], 0, 0, 0
    end = -1
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if span["start"] > end:
            runs += 1
            kept.append(data[at : span["start"]])
        removed += max(0, span["end"] - max(span["start"], end))
        at = end = max(end, span["end"])
    kept.append(data[at:])
    return b"".join(kept), removed, runs


def _map_removed(documents: DataFrame, width: int, make_row, outputs: str, words: int | None = None) -> DataFrame:
    """The columns of ``documents`` without ``text``, and ``outputs`` made from what is left of each text."""
    identified = _identified(documents)
    searched = identified.select("doc_id", "text", F.col("__document").alias("document"))
    spans = repeated_spans(searched, width)
    if words:
        spans = spans.unionByName(repeated_short_runs(searched, words, width))
    found = spans.groupBy(F.col("document").alias("__document")).agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    joined = identified.join(found, "__document", "left")
    others = [c for c in documents.columns if c != "text"]
    schema = documents.select(*others).schema
    for field in outputs.split(", "):
        schema = schema.add(*field.split(" "))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = (batch.column(c).to_pylist() for c in (batch.num_columns - 2, batch.num_columns - 1))
            rows = [make_row(*_without(text, found)) for text, found in zip(texts, spans, strict=True)]
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), list(arrow)[len(others) :], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], schema=arrow)

    return joined.select(*others, "text", "__spans").mapInArrow(run, schema)


def repeated_text_report(documents: DataFrame, width: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 per document.

    A byte is removed when a string of ``width`` UTF-8 bytes that covers it also
    starts anywhere else, in the same text or another; strings are judged on the
    texts as they came. Matches never cross texts. ``n_spans`` counts removed
    runs and ``kept_sha256`` digests the bytes left.

    One row per input row; repeated rows are copies of each other. Null texts
    count as empty. Columns other than doc_id and text are ignored.
    """

    def row(kept, removed, runs):
        return len(kept) + removed, removed, runs, sha256(kept).hexdigest()

    return _map_removed(documents.select("doc_id", "text"), width, row, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_text(documents: DataFrame, width: int = 400, words: int | None = None) -> DataFrame:
    """The same rows and columns with the repeated passages taken out of ``text``.

    Passages have ``width`` bytes or, where ``words`` is given, so many words at least.
    Null texts become empty. A character that a passage covers only in part goes
    with it.
    """
    clean = _map_removed(documents, width, lambda kept, removed, runs: (kept.decode("utf-8", "ignore"),), "text string", words)
    return clean.select(*documents.columns)
