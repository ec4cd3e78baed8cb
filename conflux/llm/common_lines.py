"""Drop lines that stand in many documents, from all but the last of them.

Documents are taken in batches, as they would arrive over time. All line keys seen
so far are kept as digests in sorted runs: a batch is merge-joined with the runs,
keys that none of them holds are added as a run of its own, and the runs are
merged in levels now and then. Keys met again only add to a small table of
repeats, which in the end tells how many documents hold a line and which is last.
"""

from __future__ import annotations

import os
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.functions.runs import SortedRuns
from conflux.llm.batches import prepare, text_groups
from conflux.session import materialize, new_output_dir

BLANKS = b" \t\n\x0b\x0c\r"
KEYS = "key binary, documents long, last long"
# Documents without a doc_id count as one, which comes before all others.
NO_ID = -(2**63)


def line_key(line: bytes, min_length: int) -> bytes | None:
    """A digest of the line without outer white space and in lower case (A-Z); None if it is too short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_length or (len(key) < 4 * min_length and len(key.decode(errors="replace")) < min_length):
        return None
    return blake2b(key, digest_size=16).digest()


def _line_keys(documents: DataFrame, min_length: int) -> DataFrame:
    """(doc, key) for every long line, once per row of ``documents``."""
    prepare(documents.sparkSession)

    def run(batches):
        for batch in batches:
            docs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
            ids, keys = [], []
            for doc, text in zip(docs, texts):
                found = {line_key(line, min_length) for line in (text.as_py() or b"").split(b"\n")} - {None}
                ids.extend([doc] * len(found))
                keys.extend(found)
            yield pa.RecordBatch.from_pydict({"doc": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})

    return documents.select(_doc(), "text").mapInArrow(run, "doc long, key binary")


def _doc():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")


def common_lines(keys: DataFrame, folder: str, min_documents: int, batches: int, fanout: int = 2) -> DataFrame:
    """The keys that at least ``min_documents`` documents hold: key, documents, last.

    ``keys`` has the columns doc, key and batch; a document belongs to one batch.
    """
    spark = keys.sparkSession
    runs = SortedRuns(spark, os.path.join(folder, "runs"), KEYS, "key", int(spark.conf.get("spark.sql.shuffle.partitions")), fanout)
    arrivals = SortedRuns(spark, os.path.join(folder, "arrivals"), KEYS, "key", runs.buckets)
    repeats = []
    for batch in range(batches):
        runs.merge(batch)
        counted = keys.where(F.col("batch") == batch).groupBy("key").agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("last"))
        arrived = arrivals.add(counted, batch)
        new = reduce(lambda rows, run: rows.join(run, "key", "left_anti"), runs.before(batch), arrived)
        if batch:
            repeats.append(arrived.join(runs.add(new, batch), "key", "left_anti"))
        else:
            runs.add(new, batch)
    repeated = reduce(DataFrame.union, repeats, arrived.limit(0))
    again = materialize(repeated.groupBy("key").agg(F.sum("documents").alias("more"), F.max("last").alias("later")), os.path.join(folder, "repeats"))
    total = F.col("documents") + F.coalesce("more", F.lit(0))
    found = [run.join(again, "key", "left").select("key", total.alias("documents"), F.greatest("last", "later").alias("last")) for run in runs.before(batches)]
    common = materialize(reduce(DataFrame.union, found).where(F.col("documents") >= min_documents), os.path.join(folder, "common"))
    runs.close()
    arrivals.close()
    return common


# Keys in more than this share of all (document, key) pairs are joined apart; there can be no more than its inverse.
FREQUENT = 1 / 10_000


def _keys_to_drop(keys: DataFrame, common: DataFrame) -> DataFrame:
    """For each document, the keys whose lines it loses."""
    often = F.col("documents") > keys.count() * FREQUENT
    frequent, others = F.broadcast(common.where(often)), common.where(~often)
    pairs = keys.join(frequent, "key").unionByName(keys.join(frequent, "key", "left_anti").join(others, "key"))
    return pairs.where("doc <> last").groupBy("doc").agg(F.collect_set("key").alias("dropped"))


def without_common_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4) -> DataFrame:
    """doc_id, n_lines, n_dropped and the text that is left of every document.

    Lines end at line feeds; two are the same if they differ only in outer white
    space and the case of A-Z. Lines of at least ``min_length`` code points that at
    least ``min_documents`` documents hold go, except in the largest doc_id.
    A null or empty text is one empty line. Rows that share a doc_id count as one
    document, as do those without any. Other columns are ignored; an empty table
    gives no rows. ``batches`` changes how the work is split, not the result.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "common_lines")
    batch = F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int")
    path = os.path.join(folder, "keys")
    _line_keys(documents, min_length).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    keys = spark.read.schema("doc long, key binary, batch int").parquet(path)
    dropped = _keys_to_drop(keys, common_lines(keys, folder, min_documents, batches))
    rows = documents.select("doc_id", _doc(), "text").join(dropped, "doc", "left").select("doc_id", "dropped", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for start, end in text_groups(texts):
                counts, losses, kept = [], [], []
                for text, keys in zip(texts[start:end], batch.column(1).slice(start, end - start).to_pylist()):
                    lines = (text or b"").split(b"\n")
                    left = [line for line in lines if line_key(line, min_length) not in gone] if (gone := set(keys or ())) else lines
                    counts.append(len(lines))
                    losses.append(len(lines) - len(left))
                    kept.append(b"\n".join(left))
                columns = [batch.column(0).slice(start, end - start), pa.array(counts, pa.int64()), pa.array(losses, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_lines", "n_dropped", "text"])

    return rows.mapInArrow(run, f"doc_id {kind}, n_lines long, n_dropped long, text string")
