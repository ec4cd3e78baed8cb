"""Exact top-k search by inner product over norm buckets.

Vectors are sorted by length and cut into buckets. The bucket of the longest
vectors gives every query a first k-th best score. In every bucket that score
becomes a threshold on the cosine: buckets too short to reach it are never sent,
and inside the others candidates are pruned either by their length or by the
range that the query's largest coordinate leaves open, whichever the threshold
makes sharper. The products of the candidates left are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conflux.llm.batches import prepare
from conflux.session import materialize, new_output_dir

BUCKET_ROWS = 4096
QUERY_ROWS = 512
# Above this cosine a single coordinate rules out more than the length does.
COORDINATE_COSINE = 0.3
PACKED = "longest double, ids binary, sizes binary, vectors binary"


def scaled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id, floor(scale * component) as integers and the squared length; unusable vectors are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(F.forall("embedding", finite))
    whole = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))
    once = whole.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return once.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of at most ``rows`` vectors, from the longest down within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                vectors = part.column("vector").to_pylist()
                sizes = np.array([len(v) for v in vectors], np.int32)
                yield pa.RecordBatch.from_pydict({
                    "longest": [float(np.sqrt(part.column("square").to_numpy().max()))],
                    "ids": [part.column("vec_id").to_numpy().astype(np.int64).tobytes()],
                    "sizes": [sizes.tobytes()],
                    "vectors": [np.concatenate([np.array(v, np.int64) for v in vectors]).astype(np.int64).tobytes()],
                })

    return vectors.sortWithinPartitions(F.desc("square")).mapInArrow(run, PACKED)


def unpack(ids: bytes, sizes: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a matrix whose rows are filled up with zeros."""
    lengths = np.frombuffer(sizes, np.int32)
    matrix = np.zeros((len(lengths), max(1, int(lengths.max()))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.frombuffer(vectors, np.int64)
    return np.frombuffer(ids, np.int64), matrix


def exact_products(vectors: np.ndarray, vector: np.ndarray, most: float) -> np.ndarray:
    """Integer products with ``vector``; ``most`` bounds their size. Those beyond 64 bits are clipped."""
    if most < 2**53:  # then every partial sum is exact in floating point
        return (vectors.astype(float) @ vector.astype(float)).astype(np.int64)
    whole = vectors.astype(object) @ vector.astype(object)
    limits = np.iinfo(np.int64)
    return np.array([min(max(int(p), limits.min + 1), limits.max) for p in whole], np.int64)


def bucket_matches(queries: tuple, thresholds: np.ndarray, bucket: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, vec_ids, scores) of the k best vectors of a bucket that reach the query's threshold."""
    (query_ids, wanted), (ids, vectors) = queries, bucket
    width = max(wanted.shape[1], vectors.shape[1])
    wanted, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (wanted, vectors))
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    directions = vectors / np.maximum(lengths, 1e-300)[:, None]
    for query, vector, threshold in zip(query_ids, wanted, thresholds, strict=True):
        length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        reach = length * lengths[0]
        if reach < threshold * (1 - 1e-9):
            continue
        cosine = threshold / reach if reach else 0.0
        candidates = ids != query
        if cosine > COORDINATE_COSINE:
            # Vectors at this cosine or above differ from the query in one coordinate by so much at most.
            focus = int(np.abs(vector).argmax())
            along = vector[focus] / length
            slack = np.sqrt(max(0.0, (1 - cosine**2) * (1 - along**2))) + 1e-9
            low = -1.0 if along <= -cosine else along * cosine - slack
            high = 1.0 if along >= cosine else along * cosine + slack
            candidates &= (directions[:, focus] >= low - 1e-9) & (directions[:, focus] <= high + 1e-9)
        elif threshold > 0:
            candidates &= lengths * length >= threshold * (1 - 1e-9)
        left = np.flatnonzero(candidates)
        scores = exact_products(vectors[left], vector, reach * (1 + 1e-9))
        good = scores >= threshold - abs(threshold) * 1e-9 if np.isfinite(threshold) else scores == scores
        left, scores = left[good], scores[good]
        best = np.lexsort((ids[left], -scores))[:k]
        yield int(query), ids[left[best]], scores[best]


def _matches(pairs: DataFrame, k: int) -> DataFrame:
    """Matches of rows that hold a block of queries (q_*), their thresholds and a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = unpack(row["q_ids"], row["q_sizes"], row["q_vectors"])
                known = dict(zip(row["known_ids"] or [], row["known_scores"] or [], strict=True))
                thresholds = np.array([known.get(int(q), -np.inf) for q in queries[0]])
                found = list(bucket_matches(queries, thresholds, unpack(row["ids"], row["sizes"], row["vectors"]), k))
                if found:
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64),
                        "vec_id": np.concatenate([i for _, i, _ in found]),
                        "score": np.concatenate([s for _, _, s in found]),
                    })

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(embeddings: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors for each query.

    Queries are the vectors whose vec_id is divisible by ``every``; all other
    vectors are their candidates, and ties go to the smaller vec_id. Components
    are compared as floor(``scale`` * component). Vectors that are null or hold
    a null or non-finite component take no part. A repeated vec_id counts once,
    with its greatest vector; missing components of shorter vectors count as 0.
    Scaled components and scores beyond 64 bits are clipped to them.
    """
    spark = embeddings.sparkSession
    prepare(spark)
    vectors = materialize(scaled_vectors(embeddings, scale), new_output_dir(spark, "vectors"))
    buckets = materialize(_pack(vectors.repartitionByRange(F.desc("square")), BUCKET_ROWS).withColumn("bucket", F.monotonically_increasing_id()), new_output_dir(spark, "buckets"))
    asked = vectors.where(F.col("vec_id") % every == 0)
    blocks = _pack(asked.repartition(F.ceil(F.col("vec_id") / every / QUERY_ROWS)), QUERY_ROWS).withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(blocks.select("block", *[F.col(c).alias(f"q_{c}") for c in ("ids", "sizes", "vectors")]), new_output_dir(spark, "queries"))

    # The longest vectors first: their k-th best score bounds the final one from below.
    none = [F.lit(None).cast("array<long>").alias(c) for c in ("known_ids", "known_scores")]
    longest = buckets.orderBy(F.desc("longest"), "bucket").limit(1)
    first = materialize(_ranked(_matches(blocks.crossJoin(F.broadcast(longest)).select("*", *none), k), k), new_output_dir(spark, "first"))
    of_block = blocks.mapInArrow(_query_lengths, "block long, query_id long, length double")
    known = first.where(F.col("rank") == k).select("query_id", "score").join(of_block, "query_id")
    # A bucket can hold better vectors for a block only if its longest one reaches the score of some query.
    needed = F.min(F.when(F.col("length") > 0, F.col("score") / F.col("length")).otherwise(0.0))
    known = known.groupBy("block").agg(F.collect_list("query_id").alias("known_ids"), F.collect_list("score").alias("known_scores"), needed.alias("needed"))
    known = materialize(known, new_output_dir(spark, "thresholds"))

    # Blocks of queries and buckets are matched by their numbers; vectors follow for the pairs that are left.
    sizes = blocks.select("block", (F.octet_length("q_ids") / 8).alias("queries")).join(known.select("block", "needed", F.size("known_ids").alias("bounded")), "block", "left")
    open_pair = F.col("needed").isNull() | (F.col("bounded") < F.col("queries")) | (F.col("longest") >= F.col("needed") * (1 - 1e-9))
    meetings = sizes.crossJoin(buckets.select("bucket", "longest")).where(open_pair).select("block", "bucket")
    matches = _matches(meetings.join(blocks, "block").join(known.drop("needed"), "block", "left").join(buckets, "bucket"), k)
    return _ranked(matches, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _query_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, vectors = unpack(row["q_ids"], row["q_sizes"], row["q_vectors"])
            lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_pydict({"block": np.full(len(ids), row["block"]), "query_id": ids, "length": lengths})
