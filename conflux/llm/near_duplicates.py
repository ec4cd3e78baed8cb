"""Find groups of near-duplicate documents with HyperMinHash sketches.

1. Every text becomes its set of word shingles; equal sets are one node.
2. A sketch keeps, for each of 240 buckets of the hash range, the leading-zero
   count and ten mantissa bits of the smallest hash. Bands of six registers are
   the candidate keys: two sets with a similarity of 0.85 miss each other in
   all 40 bands with a probability below 1e-8.
3. In every band bucket the members are compared with one leader by the
   collision-corrected similarity of their sketches, which gives loose
   neighbourhoods with as many links as members instead of all pairs.
4. Inside a neighbourhood full shingle sets are compared. A large one is split
   into blocks that are compared two by two, and each comparison returns only
   the links that join its members, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.functions.graphs import connected_components
from conflux.llm.batches import map_texts
from conflux.llm.spans_hash import SpanHashes, mix
from conflux.session import materialize, new_output_dir

BUCKETS = 240
BAND = 6
MANTISSA_BITS = 10
# A member this similar to the leader has all its near duplicates within NEAR
# of the leader, so it needs no other leader.
COVERED, NEAR = 0.5, 0.25
# Sketches of near duplicates agree at least this far; at most so many members
# that their leader does not cover are compared with each other in one task.
POSSIBLE, FEW_MEMBERS = 0.65, 2000
BLOCK_MEMBERS, BLOCK_SHINGLES = 256, 4_000_000

_bounds = np.array([(b << 64) // BUCKETS for b in range(BUCKETS)], dtype=np.uint64)
_borrow = np.random.default_rng(7).integers(0, BUCKETS, (64, BUCKETS))
_band_weights = np.random.default_rng(8).integers(1, 1 << 62, BAND, dtype=np.int64).astype(np.uint64) | np.uint64(1)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.array([len(w) for w in words])
    data = np.frombuffer(b" ".join([b" ".join(w) for w in words if w]), np.uint8)
    ends = np.r_[np.flatnonzero(data == 32), len(data)].astype(np.int64)
    starts = np.r_[0, ends[:-1] + 1]
    hashes = SpanHashes(data)
    out, first = [], 0
    for n in counts:
        if n == 0:
            out.append(np.zeros(0, np.uint64))
            continue
        take = min(n, width)
        s = starts[first : first + n - take + 1]
        e = ends[first + take - 1 : first + n]
        out.append(np.unique(hashes.of(s, e)))
        first += n
    return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per non-empty set."""
    smallest = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    for i, hashes in enumerate(sets):
        at = np.searchsorted(hashes, _bounds)
        until = np.r_[at[1:], len(hashes)]
        filled[i] = at < until
        smallest[i] = hashes[np.minimum(at, len(hashes) - 1)]
    # The place of the smallest hash within its bucket, spread over 64 bits.
    place = (smallest - _bounds) * np.uint64(BUCKETS) | np.uint64(1)
    zeros = 64 - np.frexp(place.astype(np.float64))[1]
    zeros = np.clip(zeros, 0, 62).astype(np.uint64)
    mantissa = (place << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    own, missing = out.copy(), ~filled
    for source in _borrow:  # an empty bucket borrows from a filled one, the same for every set
        if not missing.any():
            return out
        take = missing & filled[:, source]
        out[take] = own[:, source][take]
        missing &= ~take
    for i in np.flatnonzero(missing.any(axis=1)):  # few shingles: the next filled bucket
        have = np.flatnonzero(filled[i])
        gaps = np.flatnonzero(missing[i])
        out[i, gaps] = own[i, have[np.searchsorted(have, gaps) % len(have)]]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    bands = sketches.reshape(len(sketches), -1, BAND).astype(np.uint64)
    return mix((bands * _band_weights).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)).astype(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketch rows, corrected for chance collisions."""
    equal = (a == b).mean(axis=1)
    zeros = np.arange(40)[:, None]
    low, high = 0.5 ** (zeros + 1), 0.5**zeros
    def chance(size):
        per_bucket = np.maximum(size / BUCKETS, 1)
        return (1 - low) ** per_bucket - (1 - high) ** per_bucket
    collisions = (chance(size_a) * chance(size_b)).sum(axis=0) / (1 << MANTISSA_BITS)
    return np.clip((equal - collisions) / (1 - collisions), 0, 1)


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, the registers and the band keys."""

    def make():
        def apply(texts):
            sets = shingle_sets(texts, width)
            full = [i for i, s in enumerate(sets) if len(s)]
            rows = registers([sets[i] for i in full]) if full else np.zeros((0, BUCKETS), np.uint16)
            keys = band_keys(rows)
            digests, sketches, bands = ([None] * len(texts) for _ in range(3))
            for i, row, key in zip(full, rows, keys, strict=True):
                # Two sums over differently mixed members identify a set.
                digests[i] = sets[i].sum(dtype=np.uint64).tobytes() + mix(sets[i] + np.uint64(1)).sum(dtype=np.uint64).tobytes()
                sketches[i], bands[i] = row.tobytes(), key
            return [[len(s) for s in sets], digests, sketches, bands]

        return apply

    return map_texts(documents, make, "n_shingles long, digest binary, sketch binary, bands array<long>")


def _estimate(pairs: DataFrame) -> DataFrame:
    """(key columns dropped) similarity of each (leader, member) pair of sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("sketch_a", "sketch_b"))
                sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
                yield pa.RecordBatch.from_pydict({"leader": batch.column("leader"), "member": batch.column("member"), "similar": similarity(a, b, *sizes)})

    return pairs.mapInArrow(run, "leader long, member long, similar double")


def _compare_all(table: pa.Table) -> pa.Table:
    """Links that join the members of one bucket whose sketches may belong to near duplicates."""
    ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, BUCKETS)
    links, left = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        waiting = [root] if left[root] else []
        left[root] = False
        while waiting:
            i = waiting.pop()
            others = np.flatnonzero(left)
            close = others[similarity(sketches[others], sketches[i : i + 1], sizes[others], sizes[i : i + 1]) >= POSSIBLE]
            left[close] = False
            waiting += close.tolist()
            links += [(int(ids[root]), int(ids[j])) for j in close]
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """(src, dst) links that connect every set with all that may be near duplicates of it.

    Members that resemble their leader are done; the others of a bucket are
    compared with each other when they are few, or else get another leader.
    """
    spark = sets.sparkSession
    buckets = sets.select("doc_id", F.explode("bands").alias("band"))
    sketches = sets.select("doc_id", "sketch", "n_shingles")
    links = spark.createDataFrame([], "src long, dst long")
    few = 0
    while True:
        sizes = buckets.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("size"))
        members = materialize(buckets.join(sizes.where("leader <> last").drop("last"), "band"), new_output_dir(spark, "bands"))
        if members.isEmpty():
            return links
        if few:
            found = members.where(F.col("size") <= few).select("band", "doc_id").distinct().join(sketches, "doc_id").groupBy("band").applyInArrow(_compare_all, "src long, dst long")
            links = links.unionByName(found)
        members = members.where((F.col("size") > few) & (F.col("leader") != F.col("doc_id"))).select("band", "leader", F.col("doc_id").alias("member"))
        pairs = members.select("leader", "member").distinct()
        pairs = pairs.join(sketches.select(F.col("doc_id").alias("member"), F.col("sketch").alias("sketch_b"), F.col("n_shingles").alias("size_b")), "member")
        pairs = pairs.join(sketches.select(F.col("doc_id").alias("leader"), F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("size_a")), "leader")
        rated = materialize(_estimate(pairs), new_output_dir(spark, "rated"))
        links = links.unionByName(rated.where(F.col("similar") >= NEAR).select(F.col("leader").alias("src"), F.col("member").alias("dst")))
        covered = rated.where(F.col("similar") >= COVERED).select("leader", "member").distinct()
        buckets = members.join(covered, ["leader", "member"], "left_anti").select(F.col("member").alias("doc_id"), "band")
        few = FEW_MEMBERS


def joined_members(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (member, first member of its class) among sets that are similar enough, or chained by such."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    renumbered = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    wide = max(1, 8_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, [start, start + wide])
        has = np.zeros((len(sets), min(wide, int(column[b - 1]) - start + 1)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, left = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if left[root]:
            left[root] = False
            reached = linked[root] & left
            while reached.any():
                left &= ~reached
                links += [(int(ids[i]), int(ids[root])) for i in np.flatnonzero(reached)]
                reached = linked[reached].any(axis=0) & left
    return links


def confirmed_links(documents: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """(src, dst) links between documents of one group whose full sets are similar enough."""
    sized = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    placed = groups.join(sized.select("component", blocks.alias("blocks")), "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    texts = documents.select("doc_id", "text").join(placed.select("doc_id", "component", "blocks", "block"), "doc_id")

    def make():
        return lambda texts: [[s.tobytes() for s in shingle_sets(texts, width)]]

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sets = map_texts(texts, make, "shingles binary", keep={"component": F.col("component"), "blocks": F.col("blocks"), "block": F.col("block")})
    cells = sets.select("doc_id", "component", "block", "shingles", other.alias("other")).select("doc_id", "component", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        links = joined_members(table.column("doc_id").to_numpy(), [np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()], percent)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return cells.groupBy("component", "low", "high").applyInArrow(compare, "src long, dst long")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Two documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` percent of their union; words are split at ASCII white
    space and A-Z are lower-cased. A text of fewer words is one shingle. A
    component is what links reach, named by its smallest doc_id, and that
    document is the one kept.

    One row per input row. Texts that are null or hold no word have no shingles
    and are linked with nothing. Rows that repeat a doc_id are one document,
    linked with all that any of them is linked with. Rows without a doc_id are
    kept and have no component. Columns other than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    sketched = materialize(sketch_documents(documents, width), new_output_dir(spark, "sketches"))
    full = sketched.where("doc_id is not null and n_shingles > 0")
    first = full.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last").select("digest", "first")
    copies = materialize(full.select("doc_id", "digest").join(first, "digest").where("doc_id <> first").select(F.col("first").alias("src"), F.col("doc_id").alias("dst")), new_output_dir(spark, "copies"))
    # The best partner of n shingles has one more; below that only equal sets are linked.
    linkable = full.where(F.col("n_shingles") * 100 >= (F.col("n_shingles") + 1) * percent)
    distinct = linkable.join(copies.select(F.col("dst").alias("doc_id")), "doc_id", "left_anti")
    near = neighbourhoods(distinct)
    groups = connected_components(near).select(F.col("node").alias("doc_id"), "component").join(distinct.select("doc_id", "n_shingles"), "doc_id")
    components = connected_components(copies.unionByName(confirmed_links(documents, groups, width, percent)))
    labelled = sketched.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
