"""A hash tree over the rows of a dataset, with a witness for every row.

A row's leaf is a digest of its fields. In each group (a language, say) leaves
stand in order; every eight consecutive nodes are hashed into their parent until
one is left, and the groups' last nodes are joined in the same way into the root
of the dataset. A witness lists the siblings on the way from a leaf to the root:
who holds a row and its witness can check the row against the root alone.

Leaves are appended in order, in aligned blocks that are worked on in parallel.
A subtree that is still open keeps what is known of its leaves' witnesses, and
each sibling that is completed later extends them. The roots of all blocks are
then appended as leaves of the tree above, until nothing is left to join.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from conflux.session import materialize, new_output_dir, ship_package

FANOUT = 8
# Levels that one block covers; it holds at most FANOUT ** LEVELS nodes.
LEVELS = 4
# A witness names, from the leaf upwards, what stands left and right of the node in its run.
WITNESS = "array<struct<left:string,right:string>>"
NODES = "tree string, place long, size long, digest string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in their order: ``-`` for null, else byte count, ``:`` and value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def folded(witness: Column, leaf: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf's level upwards, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _height(size: int, fanout: int, levels: int) -> int:
    """Levels between the nodes of a block and its root; ``size`` counts the nodes of the whole tree."""
    height = 0
    while height < levels and size > 1:
        size = -(-size // fanout)
        height += 1
    return height


class OpenTree:
    """Takes digests in order and keeps one open subtree per level, with its leaves' witnesses so far."""

    def __init__(self, height: int, fanout: int):
        self.height, self.fanout = height, fanout
        self.open: list[list[tuple[str, list[list]]]] = [[] for _ in range(height + 1)]

    def append(self, digest: str) -> list[tuple[str, str]]:
        """Adds a leaf and returns its witness, which grows as the tree does."""
        witness: list[tuple[str, str]] = []
        self._add(0, digest, [witness])
        return witness

    def _add(self, level: int, digest: str, witnesses: list[list]) -> None:
        self.open[level].append((digest, witnesses))
        if level < self.height and len(self.open[level]) == self.fanout:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, witnesses) in enumerate(run):
            siblings = ("".join(digests[:place]), "".join(digests[place + 1 :]))
            for witness in witnesses:
                witness.append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), [w for _, witnesses in run for w in witnesses])

    def close(self) -> str:
        """Completes the runs that are still open, the lowest first, and returns the root."""
        for level in range(self.height):
            if self.open[level]:
                self._complete(level)
        return self.open[self.height][0][0]


def _raise_blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The roots of all blocks, as the nodes of the level above."""
    block = fanout**levels

    def join(key, table):
        table = table.sort_by("place")
        size = table.column("size")[0].as_py()
        tree = OpenTree(_height(size, fanout, levels), fanout)
        for digest in table.column("digest").to_pylist():
            tree.append(digest)
        row = {"tree": key[0].as_py(), "place": key[1].as_py(), "size": -(-size // block), "digest": tree.close()}
        return pa.Table.from_pylist([row], schema)

    schema = to_arrow_schema(_parse_datatype_string(NODES))
    keyed = nodes.select("tree", "place", "size", "digest", F.floor(F.col("place") / block).alias("block"))
    return keyed.groupBy("tree", "block").applyInArrow(join, NODES)


def _attach_witnesses(nodes: DataFrame, above: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with witness and root; ``above`` holds those of every block's root."""
    block = fanout**levels
    kept = nodes.withColumn("block", F.floor(F.col("place") / block))
    schema = nodes.select("*", F.lit(None).cast(WITNESS).alias("witness"), F.lit("").alias("subroot"), F.lit("").alias("root")).schema
    arrow = to_arrow_schema(schema)

    def attach(left, right):
        left = left.sort_by("place")
        tree = OpenTree(_height(left.column("size")[0].as_py(), fanout, levels), fanout)
        witnesses = [tree.append(digest) for digest in left.column("digest").to_pylist()]
        tree.close()
        last = right.to_pylist()[0]
        rest = [(level["left"], level["right"]) for level in last["witness"]]
        ends, lefts, rights = [0], [], []
        for witness in witnesses:
            for before, after in (*witness, *rest):
                lefts.append(before)
                rights.append(after)
            ends.append(len(lefts))
        levels_of_all = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        added = {
            "witness": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), levels_of_all),
            "subroot": pa.array([last["subroot"]] * len(left), pa.string()),
            "root": pa.array([last["root"]] * len(left), pa.string()),
        }
        columns = [added[f.name] if f.name in added else left.column(f.name) for f in arrow]
        return pa.Table.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return kept.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(attach, schema)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds each leaf's place in its tree and the tree's size.

    Leaves are sorted over many tasks; a leaf's place follows from its place in
    its task and the counts of the tasks before, so a tree of any size is split.
    """
    spark = leaves.sparkSession
    marked = leaves.orderBy("tree", *order).select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row"))
    marked = materialize(marked, new_output_dir(spark, "sorted_leaves"))
    counts = marked.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("number"))
    tree = Window.partitionBy("tree")
    before = F.sum("number").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("number").over(tree).alias("size"))
    return marked.join(starts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def _joined(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """tree, place, witness and root of ``nodes``, for trees of any size."""
    spark = nodes.sparkSession
    stages = [nodes]
    while not stages[-1].where("size > 1").isEmpty():
        stages.append(materialize(_raise_blocks(stages[-1], fanout, levels), new_output_dir(spark, "blocks")))
    found = stages.pop().select("tree", "place", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    while stages:
        found = _attach_witnesses(stages.pop(), found, fanout, levels).select("tree", "place", "witness", "subroot", "root")
    return found


def with_witnesses(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """``rows`` with subroot (of the row's group), root (of all rows) and witness.

    ``leaf`` names the column with a row's digest; in a group, rows stand by
    ``order`` and then by leaf, nulls first. Groups stand in bytewise order with
    null first. Repeated rows are leaves of their own. Other columns stay as they
    are, whatever their names; an empty table gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    # A leading mark keeps a null group apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.struct("*").alias("fields"), tree.alias("tree"), F.col(leaf).alias("digest"), F.col(order).alias("key"))
    # Written first, since sorting looks at its input twice and digests of whole texts are costly.
    leaves = materialize(leaves, new_output_dir(spark, "unsorted_leaves"))
    leaves = materialize(_numbered(leaves, ["key", "digest"]), new_output_dir(spark, "leaves"))
    blocks = materialize(_raise_blocks(leaves, fanout, levels), new_output_dir(spark, "blocks"))
    groups = _joined(blocks, fanout, levels)
    groups = materialize(groups, new_output_dir(spark, "groups"))
    tops = _numbered(groups.select("tree", F.col("subroot").alias("digest")).distinct().select(F.lit("").alias("tree"), "digest", F.col("tree").alias("key")), ["key"])
    tops = materialize(tops, new_output_dir(spark, "subroots"))
    joined = _joined(tops.select("tree", "place", "size", "digest"), fanout, levels).select("place", F.col("witness").alias("rest"), "root")
    summit = tops.select("place", F.col("key").alias("tree")).join(joined, "place").drop("place")
    above = groups.drop("root").join(summit, "tree").select("tree", "place", F.concat("witness", "rest").alias("witness"), "subroot", "root")
    attached = _attach_witnesses(leaves.select("fields", "tree", "place", "size", "digest"), above, fanout, levels)
    return attached.select("fields.*", "subroot", "root", "witness")
