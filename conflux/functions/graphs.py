"""Connected components of large graphs held as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.session import materialize, new_output_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); a component is its smallest node.

    Alternates two steps until no edge changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours to
    the smallest. The number of steps grows with the logarithm of the graph's
    size, and a node with very many neighbours costs one partial minimum per
    task. Each pair of steps is written to the shared folder, so a lost executor
    repeats one step only. Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    current = edges.select("src", "dst").where("src is not null and dst is not null")
    loops = current.where("src = dst").select("src", "dst").distinct()
    current = materialize(current.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), new_output_dir(spark, "edges"))
    state = _state(current)
    while state[0]:
        current = materialize(_small_star(_large_star(current)), new_output_dir(spark, "edges"))
        if (now := _state(current)) == state:
            break
        state = now
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    linked = current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
    alone = loops.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return linked.unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def _state(edges: DataFrame) -> tuple:
    digest = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).where("src <> dst").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    own = lowest.select("src", F.col("low").alias("dst"))
    return moved.unionByName(own).where("src <> dst").distinct()
