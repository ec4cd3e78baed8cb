"""Keyed rows that grow batch by batch, kept in sorted runs that are merged in levels.

Each batch adds one run. After every ``fanout`` batches their runs are merged into
one, after ``fanout`` times as many those are merged again, and so on: a table of
many batches consists of few runs, and a row is rewritten a few times at most.
Runs are split and sorted by their key, so a join with them moves the other side
only.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.picks import latest_per_key

RUN_NAME = re.compile(r"run-(\d+)-(\d+)-[0-9a-f]+$")


class SortedRuns:
    """The runs below ``folder``, of rows with the columns of ``schema``.

    A run is named for the first and last batch it holds and counts once it is
    complete, so a batch that was cut short can simply be added again. ``keep``
    may thin rows out whenever runs are merged. ``buckets`` must stay the same
    for the life of a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, buckets: int, fanout: int = 4, keep: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.folder, self.schema, self.key = spark, folder, schema, key
        self.buckets, self.fanout, self.keep = buckets, fanout, keep
        self.names: dict[tuple[int, int], str] = {}
        for path in self._complete():
            first, last = map(int, RUN_NAME.search(path).groups())
            if (first, last) not in self.names:
                self.names[first, last] = name = f"run_{uuid.uuid4().hex}"
                spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")

    def _complete(self) -> list[str]:
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        folder = hadoop(self.folder)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [status.getPath() for status in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(p.toString() for p in found if RUN_NAME.search(p.getName()) and files.exists(hadoop(p, "_SUCCESS")))

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        name = f"run_{uuid.uuid4().hex}"
        path = os.path.join(self.folder, f"run-{first}-{last}-{uuid.uuid4().hex[:8]}")
        split = rows.repartition(self.buckets, self.key)
        split.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key).option("path", path).saveAsTable(name)
        self.names[first, last] = name

    def spans(self, batch: int) -> list[tuple[int, int]]:
        """The fewest runs that hold all batches before ``batch``."""
        chosen, place = [], 0
        usable = sorted((first, -last) for first, last in self.names if last < batch)
        for first, last in usable:
            if first >= place:
                chosen.append((first, -last))
                place = 1 - last
        return chosen

    def before(self, batch: int) -> list[DataFrame]:
        """One table per run, together all rows of the batches before ``batch``."""
        return [self.spark.table(self.names[span]) for span in self.spans(batch)]

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Stores the rows of ``batch`` as a run of their own and returns it."""
        self._write(rows, batch, batch)
        return self.spark.table(self.names[batch, batch])

    def merge(self, batch: int) -> None:
        """Merges what is due once all batches before ``batch`` are complete."""
        size = self.fanout
        while batch and batch % size == 0:
            parts = [span for span in self.spans(batch) if span[0] >= batch - size]
            if len(parts) > 1:
                rows = reduce(DataFrame.union, [self.spark.table(self.names[span]) for span in parts])
                self._write(self.keep(rows) if self.keep else rows, batch - size, batch - 1)
            size *= self.fanout

    def close(self) -> None:
        """Forgets the runs' names in the session's catalog; the files stay."""
        for name in self.names.values():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.names.clear()


class LatestRows(SortedRuns):
    """Runs in which a row replaces the earlier ones with its key; a write stores only what changed."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, buckets: int = 8, fanout: int = 4):
        super().__init__(spark, folder, schema + ", written bigint", key, buckets, fanout, self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self.key], ["written"])

    def put(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Stores ``rows``, one per key, and returns them; the same batch may be stored again."""
        batch = 1 + max((last for _, last in self.names), default=-1) if batch is None else batch
        self.merge(batch)
        return self.add(rows.withColumn("written", F.lit(batch).cast("bigint")), batch).drop("written")

    def read(self) -> DataFrame:
        """The current row of every key."""
        runs = self.before(1 + max((last for _, last in self.names), default=-1))
        return self._latest(reduce(DataFrame.union, runs)).drop("written") if runs else self.spark.createDataFrame([], self.schema).drop("written")
