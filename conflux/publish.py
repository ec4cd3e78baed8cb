"""Tables and exports at stable paths, replaced only once their successor is complete.

Rows are first written beside their target. When that has succeeded, the old
folder moves to ``_replaced`` and the new one takes its place, so a failed run
leaves the old rows where readers expect them. Nothing is deleted: what was
replaced can be brought back, or removed by whoever runs the storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folders:
    """Moving and listing folders on whatever file system holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path_of = spark._jvm.org.apache.hadoop.fs.Path
        self.files = self.path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.files.exists(self.path_of(path))

    def partitions(self, path: str) -> list[str]:
        """Names of the folders in ``path`` that hold one partition each."""
        found = [status.getPath().getName() for status in self.files.listStatus(self.path_of(path)) if status.isDirectory()]
        return sorted(name for name in found if "=" in name)

    def move(self, source: str, target: str) -> None:
        self.files.mkdirs(self.path_of(os.path.dirname(target)))
        if not self.files.rename(self.path_of(source), self.path_of(target)):
            raise OSError(f"could not move {source} to {target}")

    def replace(self, new: str, target: str, old: str) -> None:
        """Puts ``new`` in the place of ``target``, which moves to ``old`` if it exists."""
        existed = self.exists(target)
        if existed:
            self.move(target, old)
        try:
            self.move(new, target)
        except Exception:
            if existed:
                self.move(old, target)
            raise


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None, **options: str) -> None:
    """Write ``df`` so that ``path`` holds exactly its rows, or keeps its old ones if the write fails.

    With ``partition_by`` only the partitions that ``df`` has rows for are
    replaced, one after the other; the others stay. ``df`` may read from ``path``.
    """
    path = path.rstrip("/")
    version = uuid.uuid4().hex[:12]
    folders = Folders(df.sparkSession, path)
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by is None:
        parent, name = os.path.split(path)
        new = os.path.join(parent, f"_new-{version}", name)
        writer.save(new)
        folders.replace(new, path, os.path.join(parent, "_replaced", version, name))
        return
    new = os.path.join(path, f"_new-{version}")
    writer.partitionBy(partition_by).save(new)
    for name in folders.partitions(new):
        folders.replace(os.path.join(new, name), os.path.join(path, name), os.path.join(path, "_replaced", version, name))
