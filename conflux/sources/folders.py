"""Files of a folder tree as rows, with hidden and empty files like all others.

Spark's own file sources skip names that start with ``_`` or ``.``. Here the top
folders are dealt out to tasks, which list and read what lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from conflux.session import ship_package

LISTED = "folder string, path string, n_bytes bigint"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """folder (a child of ``root``), path below it and n_bytes of every file in the tree.

    Only the names of the top folders pass through the driver; files that lie in
    ``root`` itself belong to no folder and are left out.
    """
    ship_package(spark)
    files, base = fs.FileSystem.from_uri(root)
    folders = [(entry.base_name,) for entry in files.get_file_info(fs.FileSelector(base)) if entry.type == fs.FileType.Directory]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                top = f"{base.rstrip('/')}/{folder}"
                found = [f for f in files.get_file_info(fs.FileSelector(top, recursive=True)) if f.type == fs.FileType.File]
                yield pa.RecordBatch.from_pydict({
                    "folder": pa.array([folder] * len(found), pa.string()),
                    "path": pa.array([f.path[len(top) + 1 :] for f in found], pa.string()),
                    "n_bytes": pa.array([f.size for f in found], pa.int64()),
                })

    names = spark.createDataFrame(folders, "folder string").repartition(spark.sparkContext.defaultParallelism)
    return names.mapInArrow(run, LISTED)


def with_content(listed: DataFrame, root: str) -> DataFrame:
    """``listed`` (folder, path, n_bytes) with the content of each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for i, (folder, path) in enumerate(zip(batch.column("folder").to_pylist(), batch.column("path").to_pylist())):
                with files.open_input_stream(f"{base.rstrip('/')}/{folder}/{path}") as stream:
                    content = pa.array([stream.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content], names=["folder", "path", "n_bytes", "content"])

    return listed.select("folder", "path", "n_bytes").mapInArrow(run, LISTED + ", content binary")
