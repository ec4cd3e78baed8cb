"""Stable output locations under the shared folder, one per landing folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from conflux.session import shared_dir

# Storage layout of the tables below; a new layout gets new folders, so state
# written by an older layout (stream checkpoints, logs) is never mixed in.
LAYOUT = "v6"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table ``name`` derived from the landing folder ``root`` is kept.

    The path is the same on every run, so a rerun replaces or appends to the
    same table, and two landing folders never share one. ``root`` should be an
    absolute path or a URI, which names the same folder from anywhere.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "tables", LAYOUT, name, digest)
