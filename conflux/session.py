"""Session and storage helpers shared by every job."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC session time, adaptive execution (runtime
# coalescing, skew-join splitting and broadcast conversion from real sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "conflux", **conf: str) -> SparkSession:
    """Return a session with the settings above; extra keyword settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir`` (a folder every executor can
    reach). Only when the session names none, as in local tests, a fresh local
    folder is made and registered as the checkpoint folder. A cluster without
    a checkpoint folder is an error, since no local folder is shared there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="conflux-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


# Shuffle files of a finished write are of no more use; this lets Spark drop
# them at once instead of when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at a new ``path`` and read it back.

    Used where a result feeds several sinks or a long plan: it is computed
    once, the lineage is cut, and a lost executor only re-reads files.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (cuts lineage; survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Steps that run Python inside tasks refer to functions of this package. The
    package is zipped on the driver's own disk and handed to Spark, which sends
    it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="conflux-"), "conflux"), "zip", os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
