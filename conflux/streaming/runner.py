"""Running a stream over what has landed so far."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(rows: DataFrame, store: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Hand every micro-batch landed so far (``availableNow``) to ``store``, then stop.

    The checkpoint records which files and state were committed. A micro-batch
    that was interrupted comes again under the same id.
    """
    query = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
