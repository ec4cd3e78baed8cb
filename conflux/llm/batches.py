"""Run a Python function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from conflux.session import ship_package

# Texts handed to the function at once: enough to fill vector operations, few
# enough that a run of very long texts stays small in memory.
MAX_CHARS = 1_000_000


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows that Spark sends to Python at once. Texts can be long, and a batch is
# held several times over on its way.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Ship the package, and keep the session's Arrow batches small unless they were set already."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def text_groups(texts: list[str | None], max_chars: int = MAX_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges of at most ``max_chars`` characters, or of one text."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > max_chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    documents: DataFrame,
    make: Callable[[], Callable[[list[str | None]], list]],
    outputs: str,
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """doc_id, the ``keep`` columns and the ``outputs`` columns for every row.

    ``make`` runs once per task and returns a function from a list of texts to
    one list (or Arrow array) per output column, in the order of the texts.
    """
    prepare(documents.sparkSession)
    kept = documents.select("doc_id", *[c.alias(n) for n, c in (keep or {}).items()], F.col("text").alias("__text"))
    added = _parse_datatype_string(outputs)
    schema = StructType([*kept.schema.fields[:-1], *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for start, end in text_groups(texts):
                part = [c.slice(start, end - start) for c in batch.columns[:-1]]
                new = apply(texts[start:end])
                columns = [*part, *new]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return kept.mapInArrow(run, schema)
