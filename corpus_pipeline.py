"""Turn a table of raw documents into packed training sequences.

Each stage reads what the one before it wrote, so a failed run repeats one
stage at most. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm import language, near_duplicates, packing, personal_data, repeated_spans
from conflux.session import materialize, new_output_dir
from conflux.sources.tables import read_table


def _measured(documents: DataFrame) -> DataFrame:
    """n_chars follows the changed text."""
    if "n_chars" not in documents.columns:
        return documents
    kind = documents.schema["n_chars"].dataType
    return documents.select(*[F.length("text").cast(kind).alias(c) if c == "n_chars" else F.col(c) for c in documents.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text or letters and those in no language of column ``lang`` go."""
    return language.with_known_language(docs, *language.train_to_reject(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row stays of each group that shares 80 percent of its five-word shingles.

    Rows are told apart by keys of their own, so rows that repeat a doc_id or have none are compared like all others.
    """
    keyed = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), new_output_dir(spark, "keyed"))
    rows = keyed.select(F.col("__row").alias("doc_id"), "text")
    dropped = near_duplicates.near_duplicate_groups(rows, width=5, percent=80).where("not kept").select(F.col("doc_id").alias("__row"))
    return keyed.join(dropped, "__row", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 200 bytes or 51 words and more that stand in several places are taken out."""
    return _measured(repeated_spans.without_repeated_text(docs, width=200, words=51))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return _measured(personal_data.redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenized documents are placed in sequences of 1024 tokens."""
    return packing.pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_output_dir(spark, name))
    return docs
