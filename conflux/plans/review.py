"""Code review jobs: reviewable files, prompt bundles, reviews and patched corpora."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators import corpus as ops
from conflux.plans.paths import table_path
from conflux.publish import replace_table
from conflux.session import materialize, new_output_dir
from conflux.sources.folders import list_files, with_content
from conflux.sources.tables import read_table

PATCHED_SCHEMA = "corpus_id string, path string, content binary, source string"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_files")


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Reviewable text files of every corpus, decoded."""
    return ops.scan_corpus(_files(spark, root))


def scan_folder(spark: SparkSession, folder: str, name: Callable[[Column], Column] = lambda written: written) -> DataFrame:
    """Reviewable text files of a folder tree with one folder per corpus, decoded.

    ``name`` turns folder and file names back if they were escaped when written.
    Files that are not reviewed are listed but never opened.
    """
    listed = list_files(spark, folder).where(ops.reviewable(name(F.col("path")), F.col("n_bytes")))
    files = with_content(listed, folder)
    return files.select(name(F.col("folder")).alias("corpus_id"), name(F.col("path")).alias("path"), "n_bytes", ops.decode_utf8(F.col("content")).alias("text"))


def bundle_documents(spark: SparkSession, root: str) -> DataFrame:
    """One prompt bundle per corpus."""
    return ops.bundle_documents(ops.scan_corpus(_files(spark, root)))


def overlay_documents(spark: SparkSession, root: str) -> DataFrame:
    """Patched corpora: base files overlaid by review patches and the generated README."""
    return ops.overlay_documents(_files(spark, root), ops.review_replies(read_table(spark, root, "model_replies")))


def review_corpora(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Review every corpus: prompt from its bundle, the latest usable review, the patched corpus.

    The patched files of all corpora replace the table at ``target``; the result has one row per
    corpus with its prompt, review and patch counts.
    """
    files = _files(spark, root)
    prompts = ops.review_prompts(ops.bundle_documents(ops.scan_corpus(files)))
    reviews = materialize(ops.review_replies(read_table(spark, root, "model_replies")), new_output_dir(spark, "reviews"))
    path = target or table_path(spark, root, "patched_corpora")
    replace_table(ops.overlay_documents(files, reviews), path)
    counts = spark.read.schema(PATCHED_SCHEMA).parquet(path).groupBy("corpus_id").agg(
        F.count_if(F.col("source") == "base").alias("files_kept"),
        F.count_if(F.col("source") == "patch").alias("files_patched"),
        F.count_if(F.col("source") == "readme").alias("readme_files"),
    )
    score = F.variant_get(F.variant_get("v", "$.match_score", "variant"), "$", "int")
    summary = reviews.select(
        "corpus_id",
        "reply_id",
        F.when(F.schema_of_variant(F.variant_get("v", "$.match_score", "variant")).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), score).alias("review_score"),
        F.try_variant_get("v", "$.review_summary", "string").alias("review_summary"),
    )
    return prompts.join(summary, "corpus_id", "left").join(counts, "corpus_id", "left").select(
        "corpus_id", "file_count", "prompt", "reply_id", "review_score", "review_summary",
        F.coalesce("files_kept", F.lit(0)).alias("files_kept"),
        F.coalesce("files_patched", F.lit(0)).alias("files_patched"),
        F.coalesce("readme_files", F.lit(0)).alias("readme_files"),
    )
