"""Jobs over the tables of a data folder, each with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm import bpe_codec, common_lines, language, near_duplicates, packing, personal_data, quality_network, quality_rules, repeated_spans, token_counts, vector_search
from conflux.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network trained on the labelled ones."""
    return language.identify_languages(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), limit=512)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a network trained on the quality labels."""
    return quality_network.grade_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), width=3, percent=85)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the verdict of the quality rules for every document."""
    return quality_rules.apply_quality_rules(read_table(spark, root, "documents"))


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_codec.encoding_digests(read_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    return repeated_spans.repeated_text_report(read_table(spark, root, "documents"), width=400)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return vector_search.top_inner_products(read_table(spark, root, "embeddings"), every=100, k=10)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), capacity=1024, end_id=2)


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """A digest of every document's text without the lines of 40 characters and more that five documents hold."""
    left = common_lines.without_common_lines(read_table(spark, root, "documents"), min_length=40, min_documents=5)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
