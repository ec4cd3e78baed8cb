"""Tailoring jobs over postings and tailoring replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.picks import latest_per_key
from conflux.functions.runs import LatestRows
from conflux.operators import documents as ops
from conflux.operators.postings import STATE_COLUMNS
from conflux.operators.scoring import reply_text
from conflux.plans.paths import table_path
from conflux.session import materialize, new_output_dir
from conflux.sources.tables import read_table

DOCUMENT_SCHEMA = "slug string, reply_id bigint, company_name string, outreach_message string, tailored_summary string"
TAILORED_SCHEMA = "document_id bigint, slug string, job_id string, company string, document string, outreach string, source string, name string"
# Where master documents take the summary, and the bullets of the current job.
MASTER_SECTIONS = [
    ops.Section("## About", "## Toolbox", "summary"),
    ops.Section("### Now:", "### Before:", "bullets", bullets=True),
]


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posting_state").select(*STATE_COLUMNS)


def tag_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary terms each posting description mentions."""
    return ops.tag_keywords(_postings(spark, root))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """First three matched keywords for display, with a default."""
    return ops.tag_keywords(_postings(spark, root)).select("job_id", ops.top_tags(F.col("keywords")).alias("top_tech"))


def classify_first_match(spark: SparkSession, root: str) -> DataFrame:
    """A pain-point statement per posting by the first matching rule."""
    return ops.classify_first_match(_postings(spark, root))


def rendered(postings: DataFrame) -> DataFrame:
    """Templates filled from each posting's display tags and pain point."""
    tags = ops.tag_keywords(postings).select("job_id", ops.top_tags(F.col("keywords")).alias("top_tech"))
    pains = ops.classify_first_match(postings)
    rows = postings.join(tags, "job_id").join(pains, "job_id")
    return ops.render_templates(rows, F.col("top_tech"), F.col("pain_points"))


def render_templates(spark: SparkSession, root: str) -> DataFrame:
    """Summary, bullets, outreach note and tailoring prompt per posting with a description."""
    return rendered(_postings(spark, root))


def slug_keys(spark: SparkSession, root: str) -> DataFrame:
    """File-safe keys of every company in two forms."""
    return ops.slug_keys(_postings(spark, root))


def tailor_replies(replies: DataFrame) -> DataFrame:
    """Usable tailoring replies: a JSON object with string company_name and outreach_message."""
    v = F.try_parse_json(reply_text(F.col("body")))

    def text_field(name: str):
        node = F.variant_get(v, f"$.{name}", "variant")
        return F.when(F.coalesce(F.schema_of_variant(node) == "STRING", F.lit(False)), F.variant_get(node, "$", "string"))

    rows = replies.where((F.col("task") == "tailor") & (F.col("http_status") == 200)).select(
        "reply_id",
        "subject_id",
        "requested_at",
        text_field("company_name").alias("company_name"),
        text_field("outreach_message").alias("outreach_message"),
        text_field("tailored_summary").alias("tailored_summary"),
        F.when(
            F.coalesce(F.schema_of_variant(F.variant_get(v, "$.tailored_bullet_points", "variant")) == "ARRAY<STRING>", F.lit(False)),
            F.variant_get(v, "$.tailored_bullet_points", "array<string>"),
        ).alias("bullets"),
    )
    return rows.where(F.col("company_name").isNotNull() & F.col("outreach_message").isNotNull())


def latest_documents(replies: DataFrame) -> DataFrame:
    """One outreach document per company slug: the latest usable tailoring reply."""
    rows = tailor_replies(replies).withColumn("slug", ops.underscore_slug(F.col("company_name")))
    best = latest_per_key(rows.select("slug", "reply_id", "requested_at", "company_name", "outreach_message", "tailored_summary"), ["slug"], ["requested_at", "reply_id"])
    return best.select("slug", "reply_id", "company_name", "outreach_message", "tailored_summary")


def write_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store each outreach document under its slug, replacing an earlier one; return the rows stored now."""
    table = LatestRows(spark, target or table_path(spark, root, "outreach_documents"), DOCUMENT_SCHEMA, "slug")
    return table.put(latest_documents(read_table(spark, root, "model_replies")))


def _targets(spark: SparkSession, root: str) -> DataFrame:
    """Each master document with its posting's summary, bullets and outreach note.

    The latest usable tailoring reply for the posting supplies them; otherwise
    the templates do. Masters whose posting is missing or has no description
    are left out.
    """
    base = rendered(_postings(spark, root))
    replies = tailor_replies(read_table(spark, root, "model_replies")).withColumnRenamed("subject_id", "job_id")
    model = latest_per_key(replies.select("job_id", "requested_at", "reply_id", "tailored_summary", "bullets", "outreach_message"), ["job_id"], ["requested_at", "reply_id"])
    merged = base.join(model, "job_id", "left").select(
        "job_id",
        "company",
        F.coalesce("tailored_summary", "summary").alias("summary"),
        F.coalesce(model["bullets"], base["bullets"]).alias("bullets"),
        F.coalesce("outreach_message", "outreach").alias("outreach"),
        F.when(F.col("reply_id").isNotNull(), "model").otherwise("rules").alias("source"),
    )
    return read_table(spark, root, "master_documents").join(merged, "job_id")


def rewrite_sections(spark: SparkSession, root: str, sections: list[ops.Section] = MASTER_SECTIONS) -> DataFrame:
    """Each master document with its marked sections rewritten for its target posting."""
    return ops.rewrite_sections(_targets(spark, root), sections, key="document_id", text="markdown")


def tailor_documents(spark: SparkSession, root: str, target: str | None = None, sections: list[ops.Section] = MASTER_SECTIONS) -> DataFrame:
    """Store one tailored document and outreach note per master document, replacing earlier ones.

    Documents are named by company slug, job id and document id, so postings of
    one company never replace each other.
    """
    rows = materialize(_targets(spark, root), new_output_dir(spark, "targets"))
    rewritten = ops.rewrite_sections(rows, sections, key="document_id", text="markdown").withColumnRenamed("markdown", "document")
    slug = ops.underscore_slug(F.coalesce("company", F.lit("")))
    notes = rows.select("document_id", slug.alias("slug"), "job_id", "company", "outreach", "source")
    named = notes.join(rewritten, "document_id").withColumn("name", F.concat_ws("-", "slug", "job_id", F.col("document_id").cast("string")))
    table = LatestRows(spark, target or table_path(spark, root, "tailored_documents"), TAILORED_SCHEMA, "name")
    return table.put(named.select(*[f.split(" ")[0] for f in TAILORED_SCHEMA.split(", ")]))
