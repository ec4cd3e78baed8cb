"""Tailored documents: keyword tags, display tags, templated text, section rewrites and slugs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.functions.text import capitalize, strip_ws

# Vocabulary searched in descriptions, in the order tags are reported.
VOCABULARY = ["dbt", "airflow", "bigquery", "pyspark", "pandas", "docker", "sql", "data modeling", "analytics engineering"]
DEFAULT_TOP_TECH = ["Python", "SQL", "dbt"]
# Pain-point statements: (term, statement) rules tried in order, then the default.
PAIN_POINT_RULES = [
    ("airflow", "Orchestrating complex dependencies, resolving scheduling bottlenecks, and ensuring data consistency."),
    ("dbt", "Establishing sound data modeling, modular transformations, and optimizing analytical warehouse costs."),
]
DEFAULT_PAIN_POINT = "Scaling data delivery to analytical dashboards and resolving data pipeline latency."


def tag_keywords(postings: DataFrame, vocabulary: list[str] = VOCABULARY) -> DataFrame:
    """Vocabulary terms found as substrings of the lower-cased description, in vocabulary order."""
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    rows = postings.where(F.col("description").isNotNull()).select("job_id", F.lower("description").alias("_t"))
    return rows.select("job_id", F.filter(vocab, lambda k: F.col("_t").contains(k)).alias("keywords"))


def top_tags(keywords: Column, n: int = 3, default: list[str] = DEFAULT_TOP_TECH) -> Column:
    """The first ``n`` keywords capitalised ('dbt' kept as is), or ``default`` when there are none."""
    shown = F.transform(F.slice(keywords, 1, n), lambda k: F.when(k == "dbt", k).otherwise(capitalize(k)))
    return F.when(F.size(keywords) == 0, F.array(*[F.lit(d) for d in default])).otherwise(shown)


def classify_first_match(postings: DataFrame, rules: list[tuple[str, str]] = PAIN_POINT_RULES, default: str = DEFAULT_PAIN_POINT) -> DataFrame:
    """A statement per posting chosen by the first rule whose term occurs in the description."""
    text = F.lower(F.col("description"))
    choice = F.lit(default)
    for term, statement in reversed(rules):
        choice = F.when(text.contains(term), F.lit(statement)).otherwise(choice)
    return postings.where(F.col("description").isNotNull()).select("job_id", choice.alias("pain_points"))


# Text templates; %s placeholders are filled in the documented order.
SUMMARY_TEMPLATE = "Open to roles that centre on %s."
BULLET_TEMPLATES = [
    "Relevant tools: %s.",
    "See the sections below for projects, dates and results.",
]
OUTREACH_TEMPLATE = "To %s, about the position '%s': my document covers %s. A topic I would like to discuss: %s"
TAILOR_PROMPT_TEMPLATE = (
    "Tailor a CV for the role below.\nCompany: %s\nTitle: %s\nDescription:\n%s\n\n"
    'Reply with a JSON object with keys company_name, extracted_keywords, top_tech_stack, '
    'business_pain_points, tailored_summary, tailored_bullet_points and outreach_message.'
)


def render_templates(postings: DataFrame, top_tech: Column, pain_points: Column) -> DataFrame:
    """Summary, bullets, an outreach note and a model prompt per posting.

    ``top_tech`` is an array column joined with ', '; ``pain_points`` a text
    column. Templates are module constants and can be replaced by callers.
    """
    stack = F.array_join(top_tech, ", ")
    company = F.coalesce(F.col("company"), F.lit(""))
    title = F.coalesce(F.col("title"), F.lit(""))
    bullets = F.array(*[F.format_string(t, stack) if "%s" in t else F.lit(t) for t in BULLET_TEMPLATES])
    return postings.select(
        "job_id",
        "company",
        F.format_string(SUMMARY_TEMPLATE, stack).alias("summary"),
        bullets.alias("bullets"),
        F.format_string(OUTREACH_TEMPLATE, company, title, stack, pain_points).alias("outreach"),
        F.format_string(TAILOR_PROMPT_TEMPLATE, company, title, F.coalesce(F.col("description"), F.lit(""))).alias("prompt"),
    )


@dataclass(frozen=True)
class Section:
    """A Markdown section to replace: lines from ``start`` (a line prefix) up to ``end``.

    ``content`` names the column injected after the start line. With
    ``bullets`` the column is an array emitted as ``* item`` lines after the
    start line's own next line, which is kept.
    """

    start: str
    end: str
    content: str
    bullets: bool = False


def _section_plans(texts: DataFrame, sections: list[Section]) -> DataFrame:
    """The rewrite plan of each distinct master text: (_mid, plan) with plan an ordered segment array.

    Segment kinds: 0 emit the line; 1 a section start (emit the line, then
    that section's content); 2 the first dropped blank line of a section
    (emit '' when the injected block does not end blank). Dropped lines
    have no segment. Only distinct masters are exploded, however many rows
    share them.
    """
    lines = texts.select("_mid", F.posexplode(F.split(F.col("_text"), "\n")).alias("idx", "line"))
    w = Window.partitionBy("_mid").orderBy("idx")
    start_kind = F.lit(None).cast("int")
    for i, s in reversed(list(enumerate(sections))):
        start_kind = F.when(F.col("line").startswith(s.start), F.lit(i)).otherwise(start_kind)
    is_end = F.lit(False)
    for s in sections:
        is_end = is_end | F.col("line").startswith(s.end)
    flagged = lines.select(
        "*",
        start_kind.alias("sec"),
        F.when(start_kind.isNotNull(), 1).when(is_end, 0).alias("marker"),
        F.lead("line").over(w).alias("next_line"),
    )
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    region = flagged.select(
        "*",
        F.last("marker", ignorenulls=True).over(before).alias("prev_marker"),
        F.last(F.when(F.col("sec").isNotNull(), F.struct("idx", "sec", "line", "next_line")), ignorenulls=True).over(upto).alias("start"),
    )
    skipped = F.col("marker").isNull() & (F.coalesce(F.col("prev_marker"), F.lit(0)) == 1)
    blank = strip_ws(F.col("line")) == ""
    first_blank = F.min(F.when(skipped & blank, F.col("idx"))).over(Window.partitionBy("_mid", F.col("start.idx")))
    kind = F.when(F.col("sec").isNotNull(), 1).when(skipped & blank & (F.col("idx") == first_blank), 2).when(~skipped, 0)
    seg = F.struct(
        F.col("idx"),
        kind.alias("kind"),
        F.when(kind == 2, F.col("start.line")).otherwise(F.col("line")).alias("line"),
        F.when(kind == 2, F.col("start.sec")).otherwise(F.col("sec")).alias("sec"),
        F.when(kind == 2, F.col("start.next_line")).otherwise(F.col("next_line")).alias("next_line"),
    )
    segs = region.select("_mid", seg.alias("seg")).where(F.col("seg.kind").isNotNull())
    return segs.groupBy("_mid").agg(F.array_sort(F.collect_list("seg")).alias("plan"))


def _injected(seg: Column, sections: list[Section]) -> Column:
    """Lines a section start emits after itself, for the current row's content."""
    out = F.array().cast("array<string>")
    for i, s in reversed(list(enumerate(sections))):
        if s.bullets:
            items = F.transform(F.coalesce(F.col(s.content), F.array().cast("array<string>")), lambda b: F.concat(F.lit("* "), b))
            nxt = F.when(seg["next_line"].isNotNull(), F.array(seg["next_line"])).otherwise(F.array().cast("array<string>"))
            block = F.concat(nxt, items)
        else:
            block = F.array(F.col(s.content))
        out = F.when(seg["sec"] == i, block).otherwise(out)
    return out


def _emit(seg: Column, sections: list[Section]) -> Column:
    block = F.concat(F.array(seg["line"]), _injected(seg, sections))
    tail_filled = F.coalesce(strip_ws(F.element_at(block, -1)) != "", F.lit(False))
    return (
        F.when(seg["kind"] == 0, F.array(seg["line"]))
        .when(seg["kind"] == 1, block)
        .when(tail_filled, F.array(F.lit("")))
        .otherwise(F.array().cast("array<string>"))
    )


def _assemble(plan: Column, sections: list[Section]) -> Column:
    return F.array_join(F.flatten(F.transform(plan, lambda seg: _emit(seg, sections))), "\n")


def rewrite_sections(docs: DataFrame, sections: list[Section], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace marked sections of each document row with that row's content columns.

    Start lines are kept and followed by the content; lines are dropped until
    any end marker, which is kept (a missing end drops up to the next marker
    or the end). While dropping, one blank line is kept when the last output
    line is not blank. The line rules run once per distinct document text
    (``posexplode`` and windows); each row is then assembled from its text's
    plan in one projection, so rows sharing a text never shuffle its lines.
    """
    with_id = docs.withColumn("_mid", F.sha2(F.col(text), 256))
    plans = _section_plans(with_id.select("_mid", F.col(text).alias("_text")).distinct(), sections)
    rows = with_id.join(plans, "_mid", "left")
    assembled = _assemble(F.coalesce(F.col("plan"), F.array()), sections)
    return rows.select(key, F.when(F.col(text).isNotNull(), assembled).alias(text))


def hyphen_slug(name: Column) -> Column:
    """Lower-case; characters outside a-z, 0-9 and '-' become '-', runs collapse, ends trimmed."""
    s = F.regexp_replace(F.lower(name), r"[^a-z0-9-]", "-")
    s = F.regexp_replace(s, r"-+", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


def underscore_slug(name: Column) -> Column:
    """Lower-case; every character that is not a Unicode letter or digit becomes '_' (no collapsing)."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "_")


def slug_keys(postings: DataFrame) -> DataFrame:
    """Both slug forms of every distinct non-null company."""
    companies = postings.where(F.col("company").isNotNull()).select("company").distinct()
    return companies.select("company", hyphen_slug(F.col("company")).alias("hyphen_slug"), underscore_slug(F.col("company")).alias("underscore_slug"))
