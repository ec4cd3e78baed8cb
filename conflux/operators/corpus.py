"""Code corpora for review: file selection, prompt bundles and patched corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.functions.picks import latest_per_key
from conflux.operators.scoring import reply_text
from conflux.session import materialize, new_output_dir

# Path patterns (regular expressions, matched anywhere in the relative path) that are never reviewed.
IGNORE_PATTERNS = [r"\.git$", r"\.git/", r"__pycache__", r"\.DS_Store", r"\.venv", r"venv", r"env", r"\.idea", r"\.vscode", r"\.egg-info"]
# File extensions (lower-cased) that are reviewed.
TEXT_EXTENSIONS = [".py", ".sql", ".json", ".yaml", ".yml", ".md", ".txt", ".sh", ".ini", ".cfg", ".ipynb"]
MAX_FILE_BYTES = 102_400
README_PATH = "README.md"


def ignored(path: Column, patterns: list[str] = IGNORE_PATTERNS) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | path.rlike(p)
    return cond


def extension(path: Column) -> Column:
    """Lower-cased extension of the file name (leading dots of the name do not start one)."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"^\.*[^.]+.*(\.[^.]*)$", 1))


def decode_utf8(content: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def reviewable(path: Column, size: Column, patterns: list[str] = IGNORE_PATTERNS, extensions: list[str] = TEXT_EXTENSIONS, max_bytes: int = MAX_FILE_BYTES) -> Column:
    """True for a file to review: not ignored, of a listed extension, at most ``max_bytes``."""
    return ~ignored(path, patterns) & extension(path).isin(*extensions) & (size <= max_bytes)


def scan_corpus(files: DataFrame, patterns: list[str] = IGNORE_PATTERNS, extensions: list[str] = TEXT_EXTENSIONS, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Reviewable text files: not ignored, a listed extension, at most ``max_bytes``; content decoded.

    The filters run before the content column is touched, so skipped files
    are never decoded.
    """
    return files.where(reviewable(F.col("path"), F.col("length"), patterns, extensions, max_bytes)).select("file_id", "corpus_id", "path", decode_utf8(F.col("content")).alias("text"))


def bundle_documents(scanned: DataFrame) -> DataFrame:
    """One prompt text per corpus: its files in path order, each between START and END marker lines.

    The bundle of a corpus is one value, so it is assembled in one task; its
    size is that of the corpus's reviewable files (each at most 100 KiB).
    """
    piece = F.concat(
        F.lit("\n--- START FILE: "), F.col("path"), F.lit(" ---\n"), F.col("text"), F.lit("\n--- END FILE: "), F.col("path"), F.lit(" ---\n")
    )
    grouped = scanned.groupBy("corpus_id").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.array_sort(F.collect_list(F.struct("path", piece.alias("piece")))).alias("parts"),
    )
    return grouped.select("corpus_id", "file_count", F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("bundle"))


def review_replies(replies: DataFrame) -> DataFrame:
    """Per corpus, the latest review reply whose text is a JSON object, parsed to a variant ``v``."""
    cand = replies.where((F.col("task") == "review") & (F.col("http_status") == 200)).select(
        "reply_id", F.col("subject_id").alias("corpus_id"), "requested_at", F.try_parse_json(reply_text(F.col("body"))).alias("v")
    )
    cand = cand.where(F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
    return latest_per_key(cand, ["corpus_id"], ["requested_at", "reply_id"])


def safe_patch_path(path: Column) -> Column:
    """A patch path may not be absolute or climb out with a '..' segment."""
    return ~path.startswith("/") & ~path.rlike(r"(^|/)\.\.(/|$)")


def overlay_documents(files: DataFrame, reviews: DataFrame, patterns: list[str] = IGNORE_PATTERNS) -> DataFrame:
    """The patched corpus: README from the reply, then safe patches, then the base files.

    Which base files give way is found from their names alone; their contents
    are read once, past a list of the few that go. Of base files that repeat a
    path, the one modified last (then the larger file_id) stays.
    """
    spark = files.sparkSession
    readme = reviews.select(
        "corpus_id",
        F.lit(README_PATH).alias("path"),
        F.encode(F.coalesce(F.try_variant_get("v", "$.readme_content", "string"), F.lit("")), "UTF-8").alias("content"),
        F.lit("readme").alias("source"),
    )
    patches = reviews.select("corpus_id", F.explode(F.try_variant_get("v", "$.optimized_files", "map<string,string>")).alias("path", "text"))
    patches = patches.where(safe_patch_path(F.col("path")) & (F.col("path") != README_PATH)).select(
        "corpus_id", "path", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("content"), F.lit("patch").alias("source")
    )
    changed = readme.unionByName(patches)
    names = files.select("file_id", "corpus_id", "path", "modified_at").where(~ignored(F.col("path"), patterns))
    copies = names.groupBy("corpus_id", "path").agg(F.max_by("file_id", F.struct("modified_at", "file_id")).alias("last"), F.count(F.lit(1)).alias("copies"))
    older = names.join(copies.where("copies > 1"), ["corpus_id", "path"]).where("file_id <> last")
    gone = names.join(changed.select("corpus_id", "path"), ["corpus_id", "path"], "left_semi").select("file_id").union(older.select("file_id"))
    # Written first, so that Spark knows how small these are and leaves the contents in place.
    gone = materialize(gone.distinct(), new_output_dir(spark, "replaced_files"))
    reviewed = materialize(reviews.select("corpus_id"), new_output_dir(spark, "reviewed_corpora"))
    base = files.where(~ignored(F.col("path"), patterns)).join(reviewed, "corpus_id", "left_semi").join(gone, "file_id", "left_anti")
    return changed.unionByName(base.select("corpus_id", "path", "content", F.lit("base").alias("source")))


REVIEW_PROMPT_TEMPLATE = (
    "Review the code submission %s for the role %s. Score it from 1 to 10, summarise the review, "
    "return improved versions of files that need changes, and write a README.\n"
    'Reply with a JSON object: {"match_score": <int>, "review_summary": "<text>", '
    '"optimized_files": {"<path>": "<content>"}, "readme_content": "<markdown>"}\n\nFiles:\n%s'
)


def review_prompts(bundles: DataFrame, template: str = REVIEW_PROMPT_TEMPLATE) -> DataFrame:
    """The review prompt of each corpus bundle."""
    role = F.regexp_replace(F.col("corpus_id"), r"-\d+(-\d+)*$", "")
    return bundles.select("corpus_id", "file_count", F.format_string(template, F.col("corpus_id"), role, F.col("bundle")).alias("prompt"))
