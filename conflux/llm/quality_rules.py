"""Rules that tell prose from junk, written with DataFrame functions alone.

Base counts come first: words, symbols, repeated lines and repeated word
triples. Texts that pass them are compared with how their language usually
looks: the Jensen-Shannon distance of their character classes and of their
common words to each language's reference, of which the nearest counts. Common
words are those that make up most of a language's texts, and the references are
averages over its texts that pass the base rules: both are learned from the
table, so any language with labelled texts has them.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.session import materialize, new_output_dir

SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
# Character classes, as they stand inside the brackets of a pattern.
SYMBOLS, UPPER, DIGITS, MARKS = r"#*$%&|<>", r"\p{Lu}", "0-9", r""".,;:!?'"()\-"""
MIN_WORDS = 50
# The two distances together may reach LIMIT, and more in short texts, whose
# histograms are rough: LIMIT + SLACK / words.
LIMIT, SLACK = 0.7, 15
COMMON_WORDS = 20  # of each language
# A lang value on fewer of the labelled rows is not learned, so there are at most 500 languages.
LEAST_SHARE = 1 / 500


def _key(word: str) -> int:
    """Numbers sort and compare faster than words."""
    return zlib.crc32(word.encode("utf-8", "surrogatepass"))


def _words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def common_words(documents: DataFrame) -> dict[str, list[str]]:
    """For each learned ``lang`` value, the words of letters alone that make up most of its texts.

    All labelled texts that are not too short for the rules count, and each spreads
    the same weight over its words, so that no long text outweighs the others.
    """
    sizes = {r["lang"]: r["count"] for r in documents.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    languages = sorted(lang for lang, size in sizes.items() if size >= LEAST_SHARE * sum(sizes.values()))
    # No filter on the words before they are exploded, and an outer explode: either would have Spark split each text again.
    split = documents.select("lang", _words(F.when(F.col("lang").isin(languages), F.col("text"))).alias("words"))
    weight = F.when(F.size("words") >= MIN_WORDS, 1_000_000 / F.size("words")).cast("long")
    weighed = split.select("lang", weight.alias("weight"), F.explode_outer("words").alias("word"))
    ranked = weighed.groupBy("lang", "word").agg(F.sum("weight").alias("weight")).where(F.col("weight").isNotNull() & F.col("word").rlike(r"^\p{L}+$"))
    ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "word")))
    words: dict[str, list[str]] = {lang: [] for lang in languages}
    for r in ranked.where(F.col("place") <= COMMON_WORDS).orderBy("lang", "place").collect():
        words[r["lang"]].append(r["word"])
    return words


def _repeated_window_words(prepared: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside three-word windows that occur twice or more."""
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    # The last two words start no whole window.
    hashed = prepared.withColumn("windows", F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.withColumn("placed", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twin = lambda p, j: (F.get("placed", j + 1)["h"] == p["h"]) | ((j > 0) & (F.get("placed", F.greatest(j - 1, F.lit(0)))["h"] == p["h"]))
    found = placed.withColumn("found", F.filter("placed", lambda p, j: F.coalesce(twin(p, j), F.lit(False))))
    covered = F.array_distinct(F.flatten(F.transform("found", lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2))))
    return found.withColumn("n_repeat_words", F.coalesce(F.when(F.col("found").isNotNull(), F.size(covered)), F.lit(0)).cast("long"))


def text_measures(documents: DataFrame, bins: list[str]) -> DataFrame:
    """doc_id, lang, the base counts and the histograms of characters and of the words in ``bins`` of every text."""
    numbers = [F.lit(k).cast("long") for k in sorted(map(_key, bins))]
    places = {k: i for i, k in enumerate(sorted(map(_key, bins)))}
    text = F.coalesce("text", F.lit(""))
    prepared = documents.select("doc_id", "lang", text.alias("text")).withColumn("words", _words(F.col("text")))
    lines = prepared.withColumn("lines", F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)))
    # Sorted with every common word's key added once, a word's count is the distance to the next key's start, less one.
    keys = F.transform(F.filter("words", lambda w: w.isin(bins)), lambda w: F.coalesce(F.crc32(w), F.lit(0)))
    common = lines.withColumn("sorted", F.sort_array(F.concat(keys, F.array(*numbers).cast("array<bigint>"))))
    common = common.withColumn("starts", F.array(*[F.array_position("sorted", k) for k in numbers], F.size("sorted").cast("long") + 1))
    # Without lower-case letters and spaces little is left to count in.
    common = common.withColumn("special", F.regexp_replace("text", "[a-z ]+", ""))
    counted = _repeated_window_words(common)
    count = lambda kind: F.regexp_count("special", F.lit(f"[{kind}]")).cast("long")
    word_chars = F.length(F.array_join("words", "")).cast("long")
    measured = counted.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        word_chars.alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.length("text").cast("long").alias("n_chars"),
        count(UPPER).alias("upper"),
        count(DIGITS).alias("digits"),
        count(MARKS).alias("marks"),
        F.array(*[(F.get("starts", F.lit(i + 1)) - F.get("starts", F.lit(i)) - 1).cast("int") for i in map(places.get, map(_key, bins))]).cast("array<int>").alias("common"),
    )
    others = F.col("word_chars") - F.col("n_symbols") - F.col("upper") - F.col("digits") - F.col("marks")
    return measured.withColumn("characters", F.array("upper", "digits", "marks", "n_symbols", F.col("n_chars") - F.col("word_chars"), others)).drop("upper", "digits", "marks", "n_chars")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def _references(measures: DataFrame, languages: list[str], n_bins: int) -> DataFrame:
    """One row: an array with the average histograms of each language."""
    usual = measures.where(F.col("lang").isin(languages) & ~F.col("base_failed") & (F.col("n_symbols") * 50 < F.col("word_chars")))
    mean = lambda name, size: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(size)]).alias(name)
    each = usual.select("lang", _shares(F.col("characters")).alias("characters"), _shares(F.col("common")).alias("common")).groupBy("lang").agg(mean("characters", 6), mean("common", n_bins))
    return each.agg(F.collect_list(F.struct("lang", "characters", "common")).alias("references"))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """doc_id, the base counts, base_failed, both distances and kept for every row.

    ``base_failed``: under 50 words, or more than half of the words lie in
    repeated three-word windows. ``kept`` also asks that the text's character
    classes and common words are near those of some language. Null texts
    count as empty and fail. The lang column groups texts for the references and
    may be null. The base rules alone decide on texts of a language too rare to
    have a reference, and on all texts if there is none. Repeated rows are judged
    row by row.
    """
    spark = documents.sparkSession
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    words = common_words(documents)
    bins = sorted({w for own in words.values() for w in own})
    measures = materialize(text_measures(documents, bins).withColumn("base_failed", failed), new_output_dir(spark, "measures"))
    nearest = lambda name: F.array_min(F.transform("references", lambda r: _distance(F.col("shares")[name], r[name])))
    judged = measures.crossJoin(F.broadcast(_references(measures, list(words), len(bins))))  # a single row of at most 500 references
    judged = judged.withColumn("shares", F.struct(_shares(F.col("characters")).alias("characters"), _shares(F.col("common")).alias("common")))
    judged = judged.withColumn("character_distance", nearest("characters")).withColumn("word_distance", nearest("common"))
    distance = F.coalesce(F.col("character_distance") + F.col("word_distance"), F.lit(0.0))
    unlearned = F.col("lang").isNotNull() & ~F.exists("references", lambda r: r["lang"] == F.col("lang"))
    usual = unlearned | (distance <= LIMIT + SLACK / F.greatest("n_words", F.lit(1)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), "character_distance", "word_distance")
