"""Find personal data in whole texts, with DataFrame functions alone.

Patterns that are right by their form (e-mail addresses, IP addresses, card
numbers with a valid check digit, international phone numbers) are always
reported. Looser candidates (national phone numbers, access keys, identity
numbers) are judged by weak supervision: several labelers vote on each
candidate by its form, by lists of known beginnings and by the words before it;
expectation-maximisation over all votes estimates how reliable each labeler is,
and a logistic classifier trained on the resulting probabilities decides.

Votes and features are yes-or-no, so learning needs only the number of
candidates for each combination of them, a table whose size does not depend on
the data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux.session import materialize, new_output_dir

# A match starts where a run of its first characters starts, or where the match
# before it ended; anywhere else it could only fail. Possessive quantifiers keep
# long runs linear.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A string that every match holds; texts without it are not searched.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
LOOSE_PATTERNS = {
    "phone": r"(?<![A-Za-z0-9+(.-])(?<![0-9)+] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{16,}+(?![A-Za-z0-9_/+=-])",
    "identity": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
}
KINDS = [*BASE_PATTERNS, "secret", "identity"]
# How issued keys begin, and words that announce personal data.
KEY_BEGINNINGS = "AKIA|ASIA|ghp_|gho_|glpat-|xoxb-|xoxp-|AIza|sk_live_|sk-|npm_"
ANNOUNCING = "phone|tel|call|mobile|fax|key|token|secret|password|ssn|social security|id"
CONTEXT = 24  # characters before a candidate
VOTES = ["form", "known", "announced", "varied"]
FEATURES = ["is_phone", "is_secret", "known", "announced", "varied", "bracketed"]


def _with_matches(documents: DataFrame) -> DataFrame:
    """Adds for each pattern the matches and, where there are any, the texts between them."""
    patterns = [(p, MARKS.get(k)) for k, p in BASE_PATTERNS.items()] + [(p, None) for p in LOOSE_PATTERNS.values()]
    text, none = F.col("__text"), F.array().cast("array<string>")
    find = lambda p, mark: F.when(F.contains(text, F.lit(mark or "")), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none)
    found = documents.withColumns({f"__hits{i}": find(p, mark) for i, (p, mark) in enumerate(patterns)})
    found = found.withColumns({f"__gaps{i}": F.when(F.size(f"__hits{i}") > 0, F.split(text, p, -1)).otherwise(none) for i, (p, _) in enumerate(patterns)})
    # Where each match ends, counted from the end of the one before it.
    steps = {f"__steps{i}": F.zip_with(F.slice(f"__gaps{i}", F.lit(1), F.size(f"__hits{i}")), f"__hits{i}", lambda g, h: F.length(g) + F.length(h)) for i in range(len(patterns))}
    stepped = found.withColumns(steps | {f"__before{i}": _before(i) for i in range(len(BASE_PATTERNS), len(patterns))})
    return stepped.withColumns({f"__sums{i}": _block_sums(F.col(f"__steps{i}")) for i in range(len(patterns))})


def _before(number: int) -> Column:
    """The characters before each match, back to the start of the match before it at most."""
    last = lambda i: F.coalesce(F.get(f"__hits{number}", i - 1), F.lit(""))
    return F.transform(f"__gaps{number}", lambda gap, i: F.lower(F.right(F.concat(last(i), gap), F.lit(CONTEXT))))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _block(numbers: Column) -> Column:
    """Numbers are added up in blocks of this many, so that the work stays far from the square of their count."""
    return F.ceil(F.sqrt(F.size(numbers) + F.lit(1))).cast("int")


def _block_sums(numbers: Column) -> Column:
    """The sum of each block but the last."""
    size = _block(numbers)
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / size).cast("int")), lambda b: _sum(F.slice(numbers, b * size + 1, size)))


def _matches(kind: str, number: int, **more: Callable[[Column], Column]) -> Column:
    """Matches of one pattern as (kind, start, end, value), in code points; ``more`` adds fields by a match's number."""
    hits, steps, sums = (F.col(f"__{name}{number}") for name in ("hits", "steps", "sums"))
    size = _block(steps)

    def placed(value: Column, i: Column) -> Column:
        block = F.floor(i / size).cast("int")
        end = _sum(F.slice(sums, F.lit(1), block)) + _sum(F.slice(steps, block * size + 1, i - block * size + 1))
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), *[field(i).alias(name) for name, field in more.items()])

    return F.transform(hits, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)

    def weigh(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + weigh(i)) % 10 == 0


def base_spans() -> Column:
    """Spans of the four strict kinds, by kind and then by place."""
    octet = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{octet}(?:\.{octet}){{3}}$"),
        "card": lambda s: _luhn(s["value"]),
        "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
    }
    return F.concat(*[F.filter(_matches(kind, i), checks[kind]) for i, kind in enumerate(BASE_PATTERNS)])


def _in_blocks(spans: Column) -> Column:
    """Spans with a start and an end, sorted by them and cut into blocks with a start and an end of their own."""
    size = _block(spans)

    def block(b: Column) -> Column:
        own = F.slice(spans, b * size + 1, size)
        return F.struct(F.get(own, F.lit(0))["start"].alias("start"), F.array_max(F.transform(own, lambda s: s["end"])).alias("end"), own.alias("spans"))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / size).cast("int")), block)
    return F.when(F.size(spans) > 0, blocks).otherwise(F.array().cast("array<struct<start:int,end:int,spans:array<struct<start:int,end:int,kind:string>>>>"))


def _by_place(spans: Column) -> Column:
    return F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))


def loose_spans(blocks: Column) -> Column:
    """Looser candidates that touch no base span, with the labelers' votes and the features.

    ``blocks`` holds the base spans as :func:`_in_blocks` cuts them.
    """
    before = lambda number: lambda i: F.get(f"__before{number}", i)
    found = F.concat(*[_matches(kind, i, before=before(i)) for i, kind in enumerate(LOOSE_PATTERNS, len(BASE_PATTERNS))])
    touch = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    # Only the spans of those blocks are compared that a candidate touches as a whole.
    apart = F.filter(found, lambda s: ~F.exists(blocks, lambda b: touch(b, s) & F.exists(b["spans"], lambda span: touch(span, s))))
    apart = F.when(F.size(blocks) > 0, apart).otherwise(found)

    def judged(s: Column) -> Column:
        value, start = s["value"], s["start"]
        area = F.substring(_digits(value), F.lit(1), F.lit(3))
        known = F.when(s["kind"] == "secret", value.rlike(f"^(?:{KEY_BEGINNINGS})")).when(s["kind"] == "phone", area.rlike("^[2-9]")).otherwise(~area.isin("000", "666") & ~area.startswith("9"))
        distinct = F.size(F.array_distinct(F.split(value, "")))
        facts = {
            "form": F.when(s["kind"] == "secret", value.rlike("[0-9].*[0-9]") & ~value.rlike("[a-z]{6}")).otherwise(True),
            "known": known,
            "announced": s["before"].rlike(rf"(?:^|[^a-z])(?:{ANNOUNCING})[^a-z0-9]*(?:is|no|number)?[^a-z0-9]*$"),
            "varied": distinct >= F.when(s["kind"] == "secret", 10).otherwise(5),
            "is_phone": s["kind"] == "phone",
            "is_secret": s["kind"] == "secret",
            "bracketed": value.contains("("),
        }
        return F.struct(s["kind"].alias("kind"), start.alias("start"), s["end"].alias("end"), *[v.cast("int").alias(k) for k, v in facts.items()])

    return F.transform(apart, judged)


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate_reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a combination of votes marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. Each starts as right in
    four of five cases, and one imagined vote either way keeps rates off 0 and 1.
    """
    total = sum(n for _, n in patterns)
    width = len(patterns[0][0]) if patterns else 0
    share, hit, alarm = 0.5, [0.8] * width, [0.2] * width
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _n in patterns:
            yes = math.log(share) + sum(math.log(h if v else 1 - h) for v, h in zip(votes, hit, strict=True))
            no = math.log(1 - share) + sum(math.log(a if v else 1 - a) for v, a in zip(votes, alarm, strict=True))
            belief[votes] = _sigmoid(yes - no)
        true = sum(n * belief[v] for v, n in patterns)
        share = (true + 1) / (total + 2)
        for k in range(width):
            hit[k] = (sum(n * belief[v] * v[k] for v, n in patterns) + 1.6) / (true + 2)
            alarm[k] = (sum(n * (1 - belief[v]) * v[k] for v, n in patterns) + 0.4) / (total - true + 2)
    return belief


def fit_classifier(rows: list[tuple[tuple[int, ...], float, int]], steps: int = 500, rate: float = 1.0) -> list[float]:
    """Logistic weights (the constant first) for (features, probability, number) rows."""
    width = len(rows[0][0]) if rows else 0
    weights, total = [0.0] * (width + 1), sum(n for *_, n in rows)
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, probability, n in rows:
            error = n / total * (_sigmoid(weights[0] + sum(w * f for w, f in zip(weights[1:], features, strict=True))) - probability)
            slope[0] += error
            for k, f in enumerate(features):
                slope[k + 1] += error * f
        weights = [w - rate * s for w, s in zip(weights, slope, strict=True)]
    return weights


def learn(candidates: DataFrame) -> list[float]:
    """Classifier weights from a table with the arrays of :func:`loose_spans` in column ``__loose``."""
    facts = list(dict.fromkeys([*VOTES, *FEATURES]))
    table = candidates.select(F.inline("__loose")).groupBy(*facts).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns: dict[tuple[int, ...], int] = {}
    for r in table:
        votes = tuple(r[v] for v in VOTES)
        patterns[votes] = patterns.get(votes, 0) + r["n"]
    belief = estimate_reliabilities(sorted(patterns.items()))
    return fit_classifier(sorted((tuple(r[f] for f in FEATURES), belief[tuple(r[v] for v in VOTES)], r["n"]) for r in table))


def all_spans(base: Column, loose: Column, weights: list[float]) -> Column:
    """Base spans and accepted candidates as (order of the kind, start, end, kind), sorted."""
    place = lambda s: F.array_position(F.lit(KINDS), s["kind"]).cast("int")
    plain = lambda s: F.struct(place(s).alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    score = lambda s: sum((s[f] * w for f, w in zip(FEATURES, weights[1:], strict=False)), F.lit(weights[0]))
    return F.sort_array(F.concat(F.transform(base, plain), F.transform(F.filter(loose, lambda s: score(s) > 0), plain)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _searched(documents: DataFrame, *kept: Column) -> DataFrame:
    """The ``kept`` columns with ``__text``, ``__base`` and ``__loose``."""
    found = _with_matches(documents.select(*kept, F.coalesce("text", F.lit("")).alias("__text"))).withColumn("__base", base_spans())
    found = found.withColumn("__sorted", _by_place(F.col("__base"))).withColumn("__blocks", _in_blocks(F.col("__sorted")))
    found = found.withColumn("__loose", loose_spans(F.col("__blocks")))
    return found.drop(*[c for c in found.columns if re.fullmatch(r"__(hits|gaps|steps|before|sums)\d+|__sorted|__blocks", c)])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, the number of spans of each strict kind, base_sha256 and spans for every row.

    ``spans`` lists ``kind:start:end`` in code points, the end exclusive, by kind
    and then by start; ``base_sha256`` digests the same list of the strict kinds.
    Null texts count as empty; repeated rows are searched row by row. Columns
    other than doc_id and text are ignored.
    """
    found = materialize(_searched(documents, F.col("doc_id")).drop("__text"), new_output_dir(documents.sparkSession, "spans"))
    number = lambda kind: F.size(F.filter("__base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(_joined(F.col("__base")), 256).alias("base_sha256")
    return found.select("doc_id", *[number(k) for k in BASE_PATTERNS], digest, _joined(all_spans(F.col("__base"), F.col("__loose"), learn(found))).alias("spans"))


def _replaced(text: Column, blocks: Column) -> Column:
    """``text`` with the spans of all blocks replaced by their kinds.

    Each block is put together apart from the others, so that a text full of spans
    is not copied once for each of them.
    """
    state = lambda out, at: F.struct(out.alias("out"), at.alias("at"))

    def replace_block(done: Column, b: Column) -> Column:
        first = done["at"]
        part = F.substring(text, first + 1, F.greatest(b["end"] - first, F.lit(0)))

        def replace(own: Column, s: Column) -> Column:
            before = F.substring(own["part"], own["at"] - first + 1, F.greatest(s["start"] - own["at"], F.lit(0)))
            out = F.when(s["start"] >= own["at"], F.concat(own["out"], before, F.lit("["), s["kind"], F.lit("]"))).otherwise(own["out"])
            return F.struct(out.alias("out"), F.greatest(own["at"], s["end"]).alias("at"), own["part"].alias("part"))

        start = F.struct(F.lit("").alias("out"), first.alias("at"), part.alias("part"))
        return F.aggregate(b["spans"], start, replace, lambda own: state(F.concat(done["out"], own["out"]), own["at"]))

    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(blocks, state(F.lit(""), F.lit(0)), replace_block, rest)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows and columns with each span in ``text`` replaced by its kind, as in ``[email]``.

    Null texts stay null. Spans that overlap are replaced as one, by the kind of
    the first. Texts are searched once: what is found is written beside the rows,
    which stay whole in one column, so that no name of theirs can clash.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    found = materialize(_searched(documents, row).drop("__text"), new_output_dir(documents.sparkSession, "spans"))
    spans = _by_place(all_spans(F.col("__base"), F.col("__loose"), learn(found)))
    text = F.col("row")["text"]
    placed = found.withColumn("__spans", spans).withColumn("__blocks", _in_blocks(F.col("__spans")))
    redacted = F.when(F.size("__spans") == 0, text).otherwise(_replaced(text, F.col("__blocks")))
    return placed.select(*[(redacted if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
