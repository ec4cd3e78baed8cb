"""Repair conversations so that roles alternate and no turn is blank, repeated or cut off.

A repaired conversation is empty or holds pairs of a user's and an assistant's
turn, after at most one system turn. Turns can be kept, deleted, given to the
other side or inserted; the cheapest set of edits wins, and of equally cheap ones
the one whose initials (D, I, K, R) come first.

Edits are searched in blocks of consecutive turns, in parallel, once for each way
in which a block can begin and end. The blocks' results are then joined per
conversation, and the texts stream past their edits, so that a conversation of any
length is held as one letter per turn at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from conflux.llm.batches import prepare
from conflux.session import materialize, new_output_dir

BLANKS = r"\x20\x09-\x0D"
BLOCK_BITS = 7  # blocks of at most 128 turns
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# Where a conversation stands, and where each role's turn leads from there.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {START: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
COMPLETE = (START, ANSWERED)
ROLES = {"u": "user", "a": "assistant"}

# A turn as two letters: its role (s, u, a, or x for others), then its state.
FINE, CUT, GONE = ".", "~", "-"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def edits(turns: str, place: int, at: int) -> Iterator[tuple[str, int, int, int]]:
    """What can be done next: (initial, cost, turns used, where it leads)."""
    steps = NEXT[at]
    for letter, to in steps.items():
        if letter in ROLES:
            yield "I", INSERT, 0, to
    if 2 * place < len(turns):
        role, state = turns[2 * place : 2 * place + 2]
        yield "D", DELETE, 1, at
        if state != GONE:
            extra = CUT_OFF if state == CUT else 0
            for letter, to in steps.items():
                if letter == role:
                    yield "K", KEEP + extra, 1, to
                if letter in ROLES:
                    yield "R", REROLE + extra, 1, to


def least_costs(turns: str, ends: tuple[int, ...]) -> list[dict[int, float]]:
    """For each place and state, a lower bound on the cost of all turns from there on."""
    count = len(turns) // 2
    bounds: list[dict[int, float]] = [{} for _ in range(count + 1)]
    for place in range(count, -1, -1):
        here = bounds[place]
        for at in NEXT:
            used = [cost + bounds[place + 1][to] for _, cost, step, to in edits(turns, place, at) if step]
            here[at] = min(used, default=0 if at in ends else float("inf"))
        for _ in NEXT:  # insertions lead from state to state at the same place
            for at in NEXT:
                here[at] = min([here[at], *(cost + here[to] for _, cost, step, to in edits(turns, place, at) if not step)])
    return bounds


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """The least (cost, audit) that leads from ``start`` to one of ``ends`` over ``turns``, by branch and bound.

    Prefixes are extended depth first from an explicit stack, the most promising
    edit first. A prefix is given up if its cost and the bound on what follows
    are no better than the best solution so far, or if another prefix at the same
    place and state was at least as good.
    """
    bounds = least_costs(turns, ends)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        place, at, cost, audit = stack.pop()
        if (cost + bounds[place][at], audit) >= best or (cost, audit) >= reached.get((place, at), (cost + 1, "")):
            continue
        reached[place, at] = (cost, audit)
        if 2 * place == len(turns) and at in ends:
            best = (cost, audit)
        following = [(cost + more + bounds[place + step][to], initial, place + step, to, cost + more) for initial, more, step, to in edits(turns, place, at)]
        stack.extend((after, to, total, audit + initial) for _, initial, after, to, total in sorted(following, reverse=True))
    return None if best[0] == float("inf") else (int(best[0]), best[1])


Ways = dict[tuple[int, int], tuple[int, str]]


def _join_ways(first: Ways, second: Ways) -> Ways:
    """The cheapest edits over two neighbouring blocks, for each beginning and end."""
    joined: Ways = {}
    for (start, middle), (cost, audit) in first.items():
        for (begin, end), (more, rest) in second.items():
            if begin == middle:
                found = (cost + more, audit + rest)
                if (start, end) not in joined or found < joined[start, end]:
                    joined[start, end] = found
    return joined


def cheapest_repair(blocks: list[Ways]) -> tuple[int, str]:
    """(cost, audit) of a whole conversation from the edits of its blocks, joined pairwise."""
    while len(blocks) > 1:
        joined = [_join_ways(a, b) for a, b in zip(blocks[::2], blocks[1::2])]
        blocks = joined + blocks[2 * len(joined) :]
    return min(blocks[0][START, end] for end in COMPLETE if (START, end) in blocks[0])


def repaired(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of the repaired conversation, given those before and their edits."""
    at = START

    def given() -> str:
        return next(role for role in NEXT[at] if role in ROLES)

    for edit in audit:
        role, text = (given(), "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        letter = given() if edit in "IR" else role[:1]
        at = NEXT[at][letter]
        yield (role if edit == "K" else ROLES[letter]), text


def _faults(text: Column) -> tuple[Column, Column]:
    """Whether a text is blank, and whether it ends without a full stop, exclamation or question mark."""
    return ~text.rlike(rf"[^{BLANKS}]"), ~text.rlike(rf"[.!?][{BLANKS}]*\z")


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """All turns in order, each with its place in the whole table, and its faults apart from repeats."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    ordered = turns.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    blank, cut = _faults(F.col("text"))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    marked = ordered.select("*", F.monotonically_increasing_id().alias("place"), blank.alias("blank"), cut.alias("cut"), digest.alias("digest"))
    return materialize(marked, new_output_dir(conversations.sparkSession, "sorted_turns"))


def _solve_blocks(blocks: DataFrame) -> DataFrame:
    """Adds to each block (turns, whole) the cheapest edits for each beginning and end, and its illegal neighbours."""
    added = _parse_datatype_string("illegal long, ways array<struct<start:int,end:int,cost:long,audit:string>>")
    schema = StructType([*blocks.schema.fields, *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            illegal, ways = [], []
            for turns, whole in zip(batch.column("turns").to_pylist(), batch.column("whole").to_pylist()):
                roles = turns[::2]
                illegal.append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))))
                if whole:
                    found = {(START, ANSWERED): cheapest_edits(turns, START, COMPLETE)}
                else:
                    found = {(s, e): cheapest_edits(turns, s, (e,)) for s in NEXT for e in NEXT}
                ways.append([{"start": s, "end": e, "cost": f[0], "audit": f[1]} for (s, e), f in found.items() if f])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(illegal, arrow.field("illegal").type), pa.array(ways, arrow.field("ways").type)], schema=arrow)

    return blocks.mapInArrow(run, schema)


def _join_blocks(conversations: DataFrame) -> DataFrame:
    """conv_id and REPORT from each conversation's counts and its solved blocks in order."""
    schema = _parse_datatype_string("conv_id long, " + REPORT)
    schema.fields[0].dataType = conversations.schema["conv_id"].dataType
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                blocks = row.pop("blocks")
                edges = [(a["turns"][-2], b["turns"][0]) for a, b in zip(blocks, blocks[1:])]
                row["illegal"] = sum(b["illegal"] for b in blocks) + sum(a + b not in ("su", "ua", "au") for a, b in edges)
                row["cost"], row["audit"] = cheapest_repair([{(w["start"], w["end"]): (w["cost"], w["audit"]) for w in b["ways"]} for b in blocks])
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return conversations.mapInArrow(run, schema)


def _reports(turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of every conversation."""
    spark = turns.sparkSession
    lean = turns.select("conv_id", "turn", "role", "place", "blank", "cut", "digest")
    # A key that repeats very often costs one partial minimum per task.
    firsts = lean.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    flagged = lean.drop("digest").join(firsts, "place", "left").withColumn("repeat", F.col("first").isNull())
    letter = F.substring("role", 1, 1)
    code = F.concat(
        F.when(letter.isin("s", "u", "a"), letter).otherwise("x"),
        F.when(F.col("blank") | F.col("repeat"), GONE).when(F.col("cut"), CUT).otherwise(FINE),
    )
    block = F.shiftright("place", BLOCK_BITS)
    ordered = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))), lambda t: t["code"]), "")
    blocks = flagged.groupBy("conv_id", block.alias("block")).agg(
        ordered.alias("turns"),
        F.count_if("blank").alias("blank"),
        F.count_if(F.expr("repeat AND NOT blank")).alias("duplicate"),
        F.count_if(F.expr("cut AND NOT blank AND NOT repeat")).alias("truncated"),
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = lean.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"), (F.max(block) == F.min(block)).alias("whole"))
    counted = blocks.join(gaps, blocks["conv_id"].eqNullSafe(gaps["conv_id"])).drop(gaps["conv_id"])
    # Blocks are small but take time to search, so they are spread over all tasks whatever their size.
    spread = counted.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    solved = materialize(_solve_blocks(spread), new_output_dir(spark, "solved_blocks"))
    joined = solved.groupBy("conv_id").agg(
        F.first("gaps").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("block", "turns", "illegal", "ways"))).alias("blocks"),
    )
    return _join_blocks(joined)


def _replayed(conversations: DataFrame, emit, outputs: str) -> DataFrame:
    """Streams every conversation's turns past its edits; ``emit`` turns each into output rows.

    A conversation's report comes before its turns, so nothing waits in memory.
    """
    spark = conversations.sparkSession
    prepare(spark)
    turns = _sorted_turns(conversations)
    report = _reports(turns)
    names = [f.name for f in report.schema.fields[1:]]
    heads = report.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), *names)
    rows = heads.unionByName(turns.select("conv_id", "place", "role", "text"), allowMissingColumns=True)
    schema = _parse_datatype_string("conv_id long, " + outputs)
    schema.fields[0].dataType = conversations.schema["conv_id"].dataType
    arrow = to_arrow_schema(schema)

    def run(batches):
        stream = ((b, i) for b in batches for i in range(b.num_rows))
        pending = next(stream, None)

        def value(at, name):
            return at[0].column(name)[at[1]].as_py()

        def turns_of():
            nonlocal pending
            while (pending := next(stream, None)) is not None and value(pending, "place") >= 0:
                yield value(pending, "role"), value(pending, "text")

        out = []
        while pending is not None:
            head = {name: value(pending, name) for name in ("conv_id", *names)}
            rest = turns_of()
            for row in emit(head, repaired(rest, head["audit"])):
                out.append(row)
                if len(out) == 1000:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow)
                    out = []
            for _ in rest:  # deleted turns at the end
                pass
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), role, text."""

    def emit(head, turns):
        for place, (role, text) in enumerate(turns):
            yield {"conv_id": head["conv_id"], "place": place, "role": role, "text": text}

    return _replayed(conversations, emit, "place long, role string, text string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the result.

    Turns stand by ``turn``, nulls first, then by role and text. A null role or
    text counts as one space; rows with a null conv_id form one conversation. Of a
    turn's faults the first counts: blank, duplicate (role and text seen earlier),
    truncated. ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours
    that are not system and user, user and assistant, or assistant and user.
    ``repaired_sha256`` is that of the lines ``role:text``. Columns other than
    conv_id, turn, role and text are ignored; an empty table gives no rows.
    """

    def emit(head, turns):
        digest = sha256()
        for i, (role, text) in enumerate(turns):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield {**head, "repaired_sha256": digest.hexdigest()}

    return _replayed(conversations, emit, REPORT + ", repaired_sha256 string")
