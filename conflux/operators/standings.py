"""Sports provider replies to conformed standings tables.

Provider A (``sports_a``) wraps lists as ``{errors, response}`` with nested
team and table objects; provider B (``football_b``) sends bare lists of flat
string fields, or an object with an ``error`` key. Both are flattened to the
same columns, joined on a canonical team-name key within a batch
``(run_id, provider, league_id, season)``, and conformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.functions.jsonish import empty_json, has_key, is_array, is_object
from conflux.functions.numbers import coerce_int, digits_to_int
from conflux.functions.picks import first_per_key, latest_per_key
from conflux.functions.text import clean_key, title_case

PROVIDERS = ("sports_a", "football_b")
BATCH = ["run_id", "provider", "league_id", "season"]
REPLY_META = ["reply_id", "run_id", "league_id", "season"]

TEAM_COLUMNS = ["team_id", "team_name", "founded_year", "stadium_name", "city"]
METRICS = ["table_position", "points", "games_played", "wins", "draws", "losses", "goals_for", "goals_against"]

NESTED_TEAMS_SCHEMA = (
    "struct<response: array<struct<team: struct<id: string, name: string, founded: int>, "
    "venue: struct<name: string, city: string>>>>"
)
NESTED_STANDINGS_SCHEMA = (
    "struct<response: array<struct<league: struct<standings: array<array<struct<"
    "rank: int, points: int, team: struct<name: string>, "
    "`all`: struct<played: int, win: int, draw: int, lose: int, goals: struct<`for`: int, against: int>>>>>>>>>"
)
FLAT_TEAMS_SCHEMA = (
    "array<struct<team_key: string, team_name: string, team_founded: string, "
    "venue: struct<venue_name: string, venue_city: string>>>"
)
# Provider B's standings fields, in the order of METRICS.
FLAT_METRIC_FIELDS = [
    "overall_league_position",
    "overall_league_PTS",
    "overall_league_payed",
    "overall_league_W",
    "overall_league_D",
    "overall_league_L",
    "overall_league_GF",
    "overall_league_GA",
]
FLAT_STANDINGS_SCHEMA = "array<struct<team_name: string, " + ", ".join(f"{f}: string" for f in FLAT_METRIC_FIELDS) + ">>"

# Declared length limits of the conformed table's text columns.
LENGTH_LIMITS = {"team_id": 50, "team_name": 100, "stadium_name": 150, "city": 100}


def _error_flag(source: Column, body: Column, status: Column) -> Column:
    errors = F.get_json_object(body, "$.errors")
    bad_a = ~is_object(body) | ~empty_json(errors)
    bad_b = (is_object(body) & has_key(body, "error")) | (~is_object(body) & ~is_array(body))
    bad_body = F.when(source == "sports_a", bad_a).otherwise(bad_b)
    return F.coalesce(status != 200, F.lit(True)) | body.isNull() | bad_body


def split_error_payloads(replies: DataFrame) -> DataFrame:
    """Flag provider replies that are errors; count the items of the good ones.

    Keeps every reply of both providers, retries included, plus its run and
    batch columns and body so later steps parse only good replies.
    """
    rows = replies.where(F.col("source").isin(*PROVIDERS))
    has_error = _error_flag(F.col("source"), F.col("body"), F.col("http_status"))
    items = F.when(
        F.col("source") == "sports_a",
        F.coalesce(F.json_array_length(F.get_json_object("body", "$.response")), F.lit(0)),
    ).otherwise(F.coalesce(F.json_array_length("body"), F.lit(0)))
    return rows.withColumn("has_error", has_error).withColumn("item_count", F.when(~F.col("has_error"), items).cast("int"))


def _good(flagged: DataFrame, source: str, endpoint: str) -> DataFrame:
    return flagged.where((F.col("source") == source) & (F.col("endpoint") == endpoint) & ~F.col("has_error"))


def flatten_teams_nested(flagged: DataFrame) -> DataFrame:
    """Provider A teams: one row per listed team, ``pos`` its 0-based index."""
    good = _good(flagged, "sports_a", "teams")
    parsed = good.select(*REPLY_META, F.posexplode(F.from_json("body", NESTED_TEAMS_SCHEMA)["response"]).alias("pos", "t"))
    return parsed.select(
        *REPLY_META,
        "pos",
        F.col("t.team.id").alias("team_id"),
        F.col("t.team.name").alias("team_name"),
        F.col("t.team.founded").alias("founded_year"),
        F.col("t.venue.name").alias("stadium_name"),
        F.col("t.venue.city").alias("city"),
    )


def flatten_standings_nested(flagged: DataFrame) -> DataFrame:
    """Provider A standings: first league and first group only, one row per table row."""
    good = _good(flagged, "sports_a", "standings")
    parsed = F.from_json("body", NESTED_STANDINGS_SCHEMA)
    group = F.get(F.get(parsed["response"], 0)["league"]["standings"], 0)
    rows = good.select(*REPLY_META, F.posexplode(group).alias("pos", "s"))
    return rows.select(
        *REPLY_META,
        "pos",
        F.col("s.team.name").alias("team_name"),
        F.col("s.rank").alias("table_position"),
        F.col("s.points").alias("points"),
        F.col("s.all.played").alias("games_played"),
        F.col("s.all.win").alias("wins"),
        F.col("s.all.draw").alias("draws"),
        F.col("s.all.lose").alias("losses"),
        F.col("s.all.goals.for").alias("goals_for"),
        F.col("s.all.goals.against").alias("goals_against"),
    )


def flatten_teams_flat(flagged: DataFrame) -> DataFrame:
    """Provider B teams (bare lists) in provider A's team columns."""
    good = _good(flagged, "football_b", "teams").where(is_array(F.col("body")))
    rows = good.select(*REPLY_META, F.posexplode(F.from_json("body", FLAT_TEAMS_SCHEMA)).alias("pos", "t"))
    return rows.select(
        *REPLY_META,
        "pos",
        F.col("t.team_key").alias("team_id"),
        F.col("t.team_name").alias("team_name"),
        digits_to_int(F.col("t.team_founded")).alias("founded_year"),
        F.col("t.venue.venue_name").alias("stadium_name"),
        F.col("t.venue.venue_city").alias("city"),
    )


def flatten_standings_flat(flagged: DataFrame) -> DataFrame:
    """Provider B standings with text metrics coerced to integers (invalid or missing gives 0)."""
    good = _good(flagged, "football_b", "standings").where(is_array(F.col("body")))
    rows = good.select(*REPLY_META, F.posexplode(F.from_json("body", FLAT_STANDINGS_SCHEMA)).alias("pos", "s"))
    return rows.select(
        *REPLY_META,
        "pos",
        F.col("s.team_name").alias("team_name"),
        *[coerce_int(F.col(f"s.{field}")).alias(metric) for field, metric in zip(FLAT_METRIC_FIELDS, METRICS)],
    )


def with_name_key(df: DataFrame, aliases: DataFrame, name_col: str = "team_name") -> DataFrame:
    """Add ``name_key``: '' for a null or blank name, else the alias's canonical or the cleaned name.

    One lookup only; chains are not followed.
    """
    lookup = aliases.select(F.col("alias").alias("_cleaned"), F.col("canonical").alias("_canonical"))
    cleaned = df.withColumn("_cleaned", clean_key(F.col(name_col)))
    joined = cleaned.join(lookup, "_cleaned", "left")
    key = F.when(F.col(name_col).isNull() | (F.length("_cleaned") == 0), F.lit("")).otherwise(F.coalesce("_canonical", "_cleaned"))
    return joined.withColumn("name_key", key).drop("_cleaned", "_canonical")


def raw_names(flagged: DataFrame) -> DataFrame:
    """Every team name produced by the four flatteners."""
    parts = [flatten_teams_nested(flagged), flatten_standings_nested(flagged), flatten_teams_flat(flagged), flatten_standings_flat(flagged)]
    names = parts[0].select("team_name")
    for p in parts[1:]:
        names = names.unionByName(p.select("team_name"))
    return names


def canonicalize_names(flagged: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per distinct raw team name (null included) with its canonical join key."""
    distinct = raw_names(flagged).distinct().withColumnRenamed("team_name", "raw_name")
    return with_name_key(distinct, aliases, "raw_name").select("raw_name", "name_key")


def dedup_keep_first(rows: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``pos`` per (reply_id, name_key)."""
    return first_per_key(rows, ["reply_id", "name_key"], ["pos"])


def team_rows(flagged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both providers' team rows with ``name_key``."""
    teams = flatten_teams_nested(flagged).unionByName(flatten_teams_flat(flagged))
    return with_name_key(teams, aliases)


def chosen_replies(flagged: DataFrame, endpoint: str) -> DataFrame:
    """Per batch, the usable reply of ``endpoint`` with the latest request (then larger id)."""
    usable = flagged.where((F.col("endpoint") == endpoint) & ~F.col("has_error")).select(
        "reply_id", "run_id", F.col("source").alias("provider"), "league_id", "season", "requested_at", "item_count"
    )
    return latest_per_key(usable, BATCH)


def conformed_standings(flagged: DataFrame, aliases: DataFrame, run_ts) -> DataFrame:
    """One conformed row per surviving standings row of each batch (see module doc).

    Batches match null-safely, so a batch without a league or season still
    joins its own teams.
    """
    standings_chosen = chosen_replies(flagged, "standings").select("reply_id", *BATCH)
    teams_chosen = chosen_replies(flagged, "teams").select("reply_id", *BATCH)

    # Only the chosen replies are parsed, not their earlier attempts.
    bodies = flagged.join(standings_chosen.select("reply_id").union(teams_chosen.select("reply_id")), "reply_id", "left_semi")
    standings = flatten_standings_nested(bodies).unionByName(flatten_standings_flat(bodies))
    standings = with_name_key(standings.join(standings_chosen.select("reply_id", "provider"), "reply_id"), aliases)
    standings = first_per_key(standings, ["reply_id", "name_key"], ["pos"])

    teams = team_rows(bodies, aliases).join(teams_chosen.select("reply_id", "provider"), "reply_id")
    teams = first_per_key(teams, ["reply_id", "name_key"], ["pos"]).select(
        *[F.col(c).alias(f"t_{c}") for c in (*BATCH, "name_key")], *[c for c in TEAM_COLUMNS if c != "team_name"]
    )
    cond = [standings[c].eqNullSafe(teams[f"t_{c}"]) for c in (*BATCH, "name_key")]
    joined = standings.join(teams, cond, "left")
    return joined.select(
        "provider",
        "run_id",
        "league_id",
        F.coalesce("team_id", F.lit("Unknown")).alias("team_id"),
        title_case(F.col("name_key")).alias("team_name"),
        "founded_year",
        F.coalesce("stadium_name", F.lit("Unknown")).alias("stadium_name"),
        F.coalesce("city", F.lit("Unknown")).alias("city"),
        "season",
        *METRICS,
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
    )


def standings_trend(conformed: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each team's row compared with its row in the latest earlier run that has one.

    Runs are ordered by their first request, then id. Positive
    ``places_climbed`` means up the table. A window holds one team's rows of a
    season, one for each run.
    """
    started = flagged.groupBy(F.col("run_id").alias("_run")).agg(F.min("requested_at").alias("_started"))
    rows = conformed.join(started, F.col("run_id").eqNullSafe(F.col("_run")), "left")
    runs = Window.partitionBy("provider", "league_id", "season", "team_name").orderBy("_started", "run_id")
    return rows.select(
        "provider", "run_id", "league_id", "season", "team_name", "table_position", "points",
        F.lag("run_id").over(runs).alias("previous_run_id"),
        (F.lag("table_position").over(runs) - F.col("table_position")).alias("places_climbed"),
        (F.col("points") - F.lag("points").over(runs)).alias("points_gained"),
        (F.col("points") / F.nullif("games_played", F.lit(0))).alias("points_per_game"),
    )


def audit_row_counts(flagged: DataFrame, conformed: DataFrame, expected: int = 20) -> DataFrame:
    """Rows exported per standings batch against ``expected``; empty batches report 0.

    Batches come from every standings request, failed ones included, so a
    batch that produced nothing still appears.
    """
    batches = flagged.where(F.col("endpoint") == "standings").select(F.col("run_id"), F.col("source").alias("provider"), "league_id", "season").distinct()
    counts = conformed.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("row_count"))
    joined = batches.join(counts, [batches[c].eqNullSafe(counts[c]) for c in BATCH], "left").select(
        *[batches[c] for c in BATCH], F.coalesce(counts["row_count"], F.lit(0)).alias("row_count")
    )
    return joined.select(
        *BATCH, "row_count", F.lit(expected).cast("int").alias("expected"), (F.col("row_count") == expected).alias("passed")
    )


def check_standings_constraints(conformed: DataFrame) -> DataFrame:
    """Violation counts per (provider, rule); every rule appears for every provider."""
    not_null = F.greatest(*[F.col(c).isNull() for c in ["team_name", "season", *METRICS]])
    too_long = F.greatest(*[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in LENGTH_LIMITS.items()])
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in METRICS])
    points_bad = F.coalesce(F.col("points") != 3 * F.col("wins") + F.col("draws"), F.lit(False))
    played_bad = F.coalesce(F.col("games_played") != F.col("wins") + F.col("draws") + F.col("losses"), F.lit(False))
    dup_counts = (
        conformed.groupBy("provider", "run_id", "league_id", "team_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("provider")
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("pk_duplicate"))
    )
    row_counts = conformed.groupBy("provider").agg(
        F.count_if(not_null).alias("not_null"),
        F.count_if(too_long).alias("too_long"),
        F.count_if(negative).alias("negative"),
        F.count_if(points_bad).alias("points_mismatch"),
        F.count_if(played_bad).alias("played_mismatch"),
    )
    wide = row_counts.join(dup_counts, "provider", "left")
    rules = ["pk_duplicate", "not_null", "too_long", "negative", "points_mismatch", "played_mismatch"]
    return wide.select(
        "provider",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("violations")) for r in rules])).alias("v"),
    ).select("provider", "v.rule", "v.violations")
