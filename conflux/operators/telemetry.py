"""Request outcomes, run telemetry, the run log and latency statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.functions.times import utc_date
from conflux.sources.tables import read_if_exists

REQUEST_KEY = ["run_id", "source", "endpoint", "league_id", "season", "ticker", "request_date", "base_currency"]
REQUEST_KEY_TYPES = {"league_id": "bigint", "season": "int", "ticker": "string", "request_date": "date", "base_currency": "string"}

RUN_LOG_SCHEMA = (
    "run_id bigint, timestamp timestamp, processing_time_ms bigint, api_call_count int, error_rate double, "
    "sports_latency_ms bigint, football_latency_ms bigint, raw_teams_count_sports bigint, raw_teams_count_football bigint, "
    "exported_count_sports bigint, exported_count_football bigint, execution_status string"
)
RUN_LOG_COLUMNS = [c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]


def request_outcomes(replies: DataFrame) -> DataFrame:
    """Collapse retried attempts into one outcome per logical request (nulls equal nulls).

    Key columns a source does not carry count as null.

    One aggregation: the final attempt is picked with ``max_by``, so a request
    retried many times never needs its attempts sorted.
    """
    for name, typ in REQUEST_KEY_TYPES.items():
        if name not in replies.columns:
            replies = replies.withColumn(name, F.lit(None).cast(typ))
    final = F.max_by(F.struct("http_status", "error"), F.struct("requested_at", "reply_id"))
    agg = replies.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        final.alias("_final"),
        F.coalesce(F.sum("latency_ms"), F.lit(0)).cast("bigint").alias("total_latency_ms"),
        F.min("requested_at").alias("first_requested_at"),
    )
    return agg.select(
        *REQUEST_KEY,
        "attempts",
        F.col("_final.http_status").alias("final_status"),
        F.coalesce(F.col("_final.http_status") == 200, F.lit(False)).alias("succeeded"),
        F.col("_final.error").alias("last_error"),
        "total_latency_ms",
        "first_requested_at",
    )


def run_metrics(flagged: DataFrame, chosen_teams: DataFrame, conformed: DataFrame) -> DataFrame:
    """The telemetry record of each standings run.

    ``flagged`` is every provider attempt with ``has_error``; ``chosen_teams``
    the teams reply chosen per batch (with ``item_count``); ``conformed`` the
    exported standings rows. All inputs reduce to one row per run before the
    joins, so the joins are between small per-run tables.
    """
    end_us = F.unix_micros("requested_at") + F.col("latency_ms").cast("bigint") * 1000
    per_run = flagged.groupBy("run_id").agg(
        F.min("requested_at").alias("timestamp"),
        F.floor((F.max(end_us) - F.min(F.unix_micros("requested_at"))) / 1000).cast("bigint").alias("processing_time_ms"),
        F.coalesce(F.sum(F.when(F.col("source") == "sports_a", F.col("latency_ms"))), F.lit(0)).cast("bigint").alias("sports_latency_ms"),
        F.coalesce(F.sum(F.when(F.col("source") == "football_b", F.col("latency_ms"))), F.lit(0)).cast("bigint").alias("football_latency_ms"),
    )
    outcomes = request_outcomes(flagged).groupBy("run_id").agg(
        F.count_if("succeeded").cast("int").alias("api_call_count"),
        (F.count_distinct(F.when(~F.col("succeeded"), F.col("source"))) * 0.5).cast("double").alias("error_rate"),
    )
    raw = chosen_teams.groupBy("run_id").agg(
        F.coalesce(F.sum(F.when(F.col("provider") == "sports_a", F.col("item_count"))), F.lit(0)).cast("bigint").alias("raw_teams_count_sports"),
        F.coalesce(F.sum(F.when(F.col("provider") == "football_b", F.col("item_count"))), F.lit(0)).cast("bigint").alias("raw_teams_count_football"),
    )
    exported = conformed.groupBy("run_id").agg(
        F.count_if(F.col("provider") == "sports_a").cast("bigint").alias("exported_count_sports"),
        F.count_if(F.col("provider") == "football_b").cast("bigint").alias("exported_count_football"),
    )
    joined = per_run.join(outcomes, "run_id", "left").join(raw, "run_id", "left").join(exported, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "run_id",
        "timestamp",
        "processing_time_ms",
        F.coalesce("api_call_count", F.lit(0)).alias("api_call_count"),
        F.coalesce("error_rate", F.lit(0.0)).alias("error_rate"),
        "sports_latency_ms",
        "football_latency_ms",
        F.coalesce("raw_teams_count_sports", zero).alias("raw_teams_count_sports"),
        F.coalesce("raw_teams_count_football", zero).alias("raw_teams_count_football"),
        F.coalesce("exported_count_sports", zero).alias("exported_count_sports"),
        F.coalesce("exported_count_football", zero).alias("exported_count_football"),
        F.when(F.coalesce("error_rate", F.lit(0.0)) == 0, "SUCCESS").otherwise("PARTIAL_WARNING").alias("execution_status"),
    )


def read_run_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The run log at ``path``, or None when it does not exist yet."""
    return read_if_exists(spark, path, RUN_LOG_SCHEMA)


def append_run_log(metrics: DataFrame, path: str) -> DataFrame:
    """Append runs not yet logged to the run log at ``path`` (created on first use); return the whole log.

    A rerun or restart of a logged run adds nothing, and logged rows are never
    rewritten: the write is an append of the anti-joined new runs.
    """
    spark = metrics.sparkSession
    rows = metrics.select(*RUN_LOG_COLUMNS)
    existing = read_run_log(spark, path)
    if existing is not None:
        rows = rows.join(existing.select("run_id"), "run_id", "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def telemetry_summary(run_log: DataFrame) -> DataFrame:
    """Daily (UTC) summary of logged runs."""
    return run_log.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg((F.col("execution_status") == "SUCCESS").cast("double")).alias("success_share"),
        F.avg("sports_latency_ms").alias("avg_sports_latency_ms"),
        F.avg("football_latency_ms").alias("avg_football_latency_ms"),
        F.avg("processing_time_ms").alias("avg_processing_ms"),
        F.max("processing_time_ms").cast("bigint").alias("max_processing_ms"),
        F.sum(F.col("raw_teams_count_sports") + F.col("raw_teams_count_football")).cast("bigint").alias("raw_teams"),
        F.sum(F.col("exported_count_sports") + F.col("exported_count_football")).cast("bigint").alias("exported_rows"),
    )


def latency_percentiles(replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 latency per source (rank error about 1/accuracy), exact n.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a source holding most attempts costs no more memory.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    agg = replies.where(F.col("latency_ms").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("source", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
