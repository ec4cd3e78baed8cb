"""Standings jobs: provider replies to conformed per-provider tables, audit and run log."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators import identity, standings, telemetry
from conflux.plans.paths import LAYOUT, table_path
from conflux.session import materialize, new_output_dir, shared_dir
from conflux.sinks import write_csv
from conflux.sources.tables import read_table

log = logging.getLogger(__name__)

REPLY_COLUMNS = [
    "reply_id", "run_id", "source", "endpoint", "league_id", "season", "ticker", "request_date", "base_currency",
    "requested_at", "attempt", "http_status", "latency_ms", "error", "body",
]

# Declared schema of landed provider replies, used to read them back.
LANDED_SCHEMA = (
    "reply_id bigint, run_id bigint, source string, endpoint string, league_id bigint, season int, "
    "ticker string, request_date date, base_currency string, requested_at timestamp, attempt int, http_status int, latency_ms int, error string, body string"
)


def provider_replies(spark: SparkSession, root: str) -> DataFrame:
    """Both providers' attempts; the source filter and columns reach the parquet scan."""
    return read_table(spark, root, "api_replies").where(F.col("source").isin(*standings.PROVIDERS)).select(*REPLY_COLUMNS)


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return standings.split_error_payloads(provider_replies(spark, root))


def _stored(flagged: DataFrame) -> DataFrame:
    """The flagged replies written once, so that no later step reads or checks the landed ones again."""
    return materialize(flagged, new_output_dir(flagged.sparkSession, "provider_replies"))


def _aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_aliases")


def default_run_ts(replies: DataFrame):
    """Stamp for ``ingested_at`` when none is given: the latest landed request, so reruns match."""
    return replies.agg(F.max("requested_at")).first()[0]


def split_error_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Provider replies flagged as errors or not, with the item count of good ones."""
    return _flagged(spark, root).select("reply_id", "source", "endpoint", "has_error", "item_count")


def flatten_teams_nested(spark: SparkSession, root: str) -> DataFrame:
    """Provider A teams, one row per listed team."""
    return standings.flatten_teams_nested(_flagged(spark, root))


def flatten_standings_nested(spark: SparkSession, root: str) -> DataFrame:
    """Provider A standings, first league and group, one row per table row."""
    return standings.flatten_standings_nested(_flagged(spark, root))


def flatten_teams_flat(spark: SparkSession, root: str) -> DataFrame:
    """Provider B teams in provider A's columns."""
    return standings.flatten_teams_flat(_flagged(spark, root))


def flatten_standings_flat(spark: SparkSession, root: str) -> DataFrame:
    """Provider B standings with integer metrics."""
    return standings.flatten_standings_flat(_flagged(spark, root))


def canonicalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw team name with its canonical join key."""
    return standings.canonicalize_names(_flagged(spark, root), _aliases(spark, root))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First team row per canonical name within each teams reply."""
    rows = standings.team_rows(_flagged(spark, root), _aliases(spark, root))
    return standings.dedup_keep_first(rows).select("reply_id", "name_key", "pos", *standings.TEAM_COLUMNS)


def conformed(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The conformed standings rows of every batch, without sinks."""
    return _etl_parts(spark, root, run_ts)[1]


# Microsecond timestamps with offset, so landed request times read back exactly.
LANDING_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def land_replies(replies: DataFrame, path: str) -> DataFrame:
    """Land raw reply bodies as JSON lines and read them back with the declared schema."""
    replies.select(*REPLY_COLUMNS).write.mode("errorifexists").options(**LANDING_OPTIONS).json(path)
    return replies.sparkSession.read.options(**LANDING_OPTIONS).schema(LANDED_SCHEMA).json(path)


def run_log_path(spark: SparkSession, root: str) -> str:
    """The run log kept for one landing folder, under the shared folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "run_log", LAYOUT, digest)


def standings_etl(spark: SparkSession, root: str, run_ts=None, expected: int = 20, output_dir: str | None = None, log_path: str | None = None) -> DataFrame:
    """Landed provider replies to one conformed standings table per provider and run.

    Steps: land the raw replies and read them back with a declared schema;
    flatten, canonicalise, deduplicate and join per batch; write one CSV
    table per provider under ``output_dir``, in place of the last run's; audit row counts per batch (a failed audit only
    warns); append one run-log row per run, failed runs included.
    """
    landed = land_replies(provider_replies(spark, root), new_output_dir(spark, "landed_replies"))
    flagged = _stored(standings.split_error_payloads(landed))
    ts = run_ts if run_ts is not None else default_run_ts(flagged)
    rows = materialize(standings.conformed_standings(flagged, _aliases(spark, root), ts), new_output_dir(spark, "conformed"))
    # One CSV table per provider: provider=sports_a/ and provider=football_b/.
    write_csv(rows, os.path.join(output_dir or table_path(spark, root, "standings"), "csv"), partition_by="provider")
    audit = standings.audit_row_counts(flagged, rows, expected)
    failed = audit.where(~F.col("passed"))
    n_failed = failed.count()
    if n_failed:
        sample = [tuple(r) for r in failed.limit(5).collect()]
        log.warning("row-count audit: %d batches differ from %d rows, e.g. %s", n_failed, expected, sample)
    metrics = telemetry.run_metrics(flagged, standings.chosen_replies(flagged, "teams"), rows)
    telemetry.append_run_log(metrics, log_path or run_log_path(spark, root))
    return rows


def _etl_parts(spark: SparkSession, root: str, run_ts=None):
    flagged = _stored(_flagged(spark, root))
    ts = run_ts if run_ts is not None else default_run_ts(flagged)
    rows = standings.conformed_standings(flagged, _aliases(spark, root), ts)
    return flagged, materialize(rows, new_output_dir(spark, "conformed"))


def audit_row_counts(spark: SparkSession, root: str, expected: int = 20) -> DataFrame:
    """Exported rows per standings batch against the expected count; empty batches show 0."""
    flagged, rows = _etl_parts(spark, root)
    return standings.audit_row_counts(flagged, rows, expected)


def check_standings_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the conformed table's keys, nulls, lengths and match arithmetic per provider."""
    return standings.check_standings_constraints(conformed(spark, root))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per logical request over every API source."""
    replies = read_table(spark, root, "api_replies").select(*telemetry.REQUEST_KEY, "reply_id", "requested_at", "http_status", "error", "latency_ms")
    return telemetry.request_outcomes(replies)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The telemetry record of each standings run."""
    flagged, rows = _etl_parts(spark, root)
    return telemetry.run_metrics(flagged, standings.chosen_replies(flagged, "teams"), rows)


def append_run_log(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append this landing's runs to its run log (created on first use) and return the whole log."""
    return telemetry.append_run_log(run_metrics(spark, root), log_path or run_log_path(spark, root))


def telemetry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of standings runs."""
    return telemetry.telemetry_summary(run_metrics(spark, root))


def provider_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Where the two providers' conformed standings differ, or one lacks a team."""
    return identity.provider_disagreement(conformed(spark, root))


def standings_trend(spark: SparkSession, root: str) -> DataFrame:
    """Places climbed, points gained and points per game of each team from run to run."""
    flagged, rows = _etl_parts(spark, root)
    return standings.standings_trend(rows, flagged)


def resolve_alias_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every alias resolved to the end of its chain."""
    return identity.resolve_alias_chains(_aliases(spark, root))


def team_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Both providers' team ids linked into identities through shared name keys."""
    flagged = _flagged(spark, root)
    rows = standings.dedup_keep_first(standings.team_rows(flagged, _aliases(spark, root)))
    keyed = rows.select("reply_id", "name_key", "team_id", "league_id", "season").join(
        flagged.select("reply_id", F.col("source").alias("provider")), "reply_id"
    )
    return identity.team_identity_clusters(keyed)


def latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per API source over all attempts."""
    return telemetry.latency_percentiles(read_table(spark, root, "api_replies").select("source", "latency_ms"))


def land_json(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Land every provider reply as JSON lines and return what reads back with the declared schema."""
    out = output_dir or new_output_dir(spark, "land_json")
    return land_replies(provider_replies(spark, root), out)
