"""Sinks and reruns: CSV exports, run log, monthly partitions, idempotent cleaning, no resend."""

import contextlib
import io
import os

from folders import data_root
from pyspark.sql import functions as F

from conflux.operators import members as member_ops
from conflux.plans import ads, members, postings, standings
from conflux.sinks import read_csv


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_standings_etl_writes_csv_per_provider_and_one_log_row_per_run(spark, tmp_path):
    root = data_root()
    out, log = str(tmp_path / "etl"), str(tmp_path / "log")
    rows = standings.standings_etl(spark, root, output_dir=out, log_path=log)
    assert sorted(d for d in os.listdir(os.path.join(out, "csv")) if d.startswith("provider=")) == ["provider=football_b", "provider=sports_a"]
    schema = "run_id bigint, league_id bigint, team_id string, team_name string, founded_year int, stadium_name string, city string, season int, " + ", ".join(
        f"{c} int" for c in ["table_position", "points", "games_played", "wins", "draws", "losses", "goals_for", "goals_against"]) + ", ingested_at timestamp"
    back = read_csv(spark, os.path.join(out, "csv", "provider=sports_a"), schema)
    assert back.count() == rows.where("provider = 'sports_a'").count()
    assert back.where(F.col("city").contains(",")).count() == rows.where("provider = 'sports_a' AND city LIKE '%,%'").count()
    first_log = spark.read.parquet(log).count()
    standings.standings_etl(spark, root, output_dir=str(tmp_path / "etl2"), log_path=log)
    logged = spark.read.parquet(log)
    assert logged.count() == first_log == logged.select("run_id").distinct().count()


def test_monthly_partitions_read_only_their_month(spark, tmp_path):
    path = str(tmp_path / "by_month")
    stored = ads.write_monthly_partitions(spark, data_root(), target=path)
    month = ads.read_monthly_partitions(spark, path, "2024-02-01")
    expected = stored.where(F.col("month") == F.lit("2024-02-01").cast("date"))
    assert month.count() == expected.count() > 0
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan
    nulls = ads.read_monthly_partitions(spark, path).where(F.col("month").isNull())
    assert nulls.count() == spark.read.parquet(f"{data_root()}/ad_facts.parquet").where("view_date IS NULL").count()


def test_cleaning_is_idempotent_and_ignores_case_and_padding(spark, tmp_path):
    once = members.clean_and_load(spark, data_root("odd"), target=str(tmp_path / "m1"))
    twice = member_ops.clean_emails(once)
    assert once.exceptAll(twice).count() == 0
    # Made-up emails with padding, tabs and mixed case.
    df = spark.createDataFrame([(1, " A@B.Test\t"), (2, "a@b.test"), (3, "  "), (4, None)], "user_id bigint, email string")
    assert [r.email for r in member_ops.clean_emails(df).orderBy("user_id").collect()] == ["a@b.test", "a@b.test", "", None]


def test_alert_delivery_is_not_repeated_on_rerun(spark, tmp_path):
    outbox = str(tmp_path / "outbox")
    first = postings.deliver_alerts(spark, data_root(), outbox=outbox)
    again = postings.deliver_alerts(spark, data_root(), outbox=outbox)
    assert first.count() == again.count() == again.select("job_id").distinct().count()
