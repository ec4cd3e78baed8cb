"""Advertising jobs over the ad fact table and its unit hierarchy."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators import ads as ops
from conflux.plans.paths import table_path
from conflux.publish import replace_table
from conflux.session import materialize, new_output_dir
from conflux.sources.tables import read_table

FACT_SCHEMA = (
    "ad_id bigint, ad_name string, ad_group_id bigint, campaign_id bigint, portfolio_id bigint, sub_account_id bigint, "
    "account_id bigint, bid decimal(10,2), label string, impressions int, clicks int, cost decimal(10,2), device string, "
    "geo string, click_date date, view_date date, month date"
)


def flatten_ad_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each ad with the names of all its ancestor units."""
    return ops.flatten_ad_hierarchy(read_table(spark, root, "ad_facts"), read_table(spark, root, "ad_units"))


def rollup_ad_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, impressions and cost at every hierarchy level with subtotals and a grand total."""
    return ops.rollup_ad_metrics(read_table(spark, root, "ad_facts"))


def ad_metrics_by_date(spark: SparkSession, root: str, date_col: str = "click_date", grain: str = "day") -> DataFrame:
    """Daily or monthly campaign sums by click or view date."""
    return ops.ad_metrics_by_date(read_table(spark, root, "ad_facts"), date_col, grain)


def write_monthly_partitions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the ad facts partitioned by view month, replacing only the months written; read back.

    Months absent from the batch stay as they are, and null months share one
    partition of their own. Rows are dealt by month into files of about equal
    size, so a month with very many rows is written by many tasks.
    """
    path = target or table_path(spark, root, "ad_facts_by_month")
    facts = ops.with_month(read_table(spark, root, "ad_facts"))
    replace_table(spark.sql("SELECT /*+ REBALANCE(month) */ * FROM {facts}", facts=facts), path, partition_by="month")
    return read_monthly_partitions(spark, path)


def read_monthly_partitions(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """The stored monthly table; with ``month`` only that month is read."""
    stored = spark.read.schema(FACT_SCHEMA).parquet(path)
    return stored if month is None else stored.where(F.col("month") == F.lit(month).cast("date"))


def check_ad_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key, foreign-key, hierarchy and sign violations."""
    return ops.check_ad_constraints(read_table(spark, root, "ad_facts"), read_table(spark, root, "ad_units"))


def ad_warehouse_etl(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Load the advertising warehouse and return every distinct ad row with the rules it breaks.

    Under ``output_dir`` stand one dimension table per hierarchy level
    (``dim_account`` to ``dim_ad_group``), ``fact_ads`` with the rows that
    break no rule, and ``quarantine`` with the others and their reasons.
    """
    out = output_dir or new_output_dir(spark, "ad_warehouse")
    units = read_table(spark, root, "ad_units")
    names = materialize(ops.unit_names(units), os.path.join(out, "unit_names"))
    for level, id_col in ops.LEVELS:
        dimension = names.where(F.col("level") == level).select(F.col("unit_id").alias(id_col), F.col("unit_name").alias(f"{level}_name"))
        dimension.write.mode("errorifexists").parquet(os.path.join(out, f"dim_{level}"))
    checked = materialize(ops.with_reasons(read_table(spark, root, "ad_facts"), units), os.path.join(out, "checked"))
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("errorifexists").parquet(os.path.join(out, "fact_ads"))
    checked.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return checked
