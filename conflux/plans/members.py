"""Member jobs: clean-and-load of the member export, order filters and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.operators import members as ops
from conflux.plans.paths import table_path
from conflux.publish import replace_table
from conflux.session import new_output_dir
from conflux.sinks import CSV_OPTIONS, write_csv
from conflux.sources.tables import read_table

DEFAULT_COUNTRY = "United States"
DEFAULT_CUTOFF = "2023-01-01"


def read_member_export(spark: SparkSession, path: str) -> DataFrame:
    """The member export with its declared schema, from CSV (header) or parquet."""
    if path.lower().endswith(".csv"):
        return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(ops.MEMBERS_SCHEMA).csv(path)
    return spark.read.schema(ops.MEMBERS_SCHEMA).parquet(path)


def _fingerprint(members: DataFrame) -> tuple:
    """Row count and hash sum; they do not depend on the order of rows, and an empty text counts as null."""
    values = [F.nullif(F.col(c).cast("string"), F.lit("")) for c in members.columns]
    row = F.xxhash64(*[v for value in values for v in (value, value.isNull())])
    return tuple(members.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())


def scan_csv(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """The members table exported as CSV and read back with declared types, every text kept as it was.

    An empty text comes back as null, since the file holds both as an empty
    field. Raises ValueError when the rows read differ from those written.
    """
    export = spark.read.schema(ops.MEMBERS_SCHEMA).parquet(f"{root.rstrip('/')}/members.parquet")
    path = f"{output_dir or new_output_dir(spark, 'member_export')}/members.csv"
    write_csv(export, path)
    rows = read_member_export(spark, path)
    if _fingerprint(rows) != _fingerprint(export):
        raise ValueError(f"the rows in {path} differ from the members table")
    return rows


def clean_and_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read the member export, normalise emails, replace the members table; return the table."""
    export = read_member_export(spark, f"{root.rstrip('/')}/members.parquet")
    path = target or table_path(spark, root, "members")
    replace_table(ops.clean_emails(export), path)
    return spark.read.schema(ops.MEMBERS_SCHEMA).parquet(path)


def orders_semi_join(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Orders of members from ``country`` after ``cutoff``, newest first, each order once."""
    return ops.orders_semi_join(read_table(spark, root, "member_orders"), read_table(spark, root, "members"), country, cutoff)


def orders_inner_join(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The join form: an order repeats once per matching member row."""
    return ops.orders_inner_join(read_table(spark, root, "member_orders"), read_table(spark, root, "members"), country, cutoff)


def sort_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """All orders ranked newest first, ties by order id."""
    return ops.sort_newest_first(read_table(spark, root, "member_orders"))


def check_member_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key, null, format and reference violations of members and orders."""
    return ops.check_member_constraints(read_table(spark, root, "members"), read_table(spark, root, "member_orders"))
