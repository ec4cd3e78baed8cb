"""Member export cleaning, order filters and member data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.functions.ranking import with_global_rank
from conflux.functions.text import clean_key

MEMBERS_SCHEMA = "user_id bigint, name string, email string, country string, signup_date date"
ORDERS_COLUMNS = ["order_id", "user_id", "order_date", "total_amount"]
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def clean_emails(members: DataFrame, column: str = "email") -> DataFrame:
    """Strip outer white space (Unicode-aware) and lower-case the email column, if present."""
    if column not in members.columns:
        return members
    return members.withColumn(column, clean_key(F.col(column)))


def _in_country(members: DataFrame, country: str) -> DataFrame:
    return members.where(F.col("country") == F.lit(country)).select("user_id")


def orders_semi_join(orders: DataFrame, members: DataFrame, country: str, cutoff: str) -> DataFrame:
    """Orders of users listed with ``country`` placed strictly after ``cutoff``, newest first.

    A semi join: a user listed several times still yields each order once.
    """
    recent = orders.where(F.col("order_date") > F.lit(cutoff).cast("date"))
    return recent.join(_in_country(members, country), "user_id", "left_semi").select(*ORDERS_COLUMNS).orderBy(F.desc("order_date"), F.asc("order_id"))


def orders_inner_join(orders: DataFrame, members: DataFrame, country: str, cutoff: str) -> DataFrame:
    """The join form of the same filter: one row per matching (order, member row) pair."""
    recent = orders.where(F.col("order_date") > F.lit(cutoff).cast("date"))
    return recent.join(_in_country(members, country), "user_id", "inner").select(*ORDERS_COLUMNS)


def sort_newest_first(orders: DataFrame) -> DataFrame:
    """All orders with their 1-based position by date descending, then order id."""
    ranked = with_global_rank(orders.select(*ORDERS_COLUMNS), [F.desc("order_date"), F.asc("order_id")])
    return ranked.select("rank", *ORDERS_COLUMNS)


def check_member_constraints(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Violation count per rule for members and their orders (zero counts included)."""
    per_user = members.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*members.columns)).alias("variants"),
    )
    user_rules = per_user.agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("duplicate_user"),
        F.count_if(F.col("variants") > 1).alias("conflicting_user"),
    )
    email = clean_key(F.col("email"))
    row_rules = members.agg(
        F.count_if(F.col("email").isNull()).alias("null_email"),
        F.count_if(F.col("email").isNotNull() & ~email.rlike(EMAIL_PATTERN)).alias("bad_email"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
    )
    known = members.select("user_id").distinct()
    orphan = orders.join(known, "user_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_order"))
    amounts = orders.agg(
        F.count_if(F.col("total_amount").isNull()).alias("null_amount"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amount"),
    )
    rules = ["duplicate_user", "conflicting_user", "null_email", "bad_email", "null_country", "orphan_order", "null_amount", "negative_amount"]
    # Each part is a one-row aggregate; zipping them needs no shuffle of the data.
    wide = user_rules.unionByName(row_rules, allowMissingColumns=True).unionByName(orphan, allowMissingColumns=True).unionByName(amounts, allowMissingColumns=True)
    totals = wide.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in rules])
    return totals.select(F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules])).alias("v")).select("v.*")

