"""Advertising hierarchy: denormalised facts, rollups, date sums, monthly storage and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Hierarchy levels from the top, with the fact column holding each level's id.
LEVELS = [
    ("account", "account_id"),
    ("sub_account", "sub_account_id"),
    ("portfolio", "portfolio_id"),
    ("campaign", "campaign_id"),
    ("ad_group", "ad_group_id"),
]
ID_COLUMNS = [c for _, c in LEVELS]


def unit_names(units: DataFrame) -> DataFrame:
    """One name per (level, unit_id): the smallest stored name when a unit was exported twice."""
    return units.groupBy("level", "unit_id").agg(F.min("unit_name").alias("unit_name"))


def flatten_ad_hierarchy(facts: DataFrame, units: DataFrame) -> DataFrame:
    """Each ad row with the names of its ad group, campaign, portfolio, sub-account and account.

    The unit dimension is reduced to one name per unit; Spark broadcasts each
    level when it is small.
    """
    names = unit_names(units)
    out = facts
    for level, id_col in LEVELS:
        lookup = names.where(F.col("level") == level).select(F.col("unit_id").alias(id_col), F.col("unit_name").alias(f"{level}_name"))
        out = out.join(lookup, id_col, "left")
    return out.select(
        "ad_id", "ad_name",
        "ad_group_id", "ad_group_name",
        "campaign_id", "campaign_name",
        "portfolio_id", "portfolio_name",
        "sub_account_id", "sub_account_name",
        "account_id", "account_name",
        "impressions", "clicks", "cost", "click_date", "view_date",
    )


def rollup_ad_metrics(facts: DataFrame) -> DataFrame:
    """Sums at every level of the hierarchy, from full ad-group rows up to the grand total."""
    agg = facts.rollup(*ID_COLUMNS).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("ads"),
        F.sum(F.col("impressions").cast("bigint")).alias("impressions"),
        F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
        F.sum("cost").cast("decimal(20,2)").alias("cost"),
    )
    # grouping_id has one bit per column, the last column in the lowest bit;
    # n aggregated trailing columns give 2^n - 1.
    level = F.when(F.col("_gid") == 0, "ad_group")
    for depth, (name, _) in enumerate(reversed(LEVELS[:-1]), start=1):
        level = level.when(F.col("_gid") == (1 << depth) - 1, name)
    level = level.otherwise("total")
    return agg.select(level.alias("level"), *ID_COLUMNS, "ads", "impressions", "clicks", "cost")


def ad_metrics_by_date(facts: DataFrame, date_col: str = "click_date", grain: str = "day") -> DataFrame:
    """Per campaign and day (or month) of ``date_col``; rows without that date are left out."""
    if date_col not in ("click_date", "view_date"):
        raise ValueError(f"date_col must be click_date or view_date, not {date_col!r}")
    if grain not in ("day", "month"):
        raise ValueError(f"grain must be day or month, not {grain!r}")
    period = F.col(date_col) if grain == "day" else F.trunc(date_col, "month")
    return (
        facts.where(F.col(date_col).isNotNull())
        .groupBy("campaign_id", period.alias("period"))
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.sum(F.col("impressions").cast("bigint")).alias("impressions"),
            F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
            F.sum("cost").cast("decimal(20,2)").alias("cost"),
        )
    )


def with_month(facts: DataFrame) -> DataFrame:
    """Add ``month``: the first day of ``view_date``'s month (null stays null)."""
    return facts.withColumn("month", F.trunc("view_date", "month"))


def with_reasons(facts: DataFrame, units: DataFrame) -> DataFrame:
    """Every distinct ad row with ``reasons``: the sorted names of the rules it breaks, [] if none.

    ``ancestor_mismatch``: no export of the row's ad group has the same ancestors.
    ``duplicate_ad``: another distinct row has the same ad id, so neither can be trusted.
    ``negative_value``: impressions, clicks or cost is below zero.
    ``orphan_ad_group``: the ad group is unknown.
    """
    rows = facts.distinct()
    repeated = rows.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("ad_id").alias("_ad"), F.lit(True).alias("_repeated"))
    groups = units.where(F.col("level") == "ad_group")
    known = groups.select(F.col("unit_id").alias("_group")).distinct().withColumn("_known", F.lit(True))
    ancestors = ID_COLUMNS[:-1]
    placed = groups.select(F.col("unit_id").alias("_unit"), *[F.col(c).alias(f"_{c}") for c in ancestors]).distinct().withColumn("_placed", F.lit(True))
    same_place = [F.col("ad_group_id") == F.col("_unit"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ancestors]]
    joined = (
        rows.join(repeated, F.col("ad_id").eqNullSafe(F.col("_ad")), "left")
        .join(known, F.col("ad_group_id") == F.col("_group"), "left")
        .join(placed, same_place, "left")
    )
    negative = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("impressions", "clicks", "cost")])
    broken = [
        ("ancestor_mismatch", F.col("_known").isNotNull() & F.col("_placed").isNull()),
        ("duplicate_ad", F.col("_repeated").isNotNull()),
        ("negative_value", negative),
        ("orphan_ad_group", F.col("_known").isNull()),
    ]
    return joined.select(*facts.columns, F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken])).alias("reasons"))


def check_ad_constraints(facts: DataFrame, units: DataFrame) -> DataFrame:
    """Violation count per rule in the ad fact and its unit dimension."""
    dup_ads = facts.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("duplicate_ad"))
    dup_units = units.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("duplicate_unit"))
    groups = units.where(F.col("level") == "ad_group")
    group_ids = groups.select(F.col("unit_id").alias("ad_group_id")).distinct()
    ancestors = groups.select(F.col("unit_id").alias("ad_group_id"), *[F.col(c).alias(f"u_{c}") for c in ID_COLUMNS[:-1]]).distinct()
    orphan = facts.join(group_ids, "ad_group_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_ad_group"))
    existing = facts.join(group_ids, "ad_group_id", "left_semi")
    same = [existing["ad_group_id"] == ancestors["ad_group_id"]] + [existing[c].eqNullSafe(ancestors[f"u_{c}"]) for c in ID_COLUMNS[:-1]]
    mismatch = existing.join(ancestors, same, "left_anti").agg(F.count(F.lit(1)).alias("ancestor_mismatch"))
    signs = facts.agg(
        F.count_if(F.col("clicks") < 0).alias("negative_clicks"),
        F.count_if(F.col("impressions") < 0).alias("negative_impressions"),
        F.count_if(F.col("cost") < 0).alias("negative_cost"),
        F.count_if(F.col("clicks") > F.col("impressions")).alias("clicks_over_impressions"),
        F.count_if(F.col("click_date").isNull() | F.col("view_date").isNull()).alias("null_dates"),
    )
    rules = [
        "duplicate_ad", "duplicate_unit", "orphan_ad_group", "ancestor_mismatch", "negative_clicks",
        "negative_impressions", "negative_cost", "clicks_over_impressions", "null_dates",
    ]
    wide = dup_ads
    for part in (dup_units, orphan, mismatch, signs):
        wide = wide.unionByName(part, allowMissingColumns=True)
    totals = wide.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in rules])
    return totals.select(F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules])).alias("v")).select("v.*")
