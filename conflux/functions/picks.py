"""Pick one row per key with an aggregate instead of a window.

``max_by``/``min_by`` over a struct are ordinary aggregates, so Spark combines
them map-side before the shuffle: a key holding a third of all rows costs one
partial row per task, where ``row_number()`` over a window would sort all of
that key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], latest: bool) -> DataFrame:
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*[F.col(c) for c in rest]) if rest else F.lit(1)
    agg = F.max_by(row, F.struct(*order_cols)) if latest else F.min_by(row, F.struct(*order_cols))
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    if not rest:
        return picked.drop("_row").select(*cols)
    return picked.select(*keys, "_row.*").select(*cols)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ("requested_at", "reply_id")) -> DataFrame:
    """One row per ``keys``: the one with the largest ``order`` tuple."""
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` tuple."""
    return _pick(df, keys, order, latest=False)
