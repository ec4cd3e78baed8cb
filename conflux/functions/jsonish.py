"""Inspecting raw JSON text without a Python round trip."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_object(body: Column) -> Column:
    """True when the text is a JSON object (false for arrays, scalars and invalid text)."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def is_array(body: Column) -> Column:
    """True when the text is a JSON array."""
    return F.coalesce(F.json_array_length(body).isNotNull(), F.lit(False))


def has_key(body: Column, key: str) -> Column:
    """True when the text is a JSON object with the top-level ``key`` (even if its value is null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), key), F.lit(False))


def empty_json(text: Column) -> Column:
    """True for a JSON member that counts as absent: null, ``[]``, ``{}`` or ``''``."""
    return text.isNull() | text.isin("[]", "{}", "")
