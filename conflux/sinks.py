"""CSV exports and how they are read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflux.publish import replace_table

# CSV as a pandas-style export: header, NULL and '' both written empty, values
# not trimmed, quotes doubled rather than backslash-escaped, quoting only when
# needed, timestamps as UTC whole seconds whatever the session time zone.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Export ``df`` as CSV files in the folder ``path``, in place of an earlier export.

    The earlier export stays until the new one is complete. With
    ``partition_by``, each value has an export of its own, and those of values
    without rows stay.
    """
    replace_table(df, path, "csv", partition_by, **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any header CSV) with a declared schema."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
