"""Tables at stable paths: replaced when complete, kept when a write fails."""

import pytest
from pyspark.sql import functions as F
from conflux.publish import replace_table
from conflux.sinks import read_csv, write_csv


def rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(str(path)).collect()), key=repr)


def test_a_rerun_leaves_one_export(spark, tmp_path):
    path = str(tmp_path / "export")
    for text in ("first", 'a "b", c\nd'):
        write_csv(spark.createDataFrame([(1, text), (2, None)], "id int, text string"), path)
    assert sorted(map(tuple, read_csv(spark, path, "id int, text string").collect())) == [(1, 'a "b", c\nd'), (2, None)]


def test_a_failed_write_keeps_the_old_rows(spark, tmp_path):
    path = tmp_path / "table"
    replace_table(spark.range(3), str(path))
    with pytest.raises(Exception, match="made up for the test"):
        replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up for the test"))).alias("id")), str(path))
    assert rows(spark, path) == [(0,), (1,), (2,)]
    replace_table(spark.read.parquet(str(path)).where("id > 0"), str(path))  # it may read what it replaces
    assert rows(spark, path) == [(1,), (2,)]


def test_only_written_partitions_are_replaced(spark, tmp_path):
    path = tmp_path / "table"
    replace_table(spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "a int, m string"), str(path), partition_by="m")
    replace_table(spark.createDataFrame([(10, "x"), (11, "z")], "a int, m string"), str(path), partition_by="m")
    assert rows(spark, path) == [(10, "x"), (11, "z"), (2, "y"), (3, None)]
    replace_table(spark.createDataFrame([], "a int, m string"), str(path), partition_by="m")
    assert len(rows(spark, path)) == 4
