"""The member export as CSV, prices beyond their column, and how often standings jobs read the replies."""

import datetime as dt

import pytest

from folders import data_root

from conflux.operators import members as member_ops
from conflux.plans import members, standings
from conflux.sources.tables import read_if_exists

DAY = dt.date(2024, 1, 2)


def test_csv_export_keeps_every_text(spark, tmp_path):
    # Rows made up for the test.
    texts = ["  padded\t", 'say "hi", twice', "back\\slash\\", "two\nlines", "old\rmac", "win\r\ndows", "NA", "null", "ÄÖ ß", '"', "#x", None]
    rows = [(i, text, text, "US", DAY) for i, text in enumerate(texts)] + [(None, None, None, None, None)] + [(7, "twice", "t@x.org", "US", DAY)] * 2
    spark.createDataFrame(rows, member_ops.MEMBERS_SCHEMA).write.parquet(str(tmp_path / "members.parquet"))
    read = members.scan_csv(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, rows))


@pytest.mark.parametrize("job", [standings.run_metrics, standings.audit_row_counts, standings.check_standings_constraints, standings.provider_disagreement])
def test_standings_jobs_do_not_read_the_landed_replies_again(spark, job):
    files = job(spark, data_root()).inputFiles()
    assert files and not any("api_replies" in f for f in files)


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none"), "a int") is None
    with pytest.raises(Exception):
        read_if_exists(spark, "nosuchstore://x/y", "a int")
