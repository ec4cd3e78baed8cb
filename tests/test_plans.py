"""Plan shape: pushdown, no Cartesian products or Python in native jobs, same results on any partitioning."""

import contextlib
import io

from folders import data_root

from conflux.operators import events as event_ops
from conflux.plans import events


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_one_per_key_picks_combine_before_the_shuffle(spark):
    plan = _plan(event_ops.dedup_events(spark.read.parquet(f"{data_root()}/web_events.parquet")))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_projection_is_pruned_at_the_scan(spark):
    plan = _plan(events.late_arrival_report(spark, data_root()))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("page_url" not in line and "props" not in line for line in scan)
