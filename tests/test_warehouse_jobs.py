"""Warehouse loads, trends, conversions and missing quotes against plain Python over the same tables."""

import json
from collections import defaultdict
from datetime import datetime

import pytest
from folders import data_root

from conflux.operators import events as event_ops
from conflux.operators import standings as standings_ops
from conflux.plans import ads, events, standings


def test_ad_warehouse_reasons_and_tables(spark, tmp_path):
    root = data_root()
    out = str(tmp_path / "warehouse")
    got = ads.ad_warehouse_etl(spark, root, out).collect()
    facts = {tuple(r) for r in spark.read.parquet(f"{root}/ad_facts.parquet").collect()}
    assert {tuple(r)[:-1] for r in got} == facts and len(got) == len(facts)
    places = defaultdict(set)
    for u in spark.read.parquet(f"{root}/ad_units.parquet").where("level = 'ad_group'").collect():
        places[u.unit_id].add((u.campaign_id, u.portfolio_id, u.sub_account_id, u.account_id))
    uses = defaultdict(int)
    for r in got:
        uses[r.ad_id] += 1
    for r in got:
        expected = []
        if r.ad_group_id in places and (r.campaign_id, r.portfolio_id, r.sub_account_id, r.account_id) not in places[r.ad_group_id]:
            expected.append("ancestor_mismatch")
        if uses[r.ad_id] > 1:
            expected.append("duplicate_ad")
        if any(v is not None and v < 0 for v in (r.impressions, r.clicks, r.cost)):
            expected.append("negative_value")
        if r.ad_group_id not in places:
            expected.append("orphan_ad_group")
        assert r.reasons == expected
    assert spark.read.parquet(f"{out}/fact_ads").count() == sum(not r.reasons for r in got)
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(bool(r.reasons) for r in got)
    groups = spark.read.parquet(f"{out}/dim_ad_group").collect()
    assert sorted(g.ad_group_id for g in groups) == sorted(places)


def test_purchases_count_for_the_latest_click(spark):
    """Made-up events: a tie in time, a click of an earlier hour, an anonymous user and a purchase before any click."""
    rows = [
        ("a", 1, "link_click", "x", "2024-01-01 10:00:00"),
        ("b", 1, "link_click", "y", "2024-01-01 10:30:00"),
        ("c", 1, "link_click", "z", "2024-01-01 10:30:00"),
        ("d", 1, "purchase", None, "2024-01-01 10:30:00"),
        ("e", 1, "purchase", None, "2024-01-03 09:00:00"),
        ("f", 2, "purchase", None, "2024-01-01 10:00:00"),
        ("g", 2, "link_click", "x", "2024-01-01 10:00:01"),
        ("h", None, "link_click", "x", "2024-01-01 10:00:00"),
        ("i", None, "purchase", None, "2024-01-01 11:00:00"),
    ]
    made = spark.createDataFrame([(*r[:4], datetime.fromisoformat(r[4])) for r in rows], "event_id string, user_id long, event_type string, link_url string, event_time timestamp")
    assert [tuple(r) for r in event_ops.credited_clicks(made).collect()] == [("c", 2)]


def test_link_conversions_equal_a_walk_over_each_user(spark):
    root = data_root()
    clean = events.dedup_enrich_events(spark, root).where("event_type IN ('link_click', 'purchase')").collect()
    credited = defaultdict(int)
    by_user = defaultdict(list)
    for e in clean:
        if e.user_id is not None:
            by_user[e.user_id].append((e.event_time, e.event_type == "purchase", e.event_id))
    for rows in by_user.values():
        last = None
        for _, is_purchase, event_id in sorted(rows):
            if not is_purchase:
                last = event_id
            elif last:
                credited[last] += 1
    expected = defaultdict(lambda: [0, set(), 0, 0])
    for e in clean:
        if e.event_type == "link_click":
            row = expected[e.event_time.date(), e.link_url, e.member_country]
            row[0] += 1
            row[1] |= {e.user_id} - {None}
            row[2] += credited[e.event_id]
            row[3] += credited[e.event_id] > 0
    got = events.link_conversions(spark, root).collect()
    assert {(r.day, r.link_url, r.member_country): (r.clicks, r.visitors, r.purchases, r.converting_clicks, r.conversion_rate) for r in got} == {
        k: (n, len(users), bought, converting, converting / n) for k, (n, users, bought, converting) in expected.items()
    }
    assert len(got) == len(expected)


def test_standings_trend_skips_runs_without_the_team(spark):
    rows = [(1, "Ajax", 3, 10, 4), (2, "Ajax", 1, 13, 5), (4, "Ajax", None, 12, 0), (3, "Feyenoord", 2, 9, 4)]
    table = spark.createDataFrame([("p", 7, 2023, *r) for r in rows], "provider string, league_id long, season int, run_id long, team_name string, table_position int, points int, games_played int")
    # Run 2 started before run 1.
    runs = spark.createDataFrame([(1, datetime(2024, 1, 2)), (2, datetime(2024, 1, 1)), (3, datetime(2024, 1, 3)), (4, datetime(2024, 1, 4))], "run_id long, requested_at timestamp")
    got = {(r.run_id, r.team_name): (r.previous_run_id, r.places_climbed, r.points_gained, r.points_per_game) for r in standings_ops.standings_trend(table, runs).collect()}
    assert got == {(2, "Ajax"): (None, None, None, 2.6), (1, "Ajax"): (2, -2, -3, 2.5), (4, "Ajax"): (1, None, 2, None), (3, "Feyenoord"): (None, None, None, pytest.approx(2.25))}
    root = data_root()
    assert standings.standings_trend(spark, root).count() == standings.conformed(spark, root).count()
