"""Provider replies to conformed standings, on small invented replies with odd rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from conflux.operators import standings

T = dt.datetime(2024, 3, 1, 12, 0, 0)
COLUMNS = "reply_id bigint, run_id bigint, source string, endpoint string, league_id bigint, season int, requested_at timestamp, attempt int, http_status int, latency_ms int, error string, body string"


def _row(reply_id, source, endpoint, body, status=200, run_id=1, league=1, ts=T):
    return (reply_id, run_id, source, endpoint, league, 2024, ts, 1, status, 100, None, body if isinstance(body, str) or body is None else json.dumps(body))


def _a_teams(*teams):
    return {"errors": [], "response": [{"team": {"id": i, "name": n, "founded": 1900}, "venue": v} for i, n, v in teams]}


def _a_table(*rows, extra_group=True):
    group = [{"rank": r, "points": p, "team": {"name": n}, "all": {"played": w + d + l, "win": w, "draw": d, "lose": l, "goals": {"for": 1, "against": 0}}} for r, n, p, w, d, l in rows]
    groups = [group, [{"rank": 1, "team": {"name": "Ignored"}}]] if extra_group else [group]
    return {"errors": [], "response": [{"league": {"standings": groups}}, {"league": {"standings": [[{"rank": 9, "team": {"name": "Other league"}}]]}}]}


def _replies(spark):
    rows = [
        _row(1, "sports_a", "teams", _a_teams((10, " Man City ", {"name": "Park", "city": "Town, North"}), (11, "MAN CITY", None), (12, None, {"name": "X", "city": "Y"}))),
        _row(2, "sports_a", "standings", _a_table((1, "Manchester City", 9, 3, 0, 0), (2, "Rovers", 4, 1, 1, 1), (3, None, 0, 0, 0, 3))),
        _row(3, "sports_a", "standings", {"errors": {"token": "bad"}, "response": []}),
        _row(4, "sports_a", "teams", {"errors": [], "response": []}, league=2),
        _row(5, "football_b", "teams", [{"team_key": "77", "team_name": "Rovers FC", "team_founded": "1888", "venue": {"venue_name": "Ground", "venue_city": "Port"}}]),
        _row(6, "football_b", "standings", [
            {"team_name": "rovers fc", "overall_league_position": "1", "overall_league_PTS": "3.7", "overall_league_payed": " 2 ",
             "overall_league_W": "1", "overall_league_D": "n/a", "overall_league_L": "", "overall_league_GF": None, "overall_league_GA": 4}
        ]),
        _row(7, "football_b", "standings", {"error": "limit"}, league=2),
        _row(8, "football_b", "teams", "<html>Too Many Requests</html>", status=429, league=2),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def _aliases(spark):
    # Made-up alias rows, including an identity row and a chain (rovers fc -> rovers -> rovers).
    return spark.createDataFrame([("man city", "manchester city"), ("manchester city", "manchester city"), ("rovers fc", "rovers"), ("rovers", "rovers")], "alias string, canonical string")


def test_error_flags_and_item_counts(spark):
    flagged = {r.reply_id: (r.has_error, r.item_count) for r in standings.split_error_payloads(_replies(spark)).collect()}
    assert flagged == {1: (False, 3), 2: (False, 2), 3: (True, None), 4: (False, 0), 5: (False, 1), 6: (False, 1), 7: (True, None), 8: (True, None)}


def test_flatteners(spark):
    flagged = standings.split_error_payloads(_replies(spark))
    teams = standings.flatten_teams_nested(flagged).orderBy("pos").collect()
    assert [(t.team_id, t.team_name, t.stadium_name) for t in teams] == [("10", " Man City ", "Park"), ("11", "MAN CITY", None), ("12", None, "X")]
    table = standings.flatten_standings_nested(flagged).orderBy("pos").collect()
    assert [t.team_name for t in table] == ["Manchester City", "Rovers", None]
    flat = standings.flatten_standings_flat(flagged).first()
    assert (flat.table_position, flat.points, flat.games_played, flat.wins, flat.draws, flat.losses, flat.goals_for, flat.goals_against) == (1, 3, 2, 1, 0, 0, 0, 4)
    assert standings.flatten_teams_flat(flagged).first().founded_year == 1888


def test_conformed_rows_join_on_keys_and_fill_unknowns(spark):
    flagged = standings.split_error_payloads(_replies(spark))
    rows = standings.conformed_standings(flagged, _aliases(spark), T)
    got = {(r.provider, r.team_name): r for r in rows.collect()}
    city = got[("sports_a", "Manchester City")]
    assert (city.team_id, city.stadium_name, city.city, city.founded_year) == ("10", "Park", "Town, North", 1900)
    rovers = got[("sports_a", "Rovers")]
    assert (rovers.team_id, rovers.stadium_name, rovers.city, rovers.founded_year) == ("Unknown", "Unknown", "Unknown", None)
    blank = got[("sports_a", "")]
    assert blank.team_id == "12"
    assert got[("football_b", "Rovers")].team_id == "77"
    assert rows.count() == 4
    audit = {(r.provider, r.league_id): (r.row_count, r.passed) for r in standings.audit_row_counts(flagged, rows, 3).collect()}
    assert audit == {("sports_a", 1): (3, True), ("football_b", 1): (1, False), ("football_b", 2): (0, False)}


def test_landing_round_trip_is_exact(spark, tmp_path):
    from conflux.plans import standings as jobs

    replies = _replies(spark).withColumn("ticker", F.lit(None).cast("string")).withColumn("request_date", F.lit(None).cast("date")).withColumn(
        "base_currency", F.lit(None).cast("string")
    ).select(*jobs.REPLY_COLUMNS)
    landed = jobs.land_replies(replies, str(tmp_path / "landed"))
    assert landed.exceptAll(replies).count() == 0 and replies.exceptAll(landed).count() == 0


def test_batches_without_league_still_join_their_teams(spark):
    rows = [
        (1, 1, "sports_a", "teams", None, 2024, T, 1, 200, 10, None, json.dumps(_a_teams((5, "Solo", {"name": "S", "city": "C"})))),
        (2, 1, "sports_a", "standings", None, 2024, T, 1, 200, 10, None, json.dumps(_a_table((1, "Solo", 3, 1, 0, 0), extra_group=False))),
    ]
    flagged = standings.split_error_payloads(spark.createDataFrame(rows, COLUMNS))
    out = standings.conformed_standings(flagged, _aliases(spark), T).collect()
    assert [(r.team_id, r.stadium_name, r.league_id) for r in out] == [("5", "S", None)]
