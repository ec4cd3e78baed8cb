from folders import data_root

from conflux.plans import events


def test_approx_visitors_within_error_bounds(spark):
    root = data_root("sf0.01")
    approx = events.approx_daily_visitors(spark, root)
    exact = spark.sql(
        "SELECT CAST(date_from_unix_date(CAST(floor(unix_micros(event_time) / 86400000000) AS INT)) AS DATE) AS day, page_url, "
        "count(DISTINCT event_id) AS events, "
        "count(DISTINCT CASE WHEN user_id IS NOT NULL THEN concat('u:', user_id) ELSE concat('s:', session_id) END) AS exact "
        f"FROM parquet.`{root}/web_events.parquet` GROUP BY 1, 2"
    )
    rows = approx.join(exact, ["day", "page_url"], "full_outer").collect()
    assert rows
    within5 = 0
    for r in rows:
        assert r["events"] is not None and r["visitors"] is not None
        err = abs(r["visitors"] - r["exact"]) / max(r["exact"], 1)
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(rows)


def test_sketch_visitors_are_close(spark):
    from conflux.operators import events as ops

    events = spark.read.parquet(f"{data_root('sf0.01')}/web_events.parquet")
    exact = {(r.day, r.page_url): r.visitors for r in ops.approx_daily_visitors(events).collect()}
    sketch = {(r.day, r.page_url): r.visitors for r in ops.approx_daily_visitors(events, method="sketch").collect()}
    assert set(exact) == set(sketch)
    close = sum(abs(sketch[k] - v) <= max(1, 0.1 * v) for k, v in exact.items())
    assert close >= 0.98 * len(exact)


def _land(spark, folder, start, events):
    """Adds one file of (event_id, user_id, event_type, minutes after start) to the landing folder."""
    import datetime as dt

    from conflux.operators.events import EVENT_SCHEMA

    values = [{"event_id": i, "user_id": u, "event_type": t, "page_url": "p", "event_time": start + dt.timedelta(minutes=m), "received_at": start + dt.timedelta(minutes=m)} for i, u, t, m in events]
    rows = [tuple(v.get(column.split()[0]) for column in EVENT_SCHEMA.split(", ")) for v in values]
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_only_events_are_kept_as_state_and_a_repeated_batch_counts_once(spark, tmp_path):
    import datetime as dt

    from conflux.streaming.events import stream_event_metrics

    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), tmp_path / "checkpoint"
    # Made-up events: two views of one page, then a later event that closes their hour.
    for batch in ([("a", 1, "page_view", 0), ("b", 2, "page_view", 5)], [("c", 3, "scroll", 150)]):
        _land(spark, landing, dt.datetime(2024, 1, 1, 10), batch)
    first = [tuple(r)[1:] for r in stream_event_metrics(spark, landing, sink, str(checkpoint)).collect()]
    assert first == [("p", 2, 0, 2)]
    assert [p.name for p in (checkpoint / "state").iterdir()] == ["0"]
    # As if the run had stopped after writing the last batch and before committing it.
    last = max(int(p.name) for p in (checkpoint / "commits").iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    assert [tuple(r)[1:] for r in stream_event_metrics(spark, landing, sink, str(checkpoint)).collect()] == first


def test_other_events_move_the_watermark(spark, tmp_path):
    """An hour closes although the newest event is of a type that is not counted."""
    import datetime as dt

    from conflux.operators.events import EVENT_SCHEMA
    from conflux.streaming.events import stream_event_metrics

    start = dt.datetime(2024, 1, 1, 10)
    # Made-up events: two views by one user, one redelivered, then a scroll two hours later.
    made = [("a", 1, "page_view", 0), ("a", 1, "page_view", 0), ("b", 1, "page_view", 5), ("c", None, "link_click", 6), ("d", 2, "scroll", 7)]
    for number, batch in enumerate([made, [("e", 3, "scroll", 150)], [("f", 4, "page_view", 1)]]):
        values = [{"event_id": i, "user_id": u, "event_type": t, "page_url": "p", "event_time": start + dt.timedelta(minutes=m), "received_at": start + dt.timedelta(minutes=m)} for i, u, t, m in batch]
        rows = [tuple(v.get(column.split()[0]) for column in EVENT_SCHEMA.split(", ")) for v in values]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        out = stream_event_metrics(spark, str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        assert number == 0 or [tuple(r)[1:] for r in out.collect()] == [("p", 2, 1, 1)]
