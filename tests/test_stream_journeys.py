"""Purchase matches and abandonment alerts over micro-batches, some of them replayed."""

from __future__ import annotations

from datetime import datetime

from clickpath.schemas import APP_EVENTS
from clickpath.streaming import clickstream, journeys


def _row(user, event, kind, at, received):
    # Made-up events for this test.
    text = {"app_open": "{'campaign_id': 500, 'channel_id': 'VK Ads'}", "purchase": f"{{'purchase_id': 'p-{event}'}}"}[kind]
    day = lambda t: datetime.fromisoformat(f"2020-12-{t}")
    return user, event, kind, day(at), text, 0, day(received)


def _run(spark, tmp_path, step, *batches):
    out = clickstream.Layout(str(tmp_path / "out"))
    for number, rows in enumerate(batches):
        for _ in range(2):  # every batch runs again after a restart
            clickstream.process_batch(spark, spark.createDataFrame(rows, APP_EVENTS), number, out, steps=[step])
    return out.root


def test_a_late_open_corrects_a_match(spark, tmp_path):
    first = [_row("u", "o1", "app_open", "05 23:40:00", "05 23:40:01"), _row("u", "b1", "purchase", "06 00:05:00", "06 00:05:01"),
             _row("v", "b2", "purchase", "06 00:05:00", "06 00:05:01")]
    second = [_row("u", "o2", "app_open", "05 23:50:00", "07 01:00:00"), _row("u", "o0", "app_open", "05 23:45:00", "07 01:00:00"),
              _row("v", "o3", "app_open", "06 00:05:00", "07 01:00:00"), first[1]]
    third = [_row("u", "b3", "purchase", "06 00:15:59", "08 01:00:00"), _row("u", "b4", "purchase", "06 00:16:00", "08 01:00:00")]
    root = _run(spark, tmp_path, journeys.match_purchases(), first, second, third)
    got = {r.event_id: (r.session_id, r.purchase_id, r.campaign_id) for r in journeys.purchase_matches(spark, root).collect()}
    assert got == {"b1": ("o2", "p-b1", 500), "b2": ("o3", "p-b2", 500), "b3": ("o2", "p-b3", 500)}


def test_each_abandoned_session_is_alerted_once(spark, tmp_path):
    first = [_row("u", "o1", "app_open", "05 10:00:00", "05 10:00:00"), _row("v", "o2", "app_open", "05 10:00:00", "05 10:01:00"),
             _row("w", "o3", "app_open", "05 10:00:00", "05 10:02:00"), _row("x", "b0", "purchase", "05 10:05:00", "05 10:03:00")]
    second = [_row("v", "b1", "purchase", "05 10:20:00", "05 10:31:00"),  # in time to the second
              _row("w", "b2", "purchase", "05 10:20:00", "05 10:32:01"),  # a second late
              _row("x", "o4", "app_open", "05 10:00:00", "05 10:33:00")]  # its purchase came before it
    third = [_row("y", "o5", "app_open", "05 11:00:00", "05 11:03:00")]
    root = _run(spark, tmp_path, journeys.alert_abandoned(), first, second)
    alerts = lambda: sorted((r.session_id, str(r.alert_at)[11:]) for r in journeys.abandonment_alerts(spark, root).collect())
    assert alerts() == [("o1", "10:30:00"), ("o3", "10:32:00")]
    out = clickstream.Layout(root)
    clickstream.process_batch(spark, spark.createDataFrame(third, APP_EVENTS), 2, out, steps=[journeys.alert_abandoned()])
    assert alerts() == [("o1", "10:30:00"), ("o3", "10:32:00")]
