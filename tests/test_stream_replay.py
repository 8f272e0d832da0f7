"""Streaming ingestion micro-batches: a replayed batch and a repeated delivery load each event once."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickpath.schemas import APP_EVENTS
from clickpath.streaming import clickstream


def _t(text: str) -> datetime:
    return datetime.fromisoformat(text)


# Made-up events for this test: ids, users and campaigns are invented.
OPEN_1 = ("u1", "e1", "app_open", _t("2020-12-05 11:00:00"),
          "{'campaign_id': 710, 'channel_id': 'Google Ads'}", 0, _t("2020-12-05 11:00:05"))
BUY_1 = ("u1", "e2", "purchase", _t("2020-12-05 11:10:00"), "{'purchase_id': 'p1'}", 0, _t("2020-12-05 11:10:02"))
NO_USER = (None, "e3", "app_open", _t("2020-12-05 11:20:00"),
           "{'campaign_id': 710, 'channel_id': 'Google Ads'}", 0, _t("2020-12-05 11:20:01"))
OPEN_2 = ("u1", "e4", "app_open", _t("2020-12-06 09:00:00"),
          "{'campaign_id': 711, 'channel_id': 'VK Ads'}", 1, _t("2020-12-06 09:00:03"))
LATE_BUY = ("u3", "e5", "purchase", _t("2020-12-05 07:00:00"), "{'purchase_id': 'p3'}", 1,
            _t("2020-12-06 09:01:00"))


def test_replayed_batch_and_repeated_delivery(spark, tmp_path):
    out = clickstream.Layout(str(tmp_path / "ingest"))
    first = spark.createDataFrame([OPEN_1, BUY_1, BUY_1, NO_USER], APP_EVENTS)
    second = spark.createDataFrame([OPEN_1, OPEN_2, LATE_BUY], APP_EVENTS)
    clickstream.process_batch(spark, first, 0, out)
    clickstream.process_batch(spark, first, 0, out)  # the same batch again after a restart
    clickstream.process_batch(spark, second, 1, out)

    clean = clickstream.clean_table(spark, out.root)
    assert sorted(r.event_id for r in clean.collect()) == ["e1", "e2", "e4", "e5"]
    assert [r.event_id for r in clickstream.quarantine_table(spark, out.root).collect()] == ["e3"]

    opens = {(str(r.window_start), r.campaign_id, r.channel_id): r.opens
             for r in clickstream.campaign_opens(spark, out.root).collect()}
    assert opens == {("2020-12-05 11:00:00", 710, "Google Ads"): 1, ("2020-12-06 09:00:00", 711, "VK Ads"): 1}

    # The late purchase is more than an hour behind the latest event time loaded before its batch.
    counts = clickstream.watermarked_counts(spark, out.root)
    assert counts.agg(F.sum("dropped")).first()[0] == 1
    assert counts.agg(F.sum("events")).first()[0] == 3

    sessions = {(r.user_id, str(r.session_start)): (r.events, r.purchases)
                for r in clickstream.activity_sessions(spark, out.root).collect()}
    assert sessions == {("u1", "2020-12-05 11:00:00"): (2, 1), ("u1", "2020-12-06 09:00:00"): (1, 0),
                        ("u3", "2020-12-05 07:00:00"): (1, 1)}


def test_session_gap_is_given_at_ingestion(spark, tmp_path):
    events = [("u1", f"e{i}", "search_product", _t(f"2020-12-05 11:{m}:00"), None, 0, _t("2020-12-05 12:00:00"))
              for i, m in enumerate(["00", "05", "25"])]
    source, out, progress = (str(tmp_path / name) for name in ("source", "out", "progress"))
    spark.createDataFrame(events, APP_EVENTS).write.parquet(source)
    short = timedelta(minutes=10)
    clickstream.start_ingest(spark, source, out, progress, files_per_trigger=100, gap=short).awaitTermination()
    assert sorted(r.events for r in clickstream.activity_sessions(spark, out).collect()) == [1, 2]
    assert [r.events for r in clickstream.activity_sessions(spark, out, timedelta(minutes=30)).collect()] == [3]
    with pytest.raises(ValueError):
        clickstream.activity_sessions(spark, out, timedelta(minutes=5))
    with pytest.raises(ValueError):
        clickstream.start_ingest(spark, source, out, progress)


def test_late_events_are_found_inside_one_batch(spark, tmp_path):
    out = clickstream.Layout(str(tmp_path / "one-batch"))
    clickstream.process_batch(spark, spark.createDataFrame([OPEN_1, BUY_1, OPEN_2, LATE_BUY, (
        "u4", "e6", "purchase", _t("2020-12-06 08:30:00"), "{'purchase_id': 'p4'}", 1, _t("2020-12-06 09:20:00")), (
        "u5", "e7", "purchase", _t("2020-12-06 07:30:00"), "{'purchase_id': 'p5'}", 1, _t("2020-12-06 09:20:00"))],
        APP_EVENTS), 0, out)
    dropped = clickstream.watermarked_counts(spark, out.root).where("dropped > 0").collect()
    assert sorted((str(r.hour), r.events, r.dropped) for r in dropped) == [
        ("2020-12-05 07:00:00", 0, 1), ("2020-12-06 07:00:00", 0, 1)]
