"""Shared derived tables: reused for the same input, rebuilt when the input changes."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from clickpath.plans import audits, coalitions, models, reports, store


def test_reuse_and_invalidation(spark, tmp_path):
    src = str(tmp_path / "t.parquet")
    spark.range(10).write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).select((F.col("id") * 2).alias("x"))

    a = store.materialized(spark, "doubled", [src], build)
    b = store.materialized(spark, "doubled", [src], build)
    assert len(calls) == 1
    assert sorted(r.x for r in b.collect()) == [2 * i for i in range(10)]
    time.sleep(1.1)
    spark.range(20).write.mode("overwrite").parquet(src)
    os.utime(src)
    c = store.materialized(spark, "doubled", [src], build)
    assert len(calls) == 2
    assert c.count() == 20 and a.count() == 10


@pytest.mark.parametrize("job", [reports.rolling_weekly_sessions, coalitions.shapley_channel_attribution,
                                 models.forecast_daily_revenue, audits.purchases_without_session])
def test_jobs_on_sessions_and_links_write_no_copy_of_the_clean_events(spark, sf001, job):
    session = spark.newSession()
    assert job(session, sf001).count() > 0
    assert store.written(session, "clean_events", [f"{sf001}/app_events.parquet"]) is None


def test_channel_credit_moves_only_opens_and_purchases(spark, sf001):
    session, inputs = spark.newSession(), [f"{sf001}/app_events.parquet"]
    assert coalitions.shapley_channel_attribution(session, sf001).count() > 0
    assert store.written(session, "sessionized_events", inputs) is None
    moved = store.written(session, "opens_and_purchases", inputs)
    assert {r[0] for r in moved.select("event_type").distinct().collect()} == {"app_open", "purchase"}
