"""New users, common step orders, traffic levels, the clustered event table and the shareable copy."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickpath.plans import acquisition, layout, patterns, sharing
from clickpath.plans.common import clean
from compare import assert_same, duck, rows_of

CASES = {
    "time_to_purchase_survival": (acquisition.time_to_purchase_survival, acquisition.TIME_TO_PURCHASE_SURVIVAL_SQL),
    "acquisition_payback": (acquisition.acquisition_payback, acquisition.ACQUISITION_PAYBACK_SQL),
    "frequent_event_orders": (patterns.frequent_event_orders, patterns.FREQUENT_EVENT_ORDERS_SQL),
    "clustered_event_table": (layout.clustered_event_table, layout.CLUSTERED_EVENT_TABLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_survival_of_a_few_users(spark):
    waits = [("a", 10, True), ("a", 10, True), ("a", 20, False), ("a", 5000, True), ("a", 90_000, False), (None, 7, True)]
    rows = acquisition.survival(spark.createDataFrame(waits, "channel_id string, seconds bigint, bought boolean")).collect()
    got = {(r.channel_id, r.seconds): (r.at_risk, r.purchases, round(r.not_bought, 9)) for r in rows}
    assert got == {("a", 10): (5, 2, 0.6), ("a", 5000): (2, 1, 0.3), (None, 7): (1, 1, 0.0)}


def test_orders_in_a_long_session(spark):
    # One session repeats two steps very often; each pattern still counts once.
    steps = [("s1", "ab"[i % 2], i) for i in range(3000)] + [("s2", "a", 1), ("s2", "b", 2), ("s3", "b", 1)]
    found = patterns.frequent_orders(spark.createDataFrame(steps, "session_id string, event_type string, place int"), 3, 0.5)
    assert [tuple(r) for r in found.collect()] == [("a > b", 2, 2 / 3)]


def test_level_changes_equal_all_divisions():
    draw = np.random.default_rng(5)

    def cost(values, starts, penalty):
        parts = np.split(values, starts[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(parts) - 1)

    for _ in range(60):
        values, penalty = draw.poisson(draw.choice([1, 20], 9), 9), float(draw.choice([0.5, 5, 60]))
        everything = [[0] + [i + 1 for i in range(8) if mask >> i & 1] for mask in range(256)]
        least = min(cost(values, starts, penalty) for starts in everything)
        assert np.isclose(cost(values, patterns.level_changes(values, penalty), penalty), least)


def test_planted_outage_is_found(spark):
    start = datetime(2020, 10, 1)
    rows = [("a", start + timedelta(hours=h), 50 + h % 3) for h in range(300) if not 100 <= h < 130]
    rows += [("b", start + timedelta(hours=h), 9) for h in range(300)]
    got = patterns.traffic_levels(spark.createDataFrame(rows, "channel_id string, hour timestamp_ntz, opens bigint")).collect()
    assert sorted((r.channel_id, r.run_start, r.hours) for r in got) == [
        ("a", start, 100), ("a", start + timedelta(hours=100), 30), ("a", start + timedelta(hours=130), 170), ("b", start, 300)]


def test_levels_cover_all_traffic(spark, sf01):
    runs = patterns.traffic_break_points(spark, sf01).groupBy("channel_id").agg(F.sum("opens").alias("opens"), F.sum("hours").alias("hours"))
    cols, rows = duck(sf01, patterns.CHANNEL_TRAFFIC_SQL)
    assert rows_of([r.asDict() for r in runs.collect()], cols) == rows_of(rows, cols)


def test_few_files_hold_a_day_or_a_campaign(spark, sf01, tmp_path):
    table = layout.clustered_event_table(spark, sf01, str(tmp_path), files=64).withColumn("file", F.input_file_name())
    assert len(glob.glob(str(tmp_path / "v=*" / "*.parquet"))) == 64
    total = table.count()
    for key, share in ((F.to_date("event_time"), 0.05), (F.col("campaign_id"), 0.07)):
        groups = table.where(key.isNotNull()).groupBy(key.alias("key")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("file").alias("files")).where(F.col("n") < share * total)
        assert groups.count() >= 5 and groups.agg(F.max("files")).first()[0] <= 32


def test_shareable_copy_keeps_links_and_no_ids(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    copy = sharing.publish_shareable_dataset(spark, data_dir, str(tmp_path / "a"), secret="made up for this test")
    events, bought = (copy.where(F.col("table_name") == name) for name in ("mobile_app_clickstream", "user_purchases"))
    old = clean(spark, data_dir)
    known = spark.read.parquet(os.path.join(data_dir, "user_purchases.parquet")).distinct()
    assert events.count() == old.count() and bought.count() == known.count()
    kept = ["event_type", "event_time", "campaign_id", "channel_id", "batch"]
    assert sorted(events.select(*kept).collect(), key=str) == sorted(old.select(*kept).collect(), key=str)
    links = lambda e, p: e.join(p, "purchase_id").groupBy("event_time").count()
    before = links(old.where("purchase_id is not null").select("purchase_id", "event_time"),
                   known.select(F.lower(F.trim("purchase_id")).alias("purchase_id")))
    after = links(events.where("purchase_id is not null").select("purchase_id", "event_time"), bought.select("purchase_id"))
    assert sorted(before.collect()) == sorted(after.collect()) and before.count() > 100
    sizes = lambda e: sorted(r["count"] for r in e.groupBy("user_id").count().collect())
    assert sizes(events) == sizes(old)
    text = "\n".join(r.value for name in ("user_purchases", "mobile_app_clickstream")
                     for r in spark.read.text(str(tmp_path / "a" / name)).collect())
    for column in ("user_id", "event_id", "purchase_id"):
        assert not any(r[0] in text for r in old.where(f"{column} is not null").select(column).limit(200).collect())
    again = sharing.publish_shareable_dataset(spark, data_dir, str(tmp_path / "b"), secret="made up for this test")
    other = sharing.publish_shareable_dataset(spark, data_dir, str(tmp_path / "c"))
    ids = lambda t: {r[0] for r in t.select("event_id").where("event_id is not null").collect()}
    assert ids(again) == ids(copy) and not ids(other) & ids(copy)


def test_orders_are_counted_over_batches_and_forgotten_states():
    steps = [("s1", "a"), ("s1", "b"), ("s1", "a"), ("s2", "a"), ("s2", "b"), ("s3", "b"), ("s4", "a"), ("s4", "b")]
    batches = [pa.RecordBatch.from_pydict({"session_id": [s for s, _ in part], "event_type": [t for _, t in part]})
               for part in (steps[:2], steps[2:5], steps[5:])]
    for most in (0, 1_000_000):
        found = Counter()
        for out in patterns.held_orders(batches, 3, most):
            found.update(dict(zip(*out.to_pydict().values())))
        assert found == {"a > b": 3, "b > a": 1, "a > a": 1, "a > b > a": 1}
