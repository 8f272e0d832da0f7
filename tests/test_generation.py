"""Generated sessions: checked against SQL, fixed hash values and the timing rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpath.functions.draws import keyed_hash
from clickpath.operators import generator
from clickpath.plans import generation
from compare import assert_same

CASES = {
    "campaign_pool": (generation.campaign_pool, generation.CAMPAIGN_POOL_SQL),
    "session_timeline": (generation.session_timeline, generation.SESSION_TIMELINE_SQL),
    "assign_campaigns": (generation.assign_campaigns, generation.ASSIGN_CAMPAIGNS_SQL),
    "expand_funnel": (generation.expand_funnel, generation.EXPAND_FUNNEL_SQL),
    "generate_clickstream": (generation.generate_clickstream, generation.GENERATE_CLICKSTREAM_SQL),
    "clickstream_from_orders": (generation.clickstream_from_orders, generation.CLICKSTREAM_FROM_ORDERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf01, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), sf01, sql)


def test_hash_values(spark):
    got = [r.h for r in spark.range(3).select(keyed_hash(0, "open_min", "id").alias("h")).collect()]
    assert got == [824769762953661444, 817358970843986891, 596314031646155493]


def test_orders_view_counts(spark, sf001):
    ev = generation.clickstream_from_orders(spark, sf001)
    per = ev.groupBy("user_id").pivot("event_type").agg(F.first("event_time"))
    r = per.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("view_product_details") > F.col("purchase")).alias("after"),
        F.count_if(F.col("view_product_details") == F.col("purchase")).alias("at"),
        F.count_if(F.col("view_product_details") > F.col("app_close")).alias("after_close"),
    ).first()
    assert (r.n, r.after, r.at, r.after_close) == (1500, 50, 0, 4)
    counts = {row.event_type: row["count"] for row in ev.groupBy("event_type").count().collect()}
    assert counts == {t: 1500 for t in ["app_open", "search_product", "view_product_details",
                                        "purchase", "app_close"]}


def test_invariants(spark, sf01):
    ev = generation.generate_clickstream(spark, sf01)
    n_p = spark.read.parquet(os.path.join(sf01, "user_purchases.parquet")).select("purchase_id").distinct().count()
    assert ev.count() == 5 * n_p
    assert ev.select("event_id").distinct().count() == 5 * n_p
    assert ev.select("user_id").distinct().count() == n_p
    per_batch = ev.where(F.col("campaign_id").isNotNull()).groupBy("batch").agg(
        F.countDistinct("campaign_id").alias("c"))
    assert per_batch.agg(F.max("c")).first()[0] <= 5
    attrs = ev.where(F.col("campaign_id").isNotNull() | F.col("channel_id").isNotNull())
    assert {r.event_type for r in attrs.select("event_type").distinct().collect()} == {"app_open"}
    tl = generation.session_timeline(spark, sf01).select(
        (F.expr("timestampdiff(SECOND, open_time, purchase_time)")).alias("o"),
        (F.expr("timestampdiff(SECOND, open_time, search_time)")).alias("s"),
        (F.expr("timestampdiff(SECOND, search_time, view_time)")).alias("v"),
        (F.expr("timestampdiff(SECOND, purchase_time, close_time)")).alias("c"))
    b = tl.agg(*[F.min(c) for c in "osvc"], *[F.max(c) for c in "osvc"]).first()
    assert b[0] >= 601 and b[4] <= 1559
    assert b[1] >= 301 and b[5] <= 539
    assert b[2] >= 61 and b[6] <= 239
    assert b[3] >= 60 and b[7] <= 300


def test_partitioning_does_not_change_rows(spark, sf001):
    p = spark.read.parquet(os.path.join(sf001, "user_purchases.parquet"))
    a = generator.generate_clickstream(p.repartition(1)).collect()
    b = generator.generate_clickstream(p.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    c = generator.generate_clickstream(p, seed=1).select("event_id").collect()
    assert set(r.event_id for r in c).isdisjoint(r.event_id for r in a)


def test_generate_purchases(spark):
    df = generator.generate_purchases(spark, size=2000, batch_size=500, seed=3)
    assert df.count() == 2000
    assert df.select("purchase_id").distinct().count() == 2000
    r = df.agg(F.min("purchase_time"), F.max("purchase_time"), F.min("billing_cost"), F.max("billing_cost"),
               F.countDistinct("batch")).first()
    assert str(r[0]) >= "2020-09-23" and str(r[1]) < "2021-01-01"
    assert float(r[2]) >= 10.0 and float(r[3]) <= 1000.0 and r[4] == 4
