"""Model jobs: held-out quality of confirmation scores, clusters and forecasts."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickpath.plans import attribution, models


def test_predict_confirmation_auc(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = models.predict_confirmation(spark, d)
    p = spark.read.parquet(os.path.join(d, "user_purchases.parquet")).dropDuplicates(["purchase_id"])
    j = scores.join(p.select("purchase_id", F.col("is_confirmed").cast("double").alias("label")), "purchase_id")
    n = j.count()
    assert n == scores.count() and n > 5000
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    last = scores.select(F.substring("purchase_id", -1, 1).alias("c")).distinct().collect()
    assert {r.c for r in last} <= set("cdef")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(j)
    assert auc >= 0.56, auc


def test_session_clusters(spark, sf01):
    c = models.session_clusters(spark, sf01)
    rows = c.groupBy("cluster").count().collect()
    assert 2 <= len(rows) <= 4
    bought = attribution.all_sessions(spark, sf01).where("purchase_events > 0")
    assert c.select("session_id").distinct().count() == c.count() == bought.count()


def test_forecast(spark, sf01):
    f = models.forecast_daily_revenue(spark, sf01)
    rows = f.collect()
    channels = {r.channel_id for r in rows}
    assert len(rows) == 14 * len(channels) and len(channels) >= 5
    assert all(r.forecast_revenue >= 0 for r in rows)
    assert min(r.day for r in rows).isoformat() > "2020-12-31"


def test_a_path_ends_with_its_conversion(spark):
    # Made-up sessions: one user converts through A and comes back through B.
    rows = [("s1", "u", 1, "A", True), ("s2", "u", 2, "B", None), ("s3", "v", 1, "B", None), ("s4", "v", 2, "A", True)]
    s = spark.createDataFrame(rows, "session_id string, user_id string, day int, channel_id string, conv boolean")
    s = s.withColumn("start_time", F.expr("timestamp_ntz'2020-10-01 00:00:00' + make_interval(0, 0, 0, day)")).drop("day")
    steps = {(r.src, r.dst): r.n for r in attribution.path_steps(s).collect()}
    assert steps == {("(start)", "A"): 1, ("A", "(conversion)"): 2, ("(start)", "B"): 2, ("B", "(null)"): 1, ("B", "A"): 1}


def test_markov_credits_confirmed_revenue(spark, sf01):
    m = attribution.markov_channel_attribution(spark, sf01).collect()
    a = attribution.attribute_purchases(spark, sf01).where("is_confirmed")
    total = float(a.agg(F.sum("billing_cost")).first()[0])
    assert abs(sum(r.credited for r in m) - total) < 0.01 * total
    assert all(0 <= r.removal_effect <= 1 for r in m)
    assert {r.channel_id for r in m} >= {"Google Ads", "Yandex Ads", "Facebook Ads", "Twitter Ads", "VK Ads"}
