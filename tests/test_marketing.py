"""Marketing jobs, published current purchases and generated purchases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickpath.plans import generation, marketing


def test_paths_end_at_conversions(spark):
    rows = [("s1", "u", 1, "A"), ("s2", "u", 2, None), ("s3", "u", 3, "B"), ("s4", "u", 4, "A"), ("s5", "v", 1, "A")]
    sessions = spark.createDataFrame(rows, "session_id string, user_id string, t int, channel_id string").select(
        "*", F.timestamp_seconds(F.col("t") * 1000).cast("timestamp_ntz").alias("start_time"))
    ends = spark.createDataFrame([("s2",), ("s3",)], "session_id string")
    assert dict(map(tuple, marketing.channel_paths(sessions, ends).collect())) == {"s2": "A > (none)", "s3": "B"}


def test_generated_purchases(spark, sf01):
    made = generation.generate_purchases(spark, sf01)
    rows = made.collect()
    real = spark.read.parquet(os.path.join(sf01, "user_purchases.parquet"))
    sizes = dict(map(tuple, real.groupBy("batch").agg(F.count_distinct("purchase_id")).collect()))
    assert dict(map(tuple, made.groupBy("batch").count().collect())) == sizes
    assert len({r.purchase_id for r in rows}) == len(rows) and set(rows) == set(made.collect())
    assert all(10 <= r.billing_cost <= 1000 and "2020-09-23" <= str(r.purchase_time) < "2021-01-01" for r in rows)
    assert not {r.purchase_id for r in rows} & {r.purchase_id for r in generation.generate_purchases(spark, sf01, 1).collect()}
