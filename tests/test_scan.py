"""The bucketed running scan against a plain per-key window (brute force)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.operators.scan import Running, running_by_key


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    base = dt.datetime(2020, 10, 1)
    data = []
    for i in range(3000):
        # One hot key holds about a third of the rows; times repeat on purpose.
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 60)}"
        t = base + dt.timedelta(seconds=rnd.randint(0, 20000) // 3 * 3)
        v = None if rnd.random() < 0.4 else rnd.randint(0, 99)
        data.append((key, t, f"id{i:05d}", v))
    return spark.createDataFrame(data, "k string, t timestamp_ntz, id string, v int")


@pytest.mark.parametrize("bucket", [1, 7, 600, 10 ** 9])
@pytest.mark.parametrize("inclusive", [True, False])
def test_matches_window(spark, rows, bucket, inclusive):
    specs = [Running("last_v", F.col("v"), "last"), Running("first_v", F.col("v"), "first"),
             Running("sum_v", F.col("v"), "sum")]
    got = running_by_key(rows, ["k"], "t", ["id"], specs, inclusive=inclusive, bucket_seconds=bucket)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    exp = rows.select("k", "t", "id", "v",
                      F.last("v", ignorenulls=True).over(w).alias("last_v"),
                      F.first("v", ignorenulls=True).over(w).alias("first_v"),
                      F.coalesce(F.sum("v").over(w), F.lit(0)).alias("sum_v"))
    cols = ["id", "last_v", "first_v", "sum_v"]
    assert sorted(got.select(*cols).collect()) == sorted(exp.select(*cols).collect())


def test_drop_repeats_and_filter(spark, rows):
    doubled = rows.unionByName(rows.limit(500))
    got = running_by_key(doubled, ["k"], "t", ["id"], [Running("n", F.lit(1), "sum")], bucket_seconds=60,
                         drop_repeats=True, where=F.col("v").isNotNull())
    kept = rows.where(F.col("v").isNotNull())
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = kept.select("id", F.row_number().over(w).alias("n"))
    assert sorted(got.select("id", "n").collect()) == sorted(exp.collect())


def test_full_rows_are_shuffled_once(spark, sf01):
    events = spark.read.parquet(f"{sf01}/app_events.parquet").where("user_id is not null and event_time is not null")
    out = running_by_key(events, ["user_id"], "event_time", ["event_id"],
                         [Running("last_type", F.col("event_type"))], drop_repeats=True)
    plan = out._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION" in line for line in exchanges) == 1 and len(exchanges) == 3, plan


def test_rows_read_once_share_their_shuffle(spark, rows):
    doubled = rows.unionByName(rows.limit(500))
    args = dict(order=["id"], values=[Running("last_v", F.col("v"))], bucket_seconds=60, drop_repeats=True)
    once, twice = (running_by_key(doubled, ["k"], "t", read_once=x, **args) for x in (True, False))
    assert sorted(once.select("id", "last_v").collect()) == sorted(twice.select("id", "last_v").collect())
    once.collect()
    assert "ReusedExchange" in once._jdf.queryExecution().executedPlan().toString()


def test_partitions_are_not_merged(spark, rows):
    # Merged ones would be held in memory several times by one task.
    out = running_by_key(rows, ["k"], "t", ["id"], [Running("last_v", F.col("v"))], drop_repeats=True, read_once=True)
    used = out.select(F.spark_partition_id().alias("part")).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))
