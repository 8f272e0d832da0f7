"""Micro-batch attempts: replays are read once, unfinished attempts are ignored; date-first reads."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.schemas import APP_EVENTS
from clickpath.streaming import clickstream
from clickpath.streaming.batches import (BEGUN, _mark, batch_dates, finished_batches, latest_mark, read_dated,
                                         read_table, write_batch, write_dated, write_mark)


def test_replayed_and_cut_off_attempts(spark, tmp_path):
    table = str(tmp_path / "t")
    df0 = spark.range(5).selectExpr("id", "id % 2 AS part")
    df1 = spark.range(5, 8).selectExpr("id", "id % 2 AS part")
    write_batch(df0, table, 0, ["part"])
    write_batch(df0, table, 0, ["part"])  # the same batch replayed after a restart
    write_batch(df1, table, 1, ["part"])
    # An attempt cut off before it finished: data files but no commit marker.
    cut = os.path.join(table, "batch_id=2", "attempt=0000")
    spark.range(100, 103).selectExpr("id", "0 AS part").write.partitionBy("part").parquet(cut)
    os.remove(os.path.join(cut, "_SUCCESS"))
    assert len(glob.glob(os.path.join(table, "batch_id=0", "attempt=*"))) == 2
    assert len(finished_batches(spark, table)) == 2
    got = sorted(r.id for r in read_table(spark, table).collect())
    assert got == list(range(8))
    assert sorted(r.id for r in read_table(spark, table, before=1).collect()) == list(range(5))
    assert read_table(spark, str(tmp_path / "missing")) is None


def test_date_first_table(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.DateType())])
    earlier = spark.range(30).selectExpr("id", "date_add(DATE'2021-01-01', CAST(id % 10 AS INT)) AS d")
    write_dated(earlier, table, 0, "d")
    write_dated(earlier, table, 0, "d")  # the same batch replayed after a restart
    later = spark.range(30, 33).selectExpr("id", "DATE'2021-01-03' AS d")
    write_dated(later, table, 1, "d")
    # An attempt cut off before it finished: files but no commit.
    _mark(spark, table, BEGUN, 2, "a0")
    spark.range(100, 103).selectExpr("id", "DATE'2021-01-03' AS d", "2L AS batch_id", "'a0' AS attempt") \
        .write.mode("append").partitionBy("d", "batch_id", "attempt").parquet(table)
    assert sorted(r.id for r in read_dated(spark, table, schema, "d").collect()) == list(range(33))
    assert sorted(r.id for r in read_dated(spark, table, schema, "d", before=1).collect()) == list(range(30))
    # Only the named dates are listed and read.
    batch = spark.createDataFrame([(1, "2021-01-03"), (2, "2021-01-03"), (3, "2021-01-07")],
                                  "id long, d string").selectExpr("id", "CAST(d AS DATE) AS d")
    dates = batch_dates(batch, "d")
    assert [str(d) for d in dates] == ["2021-01-03", "2021-01-07"]
    got = read_dated(spark, table, schema, "d", dates=dates)
    assert sorted(r.id for r in got.collect()) == [2, 6, 12, 16, 22, 26, 30, 31, 32]
    assert {str(r.d) for r in got.collect()} == {"2021-01-03", "2021-01-07"}
    assert "2021-01-04" not in " ".join(got.inputFiles())
    assert read_dated(spark, table, schema, "d", dates=[date(2030, 1, 1)]) is None
    assert read_dated(spark, str(tmp_path / "missing"), schema, "d") is None


def test_latest_mark(spark, tmp_path):
    folder = str(tmp_path / "marks")
    assert latest_mark(spark, folder, 5) is None
    write_mark(spark, folder, 0, None)
    write_mark(spark, folder, 1, 1500)
    write_mark(spark, folder, 1, 1500)  # a replayed batch records the same value
    write_mark(spark, folder, 2, 2500)
    assert latest_mark(spark, folder, 1) is None
    assert latest_mark(spark, folder, 2) == 1500
    assert latest_mark(spark, folder, 3) == 2500


def test_hot_date_is_written_by_several_tasks(spark, tmp_path):
    table = str(tmp_path / "t")
    # Nine rows in ten share one date: the range split on (date, row hash) still spreads that date.
    rows = spark.range(200_000).selectExpr(
        "id", "CASE WHEN id % 10 = 0 THEN DATE'2021-01-02' ELSE DATE'2021-01-01' END AS d")
    # Small test data would otherwise be merged into one partition by adaptive execution.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        write_dated(rows, table, 0, "d")
    finally:
        spark.conf.unset(key)
    hot = glob.glob(os.path.join(table, "d=2021-01-01", "batch_id=0", "attempt=*", "*.parquet"))
    assert len(hot) >= 4
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.DateType())])
    assert read_dated(spark, table, schema, "d").count() == 200_000


def test_arriving_rows_are_shuffled_once_to_drop_repeats(spark):
    # Without an aggregate before the shuffle, which would hold all rows of a file in memory.
    plan = clickstream._loaded_rows(spark.createDataFrame([], APP_EVENTS))._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange hashpartitioning"):]
    assert plan.count("Exchange ") == 1 and "Aggregate" not in below, plan


def test_spread_rows_are_written_in_place(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "id % 2 as part")
    write_batch(rows, str(tmp_path), 0, ["part"], spread=True)
    assert sorted(tuple(r) for r in read_table(spark, str(tmp_path)).select("id", "part").collect()) == [(i, i % 2) for i in range(100)]


def test_a_large_date_is_dealt_out_by_user_and_hour(spark):
    # Made-up events: 40 users with five events each in one hour.
    rows = spark.range(200).selectExpr(
        "concat('u', id % 40) as user_id", "concat('e', id) as event_id", "'app_open' as event_type",
        "timestamp_ntz'2020-12-05 11:00:00' + make_dt_interval(0, 0, 0, id div 40) as event_time",
        "cast(null as string) as attributes", "0L as batch", "timestamp_ntz'2020-12-05 12:00:00' as received_at")
    dealt = clickstream._loaded_rows(rows, {date(2020, 12, 5): 6}).withColumn("task", F.spark_partition_id()).persist()
    assert dealt.count() == 200 and dealt.select("task").distinct().count() > 1
    assert dealt.groupBy("user_id").agg(F.count_distinct("task").alias("tasks")).where("tasks > 1").count() == 0


def test_later_arrivals_are_not_compared_with_earlier_batches(spark, tmp_path, monkeypatch):
    def event(name, minute):  # made up for this test
        at = datetime(2020, 12, 5, 11, minute)
        return "u", name, "app_open", at, None, 0, at

    out, asked = clickstream.Layout(str(tmp_path)), []
    read = clickstream.read_dated
    monkeypatch.setattr(clickstream, "read_dated", lambda *a, **k: asked.append(k.get("dates")) or read(*a, **k))
    for number, rows in enumerate([[event("a", 1), event("b", 2)], [event("c", 3)], [event("b", 2), event("d", 4)]]):
        clickstream.process_batch(spark, spark.createDataFrame(rows, APP_EVENTS), number, out)
    assert asked[1:] == [[], [date(2020, 12, 5)]]
    assert sorted(r.event_id for r in clickstream.clean_table(spark, out.root).collect()) == ["a", "b", "c", "d"]


def test_late_rows_are_marked_where_they_are(spark):
    # Held against the watermark without moving the events, whatever size Spark expects them to have.
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, "-1")
    try:
        events = spark.createDataFrame([], "event_time timestamp_ntz, received_at timestamp_ntz")
        plan = clickstream._with_late(events, None, clickstream.LATENESS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(key)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
