"""The clean clickstream stored so that a reader of a few days or one campaign opens few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.operators.sessions import sessionize
from clickpath.plans.common import clean
from clickpath.plans.oracle_sql import with_sessions
from clickpath.runtime import fresh_dir
from clickpath.sources import versions

ROWS_PER_FILE = 1_000_000
COLUMNS = ["event_id", "user_id", "event_type", "event_time", "session_id", "campaign_id", "channel_id", "purchase_id",
           "batch", "received_at"]


def periods(events: DataFrame, n: int) -> DataFrame:
    """(day, period): consecutive days in about ``n`` periods of equally many events.

    A day with a period's share of events or more is one of its own, so that quiet
    days never share files with it.
    """
    days = events.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day
    share = lambda c: c * n / F.sum("size").over(Window.partitionBy())
    place = F.floor(share(F.coalesce(F.sum("size").over(earlier), F.lit(0))))
    return days.select("day", (2 * place + (share(F.col("size")) >= 1).cast("int")).alias("period"))


def write_clustered(events: DataFrame, out_dir: str, files: int) -> str:
    """Write ``events`` as ``files`` Parquet files that lie in a grid of periods and campaigns.

    With about as many periods as files to a period, a few days touch only the
    files of their period and a campaign only one or two files of each period.
    Spark prunes by the ranges of event_time and campaign_id that every file
    states, so readers need not know the layout. Ranges are cut by the number of
    rows: a campaign with a third of them is spread over as many files.
    """
    per_day = periods(events, max(1, math.isqrt(files))).withColumnRenamed("day", "_day")
    placed = events.join(per_day, F.to_date("event_time") == F.col("_day"))
    path = versions.new_version(out_dir)
    (placed.repartitionByRange(files, "period", "campaign_id", "event_time", "event_id")
     .sortWithinPartitions("campaign_id", "event_time").drop("_day", "period")
     .write.mode("errorifexists").parquet(path))
    return versions.publish(events.sparkSession, path)


def clustered_event_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int | None = None) -> DataFrame:
    """Every clean event with the session it belongs to and that session's campaign and channel, read back from storage.

    Events before a user's first app_open belong to no session and have none.
    ``files`` defaults to one for each million events.
    """
    events = sessionize(clean(spark, data_dir), drop_repeats=False, outside=True).select(*COLUMNS)
    files = files or max(1, -(-clean(spark, data_dir).count() // ROWS_PER_FILE))
    path = write_clustered(events, out_dir or fresh_dir(spark, "clustered_events"), files)
    return spark.read.schema(events.schema).parquet(path)


# ------------------------------------------------------------ checks (SQL) ----

CLUSTERED_EVENT_TABLE_SQL = with_sessions("""
SELECT c.event_id, c.user_id, c.event_type, c.event_time, v.session_id, v.s_campaign AS campaign_id, v.s_channel AS channel_id,
       c.purchase_id, c.batch, c.received_at
FROM clean c LEFT JOIN sev v ON v.event_id = c.event_id""")
