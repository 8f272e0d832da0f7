"""Revenue credited to channels by what each adds to the others (Shapley values)."""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.scan import Running, running_by_key
from clickpath.operators.sessions import attribute_purchases
from clickpath.plans.common import opens_and_purchases, purchases
from clickpath.plans.oracle_sql import with_sessions
from clickpath.schemas import CHANNELS


def path_channels(sessions: DataFrame, channels: list[str]) -> DataFrame:
    """(members, paths, revenue): how many paths touched exactly a set of channels, and what they brought in.

    ``sessions`` has session_id, user_id, start_time, channel_id and ``revenue``, which is
    null for a session that does not convert. A path ends with a converting
    session or with the user's last one. Bit i of ``members`` stands for channel
    i; the bit after the last stands for sessions of no known channel.
    """
    s = running_by_key(sessions.withColumn("conv", F.when(F.col("revenue").isNotNull(), 1)), ["user_id"], "start_time",
                       ["session_id"], [Running("path_no", F.col("conv"), "sum")], inclusive=False)
    bit = F.lit(1 << len(channels))
    for i, channel in enumerate(channels):
        bit = F.when(F.col("channel_id") == channel, 1 << i).otherwise(bit)
    # Before the first conversion the running count may be null; it is the same path as 0.
    paths = s.groupBy("user_id", F.coalesce("path_no", F.lit(0)).alias("path_no")).agg(
        F.bit_or(bit).alias("members"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
    return paths.groupBy("members").agg(F.count(F.lit(1)).alias("paths"), F.sum("revenue").alias("revenue"))


def shapley_credit(paths: DataFrame, channels: list[str]) -> DataFrame:
    """(channel_id, paths, credited, share) from the result of ``path_channels``.

    A coalition of channels is worth the revenue per path of the paths that
    touched no other channel. A channel's credit is what it adds to that worth,
    averaged over all orders in which the channels could join, times the number
    of paths; so credits add up to all revenue, and a channel whose paths
    seldom convert can have less than nothing. Coalitions without paths are
    worth 0. Sessions of no known channel count as one channel, null. Channels on
    no path have no row; ``share`` is null without revenue.

    There are at most 2^channels sets, so everything here is small at any input size.
    """
    n = len(channels) + 1
    coalitions = F.filter(F.sequence(F.lit(0), F.lit((1 << n) - 1)),
                          lambda c: c.bitwiseAND(F.col("members")) == F.col("members"))
    worth = paths.select("paths", "revenue", F.explode(coalitions).alias("coalition")).groupBy("coalition").agg(
        F.sum("revenue").alias("revenue"), F.sum("paths").alias("paths"))
    size, everyone = F.bit_count("coalition"), (1 << n) - 1
    # A coalition's worth counts for its members and against the others, by the share of orders that reach it.
    joined = F.get(F.array(*[F.lit(factorial(max(k - 1, 0)) * factorial(n - k) / factorial(n)) for k in range(n + 1)]), size)
    still_out = F.get(F.array(*[F.lit(factorial(k) * factorial(max(n - k - 1, 0)) / factorial(n)) for k in range(n + 1)]), size)

    def of(coalition: int, column: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("coalition") == coalition, F.col(column))), F.lit(0))

    def row(i: int, channel: str | None) -> Column:
        member = F.col("coalition").bitwiseAND(F.lit(1 << i)) != 0
        added = F.sum(F.col("revenue") / F.col("paths") * F.when(member, joined).otherwise(-still_out))
        return F.struct(F.lit(channel).cast("string").alias("channel_id"),
                        (of(everyone, "paths") - of(everyone - (1 << i), "paths")).alias("paths"),
                        (added * of(everyone, "paths")).alias("credited"))

    credit = worth.agg(of(everyone, "revenue").alias("revenue"),
                       F.array(*[row(i, c) for i, c in enumerate([*channels, None])]).alias("rows"))
    return credit.select("revenue", F.inline("rows")).where("paths > 0").select(
        "channel_id", "paths", "credited", (F.col("credited") / F.nullif("revenue", F.lit(0.0))).alias("share"))


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue credited to each channel by what it adds to every set of other channels."""
    events = opens_and_purchases(spark, data_dir)
    converted = attribute_purchases(events, purchases(spark, data_dir)).where("is_confirmed").groupBy("session_id").agg(
        F.coalesce(F.sum("billing_cost"), F.lit(0)).alias("revenue"))
    # Every session has one open, its first event.
    sessions = events.where("event_type = 'app_open'").select("session_id", "user_id", "start_time", "channel_id")
    return shapley_credit(path_channels(sessions.join(converted, "session_id", "left"), CHANNELS), CHANNELS)


# ------------------------------------------------------------ checks (SQL) ----

SHAPLEY_CHANNEL_ATTRIBUTION_SQL = with_sessions("""
, channels AS (
  SELECT * FROM (VALUES ('Google Ads', 1), ('Yandex Ads', 2), ('Facebook Ads', 4), ('Twitter Ads', 8), ('VK Ads', 16),
                        (NULL, 32)) AS t(channel_id, bit))
, converted AS (
  SELECT session_id, coalesce(sum(billing_cost), 0)::DOUBLE AS revenue FROM attributed WHERE is_confirmed GROUP BY session_id)
, numbered AS (
  SELECT s.user_id, c.bit, v.revenue, count(v.session_id) OVER (
           PARTITION BY s.user_id ORDER BY s.start_time, s.session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS path_no
  FROM sessions s JOIN channels c ON c.channel_id IS NOT DISTINCT FROM s.channel_id
  LEFT JOIN converted v ON v.session_id = s.session_id)
, paths AS (
  SELECT bit_or(bit) AS members, coalesce(sum(revenue), 0) AS revenue FROM numbered GROUP BY user_id, path_no)
, worth AS (
  SELECT t.coalition, coalesce(sum(revenue) / count(members), 0) AS worth
  FROM (SELECT range::INTEGER AS coalition FROM range(64)) t
  LEFT JOIN paths ON (paths.members & t.coalition) = paths.members GROUP BY t.coalition)
, credit AS (
  SELECT c.channel_id, c.bit, sum((w.worth - o.worth) * factorial(bit_count(o.coalition)) * factorial(5 - bit_count(o.coalition))
                                  / factorial(6)) * (SELECT count(*) FROM paths) AS credited
  FROM channels c JOIN worth o ON (o.coalition & c.bit) = 0 JOIN worth w ON w.coalition = o.coalition + c.bit
  GROUP BY c.channel_id, c.bit)
SELECT channel_id, (SELECT count(*) FROM paths WHERE (members & bit) <> 0) AS paths, credited,
       credited / nullif((SELECT sum(revenue) FROM paths), 0) AS share
FROM credit WHERE paths > 0""")
