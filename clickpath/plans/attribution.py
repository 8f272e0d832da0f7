"""Purchase attribution: the linked session, touch models and a chain model.

Touch models look at each user's sessions up to the purchase's session. The
"sessions up to" sets are never materialised as pairs: per (user, start
time) the sessions are pre-aggregated, then a skew-safe running value (last
campaign session, running channel counts) is carried along the user's
timeline and joined back on (user, start time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.scan import Running, running_by_key
from clickpath.plans.common import all_sessions, attributed
from clickpath.plans.markov import removal_effects
from clickpath.plans.oracle_sql import with_sessions
from clickpath.schemas import CHANNELS

def attribute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the session, campaign and channel that led to it.

    The projection is written as a table (below the checkpoint folder) that
    the revenue and touch reports of the same session then read.
    """
    return attributed(spark, data_dir)


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attributed purchase credited to the user's first session.

    The first session up to a purchase's session is a running "first" value
    along the user's sessions (skew-safe scan), read at the purchase's own
    session and joined back on the unique session id.
    """
    a = attributed(spark, data_dir).select("purchase_id", "session_id")
    s = all_sessions(spark, data_dir).select("session_id", "user_id", "start_time", "campaign_id", "channel_id")
    touch = F.struct(F.col("session_id").alias("id"), "campaign_id", "channel_id")
    s = running_by_key(s, ["user_id"], "start_time", ["session_id"], [Running("first", touch, "first")])
    return a.join(s.select("session_id", "first"), "session_id").select(
        "purchase_id", F.col("first.id").alias("touch_session_id"),
        F.col("first.campaign_id").alias("campaign_id"), F.col("first.channel_id").alias("channel_id"))


def _by_user_start(s: DataFrame) -> DataFrame:
    """Sessions pre-aggregated per (user, start time)."""
    best_campaign = F.max_by(
        F.struct("session_id", "campaign_id", "channel_id"),
        F.when(F.col("campaign_id").isNotNull(), F.col("session_id")),
    )
    counts = [F.count_if(F.col("channel_id") == c).alias(f"n{i}") for i, c in enumerate(CHANNELS)]
    counts.append(F.count_if(F.col("channel_id").isNull()).alias(f"n{len(CHANNELS)}"))
    return s.groupBy("user_id", "start_time").agg(best_campaign.alias("best"), *counts)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attributed purchase credited to the user's latest campaign session up to it."""
    a = attributed(spark, data_dir, keep_session_user=True).select("purchase_id", "user_id", "start_time")
    g = _by_user_start(all_sessions(spark, data_dir)).select("user_id", "start_time", "best")
    g = running_by_key(g, ["user_id"], "start_time", [], [Running("touch", F.col("best"))])
    return a.join(g, ["user_id", "start_time"], "left").select(
        "purchase_id", F.col("touch.session_id").alias("touch_session_id"),
        F.col("touch.campaign_id").alias("campaign_id"), F.col("touch.channel_id").alias("channel_id"))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue split equally over each purchase's touches, totalled by channel."""
    a = attributed(spark, data_dir, keep_session_user=True).where(
        F.col("is_confirmed") & F.col("billing_cost").isNotNull()).select(
        "purchase_id", "user_id", "start_time", "billing_cost")
    n = len(CHANNELS) + 1
    g = _by_user_start(all_sessions(spark, data_dir)).drop("best")
    g = running_by_key(g, ["user_id"], "start_time", [],
                       [Running(f"r{i}", F.col(f"n{i}"), "sum") for i in range(n)])
    j = a.join(g, ["user_id", "start_time"])
    total = sum((F.col(f"r{i}") for i in range(n)), F.lit(0))
    cost = F.col("billing_cost").cast("double")
    shares = F.array(*[
        F.struct(F.lit(c if i < len(CHANNELS) else None).cast("string").alias("channel_id"),
                 (cost * F.col(f"r{i}") / total).alias("credit"),
                 F.col(f"r{i}").cast("bigint").alias("touches"))
        for i, c in enumerate(CHANNELS + [None])
    ])
    rows = j.select(F.inline(shares)).where(F.col("touches") > 0)
    return rows.groupBy("channel_id").agg(F.sum("credit").alias("credited"),
                                          F.sum("touches").cast("bigint").alias("touches"))


def path_steps(sessions: DataFrame) -> DataFrame:
    """(src, dst, n): how often each state follows another on the users' paths.

    ``sessions`` has session_id, user_id, start_time, channel_id and ``conv``, true
    for a session that converts.
    """
    s = sessions.withColumn("state", F.coalesce(F.col("channel_id"), F.lit("(none)")))
    s = running_by_key(s, ["user_id"], "start_time", ["session_id"], [Running("prev", F.struct("state", "conv"))],
                       inclusive=False)
    goes_on = F.col("prev.state").isNotNull() & F.col("prev.conv").isNull()
    steps = s.select(F.when(goes_on, F.col("prev.state")).otherwise(F.lit("(start)")).alias("src"),
                     F.col("state").alias("dst"))
    # The last session is a per-user max_by (partially aggregated), joined on its id.
    last = s.groupBy("user_id").agg(F.max_by("session_id", F.struct("start_time", "session_id")).alias("session_id"))
    last = last.select("session_id", F.lit(True).alias("is_last"))
    ends = s.join(last, "session_id", "left").where(F.col("conv") | F.col("is_last")).select(
        F.col("state").alias("src"),
        F.when(F.col("conv"), F.lit("(conversion)")).otherwise(F.lit("(null)")).alias("dst"))
    return steps.unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue credited to channels by removal effect in a first-order chain.

    Each user's sessions, ordered by start, form paths of channel states: a path
    ends in ``conversion`` with a session that carries a confirmed, attributed
    purchase, and the next session starts a new one; a user's last path ends in
    ``null`` if it has no such session. Transition counts are aggregated on
    the cluster (bounded by the number of states squared). The removal effect
    of channel c is 1 - P(conversion without c) / P(conversion); the effects,
    normalised, split the total confirmed attributed revenue.
    """
    s = all_sessions(spark, data_dir).select("session_id", "user_id", "start_time", "channel_id")
    a = attributed(spark, data_dir).where(F.col("is_confirmed")).select("session_id", "billing_cost")
    converted = a.groupBy("session_id").agg(F.lit(True).alias("conv"))
    counts = path_steps(s.join(converted, "session_id", "left"))
    revenue = a.agg(F.coalesce(F.sum("billing_cost"), F.lit(0)).cast("double").alias("r"))
    return removal_effects(spark, counts, revenue)


# ------------------------------------------------------------ checks (SQL) ----

ATTRIBUTE_PURCHASES_SQL = with_sessions("""SELECT purchase_id, purchase_time, billing_cost, is_confirmed,
       session_id, campaign_id, channel_id FROM attributed""")

FIRST_TOUCH_ATTRIBUTION_SQL = with_sessions("""
SELECT a.purchase_id, f.session_id AS touch_session_id, f.campaign_id, f.channel_id
FROM attributed a JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_time, session_id) AS rn
                 FROM sessions) WHERE rn = 1) f ON f.user_id = a.user_id""")

LAST_TOUCH_ATTRIBUTION_SQL = with_sessions("""
, cand AS (
  SELECT a.purchase_id, s.session_id, s.campaign_id, s.channel_id,
         row_number() OVER (PARTITION BY a.purchase_id ORDER BY s.start_time DESC, s.session_id DESC) AS rn
  FROM attributed a JOIN sessions s ON s.user_id = a.user_id AND s.start_time <= a.start_time
       AND s.campaign_id IS NOT NULL)
SELECT a.purchase_id, c.session_id AS touch_session_id, c.campaign_id, c.channel_id
FROM attributed a LEFT JOIN cand c ON c.purchase_id = a.purchase_id AND c.rn = 1""")

LINEAR_ATTRIBUTION_SQL = with_sessions("""
, t AS (
  SELECT a.purchase_id, a.billing_cost, s.channel_id,
         count(*) OVER (PARTITION BY a.purchase_id) AS n
  FROM attributed a JOIN sessions s ON s.user_id = a.user_id AND s.start_time <= a.start_time
  WHERE a.is_confirmed AND a.billing_cost IS NOT NULL)
SELECT channel_id, sum(billing_cost::DOUBLE / n) AS credited, count(*)::BIGINT AS touches
FROM t GROUP BY channel_id""")
