"""Marketing jobs: return on spend, conversion paths, user value scores and recovered attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.operators.scan import Running, running_by_key
from clickpath.plans.audits import orphan_purchase_events, purchases_without_session
from clickpath.plans.common import all_sessions, attributed, confirmed_revenue, money_sum, sessionized
from clickpath.plans.oracle_sql import with_sessions
from clickpath.plans.reports import user_revenue
from clickpath.sources.tables import read_table

TOP_SCORE = 5


def campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed attributed revenue and advertising spend per campaign and day, and their ratio.

    Both sides become rows of one aggregation, so days that only one of them
    knows need no outer join.
    """
    revenue = attributed(spark, data_dir).where(F.col("campaign_id").isNotNull() & F.col("is_confirmed")).select(
        F.col("campaign_id").cast("bigint").alias("campaign_id"), F.to_date("purchase_time").alias("day"),
        "billing_cost", F.lit(None).cast("decimal(12,2)").alias("spend"))
    spend = read_table(spark, data_dir, "campaign_spend").where(F.col("campaign_id").isNotNull()).dropDuplicates().select(
        "campaign_id", "day", F.lit(None).cast("decimal(12,2)").alias("billing_cost"), "spend")
    per_day = revenue.unionByName(spend).groupBy("campaign_id", "day").agg(
        money_sum(F.col("billing_cost")).alias("revenue"), money_sum(F.col("spend")).alias("spend"))
    ratio = F.col("revenue").cast("double") / F.col("spend").cast("double")
    return per_day.withColumn("return_on_spend", F.when(F.col("spend") > 0, ratio))


def channel_paths(sessions: DataFrame, converted: DataFrame) -> DataFrame:
    """(session_id, path): for each converting session the channels of the sessions that led to it.

    ``sessions`` has session_id, user_id, start_time and channel_id, ``converted``
    the session_id of converting sessions. A path begins after the user's previous
    converting session. Its number is a running count of conversions, so only
    the sessions of one path ever meet; those after the last conversion have a
    number without a conversion and are dropped before that.
    """
    s = sessions.join(converted.select("session_id", F.lit(1).alias("conv")), "session_id", "left")
    s = running_by_key(s, ["user_id"], "start_time", ["session_id"], [Running("path_no", F.col("conv"), "sum")],
                       inclusive=False)
    ends = s.where("conv = 1").select("user_id", "path_no", F.col("session_id").alias("last_session"))
    step = F.struct("start_time", "session_id", F.coalesce("channel_id", F.lit("(none)")).alias("channel"))
    steps = s.join(ends, ["user_id", "path_no"]).groupBy("last_session").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return steps.select(F.col("last_session").alias("session_id"), F.array_join("steps.channel", " > ").alias("path"))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel sequences that end in a purchase, with their conversions, purchases and confirmed revenue."""
    bought = attributed(spark, data_dir).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("purchases"), confirmed_revenue().alias("revenue"))
    sessions = all_sessions(spark, data_dir).select("session_id", "user_id", "start_time", "channel_id")
    return channel_paths(sessions, bought).join(bought, "session_id").groupBy("path").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("purchases").alias("purchases"),
        money_sum(F.col("revenue")).alias("revenue"))


def relink_orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events without a usable purchase id, matched to purchases without a session by their time.

    Only a time that exactly one such event and one such purchase have gives a
    match. Both sides meet in one aggregation by time, so a popular time costs
    two counters and no pairs.
    """
    event, purchase = F.struct("event_id", "user_id"), F.struct("purchase_id", "billing_cost", "is_confirmed")
    events = orphan_purchase_events(spark, data_dir).select(F.col("event_time").alias("at"), event.alias("event"))
    missed = purchases_without_session(spark, data_dir).select(F.col("purchase_time").alias("at"), purchase.alias("purchase"))
    pairs = events.unionByName(missed, allowMissingColumns=True).groupBy("at").agg(
        F.count("event").alias("events"), F.count("purchase").alias("purchases"),
        F.max("event").alias("event"), F.max("purchase").alias("purchase")).where("events = 1 and purchases = 1")
    held = sessionized(spark, data_dir).where("event_type = 'purchase'").select(
        "event_id", "session_id", "campaign_id", "channel_id")
    return pairs.select("event.*", "purchase.*").join(held, "event_id", "left").select(
        "purchase_id", "event_id", "user_id", "session_id", "campaign_id", "channel_id", "billing_cost", "is_confirmed")


def score_limits(rows: DataFrame, value: Column, group: Column, scores: int = TOP_SCORE) -> list:
    """The least value that earns each score from 2 up to ``scores`` (null if none does).

    A value's score is 1 plus ``scores`` times the share of rows with a smaller value,
    rounded down. ``group`` must never fall as ``value`` rises: rows are counted
    per value, values within their group and groups in order, so that no task
    sees all values.
    """
    counts = rows.groupBy(group.alias("group"), value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.groupBy("group").agg(F.sum("n").alias("size")).select(
        "group", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("all"))
    smaller = Window.partitionBy("group").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = counts.withColumn("within", F.coalesce(F.sum("n").over(smaller), F.lit(0))).join(groups, "group")
    score = F.expr(f"1 + ({scores} * (before + within)) div all")
    return list(worse.select("value", score.alias("score")).agg(
        *[F.min(F.when(F.col("score") >= k, F.col("value"))) for k in range(2, scores + 1)]).first())


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying users scored from 1 to 5 by how recently, how often and for how much they bought."""
    users = user_revenue(spark, data_dir)
    bought_at = F.date_format("last_purchase", "yyyy-MM-dd HH:mm:ss")  # text sorts like the time
    measures = {"recency_score": (bought_at, F.to_date("last_purchase")),
                "frequency_score": (F.col("purchases"), F.floor(F.col("purchases") / 1000)),
                "revenue_score": (F.col("revenue"), F.floor(F.col("revenue") / 10))}
    scores = []
    for name, (value, group) in measures.items():
        reached = [(value >= F.lit(limit)).cast("int") for limit in score_limits(users, value, group) if limit is not None]
        scores.append(sum(reached, F.lit(1)).cast("int").alias(name))
    return users.select("user_id", "last_purchase", "purchases", "revenue", *scores)


# ------------------------------------------------------------ checks (SQL) ----

CAMPAIGN_RETURN_ON_SPEND_SQL = with_sessions("""
, r AS (SELECT campaign_id::BIGINT AS campaign_id, purchase_time::DATE AS day, sum(billing_cost) AS revenue
        FROM attributed WHERE campaign_id IS NOT NULL AND is_confirmed GROUP BY 1, 2),
s AS (SELECT campaign_id, day, sum(spend) AS spend FROM (SELECT DISTINCT ON (spend_id) * FROM campaign_spend)
      WHERE campaign_id IS NOT NULL GROUP BY 1, 2)
SELECT campaign_id, day, coalesce(revenue, 0)::DECIMAL(22,2) AS revenue, coalesce(spend, 0)::DECIMAL(22,2) AS spend,
       CASE WHEN spend > 0 THEN coalesce(revenue, 0)::DOUBLE / spend::DOUBLE END AS return_on_spend
FROM r FULL JOIN s USING (campaign_id, day)""")

CONVERSION_PATHS_SQL = with_sessions("""
, b AS (SELECT session_id, count(*) AS purchases,
               coalesce(sum(billing_cost) FILTER (WHERE is_confirmed), 0) AS revenue FROM attributed GROUP BY 1),
n AS (SELECT s.*, b.purchases, b.revenue,
             count(b.session_id) OVER (PARTITION BY user_id ORDER BY start_time DESC, s.session_id DESC) AS left_over
      FROM sessions s LEFT JOIN b ON b.session_id = s.session_id),
p AS (SELECT string_agg(coalesce(channel_id, '(none)'), ' > ' ORDER BY start_time, session_id) AS path,
             sum(purchases) AS purchases, sum(revenue) AS revenue
      FROM n WHERE left_over > 0 GROUP BY user_id, left_over)
SELECT path, count(*)::BIGINT AS conversions, sum(purchases)::BIGINT AS purchases, sum(revenue)::DECIMAL(22,2) AS revenue
FROM p GROUP BY path""")

RELINK_ORPHAN_PURCHASES_SQL = with_sessions("""
, e AS (SELECT * FROM clean c WHERE event_type = 'purchase' AND (purchase_id IS NULL OR NOT EXISTS (
          SELECT 1 FROM user_purchases u WHERE lower(trim(u.purchase_id)) = c.purchase_id))),
p AS (SELECT * FROM purchases_once u WHERE NOT EXISTS (
        SELECT 1 FROM clean c WHERE c.event_type = 'purchase' AND c.purchase_id = lower(trim(u.purchase_id)))),
e1 AS (SELECT * FROM e QUALIFY count(*) OVER (PARTITION BY event_time) = 1),
p1 AS (SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY purchase_time) = 1)
SELECT p1.purchase_id, e1.event_id, e1.user_id, v.session_id, v.s_campaign AS campaign_id, v.s_channel AS channel_id,
       p1.billing_cost, p1.is_confirmed
FROM e1 JOIN p1 ON e1.event_time = p1.purchase_time
LEFT JOIN (SELECT * FROM sev WHERE session_id IS NOT NULL) v ON v.event_id = e1.event_id""")

USER_VALUE_SCORES_SQL = with_sessions("""
, u AS (SELECT user_id, max(purchase_time) AS last_purchase, count(*)::BIGINT AS purchases,
               coalesce(sum(billing_cost) FILTER (WHERE is_confirmed), 0)::DECIMAL(22,2) AS revenue
        FROM attributed GROUP BY user_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM u""")
