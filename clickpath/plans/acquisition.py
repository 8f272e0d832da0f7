"""What becomes of new users: how long they take to buy, and when they pay back what they cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.attributes import canonical_channel
from clickpath.functions.times import seconds_between
from clickpath.operators.scan import Running, running_by_key
from clickpath.plans.common import attributed, clean, money_sum, session_steps
from clickpath.plans.oracle_sql import _channel_case, with_sessions
from clickpath.sources.tables import read_table


def new_users(sessions: DataFrame) -> DataFrame:
    """(user_id, start_time, channel_id, bought_at): each user's first session and first purchase.

    ``sessions`` has session_id, user_id, start_time, channel_id and purchase_t, the
    time of the session's first purchase event. All are minima, combined before
    the shuffle, so a user with a large share of all sessions is one row per task.
    """
    first = F.min_by(F.struct("start_time", "channel_id"), F.struct("start_time", "session_id"))
    return sessions.groupBy("user_id").agg(first.alias("first"), F.min("purchase_t").alias("bought_at")).select(
        "user_id", "first.*", "bought_at")


def survival(waits: DataFrame) -> DataFrame:
    """The Kaplan-Meier curve of each channel from (channel_id, seconds, bought).

    ``seconds`` is how long a user was watched and ``bought`` whether that ended
    with a purchase. Users are added up per second first; sums along the time
    are carried from one stretch of it to the next, so neither a popular channel nor a
    long time range meets in one task.
    """
    counts = waits.groupBy("channel_id", "seconds").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("bought").alias("purchases"))
    counts = counts.select(F.coalesce("channel_id", F.lit("")).alias("channel"), "seconds", "users", "purchases",
                           F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, seconds)").alias("at"))
    everyone = counts.groupBy("channel").agg(F.sum("users").alias("everyone"))
    gone = running_by_key(counts, ["channel"], "at", [], [Running("gone", F.col("users"), "sum")], inclusive=False)
    at_risk = gone.join(everyone, "channel").withColumn("at_risk", F.col("everyone") - F.col("gone")).where("purchases > 0")
    # The last factor can be 0; its logarithm is null then and adds nothing.
    kept = running_by_key(at_risk, ["channel"], "at", [], [Running("log", F.ln(1 - F.col("purchases") / F.col("at_risk")), "sum")])
    return kept.select(F.nullif("channel", F.lit("")).alias("channel_id"), "seconds", "at_risk", "purchases",
                       F.when(F.col("purchases") == F.col("at_risk"), 0.0).otherwise(F.exp("log")).alias("not_bought"))


def time_to_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and time since their first session, the share of new users who have not bought yet.

    Users who never buy count as long as they are watched, which is until the
    latest event, so channels with many recent users are not underrated.
    """
    end = clean(spark, data_dir).select(F.max("event_time")).scalar()
    users = new_users(session_steps(spark, data_dir)).withColumn("until", F.coalesce("bought_at", end))
    return survival(users.select("channel_id", seconds_between("start_time", "until").alias("seconds"),
                                 F.col("bought_at").isNotNull().alias("bought")))


def _week(day: str) -> Column:
    return F.to_date(F.date_trunc("week", day))


def payback(users: DataFrame, spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """New users, spend, revenue and payback date of each channel and week.

    ``users`` has user_id, channel_id and start_time of their first session, ``spend`` channel_id, day
    and spend, ``revenue`` user_id, day and billing_cost. Revenue counts for the week that
    won the user. All three become rows of one aggregation by channel, week and
    day; after it a week has at most one row a day.
    """
    won = users.where("channel_id is not null").select("user_id", "channel_id", _week("start_time").alias("week"))
    earned = revenue.groupBy("user_id", "day").agg(F.sum("billing_cost").alias("billing_cost")).join(won, "user_id")
    parts = [won.select("channel_id", "week", F.lit(1).alias("new")),
             spend.where("channel_id is not null").select("channel_id", _week("day").alias("week"), "spend"),
             earned.select("channel_id", "week", "day", "billing_cost")]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    days = rows.groupBy("channel_id", "week", "day").agg(
        F.count("new").alias("new_users"), money_sum(F.col("spend")).alias("spend"), money_sum(F.col("billing_cost")).alias("revenue"))
    week = Window.partitionBy("channel_id", "week")
    days = days.withColumn("spent", F.sum("spend").over(week)).withColumn(
        "so_far", F.sum("revenue").over(week.orderBy(F.col("day").asc_nulls_first())))
    return days.groupBy("channel_id", "week").agg(
        F.sum("new_users").alias("new_users"), money_sum(F.col("spend")).alias("spend"), money_sum(F.col("revenue")).alias("revenue"),
        F.min(F.when((F.col("spent") > 0) & (F.col("so_far") >= F.col("spent")), F.col("day"))).alias("payback_date"))


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each channel spent to win a week's new users, what they brought in since, and when that paid back."""
    spend = read_table(spark, data_dir, "campaign_spend").dropDuplicates().select(
        canonical_channel(F.col("channel_id")).alias("channel_id"), "day", "spend")
    revenue = attributed(spark, data_dir, keep_session_user=True).where("is_confirmed").select(
        "user_id", F.to_date("purchase_time").alias("day"), "billing_cost")
    return payback(new_users(session_steps(spark, data_dir)), spend, revenue)


# ------------------------------------------------------------ checks (SQL) ----

_FIRST = """
, firsts AS (SELECT DISTINCT ON (user_id) user_id, start_time, channel_id FROM sessions
             ORDER BY user_id, start_time, session_id)"""

TIME_TO_PURCHASE_SURVIVAL_SQL = with_sessions(_FIRST + """
, w AS (SELECT f.channel_id, p.at IS NOT NULL AS bought,
               floor(epoch(coalesce(p.at, (SELECT max(event_time) FROM clean)) - f.start_time))::BIGINT AS seconds
        FROM firsts f LEFT JOIN (SELECT user_id, min(event_time) AS at FROM sev WHERE event_type = 'purchase' GROUP BY 1) p
             USING (user_id)),
r AS (SELECT channel_id, seconds, count(*) FILTER (WHERE bought)::BIGINT AS purchases,
             (sum(count(*)) OVER (PARTITION BY channel_id ORDER BY seconds DESC))::BIGINT AS at_risk
      FROM w GROUP BY 1, 2)
SELECT channel_id, seconds, at_risk, purchases,
       product(1 - purchases / at_risk) OVER (PARTITION BY channel_id ORDER BY seconds) AS not_bought
FROM r WHERE purchases > 0""")

ACQUISITION_PAYBACK_SQL = with_sessions(_FIRST + f"""
, won AS (SELECT user_id, channel_id, date_trunc('week', start_time)::DATE AS week FROM firsts WHERE channel_id IS NOT NULL),
s AS (SELECT {_channel_case('channel_id')} AS channel_id, date_trunc('week', day)::DATE AS week, spend
      FROM (SELECT DISTINCT ON (spend_id) * FROM campaign_spend)),
s2 AS (SELECT channel_id, week, coalesce(sum(spend), 0) AS spend FROM s WHERE channel_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT channel_id, week, count(*) AS new_users FROM won GROUP BY 1, 2),
e0 AS (SELECT a.user_id, a.purchase_time::DATE AS day, a.billing_cost, w.channel_id, w.week
       FROM attributed a JOIN won w ON w.user_id = a.user_id WHERE a.is_confirmed),
e1 AS (SELECT channel_id, week, day, coalesce(sum(billing_cost), 0) AS revenue FROM e0 GROUP BY 1, 2, 3),
e2 AS (SELECT *, sum(revenue) OVER (PARTITION BY channel_id, week ORDER BY day) AS so_far FROM e1),
k AS (SELECT channel_id, week FROM u UNION SELECT channel_id, week FROM s2)
SELECT k.channel_id, k.week, coalesce(u.new_users, 0)::BIGINT AS new_users, coalesce(s2.spend, 0)::DECIMAL(22,2) AS spend,
       coalesce((SELECT sum(revenue) FROM e1 WHERE e1.channel_id = k.channel_id AND e1.week = k.week), 0)::DECIMAL(22,2) AS revenue,
       (SELECT min(day) FROM e2 WHERE e2.channel_id = k.channel_id AND e2.week = k.week AND s2.spend > 0
                                      AND e2.so_far >= s2.spend) AS payback_date
FROM k LEFT JOIN u ON u.channel_id = k.channel_id AND u.week = k.week
LEFT JOIN s2 ON s2.channel_id = k.channel_id AND s2.week = k.week""")
