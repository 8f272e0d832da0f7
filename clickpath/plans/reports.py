"""Revenue, funnel and session reports.

Every report is a grouped aggregation with map-side partial aggregation, so
a hot key (the placeholder user, the house campaign) is pre-aggregated in
each task before the shuffle. Top-k reports use ordered limits
(TakeOrderedAndProject), never a global sort of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.times import hour_start, seconds_between
from clickpath.operators.scan import Running, running_by_key
from clickpath.plans.common import (all_sessions, attributed, clean, confirmed_revenue, money_sum,
                                    purchases, raw_events, session_steps, sessionized)
from clickpath.operators.sessions import distinct_purchases
from clickpath.plans.oracle_sql import with_clean, with_sessions
from clickpath.schemas import CHANNELS, MONEY

CHANNEL_COLUMNS = {name: name.lower().replace(" ", "_") for name in CHANNELS}


# ---------------------------------------------------------------- revenue ----

def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, confirmed purchases, confirmed revenue and billed total per campaign."""
    return attributed(spark, data_dir).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("is_confirmed")).alias("confirmed"),
        confirmed_revenue().alias("revenue"),
        money_sum(F.col("billing_cost")).alias("billed"),
    )


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: purchases, confirmed, confirmed revenue and its share of all revenue."""
    per = attributed(spark, data_dir).groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("is_confirmed")).alias("confirmed"),
        confirmed_revenue().alias("revenue"),
    )
    # The channel table has a handful of rows; the total is a scalar subquery over it.
    total = per.select(F.sum("revenue")).scalar()
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("revenue").cast("double") / total.cast("double"))
    return per.withColumn("share", F.coalesce(share, F.lit(0.0)))


def channel_campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue by (channel, campaign), channel subtotals and a grand total."""
    conf = attributed(spark, data_dir).where(F.col("is_confirmed"))
    g = conf.rollup("channel_id", "campaign_id").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("purchases"),
        money_sum(F.col("billing_cost")).alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return g.select("channel_id", "campaign_id", level.alias("level"), "purchases", "revenue")


def campaign_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confirmed revenue per campaign with its running total over the days."""
    rows = attributed(spark, data_dir).where(F.col("campaign_id").isNotNull() & F.col("is_confirmed"))
    daily = rows.groupBy("campaign_id", F.to_date("purchase_time").alias("day")).agg(
        money_sum(F.col("billing_cost")).alias("revenue"))
    # At most one row per campaign and day, so this window is bounded by the calendar.
    w = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(22,2)"))


def ranked_top(df: DataFrame, n: int, order) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_campaigns_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten campaigns with the highest confirmed revenue."""
    per = attributed(spark, data_dir).where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        confirmed_revenue().alias("revenue"))
    return ranked_top(per, 10, [F.col("revenue").desc(), F.col("campaign_id").asc()])


def top_channel_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every campaign, the channel with the most sessions (ties: first by name)."""
    s = all_sessions(spark, data_dir).where(F.col("campaign_id").isNotNull() & F.col("channel_id").isNotNull())
    pairs = s.groupBy("campaign_id", "channel_id").agg(F.count(F.lit(1)).alias("sessions"))
    best = F.min_by(F.struct("channel_id", "sessions"), F.struct((-F.col("sessions")).alias("n"), "channel_id"))
    return pairs.groupBy("campaign_id").agg(best.alias("b")).select("campaign_id", "b.channel_id", "b.sessions")


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and confirmed revenue per app user of the linked session."""
    a = attributed(spark, data_dir, keep_session_user=True)
    return a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("is_confirmed")).alias("confirmed"),
        confirmed_revenue().alias("revenue"),
        F.min("purchase_time").alias("first_purchase"),
        F.max("purchase_time").alias("last_purchase"),
    )


def daily_confirmed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, confirmed purchases and confirmed revenue per day of purchase."""
    p = distinct_purchases(purchases(spark, data_dir))
    return p.groupBy(F.to_date("purchase_time").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("is_confirmed")).alias("confirmed"),
        confirmed_revenue().alias("revenue"),
    )


def billing_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per ten-unit bin of billing cost, with confirmed counts."""
    p = distinct_purchases(purchases(spark, data_dir)).where(F.col("billing_cost").isNotNull())
    bin_start = (F.floor(F.col("billing_cost") / 10) * 10).cast(MONEY)
    return p.groupBy(bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("is_confirmed")).alias("confirmed"),
    )


def top_purchases_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most expensive purchases, ranked."""
    p = distinct_purchases(purchases(spark, data_dir)).where(F.col("billing_cost").isNotNull())
    p = p.select("purchase_id", "billing_cost", "purchase_time", "is_confirmed")
    return ranked_top(p, 100, [F.col("billing_cost").desc(), F.col("purchase_id").asc()])


def duplicate_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases delivered more than once, with their number of copies."""
    g = purchases(spark, data_dir).groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("batch").alias("batch"))
    return g.where(F.col("copies") > 1)


# --------------------------------------------------------------- sessions ----

def rebuild_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app session rebuilt from the clean events."""
    return all_sessions(spark, data_dir)


def daily_sessions_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and purchase sessions per channel and day of session start."""
    return _daily_sessions(all_sessions(spark, data_dir))


def _daily_sessions(s: DataFrame) -> DataFrame:
    return s.groupBy("channel_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchase_events") >= 1).alias("purchase_sessions"),
    )


def rolling_weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling session totals per channel for each day with sessions."""
    daily = _daily_sessions(all_sessions(spark, data_dir)).withColumn("d", F.unix_date("day"))
    # One row per channel and day: the window size is bounded by the calendar.
    w = Window.partitionBy("channel_id").orderBy("d").rangeBetween(-6, 0)
    return daily.select(
        "channel_id", "day",
        F.sum("sessions").over(w).alias("sessions_7d"),
        F.sum("purchase_sessions").over(w).alias("purchase_sessions_7d"),
    )


def funnel_conversion_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each campaign's sessions that hold a purchase."""
    s = all_sessions(spark, data_dir).where(F.col("campaign_id").isNotNull())
    g = s.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchase_events") >= 1).alias("converted"),
    )
    return g.withColumn("conversion_rate", F.col("converted") / F.col("sessions"))


def funnel_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each funnel step, per channel."""
    s = session_steps(spark, data_dir)
    return s.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("search_t").isNotNull()).alias("with_search"),
        F.count_if(F.col("view_t").isNotNull()).alias("with_view"),
        F.count_if(F.col("purchase_t").isNotNull()).alias("with_purchase"),
        F.count_if(F.col("close_t").isNotNull()).alias("with_close"),
    )


STEPS = [("open_to_search", "open_t", "search_t"), ("search_to_view", "search_t", "view_t"),
         ("view_to_purchase", "view_t", "purchase_t"), ("purchase_to_close", "purchase_t", "close_t")]


def step_timing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between consecutive funnel steps per channel: count, mean, min, max."""
    s = session_steps(spark, data_dir)
    steps = F.array(*[F.struct(F.lit(name).alias("step"), seconds_between(a, b).alias("seconds"))
                      for name, a, b in STEPS])
    rows = s.select("channel_id", F.inline(steps)).where(F.col("seconds").isNotNull())
    return rows.groupBy("channel_id", "step").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("seconds").alias("avg_seconds"),
        F.min("seconds").cast("bigint").alias("min_seconds"),
        F.max("seconds").cast("bigint").alias("max_seconds"),
    )


def late_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose view falls after the purchase, at it, or after the close."""
    s = session_steps(spark, data_dir).where(F.col("view_t").isNotNull() & F.col("purchase_t").isNotNull())
    v, p, c = F.col("view_t"), F.col("purchase_t"), F.col("close_t")
    return s.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(v > p).alias("view_after_purchase"),
        F.count_if(v == p).alias("view_at_purchase"),
        F.count_if(c.isNotNull() & (v > c)).alias("view_after_close"),
    )


def session_duration_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session length statistics (seconds) per channel, with the lower median."""
    s = all_sessions(spark, data_dir).withColumn("len", seconds_between("start_time", "end_time"))
    # One row per channel and length: the median is the first length that half the sessions do not exceed.
    counts = s.groupBy("channel_id", "len").agg(F.count(F.lit(1)).alias("n"))
    by_length = Window.partitionBy("channel_id").orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("upto", F.sum("n").over(by_length)).withColumn(
        "all", F.sum("n").over(Window.partitionBy("channel_id")))
    return counts.groupBy("channel_id").agg(
        F.sum("n").alias("sessions"),
        (F.sum(F.col("len") * F.col("n")) / F.sum("n")).alias("avg_seconds"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("len"))).cast("bigint").alias("median_seconds"),
        F.min("len").cast("bigint").alias("min_seconds"),
        F.max("len").cast("bigint").alias("max_seconds"),
    )


def user_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, purchase sessions and first and last session start per user."""
    return all_sessions(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchase_events") >= 1).alias("purchase_sessions"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def abandoned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions without a purchase and the furthest step they reached."""
    s = session_steps(spark, data_dir).where(F.col("purchase_events") == 0)
    last_step = (F.when(F.col("view_t").isNotNull(), F.lit("view_product_details"))
                 .when(F.col("search_t").isNotNull(), F.lit("search_product"))
                 .otherwise(F.lit("app_open")))
    return s.select("session_id", "user_id", "start_time", "campaign_id", "channel_id",
                    last_step.alias("last_step"))


def time_between_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session, the previous session of the same user and the gap to it."""
    s = all_sessions(spark, data_dir).select("session_id", "user_id", "start_time")
    prev = F.struct(F.col("session_id").alias("id"), F.col("start_time").alias("t"))
    out = running_by_key(s, ["user_id"], "start_time", ["session_id"], [Running("prev", prev)],
                         inclusive=False)
    out = out.withColumn("prev_t", F.col("prev.t"))
    return out.select(
        "session_id", "user_id", F.col("prev.id").alias("previous_session_id"),
        F.when(F.col("prev_t").isNotNull(), seconds_between("prev_t", "start_time")).cast("bigint")
        .alias("gap_seconds"),
    )


def out_of_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions where a later funnel step has an earlier time than an earlier step.

    Pairs are counted without being formed: for an event of rank r, the
    inversions it closes are the events of each lower rank a with a later
    time, i.e. (events of rank a in the session) - (those up to its time).
    """
    ev = sessionized(spark, data_dir).select("session_id", "user_id", "event_time", "rank")
    by_session = Window.partitionBy("session_id")
    upto = by_session.orderBy("event_time").rangeBetween(Window.unboundedPreceding, 0)
    inv = F.lit(0)
    for a in range(1, 5):
        is_a = (F.col("rank") == a).cast("long")
        later_a = F.sum(is_a).over(by_session) - F.sum(is_a).over(upto)
        inv = inv + F.when(F.col("rank") > a, later_a).otherwise(F.lit(0))
    per = ev.withColumn("inv", inv).groupBy("session_id", "user_id").agg(
        F.sum("inv").cast("bigint").alias("inversions"))
    return per.where(F.col("inversions") > 0)


def campaign_channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per campaign with one column per channel and a no-channel column."""
    s = all_sessions(spark, data_dir).where(F.col("campaign_id").isNotNull())
    aggs = [F.count_if(F.col("channel_id") == name).alias(col) for name, col in CHANNEL_COLUMNS.items()]
    aggs.append(F.count_if(F.col("channel_id").isNull()).alias("no_channel"))
    return s.groupBy("campaign_id").agg(*aggs)


def _week_start(ts_col: str):
    d = F.to_date(ts_col)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each first-session week (Monday start) still starting sessions k weeks later.

    Sessions are first reduced to distinct (user, week) pairs, so the window
    that finds a user's first week holds at most one row per calendar week.
    """
    uw = all_sessions(spark, data_dir).select("user_id", _week_start("start_time").alias("week")).distinct()
    uw = uw.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    uw = uw.withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    g = uw.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    size = g.where(F.col("week_offset") == 0).select("cohort_week", F.col("users").alias("cohort_users"))
    return g.join(size, "cohort_week").withColumn("retention", F.col("users") / F.col("cohort_users"))


def conversion_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, purchase sessions and conversion per channel and hour of day of session start."""
    s = all_sessions(spark, data_dir)
    g = s.groupBy("channel_id", F.hour("start_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("purchase_events") >= 1).alias("purchase_sessions"))
    return g.withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions"))


# ----------------------------------------------------------------- events ----

def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per clock hour and event type."""
    return clean(spark, data_dir).groupBy(hour_start(F.col("event_time")).alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events"))


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty users with the most clean events and their share of all."""
    ev = clean(spark, data_dir)
    per = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    top = ranked_top(per, 20, [F.col("events").desc(), F.col("user_id").asc()])
    total = per.select(F.sum("events")).scalar()
    return top.select("user_id", "events", (F.col("events") / total).alias("share"), "rank")


def events_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery statistics per batch: rows, distinct events, repeats, users."""
    per_event = raw_events(spark, data_dir).groupBy("batch", "event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("user_id", ignorenulls=True).alias("user_id"))
    g = per_event.groupBy("batch").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.countDistinct("user_id").alias("users"),
    )
    return g.select("batch", F.col("rows").cast("bigint").alias("rows"), "distinct_events",
                    (F.col("rows") - F.col("distinct_events")).cast("bigint").alias("repeated_rows"),
                    "users")


def campaigns_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct campaigns and app opens per batch; flags batches over the pool size."""
    opens = clean(spark, data_dir).where((F.col("event_type") == "app_open") & F.col("campaign_id").isNotNull())
    g = opens.groupBy("batch").agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        F.count(F.lit(1)).alias("opens"),
    )
    return g.withColumn("over_pool", F.col("campaigns") > 5)


# ------------------------------------------------------------ checks (SQL) ----

_CONF_REV = "coalesce(sum(billing_cost) FILTER (WHERE is_confirmed), 0)::DECIMAL(22,2)"

REBUILD_SESSIONS_SQL = with_sessions("""SELECT session_id, user_id, start_time, end_time, campaign_id,
       channel_id, events::BIGINT AS events, purchase_events::BIGINT AS purchase_events FROM sessions""")

CAMPAIGN_REVENUE_SQL = with_sessions(f"""SELECT campaign_id, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE is_confirmed)::BIGINT AS confirmed, {_CONF_REV} AS revenue,
       coalesce(sum(billing_cost), 0)::DECIMAL(22,2) AS billed
FROM attributed GROUP BY campaign_id""")

CHANNEL_REVENUE_SQL = with_sessions(f"""
, per AS (SELECT channel_id, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE is_confirmed)::BIGINT AS confirmed, {_CONF_REV} AS revenue
       FROM attributed GROUP BY channel_id)
SELECT *, coalesce(CASE WHEN (SELECT sum(revenue) FROM per) = 0 THEN 0.0
          ELSE revenue::DOUBLE / (SELECT sum(revenue) FROM per)::DOUBLE END, 0.0) AS share FROM per""")

CHANNEL_CAMPAIGN_ROLLUP_SQL = with_sessions("""
, c AS (SELECT * FROM attributed WHERE is_confirmed)
SELECT channel_id, campaign_id, 0 AS level, count(*)::BIGINT AS purchases,
       coalesce(sum(billing_cost), 0)::DECIMAL(22,2) AS revenue FROM c GROUP BY channel_id, campaign_id
UNION ALL
SELECT channel_id, NULL, 1, count(*)::BIGINT, coalesce(sum(billing_cost), 0)::DECIMAL(22,2) FROM c GROUP BY channel_id
UNION ALL
SELECT NULL, NULL, 2, count(*)::BIGINT, coalesce(sum(billing_cost), 0)::DECIMAL(22,2) FROM c""")

CAMPAIGN_REVENUE_RUNNING_TOTAL_SQL = with_sessions("""
, d AS (SELECT campaign_id, purchase_time::DATE AS day, coalesce(sum(billing_cost), 0)::DECIMAL(22,2) AS revenue
        FROM attributed WHERE campaign_id IS NOT NULL AND is_confirmed GROUP BY 1, 2)
SELECT campaign_id, day, revenue,
       (sum(revenue) OVER (PARTITION BY campaign_id ORDER BY day))::DECIMAL(22,2) AS running_revenue FROM d""")

TOP_CAMPAIGNS_BY_REVENUE_SQL = with_sessions(f"""
, per AS (SELECT campaign_id, {_CONF_REV} AS revenue FROM attributed
          WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT * FROM (SELECT *, (row_number() OVER (ORDER BY revenue DESC, campaign_id))::INTEGER AS rank FROM per)
WHERE rank <= 10""")

TOP_CHANNEL_PER_CAMPAIGN_SQL = with_sessions("""
, per AS (SELECT campaign_id, channel_id, count(*)::BIGINT AS sessions FROM sessions
          WHERE campaign_id IS NOT NULL AND channel_id IS NOT NULL GROUP BY 1, 2)
SELECT campaign_id, channel_id, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY sessions DESC, channel_id) AS rn FROM per)
WHERE rn = 1""")

USER_REVENUE_SQL = with_sessions(f"""SELECT user_id, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE is_confirmed)::BIGINT AS confirmed, {_CONF_REV} AS revenue,
       min(purchase_time) AS first_purchase, max(purchase_time) AS last_purchase
FROM attributed GROUP BY user_id""")

DAILY_CONFIRMED_REVENUE_SQL = f"""SELECT purchase_time::DATE AS day, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE is_confirmed)::BIGINT AS confirmed, {_CONF_REV} AS revenue
FROM (SELECT DISTINCT ON (purchase_id) * FROM user_purchases) GROUP BY 1"""

BILLING_COST_HISTOGRAM_SQL = """SELECT (floor(billing_cost / 10) * 10)::DECIMAL(12,2) AS bin_start,
       count(*)::BIGINT AS purchases, count(*) FILTER (WHERE is_confirmed)::BIGINT AS confirmed
FROM (SELECT DISTINCT ON (purchase_id) * FROM user_purchases) WHERE billing_cost IS NOT NULL GROUP BY 1"""

TOP_PURCHASES_BY_COST_SQL = """SELECT * FROM (
  SELECT purchase_id, billing_cost, purchase_time, is_confirmed,
         (row_number() OVER (ORDER BY billing_cost DESC, purchase_id))::INTEGER AS rank
  FROM (SELECT DISTINCT ON (purchase_id) * FROM user_purchases) WHERE billing_cost IS NOT NULL)
WHERE rank <= 100"""

DUPLICATE_PURCHASE_REPORT_SQL = """SELECT purchase_id, count(*)::BIGINT AS copies, any_value(batch) AS batch
FROM user_purchases GROUP BY purchase_id HAVING count(*) > 1"""

DAILY_SESSIONS_BY_CHANNEL_SQL = with_sessions("""SELECT channel_id, start_time::DATE AS day,
       count(*)::BIGINT AS sessions, count(*) FILTER (WHERE purchase_events >= 1)::BIGINT AS purchase_sessions
FROM sessions GROUP BY 1, 2""")

ROLLING_WEEKLY_SESSIONS_SQL = with_sessions("""
, d AS (SELECT channel_id, start_time::DATE AS day, count(*) AS sessions,
               count(*) FILTER (WHERE purchase_events >= 1) AS ps FROM sessions GROUP BY 1, 2)
SELECT a.channel_id, a.day, sum(b.sessions)::BIGINT AS sessions_7d, sum(b.ps)::BIGINT AS purchase_sessions_7d
FROM d a JOIN d b ON a.channel_id IS NOT DISTINCT FROM b.channel_id
  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY 1, 2""")

FUNNEL_CONVERSION_BY_CAMPAIGN_SQL = with_sessions("""SELECT campaign_id, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE purchase_events >= 1)::BIGINT AS converted,
       (count(*) FILTER (WHERE purchase_events >= 1))::DOUBLE / count(*) AS conversion_rate
FROM sessions WHERE campaign_id IS NOT NULL GROUP BY 1""")

FUNNEL_STEP_COUNTS_SQL = with_sessions("""SELECT channel_id, count(*)::BIGINT AS sessions,
       count(search_t)::BIGINT AS with_search, count(view_t)::BIGINT AS with_view,
       count(purchase_t)::BIGINT AS with_purchase, count(close_t)::BIGINT AS with_close
FROM sessions GROUP BY 1""")

STEP_TIMING_STATS_SQL = with_sessions("""
, s AS (
  SELECT channel_id, 'open_to_search' AS step, date_diff('second', open_t, search_t) AS x FROM sessions
  UNION ALL SELECT channel_id, 'search_to_view', date_diff('second', search_t, view_t) FROM sessions
  UNION ALL SELECT channel_id, 'view_to_purchase', date_diff('second', view_t, purchase_t) FROM sessions
  UNION ALL SELECT channel_id, 'purchase_to_close', date_diff('second', purchase_t, close_t) FROM sessions)
SELECT channel_id, step, count(*)::BIGINT AS sessions, avg(x)::DOUBLE AS avg_seconds,
       min(x)::BIGINT AS min_seconds, max(x)::BIGINT AS max_seconds
FROM s WHERE x IS NOT NULL GROUP BY 1, 2""")

LATE_VIEW_STATS_SQL = with_sessions("""SELECT count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE view_t > purchase_t)::BIGINT AS view_after_purchase,
       count(*) FILTER (WHERE view_t = purchase_t)::BIGINT AS view_at_purchase,
       count(*) FILTER (WHERE close_t IS NOT NULL AND view_t > close_t)::BIGINT AS view_after_close
FROM sessions WHERE view_t IS NOT NULL AND purchase_t IS NOT NULL""")

SESSION_DURATION_BY_CHANNEL_SQL = with_sessions("""
, l AS (SELECT channel_id, date_diff('second', start_time, end_time) AS len FROM sessions)
SELECT channel_id, count(*)::BIGINT AS sessions, avg(len)::DOUBLE AS avg_seconds,
       quantile_disc(len, 0.5)::BIGINT AS median_seconds, min(len)::BIGINT AS min_seconds,
       max(len)::BIGINT AS max_seconds
FROM l GROUP BY 1""")

USER_SESSION_COUNTS_SQL = with_sessions("""SELECT user_id, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE purchase_events >= 1)::BIGINT AS purchase_sessions,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM sessions GROUP BY 1""")

ABANDONED_SESSIONS_SQL = with_sessions("""SELECT session_id, user_id, start_time, campaign_id, channel_id,
       CASE WHEN view_t IS NOT NULL THEN 'view_product_details'
            WHEN search_t IS NOT NULL THEN 'search_product' ELSE 'app_open' END AS last_step
FROM sessions WHERE purchase_events = 0""")

TIME_BETWEEN_USER_SESSIONS_SQL = with_sessions("""SELECT session_id, user_id,
       lag(session_id) OVER w AS previous_session_id,
       date_diff('second', lag(start_time) OVER w, start_time)::BIGINT AS gap_seconds
FROM sessions WINDOW w AS (PARTITION BY user_id ORDER BY start_time, session_id)""")

OUT_OF_ORDER_SESSIONS_SQL = with_sessions("""
SELECT a.session_id, any_value(a.user_id) AS user_id, count(*)::BIGINT AS inversions
FROM sev a JOIN sev b ON a.session_id = b.session_id AND a.rank < b.rank AND b.event_time < a.event_time
GROUP BY a.session_id""")

WEEKLY_USER_RETENTION_SQL = with_sessions("""
, uw AS (SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS week FROM sessions),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
g AS (SELECT c.cohort_week, (date_diff('day', c.cohort_week, uw.week) // 7)::INTEGER AS week_offset,
             count(*)::BIGINT AS users
      FROM uw JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, g.users, s.users AS cohort_users, g.users::DOUBLE / s.users AS retention
FROM g JOIN g s ON s.cohort_week = g.cohort_week AND s.week_offset = 0""")

CONVERSION_BY_HOUR_OF_DAY_SQL = with_sessions("""SELECT channel_id, hour(start_time) AS hour_of_day,
       count(*)::BIGINT AS sessions, count(*) FILTER (WHERE purchase_events >= 1)::BIGINT AS purchase_sessions,
       (count(*) FILTER (WHERE purchase_events >= 1))::DOUBLE / count(*) AS conversion_rate
FROM sessions GROUP BY 1, 2""")

CAMPAIGN_CHANNEL_MATRIX_SQL = with_sessions("""SELECT campaign_id,
  count(*) FILTER (WHERE channel_id = 'Google Ads')::BIGINT AS google_ads,
  count(*) FILTER (WHERE channel_id = 'Yandex Ads')::BIGINT AS yandex_ads,
  count(*) FILTER (WHERE channel_id = 'Facebook Ads')::BIGINT AS facebook_ads,
  count(*) FILTER (WHERE channel_id = 'Twitter Ads')::BIGINT AS twitter_ads,
  count(*) FILTER (WHERE channel_id = 'VK Ads')::BIGINT AS vk_ads,
  count(*) FILTER (WHERE channel_id IS NULL)::BIGINT AS no_channel
FROM sessions WHERE campaign_id IS NOT NULL GROUP BY 1""")

HOURLY_EVENT_COUNTS_SQL = with_clean("""SELECT date_trunc('hour', event_time) AS hour, event_type,
       count(*)::BIGINT AS events FROM clean GROUP BY 1, 2""")

TOP_USERS_BY_EVENTS_SQL = with_clean("""
, per AS (SELECT user_id, count(*)::BIGINT AS events FROM clean GROUP BY 1)
SELECT user_id, events, events::DOUBLE / (SELECT sum(events) FROM per) AS share, rank FROM (
  SELECT *, (row_number() OVER (ORDER BY events DESC, user_id))::INTEGER AS rank FROM per) WHERE rank <= 20""")

EVENTS_PER_BATCH_SQL = """SELECT batch, count(*)::BIGINT AS rows, count(DISTINCT event_id)::BIGINT AS distinct_events,
       (count(*) - count(DISTINCT event_id))::BIGINT AS repeated_rows, count(DISTINCT user_id)::BIGINT AS users
FROM app_events GROUP BY batch"""

CAMPAIGNS_PER_BATCH_SQL = with_clean("""SELECT batch, count(DISTINCT campaign_id)::BIGINT AS campaigns,
       count(*)::BIGINT AS opens, count(DISTINCT campaign_id) > 5 AS over_pool
FROM clean WHERE event_type = 'app_open' AND campaign_id IS NOT NULL GROUP BY 1""")
