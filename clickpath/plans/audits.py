"""Data-quality audits linking the clickstream and the purchase table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.times import seconds_between
from clickpath.operators import cleaning
from clickpath.operators.sessions import distinct_purchases
from clickpath.plans.common import (attributed, clean, norm_id, purchases, raw_events,
                                    session_steps, valid_events)
from clickpath.plans.oracle_sql import with_clean, with_sessions


def _purchase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    p = purchases(spark, data_dir).select(norm_id(F.col("purchase_id")).alias("pid"), "batch")
    return p.dropDuplicates()


def _purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir).where(F.col("event_type") == "purchase")


def batch_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: purchases, and whether purchase events point into the same batch."""
    ids = _purchase_ids(spark, data_dir)
    ev = _purchase_events(spark, data_dir).select(F.col("batch").alias("ebatch"), F.col("purchase_id").alias("pid"))
    # Events without an id match nothing: kept out of the join, they do not all meet in one task.
    linked = ev.where("pid is not null").join(ids.withColumnRenamed("batch", "pbatch"), "pid", "left").unionByName(
        ev.where("pid is null"), allowMissingColumns=True)
    ev_stats = linked.groupBy(F.col("ebatch").alias("batch")).agg(
        F.lit(0).cast("bigint").alias("purchases"),
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_if(F.col("pbatch") == F.col("ebatch")).alias("same_batch"),
        F.count_if(F.col("pbatch").isNotNull() & (F.col("pbatch") != F.col("ebatch"))).alias("other_batch"),
        F.count_if(F.col("pbatch").isNull()).alias("unknown"),
    )
    p_stats = ids.groupBy("batch").agg(F.count(F.lit(1)).alias("purchases")).select(
        "batch", "purchases", *[F.lit(0).cast("bigint").alias(c) for c in
                                ["purchase_events", "same_batch", "other_batch", "unknown"]])
    both = p_stats.unionByName(ev_stats)
    cols = ["purchases", "purchase_events", "same_batch", "other_batch", "unknown"]
    return both.groupBy("batch").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def orphan_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events with no purchase id, or naming a purchase not in the table."""
    ids = _purchase_ids(spark, data_dir).select("pid")
    ev = _purchase_events(spark, data_dir)
    unknown = ev.where("purchase_id is not null").join(ids, F.col("purchase_id") == F.col("pid"), "left_anti")
    reason = F.when(F.col("purchase_id").isNull(), F.lit("no_id")).otherwise(F.lit("unknown_id"))
    return ev.where("purchase_id is null").unionByName(unknown).select(
        "event_id", reason.alias("reason"), "user_id", "purchase_id", "event_time", "batch")


def purchases_without_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that no clean purchase event points to."""
    p = distinct_purchases(purchases(spark, data_dir))
    pointed = valid_events(spark, data_dir).where("event_type = 'purchase' and purchase_id is not null").select(
        F.col("purchase_id").alias("pid")).distinct()
    return p.join(pointed, norm_id(p["purchase_id"]) == pointed["pid"], "left_anti").select(
        "purchase_id", "purchase_time", "billing_cost", "is_confirmed", "batch")


def late_arrivals(spark: SparkSession, data_dir: str, lag: timedelta = timedelta(hours=1)) -> DataFrame:
    """Clean events that reached the collector more than ``lag`` after their time."""
    ev = clean(spark, data_dir)
    late = ev.where(F.col("received_at") > F.col("event_time") + F.lit(lag))
    return late.select("event_id", "user_id", "event_type", "event_time", "received_at", "batch",
                       seconds_between("event_time", "received_at").cast("bigint").alias("delay_seconds"))


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events failing validation, with the first rule each breaks."""
    return cleaning.quarantine_bad_events(raw_events(spark, data_dir))


def timeline_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken funnel timing rules of each attributed purchase's session."""
    a = attributed(spark, data_dir).select("purchase_id", "purchase_time", "session_id")
    s = session_steps(spark, data_dir).select("session_id", "open_t", "search_t", "view_t", "purchase_t",
                                              "close_t")
    j = a.join(s, "session_id")

    def rule(step: str, start: str, end: str, lo: int, hi: int, whole_minutes: bool = False):
        secs = seconds_between(start, end)
        ok = secs.between(lo, hi)
        if whole_minutes:
            # Whole minutes exactly: the truncated seconds must also restore the end time.
            ok = ok & (F.pmod(secs, F.lit(60)) == 0) & \
                (F.col(end) == F.col(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs))
        missing = F.col(start).isNull() | F.col(end).isNull()
        broken = missing | ~ok
        return F.struct(F.lit(step).alias("step"), F.when(~missing, secs).cast("bigint").alias("seconds"),
                        broken.alias("broken"))

    checks = F.array(
        rule("app_open", "open_t", "purchase_time", 601, 1559),
        rule("search_product", "open_t", "search_t", 301, 539),
        rule("view_product_details", "search_t", "view_t", 61, 239),
        rule("purchase", "purchase_time", "purchase_t", 0, 0),
        rule("app_close", "purchase_time", "close_t", 60, 300, whole_minutes=True),
    )
    rows = j.select("purchase_id", F.inline(checks)).where(F.col("broken"))
    return rows.select("purchase_id", "step", "seconds")


# ------------------------------------------------------------ checks (SQL) ----

QUARANTINE_BAD_EVENTS_SQL = with_clean(
    "SELECT event_id, reason, event_type, batch FROM classified WHERE reason IS NOT NULL")

BATCH_LINK_AUDIT_SQL = with_clean("""
, ids AS (SELECT lower(trim(purchase_id)) AS pid, any_value(batch) AS pbatch FROM user_purchases GROUP BY 1),
pe AS (SELECT e.batch AS ebatch, i.pbatch FROM clean e LEFT JOIN ids i ON i.pid = e.purchase_id
       WHERE e.event_type = 'purchase'),
b AS (SELECT pbatch AS batch FROM ids UNION SELECT ebatch FROM pe)
SELECT b.batch,
  (SELECT count(*) FROM ids WHERE ids.pbatch = b.batch)::BIGINT AS purchases,
  (SELECT count(*) FROM pe WHERE pe.ebatch = b.batch)::BIGINT AS purchase_events,
  (SELECT count(*) FROM pe WHERE pe.ebatch = b.batch AND pe.pbatch = b.batch)::BIGINT AS same_batch,
  (SELECT count(*) FROM pe WHERE pe.ebatch = b.batch AND pe.pbatch <> b.batch)::BIGINT AS other_batch,
  (SELECT count(*) FROM pe WHERE pe.ebatch = b.batch AND pe.pbatch IS NULL)::BIGINT AS unknown
FROM b""")

ORPHAN_PURCHASE_EVENTS_SQL = with_clean("""
SELECT event_id, CASE WHEN purchase_id IS NULL THEN 'no_id' ELSE 'unknown_id' END AS reason,
       user_id, purchase_id, event_time, batch
FROM clean e
WHERE event_type = 'purchase' AND (purchase_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM user_purchases p WHERE lower(trim(p.purchase_id)) = e.purchase_id))""")

PURCHASES_WITHOUT_SESSION_SQL = with_clean("""
SELECT purchase_id, purchase_time, billing_cost, is_confirmed, batch
FROM (SELECT DISTINCT ON (purchase_id) * FROM user_purchases) p
WHERE NOT EXISTS (SELECT 1 FROM clean e WHERE e.event_type = 'purchase'
                  AND e.purchase_id = lower(trim(p.purchase_id)))""")

LATE_ARRIVALS_SQL = with_clean("""
SELECT event_id, user_id, event_type, event_time, received_at, batch,
       date_diff('second', event_time, received_at)::BIGINT AS delay_seconds
FROM clean WHERE received_at > event_time + INTERVAL 1 HOUR""")

TIMELINE_OFFSET_CHECK_SQL = with_sessions("""
, j AS (SELECT a.purchase_id, a.purchase_time AS t, s.* FROM attributed a JOIN sessions s USING (session_id)),
r AS (
  SELECT purchase_id, 'app_open' AS step, date_diff('second', open_t, t) AS seconds,
         open_t IS NULL OR date_diff('second', open_t, t) NOT BETWEEN 601 AND 1559 AS broken FROM j
  UNION ALL
  SELECT purchase_id, 'search_product', date_diff('second', open_t, search_t),
         open_t IS NULL OR search_t IS NULL OR date_diff('second', open_t, search_t) NOT BETWEEN 301 AND 539 FROM j
  UNION ALL
  SELECT purchase_id, 'view_product_details', date_diff('second', search_t, view_t),
         search_t IS NULL OR view_t IS NULL OR date_diff('second', search_t, view_t) NOT BETWEEN 61 AND 239 FROM j
  UNION ALL
  SELECT purchase_id, 'purchase', date_diff('second', t, purchase_t),
         purchase_t IS NULL OR purchase_t <> t FROM j
  UNION ALL
  SELECT purchase_id, 'app_close', date_diff('second', t, close_t),
         close_t IS NULL OR date_diff('second', t, close_t) NOT BETWEEN 60 AND 300
         OR date_diff('second', t, close_t) % 60 <> 0 OR close_t <> t + to_seconds(date_diff('second', t, close_t)) FROM j)
SELECT purchase_id, step, seconds::BIGINT AS seconds FROM r WHERE broken""")
