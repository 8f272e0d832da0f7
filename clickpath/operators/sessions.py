"""App sessions rebuilt from clean events, and purchase attribution.

A session starts at each app_open of a user and holds the user's following
events (ordered by time, funnel rank, event id) up to the next app_open.
Assigning events to sessions is a per-user running "last app_open" value,
computed with the skew-safe bucketed scan so that a placeholder user with a
large share of all events never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.cleaning import funnel_rank
from clickpath.operators.scan import DEFAULT_BUCKET_SECONDS, Running, running_by_key

SESSION_FIELDS = ["session_id", "start_time", "campaign_id", "channel_id"]


def sessionize(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               drop_repeats: bool = True, outside: bool = False) -> DataFrame:
    """Clean events with their session's id, start, campaign and channel.

    ``events`` are typed events; when they carry a validation ``reason`` only
    rows without one are used. Events before a user's first app_open belong
    to no session and are dropped, or with ``outside`` kept without one. With ``drop_repeats`` repeated deliveries
    are removed first (combined map-side); pass False for an already
    de-duplicated table such as the clean event table. ``batch`` and ``received_at`` may be missing.
    """
    ev = events.withColumn("rank", funnel_rank(F.col("event_type")))
    valid = F.col("reason").isNull() if "reason" in events.columns else None
    open_info = F.when(
        F.col("event_type") == "app_open",
        F.struct(
            F.col("event_id").alias("session_id"),
            F.col("event_time").alias("start_time"),
            F.col("campaign_id").alias("campaign_id"),
            F.col("channel_id").alias("channel_id"),
        ),
    )
    out = running_by_key(ev, ["user_id"], "event_time", ["rank", "event_id"],
                         [Running("session", open_info)], bucket_seconds=bucket_seconds,
                         drop_repeats=drop_repeats, where=valid, read_once=drop_repeats)
    out = out if outside else out.where(F.col("session").isNotNull())
    return out.select(
        "event_id", "user_id", "event_type", "event_time", "rank", "purchase_id",
        *[c for c in ("batch", "received_at") if c in events.columns], *[F.col(f"session.{c}").alias(c) for c in SESSION_FIELDS],
    )


def sessions_from_events(sessionized: DataFrame) -> DataFrame:
    """One row per session: start, end, open's campaign/channel, event counts."""
    return sessionized.groupBy("session_id", "user_id", "start_time", "campaign_id", "channel_id").agg(
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchase_events"),
    ).select("session_id", "user_id", "start_time", "end_time", "campaign_id", "channel_id",
             "events", "purchase_events")


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with repeated deliveries once.

    Rows sharing a purchase_id are exact copies, so a whole-row distinct (a
    hash aggregate) leaves one row per purchase_id.
    """
    return purchases.dropDuplicates()


def purchase_links(sessionized: DataFrame) -> DataFrame:
    """purchase_id -> the linked session (earliest start, then smallest id)."""
    p = sessionized.where((F.col("event_type") == "purchase") & F.col("purchase_id").isNotNull())
    # Start and id come first and decide; as one value they are shuffled once.
    best = F.min(F.struct("start_time", "session_id", "user_id", "campaign_id", "channel_id"))
    return p.groupBy("purchase_id").agg(best.alias("s")).select(
        "purchase_id", *[F.col(f"s.{c}") for c in ("session_id", "user_id", "start_time", "campaign_id", "channel_id")])


def attribute_purchases(sessionized: DataFrame, purchases: DataFrame, keep_session_user: bool = False) -> DataFrame:
    """Each linked purchase with its session, campaign and channel."""
    links = purchase_links(sessionized)
    cols = ["purchase_id", "purchase_time", "billing_cost", "is_confirmed", "session_id",
            "campaign_id", "channel_id"]
    if keep_session_user:
        cols += ["user_id", "start_time"]
    return distinct_purchases(purchases).join(links, "purchase_id").select(*cols)
