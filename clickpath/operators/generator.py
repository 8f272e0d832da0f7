"""Synthetic purchases and the app clickstream derived from any purchase table.

Every random choice is a keyed draw (see ``functions.draws``): a pure
function of the seed, a tag and the row's key. Generation is therefore a
chain of narrow projections plus one ``inline`` generator, with no shuffle,
no driver loop and the same rows under any partitioning or task retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.draws import draw, uid
from clickpath.functions.times import plus_minutes_seconds
from clickpath.schemas import CHANNELS, GENERATED_EVENT_COLUMNS, MONEY

POOL_SIZE = 5
CAMPAIGN_LO, CAMPAIGN_HI = 100, 999
RUN_ROWS = 1 << 16


def generate_purchases(spark: SparkSession, size: int = 10000, batch_size: int = 10000, seed: int = 0,
                       end: dt.datetime = dt.datetime(2021, 1, 1), days: int = 100) -> DataFrame:
    """A seeded purchase table: id, time in the ``days`` before ``end``, cost, flag, batch.

    Times are whole seconds in [end - days, end); costs are uniform cents from
    10.00 to 1000.00; about half the purchases are confirmed.
    """
    # One range slice per batch when the sizes align: each task then holds exactly one batch,
    # so writers of one file per batch need no shuffle.
    slices = size // batch_size if size % batch_size == 0 and size >= batch_size else None
    rows = spark.range(0, size, 1, slices)
    return _drawn_purchases(rows, ["id"], F.floor(F.col("id") / F.lit(batch_size)).cast("bigint"), seed, end, days)


def purchases_like(purchases: DataFrame, seed: int = 0, end: dt.datetime = dt.datetime(2021, 1, 1),
                   days: int = 100) -> DataFrame:
    """A seeded purchase table with as many purchases in each batch as ``purchases`` has distinct ids there.

    Nothing else is taken from the table. A batch is generated in runs of
    ``RUN_ROWS`` rows, so a large one is spread over many tasks.
    """
    sizes = purchases.groupBy("batch").agg(F.count_distinct("purchase_id").alias("size"))
    runs = sizes.where("size > 0").select("batch", "size", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.expr(f"(size - 1) div {RUN_ROWS}"))).alias("run")).repartition("batch", "run")
    first = F.col("run") * RUN_ROWS
    rows = runs.select("batch", F.explode(F.sequence(first, F.least(first + RUN_ROWS, "size") - 1)).alias("id"))
    return _drawn_purchases(rows, ["batch", "id"], F.col("batch"), seed, end, days)


def _drawn_purchases(rows: DataFrame, key: list[str], batch: Column, seed: int, end: dt.datetime,
                     days: int) -> DataFrame:
    """Id, time, cost and flag of a purchase for each row, drawn by the columns ``key``."""
    start = F.lit((end - dt.timedelta(days=days)).isoformat(sep=" ")).cast("timestamp_ntz")
    secs = draw(seed, "time", 0, days * 86400 - 1, *key)
    return rows.select(
        uid(seed, "purchase_id", *key).alias("purchase_id"),
        (start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))).alias("purchase_time"),
        (draw(seed, "cost", 1000, 100000, *key).cast("decimal(12,0)") / 100).cast(MONEY).alias("billing_cost"),
        (draw(seed, "confirmed", 0, 1, *key) == 1).alias("is_confirmed"),
        batch.alias("batch"),
    )


def pool_campaign(batch: Column, slot: Column, seed: int = 0, lo: int = CAMPAIGN_LO,
                  hi: int = CAMPAIGN_HI) -> Column:
    """The campaign id in ``slot`` of ``batch``'s pool."""
    return draw(seed, "campaign", lo, hi, batch, slot)


def campaign_pool(purchases: DataFrame, size: int = POOL_SIZE, lo: int = CAMPAIGN_LO, hi: int = CAMPAIGN_HI,
                  seed: int = 0) -> DataFrame:
    """The ``size`` campaign slots of every distinct batch: (batch, slot, campaign_id)."""
    batches = purchases.select("batch").distinct()
    slots = batches.select("batch", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("slot"))
    return slots.select("batch", F.col("slot").cast("int"),
                        pool_campaign(F.col("batch"), F.col("slot"), seed, lo, hi).alias("campaign_id"))


def session_timeline(purchases: DataFrame, seed: int = 0) -> DataFrame:
    """Each purchase with a new user and its open, search, view and close times.

    Minutes and seconds are separate inclusive draws; the view is not clamped
    and may fall after the purchase or the close.
    """
    p = F.col("purchase_time")

    def d(tag: str, lo: int, hi: int) -> Column:
        return draw(seed, tag, lo, hi, "purchase_id")

    open_t = plus_minutes_seconds(p, d("open_min", 10, 25), d("open_sec", 1, 59), sign=-1)
    search_t = plus_minutes_seconds(F.col("open_time"), d("search_min", 5, 8), d("search_sec", 1, 59))
    view_t = plus_minutes_seconds(F.col("search_time"), d("view_min", 1, 3), d("view_sec", 1, 59))
    close_t = plus_minutes_seconds(p, d("close_min", 1, 5), F.lit(0))
    return (purchases
            .select("purchase_id", "purchase_time", "batch")
            .withColumn("user_id", uid(seed, "user", "purchase_id"))
            .withColumn("open_time", open_t)
            .withColumn("search_time", search_t)
            .withColumn("view_time", view_t)
            .withColumn("close_time", close_t))


def assign_campaigns(sessions: DataFrame, seed: int = 0, channels: list[str] = CHANNELS,
                     pool_size: int = POOL_SIZE, lo: int = CAMPAIGN_LO, hi: int = CAMPAIGN_HI) -> DataFrame:
    """Tag each session with a campaign of its batch's pool and an independent channel.

    The pool is a pure function of (seed, batch, slot), so the campaign is
    computed in place from the drawn slot: the same value a join with
    ``campaign_pool`` would return, without building or shipping the pool.
    """
    slot = draw(seed, "slot", 0, pool_size - 1, "purchase_id")
    pick = draw(seed, "channel", 1, len(channels), "purchase_id")
    return sessions.withColumn("campaign_id", pool_campaign(F.col("batch"), slot, seed, lo, hi)) \
        .withColumn("channel_id", F.element_at(F.array(*[F.lit(c) for c in channels]), pick))


def expand_funnel(sessions: DataFrame, seed: int = 0) -> DataFrame:
    """Five event rows per session in funnel order, each with its own id and time."""
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")

    def event(step: str, time_col: str, campaign: Column, channel: Column, purchase: Column) -> Column:
        return F.struct(
            F.lit(step).alias("event_type"),
            F.col(time_col).alias("event_time"),
            campaign.alias("campaign_id"),
            channel.alias("channel_id"),
            purchase.alias("purchase_id_"),
        )

    events = F.array(
        event("app_open", "open_time", F.col("campaign_id"), F.col("channel_id"), null_str),
        event("search_product", "search_time", null_int, null_str, null_str),
        event("view_product_details", "view_time", null_int, null_str, null_str),
        event("purchase", "purchase_time", null_int, null_str, F.col("purchase_id")),
        event("app_close", "close_time", null_int, null_str, null_str),
    )
    rows = sessions.select("purchase_id", "user_id", "batch", F.inline(events).alias(
        "event_type", "event_time", "e_campaign", "e_channel", "e_purchase"))
    return rows.select(
        "user_id",
        uid(seed, "event", "purchase_id", "event_type").alias("event_id"),
        "event_type",
        "event_time",
        F.col("e_campaign").alias("campaign_id"),
        F.col("e_channel").alias("channel_id"),
        F.col("e_purchase").alias("purchase_id"),
        "batch",
    )


def generate_clickstream(purchases: DataFrame, seed: int = 0, unique_ids: bool = False) -> DataFrame:
    """The linked five-event session of every purchase (repeated ids taken once).

    Only purchase_id, purchase_time and batch are read; a missing batch column
    means batch 0. ``unique_ids`` skips the de-duplicating shuffle for inputs
    whose ids are known to be unique.
    """
    cols = purchases.columns
    p = purchases.select("purchase_id", "purchase_time",
                         (F.col("batch") if "batch" in cols else F.lit(0)).cast("bigint").alias("batch"))
    p = p.where(F.col("purchase_id").isNotNull())
    if not unique_ids:
        p = p.dropDuplicates()
    sessions = assign_campaigns(session_timeline(p, seed), seed)
    return expand_funnel(sessions, seed).select(*GENERATED_EVENT_COLUMNS)
