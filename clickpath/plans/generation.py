"""Generation jobs: campaign pools, session timelines and clickstreams from purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import generator
from clickpath.operators.sessions import distinct_purchases
from clickpath.plans.common import purchases
from clickpath.schemas import CHANNELS
from clickpath.sources.tables import read_table

SEED = 0


def _purchases_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_purchases(purchases(spark, data_dir).select("purchase_id", "purchase_time", "batch"))


def generate_purchases(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A stand-in purchase table with as many purchases per batch as the real one."""
    return generator.purchases_like(purchases(spark, data_dir), seed=seed)


def campaign_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five campaign ids sessions of each purchase batch may carry."""
    return generator.campaign_pool(purchases(spark, data_dir), seed=SEED)


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new user and the open, search, view and close times of each purchase's session."""
    return generator.session_timeline(_purchases_once(spark, data_dir), seed=SEED)


def assign_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A campaign of the batch's pool and an independent channel for each purchase."""
    s = generator.assign_campaigns(_purchases_once(spark, data_dir), seed=SEED)
    return s.select("purchase_id", "batch", "campaign_id", "channel_id")


def expand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five events per purchase session with ids, times and type-specific attributes."""
    sessions = generator.assign_campaigns(generator.session_timeline(_purchases_once(spark, data_dir), SEED), SEED)
    return generator.expand_funnel(sessions, SEED)


def generate_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated app clickstream of the purchase table."""
    return generator.generate_clickstream(purchases(spark, data_dir), seed=SEED)


def orders_as_purchases(orders: DataFrame) -> DataFrame:
    """Orders read as purchases: key as id text, order date as time, key div 1000 as batch."""
    return orders.where(F.col("o_orderdate").isNotNull()).select(
        F.col("o_orderkey").cast("string").alias("purchase_id"),
        F.col("o_orderdate").alias("purchase_time"),
        F.floor(F.col("o_orderkey") / 1000).cast("bigint").alias("batch"),
    )


def clickstream_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app clickstream generated for the shared orders table.

    Order keys are unique, so the de-duplicating shuffle is skipped and the
    whole job is one narrow stage from the parquet scan to the output (plus a
    round-robin spread when the scan has fewer splits than cores).
    """
    # Five keyed MD5 draws per event: spread a small scan over every core first.
    p = orders_as_purchases(read_table(spark, data_dir, "orders"))
    return generator.generate_clickstream(p, seed=SEED, unique_ids=True)


# ------------------------------------------------------------ checks (SQL) ----

def _h(tag: str, *parts: str) -> str:
    keys = ", ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"('0x' || substr(md5(concat_ws('|', '{SEED}', '{tag}', {keys})), 1, 15))::BIGINT"


def _draw(tag: str, lo: int, hi: int, *parts: str) -> str:
    return f"({lo} + {_h(tag, *parts)} % {hi - lo + 1})::INTEGER"


def _uid(tag: str, *parts: str) -> str:
    m = f"md5(concat_ws('|', '{SEED}', '{tag}', " + ", ".join(f"CAST({p} AS VARCHAR)" for p in parts) + "))"
    return (f"substr({m}, 1, 8) || '-' || substr({m}, 9, 4) || '-4' || substr({m}, 14, 3) || '-8' || "
            f"substr({m}, 18, 3) || '-' || substr({m}, 21, 12)")


_CHANNEL_LIST = "[" + ", ".join(f"'{c}'" for c in CHANNELS) + "]"

_TIMELINE = f"""
tl AS (
  SELECT purchase_id, purchase_time, batch, {_uid('user', 'purchase_id')} AS user_id,
    purchase_time - to_minutes({_draw('open_min', 10, 25, 'purchase_id')})
                  - to_seconds({_draw('open_sec', 1, 59, 'purchase_id')}) AS open_time,
    {_draw('search_min', 5, 8, 'purchase_id')} AS sm, {_draw('search_sec', 1, 59, 'purchase_id')} AS ss,
    {_draw('view_min', 1, 3, 'purchase_id')} AS vm, {_draw('view_sec', 1, 59, 'purchase_id')} AS vs,
    purchase_time + to_minutes({_draw('close_min', 1, 5, 'purchase_id')}) AS close_time
  FROM p),
timeline AS (
  SELECT purchase_id, purchase_time, batch, user_id, open_time,
         open_time + to_minutes(sm) + to_seconds(ss) AS search_time,
         open_time + to_minutes(sm) + to_seconds(ss) + to_minutes(vm) + to_seconds(vs) AS view_time,
         close_time
  FROM tl),
tagged AS (
  SELECT *, {_draw('campaign', 100, 999, 'batch', _draw('slot', 0, 4, 'purchase_id'))} AS campaign_id,
         {_CHANNEL_LIST}[{_draw('channel', 1, 5, 'purchase_id')}] AS channel_id
  FROM timeline),
ev AS (
  SELECT user_id, 'app_open' AS event_type, open_time AS event_time, campaign_id, channel_id,
         NULL::VARCHAR AS purchase_id, batch, purchase_id AS pid FROM tagged
  UNION ALL SELECT user_id, 'search_product', search_time, NULL, NULL, NULL, batch, purchase_id FROM tagged
  UNION ALL SELECT user_id, 'view_product_details', view_time, NULL, NULL, NULL, batch, purchase_id FROM tagged
  UNION ALL SELECT user_id, 'purchase', purchase_time, NULL, NULL, purchase_id, batch, purchase_id FROM tagged
  UNION ALL SELECT user_id, 'app_close', close_time, NULL, NULL, NULL, batch, purchase_id FROM tagged)
"""

_EVENTS = f"""SELECT user_id, {_uid('event', 'pid', 'event_type')} AS event_id, event_type, event_time,
       campaign_id::INTEGER AS campaign_id, channel_id, purchase_id, batch FROM ev"""

_PURCHASES_ONCE = "p AS (SELECT DISTINCT ON (purchase_id) purchase_id, purchase_time, batch FROM user_purchases),"

CAMPAIGN_POOL_SQL = f"""SELECT batch, slot::INTEGER AS slot, {_draw('campaign', 100, 999, 'batch', 'slot')} AS campaign_id
FROM (SELECT DISTINCT batch FROM user_purchases), range(5) t(slot)"""

SESSION_TIMELINE_SQL = f"WITH {_PURCHASES_ONCE} {_TIMELINE} SELECT * FROM timeline"

ASSIGN_CAMPAIGNS_SQL = f"WITH {_PURCHASES_ONCE} {_TIMELINE} SELECT purchase_id, batch, campaign_id, channel_id FROM tagged"

EXPAND_FUNNEL_SQL = f"WITH {_PURCHASES_ONCE} {_TIMELINE} {_EVENTS}"

GENERATE_CLICKSTREAM_SQL = EXPAND_FUNNEL_SQL

CLICKSTREAM_FROM_ORDERS_SQL = f"""WITH p AS (
  SELECT CAST(o_orderkey AS VARCHAR) AS purchase_id, o_orderdate AS purchase_time, o_orderkey // 1000 AS batch
  FROM orders WHERE o_orderdate IS NOT NULL), {_TIMELINE} {_EVENTS}"""
