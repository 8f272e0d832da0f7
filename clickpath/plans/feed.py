"""Purchase feed jobs: normalise, validate and load, merge, history, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.feed import MONEY_PATTERN, TIME_PATTERN, UUID_PATTERN
from clickpath.operators import feed as feed_op
from clickpath.plans.common import attributed, purchases
from clickpath.plans.oracle_sql import with_sessions
from clickpath.plans.reports import ranked_top
from clickpath.runtime import fresh_dir
from clickpath.sources import versions
from clickpath.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_feed")


def normalize_purchases(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Typed purchases from the text feed; in strict mode a malformed time raises an error."""
    return feed_op.normalize_purchases(_feed(spark, data_dir), strict=strict)


def ingest_purchase_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load valid feed rows as typed records, quarantine the rest; return the records."""
    out_dir = out_dir or fresh_dir(spark, "purchase_feed")
    feed_op.ingest_feed(_feed(spark, data_dir), out_dir)
    return feed_op.read_valid_records(spark, out_dir)


def upsert_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the purchase table merged with the valid feed as a new version, and return it.

    The new version replaces the old rows for readers of the table folder
    (see ``sources.versions``).
    """
    out_dir = versions.new_version(out_dir or fresh_dir(spark, "purchases_merged"))
    merged = feed_op.upsert_purchases(purchases(spark, data_dir), feed_op.valid_feed(_feed(spark, data_dir)))
    merged.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(versions.publish(spark, out_dir))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each purchase with its validity interval."""
    return feed_op.purchase_history(purchases(spark, data_dir), feed_op.valid_feed(_feed(spark, data_dir)))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest valid feed record changed for each purchase known to both."""
    return feed_op.feed_reconciliation(purchases(spark, data_dir), feed_op.valid_feed(_feed(spark, data_dir)))


def top_campaigns_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten campaigns by confirmed revenue using each purchase's merged state."""
    current = feed_op.upsert_purchases(purchases(spark, data_dir), feed_op.valid_feed(_feed(spark, data_dir)))
    a = attributed(spark, data_dir).where(F.col("campaign_id").isNotNull()).select("purchase_id", "campaign_id")
    j = a.join(current.select("purchase_id", "billing_cost", "is_confirmed"), "purchase_id")
    per = j.groupBy("campaign_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_confirmed"), F.col("billing_cost"))), F.lit(0))
        .cast("decimal(22,2)").alias("revenue"))
    return ranked_top(per, 10, [F.col("revenue").desc(), F.col("campaign_id").asc()])


# ------------------------------------------------------------ checks (SQL) ----

def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_PARSED = f"""
parsed AS (
  SELECT feed_id, received_at,
    nullif(lower(trim(purchase_id)), '') AS pid,
    CASE WHEN regexp_matches(trim(purchase_time), {_q(TIME_PATTERN)})
         THEN try_strptime(trim(purchase_time), '%Y-%m-%d %H:%M:%S') END AS ptime,
    CASE WHEN regexp_matches(replace(regexp_replace(trim(billing_cost), '^\\p{{Sc}}', ''), ',', ''),
                             '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
         THEN TRY_CAST(replace(regexp_replace(trim(billing_cost), '^\\p{{Sc}}', ''), ',', '') AS DECIMAL(12,2))
    END AS pcost,
    CASE lower(trim(is_confirmed)) WHEN 'true' THEN true WHEN 'false' THEN false END AS pflag,
    CASE WHEN lower(trim(purchase_id)) IS NULL OR NOT regexp_matches(lower(trim(purchase_id)), {_q(UUID_PATTERN)})
           THEN 'purchase_id'
         WHEN NOT coalesce(regexp_matches(trim(purchase_time), {_q(TIME_PATTERN)}), false)
              OR try_strptime(trim(purchase_time), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'purchase_time'
         WHEN billing_cost IS NULL OR NOT regexp_matches(trim(billing_cost), {_q(MONEY_PATTERN)}) THEN 'billing_cost'
         WHEN lower(trim(is_confirmed)) IS NULL OR lower(trim(is_confirmed)) NOT IN ('true', 'false')
           THEN 'is_confirmed'
    END AS failed
  FROM purchase_feed),
recs AS (SELECT feed_id, pid AS purchase_id, ptime AS purchase_time, pcost AS billing_cost,
                pflag AS is_confirmed, received_at FROM parsed WHERE failed IS NULL),
base AS (SELECT DISTINCT ON (lower(trim(purchase_id))) lower(trim(purchase_id)) AS purchase_id,
                purchase_time, billing_cost, is_confirmed, batch FROM user_purchases),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY feed_id DESC) AS rn
                          FROM recs) WHERE rn = 1),
merged AS (
  SELECT coalesce(l.purchase_id, b.purchase_id) AS purchase_id,
         CASE WHEN l.feed_id IS NOT NULL THEN l.purchase_time ELSE b.purchase_time END AS purchase_time,
         CASE WHEN l.feed_id IS NOT NULL THEN l.billing_cost ELSE b.billing_cost END AS billing_cost,
         CASE WHEN l.feed_id IS NOT NULL THEN l.is_confirmed ELSE b.is_confirmed END AS is_confirmed,
         b.batch, l.feed_id AS last_feed_id
  FROM base b FULL OUTER JOIN latest l ON l.purchase_id = b.purchase_id)"""

NORMALIZE_PURCHASES_SQL = f"""WITH {_PARSED.strip()}
SELECT feed_id, pid AS purchase_id, ptime AS purchase_time, pcost AS billing_cost, pflag AS is_confirmed,
       received_at FROM parsed"""

INGEST_PURCHASE_FEED_SQL = f"WITH {_PARSED.strip()}\nSELECT * FROM recs"

UPSERT_PURCHASES_SQL = f"WITH {_PARSED.strip()}\nSELECT * FROM merged"

FEED_RECONCILIATION_SQL = f"""WITH {_PARSED.strip()}
SELECT b.purchase_id, l.feed_id,
       b.purchase_time IS DISTINCT FROM l.purchase_time AS time_changed,
       b.billing_cost IS DISTINCT FROM l.billing_cost AS cost_changed,
       b.is_confirmed IS DISTINCT FROM l.is_confirmed AS confirmation_changed
FROM base b JOIN latest l ON l.purchase_id = b.purchase_id"""

PURCHASE_HISTORY_SQL = f"""WITH {_PARSED.strip()},
rows AS (
  SELECT purchase_id, purchase_time, billing_cost, is_confirmed, NULL::TIMESTAMP AS valid_from, -1 AS seq FROM base
  UNION ALL
  SELECT purchase_id, purchase_time, billing_cost, is_confirmed, received_at, feed_id FROM recs),
marked AS (
  SELECT *, lag(seq) OVER w IS NULL
            OR purchase_time IS DISTINCT FROM lag(purchase_time) OVER w
            OR billing_cost IS DISTINCT FROM lag(billing_cost) OVER w
            OR is_confirmed IS DISTINCT FROM lag(is_confirmed) OVER w AS opens
  FROM rows WINDOW w AS (PARTITION BY purchase_id ORDER BY seq))
SELECT purchase_id, (row_number() OVER w)::INTEGER AS version, purchase_time, billing_cost, is_confirmed,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(seq) OVER w IS NULL AS is_current
FROM marked WHERE opens WINDOW w AS (PARTITION BY purchase_id ORDER BY seq)"""

TOP_CAMPAIGNS_CURRENT_STATE_SQL = with_sessions("," + _PARSED.rstrip() + """
, per AS (SELECT a.campaign_id,
                 coalesce(sum(m.billing_cost) FILTER (WHERE m.is_confirmed), 0)::DECIMAL(22,2) AS revenue
          FROM attributed a JOIN merged m ON m.purchase_id = a.purchase_id
          WHERE a.campaign_id IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT *, (row_number() OVER (ORDER BY revenue DESC, campaign_id))::INTEGER AS rank FROM per)
WHERE rank <= 10""")
