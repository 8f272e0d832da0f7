"""Publishing purchases and their clickstream as paired CSV shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import generator
from clickpath.plans.common import purchases
from clickpath.plans.csv_jobs import export_clickstream, read_clickstream_export
from clickpath.runtime import fresh_dir
from clickpath.sources import csv_files

SEED = 0


def publish_dataset(spark: SparkSession, root: str, batches: int = 50, batch_size: int = 10000,
                    seed: int = 0) -> tuple[str, str]:
    """Generate purchases and their clickstream and write both as gzip CSV shards.

    Event shard *n* refers only to purchase shard *n*. Both writes come from one
    lazy plan; keyed draws make the second evaluation see the same purchases
    without caching them.
    """
    p = generator.generate_purchases(spark, size=batches * batch_size, batch_size=batch_size, seed=seed)
    # Generation puts each batch in its own task and the session expansion is narrow,
    # so both writes go straight from the generating tasks to their batch files.
    purchases_dir = csv_files.write_purchase_shards(p, root, clustered=True)
    events = generator.generate_clickstream(p, seed=seed, unique_ids=True)
    events_dir = export_clickstream(events, root, clustered=True)
    return purchases_dir, events_dir


def publish_purchases(spark: SparkSession, data_dir: str, root: str | None = None,
                      seed: int = SEED) -> DataFrame:
    """Publish the purchase table and the clickstream generated for it as paired shards.

    Per batch, one headered gzip CSV holds the purchase rows as they are and a
    second one the five-event app session of each purchase (repeated purchase
    ids taken once), so event shard *n* names only purchases of shard *n*.
    Returns, per batch, what reading both shards back finds: purchase rows,
    event rows, purchase events, and purchase events whose purchase is in the
    same batch's purchase shard. Every aggregate is one row per batch; the
    link check is a semi-join on (batch, purchase id).
    """
    root = root or fresh_dir(spark, "published")
    p = purchases(spark, data_dir)
    purchases_dir = csv_files.write_purchase_shards(p, root)
    events_dir = export_clickstream(generator.generate_clickstream(p, seed=seed), root)
    back_p = csv_files.read_purchase_shards(spark, purchases_dir)
    back_e = read_clickstream_export(spark, events_dir)
    bought = back_e.where(F.col("event_type") == "purchase").select("batch", "purchase_id")
    linked = bought.join(back_p.select("batch", "purchase_id").distinct(), ["batch", "purchase_id"], "left_semi") \
        .groupBy("batch").agg(F.count(F.lit(1)).alias("linked_purchase_events"))
    per_p = back_p.groupBy("batch").agg(F.count(F.lit(1)).alias("purchase_rows"))
    per_e = back_e.groupBy("batch").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_if(F.col("event_type") == "purchase").alias("purchase_events"))
    out = per_p.join(per_e, "batch", "full").join(linked, "batch", "left")
    return out.select(
        "batch",
        F.coalesce("purchase_rows", F.lit(0)).cast("bigint").alias("purchase_rows"),
        F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
        F.coalesce("purchase_events", F.lit(0)).cast("bigint").alias("purchase_events"),
        F.coalesce("linked_purchase_events", F.lit(0)).cast("bigint").alias("linked_purchase_events"),
    )


# ------------------------------------------------------------ checks (SQL) ----

PUBLISH_PURCHASES_SQL = """WITH once AS (SELECT DISTINCT batch, purchase_id FROM user_purchases)
SELECT batch, count(*)::BIGINT AS purchase_rows,
       (5 * (SELECT count(*) FROM once o WHERE o.batch = u.batch))::BIGINT AS event_rows,
       (SELECT count(*) FROM once o WHERE o.batch = u.batch)::BIGINT AS purchase_events,
       (SELECT count(*) FROM once o WHERE o.batch = u.batch)::BIGINT AS linked_purchase_events
FROM user_purchases u GROUP BY batch"""
