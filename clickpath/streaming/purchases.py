"""Continuous merge of the purchase feed into the purchase table.

The merged table is kept merge-on-read: the starting purchase table plus the
valid feed records of every micro-batch, each batch in its own partition.
Reading it applies ``upsert_purchases`` (latest record per id by feed_id),
so the result does not depend on how the feed was split into increments, and
a replayed batch rewrites the same partition. ``compact`` folds the records
into a new base snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickpath.operators import feed as feed_op
from clickpath.schemas import PURCHASE_FEED
from clickpath.sources import versions
from clickpath.streaming.batches import BATCH_COL, read_table, write_batch


def feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(PURCHASE_FEED).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def upsert_batch(raw: DataFrame, batch_id: int, out_root: str) -> None:
    c = feed_op.classify_feed(raw).persist()
    try:
        valid = c.where("failed_column IS NULL").select(*feed_op.FEED_RECORD_COLUMNS)
        write_batch(valid, f"{out_root}/records", batch_id)
        bad = c.where("failed_column IS NOT NULL").select(
            "feed_id", "raw_purchase_id", "raw_purchase_time", "raw_billing_cost", "raw_is_confirmed",
            "failed_column")
        write_batch(bad, f"{out_root}/quarantine", batch_id)
    finally:
        c.unpersist()


def start_upsert(spark: SparkSession, source_dir: str, out_root: str, checkpoint_dir: str,
                 files_per_trigger: int = 1) -> StreamingQuery:
    return (feed_stream(spark, source_dir, files_per_trigger).writeStream
            .foreachBatch(lambda df, bid: upsert_batch(df, bid, out_root))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_purchases(spark: SparkSession, base: DataFrame, out_root: str) -> DataFrame:
    """The purchase table with every loaded feed record applied."""
    records = read_table(spark, f"{out_root}/records")
    if records is None:
        return feed_op.upsert_purchases(base, base.sparkSession.createDataFrame([], feed_op.RECORD_SCHEMA))
    return feed_op.upsert_purchases(base, records.drop(BATCH_COL))


def compact(spark: SparkSession, base: DataFrame, out_root: str, snapshot_dir: str) -> DataFrame:
    """Write the merged state as a new snapshot version of ``snapshot_dir`` and return it."""
    path = versions.new_version(snapshot_dir)
    current_purchases(spark, base, out_root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
