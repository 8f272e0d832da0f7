"""Streaming de-duplication of raw clickstream deliveries.

Each event id is emitted at its first arrival. Copies of an event are equal
in every column, including the time they reached the collector, so the
output is a date-first table by received date and a new batch is anti-joined
only against the earlier batches' rows of the dates it contains (listed and
read from those date folders alone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpath.schemas import APP_EVENTS
from clickpath.streaming.batches import batch_dates, read_dated, write_dated
from clickpath.streaming.clickstream import event_stream

RAW_COLUMNS = [f.name for f in APP_EVENTS.fields]
EMITTED = T.StructType(list(APP_EVENTS.fields) + [T.StructField("received_date", T.DateType())])


def dedupe_batch(spark: SparkSession, raw: DataFrame, batch_id: int, out_dir: str) -> None:
    rows = raw.dropDuplicates().withColumn("received_date", F.to_date("received_at")).persist()
    try:
        new = rows
        prev = read_dated(spark, out_dir, EMITTED, "received_date", dates=batch_dates(rows, "received_date"),
                          before=batch_id)
        if prev is not None:
            new = rows.join(prev.select("received_date", "event_id"), ["received_date", "event_id"], "left_anti")
        write_dated(new, out_dir, batch_id, "received_date")
    finally:
        rows.unpersist()


def start_dedupe(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_trigger: int = 1) -> StreamingQuery:
    return (event_stream(spark, source_dir, files_per_trigger).writeStream
            .foreachBatch(lambda df, bid: dedupe_batch(spark, df, bid, out_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def deduped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    table = read_dated(spark, out_dir, EMITTED, "received_date")
    if table is None:
        raise FileNotFoundError(f"nothing emitted yet under {out_dir}")
    return table.select(*RAW_COLUMNS)
