"""Validation, de-duplication and decoding of raw clickstream deliveries.

Repeated deliveries of an event are exact copies, so every per-row rule gives
the same answer for all copies. Rules and attribute decoding therefore run
map-side, before the de-duplicating shuffle, which then carries typed columns
instead of the raw attribute text; the validity filter is applied after the
de-duplication so the decoding expressions are evaluated once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions import attributes
from clickpath.schemas import CLEAN_EVENT_COLUMNS, EVENT_TIME_END, EVENT_TIME_MIN, FUNNEL
from clickpath.sources import versions

# Rules in the order they are checked; the first broken rule is the reason.
RULES = ["null_user", "null_time", "time_out_of_range", "unknown_type", "bad_attributes"]


def normalized_type(c: Column) -> Column:
    return F.lower(F.trim(c))


def funnel_rank(event_type: Column) -> Column:
    """1..5 for the funnel steps in order, null otherwise."""
    lookup = F.create_map(*[x for i, step in enumerate(FUNNEL, start=1) for x in (F.lit(step), F.lit(i))])
    return F.try_element_at(lookup, event_type)


def classify(raw: DataFrame) -> DataFrame:
    """Raw events plus ``etype`` (normalized), decoded ``a_*`` columns and ``reason``.

    ``reason`` is null for a valid row, else the first rule it breaks.
    """
    d = attributes.add_decoded(raw.withColumn("etype", normalized_type(F.col("event_type"))))
    t = F.col("event_time")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(t.isNull(), F.lit("null_time"))
        .when((t < F.lit(EVENT_TIME_MIN)) | (t >= F.lit(EVENT_TIME_END)), F.lit("time_out_of_range"))
        .when(~F.col("etype").isin(FUNNEL), F.lit("unknown_type"))
        .when(F.col("attributes").isNotNull() & ~F.coalesce(F.col("a_parsed"), F.lit(False)),
              F.lit("bad_attributes"))
    )
    return d.withColumn("reason", reason)


def typed(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean-table columns (attributes kept only where they belong), ``reason`` and ``keep``."""
    is_open = F.col("etype") == "app_open"
    is_purchase = F.col("etype") == "purchase"
    return classified.select(
        "event_id",
        "user_id",
        F.col("etype").alias("event_type"),
        "event_time",
        F.when(is_open, F.col("a_campaign_id")).alias("campaign_id"),
        F.when(is_open, F.col("a_channel_id")).alias("channel_id"),
        F.when(is_purchase, F.col("a_purchase_id")).alias("purchase_id"),
        "batch",
        "received_at",
        "reason",
        *keep,
    )


def drop_repeats(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries.

    Rows sharing an event_id are exact copies, so removing duplicate rows
    leaves one row per event_id. A whole-row distinct is a hash aggregate on
    the row with map-side combining; keeping "any row per id" would need a
    sort-based aggregate over string buffers instead.
    """
    return df.dropDuplicates()


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per event_id (copies are equal, so any copy is the row)."""
    return drop_repeats(raw)


def clean_events(raw: DataFrame) -> DataFrame:
    """The clean typed event table: valid rows, one per event_id."""
    # Copies share their id. Brought together first, rows are compared in partitions of bounded size;
    # few are copies, so that combining them before the shuffle would only fill memory.
    t = drop_repeats(typed(classify(raw)).repartition("event_id"))
    return t.where(F.col("reason").isNull()).select(*CLEAN_EVENT_COLUMNS)


def valid_events(raw: DataFrame) -> DataFrame:
    """The valid rows, typed, with repeated deliveries."""
    return typed(classify(raw)).where(F.col("reason").isNull()).select(*CLEAN_EVENT_COLUMNS)


def quarantine_bad_events(raw: DataFrame) -> DataFrame:
    """Failing events, one per event_id, with the first rule each breaks."""
    c = drop_repeats(classify(raw).select("event_id", "reason", "event_type", "batch"))
    return c.where(F.col("reason").isNotNull())


def decode_attributes(raw: DataFrame) -> DataFrame:
    """Decoded attributes for every distinct event that has attribute text."""
    rows = raw.where(F.col("attributes").isNotNull()).select("event_id", "attributes")
    rows = attributes.add_decoded(drop_repeats(rows), prefix="")
    return rows.select("event_id", *attributes.DECODED_FIELDS)


def encode_attributes(raw: DataFrame) -> DataFrame:
    """Canonical dict text for every distinct event (null where nothing applies)."""
    rows = drop_repeats(raw.select("event_id", "event_type", "attributes"))
    rows = attributes.add_decoded(rows)
    return rows.select(
        "event_id",
        attributes.encode(F.col("event_type"), F.col("a_campaign_id"), F.col("a_channel_id"),
                          F.col("a_purchase_id")).alias("attributes_text"),
    )


def ingest_events(raw: DataFrame, out_dir: str) -> str:
    """Write clean rows and quarantined rows in one pass over the input.

    Layout of the new version folder (see ``sources.versions``):
    ``outcome=clean/event_date=.../`` holds the clean event table and
    ``outcome=quarantine/`` the failing rows with their reason. A single job
    writes both, so the scan, validation and de-duplication run once. A rerun
    writes a new version that replaces what readers see, so every event is
    read exactly once. Returns the version folder.
    """
    out_dir = versions.new_version(out_dir)
    c = classify(raw.withColumn("raw_event_type", F.col("event_type")))
    t = drop_repeats(typed(c, keep=("raw_event_type",)))
    ok = F.col("reason").isNull()
    out = t.select(
        "event_id",
        "user_id",
        F.when(ok, F.col("event_type")).otherwise(F.col("raw_event_type")).alias("event_type"),
        "event_time",
        *[F.when(ok, F.col(c)).alias(c) for c in ["campaign_id", "channel_id", "purchase_id"]],
        "batch",
        "received_at",
        "reason",
        F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(ok, F.to_date("event_time")).alias("event_date"),
    )
    # Range partitioning on (outcome, date, id): balanced tasks that each cover a contiguous
    # slice of one or two dates, so a day's rows are spread over many tasks and files
    # (hash partitioning on the date alone would give each day a single task).
    (out.repartitionByRange("outcome", "event_date", "event_id")
        .write.mode("errorifexists").partitionBy("outcome", "event_date").parquet(out_dir))
    return versions.publish(raw.sparkSession, out_dir)


# Both outcomes of a load; declared, so that an outcome without rows reads as an empty table.
LOADED_SCHEMA = ("event_id string, user_id string, event_type string, event_time timestamp_ntz, campaign_id int, "
                 "channel_id string, purchase_id string, batch bigint, received_at timestamp_ntz, reason string, "
                 "outcome string, event_date date")


def read_clean_table(spark, out_dir: str) -> DataFrame:
    """The clean event table written by ``ingest_events`` (newest version of ``out_dir``)."""
    out_dir = versions.resolve(spark, out_dir)
    return spark.read.schema(LOADED_SCHEMA).parquet(out_dir).where("outcome = 'clean'") \
        .select(*CLEAN_EVENT_COLUMNS)


def read_quarantine_table(spark, out_dir: str) -> DataFrame:
    out_dir = versions.resolve(spark, out_dir)
    return spark.read.schema(LOADED_SCHEMA).parquet(out_dir).where("outcome = 'quarantine'") \
        .select("event_id", "reason", "event_type", "batch")
