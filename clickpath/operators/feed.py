"""Purchase feed: normalisation, validation, merge into the purchase table, history.

All merges are single aggregations keyed by the normalised purchase id: the
purchase table and the feed are unioned and reduced with ``max_by`` on the
feed sequence, which needs one shuffle with map-side partial aggregation
instead of a full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions import feed as ff
from clickpath.sources import versions

FEED_RECORD_COLUMNS = ["feed_id", "purchase_id", "purchase_time", "billing_cost", "is_confirmed", "received_at"]
RECORD_SCHEMA = ("feed_id bigint, purchase_id string, purchase_time timestamp_ntz, billing_cost decimal(12,2), "
                 "is_confirmed boolean, received_at timestamp_ntz")
# Both outcomes of a load; declared, so that an outcome without rows reads as an empty table.
LOADED_SCHEMA = (RECORD_SCHEMA + ", raw_purchase_id string, raw_purchase_time string, raw_billing_cost string, "
                 "raw_is_confirmed string, failed_column string, outcome string")
STATE_COLUMNS = ["purchase_time", "billing_cost", "is_confirmed"]


def normalize_purchases(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed purchase records, one per feed row.

    Values that cannot be read become null and every row is kept. With ``strict``
    the load is all or nothing: a non-null time text that is not a real time
    raises a ValueError before anything is returned.
    """
    t = ff.parse_time(F.col("purchase_time"))
    out = raw.select(
        "feed_id",
        ff.norm_id(F.col("purchase_id")).alias("purchase_id"),
        t.alias("purchase_time"),
        ff.parse_cost(F.col("billing_cost")).alias("billing_cost"),
        ff.parse_flag(F.col("is_confirmed")).alias("is_confirmed"),
        "received_at",
    )
    if strict:
        bad = raw.where(F.col("purchase_time").isNotNull() & t.isNull()).select("feed_id", "purchase_time").first()
        if bad is not None:
            raise ValueError(f"feed row {bad['feed_id']} has no real purchase time: {bad['purchase_time']!r}")
    return out


def classify_feed(raw: DataFrame) -> DataFrame:
    """Feed rows with their typed values and ``failed_column`` (null when valid)."""
    return raw.select(
        "feed_id",
        F.col("purchase_id").alias("raw_purchase_id"),
        F.col("purchase_time").alias("raw_purchase_time"),
        F.col("billing_cost").alias("raw_billing_cost"),
        F.col("is_confirmed").alias("raw_is_confirmed"),
        ff.norm_id(F.col("purchase_id")).alias("purchase_id"),
        ff.parse_time(F.col("purchase_time")).alias("purchase_time"),
        ff.parse_cost(F.col("billing_cost")).alias("billing_cost"),
        ff.parse_flag(F.col("is_confirmed")).alias("is_confirmed"),
        "received_at",
        ff.first_failure(F.col("purchase_id"), F.col("purchase_time"), F.col("billing_cost"),
                         F.col("is_confirmed")).alias("failed_column"),
    )


def valid_feed(raw: DataFrame) -> DataFrame:
    """Valid feed rows as typed purchase records (re-sent rows stay separate)."""
    return classify_feed(raw).where(F.col("failed_column").isNull()).select(*FEED_RECORD_COLUMNS)


def ingest_feed(raw: DataFrame, out_dir: str) -> str:
    """Write valid records and the quarantine in one pass, as a new version of ``out_dir``.

    ``outcome=valid`` holds typed records, ``outcome=quarantine`` the feed id,
    raw text and first failing column; every feed row lands in exactly one. A
    rerun writes a new version with the same content, which readers then use
    (see ``sources.versions``). Returns the version folder.
    """
    out_dir = versions.new_version(out_dir)
    c = classify_feed(raw)
    valid = F.col("failed_column").isNull()
    out = c.select(
        "feed_id", "purchase_id", "purchase_time", "billing_cost", "is_confirmed", "received_at",
        "raw_purchase_id", "raw_purchase_time", "raw_billing_cost", "raw_is_confirmed", "failed_column",
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    out.write.mode("errorifexists").partitionBy("outcome").parquet(out_dir)
    return versions.publish(raw.sparkSession, out_dir)


def read_valid_records(spark, out_dir: str) -> DataFrame:
    out_dir = versions.resolve(spark, out_dir)
    return spark.read.schema(LOADED_SCHEMA).parquet(out_dir).where("outcome = 'valid'").select(*FEED_RECORD_COLUMNS)


def read_feed_quarantine(spark, out_dir: str) -> DataFrame:
    out_dir = versions.resolve(spark, out_dir)
    return spark.read.schema(LOADED_SCHEMA).parquet(out_dir).where("outcome = 'quarantine'").select(
        "feed_id", "raw_purchase_id", "raw_purchase_time", "raw_billing_cost", "raw_is_confirmed", "failed_column")


def _base_states(purchases: DataFrame) -> DataFrame:
    """Purchase table rows (copies once) keyed by normalised id."""
    return purchases.select(ff.norm_id(F.col("purchase_id")).alias("purchase_id"), *STATE_COLUMNS, "batch") \
        .where(F.col("purchase_id").isNotNull())


def upsert_purchases(purchases: DataFrame, records: DataFrame) -> DataFrame:
    """Each purchase's latest state: the valid record with the greatest feed_id, else the table row.

    Applying the same records again gives the same table (idempotent merge).
    """
    base = _base_states(purchases).select(
        "purchase_id", *STATE_COLUMNS, "batch", F.lit(None).cast("bigint").alias("feed_id"))
    recs = records.select("purchase_id", *STATE_COLUMNS, F.lit(None).cast("bigint").alias("batch"), "feed_id")
    both = base.unionByName(recs)
    state = F.struct(*STATE_COLUMNS, "feed_id")
    g = both.groupBy("purchase_id").agg(
        F.max_by(state, F.coalesce(F.col("feed_id"), F.lit(-1))).alias("s"),
        F.max("batch").alias("batch"),
    )
    return g.select("purchase_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS], "batch",
                    F.col("s.feed_id").alias("last_feed_id"))


def purchase_history(purchases: DataFrame, records: DataFrame) -> DataFrame:
    """Every state each purchase has had, with the time it began and ended.

    A record opens a state when it changes time, cost or flag against the row
    before it; a record that repeats the current state opens none, so
    comparing with the previous row equals comparing with the current state.
    """
    base = _base_states(purchases).dropDuplicates().select(
        "purchase_id", *STATE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(-1).cast("bigint").alias("seq"))
    recs = records.select("purchase_id", *STATE_COLUMNS, F.col("received_at").alias("valid_from"),
                          F.col("feed_id").alias("seq"))
    rows = base.unionByName(recs)
    w = Window.partitionBy("purchase_id").orderBy("seq")
    changed = F.lit(False)
    for c in STATE_COLUMNS:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    opened = rows.withColumn("opens", F.lag("seq").over(w).isNull() | changed).where(F.col("opens"))
    w2 = Window.partitionBy("purchase_id").orderBy("seq")
    nxt = F.lead("valid_from").over(w2)
    return opened.select(
        "purchase_id",
        F.row_number().over(w2).cast("int").alias("version"),
        *STATE_COLUMNS,
        "valid_from",
        nxt.alias("valid_to"),
        F.lead("seq").over(w2).isNull().alias("is_current"),
    )


def feed_reconciliation(purchases: DataFrame, records: DataFrame) -> DataFrame:
    """Purchases in both sources with flags for what the latest record changed."""
    latest = records.groupBy("purchase_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS, "feed_id"), F.col("feed_id")).alias("r"))
    base = _base_states(purchases).dropDuplicates()
    j = base.join(latest, "purchase_id")
    return j.select(
        "purchase_id",
        F.col("r.feed_id").alias("feed_id"),
        *[(~F.col(c).eqNullSafe(F.col(f"r.{c}"))).alias(n) for c, n in
          zip(STATE_COLUMNS, ["time_changed", "cost_changed", "confirmation_changed"])],
    )
