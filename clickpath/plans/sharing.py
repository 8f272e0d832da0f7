"""A copy of purchases and clickstream for outsiders: all ids replaced, every link between rows kept."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.draws import uuid_shaped
from clickpath.operators.sessions import distinct_purchases
from clickpath.plans.common import clean, norm_id, purchases
from clickpath.plans.csv_jobs import read_clickstream_export
from clickpath.runtime import fresh_dir
from clickpath.sources import csv_files

COLUMNS = ["table_name", "purchase_id", "purchase_time", "billing_cost", "is_confirmed", "user_id", "event_id", "event_type",
           "event_time", "campaign_id", "channel_id", "batch"]


def replaced_id(value: Column, kind: str, secret: str) -> Column:
    """The new id of an old one: a keyed SHA-256 in UUID form, so equal ids stay equal and no list of them is kept.

    Null stays null. Without the secret nobody can tell which old id it was, not even by trying known ones.
    """
    return F.when(value.isNotNull(), uuid_shaped(F.sha2(F.concat(F.lit(f"{secret}|{kind}|"), value), 256)))


def shareable_attributes(campaign_id: Column, channel_id: Column, purchase_id: Column) -> Column:
    """Dict text of the values that are known, null without any."""
    pairs = F.concat_ws(", ", F.when(campaign_id.isNotNull(), F.format_string("'campaign_id': %d", campaign_id)),
                        F.when(channel_id.isNotNull(), F.format_string("'channel_id': '%s'", channel_id)),
                        F.when(purchase_id.isNotNull(), F.format_string("'purchase_id': '%s'", purchase_id)))
    return F.when(pairs != "", F.concat(F.lit("{"), pairs, F.lit("}")))


def publish_shareable_dataset(spark: SparkSession, data_dir: str, root: str | None = None, secret: str | None = None) -> DataFrame:
    """Publish purchases and clean clickstream with new ids as headered gzip CSV shards, and return both read back.

    The same ``secret`` gives the same new ids, so that later deliveries fit
    earlier ones; without one a new secret is drawn and forgotten. It is written nowhere.
    """
    root, secret = root or fresh_dir(spark, "shareable"), secret or secrets.token_hex(32)
    bought = distinct_purchases(purchases(spark, data_dir)).withColumn(
        "purchase_id", replaced_id(norm_id(F.col("purchase_id")), "purchase", secret))
    events = clean(spark, data_dir).select(
        replaced_id(F.col("user_id"), "user", secret).alias("userId"), replaced_id(F.col("event_id"), "event", secret).alias("eventId"),
        F.col("event_type").alias("eventType"), F.col("event_time").alias("eventTime"),
        shareable_attributes(F.col("campaign_id"), F.col("channel_id"), replaced_id(norm_id(F.col("purchase_id")), "purchase", secret))
        .alias("attributes"), "batch")
    bought = csv_files.read_purchase_shards(spark, csv_files.write_purchase_shards(bought, root))
    events = read_clickstream_export(spark, csv_files.write_shards(events, root, "mobile_app_clickstream"))
    return bought.withColumn("table_name", F.lit("user_purchases")).unionByName(
        events.withColumn("table_name", F.lit("mobile_app_clickstream")), allowMissingColumns=True).select(*COLUMNS)
