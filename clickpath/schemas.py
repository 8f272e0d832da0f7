"""Table schemas and fixed vocabularies shared by all jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The five advertising channels a session can be tagged with, in canonical spelling.
CHANNELS = ["Google Ads", "Yandex Ads", "Facebook Ads", "Twitter Ads", "VK Ads"]

# The app funnel in step order; the position (1-based) is the funnel rank.
FUNNEL = ["app_open", "search_product", "view_product_details", "purchase", "app_close"]

# Clean events must have an event time in [EVENT_TIME_MIN, EVENT_TIME_END).
EVENT_TIME_MIN = dt.datetime(2020, 9, 22, 0, 0, 0)
EVENT_TIME_END = dt.datetime(2021, 1, 2, 0, 0, 0)

# Text layout of purchase times as delivered and as published.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

USER_PURCHASES = T.StructType([
    T.StructField("purchase_id", T.StringType()),
    T.StructField("purchase_time", T.TimestampNTZType()),
    T.StructField("billing_cost", MONEY),
    T.StructField("is_confirmed", T.BooleanType()),
    T.StructField("batch", T.LongType()),
])

APP_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PURCHASE_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("purchase_id", T.StringType()),
    T.StructField("purchase_time", T.StringType()),
    T.StructField("billing_cost", T.StringType()),
    T.StructField("is_confirmed", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CSV_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CAMPAIGN_SPEND = T.StructType([
    T.StructField("spend_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("spend", MONEY),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

TABLES = {
    "user_purchases": USER_PURCHASES,
    "app_events": APP_EVENTS,
    "purchase_feed": PURCHASE_FEED,
    "csv_lines": CSV_LINES,
    "campaign_spend": CAMPAIGN_SPEND,
    "orders": ORDERS,
}

# Clean, typed clickstream: the output of event ingestion.
CLEAN_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("purchase_id", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CLEAN_EVENT_COLUMNS = [f.name for f in CLEAN_EVENTS.fields]

# Generated clickstream rows (attributes flattened).
GENERATED_EVENT_COLUMNS = ["user_id", "event_id", "event_type", "event_time",
                           "campaign_id", "channel_id", "purchase_id", "batch"]

SESSION_COLUMNS = ["session_id", "user_id", "start_time", "end_time", "campaign_id",
                   "channel_id", "events", "purchase_events"]
