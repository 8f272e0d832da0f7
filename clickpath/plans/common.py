"""Shared inputs of the jobs: raw tables, clean events, sessions, attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import cleaning, sessions
from clickpath.schemas import MONEY_SUM, SESSION_COLUMNS
from clickpath.plans import store
from clickpath.sources.tables import read_table, table_path

ATTRIBUTED_COLUMNS = ["purchase_id", "purchase_time", "billing_cost", "is_confirmed", "session_id",
                      "campaign_id", "channel_id"]


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_purchases")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event table, written once per input (see ``store``)."""
    return store.materialized(spark, "clean_events", [table_path(data_dir, "app_events")],
                              lambda: cleaning.clean_events(raw_events(spark, data_dir)))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean events, of which repeated deliveries may remain.

    For jobs that remove repeats themselves: without a written clean table the raw
    rows are validated on the fly, which saves a shuffle and a copy of all events.
    """
    table = store.written(spark, "clean_events", [table_path(data_dir, "app_events")])
    return table if table is not None else cleaning.valid_events(raw_events(spark, data_dir))


def sessionized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with their session columns, written once per input (see ``store``)."""
    return store.materialized(spark, "sessionized_events", [table_path(data_dir, "app_events")],
                              lambda: sessions.sessionize(valid_events(spark, data_dir)))


def opens_and_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app opens and purchase events with their session, written once per input (see ``store``).

    For jobs that need to know no more than which sessions there were and what they sold:
    no other event changes these rows, so that the others need not be moved.
    """
    inputs, wanted = [table_path(data_dir, "app_events")], F.col("event_type").isin("app_open", "purchase")
    known = store.written(spark, "sessionized_events", inputs)
    if known is not None:
        return known.where(wanted)
    return store.materialized(spark, "opens_and_purchases", inputs, lambda: sessions.sessionize(
        valid_events(spark, data_dir).where(wanted).drop("batch", "received_at")))


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with its counts and the first time of each step, written once per input."""
    return store.materialized(spark, "session_steps", [table_path(data_dir, "app_events")],
                              lambda: _session_steps(sessionized(spark, data_dir)))


def _session_steps(ev: DataFrame) -> DataFrame:
    def first(step: str) -> Column:
        return F.min(F.when(F.col("event_type") == step, F.col("event_time")))

    return ev.groupBy("session_id", "user_id", "start_time", "campaign_id", "channel_id").agg(
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchase_events"),
        first("app_open").alias("open_t"),
        first("search_product").alias("search_t"),
        first("view_product_details").alias("view_t"),
        first("purchase").alias("purchase_t"),
        first("app_close").alias("close_t"),
    )


def all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session (the rebuilt session table)."""
    return session_steps(spark, data_dir).select(*SESSION_COLUMNS)


def attributed(spark: SparkSession, data_dir: str, keep_session_user: bool = False) -> DataFrame:
    """The attribution projection (plus the session's user and start), written once per input."""
    table = store.materialized(
        spark, "attributed_purchases", [table_path(data_dir, "app_events"), table_path(data_dir, "user_purchases")],
        lambda: sessions.attribute_purchases(sessionized(spark, data_dir), purchases(spark, data_dir),
                                             keep_session_user=True))
    cols = ATTRIBUTED_COLUMNS + (["user_id", "start_time"] if keep_session_user else [])
    return table.select(*cols)


def money_sum(c: Column) -> Column:
    """Sum of a money column, 0 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def confirmed_revenue() -> Column:
    return money_sum(F.when(F.col("is_confirmed"), F.col("billing_cost")))


def norm_id(c: Column) -> Column:
    return F.lower(F.trim(c))
