"""Purchases matched to the ad that led to them, and alerts for abandoned sessions, while events arrive.

Both are further steps of the clickstream ingestion (``clickstream.start_ingest``):
each micro-batch compares its new events with the stored ones of the few days
that they can concern. What a user's other events say is carried along the time
line by skew-safe scans, so opens and purchases are never paired up and a user
with a large share of all events is spread over many tasks. A micro-batch replayed after a
restart finds the same rows and is read once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.scan import Running, running_by_key
from clickpath.schemas import EVENT_TIME_END
from clickpath.streaming.batches import batch_dates, latest_mark, read_dated, read_table, write_batch, write_dated, write_mark
from clickpath.streaming.clickstream import EPOCH, MICROSECOND, Layout, Step, clean_rows_of

LONGEST_SESSION = timedelta(seconds=1559)  # from opening the app to the purchase
WAIT = timedelta(minutes=30)
MATCH_COLUMNS = ["event_id", "user_id", "purchase_id", "purchase_time", "session_id", "open_time", "campaign_id", "channel_id"]
ALERT_COLUMNS = ["session_id", "user_id", "campaign_id", "channel_id", "open_time", "alert_at"]
_PENDING = ("session_id string, user_id string, campaign_id int, channel_id string, open_time timestamp_ntz, "
            "alert_at timestamp_ntz, due_date date")


def latest_opens(events: DataFrame, limit: timedelta = LONGEST_SESSION) -> DataFrame:
    """Each purchase event with the same user's latest app_open at most ``limit`` before it; others are left out.

    Of opens at the same time the greatest event id counts. ``events`` also has
    ``is_new``; ``changed`` tells whether either event of a match is new.
    """
    is_open = F.col("event_type") == "app_open"
    opened = F.struct(F.col("event_id").alias("session_id"), F.col("event_time").alias("open_time"), "campaign_id", "channel_id", "is_new")
    rows = events.where(F.col("event_type").isin("app_open", "purchase")).withColumn("step", F.when(is_open, 0).otherwise(1))
    rows = running_by_key(rows.withColumn("opened", F.when(is_open, opened)), ["user_id"], "event_time", ["step", "event_id"],
                          [Running("open", F.col("opened"))])
    near = rows.where(~is_open & (F.col("open.open_time") >= F.col("event_time") - F.lit(limit)))
    return near.select("event_id", "user_id", "purchase_id", F.col("event_time").alias("purchase_time"), "open.session_id",
                       "open.open_time", "open.campaign_id", "open.channel_id", (F.col("is_new") | F.col("open.is_new")).alias("changed"))


def match_purchases(limit: timedelta = LONGEST_SESSION) -> Step:
    """A step that keeps the match of every purchase event up to date, however late either side arrives.

    A new open can only change purchases of its day and the days that ``limit``
    reaches, and a new purchase only needs the opens of as many days before.
    """
    def step(spark: SparkSession, rows: DataFrame, clean: DataFrame, batch_id: int, out: Layout) -> None:
        reach = -(-limit // timedelta(days=1))
        days = {d + timedelta(days=k) for d in batch_dates(clean.select(F.to_date("event_time").alias("day")), "day")
                for k in range(-reach, reach + 1)}
        events, known = clean.withColumn("is_new", F.lit(True)), clean_rows_of(spark, out, sorted(days), batch_id)
        if known is not None:
            events = events.unionByName(known.withColumn("is_new", F.lit(False)))
        write_batch(latest_opens(events, limit).where("changed").drop("changed"), out.path("matches"), batch_id)

    return step


def purchase_matches(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest match of every purchase event that has one, over everything loaded so far."""
    table = read_table(spark, Layout(out_root).path("matches"))
    if table is None:
        raise FileNotFoundError(f"no match yet under {out_root}")
    best = F.max_by(F.struct(*MATCH_COLUMNS[1:]), F.struct("open_time", "session_id"))
    return table.groupBy("event_id").agg(best.alias("match")).select("event_id", "match.*")


def _naive(at: datetime) -> Column:
    """The time as a column that no time zone shifts."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def unanswered(opens: DataFrame, purchases: DataFrame) -> DataFrame:
    """The ``opens`` for which no purchase of the same user, made at or after the open, had arrived by ``alert_at``.

    Along each user's time line, read backwards, the earliest arrival of all
    purchases so far tells whether one had come in time.
    """
    back = lambda at: _naive(EPOCH) + (_naive(EPOCH) - F.col(at))
    rows = opens.withColumn("back", back("open_time")).withColumn("step", F.lit(1)).unionByName(
        purchases.select("user_id", "received_at", back("event_time").alias("back"), F.lit(0).alias("step")), allowMissingColumns=True)
    rows = running_by_key(rows, ["user_id"], "back", ["step"], [Running("arrived", F.col("received_at"), "min")])
    return rows.where((F.col("step") == 1) & (F.col("arrived").isNull() | (F.col("arrived") > F.col("alert_at")))).select(*ALERT_COLUMNS)


def alert_abandoned(wait: timedelta = WAIT) -> Step:
    """A step that gives an alert for each app_open without a purchase ``wait`` after it arrived.

    The clock is the latest arrival time of any row, valid or not. Opens wait in a
    table by the day they fall due; each micro-batch judges those that fell due since
    the last one. Events must come in the order of their arrival time, and those
    with the same one together.
    """
    def step(spark: SparkSession, rows: DataFrame, clean: DataFrame, batch_id: int, out: Layout) -> None:
        opens = clean.where("event_type = 'app_open'").select(
            F.col("event_id").alias("session_id"), "user_id", "campaign_id", "channel_id", F.col("event_time").alias("open_time"),
            (F.col("received_at") + F.lit(wait)).alias("alert_at")).withColumn("due_date", F.to_date("alert_at"))
        write_dated(opens, out.path("pending_opens"), batch_id, "due_date")
        before, top = latest_mark(spark, out.path("_clock"), batch_id), rows.agg(F.max("received_at")).first()[0]
        now = max([t for t in (before, None if top is None else (top - EPOCH) // MICROSECOND) if t is not None], default=None)
        write_mark(spark, out.path("_clock"), batch_id, now)
        if now is None:
            return
        end, start = EPOCH + now * MICROSECOND, None if before is None else EPOCH + before * MICROSECOND
        days = None if start is None else [start.date() + timedelta(days=k) for k in range((end.date() - start.date()).days + 1)]
        due = read_dated(spark, out.path("pending_opens"), opens.schema, "due_date", dates=days, before=batch_id + 1)
        if due is None:
            return
        due = due.where(F.col("alert_at") <= _naive(end)).select(*ALERT_COLUMNS)
        due = (due if start is None else due.where(F.col("alert_at") > _naive(start))).persist()
        first = due.agg(F.min(F.to_date("open_time"))).first()[0]
        if first is not None:
            bought = clean.where("event_type = 'purchase'")
            later = [first + timedelta(days=k) for k in range((EVENT_TIME_END.date() - first).days + 1)]
            known = clean_rows_of(spark, out, later, batch_id)
            if known is not None:
                bought = bought.unionByName(known.where("event_type = 'purchase'"))
            write_batch(unanswered(due, bought), out.path("alerts"), batch_id)
        due.unpersist()

    return step


def abandonment_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """All alerts given so far, each session once."""
    table = read_table(spark, Layout(out_root).path("alerts"))
    if table is None:
        return spark.createDataFrame([], _PENDING).select(*ALERT_COLUMNS)
    return table.select(*ALERT_COLUMNS)
