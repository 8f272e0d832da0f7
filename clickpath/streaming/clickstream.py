"""Streaming clickstream ingestion and the aggregates maintained from it.

One streaming query reads arriving app_events files (in arrival order) and,
for every micro-batch:

1. validates and decodes the rows, drops repeats inside the batch and, by an
   anti-join on (date, event id), those already loaded by earlier batches;
   copies share their date and arrival time, so only rows that arrived no later than
   the latest loaded one are compared, with the date folders that they touch;
2. appends the new rows to the date-first ``events/`` table: clean rows
   under ``outcome=clean`` by event date, failing rows under
   ``outcome=quarantine`` with their reason;
3. writes per-batch partial aggregates of the new clean rows, all from one
   grouping-sets aggregation into one ``rollups`` table: app opens per hour,
   campaign and channel; opens and purchases per hour; activity fragments per
   user and gap-sized time bucket; hourly counts under a one-hour watermark
   with the rows it drops (the watermark follows arrival times inside the batch
   too, so a long batch drops what short ones would);
4. records the latest event time loaded so far (the watermark's progress) in
   a marker named after the batch, so the next batch finds it in one listing.

Readers add the partial aggregates up, so late rows update their hour or
session whenever they arrive, and nothing is kept in streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpath.functions.times import epoch_seconds, hour_start
from clickpath.operators import cleaning
from clickpath.operators.scan import Running, running_by_key
from clickpath.schemas import APP_EVENTS, CLEAN_EVENT_COLUMNS, EVENT_TIME_END, EVENT_TIME_MIN
from clickpath.streaming.batches import (batch_dates, latest_mark, read_dated, read_table, write_batch, write_dated,
                                         write_mark)

SESSION_GAP = timedelta(minutes=30)
LATENESS = timedelta(hours=1)
# Inside a micro-batch the watermark moves after each of these spans of arrival time.
ARRIVAL_SPAN = timedelta(minutes=10)
# A date with more rows than this in a micro-batch is dealt over several tasks.
SLICE_ROWS = 100_000


@dataclass(frozen=True)
class Layout:
    """Folders of one clickstream ingestion below ``root``: events and rollups."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def event_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """app_events files arriving in ``source_dir``, oldest first."""
    return (spark.readStream.schema(APP_EVENTS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def _watermark_before(spark: SparkSession, out: Layout, batch_id: int) -> datetime | None:
    """Latest event time loaded by earlier batches.

    Every batch records the running maximum, so this is the latest batch's
    record: one folder listing, however many batches came before.
    """
    micros = latest_mark(spark, out.path("_watermarks"), batch_id)
    return None if micros is None else EPOCH + micros * MICROSECOND


def _arrivals(spark: SparkSession, raw: DataFrame) -> tuple[dict[date, int], datetime | None]:
    """Into how many slices to deal the rows of each date that has several, and the latest arrival time."""
    t = F.col("event_time")
    usable = (t >= F.lit(EVENT_TIME_MIN)) & (t < F.lit(EVENT_TIME_END))
    days = raw.groupBy(F.to_date(F.when(usable, t).otherwise(F.col("received_at"))).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max("received_at").alias("latest")).collect()
    size = max(SLICE_ROWS, sum(d.n for d in days) / int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ({d.day: ceil(d.n / size) for d in days if d.day is not None and d.n > size},
            max((d.latest for d in days if d.latest is not None), default=None))


def _loaded_rows(raw: DataFrame, slices: dict[date, int] | None = None) -> DataFrame:
    """Raw rows validated and decoded, repeats inside the batch removed, with outcome and date.

    Rows are dealt out by date, and those of a date in ``slices`` by user and hour as well.
    """
    c = cleaning.typed(cleaning.classify(raw.withColumn("raw_event_type", F.col("event_type"))), keep=("raw_event_type",))
    ok = F.col("reason").isNull()
    # Copies share date, user and hour. One shuffle by these serves to drop them, to write each date to few
    # files and to add up a user's activity before it is shuffled.
    c = c.withColumn("part_date", F.coalesce(F.when(ok, F.to_date("event_time")), F.to_date("received_at")))
    count = F.lit(1)
    if slices:
        known = F.create_map(*[F.lit(x) for pair in slices.items() for x in pair])
        count = F.coalesce(F.try_element_at(known, F.col("part_date")), count)
    c = c.withColumn("slice", F.pmod(F.xxhash64("user_id", hour_start(F.col("event_time"))), count)) \
        .repartition("part_date", "slice").dropDuplicates()
    return c.select(
        "event_id", "user_id",
        F.when(ok, F.col("event_type")).otherwise(F.col("raw_event_type")).alias("event_type"),
        "event_time", "campaign_id", "channel_id", "purchase_id", "batch", "received_at", "reason",
        F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
        "part_date",
    )


def events_schema(spark: SparkSession) -> T.StructType:
    """Columns of the events table (partition columns included)."""
    return _loaded_rows(spark.createDataFrame([], APP_EVENTS)).schema


# A further step of every micro-batch: (spark, raw rows, new clean rows, batch id, layout).
Step = Callable[[SparkSession, DataFrame, DataFrame, int, Layout], None]


def process_batch(spark: SparkSession, raw: DataFrame, batch_id: int, out: Layout,
                  gap: timedelta = SESSION_GAP, lateness: timedelta = LATENESS, steps: Sequence[Step] = ()) -> None:
    """Load one micro-batch; safe to run again for the same batch id.

    Clean and quarantined rows go to one date-first ``events`` table
    partitioned by date (the event date, or the arrival date for rows without
    a usable time) and outcome. Copies share that date and their arrival time, so
    the anti-join against earlier batches takes only rows that arrived no later than
    the latest row of those, and reads only the folders of their dates.
    ``steps`` follow with the clean rows that are new.
    """
    slices, latest = _arrivals(spark, raw)
    rows = _loaded_rows(raw, slices).persist()
    new = rows
    try:
        loaded = latest_mark(spark, out.path("_arrivals"), batch_id)
        arrived = None if latest is None else (latest - EPOCH) // MICROSECOND
        maybe = F.lit(True) if loaded is None else F.coalesce(
            F.col("received_at") <= F.lit(str(EPOCH + loaded * MICROSECOND)).cast("timestamp_ntz"), F.lit(True))
        dates = batch_dates(rows.where(maybe), "part_date")
        prev = read_dated(spark, out.path("events"), rows.schema, "part_date", dates=dates, before=batch_id)
        if prev is not None:
            checked = rows.where(maybe).join(prev.select("part_date", "event_id"), ["part_date", "event_id"], "left_anti")
            new = rows.where(~maybe).unionByName(checked).persist()
        write_dated(new, out.path("events"), batch_id, "part_date", ["outcome"], spread=prev is None)
        write_mark(spark, out.path("_arrivals"), batch_id, max([t for t in (loaded, arrived) if t is not None], default=None))
        clean = new.where(F.col("outcome") == "clean").select(*CLEAN_EVENT_COLUMNS) \
            .withColumn("hour", hour_start(F.col("event_time")))
        _write_aggregates(spark, clean, batch_id, out, gap, lateness)
        for step in steps:
            step(spark, rows, clean.drop("hour"), batch_id, out)
    finally:
        new.unpersist()
        rows.unpersist()


# Grains of the per-batch rollup table, one grouping set each.
GRAINS = {
    "opens": ["hour", "campaign_id", "channel_id"],
    "hourly": ["hour"],
    "fragments": ["user_id", "bucket"],
    "watermarked": ["hour", "event_type"],
}
_ROLLUP_COLUMNS = ["hour", "campaign_id", "channel_id", "user_id", "bucket", "event_type"]


def _with_late(new: DataFrame, before: datetime | None, lateness: timedelta) -> DataFrame:
    """Mark events more than ``lateness`` behind the latest event time that arrived in an earlier span.

    ``before`` is the latest event time of earlier batches. Rows without an arrival time are held against it alone.
    """
    rows = new.withColumn("arrival", F.floor(epoch_seconds("received_at") / F.lit(int(ARRIVAL_SPAN.total_seconds()))))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.where("arrival is not null").groupBy(F.col("arrival").alias("span")).agg(F.max("event_time").alias("top"))
    spans = spans.select("span", F.max("top").over(earlier).alias("reached"))
    reached = F.greatest("reached", F.lit(before).cast("timestamp_ntz"))
    # A row for each ten minutes: sent to the events, which stay dealt out by user and hour and need not be sorted.
    return rows.join(F.broadcast(spans), F.col("arrival") == F.col("span"), "left").withColumn(
        "late", F.coalesce(F.col("event_time") < reached - F.lit(lateness), F.lit(False))).drop("arrival", "span", "reached")


def _write_aggregates(spark, new: DataFrame, batch_id: int, out: Layout, gap: timedelta,
                      lateness: timedelta) -> None:
    """All partial aggregates of the batch's new rows in one grouping-sets pass and one write."""
    wm = _watermark_before(spark, out, batch_id)
    rows = _with_late(new, wm, lateness).withColumn("bucket", F.floor(epoch_seconds("event_time") / F.lit(int(gap.total_seconds()))))
    sets = [[F.col(c) for c in cols] for cols in GRAINS.values()]
    g = rows.groupingSets(sets, *[F.col(c) for c in _ROLLUP_COLUMNS]).agg(
        F.grouping_id().alias("gid"),
        F.count_if(F.col("event_type") == "app_open").alias("opens"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("late")).alias("dropped"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    # grouping_id sets bit (n - 1 - i) for each column i left out of the set.
    n = len(_ROLLUP_COLUMNS)
    grain = F.lit(None).cast("string")
    for name, cols in GRAINS.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(_ROLLUP_COLUMNS) if c not in cols)
        grain = F.when(F.col("gid") == gid, F.lit(name)).otherwise(grain)
    write_batch(g.withColumn("grain", grain).drop("gid"), out.path("rollups"), batch_id, ["grain"], spread=True)
    top = new.agg(F.max("event_time")).first()[0]
    latest = max([t for t in (wm, top) if t is not None], default=None)
    write_mark(spark, out.path("_watermarks"), batch_id, None if latest is None else (latest - EPOCH) // MICROSECOND)


def _table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    table = read_table(spark, Layout(out_root).path(name))
    if table is None:
        raise FileNotFoundError(f"nothing loaded yet under {out_root}")
    return table


def _rollup(spark: SparkSession, out_root: str, grain: str) -> DataFrame:
    return _table(spark, out_root, "rollups").where(F.col("grain") == grain)


def stored_gap(spark: SparkSession, out_root: str) -> timedelta | None:
    """The session gap that the activity fragments below ``out_root`` are stored for."""
    seconds = latest_mark(spark, Layout(out_root).path("_gap"), 1)
    return None if seconds is None else timedelta(seconds=seconds)


def start_ingest(spark: SparkSession, source_dir: str, out_root: str, checkpoint_dir: str,
                 files_per_trigger: int = 1, available_now: bool = True, gap: timedelta = SESSION_GAP,
                 steps: Sequence[Step] = ()) -> StreamingQuery:
    """Start the ingestion stream; progress lives in ``checkpoint_dir`` so a restart resumes.

    ``gap`` is the least inactivity that can later close a session, in whole
    seconds; a restart must name the same one. ``steps`` are run on every
    micro-batch after it is loaded (see ``journeys``).
    """
    out, known = Layout(out_root), stored_gap(spark, out_root)
    if known is None:
        write_mark(spark, out.path("_gap"), 0, int(gap.total_seconds()))
    elif known != gap:
        raise ValueError(f"activity below {out_root} is stored for a gap of {known}, not {gap}")
    writer = event_stream(spark, source_dir, files_per_trigger).writeStream \
        .foreachBatch(lambda df, bid: process_batch(spark, df, bid, out, gap, steps=steps)) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ views ----

def _events(spark: SparkSession, out_root: str) -> DataFrame:
    ev = read_dated(spark, Layout(out_root).path("events"), events_schema(spark), "part_date")
    if ev is None:
        raise FileNotFoundError(f"nothing loaded yet under {out_root}")
    return ev


def clean_rows_of(spark: SparkSession, out: Layout, dates: list, before: int) -> DataFrame | None:
    """Clean rows with an event on one of ``dates`` that batches before ``before`` loaded; None without any."""
    ev = read_dated(spark, out.path("events"), events_schema(spark), "part_date", dates=dates, before=before)
    return None if ev is None else ev.where(F.col("outcome") == "clean").select(*CLEAN_EVENT_COLUMNS)


def clean_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The clean event table (partitioned by event date) loaded so far."""
    ev = _events(spark, out_root)
    return ev.where(F.col("outcome") == "clean").select(*CLEAN_EVENT_COLUMNS)


def quarantine_table(spark: SparkSession, out_root: str) -> DataFrame:
    """Failing events loaded so far, with their reason."""
    ev = _events(spark, out_root)
    return ev.where(F.col("outcome") == "quarantine").select("event_id", "reason", "event_type", "batch")


def campaign_opens(spark: SparkSession, out_root: str) -> DataFrame:
    """Hourly app opens per campaign and channel over everything loaded so far."""
    d = _rollup(spark, out_root, "opens")
    g = d.groupBy("hour", "campaign_id", "channel_id").agg(F.sum("opens").cast("bigint").alias("opens"))
    g = g.where(F.col("opens") > 0)
    return g.select(F.col("hour").alias("window_start"),
                    (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "campaign_id", "channel_id", "opens")


def conversion_monitor(spark: SparkSession, out_root: str) -> DataFrame:
    """Opens, purchases and conversion per hour holding an open or a purchase."""
    d = _rollup(spark, out_root, "hourly")
    g = d.groupBy("hour").agg(F.sum("opens").cast("bigint").alias("opens"),
                              F.sum("purchases").cast("bigint").alias("purchases"))
    g = g.where((F.col("opens") > 0) | (F.col("purchases") > 0))
    return g.withColumn("conversion", F.when(F.col("opens") > 0, F.col("purchases") / F.col("opens")))


def watermarked_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Hourly event counts kept under the lateness limit, and the late rows dropped."""
    d = _rollup(spark, out_root, "watermarked")
    return d.groupBy("hour", "event_type").agg(
        (F.sum("events") - F.sum("dropped")).cast("bigint").alias("events"),
        F.sum("dropped").cast("bigint").alias("dropped"))


def activity_sessions(spark: SparkSession, out_root: str, gap: timedelta | None = None) -> DataFrame:
    """Gap-closed activity sessions from the fragments loaded so far.

    A fragment covers one user's events in one gap-wide bucket, so inside it
    no two consecutive events are a gap apart. Fragments are stitched in time
    order: a fragment starts a new session when it begins at least ``gap``
    after the previous fragment's last event. Both passes are skew-safe
    running scans over the user's fragments. ``gap`` is the one given at ingestion
    unless named; a smaller one cannot be told from fragments and is refused.
    """
    least = stored_gap(spark, out_root) or SESSION_GAP
    gap = gap or least
    if gap < least:
        raise ValueError(f"fragments were stored for gaps of {least} and more")
    return stitch_fragments(_rollup(spark, out_root, "fragments"), gap)


def stitch_fragments(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    f = fragments.groupBy("user_id", "bucket").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
    f = running_by_key(f, ["user_id"], "first_time", ["bucket"], [Running("prev_last", F.col("last_time"))],
                       inclusive=False)
    starts = F.col("prev_last").isNull() | (F.col("first_time") >= F.col("prev_last") + F.lit(gap))
    f = f.withColumn("start_mark", F.when(starts, F.col("first_time")))
    f = running_by_key(f, ["user_id"], "first_time", ["bucket"], [Running("session_start", F.col("start_mark"))])
    return f.groupBy("user_id", "session_start").agg(
        (F.max("last_time") + F.lit(gap)).alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchases").cast("bigint").alias("purchases"))
