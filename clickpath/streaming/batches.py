"""Exactly-once micro-batch writes without deleting anything.

Two layouts, both keeping every attempt and reading one finished attempt per
batch. A batch replayed after a restart reads the same input offsets and the
same earlier batches, so any finished attempt holds the same rows; an attempt
cut off by a crash has no marker and is ignored.

Either way a finished attempt leaves an empty marker file
``<table>/_committed/<N>-<id>``, written after Spark has committed the files,
so the finished attempts of all batches are known from one folder listing.

- Batch-first (``write_batch`` / ``read_table``): each attempt at writing
  micro-batch N goes to its own folder ``<table>/batch_id=N/attempt=<id>/``.
  For per-batch outputs that are always read whole.
- Date-first (``write_dated`` / ``read_dated``): rows go to
  ``<table>/<date>=d/.../batch_id=N/attempt=<id>/``. A micro-batch
  that needs the history of its own dates lists only those date folders and
  one marker folder, so its cost does not grow with the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"
# Folders of empty marker files <batch id>-<attempt>, one per finished and per begun attempt.
COMMITTED, BEGUN = "_committed", "_begun"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None, spread: bool = False) -> str:
    """Write this attempt of batch ``batch_id`` to its own folder of the table at ``path``.

    Rows are range-partitioned on the partition columns plus a row hash: tasks
    get balanced contiguous slices, so a date holding most of a batch is
    written by several tasks while the file count stays near the task count.
    With ``spread`` rows are written where they are: for few partition values, all dealt over the tasks.
    Returns the attempt folder, so later steps of the batch can read exactly
    what was written.
    """
    parts = list(partition_cols or [])
    if parts and not spread:
        h = "__row_hash"
        out = df.withColumn(h, F.xxhash64(*[F.col(c) for c in df.columns])) \
            .repartitionByRange(*parts, h).drop(h)
    else:
        out = df
    attempt = uuid.uuid4().hex
    target = f"{path.rstrip('/')}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}"
    out.write.mode("errorifexists").option("compression", "zstd").partitionBy(*parts).parquet(target)
    _mark(df.sparkSession, path, COMMITTED, batch_id, attempt)
    return target


def _mark(spark: SparkSession, path: str, state: str, batch_id: int, attempt: str) -> None:
    """Record that an attempt begins, or that Spark has committed its files."""
    _, p, fs = _fs(spark, f"{path.rstrip('/')}/{state}/{batch_id:020d}-{attempt}")
    fs.create(p, False).close()


def _marked(spark: SparkSession, path: str, state: str, before: int | None) -> list[tuple[int, str]]:
    """(batch id, attempt) of the attempts in ``state``, in order, from one listing."""
    _, p, fs = _fs(spark, f"{path.rstrip('/')}/{state}")
    names = [st.getPath().getName().split("-", 1) for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted((int(b), attempt) for b, attempt in names if before is None or int(b) < before)


def _first_attempts(spark: SparkSession, path: str, before: int | None) -> dict[int, str]:
    """Batch id -> its first finished attempt by name."""
    return {b: attempt for b, attempt in reversed(_marked(spark, path, COMMITTED, before))}


def batch_dates(batch: DataFrame, column: str) -> list:
    """The distinct values of the date ``column`` in ``batch``.

    Spark does not prune a join's scan by a side without a filter, so a
    micro-batch names its dates itself: a handful of calendar days.
    """
    return sorted(r[0] for r in batch.select(column).distinct().collect())


def write_dated(df: DataFrame, path: str, batch_id: int, date_col: str,
                partition_cols: list[str] | None = None, spread: bool = False) -> str:
    """Append this attempt of batch ``batch_id`` to the date-first table at ``path``.

    Rows are range-partitioned on the partition columns plus a row hash, so a
    date holding most of a batch is written by several tasks. With ``spread`` rows are written
    where they are: for rows already dealt over the tasks by date. The marker is
    written after Spark has committed the files. Returns the attempt id.
    """
    parts = [date_col, *(partition_cols or [])]
    attempt = f"a{uuid.uuid4().hex}"
    _mark(df.sparkSession, path, BEGUN, batch_id, attempt)
    if not spread:
        h = "__row_hash"
        df = df.withColumn(h, F.xxhash64(*[F.col(c) for c in df.columns])).repartitionByRange(*parts, h).drop(h)
    out = df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).withColumn(ATTEMPT_COL, F.lit(attempt))
    out.write.mode("append").option("compression", "zstd").partitionBy(*parts, BATCH_COL, ATTEMPT_COL).parquet(path)
    _mark(df.sparkSession, path, COMMITTED, batch_id, attempt)
    return attempt


def write_mark(spark: SparkSession, folder: str, batch_id: int, value: int | None) -> None:
    """Record one integer for batch ``batch_id`` as an empty file named after it.

    The value rides in the file name, so finding the latest batch's value is
    a single folder listing. Replayed attempts of a batch record the same value.
    """
    name = f"{batch_id:020d}-a{uuid.uuid4().hex}-{'none' if value is None else value}"
    _, p, fs = _fs(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(p, False).close()


def latest_mark(spark: SparkSession, folder: str, before: int) -> int | None:
    """The value recorded by the latest batch before ``before`` (None if none was)."""
    _, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    marks = []
    for st in fs.listStatus(p):
        bid_text, attempt, value = st.getPath().getName().split("-", 2)
        if int(bid_text) < before:
            marks.append((-int(bid_text), attempt, value))
    if not marks:
        return None
    # The latest batch first, then its first attempt by name.
    value = min(marks)[2]
    return None if value == "none" else int(value)


def read_dated(spark: SparkSession, path: str, schema: T.StructType, date_col: str,
               dates: list | None = None, before: int | None = None) -> DataFrame | None:
    """Rows of the date-first table at ``path``, or None when there are none yet.

    ``schema`` holds the written columns, partition columns included.
    ``dates`` restricts the read (and its folder listing) to those date
    folders; ``before`` to batches before that id. Attempts that were cut off
    or repeated are left out by name: they are few, however many batches there are.
    """
    first = _first_attempts(spark, path, before)
    if not first or dates == []:
        return None
    root = path.rstrip("/")
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType()),
                                               T.StructField(ATTEMPT_COL, T.StringType())])
    source = root if dates is None else f"{root}/{date_col}={{{','.join(str(d) for d in dates)}}}"
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(source)
    except AnalysisException:
        # None of the dates has a folder yet.
        return None
    # Listed after the files, so that it names every attempt whose files were found.
    left_out = [attempt for b, attempt in _marked(spark, path, BEGUN, before) if first.get(b) != attempt]
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return (df.where(~F.col(ATTEMPT_COL).isin(left_out)) if left_out else df).drop(ATTEMPT_COL)


def finished_batches(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """One finished attempt folder per batch id (the first by name), in batch order.

    The folders come from the marker listing alone; no batch folder is listed.
    """
    first = _first_attempts(spark, path, before)
    root = path.rstrip("/")
    return [f"{root}/{BATCH_COL}={b}/{ATTEMPT_COL}={first[b]}" for b in sorted(first)]


def read_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The table at ``path`` (optionally only batches before ``before``), or None if it has no rows yet."""
    folders = finished_batches(spark, path, before)
    if not folders:
        return None
    try:
        df = spark.read.option("basePath", path).parquet(*folders)
    except AnalysisException:
        # Only empty batches were written so far.
        return None
    return df.drop(ATTEMPT_COL).withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint"))
