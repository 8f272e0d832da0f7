"""Text files read as numbered lines, for CSV files kept on disk.

Numbering every line of a file without moving the file into one task: each
input split is read in order by one task, so a per-split row index comes from
``monotonically_increasing_id`` (increasing inside a task). A small table with
one row per split (its line count) gives each split's offset in its file as a
running total; it is joined back and added to the
per-split index. A line that crosses a split boundary belongs to the split it
starts in, as the line reader assigns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """(file_id, file_path, line_no, line) for every line of the text files under ``path``.

    ``file_id`` is a stable 64-bit hash of the file path; ``line_no`` is 1-based.
    A trailing carriage return is kept in ``line`` (lines split on newline).
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = raw.join(blocks.select("file_path", "block", "first_mid", "offset"), ["file_path", "block"])
    return numbered.select(
        F.xxhash64("file_path").alias("file_id"),
        "file_path",
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).alias("line_no"),
        "line",
    )
