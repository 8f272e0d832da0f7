"""Cutting headered CSV files into chunks of bounded size, each with the header.

Line numbers are stored with the lines, so a line's chunk is arithmetic on
its number: no global row numbering, no single-task ordering. Writing
hash-partitions on (file, chunk) and sorts inside each task, so every chunk
is one file whose lines keep their order; a chunk holds at most ``rows``
lines, so no task gets more than its share even for a file holding most of
the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.sources import versions

DEFAULT_ROWS = 10000


def assign_chunks(lines: DataFrame, rows: int = DEFAULT_ROWS, count_header: bool = True) -> DataFrame:
    """(file_id, chunk, line_no, line) for every data line; chunk is 0-based per file.

    With ``count_header`` the header counts as a line of the first chunk, as
    a line-based splitter would cut it.
    """
    offset = 1 if count_header else 2
    data = lines.where(F.col("line_no") >= 2)
    chunk = F.floor((F.col("line_no") - offset) / F.lit(rows)).cast("bigint")
    return data.select("file_id", chunk.alias("chunk"), "line_no", "line")


def chunk_manifest(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("file_id", "chunk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def _resolved(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, with scheme, as its file system states it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def holds(spark: SparkSession, folder: str, path: str) -> bool:
    """True when ``path`` is ``folder`` or lies below it, however the two are written."""
    f, p = _resolved(spark, folder), _resolved(spark, path)
    return p == f or p.startswith(f + "/")


def write_chunks(lines: DataFrame, chunks: DataFrame, dst: str, src: str | None = None) -> str:
    """Write each chunk as ``<version>/file_id=F/chunk=C/part-*.txt``: header line, then its lines.

    Each run writes a new version of ``dst`` (see ``sources.versions``), which
    replaces what readers see, so no stale chunk of an earlier run is visible;
    nothing is deleted. A destination that holds the source is refused.
    Returns the version folder.
    """
    if src is not None and holds(lines.sparkSession, dst, src):
        raise ValueError(f"destination {dst} holds the source {src}")
    out_dir = versions.new_version(dst)
    keys = chunks.select("file_id", "chunk").distinct()
    header_lines = lines.where(F.col("line_no") == 1).select("file_id", F.col("line").alias("text"))
    heads = keys.join(header_lines, "file_id").select(
        "file_id", "chunk", F.lit(1).cast("bigint").alias("ord"), "text")
    body = chunks.select("file_id", "chunk", F.col("line_no").alias("ord"), F.col("line").alias("text"))
    out = heads.unionByName(body).repartition("file_id", "chunk").sortWithinPartitions("file_id", "chunk", "ord")
    out.select("file_id", "chunk", "text").write.mode("errorifexists") \
        .option("lineSep", "\n").partitionBy("file_id", "chunk").text(out_dir)
    return versions.publish(lines.sparkSession, out_dir)
