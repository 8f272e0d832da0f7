"""Derived tables written once per input and shared by the jobs that follow.

Sessionizing the clickstream is the costliest step behind most reports. The
first job that needs the sessionized events (or the attribution projection)
writes it as a parquet table below the checkpoint folder and registers it as
a session view named after a fingerprint of its inputs (path, size and
modification time); later jobs in the session read that table instead of
recomputing it. Reading a written table also cuts the lineage, so a lost
executor never replays the sessionization.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpath.runtime import fresh_dir


def _status(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    if not st.isDirectory():
        return f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}"
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return "|".join(sorted(found))


def fingerprint(spark: SparkSession, inputs: list[str]) -> str:
    text = "|".join(_status(spark, p) for p in inputs)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _view(spark: SparkSession, name: str, inputs: list[str]) -> str:
    return f"clickpath_{name}_{fingerprint(spark, inputs)}"


def register(spark: SparkSession, name: str, inputs: list[str], table: DataFrame) -> None:
    """Record a table a job has written as the shared ``name`` table of ``inputs``."""
    table.createOrReplaceTempView(_view(spark, name, inputs))


def written(spark: SparkSession, name: str, inputs: list[str]) -> DataFrame | None:
    """The table ``name`` derived from ``inputs`` if a job of this session has written it."""
    view = _view(spark, name, inputs)
    return spark.table(view) if spark.catalog.tableExists(view) else None


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` derived from ``inputs``: written by the first caller, then reused."""
    known = written(spark, name, inputs)
    if known is not None:
        return known
    path = fresh_dir(spark, name)
    build().write.mode("errorifexists").option("compression", "zstd").parquet(path)
    df = spark.read.parquet(path)
    register(spark, name, inputs, df)
    return df
