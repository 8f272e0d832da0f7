"""Versioned output folders: replacing a table without deleting anything.

A writer never removes an existing folder. Each write goes to a new version
folder ``<table>/v=<UTC time>-<id>`` and readers use the newest version whose
write completed (it holds Spark's ``_SUCCESS`` marker). ``publish`` then sets the
earlier versions aside as ``<table>/_replaced-<...>``, a name that Spark and other
readers of folders skip. So any plain read of the table's folder sees the newest
run alone, without stale batches or chunks, while earlier versions stay on disk
until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

PREFIX = "v="
REPLACED = "_replaced-"


def new_version(table: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{table.rstrip('/')}/{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def completed_versions(spark: SparkSession, table: str) -> list[str]:
    """Version folders of ``table`` whose write completed, oldest first."""
    jvm = spark.sparkContext._jvm
    p, fs = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX) and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(name)
    return [f"{table.rstrip('/')}/{n}" for n in sorted(out)]


def publish(spark: SparkSession, version: str) -> str:
    """Set aside the completed versions older than ``version``, which has just been written; returns it.

    A version still being written by another run is left alone, and so is a newer
    one. Renaming a folder twice, as two runs at once may try, does no harm.
    """
    jvm = spark.sparkContext._jvm
    table = version.rsplit("/", 1)[0]
    for old in completed_versions(spark, table):
        if old < version:
            path, fs = _fs(spark, old)
            name = old.rsplit("/", 1)[1].removeprefix(PREFIX)
            fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{table}/{REPLACED}{name}"))
    return version


def latest_version(spark: SparkSession, table: str) -> str:
    versions = completed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no completed version under {table}")
    return versions[-1]


def resolve(spark: SparkSession, path: str) -> str:
    """``path`` itself when it is a version folder, else the table's newest completed version."""
    if path.rstrip("/").rsplit("/", 1)[-1].startswith(PREFIX):
        return path
    return latest_version(spark, path)
