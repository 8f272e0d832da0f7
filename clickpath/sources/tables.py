"""Parquet table readers with declared schemas (no inference, no schema merge)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema.

    Declaring the schema skips footer inference on the driver, which matters
    when a table is thousands of files; columns not used by a job are pruned
    at the scan by Catalyst.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
