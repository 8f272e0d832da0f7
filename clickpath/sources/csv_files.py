"""Sharded, headered gzip CSV: the published layout of the purchase and event tables.

One folder per table holding versions (``v=...``, see ``versions``), one
``batch=N`` sub-folder per shard holding one gzip file. Comma separated, CRLF line ends, minimal quoting with doubled quotes,
a header in every file, times as ``yyyy-MM-dd HH:mm:ss`` and booleans as
``True``/``False``; a null is an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.schemas import MONEY, TIME_FORMAT
from clickpath.sources import versions

# Column names of published purchases.
PURCHASE_CSV_COLUMNS = {"purchase_id": "purchaseId", "purchase_time": "purchaseTime",
                        "billing_cost": "billingCost", "is_confirmed": "isConfirmed"}

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "lineSep": "\r\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "nullValue": "",
    "compression": "gzip",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def bool_text(c: Column) -> Column:
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def text_bool(c: Column) -> Column:
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def write_shards(df: DataFrame, root: str, name: str, shard_col: str = "batch", clustered: bool = False) -> str:
    """Publish a new version of table ``root/name``: one headered gzip CSV per ``shard_col`` value.

    Boolean columns are rendered as True/False and times with whole seconds;
    other columns keep their text form. The version replaces what any reader of
    the folder sees (see ``versions``); nothing is deleted and sibling folders
    are not touched. ``clustered`` states that every shard's rows already sit
    in a single partition, which skips the shuffle that gathers them.
    Returns the version folder.
    """
    cols = []
    for f in df.schema.fields:
        if f.name == shard_col:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(bool_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    path = versions.new_version(f"{root.rstrip('/')}/{name}")
    out = df.select(*cols)
    out = out if clustered else out.repartition(shard_col)
    (out.write.mode("errorifexists").options(**WRITE_OPTIONS)
       .partitionBy(shard_col).csv(path))
    return versions.publish(df.sparkSession, path)


def read_shards(spark: SparkSession, path: str, columns: list[str], shard_col: str = "batch") -> DataFrame:
    """All shards of one published version as text columns plus the shard number (bigint).

    ``path`` is a version folder, or a table folder whose newest completed
    version is read.
    """
    path = versions.resolve(spark, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(shard_col, T.LongType())])
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_purchase_shards(purchases: DataFrame, root: str, name: str = "user_purchases",
                          clustered: bool = False) -> str:
    named = [F.col(c).alias(n) for c, n in PURCHASE_CSV_COLUMNS.items()]
    return write_shards(purchases.select(*named, "batch"), root, name, clustered=clustered)


def read_purchase_shards(spark: SparkSession, path: str) -> DataFrame:
    raw = read_shards(spark, path, list(PURCHASE_CSV_COLUMNS.values()))
    return raw.select(
        F.col("purchaseId").alias("purchase_id"),
        F.to_timestamp_ntz(F.col("purchaseTime"), F.lit(TIME_FORMAT)).alias("purchase_time"),
        F.col("billingCost").cast(MONEY).alias("billing_cost"),
        text_bool(F.col("isConfirmed")).alias("is_confirmed"),
        "batch",
    )
