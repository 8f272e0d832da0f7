"""Reading tables, and intermediate results written to the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.runtime import fresh_dir

# The bytes 0x20 and 0x09 to 0x0D separate words; everything else belongs to one.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 24
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back.

    What follows starts from these files, so a lost executor costs a re-read
    and not a recomputation, and Spark knows the real size of the table. Nothing
    needs the shuffled rows after that, so Spark is asked to remove them at once.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.select("*").write.parquet(path)  # a query takes over the setting when it is made
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def slices(rows: pa.RecordBatch, most_rows: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``rows`` in slices of a bounded number of rows and bytes; a longer single row is a slice of its own."""
    if rows.num_rows > 1 and (rows.num_rows > most_rows or rows.nbytes > most_bytes):
        half = rows.num_rows // 2
        yield from slices(rows.slice(0, half), most_rows, most_bytes)
        yield from slices(rows.slice(half), most_rows, most_bytes)
    elif rows.num_rows:
        yield rows


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, object]], schema: str,
             batch: int = 1000) -> DataFrame:
    """Apply ``rows`` to column lists of at most ``batch`` rows, and about ``SLICE_BYTES`` bytes, at a time.

    ``rows`` gets each column as a Python list and returns the new columns, as
    sequences or Arrow arrays.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def column(values: object, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, batch):
                out = rows({n: c.to_pylist() for n, c in zip(part.schema.names, part.columns)})
                yield pa.RecordBatch.from_arrays([column(out[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def fold(doc_id: str, folds: int):
    """The row's fold: CRC-32 of the id's decimal text, modulo ``folds`` (null for a null id)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
