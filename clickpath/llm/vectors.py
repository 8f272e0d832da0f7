"""Vectors as numpy arrays, and searches of many parts by many queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Made from ids and vectors; answers query ids, queries and their floors.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]
Index = Callable[[np.ndarray, np.ndarray], Search]


def matrix(column: pd.Series) -> np.ndarray:
    """Rows of doubles from a column of equally long lists."""
    return np.array(column.tolist(), dtype=np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, vec_id: str, embedding: str, nonzero: bool) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is finite throughout.

    Vectors that are null, empty or hold a null, NaN or infinite component are
    left out, with ``nonzero`` also those of zeros only, and rows with a null id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    return rows.where(F.exists("vector", lambda x: x != 0)) if nonzero else rows


def one_per_id(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) with each id once; of different vectors under one id, the smallest stays."""
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def without_spare_copies(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` without those that no query can have among its ``k`` best.

    Equal vectors are equally good for every query, and ties go to smaller ids: of the
    rows with one vector, only the first ``k`` and one in place of the query's own can
    be results. So a vector that fills much of a table stays small before it is shuffled.
    """
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")


def search_parts(known: DataFrame, asked: DataFrame, index: Index, schema: str, part_rows: int) -> DataFrame:
    """Search every part with the queries sent to it.

    ``known`` has part, vec_id and vector; ``asked`` has part, query_id, query and floor (the
    least score of interest). A part of more than ``part_rows`` vectors is dealt out
    into chunks, and its queries go to each. A task first gets the vectors of
    a chunk, indexes them, and then streams the chunk's queries through: every vector is
    shuffled and indexed once, and memory is bounded, however many queries there are.
    """
    chunks = known.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("chunks"))
    tasks = chunks.agg(F.sum("chunks")).first()[0] or 1
    chunks = F.broadcast(chunks)  # a row for each part, whose number is bounded by the caller
    points = known.join(chunks, "part").select(
        "part", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int").alias("chunk"), F.lit(False).alias("asks"),
        F.col("vec_id").alias("id"), "vector", F.lit(-math.inf).alias("floor"))
    queries = asked.join(chunks, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(True).alias("asks"),
        F.col("query_id").alias("id"), F.col("query").alias("vector"), "floor")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, search = None, [], None
        for batch in batches:
            for (part, chunk, asks), rows in batch.groupby(["part", "chunk", "asks"]):
                if (part, chunk) != place:
                    place, held, search = (part, chunk), [], None
                ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
                if not asks:
                    held.append((ids, vectors))
                elif held or search:
                    if search is None:
                        search, held = index(*map(np.concatenate, zip(*held))), []
                    yield search(ids, vectors, rows["floor"].to_numpy())

    order = ["part", "chunk", "asks"]
    return (points.unionByName(queries).repartition(tasks, "part", "chunk").sortWithinPartitions(*order)
            .mapInPandas(run, schema))


def best_of(found: DataFrame, k: int, best_first) -> DataFrame:
    """The ``k`` best rows of each query_id with their rank from 1.

    At most ``k`` rows come from each chunk, so they are few however many
    vectors were searched; rows found twice count once.
    """
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return (found.select("query_id", "vec_id", "score").distinct().withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
