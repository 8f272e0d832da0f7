"""Approximate nearest neighbours with learned partitions.

Following "Learning Space Partitions for Nearest Neighbor Search" (Dong et al.,
2020): the neighbour graph of a sample is cut into balanced parts that keep
neighbours together, and a small classifier learns to tell a vector's part. It
assigns every vector to its most probable part, and sends a query to the several
most probable parts, where candidates are ranked by their exact distance.

How many parts a query visits is measured on the sample: the fewest with which
its true neighbours are found at ``RECALL``. Vectors without any structure need
most parts, clustered ones few.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from clickpath.llm.tables import written
from clickpath.llm.vectors import Search, best_of, matrix, one_per_id, search_parts, usable, without_spare_copies

SAMPLE_ROWS = 4000
LEAST_PARTS = 16
GRAPH_NEIGHBOURS = 10
RECALL = 0.95
PART_ROWS = 8192


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` points nearest to each query, in no order."""
    distance = (points ** 2).sum(axis=1) - 2 * queries @ points.T
    return np.argpartition(distance, min(k, len(points)) - 1, axis=1)[:, :k]


def balanced_parts(graph: np.ndarray, parts: int, slack: float = 1.05, sweeps: int = 12, seed: int = 3) -> np.ndarray:
    """A part for each node, none over ``slack`` times its fair share, cutting few edges.

    Parts grow along edges from random starts; then nodes move to the part that
    most of their neighbours are in, as long as it has room.
    """
    n, draw = len(graph), np.random.default_rng(seed)
    near: list[list[int]] = [list(row) for row in graph]
    for node, row in enumerate(graph):
        for other in row:
            near[other].append(node)
    room, part, size = slack * n / parts, np.full(n, -1), np.zeros(parts, dtype=int)
    edge, order = [[x] for x in draw.permutation(n)[:parts]], iter(draw.permutation(n))
    for turn in range(n):
        mine = int(size.argmin())
        node = next((x for x in iter(lambda: edge[mine].pop(0) if edge[mine] else None, None) if part[x] < 0), None)
        node = next(x for x in order if part[x] < 0) if node is None else node
        part[node] = mine
        size[mine] += 1
        edge[mine] += near[node]
    for _ in range(sweeps):
        moved = 0
        for node in draw.permutation(n):
            votes = np.bincount(part[near[node]], minlength=parts) * (size < room)
            best, mine = int(votes.argmax()), part[node]
            if votes[best] > np.count_nonzero(part[near[node]] == mine):
                part[node], moved = best, moved + 1
                size[mine] -= 1
                size[best] += 1
        if not moved:
            break
    return part


def fit_classifier(points: np.ndarray, part: np.ndarray, parts: int, steps: int = 200) -> np.ndarray:
    """Softmax regression from vectors to parts; the last row of weights is the bias."""
    x, truth = np.hstack([points, np.ones((len(points), 1))]), np.eye(parts)[part]
    w, mean, spread = np.zeros((3, x.shape[1], parts))
    for step in range(1, steps + 1):
        slope = x.T @ (_softmax(x @ w) - truth) / len(x) + 1e-4 * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return w


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _routes(points: np.ndarray, scale: float, weights: np.ndarray) -> np.ndarray:
    """Parts of each vector, most probable first."""
    return np.argsort(-(points / scale @ weights[:-1] + weights[-1]), axis=1, kind="stable")


def parts_to_visit(points: np.ndarray, routes: np.ndarray, recall: float, k: int = GRAPH_NEIGHBOURS) -> int:
    """The fewest parts per query that hold ``recall`` of the sample's true neighbours."""
    near = nearest(points, points, k + 1)
    home = routes[near, 0]  # the part each neighbour is stored in
    place = (routes[:, None, :] == home[:, :, None]).argmax(axis=2)
    place = place[near != np.arange(len(points))[:, None]]
    found = np.cumsum(np.bincount(place, minlength=routes.shape[1])) / max(1, len(place))
    return int(np.searchsorted(found, min(recall, found[-1])) + 1)


def nearest_vectors(vectors: DataFrame, k: int = 10, every: int = 100, vec_id: str = "vec_id",
                    embedding: str = "embedding", sample_rows: int = SAMPLE_ROWS, least_parts: int = LEAST_PARTS,
                    recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): near vectors of each query and their Euclidean distance.

    Queries are the rows whose id is divisible by ``every``; candidates are all
    rows with another id. The index is fitted on at most ``sample_rows`` rows and
    holds every row; its parts, at least ``least_parts``, grow in number with the
    table, up to one for every 20 rows of the sample. Ties go to smaller ids. Rows with a null id, or a vector that
    is null, zero, empty or not finite throughout, take no part; vectors must be
    equally long. Repeated rows count once; of different vectors under one id, the
    smallest counts.
    """
    rows = written(one_per_id(usable(vectors, vec_id, embedding, nonzero=True)), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    schema = "query_id long, vec_id long, score double"
    if sample.empty:
        return best_of(vectors.sparkSession.createDataFrame([], schema), k, F.asc("score"))
    points = matrix(sample["vector"])
    scale = float(np.sqrt((points ** 2).mean()))
    parts = max(1, min(max(least_parts, -(-rows.count() // PART_ROWS)), len(points) // 20))
    graph = nearest(points, points, GRAPH_NEIGHBOURS + 1)
    weights = fit_classifier(points / scale, balanced_parts(graph, parts), parts)
    visited = parts_to_visit(points, _routes(points, scale, weights), recall)

    @F.pandas_udf(ArrayType(IntegerType()))
    def routes(vector: pd.Series) -> pd.Series:
        return pd.Series(list(_routes(matrix(vector), scale, weights).astype(np.int32)))

    known = written(without_spare_copies(rows, k).withColumn("part", routes("vector")[0]), "indexed_vectors")
    asked = rows.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.lit(float("-inf")).alias("floor"),
        F.explode(F.slice(routes("vector"), 1, visited)).alias("part"))

    def index(ids: np.ndarray, points: np.ndarray) -> Search:
        length = (points ** 2).sum(axis=1)

        def search(own: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> pd.DataFrame:
            out = []
            for query_id, query in zip(own, queries):
                rough = length - 2 * points @ query + query @ query
                reach = np.partition(rough, k)[k] if len(rough) > k + 1 else np.inf
                near = np.flatnonzero((rough <= reach + 1e-9 * (reach + length.max())) & (ids != query_id))
                exact = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
            return pd.concat(out)
        return search

    return best_of(search_parts(known, asked, index, schema, PART_ROWS), k, F.asc("score"))
