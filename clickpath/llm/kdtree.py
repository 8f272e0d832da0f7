"""Exact search for the highest inner products with KD-trees.

Median splits of a bounded sample cut space into regions, and every vector goes to
its region's shard (several shards of about ``SHARD_ROWS`` where a region holds more).
Each shard builds a KD-tree: median splits along the widest side, and for every node the
tight box around its vectors. For a query q, no vector in a box scores above the sum
over all dimensions of q times the box side that suits it. Best-first traversal opens
the node with the highest bound until that falls below the k-th best score found.

A query first searches the tree of the sample. Its k-th score there is propagated: only
regions whose own box can reach it get the query, and it prunes their trees from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import written
from clickpath.llm.vectors import Search, best_of, matrix, one_per_id, search_parts, usable, without_spare_copies

SHARD_ROWS = 8192
LEAF_ROWS = 256
MOST_REGIONS = 256
SAMPLE_ROWS = 4096


class KDTree:
    """Median splits of ``points``; node i has the children 2i+1 and 2i+2."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.leaves = points, {}
        boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            low, high = points[rows].min(axis=0), points[rows].max(axis=0)
            boxes[node] = low, high
            if len(rows) <= leaf_rows or not (high > low).any():
                self.leaves[node] = rows
                continue
            order = np.argpartition(points[rows, (high - low).argmax()], len(rows) // 2)
            todo += [(2 * node + 1, rows[order[:len(rows) // 2]]), (2 * node + 2, rows[order[len(rows) // 2:]])]
        self.nodes = {node: i for i, node in enumerate(boxes)}
        self.low, self.high = (np.array([b[side] for b in boxes.values()]) for side in (0, 1))

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int,
               floor: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows and scores of the ``k`` best that reach its ``floor``; ties to smaller ids.

        The query's own id is never a result.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for query, me, least, bound in zip(queries, own, floor, bounds):
            rows, scores = np.empty(0, np.int64), np.empty(0)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= least:
                node = heapq.heappop(heap)[1]
                if node not in self.leaves:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(heap, (-bound[self.nodes[child]], child))
                    continue
                near = self.leaves[node]
                answer = self.points[near] @ query
                good = (answer >= least) & (ids[near] != me)
                rows, scores = np.append(rows, near[good]), np.append(scores, answer[good])
                if len(rows) >= k:
                    best = np.lexsort((ids[rows], -scores))[:k]
                    rows, scores = rows[best], scores[best]
                    least = max(least, scores[-1])
            found.append((rows, scores))
        return found


def median_splits(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The side and place of each split of a full tree; node i has the children 2i+1 and 2i+2."""
    nodes, sides, middles = [np.arange(len(points))], [], []
    for node in range(2 ** depth - 1):
        part = points[nodes[node]]
        side = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
        middle = float(np.median(part[:, side])) if len(part) else 0.0
        below = part[:, side] < middle
        sides.append(side)
        middles.append(middle)
        nodes += [nodes[node][below], nodes[node][~below]]
    return np.array(sides, dtype=int), np.array(middles)


def region_of(points: np.ndarray, splits: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf of the split tree, numbered from 0, that each point falls in."""
    (sides, middles), at, row = splits, np.zeros(len(points), dtype=int), np.arange(len(points))
    for _ in range(len(sides).bit_length()):
        at = 2 * at + 1 + (points[row, sides[at]] >= middles[at])
    return at - len(sides)


def top_products(vectors: DataFrame, k: int = 5, every: int = 50, vec_id: str = "vec_id",
                 embedding: str = "embedding", shard_rows: int = SHARD_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Components count as ``floor(256 * x)``, so scores are exact integers. Queries
    are the rows whose id is divisible by ``every``; candidates are all rows with
    another id, ties going to smaller ids, and all of them if fewer than ``k``.
    Rows with a null id, or a vector that is null, empty or not finite throughout, take
    no part; vectors must be equally long. Repeated rows count once; of different
    vectors under one id, the smallest counts. ``sample_rows`` bounds what places
    the splits and the first k-th scores; results do not depend on it.
    """
    whole = F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    rows = written(one_per_id(usable(vectors, vec_id, embedding, nonzero=False).select("vec_id", whole.alias("vector"))),
                   "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    schema = "query_id long, vec_id long, score long"
    if sample.empty:
        return best_of(vectors.sparkSession.createDataFrame([], schema), k, F.desc("score"))
    points, sample_ids = matrix(sample["vector"]), sample["vec_id"].to_numpy()
    shards = min(MOST_REGIONS, -(-rows.count() // shard_rows))
    splits, nearby = median_splits(points, (shards - 1).bit_length()), KDTree(points)

    @F.pandas_udf("int")
    def region(vector: pd.Series) -> pd.Series:
        return pd.Series(region_of(matrix(vector), splits))

    known = written(without_spare_copies(rows, k).withColumn("part", region("vector")), "regions")
    # A row for each region and dimension.
    sides = (known.select("part", F.posexplode("vector").alias("side", "x")).groupBy("part", "side")
             .agg(F.min("x").alias("low"), F.max("x").alias("high")).toPandas())
    low, high = (sides.pivot(index="part", columns="side", values=name) for name in ("low", "high"))
    regions, low, high = low.index.to_numpy(), low.to_numpy(), high.to_numpy()

    @F.pandas_udf("floor double, parts array<int>")
    def routes(query_id: pd.Series, query: pd.Series) -> pd.DataFrame:
        queries, own = matrix(query), query_id.to_numpy()
        found = nearby.search(queries, own, sample_ids, k, np.full(len(own), -np.inf))
        floor = np.array([scores[-1] if len(scores) == k else -np.inf for _, scores in found])
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        return pd.DataFrame({"floor": floor, "parts": [regions[b >= f] for b, f in zip(bounds, floor)]})

    asked = (rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
             .withColumn("route", routes("query_id", "query"))
             .select("query_id", "query", "route.floor", F.explode("route.parts").alias("part")))

    def index(ids: np.ndarray, points: np.ndarray) -> Search:
        tree = KDTree(points)

        def search(own: np.ndarray, queries: np.ndarray, floor: np.ndarray) -> pd.DataFrame:
            found = tree.search(queries, own, ids, k, floor)
            return pd.DataFrame({"query_id": np.repeat(own, [len(r) for r, _ in found]),
                                 "vec_id": ids[np.concatenate([r for r, _ in found])],
                                 "score": np.concatenate([s for _, s in found]).astype(np.int64)})
        return search

    return best_of(search_parts(known, asked, index, schema, shard_rows), k, F.desc("score"))
