"""Whitened vectors: uncorrelated components of variance one along the directions of most variance.

The eigenvalues of the covariance are found by spectrum slicing. For a shift s,
the number of negative pivots in the factorisation L D L' of the covariance
minus s is the number of eigenvalues below s (Sylvester's law of inertia). Halving
intervals by such counts isolates each leading eigenvalue. Rayleigh quotient
iteration from inside its interval then converges cubically to the eigenvalue and
its vector, and counts just above and below certify that it has the expected
number. Eigenvalues too close to be told apart share a slice, and their vectors
are made orthogonal to each other.

The covariance is one pass over the distinct vectors; only sums over dimensions
and pairs of dimensions reach the process that plans the job, however many
vectors there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import written
from clickpath.llm.vectors import matrix

COMPONENTS = 16
_CLOSE = 1e-11  # eigenvalues nearer than this share of the largest are one slice


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``a``.

    Counting on it is as exact as the shifts, without any exchange of pivots.
    """
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += math.copysign(np.linalg.norm(x), x[0])
        if length := np.linalg.norm(x):
            x /= length
            a[k + 1:] -= 2 * np.outer(x, x @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_below(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues below ``shift``: negative pivots of L D L' for the shifted matrix."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot, before = 0, 1.0, 0.0
    for entry, off in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = entry - shift - off * off / pivot
        if abs(pivot) < least + 1e-300:
            pivot = -least - 1e-300
        count += pivot < 0
    return count


def leading_eigenvectors(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of the symmetric ``a``, falling, and their unit vectors as columns.

    Eigenvalues that are zero within rounding are left out.
    """
    n = len(a)
    diagonal, beside = tridiagonal(a)
    edges = np.abs(np.concatenate([beside, [0]])) + np.abs(np.concatenate([[0], beside]))
    top = float((diagonal + edges).max(initial=0)) * (1 + 1e-12)
    above = lambda shift: n - count_below(diagonal, beside, shift)
    least = top * n * 1e-14
    most = min(most, above(least)) if top > 0 else 0
    draw, values, vectors = np.random.default_rng(0), [], np.zeros((n, 0))
    while len(values) < most:
        found = len(values)
        low, high = least, top
        # Narrow the slice that holds the next eigenvalue until it holds no other.
        while (inside := above(low)) != found + 1 and high - low > _CLOSE * top:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > found else (low, middle)
        for _ in range(6):  # a few more halvings: start the iteration near the eigenvalue
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > found else (low, middle)
        for _ in range(max(1, min(inside, most) - found)):
            value, vector = _refined(a, (low + high) / 2, low, high, vectors, draw.normal(size=n), top)
            values.append(value)
            vectors = np.column_stack([vectors, vector])
        margin = 2 * _CLOSE * top
        if above(values[-1] + margin) > found or above(values[-1] - margin) < len(values):
            raise ArithmeticError("an eigenvalue does not have the number it was sliced for")
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], vectors[:, order]


def _refined(a: np.ndarray, shift: float, low: float, high: float, known: np.ndarray, start: np.ndarray,
             top: float) -> tuple[float, np.ndarray]:
    """The eigenvalue between ``low`` and ``high`` and its vector, orthogonal to the ``known`` ones."""
    unit = np.eye(len(a))
    vector = start
    for step in range(30):
        vector = vector - known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ a @ vector)
        if step > 1 and np.linalg.norm(a @ vector - value * vector) <= 1e-14 * top:
            break
        if step > 1 and low <= value <= high:
            shift = value  # the Rayleigh quotient, as long as it stays in the slice
        try:
            vector = np.linalg.solve(a - shift * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(a - (shift + 1e-15 * top) * unit, vector)
    return value, vector


def steps_of(vector: Column, scale: int, offset: int) -> Column:
    """Each component as the whole number ``floor(scale * c) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS,
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    Vectors are rounded down to steps of 1/``scale`` first. Means and the
    covariance come from the ``n`` distinct ones, so copies weigh nothing. Up to
    ``components`` components are numbered from 1 by falling variance; those
    without variance are left out, and so a table whose vectors are all equal
    has no result. ``deviation`` is the row's squared distance from the mean,
    times n squared, as an exact whole number; one that does not fit a long is an error.
    ``explained`` is the component's share of all variance, and ``identity_error`` how far
    the covariance of the whitened vectors is from the identity at most.

    Rows whose vector is null, empty or holds a null, NaN or infinite component
    are left out; vectors must be equally long. Repeated rows are returned as often
    as they occur, also those with a null id; other columns are ignored.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != math.inf))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector")).where(
        (F.size("vector") > 0) & finite).select("vec_id", steps_of(F.col("vector"), scale, offset).alias("x"))
    rows = written(rows, "vector_steps")
    fit = written(rows.select("x").distinct(), "distinct_steps")
    sums = [r.s for r in fit.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c").alias("s")).orderBy("i").collect()]
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not sums:
        return vectors.sparkSession.createDataFrame([], schema)
    n, size = fit.count(), len(sums)
    mean = np.array(sums, dtype=np.float64) / n

    def products(parts):
        """The sums of products of centred components over a task's vectors."""
        total = np.zeros((size, size))
        for part in parts:
            centred = matrix(part["x"]) - mean
            total += centred.T @ centred
        yield pd.DataFrame({"i": np.arange(size), "products": list(total)})

    added = fit.mapInPandas(products, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "p"))
    cells = added.groupBy("i", "j").agg(F.sum("p").alias("p")).collect()  # a row for each pair of dimensions
    covariance = np.zeros((size, size))
    for cell in cells:
        covariance[cell.i, cell.j] = cell.p / n
    values, directions = leading_eigenvectors((covariance + covariance.T) / 2, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    axes = directions / np.sqrt(values)
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max())
    explained = (values / np.trace(covariance)).tolist()

    def project(parts):
        for part in parts:
            yield pd.DataFrame({"vec_id": part["vec_id"], "deviation": part["deviation"],
                                "whitened": list((matrix(part["x"]) - mean) @ axes)})

    total = F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums])
    apart = F.zip_with("x", total, lambda c, s: (c * n - s).cast("decimal(18,0)"))
    squared = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda acc, d: (acc + d * d).cast("decimal(38,0)"))
    done = rows.withColumn("deviation", squared.cast("long")).mapInPandas(
        project, "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(e) for e in explained])
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
