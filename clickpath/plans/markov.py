"""Removal effects of an absorbing first-order Markov chain over channel states.

The transition table has one row per (source state, target state) pair, so
its size is bounded by the square of the number of states (the five
channels, a no-channel state, start, conversion and null), whatever the data
volume. Only that aggregated table reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

START, CONV, NULL, NONE = "(start)", "(conversion)", "(null)", "(none)"


def conversion_probability(states: list[str], p: np.ndarray, removed: str | None = None) -> float:
    """P(reach conversion from start); a removed state sends its mass to null."""
    idx = {s: i for i, s in enumerate(states)}
    q = p.copy()
    if removed is not None:
        r = idx[removed]
        q[r, :] = 0.0
        q[r, idx[NULL]] = 1.0
    transient = [i for s, i in idx.items() if s not in (CONV, NULL)]
    a = np.eye(len(transient)) - q[np.ix_(transient, transient)]
    b = q[np.ix_(transient, [idx[CONV]])]
    try:
        x = np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        x = np.linalg.lstsq(a, b, rcond=None)[0]
    return float(x[transient.index(idx[START]), 0])


def removal_effects(spark: SparkSession, counts: DataFrame, revenue: DataFrame) -> DataFrame:
    """(channel_id, removal_effect, credited) from the chain's transition counts and the revenue to share out."""
    rows = counts.collect()
    total_revenue = revenue.collect()[0][0] or 0.0
    states = sorted({r["src"] for r in rows} | {r["dst"] for r in rows} | {START, CONV, NULL})
    idx = {s: i for i, s in enumerate(states)}
    p = np.zeros((len(states), len(states)))
    for r in rows:
        p[idx[r["src"]], idx[r["dst"]]] += r["n"]
    sums = p.sum(axis=1, keepdims=True)
    p = np.divide(p, sums, out=np.zeros_like(p), where=sums > 0)
    for s in (CONV, NULL):
        p[idx[s], :] = 0.0
        p[idx[s], idx[s]] = 1.0
    base = conversion_probability(states, p)
    channels = [s for s in states if s not in (START, CONV, NULL)]
    effects = {}
    for c in channels:
        effects[c] = 0.0 if base <= 0 else max(0.0, 1.0 - conversion_probability(states, p, c) / base)
    norm = sum(effects.values())
    out = [(None if c == NONE else c, effects[c],
            (effects[c] / norm * total_revenue) if norm > 0 else 0.0) for c in channels]
    schema = T.StructType([
        T.StructField("channel_id", T.StringType()),
        T.StructField("removal_effect", T.DoubleType()),
        T.StructField("credited", T.DoubleType()),
    ])
    return spark.createDataFrame(out, schema)
