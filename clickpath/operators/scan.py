"""Skew-safe running values over a key ordered by time.

A plain ``Window.partitionBy(user)`` puts every row of a user into one task.
The clickstream has a placeholder user holding a large share of all rows, so
that window would make one straggler task that sorts and buffers a fixed
fraction of the whole table. Instead each key is cut into time buckets:

1. rows are hash-partitioned on (key, bucket); the running value inside a
   bucket is an ordinary window over that small partition;
2. a per-(key, bucket) summary (one row per bucket, aggregated map-side from the
   rows before they are shuffled) carries the value across buckets with a window over the key. Its rows per
   key are bounded by the key's time span divided by the bucket width, not by
   the key's row count;
3. the carried value, where there is one, is joined back on (key, bucket), which the rows are
   already partitioned by, so the join and the window share one exchange.

The result equals the single-window answer for any bucket width.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.times import epoch_seconds

# An app session mostly lies in one bucket, and so has one summary row.
DEFAULT_BUCKET_SECONDS = 3600


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` is 'last' (last non-null), 'first' (first non-null), 'min' or 'sum'."""

    name: str
    expr: Column
    kind: str = "last"


def running_by_key(
    df: DataFrame,
    key: list[str],
    ts: str,
    order: list[str],
    values: list[Running],
    inclusive: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    drop_repeats: bool = False,
    where: Column | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Add each running value over rows of the same ``key`` ordered by (ts, *order).

    ``inclusive`` includes the current row; otherwise only earlier rows count.
    ``ts`` must be non-null on rows that pass ``where``. ``drop_repeats``
    removes duplicate rows, which meet in their bucket; ``where`` filters rows first.
    With ``read_once`` as well, the summaries come from the same shuffled rows, so ``df`` is
    computed once and no task aggregates rows of all keys; ``key`` must then be non-null.
    """
    b = "__bucket"
    rows = df if where is None else df.where(where)
    rows = rows.withColumn(b, F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)))
    if read_once:
        # The join asks for these on one side; asked for on both, the two sides share their exchange.
        for c in key:
            rows = rows.where(F.col(c).isNotNull())
    # With their number named, adaptive execution doesn't merge partitions: rows are hashed and sorted
    # more than once in a task, and those of merged partitions would spill.
    parts = rows.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key, b)
    if drop_repeats:
        parts = parts.dropDuplicates()  # equal rows share a bucket: no further exchange
    valued = {f"__v{i}": v.expr for i, v in enumerate(values)}
    # Copies change no first, last or least value, but they do change sums.
    summed = parts if read_once or drop_repeats and any(v.kind == "sum" for v in values) else rows
    summed, parts = summed.withColumns(valued), parts.withColumns(valued)

    ordering = F.struct(*[F.col(c) for c in [ts] + order])
    aggs = []
    for i, v in enumerate(values):
        c = F.col(f"__v{i}")
        if v.kind == "last":
            aggs.append(F.max_by(c, F.when(c.isNotNull(), ordering)).alias(f"__s{i}"))
        elif v.kind == "first":
            aggs.append(F.min_by(c, F.when(c.isNotNull(), ordering)).alias(f"__s{i}"))
        elif v.kind == "min":
            aggs.append(F.min(c).alias(f"__s{i}"))
        else:
            aggs.append(F.sum(c).alias(f"__s{i}"))
    summary = summed.groupBy(*key, b).agg(*aggs)

    before = Window.partitionBy(*key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, v in enumerate(values):
        s = F.col(f"__s{i}")
        if v.kind == "last":
            carried = F.last(s, ignorenulls=True).over(before)
        elif v.kind == "first":
            carried = F.first(s, ignorenulls=True).over(before)
        elif v.kind == "min":
            carried = F.min(s).over(before)
        else:
            carried = F.sum(s).over(before)
        carry_cols.append(carried.alias(f"__c{i}"))
    carry = summary.select(*key, b, *carry_cols).dropna("all", subset=[f"__c{i}" for i in range(len(values))])

    local = Window.partitionBy(*key, b).orderBy(*[F.col(c) for c in [ts] + order]).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    out = parts.join(carry, key + [b], "left")
    for i, v in enumerate(values):
        c, carried = F.col(f"__v{i}"), F.col(f"__c{i}")
        if v.kind == "last":
            res = F.coalesce(F.last(c, ignorenulls=True).over(local), carried)
        elif v.kind == "first":
            res = F.coalesce(carried, F.first(c, ignorenulls=True).over(local))
        elif v.kind == "min":
            res = F.least(carried, F.min(c).over(local))
        else:
            res = F.coalesce(F.sum(c).over(local), F.lit(0)) + F.coalesce(carried, F.lit(0))
        out = out.withColumn(v.name, res)
    drop = [b] + [f"__v{i}" for i in range(len(values))] + [f"__c{i}" for i in range(len(values))]
    return out.drop(*drop)
