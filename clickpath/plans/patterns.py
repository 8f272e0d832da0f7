"""Patterns in app traffic: common orders of steps, and hours at which a channel's traffic changed its level."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.times import hour_start
from clickpath.plans.common import all_sessions, clean, sessionized
from clickpath.plans.oracle_sql import with_clean, with_sessions
from clickpath.schemas import FUNNEL

LONGEST = len(FUNNEL)


def held_orders(batches: Iterable[pa.RecordBatch], longest: int, most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """(pattern, sessions) from (session_id, event_type), where each session's steps follow each other in order.

    A session's state is the set of patterns it holds so far. What a step adds to a
    state is worked out once, then looked up; so steps are never paired up or
    gathered, however long a session is. After a session that leaves more than
    ``most`` patterns in the known states, their counts are given out and the states forgotten.
    """
    states, ended, size = {}, Counter(), 0
    session = state = None

    def known(patterns: frozenset) -> tuple[frozenset, dict]:
        nonlocal size
        if patterns not in states:
            states[patterns] = (patterns, {})
            size += len(patterns)
        return states[patterns]

    def counts() -> pa.RecordBatch:
        total = Counter()
        for patterns, n in ended.items():
            total.update({" > ".join(p): n for p in patterns if len(p) > 1})
        return pa.RecordBatch.from_pydict({"pattern": pa.array(total.keys(), pa.string()), "sessions": pa.array(total.values(), pa.int64())})

    for batch in batches:
        for this, step in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if state is None or this != session:
                if state is not None:
                    ended[state[0]] += 1
                if size > most:
                    yield counts()
                    states, ended, size = {}, Counter(), 0
                session, state = this, known(frozenset([()]))
            if step not in state[1]:
                state[1][step] = known(state[0] | {(*p, step) for p in state[0] if len(p) < longest})
            state = state[1][step]
    if state is not None:
        ended[state[0]] += 1
    yield counts()


def frequent_orders(steps: DataFrame, sessions: int, min_share: float, longest: int = LONGEST) -> DataFrame:
    """(pattern, sessions, share): orders of two to ``longest`` steps that many sessions hold.

    ``steps`` has session_id, event_type and ``place``, which orders a session's
    steps. They are shuffled once; of the patterns only counts leave a task.
    """
    in_order = steps.repartition("session_id").sortWithinPartitions("session_id", "place").select("session_id", "event_type")
    held = in_order.mapInArrow(lambda batches: held_orders(batches, longest), "pattern string, sessions bigint")
    return held.groupBy("pattern").agg(F.sum("sessions").alias("sessions")).withColumn(
        "share", F.col("sessions") / F.lit(sessions)).where(F.col("share") >= min_share)


def frequent_event_orders(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """The orders of steps that at least ``min_share`` of all app sessions share."""
    # Steps of equal time and rank are of one type, so that their order makes no difference.
    steps = sessionized(spark, data_dir).select("session_id", "event_type", F.struct("event_time", "rank").alias("place"))
    return frequent_orders(steps, all_sessions(spark, data_dir).count(), min_share)


def level_changes(values: np.ndarray, penalty: float) -> list[int]:
    """Where the runs of the cheapest division of ``values`` begin, the first at 0.

    A division costs the squared distances of values from their run's mean, plus
    ``penalty`` for each run after the first. Dynamic programming over the last
    run's beginning; one is given up for good once a division that ends its run
    here is no dearer (Killick et al., "Optimal Detection of Changepoints with a Linear
    Computational Cost", 2012), so long series take little more than linear time.
    """
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values.astype(np.float64) ** 2))
    best, came_from = np.zeros(len(values) + 1), np.zeros(len(values) + 1, np.int64)
    best[0], starts = -penalty, np.array([0])
    for end in range(1, len(values) + 1):
        cost = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        at = int(cost.argmin())
        best[end], came_from[end] = cost[at] + penalty, starts[at]
        starts = np.append(starts[cost < best[end]], end)
    runs, end = [], len(values)
    while end:
        end = int(came_from[end])
        runs.append(end)
    return runs[::-1]


def traffic_levels(hours: DataFrame, penalty: float | None = None) -> DataFrame:
    """(channel_id, run_start, hours, opens, opens_per_hour) from (channel_id, hour, opens).

    The division needs a channel's hours in order, which are as many as the time
    range has, whatever the traffic. Hours without a row count 0.
    """
    first, last = (hours.select(end("hour")).scalar() for end in (F.min, F.max))

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        first = series["first"].iloc[0]
        opens = np.zeros(int((series["last"].iloc[0] - first) / pd.Timedelta(hours=1)) + 1, np.int64)
        opens[((series["hour"] - first) / pd.Timedelta(hours=1)).astype(int)] = series["opens"]
        each = 3 * opens.mean() * math.log(len(opens)) if penalty is None else penalty
        starts = np.array(level_changes(opens, each))
        sizes, totals = np.diff(np.append(starts, len(opens))), np.add.reduceat(opens, starts)
        return pd.DataFrame({"channel_id": series["channel_id"].iloc[0], "run_start": first + pd.to_timedelta(starts, unit="h"),
                             "hours": sizes, "opens": totals, "opens_per_hour": totals / sizes})

    return hours.withColumn("first", first).withColumn("last", last).groupBy("channel_id").applyInPandas(
        runs, "channel_id string, run_start timestamp_ntz, hours bigint, opens bigint, opens_per_hour double")


def traffic_break_points(spark: SparkSession, data_dir: str, penalty: float | None = None) -> DataFrame:
    """Each channel's traffic as runs of hours with a steady number of app opens.

    Where one run ends and the next begins, the traffic changed its level: an
    outage, or the start of a campaign. ``penalty`` is what a further run must save;
    by default three times the mean opens an hour times the logarithm of the hours.
    """
    opens = clean(spark, data_dir).where("event_type = 'app_open' and channel_id is not null")
    return traffic_levels(opens.groupBy("channel_id", hour_start(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("opens")), penalty)


# ------------------------------------------------------------ checks (SQL) ----

FREQUENT_EVENT_ORDERS_SQL = with_sessions("""
, o AS (SELECT session_id, event_type AS t, row_number() OVER (PARTITION BY session_id ORDER BY event_time, rank, event_id) AS i
        FROM sev),
p2 AS (SELECT DISTINCT a.session_id, a.t || ' > ' || b.t AS pattern, b.i FROM o a JOIN o b ON a.session_id = b.session_id AND a.i < b.i),
p3 AS (SELECT DISTINCT a.session_id, pattern || ' > ' || b.t AS pattern, b.i FROM p2 a JOIN o b ON a.session_id = b.session_id AND a.i < b.i),
p4 AS (SELECT DISTINCT a.session_id, pattern || ' > ' || b.t AS pattern, b.i FROM p3 a JOIN o b ON a.session_id = b.session_id AND a.i < b.i),
p5 AS (SELECT DISTINCT a.session_id, pattern || ' > ' || b.t AS pattern, b.i FROM p4 a JOIN o b ON a.session_id = b.session_id AND a.i < b.i)
SELECT pattern, count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT session_id) / (SELECT count(*) FROM sessions) AS share
FROM (SELECT * FROM p2 UNION ALL SELECT * FROM p3 UNION ALL SELECT * FROM p4 UNION ALL SELECT * FROM p5)
GROUP BY pattern HAVING share >= 0.01""")

# Every channel's opens and hours, which its runs add up to.
CHANNEL_TRAFFIC_SQL = with_clean(""", h AS (SELECT channel_id, date_trunc('hour', event_time) AS hour FROM clean
          WHERE event_type = 'app_open' AND channel_id IS NOT NULL)
SELECT channel_id, count(*)::BIGINT AS opens,
       ((SELECT epoch(max(hour) - min(hour)) FROM h) / 3600 + 1)::BIGINT AS hours FROM h GROUP BY channel_id""")
