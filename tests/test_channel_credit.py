"""Revenue shared over channels by their worth in all channel sets."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from clickpath.plans import coalitions
from clickpath.plans.attribution import attribute_purchases
from compare import assert_same

SESSIONS = "session_id string, user_id string, start_time timestamp, channel_id string, revenue double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_and_adds_up(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    credit = coalitions.shapley_channel_attribution(spark, data_dir)
    assert_same(credit, data_dir, coalitions.SHAPLEY_CHANNEL_ATTRIBUTION_SQL)
    revenue = attribute_purchases(spark, data_dir).where("is_confirmed").agg(F.sum("billing_cost").cast("double")).scalar()
    total = credit.agg(F.sum("credited").alias("credited"), F.sum("share").alias("share"))
    assert total.select((F.abs(F.col("credited") - revenue) < 0.01) & (F.abs(F.col("share") - 1) < 1e-9)).first()[0]


def test_equals_all_orders_of_joining(spark):
    # Users' sessions in order: a channel, and the revenue if the session converts.
    users = {"u1": [("a", None), ("b", 30.0), ("a", 10.0)], "u2": [("b", None)], "u3": [("a", None), ("b", None), ("a", None)],
             "u4": [(None, 5.0)], "u5": [("a", None), (None, 8.0), ("b", None), ("b", 0.0)]}
    paths = [("ab", 30), ("a", 10), ("b", 0), ("ab", 0), ("-", 5), ("a-", 8), ("b", 0)]
    start = datetime(2024, 1, 1)
    rows = [(f"{u}-{i}", u, start + timedelta(hours=i), c, r) for u, steps in users.items() for i, (c, r) in enumerate(steps)]

    def worth(members):
        inside = [r for touched, r in paths if set(touched) <= set(members)]
        return sum(inside) / len(inside) if inside else 0.0

    orders = list(permutations("ab-"))
    want = {c: len(paths) * sum(worth(o[:o.index(c) + 1]) - worth(o[:o.index(c)]) for o in orders) / len(orders) for c in "ab-"}
    found = coalitions.path_channels(spark.createDataFrame(rows, SESSIONS), ["a", "b", "unused"])
    got = {r.channel_id or "-": r for r in coalitions.shapley_credit(found, ["a", "b", "unused"]).collect()}
    assert {c: r.credited for c, r in got.items()} == pytest.approx(want)
    assert {c: r.paths for c, r in got.items()} == {"a": 4, "b": 4, "-": 2}
    assert sum(want.values()) == pytest.approx(53)


def test_no_sessions_give_no_credit(spark):
    found = coalitions.path_channels(spark.createDataFrame([], SESSIONS), ["a"])
    assert coalitions.shapley_credit(found, ["a"]).count() == 0
