"""Amounts of any range of days from daily sketches, against the exact ranks."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from clickpath.operators.sessions import distinct_purchases
from clickpath.plans import cost_sketches
from clickpath.plans.common import purchases


def _close(cost, q, values):
    n = len(values)
    return cost in values and bisect_left(values, cost) - 1 <= (q + 0.01) * n and bisect_right(values, cost) + 1 >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_have_close_ranks(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = distinct_purchases(purchases(spark, data_dir)).where("billing_cost is not null").select(
        F.to_date("purchase_time").alias("day"), "billing_cost").collect()
    starts = {"day": lambda d: d, "week": lambda d: d - timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1),
              "all": lambda d: None}
    exact: dict = {}
    for r in rows:
        for period, start in starts.items():
            exact.setdefault((period, start(r.day)), []).append(r.billing_cost)
    got = cost_sketches.cost_quantiles_by_period(spark, data_dir).collect()
    assert len(got) == len(exact) * len(cost_sketches.QUANTILES)
    exact = {key: sorted(values) for key, values in exact.items()}
    for r in got:
        values = exact[r.period, r.first_day]
        assert r.purchases == len(values) and _close(r.cost, r.q, values), r


def test_any_range_of_days(spark):
    bought = spark.range(60000).selectExpr("timestamp_seconds(id % 10 * 86400) AS purchase_time",
                                           "CAST(id / 10 + id % 10 AS decimal(12,2)) AS billing_cost")
    odd = spark.sql("SELECT CAST(NULL AS timestamp) AS purchase_time, 1.00BD AS billing_cost "
                    "UNION ALL SELECT timestamp'1970-01-03', NULL")
    sketches = cost_sketches.daily_sketches(bought.unionByName(odd))
    days = [date(1970, 1, d) for d in (3, 6)]
    values = sorted(r[0] for r in bought.where(F.to_date("purchase_time").between(*days)).select("billing_cost").collect())
    got = cost_sketches.cost_quantiles_between(sketches, *days, quantiles=[0.0, 0.1, 0.5, 1.0]).collect()
    assert all(r.purchases == 24000 and _close(r.cost, r.q, values) for r in got) and len(got) == 4
    assert cost_sketches.cost_quantiles_between(sketches, date(1980, 1, 1), date(1980, 2, 1)).count() == 0
