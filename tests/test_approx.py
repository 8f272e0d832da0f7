"""Approximate reports checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clickpath.plans import approx, attribution, reports

FOLDERS = ["sf0.01", "odd"]


def _dir(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_per_channel_within_five_percent(spark, folder):
    d = _dir(folder)
    s = reports.rebuild_sessions(spark, d).where(F.col("channel_id").isNotNull())
    exact = {r.channel_id: r.n for r in s.groupBy("channel_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.channel_id: r.users for r in approx.approx_distinct_users_per_channel(spark, d).collect()}
    assert set(got) == set(exact)
    for ch, n in exact.items():
        assert abs(got[ch] - n) <= 0.05 * n, (ch, got[ch], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cost_quantiles_have_ranks_within_one_percent(spark, folder):
    d = _dir(folder)
    a = attribution.attribute_purchases(spark, d).where(F.col("billing_cost").isNotNull())
    costs: dict = {}
    for r in a.select("channel_id", "billing_cost").collect():
        costs.setdefault(r.channel_id, []).append(r.billing_cost)
    got = approx.approx_cost_quantiles_by_channel(spark, d).collect()
    assert {(r.channel_id, r.q) for r in got} == {(ch, q) for ch in costs for q in approx.QUANTILES}
    for r in got:
        values = costs[r.channel_id]
        n = len(values)
        at_most = sum(v <= r.cost for v in values)
        at_least = sum(v >= r.cost for v in values)
        assert r.cost in values
        assert at_most >= (r.q - 0.01) * n and at_least >= (1 - r.q - 0.01) * n, (r, n, at_most, at_least)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_campaigns_reported_by_share(spark, folder):
    d = _dir(folder)
    s = reports.rebuild_sessions(spark, d).where(F.col("campaign_id").isNotNull())
    exact = {r.campaign_id: r.n for r in s.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    # A low share makes both the must-report and the must-not-report sides non-empty on small tables.
    for share in (0.05, 0.004):
        got = {r.campaign_id: r.sessions for r in approx.approx_heavy_campaigns(spark, d, share).collect()}
        for c, k in exact.items():
            if k >= share * n:
                assert c in got
            if k < 0.8 * share * n:
                assert c not in got
        for c, k in got.items():
            assert abs(k - exact[c]) <= 0.005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_session_sample_is_stratified_and_repeatable(spark, folder):
    d = _dir(folder)
    sessions = reports.rebuild_sessions(spark, d)
    fraction = 0.05
    sample = approx.sample_sessions_by_channel(spark, d, fraction=fraction, seed=7)
    rows = sample.collect()
    assert len({r.session_id for r in rows}) == len(rows)
    assert sample.columns == sessions.columns
    # Sampled rows are session rows, unchanged.
    assert sample.exceptAll(sessions).count() == 0
    sizes = {r.channel_id: r.n for r in sessions.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    picked: dict = {}
    for r in rows:
        picked[r.channel_id] = picked.get(r.channel_id, 0) + 1
    for ch, n in sizes.items():
        slack = 4 * math.sqrt(fraction * (1 - fraction) * n) + 1
        assert abs(picked.get(ch, 0) - fraction * n) <= slack, (ch, picked.get(ch, 0), n)
    again = approx.sample_sessions_by_channel(spark, d, fraction=fraction, seed=7)
    assert sorted(r.session_id for r in again.collect()) == sorted(r.session_id for r in rows)
    other = approx.sample_sessions_by_channel(spark, d, fraction=fraction, seed=8)
    assert sorted(r.session_id for r in other.collect()) != sorted(r.session_id for r in rows)
