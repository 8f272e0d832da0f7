"""Approximate reports: sketches with bounded error and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.draws import keyed_hash
from clickpath.plans.common import all_sessions, attributed, clean

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.25, 0.5, 0.75, 0.95]


def approx_distinct_users_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users among each channel's sessions (HLL sketch per channel)."""
    s = all_sessions(spark, data_dir).where(F.col("channel_id").isNotNull())
    return s.groupBy("channel_id").agg(F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day of event time."""
    ev = clean(spark, data_dir)
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users"))


def approx_cost_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of attributed costs per channel."""
    a = attributed(spark, data_dir).where(F.col("billing_cost").isNotNull())
    g = a.groupBy("channel_id").agg(
        F.percentile_approx("billing_cost", QUANTILES, QUANTILE_ACCURACY).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("qs").alias("cost"))
    return g.select("channel_id", F.inline(pairs)).select(
        "channel_id", F.col("q").cast("double").alias("q"), F.col("cost").cast("decimal(12,2)").alias("cost"))


def approx_heavy_campaigns(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Campaigns holding at least ``share`` of all campaign sessions.

    One pass of partially aggregated per-campaign counts: each task keeps one
    counter per campaign it sees, so the exchange carries at most
    tasks x campaigns rows and the counts are exact.
    """
    s = all_sessions(spark, data_dir).where(F.col("campaign_id").isNotNull())
    per = s.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("sessions"))
    total = per.select(F.sum("sessions")).scalar()
    return per.where(F.col("sessions") >= F.lit(share) * total)


def sample_sessions_by_channel(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 0) -> DataFrame:
    """Bernoulli sample of sessions, independent per session, same seed same sample.

    The draw is a hash of (seed, session id), so the sample does not depend on
    partitioning or task retries; every channel stratum is sampled at the same
    rate without any per-channel shuffle.
    """
    s = all_sessions(spark, data_dir)
    u = keyed_hash(seed, "sample", "session_id").cast("double") / F.lit(float(16 ** 15))
    return s.where(u < F.lit(fraction))
