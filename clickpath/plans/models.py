"""Model-based jobs: confirmation scoring, session clustering, revenue forecast.

Training and scoring run as Spark ML pipelines (distributed fitting, JVM-side
feature transformers); the forecast is ordinary least squares expressed as
grouped sums, so no per-group data reaches Python.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.times import seconds_between
from clickpath.operators.sessions import distinct_purchases
from clickpath.plans.common import attributed, purchases, session_steps

# Bucket edges on log10(cost + 1), a quarter decade apart: costs are spread over
# several decades and confirmation rates change in steps along them.
LOG_COST_SPLITS = [-math.inf] + [q / 4 for q in range(0, 21)] + [math.inf]


def _confirmation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = distinct_purchases(purchases(spark, data_dir)).where(
        F.col("billing_cost").isNotNull() & F.col("is_confirmed").isNotNull())
    ch = attributed(spark, data_dir).select("purchase_id", "channel_id")
    return p.join(ch, "purchase_id", "left").select(
        "purchase_id",
        F.log10(F.col("billing_cost").cast("double") + 1).alias("log_cost"),
        F.hour("purchase_time").cast("double").alias("hour"),
        F.coalesce(F.col("channel_id"), F.lit("(none)")).alias("channel"),
        F.col("is_confirmed").cast("double").alias("label"),
        F.lower(F.substring(F.col("purchase_id"), -1, 1)).alias("last_digit"),
    )


def confirmation_pipeline() -> Pipeline:
    return Pipeline(stages=[
        Bucketizer(splits=LOG_COST_SPLITS, inputCol="log_cost", outputCol="cost_bin"),
        StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["cost_bin", "hour", "channel_ix"], outputCols=["cost_v", "hour_v", "channel_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["cost_v", "hour_v", "channel_v", "log_cost"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])


def predict_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of confirmation for purchases whose id ends in c-f, trained on those ending 0-b."""
    f = _confirmation_features(spark, data_dir)
    train = f.where(F.col("last_digit").isin(list("0123456789ab")))
    test = f.where(F.col("last_digit").isin(list("cdef")))
    model = confirmation_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select("purchase_id", vector_to_array("probability")[1].alias("score"))


STEP_FEATURES = [("open_to_search", "open_t", "search_t"), ("search_to_view", "search_t", "view_t"),
                 ("view_to_purchase", "view_t", "purchase_t"), ("purchase_to_close", "purchase_t", "close_t")]


def session_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 0) -> DataFrame:
    """Purchase sessions grouped by the seconds spent between funnel steps (k-means).

    A step without both its times has null seconds; for the clustering it counts as
    0 seconds and sets a feature of its own.
    """
    s = session_steps(spark, data_dir).where(F.col("purchase_t").isNotNull())
    feats = s.select("session_id", "user_id", "channel_id",
                     *[seconds_between(a, b).cast("double").alias(n) for n, a, b in STEP_FEATURES])
    names = [n for n, _, _ in STEP_FEATURES]
    filled = feats.select("*", *[F.coalesce(F.col(n), F.lit(0.0)).alias(f"{n}_filled") for n in names],
                          *[F.col(n).isNull().cast("double").alias(f"{n}_missing") for n in names])
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"{n}_{x}" for n in names for x in ("filled", "missing")], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipe.fit(filled)
    out = model.transform(filled)
    return out.select("session_id", "user_id", "channel_id", F.col("cluster").cast("int"),
                      *[F.col(n).cast("bigint").alias(f"{n}_seconds") for n in names])


def forecast_daily_revenue(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Confirmed revenue per channel for the ``horizon`` days after the data ends.

    Each channel's daily revenue (days without revenue count as 0) is fitted
    with a least-squares line plus a day-of-week offset; the fit is a handful
    of grouped sums per channel.
    """
    none = "(none)"
    a = attributed(spark, data_dir).where(F.col("is_confirmed") & F.col("billing_cost").isNotNull())
    daily = a.groupBy(F.coalesce(F.col("channel_id"), F.lit(none)).alias("ch"),
                      F.to_date("purchase_time").alias("day")).agg(
        F.sum(F.col("billing_cost").cast("double")).alias("revenue"))
    d0 = daily.select(F.min("day")).scalar()
    d1 = daily.select(F.max("day")).scalar()
    # One row per channel and calendar day: bounded by the date range, not the data volume.
    cal = daily.select("ch").distinct().select("ch", F.explode(F.sequence(d0, d1)).alias("day"))
    full = cal.join(daily, ["ch", "day"], "left").fillna(0.0, ["revenue"]).withColumn(
        "x", F.datediff("day", d0).cast("double"))
    fit = full.groupBy("ch").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("revenue").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("revenue")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")).select("ch", "slope", "intercept")
    resid = full.join(fit, "ch").withColumn("r", F.col("revenue") - (F.col("intercept") + F.col("slope") * F.col("x")))
    weekly = resid.groupBy("ch", F.dayofweek("day").alias("dow")).agg(F.avg("r").alias("dow_offset"))
    ahead = fit.select("ch", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("day", F.date_add(d1, F.col("h"))).withColumn(
        "x", F.datediff("day", d0).cast("double")).withColumn("dow", F.dayofweek("day"))
    out = ahead.join(weekly, ["ch", "dow"], "left")
    return out.select(
        F.when(F.col("ch") != none, F.col("ch")).alias("channel_id"), "day",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("x")
                   + F.coalesce(F.col("dow_offset"), F.lit(0.0))).alias("forecast_revenue"))
