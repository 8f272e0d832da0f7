"""Purchase amounts kept as one small sketch per day, from which any range of days is answered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.sessions import distinct_purchases
from clickpath.plans import store
from clickpath.plans.approx import QUANTILES
from clickpath.plans.common import purchases
from clickpath.sources.tables import table_path

# Size parameter of the KLL sketches: ranks are off by less than half a percent of the amounts, merged or not.
SKETCH_SIZE = 800


def daily_sketches(bought: DataFrame) -> DataFrame:
    """(day, purchases, sketch) of purchases with a time and an amount; a day's sketch has a few kilobytes at any size."""
    return bought.where(F.col("purchase_time").isNotNull() & F.col("billing_cost").isNotNull()).groupBy(
        F.to_date("purchase_time").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.kll_sketch_agg_double(F.col("billing_cost").cast("double"), SKETCH_SIZE).alias("sketch"))


def stored_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sketches of the purchase table, written once per input."""
    return store.materialized(spark, "daily_cost_sketches", [table_path(data_dir, "user_purchases")],
                              lambda: daily_sketches(distinct_purchases(purchases(spark, data_dir))))


def _quantiles(merged: DataFrame, keys: list[str], quantiles: list[float]) -> DataFrame:
    def cost(q: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(q)).cast("decimal(12,2)")

    rows = F.array(*[F.struct(F.lit(q).alias("q"), cost(q).alias("cost")) for q in quantiles])
    return merged.where("purchases > 0").select(*keys, "purchases", F.inline(rows))


def _merged() -> list[Column]:
    return [F.sum("purchases").alias("purchases"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")]


def cost_quantiles_between(sketches: DataFrame, first: date, last: date, quantiles: list[float] = QUANTILES) -> DataFrame:
    """(purchases, q, cost) over the days from ``first`` to ``last``, both included; no row without purchases."""
    return _quantiles(sketches.where(F.col("day").between(first, last)).agg(*_merged()), [], quantiles)


def cost_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of purchase amounts for each day, week, month and all time.

    Every period is merged from the stored daily sketches; purchases are read once.
    """
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("date").alias("first_day")) for name, start in [
        ("day", F.col("day")), ("week", F.date_trunc("week", "day")), ("month", F.date_trunc("month", "day")),
        ("all", F.lit(None))]])
    per_period = stored_sketches(spark, data_dir).select("purchases", "sketch", F.inline(periods))
    return _quantiles(per_period.groupBy("period", "first_day").agg(*_merged()), ["period", "first_day"], QUANTILES)
