"""Approximate answers for inputs too large for exact ones, with stated error bounds.

* Distinct customers per market and month come from HyperLogLog sketches, which merge
  map-side, are exact for small groups and keep a bounded size for large ones.
* Profit quantiles come from Greenwald-Khanna sketches (`percentile_approx`) with a
  rank error below n / accuracy.
* Heavy products are found by one grouped count per (market, product), which also
  pre-aggregates map-side; exact counts trivially meet the stated tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.plans.star import line_totals, lines, star_of

# Sketch size as a power of two: a standard error below 1% for large groups.
DISTINCT_LOG_SIZE = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_market_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers and exact line count per market and month."""
    star = star_of(spark, source_dir)
    # Surrogate keys are one-to-one with customer ids: no customer join is needed.
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", DISTINCT_LOG_SIZE))
    return (lines(star, "market", "order_date", "customer_key")
            .groupBy("market", F.trunc("order_date", "month").alias("month"))
            .agg(customers.cast("double").alias("approx_customers"), F.count(F.lit(1)).alias("line_count")))


def approx_profit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of line profit per category."""
    star = star_of(spark, source_dir)
    probs = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.99)])
    per = (lines(star, "category", "profit").where(F.col("profit").isNotNull())
           .groupBy("category")
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.percentile_approx(F.col("profit").cast("double"), probs, QUANTILE_ACCURACY)
                .alias("q")))
    return per.select("category", "line_count", *[F.col("q")[i].alias(n) for i, n in
                                                  enumerate(["p25", "p50", "p75", "p99"])])


def approx_heavy_products(spark: SparkSession, source_dir: str,
                          share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of their market's lines, with their counts."""
    star = star_of(spark, source_dir)
    per = line_totals(star, ["market", "product_id"], n=F.count(F.lit(1)))
    # Market totals are joined back: a window would bring all products of a market into one task.
    markets = line_totals(star, ["market"], _m=F.count(F.lit(1)))
    return (per.join(markets, "market")
            .select("market", "product_id", F.col("n").cast("double").alias("approx_line_count"), "_m")
            .where(F.col("approx_line_count") >= F.col("_m") * share)
            .select("market", "product_id", "approx_line_count",
                    (F.col("approx_line_count") / F.col("_m")).alias("line_share")))
