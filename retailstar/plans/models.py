"""Learned customer segments, churn propensity and a monthly sales forecast.

Features are per-customer or per-month aggregates of the fact, computed by Spark;
models are Spark ML estimators, which fit by distributed aggregation, so no table
passes through the Python driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.dates import months_between_starts
from retailstar.functions.numeric import as_double, exact_sum
from retailstar.operators.modelling import join_dimension
from retailstar.operators.storage import Star
from retailstar.plans.customers import customer_totals, latest_order_date
from retailstar.plans.star import lines, star_of

SEED = 42


# ---------------------------------------------------------------- k-means RFM segments

def rfm_features(star: Star) -> DataFrame:
    """Recency in days, line count and total sales per customer."""
    latest = latest_order_date(star)
    return customer_totals(star).select(
        "customer_id",
        F.datediff(F.lit(latest), F.col("last_order_date")).alias("recency_days"),
        "line_count", F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"))


def rfm_kmeans_of(star: Star, k: int = 5) -> DataFrame:
    """Customers clustered into `k` groups on standardised recency, frequency and
    monetary value; a learned alternative to the rule-based RFM segments."""
    feats = rfm_features(star)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "line_count", "total_sales"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "line_count", "total_sales",
        F.col("cluster").cast("int").alias("cluster"))


def rfm_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_kmeans_of(star_of(spark, source_dir))


# ---------------------------------------------------------------- churn propensity

FEATURES = ["recency_days", "tenure_days", "line_count", "order_count", "active_months",
            "total_sales", "total_profit", "avg_discount"]


def customer_features(star: Star, as_of) -> DataFrame:
    """Order-history features of each customer from lines ordered on or before `as_of`."""
    hist = star.fact.where(F.col("order_date") <= F.lit(as_of))
    per = (hist.groupBy("customer_key")
           .agg(F.max("order_date").alias("last"), F.min("order_date").alias("first"),
                F.count(F.lit(1)).alias("line_count"),
                F.count_distinct("order_id").alias("order_count"),
                F.count_distinct(F.trunc("order_date", "month")).alias("active_months"),
                as_double(exact_sum("sales")).alias("total_sales"),
                as_double(F.sum("profit")).alias("total_profit"),
                F.avg("discount").alias("avg_discount")))
    return per.select(
        "customer_key",
        F.datediff(F.lit(as_of), F.col("last")).cast("double").alias("recency_days"),
        F.datediff(F.lit(as_of), F.col("first")).cast("double").alias("tenure_days"),
        F.col("line_count").cast("double"), F.col("order_count").cast("double"),
        F.col("active_months").cast("double"),
        F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
        F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"),
        F.coalesce("avg_discount", F.lit(0.0)).alias("avg_discount"))


def churn_training_set(star: Star, horizon_months: int = 6) -> DataFrame:
    """Features as of `horizon_months` before the latest order, labelled 1 when the
    customer placed no order in the following `horizon_months` months."""
    latest = latest_order_date(star)
    cutoff = star.fact.sparkSession.range(1).select(
        F.add_months(F.lit(latest), -horizon_months)).first()[0]
    feats = customer_features(star, cutoff)
    later = (star.fact.where(F.col("order_date") > F.lit(cutoff))
             .select("customer_key").distinct().withColumn("_active", F.lit(1)))
    return (feats.join(later, "customer_key", "left")
            .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
            .drop("_active"))


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def churn_holdout_auc(star: Star, horizon_months: int = 6) -> float:
    """Area under the ROC curve of the churn model on a held-out fifth of customers."""
    data = churn_training_set(star, horizon_months)
    train, test = data.randomSplit([0.8, 0.2], seed=SEED)
    model = churn_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def churn_propensity_of(star: Star, horizon_months: int = 6) -> DataFrame:
    """Each customer's modelled chance of placing no order in the next
    `horizon_months` months, from its order history up to the latest order."""
    model = churn_pipeline().fit(churn_training_set(star, horizon_months))
    current = customer_features(star, latest_order_date(star))
    scored = model.transform(current).select(
        "customer_key", *FEATURES,
        vector_to_array("probability")[1].alias("churn_probability"))
    ids = star.dim_customer.select("customer_key", "customer_id")
    return (join_dimension(scored, ids, "customer_key", rows=star.stats["dim_customer"])
            .select("customer_id", "recency_days", "line_count", "total_sales",
                    "churn_probability"))


def churn_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_propensity_of(star_of(spark, source_dir))


# ---------------------------------------------------------------- sales forecast

def monthly_sales_forecast_of(star: Star, horizon: int = 6) -> DataFrame:
    """Each market's monthly sales for the `horizon` months after the last month
    with orders: a least-squares linear trend per market times a month-of-year
    seasonal factor (the average ratio of actual to trend in that month).

    The fit is closed form from per-market sums, so it is one aggregate over the
    monthly totals, which are bounded by markets x months.
    """
    monthly = (lines(star, "market", "order_date", "sales")
               .groupBy("market", F.trunc("order_date", "month").alias("month"))
               .agg(as_double(exact_sum("sales")).alias("y")))
    start = monthly.agg(F.min("month")).first()[0]
    last = monthly.agg(F.max("month")).first()[0]
    series = monthly.withColumn("t", months_between_starts(F.col("month"), F.lit(start)).cast("double"))
    fit = series.groupBy("market").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den) \
        .otherwise(F.lit(0.0))
    coef = fit.select("market", slope.alias("b"),
                      ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a"))
    trend = F.col("a") + F.col("b") * F.col("t")
    seasonal = (series.join(coef, "market")
                .where(trend > 0)
                .groupBy("market", F.month("month").alias("moy"))
                .agg(F.avg(F.col("y") / trend).alias("factor")))
    ahead = (coef.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("month", F.add_months(F.lit(last), F.col("h")))
             .withColumn("t", months_between_starts(F.col("month"), F.lit(start)).cast("double")))
    out = (ahead.join(seasonal, (ahead.market.eqNullSafe(seasonal.market))
                      & (F.month(ahead.month) == seasonal.moy), "left")
           .select(ahead.market, "month", trend.alias("trend_sales"),
                   F.coalesce("factor", F.lit(1.0)).alias("seasonal_factor")))
    return out.withColumn("forecast_sales", F.greatest(F.lit(0.0), F.col("trend_sales")
                                                       * F.col("seasonal_factor")))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_forecast_of(star_of(spark, source_dir))


def forecast_backtest_error(star: Star, holdout: int = 6) -> DataFrame:
    """Mean absolute percentage error per market of a forecast fitted without the
    last `holdout` months, against those months' actual sales."""
    cut = star.fact.agg(F.max(F.trunc("order_date", "month"))).first()[0]
    first_hidden = star.fact.sparkSession.range(1).select(
        F.add_months(F.lit(cut), -(holdout - 1))).first()[0]
    visible = Star(star.path, star.dim_location, star.dim_product, star.dim_customer,
                   star.dim_date, star.fact.where(F.col("order_date") < F.lit(first_hidden)),
                   star.stats)
    fc = monthly_sales_forecast_of(visible, holdout)
    actual = (lines(star, "market", "order_date", "sales")
              .where(F.col("order_date") >= F.lit(first_hidden))
              .groupBy("market", F.trunc("order_date", "month").alias("month"))
              .agg(as_double(exact_sum("sales")).alias("actual")))
    err = F.abs(F.col("forecast_sales") - F.col("actual")) / F.col("actual")
    return (fc.join(actual, ["market", "month"]).where(F.col("actual") > 0)
            .groupBy("market").agg(F.avg(err).alias("mape")))

