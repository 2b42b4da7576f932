"""Operational sales reports on the star: yearly market key figures, order
summaries, product performance, monthly trends, discount effects and delivery.

Like the other analyses, each aggregates the fact on its keys first and joins
dimension attributes that are broadcast when small; windows run over aggregated
rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.numeric import as_double, exact_sum, growth_pct, percentage, rounded_avg
from retailstar.operators.modelling import join_dimension
from retailstar.functions.ordering import rank_desc
from retailstar.plans.star import LOADED_LINES_CTES, line_totals, lines, sql_rank_desc, sql_ratio, star_of


def market_year_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, customers, sales, profit, margin, discount and delivery time
    per market and year."""
    star = star_of(spark, source_dir)
    # Surrogate keys are one-to-one with customer ids, so counting keys needs no
    # join with the customer dimension.
    per = (lines(star, "market", "order_year", "order_id", "customer_key", "sales", "profit",
                 "discount", "delivery_time")
           .groupBy("market", "order_year")
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.count_distinct("order_id").alias("order_count"),
                F.count_distinct("customer_key").alias("customer_count"),
                exact_sum("sales").alias("s"), F.sum("profit").alias("p"),
                exact_sum("discount").alias("d"), F.count("discount").alias("dn"),
                F.sum("delivery_time").alias("t"), F.count("delivery_time").alias("tn")))
    return per.select(
        "market", "order_year", "line_count", "order_count", "customer_count",
        as_double("s").alias("total_sales"), as_double("p").alias("total_profit"),
        percentage("p", "s").alias("margin_pct"),
        rounded_avg("d", "dn", 3).alias("avg_discount"),
        rounded_avg("t", "tn", 2).alias("avg_delivery_time"))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: customer, first order date, last ship date, line count,
    quantity, sales, profit and longest delivery time."""
    star = star_of(spark, source_dir)
    # A full load numbers customers in the order of their ids, so an order's smallest key is its
    # smallest id: the lines are added up by numbers alone, without sorting them.
    per = (star.fact.groupBy("order_id")
            .agg(F.min("customer_key").alias("customer_key"),
                 F.min("order_date").alias("order_date"), F.max("ship_date").alias("ship_date"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
                 as_double(exact_sum("sales")).alias("total_sales"),
                 as_double(F.sum("profit")).alias("total_profit"),
                 F.max("delivery_time").alias("max_delivery_time")))
    named = join_dimension(per, star.dim_customer.select("customer_key", "customer_id"), "customer_key",
                           rows=star.stats["dim_customer"])
    return named.select("order_id", "customer_id", *[c for c in per.columns if c not in ("order_id", "customer_key")])


def product_year_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly lines, volume, sales and profit per product, ranked by sales inside
    its sub-category and year."""
    star = star_of(spark, source_dir)
    per = (star.fact.groupBy("product_key", "order_year")
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
                exact_sum("sales").alias("s"), F.sum("profit").alias("p")))
    prod = star.dim_product.select("product_key", "product_id", "sub_category")
    named = join_dimension(per, prod, "product_key", rows=star.stats["dim_product"])
    return named.select("product_id", "order_year", "sub_category", "line_count",
                        "total_quantity", as_double("s").alias("total_sales"),
                        as_double("p").alias("total_profit"),
                        rank_desc("s", "sub_category", "order_year").alias("sales_rank"))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and profit per market with growth over the immediately
    preceding calendar month (NULL when that month has no lines or no sales)."""
    star = star_of(spark, source_dir)
    per = (lines(star, "market", "order_date", "sales", "profit")
           .groupBy("market", F.trunc("order_date", "month").alias("month"))
           .agg(exact_sum("sales").alias("s"), F.sum("profit").alias("p")))
    w = Window.partitionBy("market").orderBy("month")
    prev = per.select("*", F.lag("month").over(w).alias("_pm"), F.lag("s").over(w).alias("_ps"))
    adjacent = F.col("_pm") == F.add_months(F.col("month"), -1)
    return prev.select("market", "month", as_double("s").alias("total_sales"),
                       as_double("p").alias("total_profit"),
                       F.when(adjacent, growth_pct("s", "_ps")).alias("mom_sales_growth"))


def discount_band(d: str = "discount"):
    """'none' for 0, 'low' up to 0.2, 'medium' up to 0.4, 'high' above, 'unknown'
    for NULL or a negative discount."""
    c = F.col(d)
    return (F.when(c.isNull() | (c < 0), "unknown").when(c == 0, "none")
            .when(c <= 0.2, "low").when(c <= 0.4, "medium").otherwise("high"))


def discount_band_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales, profit and margin per product category and discount band."""
    star = star_of(spark, source_dir)
    per = (lines(star, "category", "discount", "sales", "profit")
           .groupBy("category", discount_band().alias("discount_band"))
           .agg(F.count(F.lit(1)).alias("line_count"), exact_sum("sales").alias("s"),
                F.sum("profit").alias("p")))
    return per.select("category", "discount_band", "line_count",
                      as_double("s").alias("total_sales"), as_double("p").alias("total_profit"),
                      percentage("p", "s").alias("margin_pct"))


def discount_profit_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of discount and profit margin (profit / sales) per category.

    NULL with fewer than two lines or when either side does not vary.
    """
    star = star_of(spark, source_dir)
    usable = (lines(star, "category", "discount", "sales", "profit")
              .where(F.col("discount").isNotNull() & F.col("profit").isNotNull()
                     & F.col("sales").isNotNull() & (F.col("sales") != 0))
              .select("category", F.col("discount").alias("x"),
                      (F.col("profit").cast("double") / F.col("sales")).alias("y")))
    per = usable.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"), F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    ok = (F.col("line_count") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return per.select("category", "line_count", F.when(ok, F.col("r")).alias("correlation"))


def ship_mode_delivery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days per shipping mode and market: extremes, exact median and 90th
    percentile, and lines shipped before their order.

    Delivery days take few distinct values, so the exact percentile's value counts
    stay small and merge map-side.
    """
    star = star_of(spark, source_dir)
    per = (lines(star, "ship_mode", "market", "delivery_time")
           .groupBy("ship_mode", "market")
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.min("delivery_time").alias("min_days"), F.max("delivery_time").alias("max_days"),
                F.percentile("delivery_time", F.array(F.lit(0.5), F.lit(0.9))).alias("q"),
                F.count_if(F.col("delivery_time") < 0).alias("early_count")))
    return per.select("ship_mode", "market", "line_count", "min_days", "max_days",
                      F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days"),
                      "early_count")


def late_shipment_report(spark: SparkSession, source_dir: str, late_days: int = 30) -> DataFrame:
    """Loaded lines shipped before their order date or more than `late_days` after it."""
    star = star_of(spark, source_dir)
    issue = F.when(F.col("delivery_time") < 0, "shipped_before_order").otherwise("very_late")
    return (lines(star, "order_id", "line_num", "customer_id", "ship_mode", "order_date",
                  "ship_date", "delivery_time")
            .where((F.col("delivery_time") < 0) | (F.col("delivery_time") > late_days))
            .withColumn("issue", issue))


def order_priority_delivery(spark: SparkSession, source_dir: str,
                            late_days: int = 30) -> DataFrame:
    """Delivery per order priority and shipping mode: lines, average days, and the
    percentages shipped more than `late_days` late or before the order.

    Order priority is loaded into the fact but no other report looks at it;
    this shows whether critical orders actually ship faster.
    """
    star = star_of(spark, source_dir)
    per = (lines(star, "order_priority", "ship_mode", "delivery_time")
           .groupBy("order_priority", "ship_mode")
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.sum("delivery_time").alias("t"), F.count("delivery_time").alias("tn"),
                F.count_if(F.col("delivery_time") > late_days).alias("late"),
                F.count_if(F.col("delivery_time") < 0).alias("early")))
    return per.select("order_priority", "ship_mode", "line_count",
                      rounded_avg("t", "tn", 2).alias("avg_delivery_time"),
                      percentage("late", "line_count").alias("late_pct"),
                      percentage("early", "line_count").alias("early_pct"))


def shipping_cost_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight charged as a percentage of sales per market, shipping mode and year."""
    star = star_of(spark, source_dir)
    per = (lines(star, "market", "ship_mode", "order_year", "shipping_cost", "sales")
           .groupBy("market", "ship_mode", "order_year")
           .agg(exact_sum("shipping_cost").alias("c"), exact_sum("sales").alias("s")))
    return per.select("market", "ship_mode", "order_year",
                      as_double("c").alias("total_shipping_cost"),
                      as_double("s").alias("total_sales"),
                      percentage("c", "s").alias("shipping_cost_pct"))


def segment_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, customers, sales, profit and margin per customer segment and product
    category, showing which customer segments buy profitably."""
    star = star_of(spark, source_dir)
    bought = line_totals(star, ["customer_key", "category"], n=F.count(F.lit(1)), s=exact_sum("sales"),
                         p=F.sum("profit"))
    segments = star.dim_customer.select("customer_key", "segment")
    per = (join_dimension(bought, segments, "customer_key", rows=star.stats["dim_customer"])
           .groupBy("segment", "category")
           .agg(F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("customer_count"),
                F.sum("s").alias("s"), F.sum("p").alias("p")))
    return per.select("segment", "category", "line_count", "customer_count",
                      as_double("s").alias("total_sales"), as_double("p").alias("total_profit"),
                      percentage("p", "s").alias("margin_pct"))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between a customer's consecutive order days in a market, per market and
    customer segment: gaps, customers with a repeat, exact median and average gap.

    Gaps are taken between distinct order days, so a customer's window holds at
    most one row per calendar day whatever its number of lines; that bounds every
    window partition, even for the largest account. The median is exact: gaps are
    whole days with few distinct values, so their counts merge map-side.
    """
    star = star_of(spark, source_dir)
    days = line_totals(star, ["market", "customer_key", "order_date"], n=F.count(F.lit(1)))
    w = Window.partitionBy("market", "customer_key").orderBy("order_date")
    gaps = (days.select("market", "customer_key",
                        F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"))
            .where(F.col("gap").isNotNull()))
    segments = star.dim_customer.select("customer_key", "segment")
    named = join_dimension(gaps, segments, "customer_key", rows=star.stats["dim_customer"])
    per = named.groupBy("market", "segment").agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.count_distinct("customer_key").alias("repeat_customers"),
        F.percentile("gap", 0.5).alias("median_gap_days"),
        F.sum("gap").alias("t"))
    return per.select("market", "segment", "gap_count", "repeat_customers", "median_gap_days",
                      rounded_avg("t", "gap_count", 2).alias("avg_gap_days"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, their orders, and the average orders, sales, profit and lifespan
    (days from first to last order day) per customer, per market and customer segment.

    The lines are first reduced to one row per (market, customer) with partial
    aggregation, so a customer with a large share of the lines costs no more than
    its rows; the customer dimension is joined to those few rows, not to the lines.
    order_count counts each customer's distinct orders in the market.
    """
    star = star_of(spark, source_dir)
    per_customer = (lines(star, "market", "customer_key", "order_id", "order_date", "sales",
                          "profit")
                    .groupBy("market", "customer_key")
                    .agg(F.count_distinct("order_id").alias("o"),
                         exact_sum("sales").alias("s"), F.sum("profit").alias("p"),
                         F.datediff(F.max("order_date"), F.min("order_date")).alias("span")))
    segments = star.dim_customer.select("customer_key", "segment")
    per = (join_dimension(per_customer, segments, "customer_key", "left",
                          rows=star.stats["dim_customer"])
           .groupBy("market", "segment")
           .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("o").alias("order_count"),
                F.sum("s").alias("s"), F.sum("p").alias("p"), F.sum("span").alias("span")))
    return per.select("market", "segment", "customer_count", "order_count",
                      rounded_avg("order_count", "customer_count", 2).alias("avg_orders_per_customer"),
                      rounded_avg("s", "customer_count", 2).alias("avg_sales_per_customer"),
                      rounded_avg("p", "customer_count", 2).alias("avg_profit_per_customer"),
                      rounded_avg("span", "customer_count", 2).alias("avg_lifespan_days"))


# ---------------------------------------------------------------- reference SQL

_W = "WITH " + LOADED_LINES_CTES

MARKET_YEAR_KPIS_SQL = _W + """
SELECT market, order_year, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  count(DISTINCT customer_id) AS customer_count,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
  CAST(sum(profit) AS DOUBLE) AS total_profit,
  """ + sql_ratio("sum(profit)", "sum(CAST(sales AS DECIMAL(28,10)))", 2, 100) + """ AS margin_pct,
  """ + sql_ratio("sum(CAST(discount AS DECIMAL(28,10)))", "count(discount)", 3) + """ AS avg_discount,
  """ + sql_ratio("sum(delivery_time)", "count(delivery_time)", 2) + """ AS avg_delivery_time
FROM loaded GROUP BY market, order_year"""

ORDER_SUMMARY_SQL = _W + """
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date,
  max(ship_date) AS ship_date, count(*) AS line_count, sum(quantity) AS total_quantity,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
  CAST(sum(profit) AS DOUBLE) AS total_profit, max(delivery_time) AS max_delivery_time
FROM loaded GROUP BY order_id"""

PRODUCT_YEAR_PERFORMANCE_SQL = _W + """,
t AS (SELECT product_id, order_year, any_value(sub_category) AS sub_category, count(*) AS line_count,
        sum(quantity) AS total_quantity, sum(CAST(sales AS DECIMAL(28,10))) AS s, sum(profit) AS p
      FROM loaded GROUP BY product_id, order_year)
SELECT product_id, order_year, sub_category, line_count, total_quantity,
  CAST(s AS DOUBLE) AS total_sales, CAST(p AS DOUBLE) AS total_profit,
  """ + sql_rank_desc("s", "sub_category, order_year") + """ AS sales_rank
FROM t"""

MONTHLY_SALES_TREND_SQL = _W + """,
t AS (SELECT market, CAST(date_trunc('month', order_date) AS DATE) AS month,
        sum(CAST(sales AS DECIMAL(28,10))) AS s, sum(profit) AS p FROM loaded GROUP BY ALL)
SELECT a.market, a.month, CAST(a.s AS DOUBLE) AS total_sales, CAST(a.p AS DOUBLE) AS total_profit,
  """ + sql_ratio("a.s - b.s", "b.s", 2, 100) + """ AS mom_sales_growth
FROM t a LEFT JOIN t b ON a.market IS NOT DISTINCT FROM b.market
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

DISCOUNT_BAND_PROFITABILITY_SQL = _W + """,
b AS (SELECT *, CASE WHEN discount IS NULL OR discount < 0 THEN 'unknown' WHEN discount = 0 THEN 'none'
                     WHEN discount <= 0.2 THEN 'low' WHEN discount <= 0.4 THEN 'medium'
                     ELSE 'high' END AS discount_band FROM loaded)
SELECT category, discount_band, count(*) AS line_count,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
  CAST(sum(profit) AS DOUBLE) AS total_profit,
  """ + sql_ratio("sum(profit)", "sum(CAST(sales AS DECIMAL(28,10)))", 2, 100) + """ AS margin_pct
FROM b GROUP BY category, discount_band"""

DISCOUNT_PROFIT_CORRELATION_SQL = _W + """,
u AS (SELECT category, discount AS x, CAST(profit AS DOUBLE) / sales AS y FROM loaded
      WHERE discount IS NOT NULL AND profit IS NOT NULL AND sales IS NOT NULL AND sales <> 0)
SELECT category, count(*) AS line_count,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM u GROUP BY category"""

SHIP_MODE_DELIVERY_PROFILE_SQL = _W + """
SELECT ship_mode, market, count(*) AS line_count, min(delivery_time) AS min_days,
  max(delivery_time) AS max_days, quantile_cont(delivery_time, 0.5) AS median_days,
  quantile_cont(delivery_time, 0.9) AS p90_days,
  count(*) FILTER (WHERE delivery_time < 0) AS early_count
FROM loaded GROUP BY ship_mode, market"""

LATE_SHIPMENT_REPORT_SQL = _W + """
SELECT order_id, line_num, customer_id, ship_mode, order_date, ship_date, delivery_time,
  CASE WHEN delivery_time < 0 THEN 'shipped_before_order' ELSE 'very_late' END AS issue
FROM loaded WHERE delivery_time < 0 OR delivery_time > 30"""

ORDER_PRIORITY_DELIVERY_SQL = _W + """
SELECT order_priority, ship_mode, count(*) AS line_count,
  """ + sql_ratio("sum(delivery_time)", "count(delivery_time)", 2) + """ AS avg_delivery_time,
  """ + sql_ratio("count(*) FILTER (WHERE delivery_time > 30)", "count(*)", 2, 100) + """ AS late_pct,
  """ + sql_ratio("count(*) FILTER (WHERE delivery_time < 0)", "count(*)", 2, 100) + """ AS early_pct
FROM loaded GROUP BY order_priority, ship_mode"""

SHIPPING_COST_SHARE_SQL = _W + """
SELECT market, ship_mode, order_year,
  CAST(sum(CAST(shipping_cost AS DECIMAL(28,10))) AS DOUBLE) AS total_shipping_cost,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
  """ + sql_ratio("sum(CAST(shipping_cost AS DECIMAL(28,10)))",
                  "sum(CAST(sales AS DECIMAL(28,10)))", 2, 100) + """ AS shipping_cost_pct
FROM loaded GROUP BY market, ship_mode, order_year"""

SEGMENT_CATEGORY_MARGIN_SQL = _W + """
SELECT segment, category, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
  CAST(sum(profit) AS DOUBLE) AS total_profit,
  """ + sql_ratio("sum(profit)", "sum(CAST(sales AS DECIMAL(28,10)))", 2, 100) + """ AS margin_pct
FROM loaded GROUP BY segment, category"""

REPEAT_PURCHASE_INTERVAL_SQL = _W + """,
d AS (SELECT DISTINCT market, customer_id, segment, order_date FROM loaded),
g AS (SELECT market, customer_id, segment,
        CAST(order_date - lag(order_date) OVER (PARTITION BY market, customer_id ORDER BY order_date) AS INTEGER) AS gap
      FROM d)
SELECT market, segment, count(*) AS gap_count, count(DISTINCT customer_id) AS repeat_customers,
  quantile_cont(gap, 0.5) AS median_gap_days,
  """ + sql_ratio("sum(gap)", "count(*)", 2) + """ AS avg_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY market, segment"""

CUSTOMER_LIFETIME_VALUE_SQL = _W + """,
c AS (SELECT market, customer_id, segment, count(DISTINCT order_id) AS o,
        sum(CAST(sales AS DECIMAL(28,10))) AS s, sum(profit) AS p,
        CAST(max(order_date) - min(order_date) AS INTEGER) AS span
      FROM loaded GROUP BY market, customer_id, segment)
SELECT market, segment, count(*) AS customer_count, sum(o) AS order_count,
  """ + sql_ratio("sum(o)", "count(*)", 2) + """ AS avg_orders_per_customer,
  """ + sql_ratio("sum(s)", "count(*)", 2) + """ AS avg_sales_per_customer,
  """ + sql_ratio("sum(p)", "count(*)", 2) + """ AS avg_profit_per_customer,
  """ + sql_ratio("sum(span)", "count(*)", 2) + """ AS avg_lifespan_days
FROM c GROUP BY market, segment"""
