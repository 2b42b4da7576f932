"""Sales analyses on the star: growth, rankings, contributions, discount trends,
delivery times, seasonality and top products.

Each query aggregates the fact first, with small dimensions broadcast into the
scan, so its windows and rankings only ever see aggregated rows (markets x years,
categories x sub-categories, ...), never the order lines. Measures are summed
exactly (`functions.numeric`), so ranks and rounded percentages do not depend on
how the lines are partitioned.

Two queries come in two forms. `market_growth` compares each year with the next
smaller total rather than the previous year, `market_growth_chronological` with the
previous year; `discount_profit_trend` compares a whole-number profit with a
two-decimal one, `discount_profit_trend_same_precision` rounds both alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.numeric import (as_double, exact_sum, growth_pct, percentage,
                                          rounded_avg)
from retailstar.functions.ordering import rank_desc, top_ranked
from retailstar.operators.storage import Star
from retailstar.plans.star import LOADED_LINES_CTES, line_totals, lines, sql_rank_desc, sql_ratio, star_of

HIGH_BIN = "High Profit Margin Year"
POSITIVE_BIN = "Positive Profit Margin Year"

# Labels of the yearly discount/profit move, spelled exactly as reports show them.
BOTH_UP = "both increased"
PROFIT_UP_DISCOUNT_DOWN = "profit incresed while discount dropped"
PROFIT_DOWN_DISCOUNT_UP = "profit dropped but discount increased"
BOTH_DOWN = "both dropped"
UNKNOWN = "unknown"


def _market_year_totals(star: Star) -> DataFrame:
    return line_totals(star, ["market", "order_year"], sales_total=exact_sum("sales"), profit_total=F.sum("profit"))


def _growth_rows(totals: DataFrame, sales_order: list, profit_order: list) -> DataFrame:
    by_sales = Window.partitionBy("market").orderBy(*sales_order)
    by_profit = Window.partitionBy("market").orderBy(*profit_order)
    prev = totals.select(
        "market", "order_year", "sales_total", "profit_total",
        F.lag("sales_total").over(by_sales).alias("prev_sales"),
        F.lag("profit_total").over(by_profit).alias("prev_profit"),
        F.count(F.lit(1)).over(by_sales).alias("_sales_pos"),
        F.count(F.lit(1)).over(by_profit).alias("_profit_pos"),
    )
    kept = prev.where((F.col("_sales_pos") > 1) & (F.col("_profit_pos") > 1))
    sales_growth = growth_pct("sales_total", "prev_sales")
    profit_growth = growth_pct("profit_total", "prev_profit")
    out = kept.select("market", F.col("order_year").alias("selling_year"),
                      sales_growth.alias("yoy_sales_growth"),
                      profit_growth.alias("yoy_profit_growth"))
    return out.withColumn(
        "profit_bin",
        F.when(F.col("yoy_profit_growth") > F.col("yoy_sales_growth"), HIGH_BIN)
        .otherwise(POSITIVE_BIN))


def market_growth_of(star: Star, chronological: bool = False) -> DataFrame:
    """Sales and profit growth per market and year.

    By default each year is compared with the market's next smaller total of the
    same measure (ties by year); rows without a predecessor for either measure are
    dropped. With `chronological`,
    each year is compared with the market's preceding year that has sales, and the
    first year is dropped.
    """
    totals = _market_year_totals(star)
    if chronological:
        by_year = [F.col("order_year")]
        return _growth_rows(totals, by_year, by_year)
    # A NULL total (no non-NULL amounts) is not a smaller total: it sorts last.
    return _growth_rows(totals, [F.col("sales_total").asc_nulls_last(), F.col("order_year")],
                        [F.col("profit_total").asc_nulls_last(), F.col("order_year")])


def market_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_growth_of(star_of(spark, source_dir))


def market_growth_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_growth_of(star_of(spark, source_dir), chronological=True)


def subcategory_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-categories ranked within their category by total sales and total profit.

    Ties share a rank and leave gaps; profit is the absolute total, not a margin.
    """
    star = star_of(spark, source_dir)
    totals = line_totals(star, ["category", "sub_category"], s=exact_sum("sales"), p=F.sum("profit"))
    return totals.select(
        "category", "sub_category", as_double("s").alias("total_sales"),
        as_double("p").alias("total_profit"),
        rank_desc("s", "category").alias("sales_rank"),
        rank_desc("p", "category").alias("profit_rank"),
    )


def country_contribution(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Countries in a year's top `top` for both their share of all-time sales and of
    all-time profit.

    Shares are of the totals over all years, so a year's shares do not add up to
    100; ranks are dense ranks of the rounded percentages within the year.
    """
    star = star_of(spark, source_dir)
    per = line_totals(star, ["order_year", "country"], s=exact_sum("sales"), p=F.sum("profit"))
    # The grand totals come from the (year, country) aggregate, bounded by the
    # number of years and countries, not by the lines.
    everything = Window.partitionBy(F.lit(0))
    pct = per.select(
        "order_year", "country",
        percentage("s", F.sum("s").over(everything)).alias("sales_contribution_pct"),
        percentage("p", F.sum("p").over(everything)).alias("profit_contribution_pct"),
    )
    in_year = Window.partitionBy("order_year")
    ranked = pct.select(
        "*",
        F.dense_rank().over(in_year.orderBy(F.col("sales_contribution_pct").desc()))
        .alias("sales_contribution_pct_rnk"),
        F.dense_rank().over(in_year.orderBy(F.col("profit_contribution_pct").desc()))
        .alias("profit_contribution_pct_rnk"),
    )
    return ranked.where(F.col("sales_contribution_pct").isNotNull()
                        & F.col("profit_contribution_pct").isNotNull()
                        & (F.col("sales_contribution_pct_rnk") <= top)
                        & (F.col("profit_contribution_pct_rnk") <= top))


def _trend_label(profit, prev_profit, discount, prev_discount):
    up_p, down_p = profit > prev_profit, profit < prev_profit
    up_d, down_d = discount > prev_discount, discount < prev_discount
    return (F.when(up_p & up_d, BOTH_UP)
            .when(up_p & down_d, PROFIT_UP_DISCOUNT_DOWN)
            .when(down_p & up_d, PROFIT_DOWN_DISCOUNT_UP)
            .when(down_p & down_d, BOTH_DOWN)
            .otherwise(UNKNOWN))


def discount_profit_trend_of(star: Star, same_precision: bool = False) -> DataFrame:
    """Each category's yearly move in average profit and average discount.

    By default the current average profit is rounded to a whole number while the
    previous year's keeps two places, so equal profits can look like a move. `same_precision` rounds both to two places.
    """
    per = line_totals(star, ["category", "order_year"], p=F.sum("profit"), pn=F.count("profit"),
                      d=exact_sum("discount"), dn=F.count("discount"))
    avg_profit_0 = rounded_avg("p", "pn", 0)
    avg_profit_2 = rounded_avg("p", "pn", 2)
    avg_discount = rounded_avg("d", "dn", 3)
    by_year = Window.partitionBy("category").orderBy("order_year")
    measures = per.select(
        "order_year", "category",
        (avg_profit_2 if same_precision else avg_profit_0).alias("avg_profit"),
        avg_profit_2.alias("_profit_2"),
        avg_discount.alias("avg_discount_applied"),
    )
    with_prev = measures.select(
        "*",
        F.lag("_profit_2").over(by_year).alias("_prev_profit"),
        F.lag("avg_discount_applied").over(by_year).alias("_prev_discount"),
    )
    return with_prev.select(
        "order_year", "category", "avg_profit", "avg_discount_applied",
        _trend_label(F.col("avg_profit"), F.col("_prev_profit"), F.col("avg_discount_applied"),
                     F.col("_prev_discount")).alias("yearly_profit_discount_trend"))


def discount_profit_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_profit_trend_of(star_of(spark, source_dir))


def discount_profit_trend_same_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return discount_profit_trend_of(star_of(spark, source_dir), same_precision=True)


def delivery_time_of(star: Star, by: tuple[str, ...] = ("ship_mode",),
                     with_count: bool = False) -> DataFrame:
    """Average days from order to shipment per group, rounded to two places.

    Lines shipped before their order count with negative days.
    """
    grouped = line_totals(star, list(by), t=F.sum("delivery_time"), n=F.count("delivery_time"),
                          line_count=F.count(F.lit(1)))
    counts = ["line_count"] if with_count else []
    return grouped.select(*by, *counts, rounded_avg("t", "n", 2).alias("avg_delivery_time"))


def delivery_by_ship_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_time_of(star_of(spark, source_dir))


def delivery_by_region_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average delivery days per shipping mode, sales region and customer segment."""
    return delivery_time_of(star_of(spark, source_dir), ("ship_mode", "region", "segment"),
                            with_count=True)


def top_country_subcategories(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Every sub-category of the `n` countries with the largest all-time profit, ranked.

    One aggregate by (country, sub-category) serves both steps: country totals are
    sums of its rows, the top countries are a top-k over countries only.
    """
    star = star_of(spark, source_dir)
    per = line_totals(star, ["country", "sub_category"], p=F.sum("profit"))
    chosen = (per.groupBy("country").agg(F.sum("p").alias("cp"))
              .orderBy(F.col("cp").desc(), F.col("country").asc()).limit(n).select("country"))
    picked = per.join(F.broadcast(chosen), "country", "left_semi")
    return picked.select("country", "sub_category", as_double("p").alias("total_profit"),
                         rank_desc("p", "country").alias("profit_product_rnk"))


def season(d: str = "order_date"):
    """Season of the calendar month of `d`, the same in every region."""
    m = F.month(d)
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Fall"))


def _mean(total: str, count: str):
    """Unrounded average from an exact sum and a count; NULL for no values."""
    return F.when(F.col(count) > 0, as_double(total) / F.col(count))


def seasonal_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and unrounded average sales and profit per region, category and season."""
    star = star_of(spark, source_dir)
    return (lines(star, "region", "category", "order_date", "sales", "profit")
            .withColumn("season", season())
            .groupBy("region", "category", "season")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 exact_sum("sales").alias("s"), F.count("sales").alias("sn"),
                 F.sum("profit").alias("p"), F.count("profit").alias("pn"))
            .select("region", "category", "season", "line_count",
                    _mean("s", "sn").alias("avg_total_sales"),
                    _mean("p", "pn").alias("avg_total_profit")))


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The `k` most profitable product names per market and year, ties included.

    Products sharing a name are merged.
    """
    star = star_of(spark, source_dir)
    per = line_totals(star, ["market", "order_year", "product_name"], s=exact_sum("sales"), p=F.sum("profit"))
    return (top_ranked(per, "p", ["market", "order_year"], k, "profit_rnk")
            .select("market", "order_year", "product_name", as_double("s").alias("total_sales"),
                    as_double("p").alias("total_profit"), "profit_rnk"))


def subcategory_profit_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sub-category's percentage of its category's summed profit; can be
    negative or above 100 when some sub-categories lose money."""
    star = star_of(spark, source_dir)
    per = (line_totals(star, ["category", "sub_category"], p=F.sum("profit"))
           .where(F.col("category").isNotNull()))
    cat_total = F.sum("p").over(Window.partitionBy("category"))
    return per.select("category", "sub_category", as_double("p").alias("sub_category_total"),
                      percentage("p", cat_total).alias("profit_share"))


# ---------------------------------------------------------------- reference SQL

_W = "WITH " + LOADED_LINES_CTES

_MARKET_YEAR_SQL = _W + """,
t AS (SELECT market, order_year, sum(CAST(sales AS DECIMAL(28,10))) AS s, sum(profit) AS p
      FROM loaded GROUP BY market, order_year)"""

MARKET_GROWTH_SQL = _MARKET_YEAR_SQL + """,
g AS (SELECT market, order_year, s, p,
        lag(s) OVER (PARTITION BY market ORDER BY s ASC NULLS LAST, order_year) AS ps,
        lag(p) OVER (PARTITION BY market ORDER BY p ASC NULLS LAST, order_year) AS pp FROM t),
r AS (SELECT market, order_year AS selling_year,
        """ + sql_ratio("s - ps", "ps", 2, 100) + """ AS yoy_sales_growth,
        """ + sql_ratio("p - pp", "pp", 2, 100) + """ AS yoy_profit_growth
      FROM g WHERE ps IS NOT NULL AND pp IS NOT NULL)
SELECT market, selling_year, yoy_sales_growth, yoy_profit_growth,
  CASE WHEN yoy_profit_growth > yoy_sales_growth THEN 'High Profit Margin Year'
       ELSE 'Positive Profit Margin Year' END AS profit_bin FROM r"""

MARKET_GROWTH_CHRONOLOGICAL_SQL = _MARKET_YEAR_SQL + """,
g AS (SELECT market, order_year, s, p,
        lag(s) OVER (PARTITION BY market ORDER BY order_year) AS ps,
        lag(p) OVER (PARTITION BY market ORDER BY order_year) AS pp,
        row_number() OVER (PARTITION BY market ORDER BY order_year) AS rn FROM t),
r AS (SELECT market, order_year AS selling_year,
        """ + sql_ratio("s - ps", "ps", 2, 100) + """ AS yoy_sales_growth,
        """ + sql_ratio("p - pp", "pp", 2, 100) + """ AS yoy_profit_growth
      FROM g WHERE rn > 1)
SELECT market, selling_year, yoy_sales_growth, yoy_profit_growth,
  CASE WHEN yoy_profit_growth > yoy_sales_growth THEN 'High Profit Margin Year'
       ELSE 'Positive Profit Margin Year' END AS profit_bin FROM r"""

SUBCATEGORY_RANKING_SQL = _W + """,
t AS (SELECT category, sub_category, sum(CAST(sales AS DECIMAL(28,10))) AS s, sum(profit) AS p
      FROM loaded GROUP BY category, sub_category)
SELECT category, sub_category, CAST(s AS DOUBLE) AS total_sales, CAST(p AS DOUBLE) AS total_profit,
  """ + sql_rank_desc("s", "category") + """ AS sales_rank,
  """ + sql_rank_desc("p", "category") + """ AS profit_rank
FROM t"""

COUNTRY_CONTRIBUTION_SQL = _W + """,
t AS (SELECT order_year, country, sum(CAST(sales AS DECIMAL(28,10))) AS s, sum(profit) AS p
      FROM loaded GROUP BY order_year, country),
tot AS (SELECT sum(s) AS ts, sum(p) AS tp FROM t),
pct AS (SELECT order_year, country,
          """ + sql_ratio("s", "ts", 2, 100) + """ AS sales_contribution_pct,
          """ + sql_ratio("p", "tp", 2, 100) + """ AS profit_contribution_pct
        FROM t, tot),
rk AS (SELECT *,
  CAST(dense_rank() OVER (PARTITION BY order_year ORDER BY sales_contribution_pct DESC NULLS LAST) AS INTEGER) AS sales_contribution_pct_rnk,
  CAST(dense_rank() OVER (PARTITION BY order_year ORDER BY profit_contribution_pct DESC NULLS LAST) AS INTEGER) AS profit_contribution_pct_rnk
  FROM pct)
SELECT * FROM rk WHERE sales_contribution_pct IS NOT NULL AND profit_contribution_pct IS NOT NULL
  AND sales_contribution_pct_rnk <= 5 AND profit_contribution_pct_rnk <= 5"""

_TREND_SQL = _W + """,
t AS (SELECT category, order_year, sum(profit) AS p, count(profit) AS pn,
        sum(CAST(discount AS DECIMAL(28,10))) AS d, count(discount) AS dn
      FROM loaded GROUP BY category, order_year),
m AS (SELECT order_year, category,
        """ + sql_ratio("p", "pn", 99) + """ AS avg_profit, """ + sql_ratio("p", "pn", 2) + """ AS p2,
        """ + sql_ratio("d", "dn", 3) + """ AS avg_discount_applied FROM t),
l AS (SELECT *, lag(p2) OVER (PARTITION BY category ORDER BY order_year) AS pp,
        lag(avg_discount_applied) OVER (PARTITION BY category ORDER BY order_year) AS pd FROM m)
SELECT order_year, category, avg_profit, avg_discount_applied,
  CASE WHEN avg_profit > pp AND avg_discount_applied > pd THEN 'both increased'
       WHEN avg_profit > pp AND avg_discount_applied < pd THEN 'profit incresed while discount dropped'
       WHEN avg_profit < pp AND avg_discount_applied > pd THEN 'profit dropped but discount increased'
       WHEN avg_profit < pp AND avg_discount_applied < pd THEN 'both dropped'
       ELSE 'unknown' END AS yearly_profit_discount_trend
FROM l"""

DISCOUNT_PROFIT_TREND_SQL = _TREND_SQL.replace(sql_ratio("p", "pn", 99), sql_ratio("p", "pn", 0))
DISCOUNT_PROFIT_TREND_SAME_PRECISION_SQL = _TREND_SQL.replace(sql_ratio("p", "pn", 99),
                                                              sql_ratio("p", "pn", 2))

DELIVERY_BY_SHIP_MODE_SQL = _W + """
SELECT ship_mode, """ + sql_ratio("sum(delivery_time)", "count(delivery_time)", 2) + """ AS avg_delivery_time
FROM loaded GROUP BY ship_mode"""

DELIVERY_BY_REGION_SEGMENT_SQL = _W + """
SELECT ship_mode, region, segment, count(*) AS line_count,
  """ + sql_ratio("sum(delivery_time)", "count(delivery_time)", 2) + """ AS avg_delivery_time
FROM loaded GROUP BY ship_mode, region, segment"""

TOP_COUNTRY_SUBCATEGORIES_SQL = _W + """,
top AS (SELECT country FROM loaded GROUP BY country
        ORDER BY sum(profit) DESC NULLS LAST, country ASC LIMIT 3),
t AS (SELECT country, sub_category, sum(profit) AS p FROM loaded
      WHERE country IN (SELECT country FROM top) GROUP BY country, sub_category)
SELECT country, sub_category, CAST(p AS DOUBLE) AS total_profit,
  """ + sql_rank_desc("p", "country") + """ AS profit_product_rnk
FROM t"""

SEASONAL_PERFORMANCE_SQL = _W + """
SELECT region, category,
  CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter'
       WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(order_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
  count(*) AS line_count,
  sum(CAST(sales AS DECIMAL(28,10))) / count(sales) AS avg_total_sales,
  sum(profit) / count(profit) AS avg_total_profit
FROM loaded GROUP BY ALL"""

TOP_PRODUCTS_SQL = _W + """,
t AS (SELECT market, order_year, product_name, sum(CAST(sales AS DECIMAL(28,10))) AS s,
        sum(profit) AS p FROM loaded GROUP BY market, order_year, product_name),
r AS (SELECT *, """ + sql_rank_desc("p", "market, order_year") + """ AS profit_rnk FROM t)
SELECT market, order_year, product_name, CAST(s AS DOUBLE) AS total_sales,
  CAST(p AS DOUBLE) AS total_profit, profit_rnk FROM r WHERE profit_rnk <= 10"""

SUBCATEGORY_PROFIT_SHARE_SQL = _W + """,
t AS (SELECT category, sub_category, sum(profit) AS p FROM loaded
      WHERE category IS NOT NULL GROUP BY category, sub_category),
c AS (SELECT category, sum(p) AS cp FROM t GROUP BY category)
SELECT t.category, sub_category, CAST(p AS DOUBLE) AS sub_category_total,
  """ + sql_ratio("p", "cp", 2, 100) + """ AS profit_share
FROM t JOIN c ON t.category = c.category"""
