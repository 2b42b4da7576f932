"""How customers, returns and open shipments move from one period to the next."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.numeric import as_double, exact_sum
from retailstar.operators.modelling import join_dimension
from retailstar.operators.parallel import concurrently
from retailstar.operators.storage import new_folder, read_table, write_table
from retailstar.plans.customers import rfm_of, sql_segment
from retailstar.plans.star import LOADED_LINES_CTES, lines, star_of
from retailstar.sources import read_returns, table_path


def _or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


# ---------------------------------------------------------------- growth by customers

def growth_bridge(sales: DataFrame) -> DataFrame:
    """Explain each market's change from its previous year with sales by what its customers did.

    `sales` has market, order_year, customer and amount, a row per customer and year. Each year's
    rows also take part in the market's next year, as previous ones, so one grouping brings a
    customer's two years together.
    """
    years = sales.select("market", "order_year").distinct()
    by_year = Window.partitionBy("market").orderBy("order_year")  # a row per year
    years = years.withColumns({"next_year": F.lead("order_year").over(by_year),
                               "first": F.lag("order_year").over(by_year).isNull()})
    dated = sales.join(F.broadcast(years), ["market", "order_year"])
    now = dated.where("NOT first").select("market", "order_year", "customer", F.col("amount").alias("current"), F.lit(None).alias("previous"))
    before = dated.where("next_year IS NOT NULL").select(
        "market", F.col("next_year").alias("order_year"), "customer", F.lit(None).alias("current"), F.col("amount").alias("previous"))
    each = now.unionByName(before).groupBy("market", "order_year", "customer").agg(
        F.max("current").alias("current"), F.max("previous").alias("previous"))
    gained, lost = F.col("previous").isNull(), F.col("current").isNull()
    retained, change = ~gained & ~lost, F.col("current") - F.col("previous")

    def total(amount: Column, of: Column | None = None) -> Column:
        return as_double(_or_zero(F.sum(amount if of is None else F.when(of, amount))))

    return each.groupBy("market", "order_year").agg(
        total(F.col("previous")).alias("previous_sales"), total(F.col("current"), gained).alias("gained_sales"),
        total(-F.col("previous"), lost).alias("lost_sales"),
        total(change, retained & (change > 0)).alias("increase_sales"),
        total(change, retained & (change < 0)).alias("decrease_sales"),
        total(F.col("current")).alias("current_sales"), F.count_if(gained).alias("gained_count"),
        F.count_if(lost).alias("lost_count"), F.count_if(retained).alias("retained_count"))


def sales_growth_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each market's yearly sales change by customers gained, lost, buying more and buying less."""
    sold = lines(star_of(spark, source_dir), "market", "order_year", "customer_key", "sales")
    return growth_bridge(sold.groupBy("market", "order_year", F.col("customer_key").alias("customer"))
                         .agg(_or_zero(exact_sum("sales")).alias("amount")))


SALES_GROWTH_BRIDGE_SQL = f"""WITH {LOADED_LINES_CTES},
c AS (SELECT market, order_year, customer_id, coalesce(sum(CAST(sales AS DECIMAL(28,10))), 0) AS s FROM loaded GROUP BY ALL),
y AS (SELECT market, order_year, lag(order_year) OVER (PARTITION BY market ORDER BY order_year) AS before
      FROM (SELECT DISTINCT market, order_year FROM loaded)),
now AS (SELECT y.market, y.order_year, customer_id, s FROM y JOIN c USING (market, order_year) WHERE before IS NOT NULL),
old AS (SELECT y.market, y.order_year, customer_id, s FROM y JOIN c ON c.market = y.market AND c.order_year = before),
e AS (SELECT market, order_year, now.s AS n, old.s AS o FROM now FULL JOIN old USING (market, order_year, customer_id))
SELECT market, order_year, coalesce(sum(o), 0), coalesce(sum(n) FILTER (o IS NULL), 0), coalesce(-sum(o) FILTER (n IS NULL), 0),
  coalesce(sum(n - o) FILTER (n > o), 0), coalesce(sum(n - o) FILTER (n < o), 0), coalesce(sum(n), 0),
  count(*) FILTER (o IS NULL), count(*) FILTER (n IS NULL), count(*) FILTER (n IS NOT NULL AND o IS NOT NULL)
FROM e GROUP BY ALL"""


# ---------------------------------------------------------------- returns

def return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each product comes back per market and what sales and profit that undoes.

    Notices whose order and product fit no loaded line are written to a table of their own, see
    `unmatched_returns`. Notices are reduced to the returned products of each order before they meet the lines.
    """
    star = star_of(spark, source_dir)
    notices = read_returns(spark, table_path(source_dir, "store_returns"))
    back = notices.where("returned").select("order_id", "product_id").distinct().withColumn("_back", F.lit(True))
    write_table(unmatched_returns(notices, lines(star, "order_id", "product_id")), new_folder(spark, "unmatched-returns"))
    sold = lines(star, "market", "order_id", "product_id", "product_key", "sales", "profit").join(back, ["order_id", "product_id"], "left")
    returned = F.coalesce("_back", F.lit(False))
    per = sold.groupBy("market", "product_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(returned).alias("returned_line_count"),
        *[as_double(_or_zero(exact_sum(F.when(only, F.col("sales"))))).alias(f"{name}_sales") for name, only in
          (("total", F.lit(True)), ("returned", returned))],
        *[_or_zero(F.sum(F.when(only, F.col("profit")))).cast("decimal(20,2)").alias(f"{name}_profit") for name, only in
          (("total", F.lit(True)), ("returned", returned))])
    names = star.dim_product.select("product_key", "product_id", "product_name")
    return join_dimension(per, names, "product_key", rows=star.stats["dim_product"]).select(
        "market", "product_id", "product_name", "line_count", "returned_line_count",
        (F.col("returned_line_count") * 100.0 / F.col("line_count")).alias("return_rate_pct"),
        "total_sales", "returned_sales", "total_profit", "returned_profit")


def unmatched_returns(notices: DataFrame, sold: DataFrame) -> DataFrame:
    """Notices whose order and product, a null product included, match no line in `sold`."""
    return notices.join(sold.select("order_id", "product_id").distinct(), ["order_id", "product_id"], "left_anti")


RETURN_RATES_SQL = f"""WITH {LOADED_LINES_CTES},
back AS (SELECT DISTINCT order_id, product_id, true AS back FROM store_returns WHERE returned),
l AS (SELECT loaded.*, coalesce(back, false) AS back FROM loaded LEFT JOIN back USING (order_id, product_id))
SELECT market, product_id, any_value(product_name), count(*), count(*) FILTER (back), count(*) FILTER (back) * 100 / count(*),
  coalesce(sum(CAST(sales AS DECIMAL(28,10))), 0), coalesce(sum(CAST(sales AS DECIMAL(28,10))) FILTER (back), 0),
  coalesce(sum(profit), 0), coalesce(sum(profit) FILTER (back), 0)
FROM l GROUP BY market, product_id"""


# ---------------------------------------------------------------- open shipments

def shipping_backlog(shipments: DataFrame) -> DataFrame:
    """Order lines waiting for shipment at the end of each day per market, and the longest wait.

    `shipments` has market, order_date and ship_date, a row per line. Lines are reduced to counts
    per pair of dates first, so what follows grows with the calendar and not with the lines.
    """
    dates = shipments.groupBy("market", "order_date", "ship_date").agg(F.count(F.lit(1)).alias("n"))
    waits, early = F.col("ship_date") > F.col("order_date"), F.col("ship_date") < F.col("order_date")

    def event(day: str, sign: int) -> Column:
        """What the lines change on one of their two days."""
        n = F.col("n") * sign
        return F.struct(F.col(day).alias("day"), F.when(F.lit(sign > 0), F.col("n")).otherwise(0).alias("ordered"),
                        F.when(F.lit(sign < 0), F.col("n")).otherwise(0).alias("shipped"),
                        F.when(waits, n).otherwise(0).alias("open"), F.when(early, -n).otherwise(0).alias("early"))

    changes = (dates.select("market", F.explode(F.array(event("order_date", 1), event("ship_date", -1))).alias("e"))
               .groupBy("market", "e.day").agg(*[F.sum(f"e.{c}").alias(c) for c in ("ordered", "shipped", "open", "early")]))
    days = changes.groupBy("market").agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        "market", F.explode(F.sequence("a", "b")).alias("day"))
    # Of the lines ordered on one day only the last one shipped matters for the oldest wait.
    oldest = (dates.where(waits).groupBy("market", "order_date").agg(F.max("ship_date").alias("last"))
              .select("market", "order_date", F.explode(F.sequence("order_date", F.date_sub("last", 1))).alias("day"))
              .groupBy("market", "day").agg(F.min("order_date").alias("since")))
    so_far = Window.partitionBy("market").orderBy("day")  # a row per day
    return days.join(changes, ["market", "day"], "left").join(oldest, ["market", "day"], "left").select(
        "market", "day", _or_zero(F.col("ordered")).alias("ordered_count"), _or_zero(F.col("shipped")).alias("shipped_count"),
        _or_zero(F.sum("open").over(so_far)).alias("open_count"), _or_zero(F.sum("early").over(so_far)).alias("early_count"),
        F.datediff("day", "since").alias("longest_wait_days"))


def daily_shipping_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines waiting for shipment per market and day."""
    return shipping_backlog(lines(star_of(spark, source_dir), "market", "order_date", "ship_date"))


DAILY_SHIPPING_BACKLOG_SQL = f"""WITH {LOADED_LINES_CTES},
d AS (SELECT market, order_date AS o, ship_date AS s, count(*) AS n FROM loaded GROUP BY ALL),
days AS (SELECT market, CAST(unnest(generate_series(min(least(o, s)), max(greatest(o, s)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM d GROUP BY market)
SELECT days.market, day, coalesce(sum(n) FILTER (o = day), 0), coalesce(sum(n) FILTER (s = day), 0),
  coalesce(sum(n) FILTER (o <= day AND s > day), 0), coalesce(sum(n) FILTER (s <= day AND o > day), 0),
  day - min(o) FILTER (o <= day AND s > day)
FROM days JOIN d ON d.market = days.market GROUP BY days.market, day"""


# ---------------------------------------------------------------- monthly customer record

def customer_months(sold: DataFrame, last_month: dt.date | None) -> DataFrame:
    """One row per customer and month from its first order to `last_month`, silent months included.

    `sold` has customer, order_id, order_date, sales and profit, a row per line. A customer's
    lines are reduced to its months before the running totals are formed, so those only see
    as many rows as there are months. An order counts in each month that it has lines in, and once in
    the total, from its first month on.
    """
    month = F.trunc("order_date", "month")
    orders = sold.groupBy("customer", "order_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), _or_zero(exact_sum("sales")).alias("s"), _or_zero(F.sum("profit")).alias("p"),
        F.max("order_date").alias("last"))
    first = orders.groupBy("customer", "order_id").agg(F.min("month").alias("month")).groupBy("customer", "month").agg(
        F.count(F.lit(1)).alias("new_orders"))
    months = orders.groupBy("customer", "month").agg(
        F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("order_count"), F.sum("s").alias("s"), F.sum("p").alias("p"),
        F.max("last").alias("last"))
    calendar = months.groupBy("customer").agg(F.min("month").alias("a")).select(
        "customer", F.explode(F.sequence("a", F.lit(last_month).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    to_date = Window.partitionBy("customer").orderBy("month")

    def money(c: Column) -> tuple[Column, Column]:
        return as_double(_or_zero(c)), _or_zero(c)

    return calendar.join(months, ["customer", "month"], "left").join(first, ["customer", "month"], "left").select(
        "customer", "month", _or_zero(F.col("line_count")).alias("line_count"), _or_zero(F.col("order_count")).alias("order_count"),
        as_double(_or_zero(F.col("s"))).alias("sales"), _or_zero(F.col("p")).cast("decimal(20,2)").alias("profit"),
        F.sum("new_orders").over(to_date).alias("orders_to_date"), as_double(F.sum("s").over(to_date)).alias("sales_to_date"),
        F.sum("p").over(to_date).cast("decimal(20,2)").alias("profit_to_date"),
        F.datediff(F.last_day("month"), F.max("last").over(to_date)).alias("days_since_last_order"))


def customer_month_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """A monthly record of every customer, written as a table for reports."""
    star = star_of(spark, source_dir)
    latest = star.stats["latest_order_date"]
    sold = star.fact.select(F.col("customer_key").alias("customer"), "order_id", "order_date", "sales", "profit")
    months = customer_months(sold, latest and latest.replace(day=1))
    ids = star.dim_customer.select(F.col("customer_key").alias("customer"), "customer_id")
    named = join_dimension(months, ids, "customer", rows=star.stats["dim_customer"])
    path = new_folder(spark, "customer-months")
    named = named.select("customer_id", *[c for c in months.columns if c != "customer"])
    write_table(named, path)
    return read_table(spark, path, named.schema)


CUSTOMER_MONTH_SNAPSHOT_SQL = f"""WITH {LOADED_LINES_CTES},
months AS (SELECT customer_id, CAST(unnest(generate_series(date_trunc('month', min(order_date)),
             (SELECT date_trunc('month', max(order_date)) FROM loaded), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM loaded GROUP BY customer_id),
l AS (SELECT customer_id AS c, order_id, order_date, CAST(date_trunc('month', order_date) AS DATE) AS m,
        CAST(sales AS DECIMAL(28,10)) AS sales, profit FROM loaded)
SELECT customer_id, month, count(*) FILTER (m = month), count(DISTINCT order_id) FILTER (m = month),
  coalesce(sum(sales) FILTER (m = month), 0), coalesce(sum(profit) FILTER (m = month), 0), count(DISTINCT order_id),
  coalesce(sum(sales), 0), coalesce(sum(profit), 0), last_day(month) - max(order_date)
FROM months JOIN l ON c = customer_id AND m <= month GROUP BY customer_id, month"""


# ---------------------------------------------------------------- moves between segments

def rfm_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers moved from each RFM segment to each other one between year ends.

    Each year with orders scores the customers by its lines and all earlier ones. A customer
    stays scored once it has bought, so its last score is that of the year before.
    """
    star = star_of(spark, source_dir)
    latest = dict(star.fact.groupBy("order_year").agg(F.max("order_date")).collect())

    def scores(year: int) -> DataFrame:
        until = replace(star, fact=star.fact.where(F.col("order_year") <= year), stats=star.stats | {"latest_order_date": latest[year]})
        return rfm_of(until).select(F.lit(year).alias("order_year"), "customer_id", F.col("rfm_segment").alias("to_segment"))

    scored = spark.createDataFrame([], "order_year int, customer_id string, to_segment string")
    for found in concurrently([lambda y=y: scores(y) for y in sorted(latest)]):
        scored = scored.unionByName(found)
    by_year = Window.partitionBy("customer_id").orderBy("order_year")
    return (scored.withColumn("from_segment", F.lag("to_segment").over(by_year))
            .groupBy("order_year", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customer_count")))


RFM_SEGMENT_MIGRATION_SQL = f"""WITH {LOADED_LINES_CTES},
years AS (SELECT order_year AS y, max(order_date) AS latest FROM loaded GROUP BY order_year),
c AS (SELECT y, customer_id, latest - max(order_date) AS r, count(*) AS f, CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS m
      FROM years JOIN loaded ON order_year <= y GROUP BY y, latest, customer_id),
s AS (SELECT y, customer_id, ntile(5) OVER (PARTITION BY y ORDER BY r DESC, customer_id) AS r,
        ntile(5) OVER (PARTITION BY y ORDER BY f DESC, customer_id) AS f,
        ntile(5) OVER (PARTITION BY y ORDER BY m DESC NULLS FIRST, customer_id) AS m FROM c),
named AS (SELECT y, customer_id, {sql_segment('r', 'f', 'm')} AS segment FROM s),
moves AS (SELECT y, lag(segment) OVER (PARTITION BY customer_id ORDER BY y) AS old, segment FROM named)
SELECT CAST(y AS INTEGER), old, segment, count(*) FROM moves GROUP BY ALL"""
