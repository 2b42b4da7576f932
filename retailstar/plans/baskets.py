"""What is bought together, and totals at every level that dashboards drill through."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.numeric import as_double, exact_sum
from retailstar.operators.modelling import join_dimension
from retailstar.operators.storage import new_folder, read_table, write_table
from retailstar.plans.star import LOADED_LINES_CTES, lines, star_of

# ---------------------------------------------------------------- drill-through totals

#: Levels of each axis and the columns that tell their members apart, coarse to fine.
LEVELS = {
    "place_level": {"all": [], "market": ["market"], "country": ["market", "country"]},
    "product_level": {"all": [], "category": ["category"], "sub_category": ["category", "sub_category"]},
    "period_level": {"all": [], "year": ["order_year"], "month": ["order_year", "order_month"]},
}
MEMBERS = ["market", "country", "category", "sub_category", "order_year", "order_month"]


def _group_code(levels: list[Column], members: list[Column]) -> Column:
    """A number that tells the groups of all levels apart, a null member being a value."""
    return F.xxhash64(*levels, *[part for member in members for part in (member.isNull(), member)])


def _group_codes() -> list[Column]:
    """The codes of the 27 groups that a row belongs to, one for each level combination; the last is
    the finest."""
    codes = []
    for levels in product(*(axis.items() for axis in LEVELS.values())):
        shown = {c for _, members in levels for c in members}
        codes.append(_group_code([F.lit(label) for label, _ in levels],
                                 [F.col(c) if c in shown else F.lit(None) for c in MEMBERS]))
    return codes


def _at_all_levels(rows: DataFrame, *measures: Column) -> DataFrame:
    """Group `rows` by their members at each of the 27 level combinations."""
    sets = [[F.col(c) for axis in levels for c in axis] for levels in product(*(axis.values() for axis in LEVELS.values()))]
    names = []
    for name, levels in LEVELS.items():
        (_, coarse), (_, fine) = list(levels.items())[1:]
        labels = list(levels)
        names.append(F.when(F.grouping(fine[-1]) == 0, labels[2]).when(F.grouping(coarse[0]) == 0, labels[1])
                     .otherwise(labels[0]).alias(name))
    return rows.groupingSets(sets, *[F.col(c) for c in MEMBERS]).agg(*names, *measures)


def _distinct_per_group(rows: DataFrame, key: str, finest: DataFrame, size: int, name: str) -> DataFrame:
    """Count the distinct values of `key` in every group of every level.

    The rows move as two numbers, the last time by `key`. Each task then spreads its own to the 27
    groups of their members and drops repeats, so the many rows that this makes never move, and even
    the grand total is counted by many tasks."""
    ids = rows.select(_group_codes()[-1].alias("_finest"), key).distinct().repartition(key)
    groups = join_dimension(ids, finest.select("_finest", "_groups"), "_finest", rows=size)
    return (groups.select(key, F.explode("_groups").alias("_group")).distinct()
            .groupBy("_group").agg(F.count(F.lit(1)).alias(name)))


def summary_cube(rows: DataFrame) -> DataFrame:
    """Totals of order lines at every combination of place, product and period level.

    `rows` has the columns MEMBERS, `order_id`, `customer`, `quantity`, `sales` and `profit`. Sums
    are built from those of the finest members, which are written once. Distinct orders and
    customers can't be added up and are counted apart.
    """
    spark, path = rows.sparkSession, new_folder(rows.sparkSession, "cube-members")
    finest = rows.groupBy(*MEMBERS).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("total_quantity"),
        exact_sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
    codes = _group_codes()
    write_table(finest.withColumns({"_finest": codes[-1], "_groups": F.array(*codes)}), path)
    finest = read_table(spark, path)
    size = finest.count()
    sums = ["line_count", "total_quantity", "total_sales", "total_profit"]
    cube = _at_all_levels(finest, *[F.sum(c).alias(c) for c in sums])
    cube = cube.withColumn("_group", _group_code([F.col(c) for c in LEVELS], [F.col(c) for c in MEMBERS]))
    for name, key in (("order_count", "order_id"), ("customer_count", "customer")):
        cube = cube.join(_distinct_per_group(rows, key, finest, size, name), "_group")
    counts = ["line_count", "order_count", "customer_count", "total_quantity"]
    return cube.select(*LEVELS, *MEMBERS, *[F.col(c).cast("long").alias(c) for c in counts],
                       *[as_double(F.col(c)).alias(c) for c in ("total_sales", "total_profit")])


def sales_summary_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and subtotals by place, product and period, written as a table for dashboards."""
    star = star_of(spark, source_dir)
    rows = lines(star, "market", "country", "category", "sub_category", "order_year", "order_date", "fact_key", "line_num",
                 "customer_key", "quantity", "sales", "profit")
    # A full load gives the lines of an order keys in a row, so what comes before its first line's
    # key is a number of the order, and shorter than its id.
    cube = summary_cube(rows.withColumns({"order_month": F.month("order_date"), "order_id": F.col("fact_key") - F.col("line_num")})
                        .withColumnRenamed("customer_key", "customer"))
    path = new_folder(spark, "summary-cube")
    write_table(cube, path)
    return read_table(spark, path, cube.schema)


def _sql_level(name: str, labels: list[str], coarse: str, fine: str) -> str:
    return (f"CASE WHEN grouping({fine}) = 0 THEN '{labels[2]}' WHEN grouping({coarse}) = 0 THEN '{labels[1]}' "
            f"ELSE 'all' END AS {name}")


SALES_SUMMARY_CUBE_SQL = f"""WITH {LOADED_LINES_CTES},
l AS (SELECT *, CAST(month(order_date) AS INTEGER) AS order_month FROM loaded)
SELECT {_sql_level('place_level', list(LEVELS['place_level']), 'market', 'country')},
  {_sql_level('product_level', list(LEVELS['product_level']), 'category', 'sub_category')},
  {_sql_level('period_level', list(LEVELS['period_level']), 'order_year', 'order_month')},
  {', '.join(MEMBERS)}, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  count(DISTINCT customer_id) AS customer_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales, CAST(sum(profit) AS DOUBLE) AS total_profit
FROM l GROUP BY GROUPING SETS ({', '.join(
    '(' + ', '.join(c for axis in levels for c in axis) + ')'
    for levels in product(*(axis.values() for axis in LEVELS.values())))}) HAVING count(*) > 0"""


# ---------------------------------------------------------------- products bought together

#: Products of one order that a task pairs with each other; larger orders are cut into parts.
ORDER_PART = 500


def pair_affinity(items: DataFrame, part: int = ORDER_PART) -> DataFrame:
    """How often two products share an order, and how much more often than chance.

    `items` has `order_id` and `product`, a number; repeated rows count once. An order of more than
    `part` products is cut into parts, and each pair of parts is a join key of its own, so a
    huge order spreads over many tasks. Returns each pair once, `a` below `b`.
    """
    items = items.distinct()
    sizes = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    cut = (items.join(sizes, "order_id")
           .withColumn("own", F.pmod(F.xxhash64("product"), F.col("parts")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    a = cut.select("order_id", F.col("own").alias("pa"), F.col("other").alias("pb"), F.col("product").alias("a"))
    b = cut.select("order_id", F.col("other").alias("pa"), F.col("own").alias("pb"), F.col("product").alias("b"))
    pairs = (a.join(b, ["order_id", "pa", "pb"]).where("a < b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("pair_order_count")))
    orders = items.select("order_id").distinct().count()
    each = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product").alias(side), F.col("n").alias(f"order_count_{side}")), side)
    both, n_a, n_b = (F.col(c).cast("double") for c in ("pair_order_count", "order_count_a", "order_count_b"))
    return pairs.select("a", "b", "pair_order_count", "order_count_a", "order_count_b",
                        (both / n_a).alias("confidence_ab"), (both / n_b).alias("confidence_ba"),
                        (both * F.lit(float(orders)) / (n_a * n_b)).alias("lift"))


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that share orders, by their surrogate keys first, which rise with the product ids."""
    star = star_of(spark, source_dir)
    pairs = pair_affinity(star.fact.select("order_id", F.col("product_key").alias("product")))
    for side in ("a", "b"):
        ids = star.dim_product.select(F.col("product_key").alias(side), F.col("product_id").alias(f"product_{side}"))
        pairs = join_dimension(pairs, ids, side, rows=star.stats["dim_product"])
    return pairs.drop("a", "b").select("product_a", "product_b", *[c for c in pairs.columns if c not in ("a", "b", "product_a", "product_b")])


PRODUCT_PAIR_AFFINITY_SQL = f"""WITH {LOADED_LINES_CTES},
items AS (SELECT DISTINCT order_id, product_id FROM loaded),
each AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, pairs.n, a.n, b.n, pairs.n / a.n, pairs.n / b.n,
  pairs.n * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n)
FROM pairs JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b"""


def category_basket_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The share of orders per market and year whose lines span two or more product categories."""
    orders = (lines(star_of(spark, source_dir), "market", "order_year", "order_id", "category")
              .groupBy("market", "order_year", "order_id")
              .agg((F.min("category") != F.max("category")).alias("mixed")))
    return (orders.groupBy("market", "order_year")
            .agg(F.count(F.lit(1)).alias("order_count"), F.count_if(F.col("mixed")).alias("multi_category_order_count"))
            .withColumn("multi_category_pct", F.col("multi_category_order_count") * 100.0 / F.col("order_count")))


CATEGORY_BASKET_MIX_SQL = f"""WITH {LOADED_LINES_CTES},
orders AS (SELECT market, order_year, order_id, count(DISTINCT category) > 1 AS mixed FROM loaded GROUP BY ALL)
SELECT market, order_year, count(*) AS order_count, count(*) FILTER (mixed) AS multi_category_order_count,
  count(*) FILTER (mixed) * 100 / count(*) AS multi_category_pct
FROM orders GROUP BY ALL"""
