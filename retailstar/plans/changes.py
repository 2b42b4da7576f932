"""What later extracts change in figures and names that were already published, and the
spellings that split one place into several."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.numeric import exact_sum
from retailstar.operators import modelling as M
from retailstar.operators import staging
from retailstar.operators.storage import new_folder, read_table, write_table
from retailstar.plans.incremental import latest_lines
from retailstar.plans.star import STAGED_LINES_CTES, sql_date, staged_of
from retailstar.sources import read_delta, read_extract, table_path


def _written(df: DataFrame, kind: str) -> DataFrame:
    path = new_folder(df.sparkSession, kind)
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


# ---------------------------------------------------------------- customer history

def customer_versions(lines: DataFrame) -> DataFrame:
    """Every name and segment that customers have had, with the batches they were valid from and to.

    `lines` are staged lines with the `batch_seq` of their extract, null for the first one. In
    each extract a customer is described as the dimension load would; a version begins where
    name or segment differs from the latest version. Lines that arrive again change nothing, and
    an extract without a customer leaves it alone. A customer of any number of lines is reduced
    to one row per extract before its extracts are compared.
    """
    members = M.first_per_key(lines.where("customer_id IS NOT NULL").withColumn("_batch", F.coalesce("batch_seq", F.lit(-1))),
                              ["customer_id", "_batch"], ["customer_name", "segment"])
    by_batch = Window.partitionBy("customer_id").orderBy("_batch")
    now = F.struct("customer_name", "segment")
    opened = (members.withColumn("_changed", ~now.eqNullSafe(F.lag(now).over(by_batch)))
              .where("_changed").withColumn("version_num", F.row_number().over(by_batch))
              .withColumn("valid_to_batch", F.lead("_batch").over(by_batch)))
    return opened.select("customer_id", "version_num", "customer_name", "segment",
                         F.when(F.col("_batch") >= 0, F.col("_batch")).alias("valid_from_batch"),
                         "valid_to_batch", F.col("valid_to_batch").isNull().alias("is_current"))


def customer_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of every customer over the extract and all later batches, written as its own table."""
    columns = ["customer_id", "customer_name", "segment", "batch_seq"]
    base = staged_of(spark, source_dir).withColumn("batch_seq", F.lit(None).cast("int"))
    delta = read_delta(spark, table_path(source_dir, "store_lines_delta"))
    later = staging.classify(delta).where(F.col(staging.STATUS) == staging.STAGED)
    return _written(customer_versions(base.select(columns).unionByName(later.select(columns))), "customer-history")


_DELTA_DATES = f"{sql_date('order_date')} IS NOT NULL AND {sql_date('ship_date')} IS NOT NULL"

CUSTOMER_DIM_HISTORY_SQL = f"""WITH {STAGED_LINES_CTES},
seen AS (
  SELECT customer_id, customer_name, segment, -1 AS batch FROM staged
  UNION ALL
  SELECT customer_id, customer_name, segment, batch_seq FROM store_lines_delta WHERE {_DELTA_DATES}),
members AS (
  SELECT * FROM seen WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY customer_id, batch ORDER BY customer_name NULLS LAST, segment NULLS LAST) = 1),
compared AS (
  SELECT *, lag(customer_name) OVER w AS old_name, lag(segment) OVER w AS old_segment, row_number() OVER w AS place
  FROM members WINDOW w AS (PARTITION BY customer_id ORDER BY batch)),
opened AS (
  SELECT * FROM compared WHERE place = 1 OR customer_name IS DISTINCT FROM old_name OR segment IS DISTINCT FROM old_segment)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version_num, customer_name, segment,
  nullif(batch, -1) AS valid_from_batch, lead(batch) OVER w AS valid_to_batch, lead(batch) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY customer_id ORDER BY batch)"""


# ---------------------------------------------------------------- restated sales

def _figures(extract: DataFrame, *more: str) -> DataFrame:
    """What decides whether and where a row of `extract` is reported: its parsed dates, market, sales
    and profit, and whether it has all keys that a load asks for."""
    return staging.retype_dates(extract).select("row_id", "order_date", "ship_date", "market", "sales", "profit",
                                                M.has_keys().alias("has_keys"), *more)


def _reported(figures: DataFrame) -> DataFrame:
    """Row id, market, month, sales and profit of the lines that a load would take, from `_figures`."""
    staged = figures.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    bounds = M.date_bounds(staged).first()
    return M.within_days(staged.where("has_keys"), bounds["first_day"], bounds["last_day"]).select(
        "row_id", "market", F.trunc("order_date", "month").alias("month"), "sales",
        F.round("profit", 2).cast(schemas.PROFIT).alias("profit"))


def restatement(published: DataFrame, current: DataFrame) -> DataFrame:
    """How two states of the same order lines differ, per market and order month.

    Both have the columns of `_reported`. Lines are matched by row id within their market and month,
    so a line that moved is removed there and added here, and current = published - repeated -
    removed + added holds in every row. Only counts are kept for each row id; sales and profit are
    added up per market and month at once.
    """
    sides = published.withColumn("_now", F.lit(0)).unionByName(current.withColumn("_now", F.lit(1)))

    def of(side: int, c: Column | str) -> Column:
        return F.when(F.col("_now") == side, F.col(c) if isinstance(c, str) else c)

    measures = [(f"{name}_{c}", side, c) for c in ("sales", "profit") for side, name in enumerate(("published", "current"))]
    rows = sides.groupBy("market", "month", "row_id").agg(
        F.count(of(0, F.lit(1))).alias("p"), F.count(of(1, F.lit(1))).alias("c"))
    money = sides.groupBy("market", "month").agg(*[exact_sum(of(side, c)).alias(name) for name, side, c in measures])
    total = rows.unionByName(money, allowMissingColumns=True).groupBy("market", "month").agg(
        F.sum("p").alias("published_line_count"), F.sum("c").alias("current_line_count"),
        F.sum(F.greatest(F.col("p") - 1, F.lit(0))).alias("repeated_line_count"),
        F.count(F.when((F.col("p") > 0) & (F.col("c") == 0), 1)).alias("removed_line_count"),
        F.sum(F.when(F.col("p") == 0, F.col("c")).otherwise(0)).alias("added_line_count"),
        *[F.coalesce(F.round(F.sum(name), 2), F.lit(0)).cast("decimal(20,2)").alias(name) for name, _, _ in measures])

    def change(c: str) -> list[Column]:
        now, before = F.col(f"current_{c}"), F.col(f"published_{c}")
        return [before, now, (now - before).cast("decimal(20,2)").alias(f"{c}_change")]

    return total.select("market", "month", "published_line_count", "current_line_count", "repeated_line_count",
                        "removed_line_count", "added_line_count", *change("sales"), *change("profit"))


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and profit per market as published from the extract and as they are after
    corrections, late lines and removed repeats."""
    base = _figures(read_extract(spark, table_path(source_dir, "store_lines")))
    delta = _figures(read_delta(spark, table_path(source_dir, "store_lines_delta")), "extracted_at")
    path = new_folder(spark, "latest-figures")
    write_table(latest_lines(base, delta), path)
    return restatement(_reported(base), _reported(read_table(spark, path)))


def _sql_reported(table: str) -> str:
    keys = " AND ".join(f"{c} IS NOT NULL" for c in
                        ("product_id", "customer_id", "market", "market2", "country", "state", "region", "city"))
    return f"""(WITH t AS (SELECT * EXCLUDE (order_date, ship_date), {sql_date('order_date')} AS order_date,
      {sql_date('ship_date')} AS ship_date FROM {table}),
    s AS (SELECT * FROM t WHERE order_date IS NOT NULL AND ship_date IS NOT NULL),
    b AS (SELECT min(order_date) AS lo, max(ship_date) AS hi FROM s)
    SELECT row_id, market, CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sales AS DECIMAL(28,10)) AS sales,
      round(CAST(profit AS DECIMAL(18,4)), 2) AS profit FROM s, b
    WHERE {keys} AND order_date BETWEEN lo AND hi AND ship_date BETWEEN lo AND hi)"""


SALES_RESTATEMENT_SQL = f"""WITH versions AS (
  SELECT *, 0 AS src, CAST(NULL AS TIMESTAMP) AS extracted_at FROM store_lines
  UNION ALL BY NAME SELECT * EXCLUDE (batch_seq), 1 AS src FROM store_lines_delta),
latest AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY src DESC, extracted_at DESC NULLS LAST) = 1),
published AS {_sql_reported('store_lines')},
current_lines AS {_sql_reported('latest')},
p AS (SELECT market, month, count(*) AS n, count(*) - count(DISTINCT row_id) AS repeated,
        coalesce(round(sum(sales), 2), 0) AS sales, coalesce(round(sum(profit), 2), 0) AS profit FROM published GROUP BY ALL),
c AS (SELECT market, month, count(*) AS n, coalesce(round(sum(sales), 2), 0) AS sales,
        coalesce(round(sum(profit), 2), 0) AS profit FROM current_lines GROUP BY ALL),
removed AS (SELECT market, month, count(DISTINCT row_id) AS n FROM published p
            WHERE NOT EXISTS (FROM current_lines c WHERE c.row_id = p.row_id AND c.market = p.market AND c.month = p.month) GROUP BY ALL),
added AS (SELECT market, month, count(*) AS n FROM current_lines c
          WHERE NOT EXISTS (FROM published p WHERE c.row_id = p.row_id AND c.market = p.market AND c.month = p.month) GROUP BY ALL)
SELECT market, month, coalesce(p.n, 0), coalesce(c.n, 0), coalesce(repeated, 0), coalesce(removed.n, 0), coalesce(added.n, 0),
  coalesce(p.sales, 0), coalesce(c.sales, 0), coalesce(c.sales, 0) - coalesce(p.sales, 0),
  coalesce(p.profit, 0), coalesce(c.profit, 0), coalesce(c.profit, 0) - coalesce(p.profit, 0)
FROM p FULL JOIN c USING (market, month) LEFT JOIN removed USING (market, month) LEFT JOIN added USING (market, month)"""


# ---------------------------------------------------------------- place spellings

def composed(text: Column) -> Column:
    """`text` in Unicode normal form NFC, which Spark has no function for."""
    def normal(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
    return F.pandas_udf(normal, "string")(text)


def merge_spellings(lines: DataFrame, parts: list[str]) -> DataFrame:
    """One row per spelling of `parts` in `lines`, with its clean form and how many lines and other
    spellings share it.

    A clean form is composed (NFC) and has no blanks around it; case and inner blanks stay. Lines are
    reduced to their different spellings first, so only these are cleaned. Spellings with a null
    part are left out.
    """
    known = lines.where(" AND ".join(f"{c} IS NOT NULL" for c in parts))
    clean = [f"clean_{c}" for c in parts]
    spelled = (known.groupBy(*parts).agg(F.count(F.lit(1)).alias("line_count"))
               .withColumns({f"clean_{c}": F.trim(composed(F.col(c))) for c in parts}))
    places = spelled.groupBy(*clean).agg(F.count(F.lit(1)).alias("spelling_count"), F.sum("line_count").alias("place_line_count"))
    return spelled.join(places, clean).select(*parts, *clean, "line_count", "spelling_count", "place_line_count")


def location_spelling_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a delivery place in the staged lines with its clean spelling."""
    return merge_spellings(staged_of(spark, source_dir), schemas.LOCATION_KEY)


_CLEAN = ", ".join(f"trim(nfc_normalize({c}), ' ') AS clean_{c}" for c in schemas.LOCATION_KEY)
_CLEANED = ", ".join(f"clean_{c}" for c in schemas.LOCATION_KEY)

LOCATION_SPELLING_MERGE_SQL = f"""WITH {STAGED_LINES_CTES},
spelled AS (
  SELECT market, country, state, city, {_CLEAN}, count(*) AS line_count FROM staged
  WHERE market IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER place AS spelling_count, CAST(sum(line_count) OVER place AS BIGINT) AS place_line_count
FROM spelled WINDOW place AS (PARTITION BY {_CLEANED})"""
