"""Single steps of the load, each runnable on its own over the source tables.

They expose the staging and modelling operators the full load is made of, so a
data team can inspect one step's output (for instance the line numbers or the
surrogate keys) without loading the whole star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import modelling as M
from retailstar.operators import staging
from retailstar.operators.storage import new_folder, read_table, write_table
from retailstar.plans.star import LOADED_LINES_CTES, STAGED_LINES_CTES, sql_date, staged_of
from retailstar.sources import read_extract, read_loaded_customers, table_path


def _extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, table_path(source_dir, "store_lines"))


def stage_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat extract read with its declared 27-column schema."""
    return _extract(spark, source_dir)


def stage_retype_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract with order_date and ship_date parsed to dates (NULL where invalid)."""
    return staging.retype_dates(_extract(spark, source_dir))


def stage_drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract without weeknum, which has no business value."""
    return staging.drop_columns(_extract(spark, source_dir), ["weeknum"])


def stage_delivery_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract line's whole days from order to shipment (NULL for invalid dates)."""
    lines = staging.with_delivery_time(staging.retype_dates(_extract(spark, source_dir)))
    return lines.select("row_id", "order_id", "order_date", "ship_date", "delivery_time")


def table_add_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earlier customer load conformed to the current customer dimension: the
    segment column it lacks is added, NULL-filled."""
    loaded = read_loaded_customers(spark, table_path(source_dir, "loaded_customers"))
    return staging.conform(loaded, {"segment": "string"})


def table_write_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines written to a new table and scanned back."""
    path = new_folder(spark, "round-trip")
    write_table(staged_of(spark, source_dir), path)
    return read_table(spark, path)


def dedupe_first_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product id, taken from its line with the smallest name."""
    staged = staged_of(spark, source_dir).where(F.col("product_id").isNotNull())
    return M.first_per_key(staged, ["product_id"], ["product_name", "sub_category", "category"])


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """A unique, repeatable bigint key for every customer id of the staged lines."""
    ids = staged_of(spark, source_dir).where(F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    return M.assign_keys(ids, ["customer_id"], "customer_key").select("customer_key", "customer_id")


def order_line_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged line with its number within its order and its fact key."""
    numbered = M.number_lines(staged_of(spark, source_dir))
    return numbered.select("fact_key", "order_id", "line_num", "row_id", "product_id",
                           "quantity", "profit", "sales")


# ---------------------------------------------------------------- reference SQL

_W = "WITH " + LOADED_LINES_CTES

DEDUPE_FIRST_PER_KEY_SQL = _W + "\nSELECT product_id, product_name, sub_category, category FROM dim_product"

SURROGATE_KEYS_SQL = _W + """
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id
FROM (SELECT DISTINCT customer_id FROM staged WHERE customer_id IS NOT NULL)"""

ORDER_LINE_NUMBERS_SQL = "WITH " + STAGED_LINES_CTES + """,
ordered AS (
  SELECT *, row_number() OVER (ORDER BY order_id, product_id NULLS LAST, quantity NULLS LAST,
           profit NULLS LAST, sales NULLS LAST, """ + ", ".join(
    c + " NULLS LAST" for c in schemas.STAGED_COLUMNS
    if c not in ("order_id", "product_id", "quantity", "profit", "sales")) + """) AS fact_key
  FROM staged)
SELECT fact_key, order_id,
  CAST(fact_key - min(fact_key) OVER (PARTITION BY order_id) + 1 AS INTEGER) AS line_num,
  row_id, product_id, quantity, profit, sales
FROM ordered"""

TABLE_ADD_COLUMNS_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS segment FROM loaded_customers"

STAGE_DELIVERY_TIME_SQL = "WITH " + STAGED_LINES_CTES + """
SELECT row_id, order_id, order_date, ship_date, CAST(ship_date - order_date AS INTEGER) AS delivery_time
FROM classified"""

STAGE_INGEST_SQL = "SELECT * FROM store_lines"

STAGE_DROP_COLUMNS_SQL = "SELECT * EXCLUDE (weeknum) FROM store_lines"

STAGE_RETYPE_DATES_SQL = ("SELECT * REPLACE (" + sql_date("order_date") + " AS order_date, "
                          + sql_date("ship_date") + " AS ship_date) FROM store_lines")

TABLE_WRITE_READ_SQL = ("WITH " + STAGED_LINES_CTES + "\nSELECT "
                        + ", ".join(schemas.STAGED_COLUMNS) + " FROM staged")
