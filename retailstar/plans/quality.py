"""Quality reports on the flat extract, its staged lines and the load.

Staged lines and loaded lines come from the session's star load, so every check
reads written tables rather than re-parsing the extract.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.numeric import as_double, exact_sum
from retailstar.operators import quality as Q
from retailstar.operators.modelling import broadcast_limit, location_conflicts
from retailstar.plans.incremental import incremental_star_of
from retailstar.plans.star import (LOADED_LINES_CTES, STAGED_LINES_CTES, read_quarantine,
                                   staged_of, staging_of, star_of)
from retailstar.sources import (read_extract, read_loaded_customers, read_loaded_locations,
                                read_loaded_products, table_path)


def _extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, table_path(source_dir, "store_lines"))


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_of(spark, source_dir)


def staging_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows set aside because a date text is invalid, with the raw texts and the
    reason ('order_date', 'ship_date' or 'both')."""
    return read_quarantine(spark, staging_of(spark, source_dir))


def dq_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract column with its position, type and NULL count."""
    return Q.profile_columns(_extract(spark, source_dir))


def dq_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines with negative quantity or shipped before ordered; nothing removed."""
    return Q.count_violations(_staged(spark, source_dir), {
        "quantity_negative": F.col("quantity") < 0,
        "delivery_time_negative": F.col("ship_date") < F.col("order_date"),
    })


def dq_negative_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss-making staged lines against all staged lines."""
    return _staged(spark, source_dir).agg(
        F.count_if(F.col("profit") < 0).alias("loss_count"),
        F.count(F.lit(1)).alias("row_count"))


def _outliers(spark: SparkSession, source_dir: str, approximate: bool) -> DataFrame:
    return Q.flag_outliers(_staged(spark, source_dir), ["sales", "profit", "shipping_cost"],
                           ["row_id", "order_id"], approximate=approximate)


def dq_iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged line with flags for sales, profit and shipping cost outside the
    exact interquartile fences."""
    return _outliers(spark, source_dir, approximate=False)


def approx_iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """As dq_iqr_outliers with quartiles from sketches (rank error under 0.0001 n),
    for inputs where an exact sort per column is too costly."""
    return _outliers(spark, source_dir, approximate=True)


def dq_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest order and ship dates of the staged lines."""
    return _staged(spark, source_dir).agg(
        F.min("order_date").alias("min_order_date"), F.max("order_date").alias("max_order_date"),
        F.min("ship_date").alias("min_ship_date"), F.max("ship_date").alias("max_ship_date"))


def dq_key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL and distinct counts of the extract's business identifiers."""
    return Q.key_cardinality(_extract(spark, source_dir),
                             ["row_id", "order_id", "customer_id", "product_id"])


def dq_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the extract, the staged lines and the loaded fact."""
    star = star_of(spark, source_dir)
    counts = [("input", _extract(spark, source_dir)), ("staged", staged_of(spark, source_dir)),
              ("loaded", star.fact)]
    out = None
    for name, df in counts:
        part = df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def dq_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines whose product, customer or place is missing from the earlier load."""
    staged = _staged(spark, source_dir)
    limit = broadcast_limit(spark)
    checks = [
        (read_loaded_products(spark, table_path(source_dir, "loaded_products")), ["product_id"], "product"),
        (read_loaded_customers(spark, table_path(source_dir, "loaded_customers")), ["customer_id"], "customer"),
        (read_loaded_locations(spark, table_path(source_dir, "loaded_locations")),
         schemas.LOCATION_KEY, "location"),
    ]
    out = None
    for dim, key, name in checks:
        rows = dim.count()
        part = Q.orphans(staged, dim, key, name, ["row_id", "order_id"],
                         broadcast_rows=rows if rows <= limit else None)
        out = part if out is None else out.unionByName(part)
    return out


def dq_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the not-NULL and unique rules the warehouse relies on."""
    lines = _extract(spark, source_dir)
    parts = [Q.check_not_null(lines, ["order_id", "product_id", "product_name", "customer_id",
                                      "market", "country", "state", "city"], "store_lines"),
             Q.check_unique(lines, ["row_id"], "store_lines.row_id unique"),
             Q.check_unique(lines, ["order_id", "product_id"], "store_lines.order_id+product_id unique"),
             Q.check_unique(read_loaded_products(spark, table_path(source_dir, "loaded_products")),
                            ["product_id"], "loaded_products.product_id unique"),
             Q.check_unique(read_loaded_customers(spark, table_path(source_dir, "loaded_customers")),
                            ["customer_id"], "loaded_customers.customer_id unique"),
             Q.check_unique(read_loaded_locations(spark, table_path(source_dir, "loaded_locations")),
                            schemas.LOCATION_KEY,
                            "loaded_locations." + "+".join(schemas.LOCATION_KEY) + " unique")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row ids the extract holds more than once, with their number of copies."""
    return Q.repeated_rows(_extract(spark, source_dir))


def dq_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product ids with more than one spelling of their name."""
    staged = _staged(spark, source_dir)
    return (Q.name_variants(staged, "customer", "customer_id", "customer_name")
            .unionByName(Q.name_variants(staged, "product", "product_id", "product_name")))


def dq_location_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places whose key carries several market2/region pairs; empty means loadable."""
    return location_conflicts(_staged(spark, source_dir))


def dq_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and quantity totals of the staged lines against the loaded fact."""
    star = star_of(spark, source_dir)

    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("line_count"),
                      F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
                      as_double(exact_sum("sales")).alias("total_sales"),
                      as_double(exact_sum("profit")).alias("total_profit"))
    return totals(staged_of(spark, source_dir), "staged").unionByName(totals(star.fact, "loaded"))


def _metric_rows(df: DataFrame, metrics: list[tuple[str, object]]) -> DataFrame:
    """One aggregate over `df` computing every (metric, expression), as rows."""
    agg = df.agg(*[expr.alias(f"m{i}") for i, (_, expr) in enumerate(metrics)])
    parts = ", ".join(f"'{name}', CAST(m{i} AS BIGINT)" for i, (name, _) in enumerate(metrics))
    return agg.select(F.expr(f"stack({len(metrics)}, {parts}) AS (metric, value)"))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """A row for each distinct row of `df`: its `key` and a 64-bit hash of all columns.

    These stand for the row where it is only counted, so its texts needn't move. Rows of
    different keys are never taken for one another, whatever their hashes. Nulls are hashed as
    values of their own, and both zeros as one."""
    parts = []
    for name, kind in df.dtypes:
        value = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
        parts += [value.isNull(), value]
    return df.select(key, F.xxhash64(*parts).alias("_row")).distinct()


def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report of the cleaning checks: rows in, staged, set aside, repeated,
    invalid, loss-making, loaded and dropped.

    Each source is scanned once by one aggregate that emits its metrics as rows; a
    difference (repeats, dropped lines) is emitted as a positive row by one source
    and a negative row by the other, and a final sum over these few rows adds them.
    Nothing joins or collects.
    """
    star = star_of(spark, source_dir)
    extract = _extract(spark, source_dir)
    staged = staged_of(spark, source_dir)
    quarantined = read_quarantine(spark, staging_of(spark, source_dir))
    n = F.count(F.lit(1))
    parts = [
        _metric_rows(extract, [("input_rows", n), ("surplus_repeats", n)]),
        _metric_rows(distinct_rows(extract, "row_id"), [("surplus_repeats", -n)]),
        _metric_rows(staged, [("staged_rows", n),
                              ("negative_quantity", F.count_if(F.col("quantity") < 0)),
                              ("negative_delivery_time",
                               F.count_if(F.col("ship_date") < F.col("order_date"))),
                              ("loss_lines", F.count_if(F.col("profit") < 0)),
                              ("dropped_rows", n)]),
        _metric_rows(quarantined, [("quarantined_rows", n)]),
        _metric_rows(star.fact, [("loaded_rows", n), ("dropped_rows", -n)]),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("metric").agg(F.sum("value").cast("long").alias("value"))


# What the star's schema declares: references of the fact and keys of every table.
REFERENCES = {"location_key": ("dim_location", "location_key"), "product_key": ("dim_product", "product_key"),
              "customer_key": ("dim_customer", "customer_key"), "order_date_key": ("dim_date", "date_key"),
              "ship_date_key": ("dim_date", "date_key")}
UNIQUE = {"fact_sales": [["fact_key"], ["order_id", "line_num"]],
          "dim_location": [["location_key"], schemas.LOCATION_KEY],
          "dim_product": [["product_key"], ["product_id"]],
          "dim_customer": [["customer_key"], ["customer_id"]],
          "dim_date": [["date_key"], ["full_date"]]}


def check_star(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of each reference and key that the star declares, a row for each.

    A reference is violated by fact rows whose key is null or not in the dimension; a key by
    rows beyond the distinct ones, rows with a null part left aside. The fact is first counted
    by key, so a hot customer is one row in the join with its dimension.
    """
    results = []
    for key, (dimension, target) in REFERENCES.items():
        used = tables["fact_sales"].groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[dimension].select(F.col(target).alias("k"), F.lit(True).alias("known")).distinct()
        results.append(used.join(known, "k", "left").agg(
            F.lit(f"fact_sales.{key} references {dimension}").alias("constraint_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("checked_count"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("violation_count")))
    for name, keys in UNIQUE.items():
        for key in keys:
            whole = F.lit(True)
            for part in key:
                whole = whole & F.col(part).isNotNull()
            per_key = tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
            results.append(per_key.agg(
                F.lit(f"{name}.{'+'.join(key)} unique").alias("constraint_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("checked_count"),
                F.coalesce(F.sum(F.when(whole, F.col("n") - 1)), F.lit(0)).alias("violation_count")))
    return reduce(DataFrame.unionByName, results)


def star_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the star, with all later extracts applied, against its declared keys."""
    star = incremental_star_of(spark, source_dir)
    return check_star({"fact_sales": star.fact, "dim_location": star.dim_location, "dim_product": star.dim_product,
                       "dim_customer": star.dim_customer, "dim_date": star.dim_date})


# ---------------------------------------------------------------- reference SQL

_S = "WITH " + STAGED_LINES_CTES
_L = "WITH " + LOADED_LINES_CTES

STAGING_QUARANTINE_SQL = _S + "\nSELECT * FROM quarantined"

DQ_INVALID_ROWS_SQL = _S + """
SELECT 'quantity_negative' AS rule, count(*) FILTER (WHERE quantity < 0) AS row_count FROM staged
UNION ALL
SELECT 'delivery_time_negative', count(*) FILTER (WHERE ship_date < order_date) FROM staged"""

DQ_NEGATIVE_PROFIT_SQL = _S + """
SELECT count(*) FILTER (WHERE profit < 0) AS loss_count, count(*) AS row_count FROM staged"""

DQ_DATE_RANGE_SQL = _S + """
SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date,
  min(ship_date) AS min_ship_date, max(ship_date) AS max_ship_date FROM staged"""

DQ_IQR_OUTLIERS_SQL = _S + """,
q AS (SELECT quantile_cont(sales, 0.25) AS s1, quantile_cont(sales, 0.75) AS s3,
        quantile_cont(profit, 0.25) AS p1, quantile_cont(profit, 0.75) AS p3,
        quantile_cont(shipping_cost, 0.25) AS c1, quantile_cont(shipping_cost, 0.75) AS c3 FROM staged)
SELECT row_id, order_id,
  CASE WHEN sales IS NOT NULL THEN sales < s1 - 1.5 * (s3 - s1) OR sales > s3 + 1.5 * (s3 - s1) END AS sales_outlier,
  CASE WHEN profit IS NOT NULL THEN profit < p1 - 1.5 * (p3 - p1) OR profit > p3 + 1.5 * (p3 - p1) END AS profit_outlier,
  CASE WHEN shipping_cost IS NOT NULL THEN shipping_cost < c1 - 1.5 * (c3 - c1) OR shipping_cost > c3 + 1.5 * (c3 - c1) END AS shipping_cost_outlier
FROM staged, q"""

DQ_KEY_CARDINALITY_SQL = """
SELECT 'row_id' AS column_name, count(row_id) AS non_null_count, count(DISTINCT row_id) AS distinct_count FROM store_lines
UNION ALL SELECT 'order_id', count(order_id), count(DISTINCT order_id) FROM store_lines
UNION ALL SELECT 'customer_id', count(customer_id), count(DISTINCT customer_id) FROM store_lines
UNION ALL SELECT 'product_id', count(product_id), count(DISTINCT product_id) FROM store_lines"""

DQ_ROW_RECONCILIATION_SQL = _L + """
SELECT 'input' AS dataset, (SELECT count(*) FROM store_lines) AS row_count
UNION ALL SELECT 'staged', (SELECT count(*) FROM staged)
UNION ALL SELECT 'loaded', (SELECT count(*) FROM loaded)"""

DQ_ORPHAN_KEYS_SQL = _S + """
SELECT row_id, order_id, 'product' AS dimension FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM loaded_products p WHERE p.product_id = s.product_id)
UNION ALL
SELECT row_id, order_id, 'customer' FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM loaded_customers c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT row_id, order_id, 'location' FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM loaded_locations l WHERE l.market = s.market AND l.country = s.country
                  AND l.state = s.state AND l.city = s.city)"""

DQ_CONSTRAINTS_SQL = """
SELECT 'store_lines.' || c || ' not_null' AS constraint_name, n AS violation_count FROM (
  SELECT unnest(['order_id', 'product_id', 'product_name', 'customer_id', 'market', 'country', 'state', 'city']) AS c,
         unnest([count(*) - count(order_id), count(*) - count(product_id), count(*) - count(product_name),
                 count(*) - count(customer_id), count(*) - count(market), count(*) - count(country),
                 count(*) - count(state), count(*) - count(city)]) AS n
  FROM store_lines)
UNION ALL SELECT 'store_lines.row_id unique',
  (SELECT count(row_id) - count(DISTINCT row_id) FROM store_lines)
UNION ALL SELECT 'store_lines.order_id+product_id unique',
  (SELECT count(*) - count(DISTINCT (order_id, product_id)) FROM store_lines
   WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
UNION ALL SELECT 'loaded_products.product_id unique',
  (SELECT count(product_id) - count(DISTINCT product_id) FROM loaded_products)
UNION ALL SELECT 'loaded_customers.customer_id unique',
  (SELECT count(customer_id) - count(DISTINCT customer_id) FROM loaded_customers)
UNION ALL SELECT 'loaded_locations.market+country+state+city unique',
  (SELECT count(*) - count(DISTINCT (market, country, state, city)) FROM loaded_locations
   WHERE market IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL)"""

DQ_REPEATED_ROWS_SQL = """
SELECT row_id, min(order_id) AS order_id, count(*) AS copies FROM store_lines
GROUP BY row_id HAVING count(*) > 1"""

DQ_NAME_VARIANTS_SQL = _S + """
SELECT 'customer' AS kind, customer_id AS id, count(DISTINCT customer_name) AS name_count, count(*) AS line_count
FROM staged WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2
UNION ALL
SELECT 'product', product_id, count(DISTINCT product_name), count(*)
FROM staged WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT product_name) >= 2"""

DQ_LOCATION_CONFLICTS_SQL = _S + """
SELECT market, country, state, city, count(DISTINCT (market2, region)) AS pair_count, count(*) AS line_count
FROM staged WHERE market IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
GROUP BY market, country, state, city HAVING count(DISTINCT (market2, region)) >= 2"""

DQ_TOTAL_RECONCILIATION_SQL = _L + """
SELECT 'staged' AS dataset, count(*) AS line_count, sum(quantity) AS total_quantity,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
  CAST(sum(CAST(profit AS DECIMAL(28,10))) AS DOUBLE) AS total_profit FROM staged
UNION ALL
SELECT 'loaded', count(*), sum(quantity), CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE),
  CAST(sum(profit) AS DOUBLE) FROM loaded"""

STAGING_QUALITY_REPORT_SQL = _L + """,
m AS (SELECT (SELECT count(*) FROM store_lines) AS input_rows,
             (SELECT count(*) FROM staged) AS staged_rows,
             (SELECT count(*) FROM quarantined) AS quarantined_rows,
             (SELECT count(*) FROM store_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_lines)) AS surplus_repeats,
             (SELECT count(*) FROM staged WHERE quantity < 0) AS negative_quantity,
             (SELECT count(*) FROM staged WHERE ship_date < order_date) AS negative_delivery_time,
             (SELECT count(*) FROM staged WHERE profit < 0) AS loss_lines,
             (SELECT count(*) FROM loaded) AS loaded_rows)
SELECT metric, value FROM (
  SELECT *, staged_rows - loaded_rows AS dropped_rows FROM m)
UNPIVOT (value FOR metric IN (input_rows, staged_rows, quarantined_rows, surplus_repeats,
  negative_quantity, negative_delivery_time, loss_lines, loaded_rows, dropped_rows))"""

DQ_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{dtype.simpleString()}' AS data_type, "
    f"count(*) - count({name}) AS null_count FROM store_lines"
    for i, (name, dtype) in enumerate(schemas.EXTRACT_COLUMNS))
