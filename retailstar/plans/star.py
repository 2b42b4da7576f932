"""Loading the flat extract into the star schema.

The full build reads the extract once with its declared schema, writes staged
lines and quarantined rows as one table with their status, builds the four
dimensions from the staged lines, numbers the order lines and writes the fact
partitioned by order year. Every analysis then reads the written star instead of
recomputing the load.

A build goes to a fresh folder and is remembered for the session, so all queries
over one extract share one load. Rebuilding the same extract yields the same
tables: keys and line numbers depend only on the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import modelling as M
from retailstar.operators import staging
from retailstar.operators.parallel import concurrently
from retailstar.operators.storage import (Star, new_folder, read_table, version_of, write_fact,
                                          write_table)
from retailstar.sources import read_extract, table_path

_SESSION_STARS: dict[tuple, Star] = {}


def _session_id(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


# Inputs read in fewer splits than this are spread over all cores before staging.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in very few splits over all cores.

    A single file or row group would otherwise be staged, and every table written
    from it scanned, by one task. Only inputs of fewer than `FEW_SPLITS` splits (at
    most a few hundred MB each) are shuffled, so the extra cost stays bounded; a
    large extract already arrives in many splits and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df


def stage_to(spark: SparkSession, extract: DataFrame, path: str) -> None:
    """Write the extract classified by staging status: one read, one table of two parts.

    Rows are written in the order in which they are read: a folder for each status would have every task
    sort its rows. Only rows set aside need their date texts.
    """
    aside = F.col(staging.STATUS) == staging.QUARANTINED
    write_table(staging.classify(spread(extract)).select(
        *schemas.STAGED_COLUMNS, *[F.when(aside, F.col(c)).alias(c) for c in ("order_date_text", "ship_date_text")],
        "reason", staging.STATUS), path)


def read_staged(spark: SparkSession, staging_path: str) -> DataFrame:
    return staging.staged_lines(read_table(spark, staging_path, schemas.STAGING))


def read_quarantine(spark: SparkSession, staging_path: str) -> DataFrame:
    return staging.quarantined_rows(read_table(spark, staging_path, schemas.STAGING))


_SESSION_STAGING: dict[tuple, str] = {}


def staging_of(spark: SparkSession, source_dir: str) -> str:
    """Path of the staged extract `<source_dir>/store_lines.parquet`, staged once
    per session. Staging never fails, so quality checks of staged lines work even
    when the star load itself cannot."""
    extract_path = table_path(source_dir, "store_lines")
    key = (_session_id(spark), extract_path, version_of(spark, extract_path))
    path = _SESSION_STAGING.get(key)
    if path is None:
        path = new_folder(spark, "staging")
        stage_to(spark, read_extract(spark, extract_path), path)
        _SESSION_STAGING[key] = path
    return path


def staged_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines of `<source_dir>/store_lines.parquet`."""
    return read_staged(spark, staging_of(spark, source_dir))


DIMENSIONS = ("dim_location", "dim_product", "dim_customer", "dim_date")


def _bounds(staged: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    b = M.date_bounds(staged).first()
    return b["first_day"], b["last_day"]


def write_dimension(spark: SparkSession, staged: DataFrame, name: str, path: str) -> None:
    """Build dimension `name` from staged lines and write it at `path`."""
    if name == "dim_location":
        dim = M.build_dim_location(staged)
    elif name == "dim_product":
        dim = M.build_dim_product(staged)
    elif name == "dim_customer":
        dim = M.build_dim_customer(staged)
    else:
        dim = M.build_dim_date(spark, *_bounds(staged))
    write_table(dim, path)


def build_star(spark: SparkSession, extract: DataFrame | None, path: str,
               staging_path: str | None = None,
               dimension_paths: dict[str, str] | None = None,
               numbered: DataFrame | None = None) -> Star:
    """Full load into a new star at `path`, from `extract` or from the staged table
    already written at `staging_path`, reusing dimensions already written at
    `dimension_paths` and lines already numbered.

    The dimensions and the line numbers depend only on the staged lines, so the
    missing ones are built together. Raises `LoadError` naming the key when a place
    carries two market2/region pairs or a product has no name.
    """
    if staging_path is None:
        staging_path = f"{path}/staging"
        stage_to(spark, extract, staging_path)
    staged = read_staged(spark, staging_path)

    paths = dict(dimension_paths or {})
    todo = [n for n in DIMENSIONS if n not in paths]
    paths.update({n: f"{path}/{n}" for n in todo})
    tasks = [lambda: _bounds(staged), staged.count]
    tasks.append((lambda: numbered) if numbered is not None else (lambda: M.number_lines(staged.select(*M.FACT_SOURCE))))
    tasks += [lambda n=n: write_dimension(spark, staged, n, paths[n]) for n in todo]
    (first_day, last_day), rows, numbered, *_ = concurrently(tasks)

    dims = {n: read_table(spark, p) for n, p in paths.items()}
    sizes = M.DimensionSizes(dims["dim_location"].count(), dims["dim_product"].count(),
                             dims["dim_customer"].count())
    if first_day is not None and last_day is not None:
        fact = M.resolve_fact(numbered, dims["dim_location"], dims["dim_product"],
                              dims["dim_customer"], first_day, last_day, sizes)
    else:
        fact = spark.createDataFrame([], schemas.FACT)
    write_fact(fact, f"{path}/fact_sales", rows=rows)
    tops = read_table(spark, f"{path}/fact_sales", schemas.FACT).agg(F.max("order_date"), F.max("fact_key")).first()
    _write_manifest(spark, path, sizes, paths, first_day, last_day, tops[0], tops[1])
    return open_star(spark, path)


def _write_manifest(spark: SparkSession, path: str, sizes: M.DimensionSizes,
                    paths: dict[str, str], first_day: dt.date | None,
                    last_day: dt.date | None, latest: dt.date | None,
                    max_fact_key: int | None) -> None:
    row = [(sizes.location, sizes.product, sizes.customer, first_day, last_day, latest,
            max_fact_key or 0,
            *[paths[n] for n in DIMENSIONS])]
    df = spark.createDataFrame(row, "location long, product long, customer long, "
                                    "first_day date, last_day date, latest_order_date date, "
                                    "max_fact_key long, "
                               + ", ".join(f"{n}_path string" for n in DIMENSIONS))
    write_table(df.coalesce(1), f"{path}/manifest")


def open_star(spark: SparkSession, path: str) -> Star:
    """The star written at `path`."""
    m = read_table(spark, f"{path}/manifest").first()
    return Star(
        path=path,
        dim_location=read_table(spark, m["dim_location_path"]),
        dim_product=read_table(spark, m["dim_product_path"]),
        dim_customer=read_table(spark, m["dim_customer_path"]),
        dim_date=read_table(spark, m["dim_date_path"]),
        fact=read_table(spark, f"{path}/fact_sales", schemas.FACT),
        stats={"dim_location": m["location"], "dim_product": m["product"],
               "dim_customer": m["customer"], "first_day": m["first_day"],
               "last_day": m["last_day"], "latest_order_date": m["latest_order_date"],
               "max_fact_key": m["max_fact_key"]},
    )


_SESSION_DIMENSIONS: dict[tuple, str] = {}


def dimension_path_of(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of dimension `name` built from the staged extract, once per session.

    Each dimension is built on its own, so a product or calendar dimension is
    available even when the location dimension cannot be loaded.
    """
    extract_path = table_path(source_dir, "store_lines")
    key = (_session_id(spark), extract_path, version_of(spark, extract_path), name)
    path = _SESSION_DIMENSIONS.get(key)
    if path is None:
        path = new_folder(spark, name)
        write_dimension(spark, staged_of(spark, source_dir), name, path)
        _SESSION_DIMENSIONS[key] = path
    return path


def star_of(spark: SparkSession, source_dir: str) -> Star:
    """The star loaded from `<source_dir>/store_lines.parquet`, built once per session.

    A written star never changes, so the opened tables are kept for the session.
    """
    extract_path = table_path(source_dir, "store_lines")
    key = (_session_id(spark), extract_path, version_of(spark, extract_path))
    star = _SESSION_STARS.get(key)
    if star is None:
        staging = staging_of(spark, source_dir)
        built = concurrently([lambda n=n: dimension_path_of(spark, source_dir, n)
                              for n in DIMENSIONS]
                             + [lambda: M.number_lines(read_staged(spark, staging).select(*M.FACT_SOURCE))])
        dims, numbered = dict(zip(DIMENSIONS, built[:-1])), built[-1]
        path = new_folder(spark, "star")
        star = build_star(spark, None, path, staging, dims, numbered)
        _SESSION_STARS[key] = star
    return star


# ---------------------------------------------------------------- loaded lines

LOCATION_ATTRS = ["market", "market2", "country", "state", "region", "city"]
PRODUCT_ATTRS = ["product_id", "product_name", "sub_category", "category"]
CUSTOMER_ATTRS = ["customer_id", "customer_name", "segment"]


def lines(star: Star, *columns: str) -> DataFrame:
    """Loaded order lines with the requested columns.

    Only the dimensions that supply a requested column are joined; small ones are
    broadcast, and a dimension above the broadcast limit is joined by shuffle.
    """
    wanted = list(columns)
    out = star.fact
    if any(c in LOCATION_ATTRS for c in wanted):
        loc = star.dim_location.select("location_key", *[c for c in LOCATION_ATTRS if c in wanted])
        out = M.join_dimension(out, loc, "location_key", rows=star.stats["dim_location"])
    if any(c in PRODUCT_ATTRS for c in wanted):
        prod = star.dim_product.select("product_key", *[c for c in PRODUCT_ATTRS if c in wanted])
        out = M.join_dimension(out, prod, "product_key", rows=star.stats["dim_product"])
    if any(c in CUSTOMER_ATTRS for c in wanted):
        cust = star.dim_customer.select("customer_key", *[c for c in CUSTOMER_ATTRS if c in wanted])
        out = M.join_dimension(out, cust, "customer_key", rows=star.stats["dim_customer"])
    return out.select(*wanted)


def line_totals(star: Star, by: list[str], **measures: Column) -> DataFrame:
    """Sums and counts of loaded lines, named by `measures`, per combination of the columns `by`.

    Dimensions small enough to broadcast are joined to the lines. A larger one would shuffle
    them on a key that few products or customers may dominate, so the lines are first added
    up by its surrogate key, and only these totals are joined and added up again.
    """
    limit = M.broadcast_limit(star.spark)
    out, columns, large = star.fact, [], []
    for name, attrs in [("location", LOCATION_ATTRS), ("product", PRODUCT_ATTRS), ("customer", CUSTOMER_ATTRS)]:
        wanted = [c for c in attrs if c in by]
        if wanted:
            rows = star.stats[f"dim_{name}"]
            dim = getattr(star, f"dim_{name}").select(f"{name}_key", *wanted)
            if rows > limit:
                large.append((f"{name}_key", dim, rows))
            else:
                out = M.join_dimension(out, dim, f"{name}_key", rows=rows)
                columns += wanted
    columns += [c for c in by if c not in LOCATION_ATTRS + PRODUCT_ATTRS + CUSTOMER_ATTRS]
    keys = [key for key, _, _ in large if key not in columns]
    totals = out.groupBy(*columns, *keys).agg(*[m.alias(name) for name, m in measures.items()])
    types = {name: totals.schema[name].dataType for name in measures}
    for key, dim, rows in large:
        totals = M.join_dimension(totals, dim, key, rows=rows)
        columns += [c for c in dim.columns if c != key]
        keys = [k for k in keys if k != key]
        totals = totals.groupBy(*columns, *keys).agg(*[F.sum(n).cast(t).alias(n) for n, t in types.items()])
    return totals.select(*by, *measures)


def loaded_lines(star: Star) -> DataFrame:
    """Every loaded order line with the columns of the full-build report."""
    return lines(star, *schemas.LOADED_LINE_COLUMNS)


def star_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load store_lines into the star (once per session) and return its loaded lines."""
    return loaded_lines(star_of(spark, source_dir))


def fact_date_range_scan(spark: SparkSession, source_dir: str,
                         start: dt.date = dt.date(2013, 10, 1),
                         end: dt.date = dt.date(2013, 12, 31)) -> DataFrame:
    """Loaded lines ordered between `start` and `end` inclusive, read from the written fact.

    Only the year folders inside the range are listed and only row groups whose
    date statistics overlap it are read.
    """
    from retailstar.operators.storage import scan_fact
    star = star_of(spark, source_dir)
    fact = scan_fact(spark, f"{star.path}/fact_sales", start, end)
    ranged = Star(star.path, star.dim_location, star.dim_product, star.dim_customer,
                  star.dim_date, fact, star.stats)
    return loaded_lines(ranged)


# ---------------------------------------------------------------- reference SQL
# Plain SQL over the extract table `store_lines`, stating what the load returns.
# It is the test oracle of the queries above; later analyses extend its CTEs.

def sql_date(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?') "
            f"THEN try_cast(substr({t}, 1, 10) AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN try_cast(substr({t}, 7, 4) || '-' || substr({t}, 4, 2) || '-' || substr({t}, 1, 2) AS DATE) END")


_REST = [c for c in schemas.STAGED_COLUMNS
         if c not in ("order_id", "product_id", "quantity", "profit", "sales")]

STAGED_LINES_CTES = f"""
classified AS (
  SELECT * EXCLUDE (order_date, ship_date, weeknum),
         order_date AS order_date_text, ship_date AS ship_date_text,
         {sql_date('order_date')} AS order_date, {sql_date('ship_date')} AS ship_date
  FROM store_lines
),
staged AS (
  SELECT *, CAST(ship_date - order_date AS INTEGER) AS delivery_time
  FROM classified WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
),
quarantined AS (
  SELECT row_id, order_id, order_date_text AS order_date, ship_date_text AS ship_date,
         CASE WHEN order_date IS NULL AND ship_date IS NULL THEN 'both'
              WHEN order_date IS NULL THEN 'order_date' ELSE 'ship_date' END AS reason
  FROM classified WHERE order_date IS NULL OR ship_date IS NULL
)"""

LOADED_LINES_CTES = STAGED_LINES_CTES + f""",
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY
      product_id ASC NULLS LAST, quantity ASC NULLS LAST, profit ASC NULLS LAST,
      sales ASC NULLS LAST, {', '.join(c + ' ASC NULLS LAST' for c in _REST)}) AS INTEGER) AS line_num
  FROM staged
),
bounds AS (SELECT min(order_date) AS first_day, max(ship_date) AS last_day FROM staged),
dim_location AS (
  SELECT market, country, state, city, min(market2) AS market2, min(region) AS region
  FROM staged
  WHERE market IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
  GROUP BY market, country, state, city
),
dim_product AS (
  SELECT product_id, product_name, sub_category, category FROM (
    SELECT product_id, product_name, sub_category, category,
           row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
             sub_category ASC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM staged WHERE product_id IS NOT NULL) WHERE rn = 1
),
dim_customer AS (
  SELECT customer_id, customer_name, segment FROM (
    SELECT customer_id, customer_name, segment,
           row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS LAST,
             segment ASC NULLS LAST) AS rn
    FROM staged WHERE customer_id IS NOT NULL) WHERE rn = 1
),
loaded AS (
  SELECT n.order_id, n.line_num, n.product_id, n.customer_id, n.market, n.country, n.state,
         n.city, n.order_date, n.ship_date, n.delivery_time, n.quantity, n.sales, n.discount,
         n.shipping_cost, n.ship_mode, n.order_priority,
         CAST(round(CAST(n.profit AS DECIMAL(18,4)), 2) AS DECIMAL(10,2)) AS profit,
         n.market2, n.region, p.product_name, p.sub_category, p.category,
         c.customer_name, c.segment, CAST(year(n.order_date) AS INTEGER) AS order_year
  FROM numbered n
  JOIN dim_product p ON p.product_id = n.product_id
  JOIN dim_customer c ON c.customer_id = n.customer_id, bounds b
  WHERE n.market IS NOT NULL AND n.market2 IS NOT NULL AND n.country IS NOT NULL
    AND n.state IS NOT NULL AND n.region IS NOT NULL AND n.city IS NOT NULL
    AND n.order_date BETWEEN b.first_day AND b.last_day
    AND n.ship_date BETWEEN b.first_day AND b.last_day
)"""

STAR_FULL_BUILD_SQL = f"""WITH {LOADED_LINES_CTES}
SELECT {', '.join(schemas.LOADED_LINE_COLUMNS)} FROM loaded"""

FACT_DATE_RANGE_SCAN_SQL = f"""WITH {LOADED_LINES_CTES}
SELECT {', '.join(schemas.LOADED_LINE_COLUMNS)} FROM loaded
WHERE order_date BETWEEN DATE '2013-10-01' AND DATE '2013-12-31'"""


# ---------------------------------------------------------------- dimensions as reports

def dim_location_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written location dimension: one row per place key with market2 and region."""
    return read_table(spark, dimension_path_of(spark, source_dir, "dim_location"))


def dim_product_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written product dimension, each product described by its smallest name's line."""
    return read_table(spark, dimension_path_of(spark, source_dir, "dim_product"))


def dim_customer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written customer dimension, each customer named by its smallest name's line."""
    return read_table(spark, dimension_path_of(spark, source_dir, "dim_customer"))


def dim_date_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written calendar: every day from the first staged order to the last shipment."""
    return read_table(spark, dimension_path_of(spark, source_dir, "dim_date"))


DIM_LOCATION_BUILD_SQL = f"""WITH {LOADED_LINES_CTES}
SELECT row_number() OVER (ORDER BY market, country, state, city) AS location_key,
  market, market2, country, state, region, city FROM dim_location"""

DIM_PRODUCT_BUILD_SQL = f"""WITH {LOADED_LINES_CTES}
SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name,
  sub_category, category FROM dim_product"""

DIM_CUSTOMER_BUILD_SQL = f"""WITH {LOADED_LINES_CTES}
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_name,
  segment FROM dim_customer"""

DIM_DATE_BUILD_SQL = f"""WITH {LOADED_LINES_CTES},
days AS (SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d
         FROM bounds WHERE first_day <= last_day)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(quarter(d) AS INTEGER) AS quarter, rpad(lower(monthname(d)), 9, ' ') AS month_name,
  rpad(lower(dayname(d)), 9, ' ') AS day_name, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
  dayofweek(d) IN (0, 6) AS is_weekend
FROM days"""


def sql_ratio(num: str, den: str, places: int, scale: int = 1) -> str:
    """SQL for round(num x scale / den, places), half away from zero, computed on
    exact integers; NULL when den is zero. num and den must be exact values with at
    most 10 decimals."""
    a = f"(CAST(CAST(({num}) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) * {scale * 10 ** places})"
    b = f"CAST(CAST(({den}) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"
    q = f"(CAST(sign({a}) * sign({b}) AS HUGEINT) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({q} AS DOUBLE) / {10 ** places} END)"


def sql_rank_desc(value: str, partition: str) -> str:
    """SQL for 1 plus the number of rows of the partition with a larger value."""
    return (f"CAST(CASE WHEN {value} IS NULL THEN 1 ELSE rank() OVER (PARTITION BY {partition} "
            f"ORDER BY {value} DESC NULLS LAST) END AS INTEGER)")
