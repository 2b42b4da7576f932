"""Keeping the star current: dimension upserts, batch-ordered incremental loads and
the latest version of every extract line.

Rules of an incremental load:

* Batches are applied strictly in `batch_seq` order; each batch is staged by the
  rules of the full load, repeats included, and its lines are numbered within the
  batch.
* Dimension members new to the star are added with keys above the current
  largest key; known members take the batch's attributes, NULLs included; members
  absent from the batch keep theirs. Existing surrogate keys never change.
* The calendar gains every day from the batch's first order date to its last ship
  date.
* A batch line whose keys and dates resolve is appended only if its
  (order_id, line_num) is not yet in the fact. Since numbers are recomputed per
  batch, a late line or a correction of a known order usually takes a number that
  already exists and is ignored. Reloads are therefore safe only for whole,
  unchanged orders.

Each batch writes new dimension versions to its own folder and its new fact rows
to `fact_batches/batch_seq=<n>`, then records itself in a manifest. The keys of loaded
lines are stored apart, by a hash of their order, so that a batch looks only at keys that
its own orders can have. The base fact
is never rewritten. A restart resumes at the first batch without a manifest entry,
and applying a batch again changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import modelling as M
from retailstar.operators import staging
from retailstar.operators.storage import (Star, exists, keys_of_orders, new_folder, read_table,
                                          version_of, write_fact, write_order_keys, write_table)
from retailstar.operators.parallel import concurrently
from retailstar.plans.star import LOADED_LINES_CTES, loaded_lines, staged_of, star_of
from retailstar.sources import (read_delta, read_extract, read_loaded_customers,
                                read_loaded_locations, read_loaded_products, table_path)

LOCATION_ATTRS = ["market2", "region"]
PRODUCT_ATTRS = ["product_name", "sub_category", "category"]
CUSTOMER_ATTRS = ["customer_name", "segment"]


# ---------------------------------------------------------------- dimension upserts

def _staged_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_of(spark, source_dir)


def _written(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """Write `df` to a fresh folder (never over an input) and read it back."""
    path = new_folder(spark, kind)
    write_table(df, path)
    return read_table(spark, path)


def customer_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the extract's customers into the earlier customer dimension."""
    target = read_loaded_customers(spark, table_path(source_dir, "loaded_customers"))
    source = M.customer_source(_staged_extract(spark, source_dir))
    out = M.upsert(target, source, ["customer_id"], "customer_key", ["customer_name"])
    return _written(spark, out.select("customer_key", "customer_id", "customer_name"),
                    "customer-upsert")


def product_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the extract's products into the earlier product dimension; the
    never-filled segment stays NULL."""
    target = read_loaded_products(spark, table_path(source_dir, "loaded_products"))
    source = M.product_source(_staged_extract(spark, source_dir))
    out = M.upsert(target, source, ["product_id"], "product_key", PRODUCT_ATTRS)
    return _written(spark, out.select("product_key", "product_id", *PRODUCT_ATTRS,
                                      F.lit(None).cast("string").alias("segment")),
                    "product-upsert")


def location_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the extract's places into the earlier location dimension; fails like
    the location build when a place carries two market2/region pairs."""
    target = read_loaded_locations(spark, table_path(source_dir, "loaded_locations"))
    source = M.location_source(_staged_extract(spark, source_dir))
    out = M.upsert(target, source, schemas.LOCATION_KEY, "location_key", LOCATION_ATTRS)
    return _written(spark, out.select(*schemas.DIM_LOCATION_COLUMNS), "location-upsert")


# ---------------------------------------------------------------- incremental load

def applied_batches(spark: SparkSession, state: str) -> list[tuple[int, str]]:
    """(batch_seq, attempt) of each batch's last completed application, in the order applied."""
    return _latest(_entries(spark, state))


def _latest(entries: list) -> list[tuple[int, str]]:
    last = {r["batch_seq"]: r["attempt"] for r in entries}
    return [(r["batch_seq"], r["attempt"]) for r in entries if last[r["batch_seq"]] == r["attempt"]]


def _entries(spark: SparkSession, state: str) -> list:
    """Manifest rows of every completed application, in the order applied."""
    if not exists(spark, f"{state}/manifest"):
        return []
    rows = read_table(spark, f"{state}/manifest").drop("entry").collect()
    return sorted(rows, key=lambda r: r["applied_ns"])


_NATURAL_KEYS = {"dim_location": schemas.LOCATION_KEY, "dim_product": ["product_id"],
                 "dim_customer": ["customer_id"], "dim_date": ["date_key"]}


def current_star(spark: SparkSession, base: Star, state: str, before: int | None = None) -> Star:
    """The star after the batches applied so far: latest dimensions, base plus batch facts.

    Dimension sizes, the latest order date and the largest fact key come from the
    manifest entry of the last application, so no fact scan is needed.

    With `before`, the star is as it was before that batch and all later ones, so that they
    can be applied again. Members that only these batches brought stay, since their keys are known
    to readers; applying the batches again overwrites their attributes.
    """
    entries = _entries(spark, state)
    if not entries:
        return base
    applied = _latest(entries)

    def dimension(name: str, of: list[tuple[int, str]]) -> DataFrame:
        return read_table(spark, f"{state}/batch={of[-1][0]}/{of[-1][1]}/{name}") if of else getattr(base, name)

    kept = [(b, a) for b, a in applied if before is None or b < before]
    dims = {name: dimension(name, kept) for name in _NATURAL_KEYS}
    if len(kept) < len(applied):
        dims = {name: M.insert_missing(dims[name], dimension(name, applied), key)
                for name, key in _NATURAL_KEYS.items()}
    stats = base.stats | {c: entries[-1][c] for c in ("dim_location", "dim_product", "dim_customer",
                                                      "latest_order_date", "max_fact_key")}
    attempts = [a for _, a in kept]
    fact = base.fact
    if attempts and exists(spark, f"{state}/fact_batches"):
        fact = fact.unionByName(read_table(spark, f"{state}/fact_batches")
                                .where(F.col("attempt").isin(attempts)).drop("batch_seq", "attempt"))
    return Star(base.path, dims["dim_location"], dims["dim_product"], dims["dim_customer"], dims["dim_date"],
                fact, stats, _order_keys(spark, state, [_base_keys(entries[0]["attempt"]), *attempts]))


def _base_keys(first_attempt: str) -> str:
    """Where the first application of a batch stored the keys of the star that it found."""
    return f"{first_attempt}-base"


def _order_keys(spark: SparkSession, state: str, attempts: list[str]) -> DataFrame:
    keys = read_table(spark, f"{state}/order_keys", "order_id string, line_num int, attempt string, key_part int")
    return keys.where(F.col("attempt").isin(attempts))


def apply_batch(spark: SparkSession, star: Star, batch: DataFrame, batch_seq: int,
                state: str) -> None:
    """Apply one extract batch to `star`, writing its results under `state`.

    Every application writes to folders of its own attempt and is recorded in the
    manifest only when complete, so a stopped application leaves nothing visible
    and nothing being read is ever overwritten.
    """
    attempt = "a" + uuid.uuid4().hex[:12]
    out = f"{state}/batch={batch_seq}/{attempt}"
    staged = staging.stage(batch.select(*schemas.EXTRACT_NAMES))[0]
    write_table(staged, f"{out}/staged")
    staged = read_table(spark, f"{out}/staged")

    def location():
        write_table(M.upsert(star.dim_location, M.location_source(staged), schemas.LOCATION_KEY,
                             "location_key", LOCATION_ATTRS).select(*schemas.DIM_LOCATION_COLUMNS),
                    f"{out}/dim_location")

    def product():
        write_table(M.upsert(star.dim_product, M.product_source(staged), ["product_id"],
                             "product_key", PRODUCT_ATTRS).select(*schemas.DIM_PRODUCT_COLUMNS),
                    f"{out}/dim_product")

    def customer():
        write_table(M.upsert(star.dim_customer, M.customer_source(staged), ["customer_id"],
                             "customer_key", CUSTOMER_ATTRS).select(*schemas.DIM_CUSTOMER_COLUMNS),
                    f"{out}/dim_customer")

    def calendar():
        bounds = M.date_bounds(staged).first()
        days = M.insert_missing(star.dim_date, M.build_dim_date(spark, *bounds), ["date_key"])
        write_table(days.select(*schemas.DIM_DATE_COLUMNS), f"{out}/dim_date")

    # Line numbers depend only on the batch's staged lines: build them alongside.
    top = star.stats.get("max_fact_key") or 0
    *_, numbered = concurrently([location, product, customer, calendar,
                                 lambda: M.number_lines(staged, offset=top)])
    dims = {n: read_table(spark, f"{out}/{n}") for n in
            ("dim_location", "dim_product", "dim_customer", "dim_date")}

    # Dates resolve when both days are in the calendar, which may have gaps.
    days = dims["dim_date"].select(F.col("full_date"))
    on_calendar = (numbered
                   .join(F.broadcast(days.withColumnRenamed("full_date", "order_date")),
                         "order_date", "left_semi")
                   .join(F.broadcast(days.withColumnRenamed("full_date", "ship_date")),
                         "ship_date", "left_semi"))
    resolved = M.resolve_fact(on_calendar, dims["dim_location"], dims["dim_product"],
                              dims["dim_customer"])
    # The fact grows with every batch: read only keys that its orders can have, and narrow
    # them to these orders by a broadcast semi join when they are few enough, before they shuffle.
    orders = staged.select("order_id").distinct()
    keys = star.order_keys
    if keys is None:
        write_order_keys(star.fact, f"{state}/order_keys/attempt={_base_keys(attempt)}")
        keys = _order_keys(spark, state, [_base_keys(attempt)])
    known = keys_of_orders(keys, orders)
    if orders.count() <= M.broadcast_limit(spark):
        known = known.join(F.broadcast(orders), "order_id", "left_semi")
    fresh = resolved.join(known, ["order_id", "line_num"], "left_anti")
    written = f"{state}/fact_batches/batch_seq={batch_seq}/attempt={attempt}"
    write_fact(fresh, written, rows=staged.count())
    if exists(spark, written):
        write_order_keys(read_table(spark, written), f"{state}/order_keys/attempt={attempt}")
    # Statistics of the star after this batch, carried forward in the manifest; the
    # small jobs that gather them run together.
    def added_stats():
        return (read_table(spark, written).agg(F.max("order_date"), F.max("fact_key")).first()
                if exists(spark, written) else (None, None))

    def size_of(name):
        return lambda: dims[name].count()

    added, *sizes = concurrently([added_stats] + [size_of(n) for n in
                                                  ("dim_location", "dim_product", "dim_customer")])
    latest = max([d for d in (star.stats.get("latest_order_date"), added[0]) if d], default=None)
    done = spark.createDataFrame(
        [(batch_seq, attempt, time.time_ns(), *sizes, latest, max(top, added[1] or 0))],
        "batch_seq int, attempt string, applied_ns long, dim_location long, dim_product long, "
        "dim_customer long, latest_order_date date, max_fact_key long")
    write_table(done, f"{state}/manifest/entry={attempt}")


def load_batches(spark: SparkSession, base: Star, delta: DataFrame, state: str) -> Star:
    """Apply every batch of `delta` after the last one in the state's manifest."""
    done = max((b for b, _ in applied_batches(spark, state)), default=None)
    for seq in sorted(r[0] for r in delta.select("batch_seq").distinct().collect()):
        if done is None or seq > done:
            apply_batch(spark, current_star(spark, base, state), delta.where(F.col("batch_seq") == seq), seq, state)
    return current_star(spark, base, state)


_SESSION_STATES: dict[tuple, str] = {}


def incremental_star_of(spark: SparkSession, source_dir: str) -> Star:
    """The star of store_lines with every batch of store_lines_delta applied."""
    base = star_of(spark, source_dir)
    path = table_path(source_dir, "store_lines_delta")
    # A batch that gained rows is a new extract: its state starts again from the base star.
    key = (spark.sparkContext.applicationId, path, version_of(spark, path), base.path)
    state = _SESSION_STATES.setdefault(key, new_folder(spark, "incremental"))
    delta = read_delta(spark, path)
    return load_batches(spark, base, delta, state)


def star_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded lines after applying the later extract batches in order."""
    return loaded_lines(incremental_star_of(spark, source_dir))


# ---------------------------------------------------------------- latest versions

def latest_lines(base: DataFrame, delta: DataFrame) -> DataFrame:
    """The latest version of every row_id across the base extract and later extracts.

    Base rows count as extracted before every delta row. One aggregate keeps, per
    row_id, the version with the greatest (source, extracted_at), with the columns of `base`.
    The rows move once, each task taking a range of row ids, so the result is already
    clustered by row_id.
    """
    versions = (base.select("*", F.lit(0).alias("_src"),
                            F.lit(None).cast("timestamp_ntz").alias("extracted_at"))
                .unionByName(delta.select(*base.columns, F.lit(1).alias("_src"),
                                          "extracted_at")))
    rest = [c for c in base.columns if c != "row_id"]
    best = F.max(F.struct("_src", "extracted_at", *rest)).alias("v")
    return (versions.repartitionByRange("row_id").groupBy("row_id").agg(best)
            .select("row_id", *[F.col(f"v.{c}").alias(c) for c in rest],
                    F.when(F.col("v._src") == 1, "delta").otherwise("base").alias("source"),
                    F.col("v.extracted_at").alias("extracted_at")))


def delta_latest_lines_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of all order lines, written as a table clustered by row_id."""
    base = read_extract(spark, table_path(source_dir, "store_lines"))
    delta = read_delta(spark, table_path(source_dir, "store_lines_delta"))
    merged = latest_lines(base, delta)
    path = new_folder(spark, "latest-lines")
    write_table(merged.sortWithinPartitions("row_id"), path)
    return read_table(spark, path)


# ---------------------------------------------------------------- reference SQL

_W = "WITH " + LOADED_LINES_CTES


def _upsert_sql(target: str, key: list[str], key_col: str, attrs: list[str],
                extra: str = "") -> str:
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    keys = ", ".join(f"coalesce(t.{k}, s.{k}) AS {k}" for k in key)
    vals = ", ".join(f"CASE WHEN s.{key[0]} IS NOT NULL THEN s.{a} ELSE t.{a} END AS {a}"
                     for a in attrs)
    order = ", ".join(f"s.{k}" for k in key)
    return f"""{_W.replace('dim_', 'src_')},
mx AS (SELECT coalesce(max({key_col}), 0) AS top FROM {target})
SELECT coalesce(t.{key_col}, mx.top + row_number() OVER (PARTITION BY t.{key_col} IS NULL ORDER BY {order})) AS {key_col},
  {keys}, {vals}{extra}
FROM {target} t FULL JOIN src_{target.split('_')[1][:-1]} s ON {on}, mx"""


CUSTOMER_DIM_UPSERT_SQL = _upsert_sql("loaded_customers", ["customer_id"], "customer_key",
                                      ["customer_name"])
PRODUCT_DIM_UPSERT_SQL = _upsert_sql("loaded_products", ["product_id"], "product_key",
                                     PRODUCT_ATTRS, ", CAST(NULL AS VARCHAR) AS segment")
LOCATION_DIM_UPSERT_SQL = (
    f"SELECT {', '.join(schemas.DIM_LOCATION_COLUMNS)} FROM ("
    + _upsert_sql("loaded_locations", schemas.LOCATION_KEY, "location_key", LOCATION_ATTRS) + ")")

DELTA_LATEST_LINES_MERGE_SQL = f"""
WITH v AS (
  SELECT *, 0 AS src, CAST(NULL AS TIMESTAMP) AS extracted_at FROM store_lines
  UNION ALL BY NAME
  SELECT * EXCLUDE (batch_seq), 1 AS src FROM store_lines_delta),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY src DESC, extracted_at DESC NULLS LAST) AS rn FROM v)
SELECT {', '.join(schemas.EXTRACT_NAMES)}, CASE WHEN src = 1 THEN 'delta' ELSE 'base' END AS source,
  extracted_at FROM r WHERE rn = 1"""
