"""Dimensional modelling: deduplicate members, assign surrogate keys, upsert
dimensions, number order lines and resolve the fact's keys.

Dimension members are reduced with one `groupBy` whose partial aggregation runs
map-side, so a customer or place holding a large share of the lines costs no more
than any other. Surrogate keys and line numbers come from distributed global
positions (`functions.ordering`), never from a window over one partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.dates import calendar_columns, date_key
from retailstar.functions.ordering import with_ordinal, with_position
from retailstar.operators.storage import in_ranges, new_folder


class LoadError(ValueError):
    """The extract cannot be loaded as it is; the message names the offending keys."""


# ---------------------------------------------------------------- helpers

def _nulls_last(c: str) -> list[Column]:
    """Struct fields that order `c` ascending by code point with NULLs last."""
    return [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]


def first_per_key(df: DataFrame, key: list[str], order_by: list[str],
                  attrs: list[str] | None = None) -> DataFrame:
    """One row per `key`: the attributes of the row that is smallest on `order_by`
    (ascending, text by code point, NULLs last), then on the other `attrs`.

    Equal rows are merged first, by hash: the `min(struct)` that follows has to sort its
    rows, of which few are left. Both steps pre-aggregate map-side, so the result is
    deterministic and immune to hot keys, unlike `dropDuplicates`.
    """
    attrs = attrs if attrs is not None else order_by
    rest = [a for a in attrs if a not in order_by]
    fields = [f for c in order_by + rest for f in _nulls_last(c)]
    best = F.min(F.struct(*fields)).alias("_best")
    distinct = df.select(*dict.fromkeys([*key, *order_by, *rest])).distinct()
    return distinct.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{a}").alias(a) for a in attrs])


def assign_keys(df: DataFrame, natural_key: list[str], name: str,
                offset: int = 0) -> DataFrame:
    """Give each member a unique bigint `name`: offset + its position in natural-key order.

    The same members always get the same keys, which makes a rebuild repeatable.
    """
    return with_ordinal(df, [F.col(c).asc() for c in natural_key], name, offset=offset)


def _first_rows(df: DataFrame, n: int = 5) -> list:
    """At most `n` rows, for naming offenders in an error message."""
    return df.limit(n).collect()


# Default largest row count of a dimension that is broadcast: a few tens of MB for
# the narrow key columns a join needs.
BROADCAST_ROWS = 250_000

# Most rows of a larger dimension that a task holds in memory while it looks up lines.
HASHED_ROWS = 1_000_000


def broadcast_limit(spark) -> int:
    """Largest dimension row count that is broadcast to every executor, from
    `spark.retailstar.broadcastMaxRows`."""
    return int(spark.conf.get("spark.retailstar.broadcastMaxRows", str(BROADCAST_ROWS)))


def join_dimension(facts: DataFrame, dim: DataFrame, on: list[str] | str,
                   how: str = "inner", rows: int | None = None) -> DataFrame:
    """Join a dimension, broadcasting it only when its row count is under the limit.

    Beyond the limit the join shuffles; adaptive execution then splits hot keys. Each task
    holds its share of the dimension and looks up the lines as they come, since sorting them
    could take more memory than it has. Only a dimension too large for that is joined by sorting.
    """
    spark = facts.sparkSession
    n = rows if rows is not None else dim.count()
    if n <= broadcast_limit(spark):
        side = F.broadcast(dim)
    elif n <= HASHED_ROWS * int(spark.conf.get("spark.sql.shuffle.partitions")):
        side = dim.hint("shuffle_hash")
    else:
        side = dim
    return facts.join(side, on, how)


# ---------------------------------------------------------------- dimensions

def _location_pairs(staged: DataFrame) -> DataFrame:
    """Each (market2, region) pair of each place key, and its lines: few rows, found by hash."""
    return (staged.where(F.col("market").isNotNull() & F.col("country").isNotNull()
                         & F.col("state").isNotNull() & F.col("city").isNotNull())
            .groupBy(*schemas.LOCATION_KEY, "market2", "region").agg(F.count(F.lit(1)).alias("_n")))


def location_members(staged: DataFrame) -> DataFrame:
    """Per place key: its (market2, region) pairs' smallest and largest, and its lines."""
    pair = F.struct("market2", "region")
    return (_location_pairs(staged).groupBy(*schemas.LOCATION_KEY)
            .agg(F.min(pair).alias("_lo"), F.max(pair).alias("_hi"), F.sum("_n").alias("_lines")))


def location_conflicts(staged: DataFrame) -> DataFrame:
    """Places whose key carries two or more (market2, region) pairs, NULL being a value."""
    return (_location_pairs(staged).groupBy(*schemas.LOCATION_KEY)
            .agg(F.count(F.lit(1)).alias("pair_count"), F.sum("_n").alias("line_count"))
            .where(F.col("pair_count") >= 2))


def _check_locations(members: DataFrame) -> None:
    bad = _first_rows(members.where(~F.col("_lo").eqNullSafe(F.col("_hi"))))
    if bad:
        names = "; ".join("/".join(str(r[c]) for c in schemas.LOCATION_KEY) for r in bad)
        raise LoadError(f"place key with more than one market2/region pair: {names}")


def _location_attrs(members: DataFrame, *extra: str) -> DataFrame:
    return members.select(*extra, *schemas.LOCATION_KEY, F.col("_lo.market2").alias("market2"),
                          F.col("_lo.region").alias("region"))


def location_source(staged: DataFrame) -> DataFrame:
    """Distinct places with their attributes; raises LoadError on a conflicting key."""
    members = location_members(staged)
    _check_locations(members)
    return _location_attrs(members)


def _product_members(staged: DataFrame) -> DataFrame:
    return first_per_key(staged.where(F.col("product_id").isNotNull()), ["product_id"],
                         ["product_name", "sub_category", "category"])


def _check_products(src: DataFrame) -> None:
    bad = _first_rows(src.where(F.col("product_name").isNull()).select("product_id"))
    if bad:
        raise LoadError("product without a name: " + ", ".join(r[0] for r in bad))


def product_source(staged: DataFrame) -> DataFrame:
    """One row per product id from its line with the smallest name, sub-category, category."""
    src = _product_members(staged)
    _check_products(src)
    return src


def customer_source(staged: DataFrame) -> DataFrame:
    """One row per customer id from its line with the smallest name, then segment."""
    return first_per_key(staged.where(F.col("customer_id").isNotNull()), ["customer_id"],
                         ["customer_name", "segment"])


def build_dim_location(staged: DataFrame) -> DataFrame:
    """Location dimension with keys; checks conflicts on the keyed (written) rows."""
    keyed = assign_keys(location_members(staged), schemas.LOCATION_KEY, "location_key")
    _check_locations(keyed)
    return _location_attrs(keyed, "location_key").select(*schemas.DIM_LOCATION_COLUMNS)


def build_dim_product(staged: DataFrame) -> DataFrame:
    """Product dimension with keys; checks names on the keyed (written) rows."""
    keyed = assign_keys(_product_members(staged), schemas.PRODUCT_KEY, "product_key")
    _check_products(keyed)
    return keyed.select(*schemas.DIM_PRODUCT_COLUMNS)


def build_dim_customer(staged: DataFrame) -> DataFrame:
    return assign_keys(customer_source(staged), schemas.CUSTOMER_KEY,
                       "customer_key").select(*schemas.DIM_CUSTOMER_COLUMNS)


def date_bounds(staged: DataFrame) -> DataFrame:
    """One row: the first staged order date and the last staged ship date."""
    return staged.agg(F.min("order_date").alias("first_day"),
                      F.max("ship_date").alias("last_day"))


def build_dim_date(spark, first_day, last_day) -> DataFrame:
    """Every day from `first_day` to `last_day` inclusive; none if either is
    missing or the first is later.

    The days are generated by a distributed range, so the calendar grows with the
    date span, not with the data, and needs no scan.
    """
    n = (last_day - first_day).days + 1 if first_day and last_day else 0
    days = spark.range(max(n, 0)).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("d"))
    return days.select(*[c.alias(name) for name, c in calendar_columns(F.col("d")).items()])


# ---------------------------------------------------------------- upserts

def upsert(target: DataFrame, source: DataFrame, key: list[str], key_col: str,
           attrs: list[str]) -> DataFrame:
    """Insert new members and overwrite known ones, keeping their surrogate keys.

    A member present in the source takes all its source attributes, NULLs included;
    a member absent from it keeps the target's. New members get keys above the
    target's largest key, in natural-key order. Applying the same source twice
    changes nothing. Keys are never NULL.

    The source (one batch's members) is written once and counted. Under the
    broadcast limit it is broadcast to the target's scan, so the target, which
    grows with every batch, is read but never shuffled; above the limit the joins
    shuffle on the key. New members are written too, so they are looked for once.
    """
    spark = target.sparkSession
    path = new_folder(spark, "upsert-source")
    source.select(*key, *attrs).write.parquet(path)
    s = spark.read.parquet(path)
    side = F.broadcast(s) if s.count() <= broadcast_limit(spark) else s
    t = target.select(*key, key_col, *attrs)
    update = side.select(*key, F.struct(*attrs).alias("_new"))
    known = t.join(update, key, "left").select(*key, key_col, *[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{a}")).otherwise(F.col(a)).alias(a) for a in attrs])
    seen = t.select(*key).join(side.select(*key), key, "left_semi")
    path = new_folder(spark, "upsert-new")
    s.join(seen, key, "left_anti").write.parquet(path)
    fresh = spark.read.parquet(path)
    if fresh.isEmpty():
        return known
    top = target.agg(F.max(key_col)).first()[0] or 0
    new = assign_keys(fresh, key, key_col, offset=top)
    return known.unionByName(new.select(*known.columns))


def insert_missing(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Append the source rows whose key the target lacks; ignore the rest."""
    new = source.join(target.select(*key).distinct(), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


# ---------------------------------------------------------------- fact

LINE_ORDER = ["product_id", "quantity", "profit", "sales"]

# The staged columns that a fact row is made of. `row_id` tells lines apart that are equal in `LINE_ORDER`.
FACT_SOURCE = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "city", "state",
               "country", "market", "market2", "region", "product_id", "sales", "quantity", "discount", "profit",
               "shipping_cost", "order_priority"]

# An order of more lines than this is sorted by several tasks.
LARGE_ORDER = 1_000_000


def _line_counts(staged: DataFrame) -> tuple[int, int]:
    """The number of lines, and the most that one order may have.

    Orders are counted in groups by a hash, which takes no more than a few thousand rows to
    find out, and never misses a large one.
    """
    groups = staged.groupBy(F.pmod(F.xxhash64("order_id"), F.lit(4096)).alias("g")).agg(F.count(F.lit(1)).alias("n"))
    lines, largest = groups.agg(F.sum("n"), F.max("n")).first()
    return lines or 0, largest or 0


def number_lines(staged: DataFrame, offset: int = 0, large_order: int = LARGE_ORDER) -> DataFrame:
    """Number each order's staged lines from 1 and give every line a unique `fact_key`.

    Lines are ordered by product_id, quantity, profit and sales ascending with
    NULLs last, then by the remaining columns of `staged` in table order. Identical lines get
    consecutive numbers. `fact_key` is the position among all lines (plus `offset`).

    The lines move once, to tasks that each take a range of whole orders. If an order has more
    than `large_order` lines, one global sort splits it over several tasks, and `line_num` is the
    position minus the order's first one, which takes a join.
    """
    rest = [c for c in schemas.STAGED_COLUMNS if c in staged.columns and c not in ["order_id"] + LINE_ORDER]
    within = [F.col(c).asc_nulls_last() for c in LINE_ORDER + rest]
    lines, largest = _line_counts(staged)
    if largest <= large_order:
        number = F.row_number().over(Window.partitionBy("order_id").orderBy(*within))
        return with_position(in_ranges(staged, lines, "order_id").withColumn("line_num", number), "fact_key", offset)
    ranked = with_ordinal(staged, [F.col("order_id").asc(), *within], "fact_key", offset=offset)
    firsts = ranked.groupBy("order_id").agg(F.min("fact_key").alias("_first"))
    return (ranked.join(firsts, "order_id")
            .withColumn("line_num", (F.col("fact_key") - F.col("_first") + 1).cast("int"))
            .drop("_first"))


def has_keys() -> Column:
    """Whether a line has every key and place attribute that the fact asks for."""
    cond = F.lit(True)
    for c in ["product_id", "customer_id", "market", "market2", "country", "state", "region", "city"]:
        cond = cond & F.col(c).isNotNull()
    return cond


def within_days(lines: DataFrame, first_day, last_day) -> DataFrame:
    """Lines whose dates lie between `first_day` and `last_day`; all lines when a bound is missing."""
    if first_day is None or last_day is None:
        return lines
    lo, hi = F.lit(first_day), F.lit(last_day)
    return lines.where(F.col("order_date").between(lo, hi) & F.col("ship_date").between(lo, hi))


def loadable(lines: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Lines whose keys are all present and, when bounds are given, whose dates lie
    between `first_day` and `last_day`."""
    return within_days(lines.where(has_keys()), first_day, last_day)


@dataclass(frozen=True)
class DimensionSizes:
    location: int
    product: int
    customer: int


def resolve_fact(numbered: DataFrame, dim_location: DataFrame, dim_product: DataFrame,
                 dim_customer: DataFrame, first_day=None, last_day=None,
                 sizes: DimensionSizes | None = None) -> DataFrame:
    """Fact rows of the loadable numbered lines, with their five dimension keys."""
    lines = loadable(numbered, first_day, last_day)
    loc = dim_location.select("location_key", *schemas.LOCATION_KEY)
    prod = dim_product.select("product_key", "product_id")
    cust = dim_customer.select("customer_key", "customer_id")
    facts = join_dimension(lines, loc, schemas.LOCATION_KEY, rows=sizes and sizes.location)
    facts = join_dimension(facts, prod, "product_id", rows=sizes and sizes.product)
    facts = join_dimension(facts, cust, "customer_id", rows=sizes and sizes.customer)
    return facts.select(
        "fact_key", "order_id", "line_num", "location_key", "product_key", "customer_key",
        date_key(F.col("order_date")).alias("order_date_key"),
        date_key(F.col("ship_date")).alias("ship_date_key"),
        "order_date", "ship_date", F.datediff("ship_date", "order_date").alias("delivery_time"),
        "quantity", "sales", "discount", "shipping_cost", "ship_mode", "order_priority",
        F.round("profit", 2).cast(schemas.PROFIT).alias("profit"),
        F.year("order_date").alias("order_year"),
    )
