"""Hand-worked small cases and invariants of the operators, on rows built here.

All ids, names and places in these rows are made up for the tests.
"""

import datetime as dt
import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.dates import calendar_columns, parse_date_text
from retailstar.functions.numeric import growth_pct, percentage
from retailstar.functions.ordering import with_buckets, with_ordinal
from retailstar.operators import modelling as M
from retailstar.operators import quality as Q
from retailstar.operators import staging
from retailstar.plans.customers import OTHERS, RFM_RULES, rfm_segment


def _extract_rows(spark, rows):
    """Extract rows from partial dicts; every other column is NULL."""
    full = [tuple(r.get(c) for c in schemas.EXTRACT_NAMES) for r in rows]
    return spark.createDataFrame(full, schemas.EXTRACT)


def test_date_texts(spark):
    texts = ["2013-02-28", " 2013-02-28 ", "28-02-2013", "2013-02-28 00:00:00", "2013-02-30",
             "31/13/2012", "N/A", "", "  ", None, "2013-2-28", "2013-02-28 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    day = dt.date(2013, 2, 28)
    assert got == [day, day, day, day] + [None] * 8


def test_quarantine_reasons(spark):
    ex = _extract_rows(spark, [
        {"row_id": 1, "order_id": "A", "order_date": "2013-01-02", "ship_date": "2013-01-05"},
        {"row_id": 2, "order_id": "A", "order_date": "bad", "ship_date": "2013-01-05"},
        {"row_id": 3, "order_id": "B", "order_date": "2013-01-02", "ship_date": None},
        {"row_id": 4, "order_id": "B", "order_date": "", "ship_date": "31-02-2013"},
    ])
    staged, quarantined = staging.stage(ex)
    assert [r.delivery_time for r in staged.collect()] == [3]
    assert "weeknum" not in staged.columns
    reasons = {r.row_id: (r.reason, r.order_date) for r in quarantined.collect()}
    assert reasons == {2: ("order_date", "bad"), 3: ("ship_date", "2013-01-02"), 4: ("both", "")}


def test_first_per_key_takes_smallest_name_nulls_last(spark):
    df = spark.createDataFrame([("p", "b", "x"), ("p", "a", "z"), ("p", None, "a"),
                                ("q", None, "c")], "product_id string, product_name string, category string")
    got = {r.product_id: (r.product_name, r.category) for r in
           M.first_per_key(df, ["product_id"], ["product_name", "category"]).collect()}
    assert got == {"p": ("a", "z"), "q": (None, "c")}


def test_product_without_name_fails(spark):
    df = spark.createDataFrame([("p", None, None, None)],
                               "product_id string, product_name string, sub_category string, category string")
    with pytest.raises(M.LoadError, match="p"):
        M.product_source(df)


def test_location_conflict_names_the_place(spark):
    cols = "market string, country string, state string, city string, market2 string, region string"
    df = spark.createDataFrame([("M", "C", "S", "Town", "X", "North"),
                                ("M", "C", "S", "Town", "X", "South"),
                                ("M", "C", "S", "Other", None, None)], cols)
    with pytest.raises(M.LoadError, match="Town"):
        M.location_source(df)
    assert M.location_conflicts(df).count() == 1


def test_location_null_region_is_one_pair(spark):
    cols = "market string, country string, state string, city string, market2 string, region string"
    df = spark.createDataFrame([("M", "C", "S", "Town", None, None)] * 3, cols)
    assert M.location_source(df).count() == 1


def test_upsert_overwrites_with_nulls_and_keeps_keys(spark):
    target = spark.createDataFrame([(1, "a", "North"), (2, "b", "East"), (7, "c", "West")],
                                   "k long, id string, region string")
    source = spark.createDataFrame([("a", None), ("d", "South"), ("e", "Up")],
                                   "id string, region string")
    out = {r.id: (r.k, r.region) for r in M.upsert(target, source, ["id"], "k", ["region"]).collect()}
    assert out == {"a": (1, None), "b": (2, "East"), "c": (7, "West"), "d": (8, "South"), "e": (9, "Up")}
    again = M.upsert(spark.createDataFrame([(k, i, r) for i, (k, r) in out.items()],
                                           "k long, id string, region string"),
                     source, ["id"], "k", ["region"])
    assert {r.id: (r.k, r.region) for r in again.collect()} == out


def test_insert_missing_ignores_known_keys(spark):
    target = spark.createDataFrame([("o1", 1, 10.0)], "order_id string, line_num int, v double")
    source = spark.createDataFrame([("o1", 1, 99.0), ("o1", 2, 5.0)], "order_id string, line_num int, v double")
    got = sorted(tuple(r) for r in M.insert_missing(target, source, ["order_id", "line_num"]).collect())
    assert got == [("o1", 1, 10.0), ("o1", 2, 5.0)]


def test_calendar_day(spark):
    d = spark.createDataFrame([(dt.date(2024, 5, 5),)], "d date")
    r = d.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()]).first()
    assert (r.date_key, r.quarter, r.month_name, r.day_name, r.day_of_week, r.is_weekend) == \
        (20240505, 2, "may      ", "sunday   ", 0, True)


def test_calendar_empty_when_first_after_last(spark):
    assert M.build_dim_date(spark, dt.date(2024, 5, 6), dt.date(2024, 5, 5)).count() == 0
    assert M.build_dim_date(spark, None, None).count() == 0
    assert M.build_dim_date(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).count() == 3


def test_identical_lines_get_two_numbers(spark):
    line = {"row_id": 5, "order_id": "O", "order_date": "2013-01-02", "ship_date": "2013-01-03",
            "product_id": "P", "quantity": 1, "sales": 2.0, "profit": 0.5}
    other = dict(line, row_id=6, product_id="A")
    staged, _ = staging.stage(_extract_rows(spark, [line, line, other]))
    got = sorted((r.product_id, r.line_num) for r in M.number_lines(staged).collect())
    assert got == [("A", 1), ("P", 2), ("P", 3)]


def test_line_numbers_restart_per_order_and_put_nulls_last(spark):
    rows = [{"row_id": i, "order_id": o, "order_date": "2013-01-02", "ship_date": "2013-01-03",
             "product_id": p} for i, (o, p) in enumerate([("O1", "b"), ("O1", None), ("O1", "a"),
                                                          ("O2", "z"), ("O2", "y")])]
    staged, _ = staging.stage(_extract_rows(spark, rows))
    got = {(r.order_id, r.product_id): r.line_num for r in M.number_lines(staged).collect()}
    assert got == {("O1", "a"): 1, ("O1", "b"): 2, ("O1", None): 3, ("O2", "y"): 1, ("O2", "z"): 2}


@pytest.mark.parametrize("n", [0, 1, 3, 13, 997])
def test_distributed_ordinal_and_buckets_match_window_functions(spark, n):
    df = spark.range(n).select((F.col("id") * 7919 % 101).alias("v"), F.col("id").cast("string").alias("k"))
    df = df.repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = {r.k: (r.ordinal, r.bucket) for r in
            with_buckets(with_ordinal(df, order, "ordinal"), order, "bucket").collect()}
    w = Window.orderBy(*order)
    ref = {r.k: (r.rn, r.nt) for r in df.select("k", F.row_number().over(w).alias("rn"),
                                                F.ntile(5).over(w).alias("nt")).collect()}
    assert ours == ref


def test_thirteen_customers_fill_buckets_3_3_3_2_2(spark):
    df = spark.range(13).select(F.col("id").cast("string").alias("k"))
    got = with_buckets(df, [F.col("k")], "b").groupBy("b").count().orderBy("b").collect()
    assert [r["count"] for r in got] == [3, 3, 3, 2, 2]


def test_rfm_rules_cover_combinations_as_worked_out(spark):
    combos = spark.createDataFrame(list(itertools.product(range(1, 6), repeat=3)), "r int, f int, m int")
    seg = combos.select(rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count()
    counts = {r.s: r["count"] for r in seg.collect()}
    expected = {"Champions": 8, "Loyal Customers": 10, "Potential Loyalists": 12,
                "New Customers": 14, "Promising": 4, "Cannot Lose Them": 8, "At Risk": 10,
                "Big Spenders": 12, "Need Attention": 1, "About to Sleep": 18, OTHERS: 28}
    assert counts == expected
    assert {name for name, *_ in RFM_RULES} - set(counts) == {"Hibernating", "Lost"}


def test_iqr_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    assert Q.exact_quantiles(df, "x", [0.25, 0.75]) == [2.0, 4.0]
    flagged = Q.flag_outliers(df, ["x"], ["x"]).collect()
    assert sorted((r.x, r.x_outlier) for r in flagged if r.x is not None) == \
        [(1.0, False), (2.0, False), (3.0, False), (4.0, False), (100.0, True)]
    assert [r.x_outlier for r in flagged if r.x is None] == [None]


def test_growth_and_share_rounding(spark):
    df = spark.createDataFrame([(300, 100, 150, -50, 0)], "c long, p long, a long, b long, z long")
    r = df.select(growth_pct("c", "p").alias("g"), percentage("a", F.col("a") + F.col("b")).alias("s1"),
                  percentage("b", F.col("a") + F.col("b")).alias("s2"),
                  growth_pct("c", "z").alias("none")).first()
    assert (r.g, r.s1, r.s2, r.none) == (200.0, 150.0, -50.0, None)
    half = spark.createDataFrame([(1, 8)], "n long, d long").select(percentage("n", "d", 1)).first()[0]
    assert half == 12.5


def test_violation_counts_always_list_every_rule(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "quantity int")
    got = {r.rule: r.row_count for r in Q.count_violations(df, {
        "neg": F.col("quantity") < 0, "big": F.col("quantity") > 100}).collect()}
    assert got == {"neg": 1, "big": 0}


def test_profile_counts_nulls_not_blanks(spark):
    df = spark.createDataFrame([("", 1), (None, None), (" ", 2)], "a string, b int")
    got = [tuple(r) for r in Q.profile_columns(df).collect()]
    assert got == [(1, "a", "string", 1), (2, "b", "int", 1)]


def test_unique_check_skips_null_keys(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", None), ("a", None), ("b", "x")],
                               "o string, p string")
    assert Q.check_unique(df, ["o", "p"], "t.o+p unique").first().violation_count == 1


def test_fact_of_one_busy_day_spreads_over_tasks_and_reads_back_whole(spark):
    from retailstar.operators.storage import new_folder, write_fact
    day = dt.date(2014, 3, 1)
    rows = spark.range(1, 20001).select(
        F.col("id").alias("fact_key"), (F.col("id") % 7).cast("string").alias("order_id"),
        F.lit(day).alias("order_date"), F.lit(2014).alias("order_year"))
    path = new_folder(spark, "busy-day")
    # Adaptive execution would merge these few rows into one partition; keep the
    # range partitions as planned so the split inside the day is visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_fact(rows, path)
    finally:
        spark.conf.set(key, before)
    back = spark.read.parquet(path)
    assert back.count() == 20000
    assert back.agg(F.count_distinct("fact_key")).first()[0] == 20000
    files = back.select(F.input_file_name()).distinct().count()
    assert files > 1
