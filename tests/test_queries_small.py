"""Queries end to end on small extracts written by the tests themselves.

Names, places and products below are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.plans import customers, reports, sales
from retailstar.plans.star import star_full_build


def _line(row_id, order_date, sales_=100.0, profit=10.0, **kw):
    base = {"row_id": row_id, "order_id": f"O-{row_id}", "order_date": order_date,
            "ship_date": order_date, "ship_mode": "First Class", "customer_id": "C-1",
            "customer_name": "Ann", "segment": "Consumer", "city": "Town", "state": "S",
            "country": "Land", "market": "M", "market2": "M2", "region": "R",
            "product_id": "P-1", "category": "Cat", "sub_category": "Sub",
            "product_name": "Pen", "sales": sales_, "quantity": 1, "discount": 0.1,
            "profit": profit, "shipping_cost": 1.0, "order_priority": "High"}
    base.update(kw)
    return tuple(base.get(c) for c in schemas.EXTRACT_NAMES)


def _extract_dir(spark, rows):
    folder = tempfile.mkdtemp(prefix="retailstar-small-")
    spark.createDataFrame(rows, schemas.EXTRACT).coalesce(1).write.parquet(f"{folder}/store_lines.parquet")
    return folder


def test_market_growth_compares_with_next_smaller_total(spark):
    folder = _extract_dir(spark, [_line(1, "2011-03-01", 100.0, 10.0),
                                  _line(2, "2012-03-01", 300.0, 20.0),
                                  _line(3, "2013-03-01", 200.0, 40.0)])
    got = {r.selling_year: (r.yoy_sales_growth, r.yoy_profit_growth, r.profit_bin)
           for r in sales.market_growth(spark, folder).collect()}
    assert got == {2012: (50.0, 100.0, "High Profit Margin Year"),
                   2013: (100.0, 100.0, "Positive Profit Margin Year")}
    chrono = {r.selling_year: (r.yoy_sales_growth, r.yoy_profit_growth, r.profit_bin)
              for r in sales.market_growth_chronological(spark, folder).collect()}
    assert chrono == {2012: (200.0, 100.0, "Positive Profit Margin Year"),
                      2013: (-33.33, 100.0, "High Profit Margin Year")}


def test_discount_trend_mixed_rounding(spark):
    rows = [_line(1, "2011-03-01", profit=10.40, discount=0.1),
            _line(2, "2012-03-01", profit=10.45, discount=0.2)]
    folder = _extract_dir(spark, rows)
    mixed = {r.order_year: r.yearly_profit_discount_trend
             for r in sales.discount_profit_trend(spark, folder).collect()}
    same = {r.order_year: r.yearly_profit_discount_trend
            for r in sales.discount_profit_trend_same_precision(spark, folder).collect()}
    assert mixed == {2011: "unknown", 2012: "profit dropped but discount increased"}
    assert same == {2011: "unknown", 2012: "both increased"}


def test_monetary_scores_direction(spark):
    rows = [_line(i, "2014-01-01", sales_=10.0 * i, customer_id=f"C-{i}") for i in range(1, 6)]
    folder = _extract_dir(spark, rows)
    default = {r.customer_id: r.monetary_score for r in customers.rfm_scores(spark, folder).collect()}
    best = {r.customer_id: r.monetary_score
            for r in customers.rfm_scores_high_is_best(spark, folder).collect()}
    assert [default[f"C-{i}"] for i in range(1, 6)] == [5, 4, 3, 2, 1]
    assert [best[f"C-{i}"] for i in range(1, 6)] == [1, 2, 3, 4, 5]


def test_activity_cutoff_is_inclusive(spark):
    rows = [_line(1, "2014-12-31", customer_id="A"), _line(2, "2013-12-31", customer_id="B"),
            _line(3, "2013-12-30", customer_id="C")]
    folder = _extract_dir(spark, rows)
    got = {r.status: r.customer_count for r in customers.customer_activity_counts(spark, folder).collect()}
    assert got == {"active": 2, "inactive": 1}


def test_churn_rate_marks_early_months(spark):
    rows = [_line(1, "2013-08-10", customer_id="A"), _line(2, "2013-09-10", customer_id="B"),
            _line(3, "2013-12-20", customer_id="C")]
    folder = _extract_dir(spark, rows)
    got = {r.month_joined: r.monthly_churn_rate for r in customers.monthly_churn(spark, folder).collect()}
    assert got[8] == 100.0 and got[9] == 0.0


def test_cohort_month_index(spark):
    dates = ["2011-03-05", "2012-02-05", "2012-03-05", "2013-01-05", "2013-04-05"]
    folder = _extract_dir(spark, [_line(i, d) for i, d in enumerate(dates)])
    ref = sorted((r.cohort_year_index, r.cohort_month_index)
                 for r in customers.cohort_retention(spark, folder).collect())
    elapsed = sorted((r.cohort_year_index, r.cohort_month_index)
                     for r in customers.cohort_retention_elapsed(spark, folder).collect())
    assert ref == [(0, 0), (1, 0), (1, 11), (2, 13), (2, 22)]
    assert elapsed == [(0, 0), (1, 11), (1, 12), (2, 22), (2, 25)]


def test_top_products_keep_ties(spark):
    profits = [120, 110, 100, 90, 80, 70, 60, 50, 40, 30, 30, 10]
    rows = [_line(i, "2013-05-01", profit=float(p), product_id=f"P-{i}", product_name=f"Name {i}")
            for i, p in enumerate(profits)]
    folder = _extract_dir(spark, rows)
    assert sales.top_products(spark, folder).count() == 11


def test_null_market2_line_is_in_dimension_not_fact(spark):
    rows = [_line(1, "2013-05-01"), _line(2, "2013-05-02", city="Elsewhere", market2=None)]
    folder = _extract_dir(spark, rows)
    loaded = star_full_build(spark, folder)
    assert [r.city for r in loaded.collect()] == ["Town"]
    from retailstar.plans.star import star_of
    assert star_of(spark, folder).dim_location.count() == 2


def test_rebuild_gives_same_tables(spark):
    rows = [_line(i, f"2013-05-{i:02d}", customer_id=f"C-{i % 3}", product_id=f"P-{i % 4}")
            for i in range(1, 20)]
    folder = _extract_dir(spark, rows)
    from retailstar.operators.storage import new_folder
    from retailstar.plans.star import build_star
    from retailstar.sources import read_extract
    a = build_star(spark, read_extract(spark, f"{folder}/store_lines.parquet"), new_folder(spark, "t"))
    b = build_star(spark, read_extract(spark, f"{folder}/store_lines.parquet"), new_folder(spark, "t"))
    for name in ("dim_location", "dim_product", "dim_customer", "dim_date", "fact"):
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def test_fact_scan_prunes_years(spark, sf001):
    from retailstar.plans.star import fact_date_range_scan
    df = fact_date_range_scan(spark, sf001, dt.date(2013, 10, 1), dt.date(2013, 12, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_year" in plan and "PartitionFilters" in plan
    assert df.where(~F.col("order_date").between(dt.date(2013, 10, 1), dt.date(2013, 12, 31))).count() == 0
    assert fact_date_range_scan(spark, sf001, dt.date(2014, 1, 1), dt.date(2013, 1, 1)).count() == 0


@pytest.mark.parametrize("name", ["rfm_scores", "recency_quintiles", "cohort_retention"])
def test_customer_queries_use_no_single_partition_window(spark, sf001, name):
    df = getattr(customers, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ntile" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["rfm_scores", "customer_profile"])
def test_results_do_not_depend_on_broadcasting(spark, sf001, name):
    query = getattr(customers, name)
    broadcast = query(spark, sf001).collect()
    spark.conf.set("spark.retailstar.broadcastMaxRows", "0")
    try:
        df = query(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffled = df.collect()
    finally:
        spark.conf.unset("spark.retailstar.broadcastMaxRows")
    assert "ResolvedHint" not in plan
    assert sorted(map(tuple, broadcast)) == sorted(map(tuple, shuffled))


def test_market_growth_with_dimensions_joined_by_shuffle(spark, sf001):
    spark.conf.set("spark.retailstar.broadcastMaxRows", "0")
    try:
        shuffled = sorted(map(tuple, sales.market_growth(spark, sf001).collect()))
    finally:
        spark.conf.unset("spark.retailstar.broadcastMaxRows")
    assert shuffled == sorted(map(tuple, sales.market_growth(spark, sf001).collect()))


def test_customer_lifetime_value_per_market_and_segment(spark):
    north = {"city": "Ville", "state": "S2", "country": "Land2", "market": "N",
             "market2": "N2", "region": "R2"}
    rows = [_line(1, "2011-03-01", 100.0, 10.0, order_id="O-A"),
            _line(2, "2011-03-01", 50.0, 5.0, order_id="O-A", product_id="P-2",
                  product_name="Ink"),
            _line(3, "2011-03-11", 30.0, -5.0, order_id="O-B"),
            _line(4, "2012-01-01", 20.0, 1.0, order_id="O-C", customer_id="C-2",
                  customer_name="Bo"),
            # Two identical lines of one order: both are loaded, the order counts once.
            _line(5, "2012-05-05", 10.0, 2.0, order_id="O-D", customer_id="C-3",
                  customer_name="Cy", segment="Corporate"),
            _line(6, "2012-05-05", 10.0, 2.0, order_id="O-D", customer_id="C-3",
                  customer_name="Cy", segment="Corporate"),
            _line(7, "2013-01-01", 40.0, 4.0, order_id="O-E", **north)]
    folder = _extract_dir(spark, rows)
    got = {(r.market, r.segment): tuple(r)[2:]
           for r in reports.customer_lifetime_value(spark, folder).collect()}
    assert got == {("M", "Consumer"): (2, 3, 1.5, 100.0, 5.5, 5.0),
                   ("M", "Corporate"): (1, 1, 1.0, 20.0, 4.0, 0.0),
                   ("N", "Consumer"): (1, 1, 1.0, 40.0, 4.0, 0.0)}
