"""Queries whose result no single SQL statement states: checked against a
brute-force replay, their error bounds, held-out accuracy or a round trip."""

import duckdb
import pytest
from pyspark.sql import functions as F

import oracle
from retailstar import schemas
from retailstar.plans import approx, models, quality, refresh
from retailstar.plans.incremental import star_incremental_load
from retailstar.plans.star import STAR_FULL_BUILD_SQL, lines, star_of
from retailstar.sources import table_path


def test_incremental_load_equals_batch_by_batch_replay(spark, sf001):
    """Replays the incremental-load rules with plain SQL, one batch at a time."""
    con = duckdb.connect()
    delta = f"read_parquet('{table_path(sf001, 'store_lines_delta')}')"
    con.execute(f"CREATE VIEW store_lines AS SELECT * FROM read_parquet('{table_path(sf001, 'store_lines')}')")
    con.execute(f"CREATE TABLE fact AS {STAR_FULL_BUILD_SQL}")
    batches = [r[0] for r in con.execute(f"SELECT DISTINCT batch_seq FROM {delta} ORDER BY 1").fetchall()]
    cols = ", ".join(schemas.EXTRACT_NAMES)
    for seq in batches:
        con.execute(f"CREATE OR REPLACE VIEW store_lines AS SELECT {cols} FROM {delta} WHERE batch_seq = {seq}")
        con.execute(f"CREATE OR REPLACE TEMP TABLE batch AS {STAR_FULL_BUILD_SQL}")
        con.execute("INSERT INTO fact SELECT * FROM batch b WHERE NOT EXISTS "
                    "(SELECT 1 FROM fact f WHERE f.order_id = b.order_id AND f.line_num = b.line_num)")
    got = oracle.rows_of_spark(star_incremental_load(spark, sf001))
    want = oracle.rows_of_sql(con, "SELECT * FROM fact")
    assert len(got) == len(want) and got == want


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    est = approx.approx_distinct_customers_by_market_month(spark, sf001)
    exact = (lines(star_of(spark, sf001), "market", "order_date", "customer_id")
             .groupBy("market", F.trunc("order_date", "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("lc")))
    both = est.join(exact, ["market", "month"], "full_outer")
    assert both.where(F.col("n").isNull() | F.col("approx_customers").isNull()).count() == 0
    assert both.where(F.abs(F.col("approx_customers") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    assert both.where(F.col("line_count") != F.col("lc")).count() == 0


def test_approx_profit_quantiles_within_one_percent_of_rank(spark, sf001):
    q = {r.category: r for r in approx.approx_profit_quantiles(spark, sf001).collect()}
    profits = (lines(star_of(spark, sf001), "category", "profit").where(F.col("profit").isNotNull())
               .select("category", F.col("profit").cast("double").alias("v")))
    for cat, row in q.items():
        vals = sorted(r.v for r in profits.where(F.col("category").eqNullSafe(F.lit(cat))).collect())
        n = len(vals)
        assert row.line_count == n
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert below <= p * n + 0.01 * n and upto >= p * n - 0.01 * n, (cat, p)


def test_approx_heavy_products_bounds(spark, sf001):
    got = {(r.market, r.product_id): r.approx_line_count
           for r in approx.approx_heavy_products(spark, sf001).collect()}
    per = lines(star_of(spark, sf001), "market", "product_id").groupBy("market", "product_id").count()
    totals = {r.market: r.m for r in per.groupBy("market").agg(F.sum("count").alias("m")).collect()}
    for r in per.collect():
        m = totals[r.market]
        if r["count"] >= 0.01 * m:
            assert (r.market, r.product_id) in got
        if r["count"] < 0.005 * m:
            assert (r.market, r.product_id) not in got
        if (r.market, r.product_id) in got:
            assert abs(got[(r.market, r.product_id)] - r["count"]) <= 0.005 * m


def test_approx_outlier_flags_differ_only_near_fences(spark, sf001):
    exact = quality.dq_iqr_outliers(spark, sf001)
    est = quality.approx_iqr_outliers(spark, sf001)
    n = exact.count()
    assert est.count() == n
    diff = exact.exceptAll(est).count()
    assert diff <= 0.005 * n, diff
    nulls = [F.col(c).isNull() for c in ("sales_outlier", "profit_outlier", "shipping_cost_outlier")]
    for flag in nulls:
        assert est.where(flag).count() == exact.where(flag).count()


def test_churn_model_beats_chance_on_held_out_customers(spark, sf001):
    auc = models.churn_holdout_auc(star_of(spark, sf001))
    assert auc > 0.6, auc
    scores = models.churn_propensity_model(spark, sf001)
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scores.count() == scores.select("customer_id").distinct().count()


def test_kmeans_segments_every_customer_once(spark, sf001):
    seg = models.rfm_kmeans_segments(spark, sf001)
    n = star_of(spark, sf001).fact.select("customer_key").distinct().count()
    assert seg.count() == n == seg.select("customer_id").distinct().count()
    assert seg.where((F.col("cluster") < 0) | (F.col("cluster") >= 5)).count() == 0


def test_forecast_six_months_per_market_and_backtest(spark, sf001):
    fc = models.monthly_sales_forecast(spark, sf001)
    markets = star_of(spark, sf001).dim_location.select("market").distinct().count()
    assert fc.count() == 6 * markets
    assert fc.where(F.col("forecast_sales") < 0).count() == 0
    mape = models.forecast_backtest_error(star_of(spark, sf001)).collect()
    assert len(mape) == markets and all(r.mape is not None for r in mape)


@pytest.fixture(scope="module")
def listing(spark, sf001):
    return {r.report: r for r in refresh.warehouse_report_refresh(spark, sf001).collect()}


@pytest.mark.parametrize("name", ["market_growth", "rfm_scores", "cohort_retention"])
def test_refresh_writes_each_report_whole(spark, sf001, listing, name):
    assert set(listing) == set(refresh.REPORTS)
    written = spark.read.parquet(listing[name].path)
    direct = refresh.REPORTS[name](spark, sf001)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
    assert listing[name].row_count == direct.count()
