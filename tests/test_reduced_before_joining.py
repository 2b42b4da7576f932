"""Large dimensions meet totals instead of single lines, and no task ranks a whole group."""

import oracle
import pytest
from pyspark.sql import functions as F

from retailstar.functions.ordering import rank_desc, top_ranked
from retailstar.operators import modelling
from retailstar.plans import approx, reports, sales

CHANGED = [(sales, "delivery_by_region_segment"), (sales, "top_products"), (sales, "subcategory_ranking"),
           (sales, "country_contribution"), (sales, "discount_profit_trend"), (reports, "order_summary"),
           (reports, "segment_category_margin"), (reports, "repeat_purchase_interval")]


@pytest.fixture
def large_dimensions(spark):
    """Treats every dimension as too large to broadcast, and keeps Spark from doing so."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.retailstar.broadcastMaxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.retailstar.broadcastMaxRows")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


@pytest.mark.parametrize("module,name", CHANGED)
def test_lines_are_added_up_before_large_dimensions_are_joined(spark, sf001, large_dimensions, module, name):
    df = getattr(module, name)(spark, sf001)
    # The plan lists each operator above its inputs, and the fact is every join's first input.
    plan = _plan(df)
    fact = next(i for i, line in enumerate(plan) if "Relation" in line and "fact_key" in line)
    joins = [i for i, line in enumerate(plan[:fact]) if "Join" in line]
    assert joins and any("Aggregate" in line for line in plan[joins[-1]:fact])
    oracle.assert_same(df, oracle.duck(sf001), getattr(module, name.upper() + "_SQL"), name)


def test_heavy_products_are_the_same_with_large_dimensions(spark, sf001, request):
    few = {"share": 0.0005}
    small = oracle.rows_of_spark(approx.approx_heavy_products(spark, sf001, **few))
    request.getfixturevalue("large_dimensions")
    df = approx.approx_heavy_products(spark, sf001, **few)
    assert small and oracle.rows_of_spark(df) == small
    assert not any("Window" in line for line in _plan(df))


def test_best_rows_are_kept_before_rows_move(spark):
    rows = [("a", i, i // 3) for i in range(300)] + [("a", 300 + i, None) for i in range(4)] + [("b", 1, -5)]
    df = spark.createDataFrame(rows, "g string, id int, v int").repartition(6)
    best = top_ranked(df, "v", ["g"], 4, "place")
    every = df.withColumn("place", rank_desc("v", "g")).where("place <= 4")
    assert sorted(map(str, best.collect())) == sorted(map(str, every.collect()))
    assert best.count() == 6 + 4 + 1
    assert "WindowGroupLimit" in best._jdf.queryExecution().executedPlan().toString()


def test_first_row_of_each_key_merges_equal_rows_first(spark):
    rows = [("k", "b", None), ("k", "a", "y"), ("k", "a", "x"), ("k", "a", "x"), (None, None, "z"), ("m", None, None)]
    df = spark.createDataFrame(rows, "k string, name string, kind string")
    got = modelling.first_per_key(df, ["k"], ["name", "kind"])
    assert {tuple(r) for r in got.collect()} == {("k", "a", "x"), (None, None, "z"), ("m", None, None)}


def test_places_with_two_regions_are_counted_with_missing_ones(spark):
    place = ("M", "Land", "State", "Town")
    rows = [(*place, "A", "R"), (*place, "A", "R"), (*place, "A", None), (*place[:3], "City", "A", "R")]
    staged = spark.createDataFrame(rows, "market string, country string, state string, city string, "
                                         "market2 string, region string")
    conflict = modelling.location_conflicts(staged).select("city", "pair_count", "line_count").collect()
    assert [tuple(r) for r in conflict] == [("Town", 2, 3)]
    assert modelling.location_members(staged).agg(F.sum("_lines")).first()[0] == 4
