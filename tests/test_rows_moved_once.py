"""Loads and merges of large extracts move each line as seldom as they can. All rows are made up."""

import datetime as dt

import pytest
from extracts import line, write_delta, write_extract

from retailstar import schemas
from retailstar.operators import modelling as M
from retailstar.operators import staging
from retailstar.operators.storage import read_table
from retailstar.plans import changes, incremental
from retailstar.plans.star import read_quarantine, stage_to


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def staged(spark):
    rows = [line(i, order_id=f"O{i % 4}", product=f"P{i * 7 % 5}", sales=float(i % 3)) for i in range(40)]
    return staging.stage(spark.createDataFrame(rows + rows[:3], schemas.EXTRACT))[0]


def test_numbered_lines_are_not_joined_by_order(staged):
    numbered = M.number_lines(staged)
    assert "hashpartitioning(order_id" not in plan_of(numbered)
    assert [r[0] for r in numbered.select("fact_key").orderBy("fact_key").collect()] == list(range(1, 44))


def test_large_orders_get_the_same_numbers(staged):
    def numbers(df):
        return sorted((r.fact_key, r.order_id, r.line_num, r.row_id) for r in df.collect())
    assert numbers(M.number_lines(staged, offset=5, large_order=3)) == numbers(M.number_lines(staged, offset=5))


def test_staging_keeps_date_texts_of_rows_set_aside_only(spark, tmp_path):
    rows = [line(1), line(2, order_date="2014-02-30")]
    stage_to(spark, spark.createDataFrame(rows, schemas.EXTRACT), f"{tmp_path}/staging")
    assert not [p.name for p in (tmp_path / "staging").iterdir() if p.is_dir()]
    texts = read_table(spark, f"{tmp_path}/staging").select("row_id", "order_date_text").collect()
    assert dict(texts) == {1: None, 2: "2014-02-30"}
    assert [(r.row_id, r.order_date, r.ship_date, r.reason) for r in read_quarantine(spark, f"{tmp_path}/staging").collect()] \
        == [(2, "2014-02-30", "2014-03-05", "order_date")]


def test_latest_lines_move_once(spark):
    base = spark.createDataFrame([line(1), line(1), line(2)], schemas.EXTRACT)
    at = dt.datetime(2015, 2, 1)
    delta = spark.createDataFrame([line(2, sales=20.0) + (1, at), line(3) + (1, at)], schemas.DELTA)
    latest = incremental.latest_lines(base, delta)
    exchanges = [p for p in plan_of(latest.sortWithinPartitions("row_id")).splitlines() if "Exchange" in p]
    assert len(exchanges) == 1 and "rangepartitioning(row_id" in exchanges[0]
    assert sorted((r.row_id, r.sales, r.source) for r in latest.collect()) == \
        [(1, 10.0, "base"), (2, 20.0, "delta"), (3, 10.0, "delta")]


def test_restatement_merges_only_what_it_reports(spark, tmp_path, monkeypatch):
    write_extract(spark, tmp_path, [line(1), line(2)])
    write_delta(spark, tmp_path, [line(2, sales=25.0) + (1,)])
    merged = []

    def latest_lines(base, delta):
        merged.append(base.columns)
        return incremental.latest_lines(base, delta)
    monkeypatch.setattr(changes, "latest_lines", latest_lines)
    row = changes.sales_restatement(spark, str(tmp_path)).first()
    assert (row.published_sales, row.current_sales, row.current_line_count) == (20, 35, 2)
    assert not {"product_name", "customer_name", "city"} & set(merged[0])


def test_upsert_reads_a_large_dimension_once(spark, tmp_path):
    spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "id string, key long, name string").write.parquet(f"{tmp_path}/dim")
    target = spark.read.parquet(f"{tmp_path}/dim")
    source = spark.createDataFrame([("b", None)], "id string, name string")
    result = M.upsert(target, source, ["id"], "key", ["name"])
    relations = [p for p in result._jdf.queryExecution().optimizedPlan().toString().splitlines()
                 if "Relation" in p and "key#" in p]
    assert len(relations) == 1
    assert sorted(map(tuple, result.select("id", "key", "name").collect())) == [("a", 1, "x"), ("b", 2, None)]
