"""No task of a load sorts more lines than fit its memory, however large the extract. All rows are made up."""

import pytest
from extracts import line

from retailstar import schemas
from retailstar.operators import modelling as M
from retailstar.operators import staging, storage


@pytest.fixture
def staged(spark):
    rows = [line(i, order_id=f"O{i % 9}", product=f"P{i * 7 % 5}") for i in range(60)]
    return staging.stage(spark.createDataFrame(rows, schemas.EXTRACT))[0]


def test_tasks_grow_in_number_with_the_lines(staged, monkeypatch):
    def numbers():
        return sorted((r.fact_key, r.order_id, r.line_num, r.row_id) for r in M.number_lines(staged).collect())
    expected = numbers()
    ranges = []
    monkeypatch.setattr(storage, "SORTED_ROWS", 3)
    monkeypatch.setattr(M, "in_ranges", lambda *a: ranges.append(storage.in_ranges(*a)) or ranges[-1])
    assert numbers() == expected
    plan = ranges[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in plan and ", 20" in plan.splitlines()[0]


def test_fact_is_written_by_as_many_tasks_as_its_rows_need(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "SORTED_ROWS", 3)
    fact = spark.range(60).selectExpr("id AS fact_key", "DATE'2014-01-01' AS order_date", "2014 AS order_year")
    storage.write_fact(fact, f"{tmp_path}/fact", rows=60)
    assert len(list((tmp_path / "fact").rglob("*.parquet"))) > 8
    assert spark.read.parquet(f"{tmp_path}/fact").count() == 60


def test_lines_are_not_sorted_to_join_a_large_dimension(spark, monkeypatch):
    monkeypatch.setattr(M, "broadcast_limit", lambda spark: 1)
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "line long, id string")
    dim = spark.createDataFrame([("a", 10), ("b", 20)], "id string, key long")
    joined = M.join_dimension(facts, dim, "id", rows=2)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert sorted((r.line, r.key) for r in joined.collect()) == [(1, 10), (2, 20), (3, 20)]
