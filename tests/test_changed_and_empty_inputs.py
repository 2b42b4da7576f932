"""Extracts that grow, arrive in parts or hold nothing loadable. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from extracts import line, lines_of, write_delta, write_extract
from retailstar.functions.dates import parse_date_text
from retailstar.functions.numeric import percentage
from retailstar.plans import incremental, quality, star
from retailstar.plans.star import loaded_lines
from retailstar.streaming import delta, star_stream


def test_rows_added_to_an_extract_show_up_in_the_same_session(spark, tmp_path):
    write_extract(spark, tmp_path, [line(1)])
    assert star.star_full_build(spark, str(tmp_path)).count() == 1
    write_extract(spark, tmp_path, [line(2, "O2"), line(3, "O3")], "append")
    assert star.star_full_build(spark, str(tmp_path)).count() == 3


def test_extract_batch_split_over_two_stream_runs_is_applied_whole(spark, tmp_path):
    source = str(tmp_path)
    write_extract(spark, source, [line(1)])
    base = star.star_of(spark, source)
    path, root = f"{source}/store_lines_delta.parquet", f"{source}/stream"
    write_delta(spark, source, [line(10, "O10") + (1,)])
    first = star_stream.run_star_stream(spark, base, path, root)
    assert lines_of(loaded_lines(first)) == [("O1", 1, "P1"), ("O10", 1, "P1")]
    write_delta(spark, source, [line(11, "O21", customer="C2") + (1,), line(12, "O22") + (2,)])
    second = star_stream.run_star_stream(spark, base, path, root)
    assert lines_of(loaded_lines(second)) == lines_of(incremental.star_incremental_load(spark, source))
    assert ("O21", 1, "P1") in lines_of(loaded_lines(second))
    keys = {r.customer_id: r.customer_key for r in first.dim_customer.collect()}
    assert keys.items() <= {r.customer_id: r.customer_key for r in second.dim_customer.collect()}.items()


@pytest.mark.parametrize("rows", [[], [line(1, order_date="N/A")], [line(1, product="P9"), line(2, order_date=None)][1:]])
def test_extract_without_a_loadable_line_gives_empty_results(spark, tmp_path, rows):
    write_extract(spark, tmp_path, rows)
    source = str(tmp_path)
    assert star.star_full_build(spark, source).count() == 0
    assert quality.staging_quarantine(spark, source).count() == len(rows)
    assert quality.dq_row_reconciliation(spark, source).count() == 3


def test_stream_without_late_lines_dates_or_customers_gives_empty_tables(spark, tmp_path):
    write_delta(spark, tmp_path, [line(1, order_date="N/A", customer=None) + (1,)])
    done = delta.run_delta_stream(spark, f"{tmp_path}/store_lines_delta.parquet", f"{tmp_path}/stream")
    for table in (delta.late_alerts, delta.market_daily, delta.customer_activity):
        assert table(spark, done).count() == 0


def test_text_with_a_line_break_is_no_date(spark):
    got = spark.createDataFrame([("2013-02-28\n",), (" 2013-02-28 ",)], "t string").select(parse_date_text("t")).collect()
    assert [r[0] for r in got] == [None, dt.date(2013, 2, 28)]


def test_percentage_just_below_a_tie_is_rounded_down(spark):
    got = spark.sql("""SELECT * FROM VALUES (50000000D, 1000000000001D), (50000000D, 1000000000000D),
                       (-50000000D, 1000000000000D), (1D, 0D), (1D, 3D) AS t(n, d)""").select(percentage("n", "d")).collect()
    assert [r[0] for r in got] == [0.0, 0.01, -0.01, None, 33.33]


def test_planted_key_faults_are_counted(spark, tmp_path):
    write_extract(spark, tmp_path, [line(1), line(2, "O2", product="P2")])
    built = star.star_of(spark, str(tmp_path))
    tables = {n: getattr(built, n) for n in ("dim_location", "dim_product", "dim_customer", "dim_date")}
    tables["fact_sales"] = built.fact
    sound = quality.check_star(tables).collect()
    assert len(sound) == 15 and not any(r.violation_count for r in sound)
    tables["fact_sales"] = built.fact.union(built.fact.withColumn("product_key", F.lit(99).cast("long")))
    tables["dim_customer"] = built.dim_customer.union(built.dim_customer)
    found = {r.constraint_name: r.violation_count for r in quality.check_star(tables).collect() if r.violation_count}
    assert found == {"fact_sales.product_key references dim_product": 2, "fact_sales.fact_key unique": 2,
                     "fact_sales.order_id+line_num unique": 2, "dim_customer.customer_key unique": 1,
                     "dim_customer.customer_id unique": 1}
