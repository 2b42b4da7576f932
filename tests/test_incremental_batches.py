"""Extract batches that grow, arrive out of order or touch few orders."""

from extracts import line, lines_of, write_delta, write_extract
from pyspark.sql import functions as F

from retailstar.operators.storage import keys_of_orders, new_folder
from retailstar.plans import incremental, star
from retailstar.plans.star import loaded_lines
from retailstar.sources import read_delta
from retailstar.streaming import star_stream


def test_rows_added_to_an_applied_batch_are_loaded(spark, tmp_path):
    source = str(tmp_path)
    write_extract(spark, source, [line(1)])
    write_delta(spark, source, [line(10, "O10") + (1,)])
    assert lines_of(incremental.star_incremental_load(spark, source)) == [("O1", 1, "P1"), ("O10", 1, "P1")]
    write_delta(spark, source, [line(11, "O11") + (1,)])
    assert incremental.star_incremental_load(spark, source).count() == 3


def test_late_rows_of_an_early_batch_do_not_overwrite_later_batches(spark, tmp_path):
    source = str(tmp_path)
    write_extract(spark, source, [line(1)])
    base = star.star_of(spark, source)
    path, root = f"{source}/store_lines_delta.parquet", f"{source}/stream"
    write_delta(spark, source, [line(10, "O10", customer_name="Old") + (1,)])
    write_delta(spark, source, [line(20, "O30", customer_name="New", sales=99.0) + (2,),
                                line(21, "O31", customer="C3") + (2,)])
    first = star_stream.run_star_stream(spark, base, path, root)
    write_delta(spark, source, [line(11, "O30", customer_name="Old", sales=10.0) + (1,)])
    second = star_stream.run_star_stream(spark, base, path, root)
    batch = incremental.incremental_star_of(spark, source)
    for found in (second, batch):
        assert dict(found.dim_customer.select("customer_id", "customer_name").collect()) == {"C1": "New", "C3": "A B"}
    rows, expected = loaded_lines(second), loaded_lines(batch)
    assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
    keys = {r.customer_id: r.customer_key for r in first.dim_customer.collect()}
    assert keys == {r.customer_id: r.customer_key for r in second.dim_customer.collect()}


def test_a_batch_reads_only_the_keys_that_its_orders_can_have(spark, tmp_path):
    source = str(tmp_path)
    write_extract(spark, source, [line(i, f"O{i}") for i in range(500)])
    write_delta(spark, source, [line(900, "O7") + (1,), line(901, "N1") + (1,), line(902, "N1") + (1,)])
    base, state = star.star_of(spark, source), new_folder(spark, "test-state")
    delta = read_delta(spark, f"{source}/store_lines_delta.parquet")
    loaded = incremental.load_batches(spark, base, delta, state)
    assert loaded.fact.count() == 502
    stored = loaded.order_keys
    assert stored.count() == 502
    needed = keys_of_orders(stored, delta.select("order_id"))
    assert {("O7", 1), ("N1", 1), ("N1", 2)} <= set(map(tuple, needed.collect()))
    files = needed.select(F.input_file_name()).distinct().count()
    assert files <= 3 < 60 < stored.select(F.input_file_name()).distinct().count()
    assert "key_part" in needed._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]
    # A restart has nothing left to do.
    again = incremental.load_batches(spark, base, delta, state)
    assert again.fact.where(F.col("order_id") == "N1").count() == 2
