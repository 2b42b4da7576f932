"""Each quality check reports a fault planted in otherwise clean tables.

The faults are made up for the tests: the tables are changed in memory only.
"""

from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.operators import quality as Q
from retailstar.operators import staging
from retailstar.operators.storage import new_folder
from retailstar.plans.quality import distinct_rows
from retailstar.plans.star import build_star, star_of
from retailstar.sources import read_extract, table_path


def _extract(spark, folder):
    return read_extract(spark, table_path(folder, "store_lines"))


def test_negated_quantities_are_counted(spark, sf001):
    ex = _extract(spark, sf001)
    planted = ex.withColumn("quantity", F.when(F.col("row_id") % 101 == 0, -F.abs("quantity"))
                            .otherwise(F.col("quantity")))
    staged, _ = staging.stage(planted)
    rules = {"quantity_negative": F.col("quantity") < 0}
    got = Q.count_violations(staged, rules).first().row_count
    want = staged.where(F.col("quantity") < 0).count()
    assert got == want and got >= staged.where((F.col("row_id") % 101 == 0)
                                               & F.col("quantity").isNotNull()
                                               & (F.col("quantity") != 0)).count() > 0


def test_null_customer_names_show_in_profile(spark, sf001):
    ex = _extract(spark, sf001)
    planted = ex.withColumn("customer_name", F.when(F.col("row_id") % 97 == 0, F.lit(None))
                            .otherwise(F.col("customer_name")))
    prof = {r.column_name: r.null_count for r in Q.profile_columns(planted).collect()}
    base = {r.column_name: r.null_count for r in Q.profile_columns(ex).collect()}
    added = ex.where((F.col("row_id") % 97 == 0) & F.col("customer_name").isNotNull()).count()
    assert prof["customer_name"] == base["customer_name"] + added > base["customer_name"]


def test_missing_region_drops_a_country_from_the_load(spark, sf001):
    ex = _extract(spark, sf001)
    country = ex.groupBy("country").count().orderBy(F.col("count").desc()).first().country
    planted = ex.withColumn("region", F.when(F.col("country") == country, F.lit(None))
                            .otherwise(F.col("region")))
    star = build_star(spark, planted, new_folder(spark, "planted"))
    loc = star.dim_location.where(F.col("country") == country)
    assert loc.count() > 0 and loc.where(F.col("region").isNotNull()).count() == 0
    loaded = star.fact.join(star.dim_location, "location_key").where(F.col("country") == country)
    assert loaded.count() == 0
    assert star.fact.count() < star_of(spark, sf001).fact.count()


def test_removed_products_become_orphans(spark, sf001):
    star = star_of(spark, sf001)
    dim = star.dim_product
    kept = dim.where(F.col("product_key") % 50 != 0)
    orphans = Q.orphans(star.fact, kept, ["product_key"], "product", ["order_id", "line_num"])
    want = star.fact.where(F.col("product_key") % 50 == 0).count()
    assert orphans.count() == want > 0
    assert Q.orphans(star.fact, dim, ["product_key"], "product", ["order_id"]).count() == 0


def test_every_fact_key_resolves(spark, sf001):
    star = star_of(spark, sf001)
    checks = [(star.dim_location, "location_key"), (star.dim_product, "product_key"),
              (star.dim_customer, "customer_key")]
    for dim, key in checks:
        assert Q.orphans(star.fact, dim, [key], key, ["order_id"]).count() == 0
    dates = star.dim_date.select("date_key")
    for key in ("order_date_key", "ship_date_key"):
        assert Q.orphans(star.fact, dates.withColumnRenamed("date_key", key), [key], key,
                         ["order_id"]).count() == 0


def test_declared_unique_order_product_reports_surplus(spark, sf001):
    ex = _extract(spark, sf001)
    got = Q.check_unique(ex, ["order_id", "product_id"], "x").first().violation_count
    complete = ex.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    assert got == complete.count() - complete.select("order_id", "product_id").distinct().count()


def test_csv_extract_round_trip_stages_alike(spark, sf001, tmp_path):
    ex = _extract(spark, sf001)
    path = str(tmp_path / "extract_csv")
    # Spark's CSV writer trims blanks unless told not to; the extract's texts must
    # survive exactly.
    (ex.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_extract(spark, path, fmt="csv")
    assert back.schema == schemas.EXTRACT
    a, _ = staging.stage(ex)
    b, _ = staging.stage(back)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_are_told_apart_by_key_and_hash(spark):
    rows = [(1, "a", None, 0.0), (1, "a", None, -0.0), (1, None, "a", 0.0), (1, "a", None, None), (2, "a", None, 0.0),
            (None, "a", None, 0.0), (None, "a", None, 0.0), (2, "", None, 0.0)]
    table = spark.createDataFrame(rows, "id long, x string, y string, z double")
    found = distinct_rows(table, "id")
    assert found.columns == ["id", "_row"] and found.count() == table.distinct().count() == 6
