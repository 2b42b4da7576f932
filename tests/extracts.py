"""Small extracts for tests. All rows are made up."""

import datetime as dt

from retailstar import schemas


def line(row_id, order_id="O1", order_date="2014-03-01", product="P1", customer="C1", **other):
    values = dict(row_id=row_id, order_id=order_id, order_date=order_date, ship_date="2014-03-05",
                  ship_mode="First Class", customer_id=customer, customer_name="A B", segment="Consumer",
                  city="Town", state="State", country="Country", market="EU", market2="EU", region="North",
                  product_id=product, category="Office", sub_category="Paper", product_name="Paper A4",
                  sales=10.0, quantity=1, discount=0.0, profit=2.0, shipping_cost=1.0,
                  order_priority="High", weeknum=9, order_year=2014) | other
    return tuple(values.get(c) for c in schemas.EXTRACT_NAMES)


def write_extract(spark, folder, rows, mode="overwrite"):
    spark.createDataFrame(rows, schemas.EXTRACT).coalesce(1).write.mode(mode).parquet(f"{folder}/store_lines.parquet")


def write_delta(spark, folder, rows, mode="append"):
    at = dt.datetime(2015, 2, 1)
    rows = [r[:-1] + (r[-1], at) for r in rows]
    spark.createDataFrame(rows, schemas.DELTA).coalesce(1).write.mode(mode).parquet(f"{folder}/store_lines_delta.parquet")


def lines_of(df):
    return sorted((r.order_id, r.line_num, r.product_id) for r in df.collect())
