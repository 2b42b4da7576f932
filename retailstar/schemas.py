"""Declared schemas of every table the warehouse reads or writes.

Extracts are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.DateType(), T.BooleanType())
TS_NTZ = T.TimestampNTZType()
PROFIT = T.DecimalType(10, 2)

# The 27 columns of the flat sales extract, in table order.
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S),
    ("ship_mode", S), ("customer_id", S), ("customer_name", S), ("segment", S),
    ("city", S), ("state", S), ("country", S), ("postal_code", S),
    ("market", S), ("market2", S), ("region", S), ("product_id", S),
    ("category", S), ("sub_category", S), ("product_name", S), ("sales", D),
    ("quantity", I), ("discount", D), ("profit", D), ("shipping_cost", D),
    ("order_priority", S), ("weeknum", I), ("order_year", I),
]
EXTRACT_NAMES = [n for n, _ in EXTRACT_COLUMNS]


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


EXTRACT = _struct(EXTRACT_COLUMNS)
DELTA = _struct(EXTRACT_COLUMNS + [("batch_seq", I), ("extracted_at", TS_NTZ)])

RETURNS = _struct([("return_id", L), ("order_id", S), ("product_id", S), ("returned", B)])

LOADED_CUSTOMERS = _struct([("customer_key", L), ("customer_id", S), ("customer_name", S)])
LOADED_PRODUCTS = _struct([("product_key", L), ("product_id", S), ("product_name", S),
                           ("sub_category", S), ("category", S), ("segment", S)])
LOADED_LOCATIONS = _struct([("location_key", L), ("market", S), ("market2", S),
                            ("country", S), ("state", S), ("region", S), ("city", S)])

# Staged lines: the extract with parsed dates and delivery time, without weeknum.
STAGED_COLUMNS = [n for n in EXTRACT_NAMES if n != "weeknum"] + ["delivery_time"]

_TYPES = dict(EXTRACT_COLUMNS) | {"order_date": DT, "ship_date": DT, "delivery_time": I}

# The staged extract with its quarantined rows, their raw date texts and reason.
STAGING = _struct([(n, _TYPES[n]) for n in STAGED_COLUMNS]
                  + [("order_date_text", S), ("ship_date_text", S), ("reason", S), ("stage_status", S)])

# Natural keys of the dimensions.
LOCATION_KEY = ["market", "country", "state", "city"]
PRODUCT_KEY = ["product_id"]
CUSTOMER_KEY = ["customer_id"]

DIM_LOCATION_COLUMNS = ["location_key", "market", "market2", "country", "state", "region", "city"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "sub_category", "category"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_name", "segment"]
DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "month", "quarter", "month_name",
                    "day_name", "day_of_week", "is_weekend"]

FACT_COLUMNS = ["fact_key", "order_id", "line_num", "location_key", "product_key",
                "customer_key", "order_date_key", "ship_date_key", "order_date", "ship_date",
                "delivery_time", "quantity", "sales", "discount", "shipping_cost",
                "ship_mode", "order_priority", "profit", "order_year"]

FACT = _struct([(n, PROFIT if n == "profit" else _TYPES.get(n, I if n == "line_num" else L))
                for n in FACT_COLUMNS])

# Columns of a loaded order line as the warehouse reports it.
LOADED_LINE_COLUMNS = ["order_id", "line_num", "product_id", "customer_id", "market",
                       "country", "state", "city", "order_date", "ship_date",
                       "delivery_time", "quantity", "sales", "discount", "shipping_cost",
                       "ship_mode", "order_priority", "profit"]
