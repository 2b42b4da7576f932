"""Staging: validate the date texts of an extract and split it into staged lines and
quarantined rows.

A row is staged when both its order date and ship date parse to real days
(see `functions.dates.parse_date_text`). Staged lines carry date types and the
delivery time in days and lose `weeknum`, which has no business value. Every other
row is set aside with the reason naming the invalid date(s); nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar import schemas
from retailstar.functions.dates import parse_date_text

STATUS = "stage_status"
STAGED, QUARANTINED = "staged", "quarantined"
QUARANTINE_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "reason"]


def retype_dates(df: DataFrame, columns: tuple[str, ...] = ("order_date", "ship_date")
                 ) -> DataFrame:
    """Replace each date text column by its parsed date (NULL where invalid)."""
    return df.withColumns({c: parse_date_text(c) for c in columns})


def with_delivery_time(df: DataFrame) -> DataFrame:
    """Whole days from order to shipment; negative when shipped before the order."""
    return df.withColumn("delivery_time", F.datediff("ship_date", "order_date"))


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(*names)


def conform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Extend a table with NULL-filled columns of the given types where missing."""
    missing = {n: F.lit(None).cast(t) for n, t in columns.items() if n not in df.columns}
    return df.withColumns(missing) if missing else df


def _reason(order_ok: Column, ship_ok: Column) -> Column:
    return (F.when(~order_ok & ~ship_ok, "both")
            .when(~order_ok, "order_date")
            .when(~ship_ok, "ship_date"))


def classify(extract: DataFrame) -> DataFrame:
    """One pass over the extract: every row with parsed dates, its raw date texts,
    the quarantine reason (NULL when staged) and `stage_status`.

    Writing this once gives both the staged table and the quarantine without parsing the
    extract twice.
    """
    parsed = extract.withColumns({
        "order_date_text": F.col("order_date"),
        "ship_date_text": F.col("ship_date"),
        "order_date": parse_date_text("order_date"),
        "ship_date": parse_date_text("ship_date"),
    })
    reason = _reason(F.col("order_date").isNotNull(), F.col("ship_date").isNotNull())
    return (with_delivery_time(parsed)
            .withColumn("reason", reason)
            .withColumn(STATUS, F.when(F.col("reason").isNull(), STAGED).otherwise(QUARANTINED)))


def staged_lines(classified: DataFrame) -> DataFrame:
    """Staged lines: dates typed, delivery_time added, weeknum dropped."""
    return classified.where(F.col(STATUS) == STAGED).select(*schemas.STAGED_COLUMNS)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Rows set aside, with their raw date texts and the reason."""
    return (classified.where(F.col(STATUS) == QUARANTINED)
            .select("row_id", "order_id", F.col("order_date_text").alias("order_date"),
                    F.col("ship_date_text").alias("ship_date"), "reason"))


def stage(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an extract into (staged lines, quarantined rows), lazily."""
    c = classify(extract)
    return staged_lines(c), quarantined_rows(c)
