"""Stream queries over the later extracts, each reading its table of the session's
delta stream (see `streaming.delta`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar import schemas
from retailstar.plans.star import sql_date
from retailstar.streaming import delta
from retailstar.streaming.star_stream import stream_star_upsert

__all__ = ["delta_stream_ingest", "stream_batch_quality_metrics",
           "stream_customer_last_activity", "stream_late_line_alerts",
           "stream_market_daily_sales", "stream_star_upsert"]


def delta_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct delta rows with their first arrival, appended exactly once."""
    return delta.ingested_lines(spark, delta.processed(spark, source_dir))


def stream_batch_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract batch: rows, repeats, invalid dates and negative quantities."""
    return delta.batch_metrics(spark, delta.processed(spark, source_dir))


def stream_customer_last_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: latest order date, latest extraction and streamed lines."""
    return delta.customer_activity(spark, delta.processed(spark, source_dir))


def stream_late_line_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed lines ordered more than 30 days before their extraction."""
    return delta.late_alerts(spark, delta.processed(spark, source_dir))


def stream_market_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lines, sales and profit per market, late lines included."""
    return delta.market_daily(spark, delta.processed(spark, source_dir))


# ---------------------------------------------------------------- reference SQL
# What each stream query returns once the whole delta table has streamed,
# stated over the table `store_lines_delta`.

_KEY = ", ".join(schemas.EXTRACT_NAMES)

_DISTINCT_CTE = f"""WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY batch_seq, extracted_at) AS rn
                 FROM store_lines_delta) WHERE rn = 1),
d AS (SELECT *, {sql_date('order_date')} AS order_day FROM firsts)"""

DELTA_STREAM_INGEST_SQL = _DISTINCT_CTE + f"\nSELECT {_KEY}, batch_seq, extracted_at FROM d"

STREAM_BATCH_QUALITY_METRICS_SQL = _DISTINCT_CTE + f""",
f AS (SELECT batch_seq, count(*) AS n FROM d GROUP BY batch_seq)
SELECT r.batch_seq, count(*) AS row_count, count(*) - coalesce(any_value(f.n), 0) AS repeat_count,
  count(*) FILTER (WHERE ({sql_date('order_date')}) IS NULL OR ({sql_date('ship_date')}) IS NULL) AS invalid_date_count,
  count(*) FILTER (WHERE quantity < 0) AS negative_quantity_count
FROM store_lines_delta r LEFT JOIN f ON f.batch_seq = r.batch_seq GROUP BY r.batch_seq"""

STREAM_CUSTOMER_LAST_ACTIVITY_SQL = _DISTINCT_CTE + """
SELECT customer_id, max(order_day) AS last_order_date, max(extracted_at) AS last_extracted_at,
  count(*) AS line_count
FROM d WHERE customer_id IS NOT NULL AND order_day IS NOT NULL GROUP BY customer_id"""

STREAM_LATE_LINE_ALERTS_SQL = _DISTINCT_CTE + """
SELECT row_id, order_id, order_day AS order_date, extracted_at,
  CAST(CAST(extracted_at AS DATE) - order_day AS INTEGER) AS lag_days
FROM d WHERE order_day IS NOT NULL AND CAST(extracted_at AS DATE) - order_day > 30"""

STREAM_MARKET_DAILY_SALES_SQL = _DISTINCT_CTE + """
SELECT market, order_day AS order_date, count(*) AS line_count,
  CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS total_sales,
  CAST(sum(CAST(profit AS DECIMAL(28,10))) AS DOUBLE) AS total_profit
FROM d WHERE order_day IS NOT NULL GROUP BY market, order_day"""
