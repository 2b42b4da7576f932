"""Refreshing every report: load the star once, then compute and write each sales
and customer analysis to its own folder.

All analyses read the same written star, so the load is paid once. Each report is
written as Parquet under `<output>/<name>`; the returned table lists the reports
with their row counts, read back from what was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.storage import new_folder, read_table, write_table
from retailstar.plans import customers, models, reports, sales
from retailstar.plans.star import star_of

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "market_growth": sales.market_growth,
    "market_growth_chronological": sales.market_growth_chronological,
    "subcategory_ranking": sales.subcategory_ranking,
    "country_contribution": sales.country_contribution,
    "discount_profit_trend": sales.discount_profit_trend,
    "discount_profit_trend_same_precision": sales.discount_profit_trend_same_precision,
    "delivery_by_ship_mode": sales.delivery_by_ship_mode,
    "delivery_by_region_segment": sales.delivery_by_region_segment,
    "top_country_subcategories": sales.top_country_subcategories,
    "seasonal_performance": sales.seasonal_performance,
    "top_products": sales.top_products,
    "subcategory_profit_share": sales.subcategory_profit_share,
    "market_year_kpis": reports.market_year_kpis,
    "monthly_sales_trend": reports.monthly_sales_trend,
    "discount_band_profitability": reports.discount_band_profitability,
    "ship_mode_delivery_profile": reports.ship_mode_delivery_profile,
    "order_priority_delivery": reports.order_priority_delivery,
    "shipping_cost_share": reports.shipping_cost_share,
    "segment_category_margin": reports.segment_category_margin,
    "repeat_purchase_interval": reports.repeat_purchase_interval,
    "customer_lifetime_value": reports.customer_lifetime_value,
    "order_summary": reports.order_summary,
    "product_year_performance": reports.product_year_performance,
    "discount_profit_correlation": reports.discount_profit_correlation,
    "late_shipment_report": reports.late_shipment_report,
    "rfm_scores": customers.rfm_scores,
    "rfm_scores_high_is_best": customers.rfm_scores_high_is_best,
    "rfm_segment_profile": customers.rfm_segment_profile,
    "rfm_segment_share": customers.rfm_segment_share,
    "recency_quintiles": customers.recency_quintiles,
    "customer_activity_counts": customers.customer_activity_counts,
    "inactive_customers": customers.inactive_customers,
    "monthly_churn": customers.monthly_churn,
    "monthly_churn_by_last_activity": customers.monthly_churn_by_last_activity,
    "cohort_retention": customers.cohort_retention,
    "cohort_retention_elapsed": customers.cohort_retention_elapsed,
    "customer_profile": customers.customer_profile,
    "rfm_kmeans_segments": models.rfm_kmeans_segments,
    "churn_propensity_model": models.churn_propensity_model,
    "monthly_sales_forecast": models.monthly_sales_forecast,
}


def refresh_reports(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write every report under `output` (a new folder if not given) and list them."""
    star_of(spark, source_dir)
    out = output or new_folder(spark, "reports")
    listing = None
    for name, query in REPORTS.items():
        path = f"{out}/{name}"
        write_table(query(spark, source_dir), path, mode="overwrite")
        part = read_table(spark, path).agg(F.lit(name).alias("report"), F.lit(path).alias("path"),
                                           F.count(F.lit(1)).alias("row_count"))
        listing = part if listing is None else listing.unionByName(part)
    return listing


def warehouse_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_reports(spark, source_dir)
