"""Sales metrics for a delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.dashboard import refresh_dashboard
from tillhouse.jobs.mart import merge_mart
from tillhouse.plans import sales
from tillhouse.plans.dashboard import Filters
from tillhouse.queries.common import current_views, create_temp_warehouse
from tillhouse.sources.delivery import read_delivery

# Dashboard filters for retail and wholesale sales of fresh goods in 2024.
FRESH_GOODS_FILTERS = Filters(
    first_day=date(2024, 2, 10),
    last_day=date(2024, 12, 20),
    channels=("retail", "wholesale"),
    categories=("Bouquets", "Cut Stems", "Foliage"),
    countries=("Avrenia", "Belmarro", "Unknown"),
)


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total sales, total margin, order count and average order value."""
    return sales.compute_kpis(current_views(spark, folder).fact_lines)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net sales and order count by calendar month."""
    return sales.aggregate_by_month(current_views(spark, folder).fact_lines)


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net sales, order count and average order value by channel."""
    return sales.aggregate_by_channel(current_views(spark, folder).fact_lines)


def margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and margin by product category, counting unknown-cost lines separately."""
    views = current_views(spark, folder)
    return sales.margin_by_category(views.fact_lines, views.products)


def top_customers_by_revenue(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the top customers by net revenue."""
    views = current_views(spark, folder)
    return sales.top_customers(views.fact_lines, views.customers, limit)


def top_products_by_units(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the top products by units sold, net of returns."""
    views = current_views(spark, folder)
    return sales.top_products(views.fact_lines, views.products, limit)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate KPIs by month, channel, category and country, with all subtotals."""
    return sales.cube(current_views(spark, folder).fact_lines)


def returns_by_product_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate returns by product and channel."""
    return sales.aggregate_returns(current_views(spark, folder).fact_lines)


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gap-filled daily sales with a month-to-date total."""
    return sales.build_daily_calendar(current_views(spark, folder).fact_lines)


def date_range_orders_approx(
    spark: SparkSession, folder: str, days: int = 30
) -> DataFrame:
    """Compute sales and approximate distinct order and customer counts per sliding date window."""
    return sales.aggregate_sliding_windows(
        current_views(spark, folder).fact_lines, days
    )


def dashboard_refresh(
    spark: SparkSession, folder: str, filters: Filters = Filters()
) -> DataFrame:
    """Compute and publish all dashboard tiles from a stored star schema."""
    warehouse = create_temp_warehouse(spark)
    merge_mart(read_delivery(spark, folder), warehouse)
    return refresh_dashboard(warehouse, filters)


def dashboard_filtered(
    spark: SparkSession, folder: str, filters: Filters = FRESH_GOODS_FILTERS
) -> DataFrame:
    """Refresh the dashboard, filtered by date range, channel, category and country."""
    return dashboard_refresh(spark, folder, filters)
