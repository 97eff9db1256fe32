"""Queries that clean source data and report on the rows removed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import masters, order_lines, reconciliation
from tillhouse.queries.common import (
    current_orders,
    publish_and_read_back,
    staged_customers,
    staged_products,
)
from tillhouse.sources import delivery as sources
from tillhouse.warehouse import tables


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stage customers, keeping the best record per ID and flagging defaulted values."""
    return publish_and_read_back(
        tables.CLEAN_CUSTOMERS, staged_customers(spark, folder)
    )


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stage products, keeping the best record per SKU and flagging corrected values."""
    return publish_and_read_back(tables.CLEAN_PRODUCTS, staged_products(spark, folder))


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage typed, valid order lines from both sources, removing exact duplicates."""
    staged_df = publish_and_read_back(
        tables.CLEAN_ORDERS, current_orders(spark, folder).staged
    )
    return staged_df.select(tables.CLEAN_ORDERS.supplied)


def quarantine_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines dropped by staging, with the first rejection reason, for upstream fixes."""
    raw_df = current_orders(spark, folder).landed
    return publish_and_read_back(
        tables.QUARANTINE, order_lines.get_rejected_lines(raw_df)
    )


def order_cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count input lines, duplicates, rejections by reason, output lines and returns per source."""
    deduplicated_df = order_lines.collapse_duplicates(
        current_orders(spark, folder).lines
    )
    return order_lines.cleaning_counts(order_lines.judged_lines(deduplicated_df))


def master_cleaning_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customer and product records removed or corrected during cleaning."""
    customers = sources.read_customers(spark, folder)
    return masters.compute_cleaning_counts(
        customers, sources.read_products(spark, folder)
    )


def conflicting_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find business events duplicated within a source and report the range of their amounts."""
    return reconciliation.find_conflicting_lines(current_orders(spark, folder).staged)


def reconcile_web_and_file(spark: SparkSession, folder: str) -> DataFrame:
    """Check each web order against the file orders for duplicates, conflicts and ID collisions."""
    orders = current_orders(spark, folder)
    web_orders = order_lines.stage_orders(
        order_lines.collapse_duplicates(orders.web_lines)
    )
    file_orders = order_lines.get_valid_lines(orders.file_lines)
    return reconciliation.compare_web_to_file(web_orders, file_orders, orders.hot)
