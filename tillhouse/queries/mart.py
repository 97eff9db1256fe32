"""Queries that build the star schema and reconcile it with staging."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.mart import merge_mart
from tillhouse.plans import reconciliation, star
from tillhouse.queries.common import (
    current_orders,
    current_views,
    publish_and_read_back,
    staged_customers,
    staged_products,
    create_temp_warehouse,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.sources import delivery as sources
from tillhouse.warehouse import tables
from tillhouse.warehouse.merge import insert_missing_members


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with surrogate keys."""
    return publish_and_read_back(tables.DIM_CUSTOMER, staged_customers(spark, folder))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with surrogate keys."""
    return publish_and_read_back(tables.DIM_PRODUCT, staged_products(spark, folder))


def build_dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the channel dimension from staged lines, assigning keys in channel code order."""
    return publish_and_read_back(
        tables.DIM_CHANNEL,
        star.build_channel_members(current_orders(spark, folder).valid),
    )


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the order dates of staged lines."""
    return publish_and_read_back(
        tables.DIM_DATE, star.build_date_members(current_orders(spark, folder).valid)
    )


def build_fact_order_line(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: one row per business event, with amounts and dimension keys.

    Web orders take precedence over file orders.
    """
    warehouse = create_temp_warehouse(spark)
    merge_mart(sources.read_delivery(spark, folder), warehouse)
    return warehouse.read(tables.FACT).drop(tables.FACT.partition.column)


def assign_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reuse each staged customer's surrogate key, or assign a new one above the current maximum."""
    existing_keys = sources.read_customer_keys(spark, folder)
    customers = materialize(staged_customers(spark, folder).select("customer_id"))
    with create_temp_warehouse(spark).publication() as txn:
        txn.replace(tables.CUSTOMER_KEY_MAP, existing_keys)
        max_existing_key = txn.highest_key(tables.CUSTOMER_KEY_MAP)
        insert_missing_members(txn, tables.CUSTOMER_KEY_MAP, customers)
    # If a customer has multiple keys, keep the lowest (the first assigned).
    keys = txn.read(tables.CUSTOMER_KEY_MAP).groupBy("customer_id").min("customer_key")
    return customers.join(
        keys.toDF("customer_id", "customer_key"), "customer_id"
    ).selectExpr(
        "customer_id",
        f"if(customer_key <= {max_existing_key}, customer_key, NULL) AS stored_key",
        "customer_key",
    )


def fact_conformance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged lines excluded from the fact table for duplicate events or unresolved keys."""
    views = current_views(spark, folder)
    return reconciliation.compute_conformance_counts(
        views.orders.staged, views.customers, views.products, views.orders.hot
    )


def unresolved_references(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find customers and products referenced by orders but missing from the dimensions.

    If ``strict`` is set, fail when any are found.
    """
    views = current_views(spark, folder)
    keys = reconciliation.unresolved_keys(
        views.orders.staged, views.customers, views.products
    )
    return reconciliation.rank_unresolved_keys(keys, strict)


def sign_corrected_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the fact rows and cost affected by sign-corrected product costs."""
    views = current_views(spark, folder)
    return reconciliation.summarise_sign_corrected_costs(
        views.fact_lines, views.products
    )


def reconcile_staging_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly staged lines and sales into loaded, superseded and unresolved."""
    views = current_views(spark, folder)
    return reconciliation.compare_staging_to_mart(
        views.orders.staged, views.customers, views.products, views.orders.hot
    )
