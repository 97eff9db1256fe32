"""Shared helpers for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import landing, masters
from tillhouse.plans.views import OrderViews, Views
from tillhouse.runtime import scratch
from tillhouse.sources import delivery as sources
from tillhouse.sources.delivery import CURRENT, PRIOR
from tillhouse.warehouse import tables
from tillhouse.warehouse.layout import Table
from tillhouse.warehouse.merge import merge_snapshot
from tillhouse.warehouse.store import Warehouse

# The default run date is fixed so that query results are reproducible.
RUN_DATE = date(2025, 7, 1)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, scratch.new_scratch_path(spark, "warehouse"))


def publish_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Publish ``df`` as ``table`` in a temporary warehouse and read it back.

    The load timestamp column is excluded from the result.
    """
    with create_temp_warehouse(df.sparkSession).publication() as txn:
        merge_snapshot(txn, table, df)
    return txn.read(table).select(
        [name for name in table.columns if name != table.load_time]
    )


def staged_customers(
    spark: SparkSession, folder: str, snapshot: str = CURRENT
) -> DataFrame:
    """Read and clean the customers from the given snapshot."""
    source_df = sources.read_customers(spark, folder, snapshot)
    return masters.stage_customers(landing.build_raw_customers(source_df))


def staged_products(
    spark: SparkSession, folder: str, snapshot: str = CURRENT
) -> DataFrame:
    """Read and clean the products from the given snapshot."""
    source_df = sources.read_products(spark, folder, snapshot)
    return masters.stage_products(landing.build_raw_products(source_df))


def current_views(spark: SparkSession, folder: str) -> Views:
    """Return views of the current snapshots and the web orders."""
    return Views(sources.read_delivery(spark, folder))


def current_orders(spark: SparkSession, folder: str) -> OrderViews:
    """Return views of the current order snapshot and the web orders."""
    return OrderViews(
        sources.read_orders(spark, folder), sources.read_web_orders(spark, folder)
    )


def prior_orders(spark: SparkSession, folder: str) -> OrderViews:
    """Return views of the prior order snapshot, which predates web orders."""
    return OrderViews(
        sources.read_orders(spark, folder, PRIOR), sources.empty_web_orders(spark)
    )


def prior_delivery(spark: SparkSession, folder: str) -> sources.Delivery:
    """Read the prior snapshots, which predate web orders."""
    return sources.read_delivery(spark, folder, PRIOR).without_web_orders()


def read_raw_snapshots(
    spark: SparkSession, folder: str, snapshot: str = CURRENT
) -> dict[str, DataFrame]:
    """Read the three snapshots as normalised strings, keyed by raw table name.

    Occurrence numbers are not assigned.
    """
    read_args = (spark, folder, snapshot)
    return {
        tables.RAW_CUSTOMERS.name: landing.build_raw_customers(
            sources.read_customers(*read_args)
        ),
        tables.RAW_PRODUCTS.name: landing.build_raw_products(
            sources.read_products(*read_args)
        ),
        tables.RAW_ORDERS.name: landing.normalise_orders(
            sources.read_orders(*read_args)
        ),
    }
