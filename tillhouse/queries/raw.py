"""Queries that read source data and load it into the raw layer."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.model import ORDER_FIELDS
from tillhouse.operators.selection import keep
from tillhouse.plans import landing
from tillhouse.queries.common import (
    RUN_DATE,
    publish_and_read_back,
    create_temp_warehouse,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.sources import delivery as sources
from tillhouse.sources.order_files import parse_order_files, read_order_file_lines
from tillhouse.warehouse import tables
from tillhouse.warehouse.upgrade import import_table, upgrade_tables


def read_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the incoming order files, flagging and quarantining malformed lines."""
    parsed = parse_order_files(read_order_file_lines(spark, folder))
    records = materialize(
        parsed.withColumn("line_text", expr("if(malformed, line_text, NULL)"))
    )
    _quarantine_malformed(records)
    return records.drop("line_text")


def malformed_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed lines from the incoming order files so they can be fixed upstream."""
    return _quarantine_malformed(
        parse_order_files(read_order_file_lines(spark, folder))
    )


def read_typed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read all customers and parse creation timestamps. Unparseable values become null."""
    return landing.read_typed_customers(sources.read_customers(spark, folder))


def read_typed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read all products and parse costs and active flags without correcting them.

    Unparseable values become null.
    """
    return landing.read_typed_products(sources.read_products(spark, folder))


def read_typed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read all file orders and parse numbers and timestamps. Unparseable values become null."""
    return landing.read_typed_orders(sources.read_orders(spark, folder))


def land_raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load all customer records into the raw table as normalised strings."""
    snapshot = sources.read_customers(spark, folder)
    return publish_and_read_back(
        tables.RAW_CUSTOMERS, landing.build_raw_customers(snapshot)
    )


def land_raw_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load all product records into the raw table as normalised strings."""
    snapshot = sources.read_products(spark, folder)
    return publish_and_read_back(
        tables.RAW_PRODUCTS, landing.build_raw_products(snapshot)
    )


def land_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load all order lines into the raw table as normalised strings, numbering duplicates."""
    return publish_and_read_back(
        tables.RAW_ORDERS, landing.land_orders(sources.read_orders(spark, folder))
    )


def land_raw_web_orders(
    spark: SparkSession, folder: str, pending: DataFrame | None = None
) -> DataFrame:
    """Load the raw web order table, appending unsaved ``pending`` orders after the stored ones."""
    web_orders = sources.read_web_orders(spark, folder)
    if pending is not None:
        web_orders = sources.append_pending_orders(web_orders, pending)
    return publish_and_read_back(
        tables.RAW_WEB_ORDERS, landing.land_web_orders(web_orders)
    )


def migrate_legacy_web_orders(
    spark: SparkSession,
    folder: str,
    run_time: datetime = datetime.combine(RUN_DATE, time()),
) -> DataFrame:
    """Migrate a legacy raw web order table to the current schema, preserving its row numbers."""
    warehouse = create_temp_warehouse(spark)
    legacy_df = spark.read.parquet(f"{folder}/web_orders_legacy.parquet")
    import_table(warehouse, tables.RAW_WEB_ORDERS, legacy_df)
    with warehouse.publication() as txn:
        upgrade_tables(txn, run_time)
    return txn.read(tables.RAW_WEB_ORDERS).selectExpr(
        "app_order_key AS row_no", *ORDER_FIELDS, "source_occurrence", "ingested_at"
    )


def _quarantine_malformed(records: DataFrame) -> DataFrame:
    return publish_and_read_back(
        tables.MALFORMED_LINES, keep(records, "malformed", ["malformed"])
    )
