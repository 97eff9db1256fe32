"""Data quality checks for a delivery at each warehouse layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal
from tillhouse.jobs.layers import sync_dimensions
from tillhouse.jobs.mart import merge_mart
from tillhouse.operators.rules import get_failure_samples, get_row_rules
from tillhouse.operators.selection import union_all
from tillhouse.plans import landing, suites
from tillhouse.queries.common import (
    RUN_DATE,
    current_orders,
    current_views,
    read_raw_snapshots,
    staged_customers,
    staged_products,
    create_temp_warehouse,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.sources import delivery as sources
from tillhouse.warehouse import tables


def quality_raw_customers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check raw customers for missing, malformed, unknown and future-dated values."""
    raw_df = landing.build_raw_customers(sources.read_customers(spark, folder))
    return _run_quality_checks({tables.RAW_CUSTOMERS.name: raw_df}, run_date)


def quality_raw_products(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw products for missing values, invalid costs and unparseable flags."""
    raw_df = landing.build_raw_products(sources.read_products(spark, folder))
    return _run_quality_checks({tables.RAW_PRODUCTS.name: raw_df})


def quality_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw file and web orders for malformed IDs, unparseable values and unknown channels."""
    file_orders = landing.land_orders(sources.read_orders(spark, folder))
    web_orders = landing.land_web_orders(sources.read_web_orders(spark, folder))
    return _run_quality_checks(
        {tables.RAW_ORDERS.name: file_orders, tables.RAW_WEB_ORDERS.name: web_orders}
    )


def quality_staging_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Check staged customers and products for unique, well-formed keys and valid attributes."""
    customers = staged_customers(spark, folder)
    products = staged_products(spark, folder)
    return _run_quality_checks(
        {tables.CLEAN_CUSTOMERS.name: customers, tables.CLEAN_PRODUCTS.name: products}
    )


def quality_staging_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Check ID formats, value ranges, return flags and business key uniqueness in staged lines."""
    return _run_quality_checks(
        {tables.CLEAN_ORDERS.name: current_orders(spark, folder).staged}
    )


def quality_mart_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Check the four stored dimensions for unique keys and valid attributes."""
    views = current_views(spark, folder)
    channel_dates = views.orders.valid.selectExpr(
        "channel", "date(order_date) AS order_date"
    ).distinct()
    with create_temp_warehouse(spark).publication() as txn:
        dimensions = sync_dimensions(
            txn, views.customers, views.products, materialize(channel_dates)
        )
    return _run_quality_checks({name: txn.read(name) for name in dimensions})


def quality_mart_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored fact table for missing keys, inconsistent totals and same-day duplicates."""
    warehouse = create_temp_warehouse(spark)
    merge_mart(sources.read_delivery(spark, folder), warehouse)
    return _run_quality_checks({tables.FACT.name: warehouse.read(tables.FACT)})


def quality_failure_samples(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` failing values per rule in the snapshots, with line numbers."""
    rules_by_table = suites.build_suites(run_date)
    return union_all(
        get_failure_samples(
            df, get_row_rules(rules_by_table[name]), "line_no", limit
        ).selectExpr(
            f"{literal(name)} AS table_name",
            "rule",
            "sample_rank",
            "position AS line_no",
            "value",
        )
        for name, df in read_raw_snapshots(spark, folder).items()
    )


def quality_context(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six source metrics reported by a load from results stored as JSON."""
    rules_by_table: dict[str, list] = {}
    for table_name, rule in suites.SOURCE_METRIC_RULES.values():
        rules_by_table.setdefault(table_name, []).append(rule)
    results = suites.check_tables(read_raw_snapshots(spark, folder), rules_by_table)
    with create_temp_warehouse(spark).publication() as txn:
        report_df = results.selectExpr(
            "*", "true AS advisory", "NULL AS failing_values"
        )
        txn.replace(tables.QUALITY_RESULTS, report_df)
    return suites.compute_source_metrics(txn.read(tables.QUALITY_RESULTS))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that violate each constraint enforced at publish time."""
    return suites.count_constraint_violations(
        *read_raw_snapshots(spark, folder).values()
    )


def quality_drift(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare raw-layer rule failure rates between the prior and current snapshots."""

    def check_snapshot(snapshot: str) -> DataFrame:
        orders = landing.land_orders(sources.read_orders(spark, folder, snapshot))
        raw_dfs = read_raw_snapshots(spark, folder, snapshot) | {
            tables.RAW_ORDERS.name: orders
        }
        return _run_quality_checks(raw_dfs, run_date)

    return suites.compute_drift(
        check_snapshot(sources.PRIOR), check_snapshot(sources.CURRENT)
    )


def _run_quality_checks(
    table_dfs: dict[str, DataFrame], run_date: date = RUN_DATE
) -> DataFrame:
    return suites.check_tables(table_dfs, suites.build_suites(run_date))
