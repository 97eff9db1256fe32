"""A small synthetic shop dataset and DataFrame helpers for tests."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillhouse import Delivery
from tillhouse.model import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from tillhouse.runtime.reports import create_report_df
from tillhouse.sources.delivery import WEB_ORDER_SCHEMA
from tillhouse.warehouse.store import State
from tillhouse.warehouse.tables import CORE_TABLES

CUSTOMER_SCHEMA, PRODUCT_SCHEMA, ORDER_SCHEMA = (
    ", ".join(["line_no bigint", *(f"{field} string" for field in fields)])
    for fields in (CUSTOMER_FIELDS, PRODUCT_FIELDS, ORDER_FIELDS)
)

CUSTOMERS = [
    (1, "C0001", "Ann", "Avrenia", "Retail", "2020-01-01"),
    (2, "C0002", "Bo", None, "Wholesale", "2021-01-01"),
]
PRODUCTS = [
    (1, "SKU0001", "Pots", "4.00", "True"),
    (2, "SKU0002", "Foliage", "-1.50", "False"),
]
ORDERS = [
    (1, "O000001", "C0001", "SKU0001", "2", "10.00", "2024-01-05 10:00:00", "retail"),
    (2, "O000001", "C0001", "SKU0002", "1", "3.00", "2024-01-05 10:00:00", "retail"),
    (3, "O000002", "C0002", "SKU0001", "5", "8.00", "2024-02-01", "wholesale"),
]


def make_web_order(
    key: int, order_id: str, quantity: str = "1", timestamp: str = "2024-01-05 10:00:00"
):
    """Build a stored web order row for customer C0001 and product SKU0001 at a unit price of 10."""
    return (
        key,
        order_id,
        "C0001",
        "SKU0001",
        Decimal(quantity),
        Decimal(10),
        timestamp,
        "retail",
        timestamp,
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_report_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def delivery(
    spark, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS, web=()
) -> Delivery:
    return Delivery(
        create_df(spark, customers, CUSTOMER_SCHEMA),
        create_df(spark, products, PRODUCT_SCHEMA),
        create_df(spark, orders, ORDER_SCHEMA),
        create_df(spark, web, WEB_ORDER_SCHEMA),
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.selectExpr(*columns or "*").collect()))


def collect_dict(df: DataFrame, key_expr: str, value_expr: str) -> dict:
    return dict(df.selectExpr(key_expr, value_expr).collect())


def snapshot_tables(state: State) -> dict[str, Counter]:
    """Collect the twelve core tables, excluding surrogate keys, positions and load times."""
    return {
        name: collect_multiset(state.read(t), *t.key, *t.compared)
        for name, t in CORE_TABLES.items()
    }
