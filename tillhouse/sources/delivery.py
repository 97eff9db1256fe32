"""Readers for a source folder: three snapshots, the web order store and the accompanying logs.

Every reader uses an explicit schema. Snapshot fields are read as strings so that invalid values
are preserved until the raw layer has recorded them.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.model import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS
from tillhouse.operators.numbering import add_global_row_number
from tillhouse.runtime import files
from tillhouse.sources.csv_files import read_csv_snapshot

# File name suffixes of the current, prior and next snapshots, as in ``orders_file.csv``.
CURRENT = "file"
PRIOR = "prior"
NEXT = "next"

WEB_ORDER_SCHEMA = (
    "app_order_key bigint, order_id string, customer_id string, sku string, "
    "quantity decimal(12,2), unit_price decimal(12,2), order_date string, channel string, "
    "created_at string"
)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"


@dataclass(frozen=True)
class Delivery:
    """The four sources of one load. Each snapshot has ``line_no`` plus its string columns."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    web_orders: DataFrame

    def without_web_orders(self) -> "Delivery":
        """Return a copy with an empty web order store."""
        return replace(self, web_orders=empty_web_orders(self.orders.sparkSession))

    def with_pending_orders(self, pending: DataFrame) -> "Delivery":
        """Return a copy that also includes web orders that have not been stored yet."""
        return replace(self, web_orders=append_pending_orders(self.web_orders, pending))


def read_delivery(
    spark: SparkSession, folder: str, snapshot: str = CURRENT
) -> Delivery:
    """Read the snapshots with the given suffix and the web order store from ``folder``."""
    return Delivery(
        read_customers(spark, folder, snapshot),
        read_products(spark, folder, snapshot),
        read_orders(spark, folder, snapshot),
        read_web_orders(spark, folder, snapshot),
    )


def read_customers(
    spark: SparkSession, folder: str, snapshot: str = CURRENT
) -> DataFrame:
    """Read a customer snapshot."""
    return _read_snapshot(spark, folder, "customers", snapshot, CUSTOMER_FIELDS)


def read_products(
    spark: SparkSession, folder: str, snapshot: str = CURRENT
) -> DataFrame:
    """Read a product snapshot."""
    return _read_snapshot(spark, folder, "products", snapshot, PRODUCT_FIELDS)


def read_orders(spark: SparkSession, folder: str, snapshot: str = CURRENT) -> DataFrame:
    """Read an order snapshot, with one row per order line."""
    return _read_snapshot(spark, folder, "orders", snapshot, ORDER_FIELDS)


def read_web_orders(
    spark: SparkSession, folder: str, snapshot: str = CURRENT
) -> DataFrame:
    """Read the web order store from Parquet, JSON Lines or CSV. A missing store reads as empty.

    A store with the snapshot's suffix takes precedence over one without.
    """
    names = (f"web_orders_{snapshot}", "web_orders")
    formats = ("parquet", "json", "csv")
    path = _first_existing_path(
        spark, (f"{folder}/{name}.{fmt}" for name in names for fmt in formats)
    )
    if path is None:
        return empty_web_orders(spark)
    if not path.endswith(".csv"):
        return spark.read.load(path, path.rpartition(".")[2], WEB_ORDER_SCHEMA)
    dtypes = dict(empty_web_orders(spark).dtypes)
    cast_exprs = (
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )
    return read_csv_snapshot(spark, path, list(dtypes)).selectExpr(*cast_exprs)


def empty_web_orders(spark: SparkSession) -> DataFrame:
    """Return an empty web order store, which the optimiser prunes from any plan."""
    return spark.createDataFrame([], WEB_ORDER_SCHEMA).filter("false")


def append_pending_orders(web_orders: DataFrame, pending: DataFrame) -> DataFrame:
    """Append ``pending`` orders, given as the seven order fields, to ``web_orders``.

    New keys continue from the highest existing key and are assigned by ``order_date``.
    """
    max_key = web_orders.agg(F.max("app_order_key")).first()[0] or 0
    dtypes = dict(web_orders.dtypes)
    typed = pending.selectExpr(
        *(f"cast({c} AS {dtypes[c]}) AS {c}" for c in ORDER_FIELDS)
    )
    keyed = add_global_row_number(
        typed, ["order_date", *ORDER_FIELDS], "app_order_key", after=max_key
    )
    return web_orders.unionByName(keyed.withColumn("created_at", col("order_date")))


def read_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log of web order registration requests, which may contain duplicate deliveries."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{folder}/order_requests.parquet")


def read_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Read the surrogate keys assigned by a previous warehouse, including for former customers."""
    reader = spark.read.schema("customer_key bigint, customer_id string")
    return reader.parquet(f"{folder}/customer_keys.parquet")


def _read_snapshot(
    spark: SparkSession, folder: str, entity: str, snapshot: str, columns: Sequence[str]
) -> DataFrame:
    names = (
        [f"{entity}_{snapshot}", entity]
        if snapshot == CURRENT
        else [f"{entity}_{snapshot}"]
    )
    candidates = [
        f"{folder}/{name}.{fmt}" for name in names for fmt in ("parquet", "csv")
    ]
    path = _first_existing_path(spark, candidates)
    if path is None:
        raise FileNotFoundError(f"None of these exists: {', '.join(candidates)}")
    if path.endswith(".csv"):
        return read_csv_snapshot(spark, path, columns)
    schema = ", ".join(["line_no bigint", *(f"{column} string" for column in columns)])
    return spark.read.schema(schema).parquet(path)


def _first_existing_path(spark: SparkSession, paths: Iterable[str]) -> str | None:
    return next((path for path in paths if files.exists(spark, path)), None)
