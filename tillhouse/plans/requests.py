"""Order intake: request validation, order id generation and queries for the order form."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, lower, upper, when

from tillhouse.functions.dates import hour_start
from tillhouse.functions.formats import (
    is_simple_json,
    parse_json_object,
    json_string,
    json_text,
    parse_simple_json_object,
    encode_json_tokens,
)
from tillhouse.functions.money import line_total, total
from tillhouse.functions.parsing import read_number, read_time
from tillhouse.functions.sql import literal
from tillhouse.functions.text import id_pattern, tidy
from tillhouse.model import ID_FORMATS
from tillhouse.operators.joins import Batch, flag_matched_keys
from tillhouse.operators.numbering import add_global_row_number
from tillhouse.operators.selection import keep, top
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans.landing import build_raw_customers, build_raw_products
from tillhouse.sources.delivery import Delivery

ACCEPTED = "accepted"
ORDER_FIELDS = ("customer_id", "sku", "quantity", "unit_price", "channel")
DEFAULT_RECENT_ORDERS = 20
MAX_RECENT_ORDERS = 100

_BODY_SCHEMA = ", ".join(f"{name} string" for name in ORDER_FIELDS)
_NUMBERED_ORDER_ID = literal(r"^O[0-9]{1,18}\z")


@dataclass(frozen=True)
class Offer:
    """Reference data with the valid ``customer_id``, ``sku`` and ``channel`` values."""

    customers: DataFrame
    products: DataFrame
    channels: DataFrame

    @classmethod
    def of(cls, delivery: Delivery) -> "Offer":
        """Build reference data from a delivery's raw customers, products and order channels."""
        return cls(
            build_raw_customers(delivery.customers).select("customer_id"),
            build_raw_products(delivery.products).select("sku"),
            offered_channels(delivery.orders),
        )


def offered_channels(order_snapshot: DataFrame) -> DataFrame:
    """Return the distinct channels in the order file, including any that staging would reject."""
    channels = order_snapshot.select(lower(tidy("channel")).alias("channel")).distinct()
    return keep(channels, "channel IS NOT NULL", ["channel"])


def get_channel_options(order_snapshot: DataFrame) -> DataFrame:
    """Return the available channels with their ``position`` in code-point order."""
    numbered = add_global_row_number(
        offered_channels(order_snapshot), ["channel"], "position"
    )
    return numbered.selectExpr("int(position) AS position", "channel")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into normalised order fields, with the first format error in ``fault``."""

    def is_invalid_id(column: str) -> str:
        return (
            f"({column} RLIKE {literal(id_pattern(*ID_FORMATS[column]))}) IS NOT TRUE"
        )

    fast_path = when(col("_simple"), parse_simple_json_object("body", ORDER_FIELDS))
    parsed = (
        requests.withColumn("_simple", is_simple_json("body"))
        .withColumn("_json", when(~col("_simple"), encode_json_tokens("body")))
        .withColumn(
            "_json", fast_path.otherwise(parse_json_object("_json", _BODY_SCHEMA))
        )
        .select(
            *requests.columns,
            isnull("_json").alias("_malformed"),
            *(
                json_text(f"_json.{name}").alias(name)
                for name in ORDER_FIELDS
                if name != "channel"
            ),
            json_string("_json.channel").alias("channel"),
        )
    )
    error_sql = f"""CASE
        WHEN _malformed THEN 'malformed'
        WHEN {is_invalid_id("customer_id")} THEN 'invalid_customer_id'
        WHEN {is_invalid_id("sku")} THEN 'invalid_sku'
        WHEN quantity IS NULL OR quantity = 0 THEN 'invalid_quantity'
        WHEN unit_price IS NULL OR unit_price < 0 THEN 'invalid_unit_price'
    END"""
    id_cols = ("customer_id", "sku")
    numeric_cols = ("quantity", "unit_price")
    return (
        parsed.withColumns({name: upper(tidy(name)) for name in id_cols})
        .withColumns({name: tidy(name) for name in numeric_cols})
        .withColumns({name: read_number(name) for name in numeric_cols})
        .withColumn("fault", expr(error_sql))
        .drop("_malformed")
    )


def validate_requests(parsed: Batch, offer: Offer) -> DataFrame:
    """Validate parsed requests against the reference data, replacing ``fault`` with ``outcome``.

    The order fields of a rejected request are set to null.
    """
    lookups = {
        "channel": offer.channels,
        "customer_id": offer.customers,
        "sku": offer.products,
    }
    requests = parsed.rows
    hot_keys = find_hot_keys(requests, list(lookups))
    for key, table in lookups.items():
        values = parsed.near(table.select(key), [key]).distinct()
        requests = flag_matched_keys(
            requests, values, key, f"_known_{key}", hot_keys, ["request_id"]
        )
    outcome_sql = f"""CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN NOT _known_channel THEN 'invalid_channel'
        WHEN NOT _known_customer_id THEN 'unknown_customer'
        WHEN NOT _known_sku THEN 'unknown_sku'
        ELSE '{ACCEPTED}'
    END"""
    return (
        requests.withColumn("outcome", expr(outcome_sql))
        .withColumns(
            {f: expr(f"if(outcome = '{ACCEPTED}', {f}, NULL)") for f in ORDER_FIELDS}
        )
        .drop("fault", *(f"_known_{key}" for key in lookups))
    )


def flag_order_conflicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a ``reason`` to incoming web orders whose id or key collides with an existing order."""
    orders = incoming.withColumn("tidy_id", upper(tidy("order_id")))
    existing_ids = existing.selectExpr("order_id AS tidy_id")
    hot_keys = find_hot_keys(orders, ["tidy_id"])
    orders = flag_matched_keys(
        orders, existing_ids, "tidy_id", "same_id", hot_keys, ["app_order_key"]
    )
    orders = flag_matched_keys(
        orders, existing, "app_order_key", "same_key", hot_keys, ["order_id"]
    )
    reason_sql = (
        "CASE WHEN same_id THEN 'id_collision' WHEN same_key THEN 'key_collision' END"
    )
    return orders.selectExpr(*incoming.columns, f"{reason_sql} AS reason")


def build_ledger_entries(validated: DataFrame) -> DataFrame:
    """Build a ledger entry with each request's outcome, keeping the body only if rejected."""
    body_sql = f"if(outcome = '{ACCEPTED}', NULL, body) AS rejected_body"
    return validated.selectExpr("request_id", "received_at", "outcome", body_sql)


def compute_hourly_metrics(validated: DataFrame) -> DataFrame:
    """Aggregate request counts and net accepted order value by hour received and outcome."""
    return (
        validated.withColumn("value", line_total("quantity", "unit_price"))
        .groupBy(hour_start("received_at").alias("hour_start"), "outcome")
        .agg(expr("count(*) AS request_count"), total("value").alias("order_value"))
    )


def parse_order_number(order_id: str = "order_id") -> Column:
    """Extract the number from an id that is exactly ``O`` plus 1 to 18 digits; null otherwise."""
    return expr(
        f"if({order_id} RLIKE {_NUMBERED_ORDER_ID}, bigint(substr({order_id}, 2)), NULL)"
    )


def format_order_id(number: str) -> Column:
    """Format an order number as an id, zero-padded to the standard width and never truncated."""
    prefix, digits = ID_FORMATS["order_id"]
    return expr(f"format_string('{prefix}%0{digits}d', {number})")


def next_order_id(order_snapshot: DataFrame, web_store: DataFrame) -> DataFrame:
    """Return one row with each source's highest order number and the next number and id."""
    order_numbers = order_snapshot.select(
        parse_order_number().alias("in_file")
    ).unionByName(
        web_store.select(parse_order_number().alias("in_store")),
        allowMissingColumns=True,
    )
    return (
        order_numbers.selectExpr(
            "coalesce(max(in_file), 0) AS file_max",
            "coalesce(max(in_store), 0) AS web_max",
        )
        .withColumn("next_number", expr("greatest(file_max, web_max) + 1"))
        .withColumn("next_order_id", format_order_id("next_number"))
    )


def parse_order_timestamps(web_orders: DataFrame) -> DataFrame:
    """Parse the ``order_date`` and ``created_at`` strings of stored web orders as timestamps."""
    timestamp_cols = ("order_date", "created_at")
    cleaned = web_orders.withColumns({name: tidy(name) for name in timestamp_cols})
    return cleaned.withColumns({name: read_time(name) for name in timestamp_cols})


def get_recent_orders(
    web_store: DataFrame, limit: int = DEFAULT_RECENT_ORDERS
) -> DataFrame:
    """Return the latest registered orders. ``limit`` is clamped to [1, ``MAX_RECENT_ORDERS``]."""
    clamped_limit = min(max(limit, 1), MAX_RECENT_ORDERS)
    return parse_order_timestamps(
        top(web_store, [desc("app_order_key")], clamped_limit)
    )
