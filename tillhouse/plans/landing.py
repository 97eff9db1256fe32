"""Raw layer: source data as cleaned strings, with all invalid and duplicate rows kept for audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower, upper

from tillhouse.functions.parsing import (
    read_exact_flag,
    read_number,
    read_time,
    shortest_text,
)
from tillhouse.functions.text import tidy
from tillhouse.model import CUSTOMER_FIELDS, ID_FORMATS, ORDER_FIELDS, PRODUCT_FIELDS
from tillhouse.operators.fingerprints import build_duplicate_key_filter
from tillhouse.operators.numbering import add_group_row_number
from tillhouse.operators.selection import union_all
from tillhouse.operators.skew import HotKeys, find_hot_keys

# Non-duplicate lines rarely match on these columns, so candidate duplicates can be found without
# cleaning the other columns.
_ORDER_ITEM = ("order_id", "sku")


def build_raw_customers(snapshot: DataFrame) -> DataFrame:
    """Clean the string fields of every customer record, preserving case, including in the ID."""
    return snapshot.withColumns({name: tidy(name) for name in CUSTOMER_FIELDS})


def build_raw_products(snapshot: DataFrame) -> DataFrame:
    """Clean the string fields of every product record, preserving case, including in the SKU."""
    return snapshot.withColumns({name: tidy(name) for name in PRODUCT_FIELDS})


def land_orders(
    snapshot: DataFrame, hot: HotKeys | None = None, sift: bool = False
) -> DataFrame:
    """Normalise all order lines and add ``source_occurrence`` to distinguish exact duplicates.

    If ``sift`` is set, a prefilter pass finds candidate duplicates, and only those are shuffled.
    """
    return _add_source_occurrence(normalise_orders(snapshot), "line_no", hot, sift)


def land_web_orders(
    store: DataFrame, hot: HotKeys | None = None, sift: bool = False
) -> DataFrame:
    """Return all web orders in the same string-based layout as :func:`land_orders`."""
    return _add_source_occurrence(
        normalise_web_orders(store), "app_order_key", hot, sift
    )


def normalise_orders(lines_df: DataFrame) -> DataFrame:
    """Clean the seven order fields, then uppercase the IDs and lowercase the channel."""
    cleaned_cols = {name: tidy(name) for name in ORDER_FIELDS}
    id_cols = {name: upper(cleaned_cols[name]) for name in ID_FORMATS}
    return lines_df.withColumns(
        {**cleaned_cols, **id_cols, "channel": lower(cleaned_cols["channel"])}
    )


def normalise_web_orders(store: DataFrame) -> DataFrame:
    """Convert the typed fields of the web order store to normalised strings."""
    amount_cols = {name: shortest_text(name) for name in ("quantity", "unit_price")}
    return normalise_orders(
        store.select("app_order_key", *ORDER_FIELDS).withColumns(amount_cols)
    )


def parse_order_values(lines_df: DataFrame) -> DataFrame:
    """Parse the cleaned quantity, price and date columns. Unparseable values become null."""
    return lines_df.withColumns(
        {
            "quantity": read_number("quantity"),
            "unit_price": read_number("unit_price"),
            "order_date": read_time("order_date"),
        }
    )


def read_typed_customers(snapshot: DataFrame) -> DataFrame:
    """Return all customer records with ``created_at`` parsed, or null if unparseable."""
    return build_raw_customers(snapshot).withColumn(
        "created_at", read_time("created_at")
    )


def read_typed_products(snapshot: DataFrame) -> DataFrame:
    """Return all product records with signed cost and active flag parsed, or null if unparseable."""
    parsed_cols = {"cost": read_number("cost"), "active": read_exact_flag("active")}
    return build_raw_products(snapshot).withColumns(parsed_cols)


def read_typed_orders(snapshot: DataFrame) -> DataFrame:
    """Return all order lines with parsed values. IDs and channel are cleaned, preserving case."""
    return parse_order_values(
        snapshot.withColumns({name: tidy(name) for name in ORDER_FIELDS})
    )


def find_hot_order_keys(*order_dfs: DataFrame) -> HotKeys:
    """Find hot order, customer and product keys in one pass over the three ID columns."""
    ids_df = union_all(df.select(*ID_FORMATS) for df in order_dfs)
    return find_hot_keys(ids_df, list(ID_FORMATS), lambda name: upper(tidy(name)))


def _add_source_occurrence(
    lines_df: DataFrame, position_col: str, hot: HotKeys | None, sift: bool
) -> DataFrame:
    if sift:
        duplicate_filter = build_duplicate_key_filter(lines_df, _ORDER_ITEM)
        unique_df = duplicate_filter.far(lines_df).withColumn(
            "source_occurrence", lit(1)
        )
        return unique_df.unionByName(
            _add_source_occurrence(
                duplicate_filter.near(lines_df), position_col, hot, sift=False
            )
        )
    numbered_df = add_group_row_number(
        lines_df, ORDER_FIELDS, [position_col], "source_occurrence", hot
    )
    return numbered_df.withColumn("source_occurrence", expr("int(source_occurrence)"))
