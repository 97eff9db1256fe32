"""Sync each warehouse layer in a draft. Tables within a layer are merged concurrently."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull, struct, when

from tillhouse.functions.sql import literals
from tillhouse.model import CHANNELS
from tillhouse.operators.joins import Batch
from tillhouse.operators.skew import HotKeys
from tillhouse.plans import landing, masters, order_lines, star
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.delivery import Delivery
from tillhouse.warehouse import merge, tables
from tillhouse.warehouse.layout import Table
from tillhouse.warehouse.merge import (
    Changes,
    diff_publications,
    is_large,
    merge_snapshot,
)
from tillhouse.warehouse.store import Draft, State
from tillhouse.warehouse.upgrade import backfill_legacy_line_timestamps

# Watermark keys for the fact table's content IDs before and after the stored change set.
_CHANGE_WATERMARK_KEYS = (
    f"{tables.FACT_CHANGES.name}.from",
    f"{tables.FACT_CHANGES.name}.to",
)


def sync_raw(draft: Draft, delivery: Delivery, hot_keys: HotKeys) -> dict[str, Changes]:
    """Merge the four sources into the raw tables."""

    def load_orders(
        table: Table, loader: Callable[..., DataFrame], source: DataFrame
    ) -> DataFrame:
        lines = loader(source, hot_keys, sift=True)
        # Materialize because merging into a large table reads the input several times.
        return materialize(lines, compact=True) if is_large(draft, table) else lines

    file_table = tables.RAW_ORDERS
    web_table = tables.RAW_WEB_ORDERS
    builders = {
        file_table.name: lambda: load_orders(
            file_table, landing.land_orders, delivery.orders
        ),
        web_table.name: lambda: load_orders(
            web_table, landing.land_web_orders, delivery.web_orders
        ),
        tables.RAW_CUSTOMERS.name: lambda: landing.build_raw_customers(
            delivery.customers
        ),
        tables.RAW_PRODUCTS.name: lambda: landing.build_raw_products(delivery.products),
    }
    return _sync_concurrently(draft, builders)


def sync_staging(draft: Draft, hot_keys: HotKeys) -> dict[str, Changes]:
    """Clean the draft's raw tables and merge the results into its staging tables."""
    raw_customers = draft.read(tables.RAW_CUSTOMERS)
    raw_products = draft.read(tables.RAW_PRODUCTS)
    builders = {
        tables.CLEAN_ORDERS.name: lambda: order_lines.stage_orders(
            read_raw_order_lines(draft)
        ),
        tables.CLEAN_CUSTOMERS.name: lambda: masters.stage_customers(raw_customers),
        tables.CLEAN_PRODUCTS.name: lambda: masters.stage_products(raw_products),
    }
    return _sync_concurrently(draft, builders, hot_keys)


def sync_dimensions(
    draft: Draft, customers: DataFrame, products: DataFrame, lines: DataFrame
) -> dict[str, Changes]:
    """Merge staged customers, products, and order line channels and dates into the dimensions."""
    builders = {
        tables.DIM_CUSTOMER.name: lambda: customers,
        tables.DIM_PRODUCT.name: lambda: products,
        tables.DIM_CHANNEL.name: lambda: star.build_channel_members(lines),
        tables.DIM_DATE.name: lambda: star.build_date_members(lines),
    }
    return _sync_concurrently(draft, builders)


def sync_mart(
    draft: Draft,
    customers: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    hot_keys: HotKeys,
) -> dict[str, Changes]:
    """Merge the dimensions, then the fact table, so that facts never reference deleted members."""
    changes = sync_dimensions(draft, customers, products, lines)
    *lookups, channels = _get_dimension_lookups(draft, products)

    def build_fact_rows(staged: DataFrame) -> DataFrame:
        return star.deduplicate_and_join(staged, *lookups, hot_keys).join(
            broadcast(channels), "channel"
        )

    snapshot = build_fact_rows(lines)
    change_filter = None
    backfill_legacy_line_timestamps(draft, snapshot, hot_keys)
    if not draft.row_count(tables.FACT) and lines.count() >= merge.LARGE_TABLE_ROWS:
        events = star.deduplicate_and_join_by_month(lines, *lookups, hot_keys)
        stats = draft.replace_gathered(
            tables.FACT, events.join(broadcast(channels), "channel")
        )
        return changes | {tables.FACT.name: Changes(inserted=stats["rows"])}
    if is_large(draft, tables.FACT):
        change_filter = star.build_changed_event_filter(
            draft.read(tables.FACT), lines, *lookups, channels
        )
        snapshot = build_fact_rows(change_filter.near(lines))
    previous_id = draft.content_id(tables.FACT)

    def record_changes(fact_diff: DataFrame) -> None:
        fields = (tables.FACT.surrogate, *tables.LINE_AMOUNTS)
        row_images = {
            side: when(isnotnull(side), struct(*(f"{side}.{name}" for name in fields)))
            for side in ("before", "after")
        }
        draft.replace(tables.FACT_CHANGES, fact_diff.withColumns(row_images))
        draft.marks.update(
            zip(_CHANGE_WATERMARK_KEYS, (previous_id, draft.content_id(tables.FACT)))
        )

    changes[tables.FACT.name] = merge_snapshot(
        draft,
        tables.FACT,
        snapshot,
        hot=hot_keys,
        among=change_filter,
        on_changes=record_changes,
    )
    return changes


def fact_changes(old_state: State, new_state: State) -> DataFrame:
    """Return the fact table's inserts, updates and deletes between two states as diff rows.

    If a single merge made all the changes, read its stored change set instead of the fact table.
    """
    content_ids = [state.content_id(tables.FACT) for state in (old_state, new_state)]
    if content_ids == [new_state.marks.get(key) for key in _CHANGE_WATERMARK_KEYS]:
        return new_state.read(tables.FACT_CHANGES)
    return diff_publications(tables.FACT, old_state, new_state).filter(
        "operation != 'none'"
    )


def sync_mart_from_staging(draft: Draft, hot_keys: HotKeys) -> dict[str, Changes]:
    """Run :func:`sync_mart` on the draft's staging tables."""
    staged = map(
        draft.read, (tables.CLEAN_CUSTOMERS, tables.CLEAN_PRODUCTS, tables.CLEAN_ORDERS)
    )
    return sync_mart(draft, *staged, hot_keys)


def read_raw_order_lines(state: State) -> DataFrame:
    """Read and union the raw order lines from the file and web sources."""
    file_rows = state.read(tables.RAW_ORDERS)
    web_rows = state.read(tables.RAW_WEB_ORDERS)
    return order_lines.union_order_sources(file_rows, web_rows)


def resolve_dimension_keys(
    state: State,
    lines: DataFrame,
    products: DataFrame,
    hot_keys: HotKeys,
    batch: Batch | None = None,
) -> DataFrame:
    """Add dimension keys and totals to staged order lines, dropping unmatched lines.

    ``products`` holds the staged products, which supply unit costs. If the lines come from a
    ``batch``, the dimensions are first filtered to the members it may reference.
    """
    *lookups, channels = _get_dimension_lookups(state, products, batch)
    return star.join_dimensions(lines, *lookups, hot_keys).join(
        broadcast(channels), "channel"
    )


def _get_dimension_lookups(
    state: State, products: DataFrame, batch: Batch | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return surrogate key lookups for customers, products (with unit costs) and channels."""

    def build_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
        return (
            batch.near(df.select(key, value), [key]) if batch else df.select(key, value)
        )

    customers = build_lookup(
        state.read(tables.DIM_CUSTOMER), "customer_id", "customer_key"
    )
    product_keys = build_lookup(state.read(tables.DIM_PRODUCT), "sku", "product_key")
    # Materialize first: Spark assumes any join result is large and would shuffle the order lines.
    product_lookup = materialize(
        product_keys.join(build_lookup(products, "sku", "unit_cost"), "sku")
    )
    channels = (
        state.read(tables.DIM_CHANNEL)
        .filter(f"channel_code IN ({literals(CHANNELS)})")
        .selectExpr("channel_code AS channel", "channel_key")
    )
    return customers, product_lookup, channels


def _sync_concurrently(
    draft: Draft,
    builders: Mapping[str, Callable[[], DataFrame]],
    hot_keys: HotKeys | None = None,
) -> dict[str, Changes]:
    def make_merge_task(name: str) -> Callable[[], Changes]:
        return lambda: merge_snapshot(
            draft, tables.CORE_TABLES[name], builders[name](), hot=hot_keys
        )

    return dict(
        zip(builders, run_concurrently(draft.spark, map(make_merge_task, builders)))
    )
