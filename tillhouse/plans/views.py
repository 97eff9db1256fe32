"""Unmaterialized views of the warehouse layers, computed directly from the sources.

Ad hoc queries use these views so that Spark reads and shuffles only the required columns.
No surrogate keys are assigned.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.operators.skew import HotKeys
from tillhouse.plans import landing, masters, order_lines, star
from tillhouse.sources.delivery import Delivery


@dataclass(frozen=True)
class OrderViews:
    """Order lines from an order snapshot and a web order store at each processing stage."""

    snapshot: DataFrame
    web_store: DataFrame

    @cached_property
    def hot(self) -> HotKeys:
        """Hot order, customer and product keys, sampled once on first access."""
        return landing.find_hot_order_keys(self.snapshot, self.web_store)

    @cached_property
    def file_lines(self) -> DataFrame:
        """Snapshot order lines as normalised strings."""
        return order_lines.file_lines(landing.normalise_orders(self.snapshot))

    @cached_property
    def web_lines(self) -> DataFrame:
        """Web order lines as normalised strings."""
        return order_lines.web_lines(landing.normalise_web_orders(self.web_store))

    @cached_property
    def lines(self) -> DataFrame:
        """Union of the file and web order lines."""
        return self.file_lines.unionByName(self.web_lines)

    @cached_property
    def landed(self) -> DataFrame:
        """Raw order lines from both sources, with occurrence numbers."""
        return order_lines.union_order_sources(
            landing.land_orders(self.snapshot, self.hot),
            landing.land_web_orders(self.web_store, self.hot),
        )

    @cached_property
    def valid(self) -> DataFrame:
        """Typed, valid order lines before deduplication. Requires no shuffle."""
        return order_lines.get_valid_lines(self.lines)

    @cached_property
    def staged(self) -> DataFrame:
        """Staged order lines, with exact duplicates removed."""
        return order_lines.stage_orders(order_lines.collapse_duplicates(self.lines))


@dataclass(frozen=True)
class Views:
    """Views of the staging tables and fact rows for a delivery."""

    delivery: Delivery

    @cached_property
    def customers(self) -> DataFrame:
        """The staged customers."""
        return masters.stage_customers(
            landing.build_raw_customers(self.delivery.customers)
        )

    @cached_property
    def products(self) -> DataFrame:
        """The staged products."""
        return masters.stage_products(
            landing.build_raw_products(self.delivery.products)
        )

    @cached_property
    def orders(self) -> OrderViews:
        """The order line views."""
        return OrderViews(self.delivery.orders, self.delivery.web_orders)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Fact rows enriched with ``country`` and ``category``, without surrogate keys."""
        return star.join_dimensions(
            star.one_per_event(self.orders.valid),
            self.customers.select("customer_id", "country"),
            self.products.select("sku", "category", "unit_cost"),
            self.orders.hot,
        )
