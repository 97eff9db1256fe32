"""Monthly sales per channel, updated incrementally as web orders arrive.

Every order line that matches the dimensions is stored as a candidate for its business event. Each
micro-batch adjusts the totals by the difference between each event's surviving line before and
after the batch. A web order therefore retracts the line it supersedes, and the result does not
depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import BUSINESS_EVENT_KEY
from tillhouse.operators.joins import Batch
from tillhouse.plans import landing, order_lines, sales, star
from tillhouse.plans.views import Views
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.delivery import Delivery
from tillhouse.streaming.batches import publish_batches
from tillhouse.warehouse.merge import add_to_totals, merge_snapshot
from tillhouse.warehouse.store import Draft, Warehouse
from tillhouse.warehouse.tables import (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    LIVE_MONTHLY_SALES,
    SALES_CANDIDATES,
)


def seed_live_sales(delivery: Delivery, warehouse: Warehouse) -> None:
    """Publish the initial totals and the customer and product tables that orders are joined to."""
    views = Views(delivery)
    with warehouse.publication() as draft:
        run_concurrently(
            draft.spark,
            [
                lambda: draft.replace(SALES_CANDIDATES, views.fact_lines),
                lambda: merge_snapshot(draft, CLEAN_CUSTOMERS, views.customers),
                lambda: merge_snapshot(draft, CLEAN_PRODUCTS, views.products),
            ],
        )
        draft.replace(
            LIVE_MONTHLY_SALES,
            sales.aggregate_by_month_and_channel(draft.read(SALES_CANDIDATES)),
        )


def follow_web_orders(web_orders: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Update the seeded totals from a stream of web order store rows."""
    lines = order_lines.get_valid_lines(
        order_lines.web_lines(landing.normalise_web_orders(web_orders))
    )
    return publish_batches(lines, warehouse, "live_sales", _update_live_sales)


def _update_live_sales(draft: Draft, valid_lines: DataFrame) -> None:
    incoming = Batch.hold(valid_lines, draft.spark)
    customers = incoming.near(
        draft.read(CLEAN_CUSTOMERS).select("customer_id"), ["customer_id"]
    )
    products = incoming.near(
        draft.read(CLEAN_PRODUCTS).select("sku", "unit_cost"), ["sku"]
    )
    enriched = star.join_dimensions(
        incoming.rows, customers, products, landing.find_hot_order_keys(incoming.rows)
    )
    partition = SALES_CANDIDATES.partition
    new_lines = Batch.hold(
        enriched.select(SALES_CANDIDATES.supplied), months=partition.values_present
    )

    pruned = partition.only(draft.read(SALES_CANDIDATES), new_lines.tallies["months"])
    existing = new_lines.near(pruned.select(new_lines.rows.columns), BUSINESS_EVENT_KEY)
    retractions = star.one_per_event(existing).withColumn("sign", lit(-1))
    additions = star.one_per_event(existing.unionByName(new_lines.rows)).withColumn(
        "sign", lit(1)
    )
    deltas = sales.aggregate_by_month_and_channel(
        additions.unionByName(retractions), "sign"
    )
    run_concurrently(
        draft.spark,
        [
            lambda: add_to_totals(draft, LIVE_MONTHLY_SALES, deltas),
            lambda: draft.append(SALES_CANDIDATES, new_lines.rows),
        ],
    )
