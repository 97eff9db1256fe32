"""Streaming jobs that register order requests and compute hourly intake metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.intake import register_batch
from tillhouse.operators.joins import Batch
from tillhouse.plans import requests
from tillhouse.streaming.batches import deduplicate_stream, publish_batches
from tillhouse.warehouse.merge import add_to_totals
from tillhouse.warehouse.store import Draft, Warehouse
from tillhouse.warehouse.tables import HOURLY_INTAKE


def sync_orders(order_requests: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Write exactly one web order per accepted request to the store and to every layer.

    The warehouse must have been loaded with ``open_intake``. Its request ledger, which is shared
    with batch registration, is used to detect redelivered requests.
    """
    return publish_batches(order_requests, warehouse, "sync_orders", register_batch)


def monitor_intake(
    order_requests: DataFrame, warehouse: Warehouse, offer: requests.Offer
) -> StreamingQuery:
    """Count requests by hour received and outcome, and sum the value of accepted requests.

    Each request is counted once, in its event-time hour, however late it arrives. ``offer`` is
    read in every micro-batch, so it should be backed by stored tables.
    """

    def update_hourly_metrics(draft: Draft, batch: DataFrame) -> None:
        validated = requests.validate_requests(
            Batch.hold(batch.filter("is_new"), draft.spark), offer
        )
        add_to_totals(draft, HOURLY_INTAKE, requests.compute_hourly_metrics(validated))

    # Redelivered requests are identical, so deduplicate on the parsed fields instead of the body.
    parsed = requests.parse_requests(order_requests).drop("body")
    deduplicated = deduplicate_stream(parsed, parsed.columns)
    return publish_batches(
        deduplicated, warehouse, "monitor_intake", update_hourly_metrics
    )
