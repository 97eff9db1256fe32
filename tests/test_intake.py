"""Tests for validating and registering order requests. All request bodies are synthetic."""

import json
from datetime import datetime

import pytest

from tests.shop import (
    ORDERS,
    collect_multiset,
    delivery,
    create_df,
    collect_dict,
    make_web_order,
)
from tillhouse.jobs import layers
from tillhouse.operators.joins import Batch
from tillhouse.plans import requests
from tillhouse.sources.delivery import REQUEST_SCHEMA
from tillhouse.warehouse import tables

NOON = datetime(2025, 7, 1, 12, 0, 0, 750_000)


def body(**overrides) -> str:
    fields = {"customer_id": "C0001", "sku": "SKU0001", "quantity": 2, "unit_price": 5}
    return json.dumps({**fields, "channel": "retail", **overrides})


def create_request_log(spark, *bodies: str, first_id: int = 1):
    rows = [
        (request_id, NOON, text) for request_id, text in enumerate(bodies, first_id)
    ]
    return create_df(spark, rows, REQUEST_SCHEMA)


def test_validation_returns_first_matching_outcome(spark):
    def append_field(field: str) -> str:
        return f"{body()[:-1]}, {field}}}"

    expected_outcomes = {
        body(customer_id=" c0001\t", quantity=" 1E1 ", note={"x": [1]}): "accepted",
        append_field('"unit_price": 0.004999999999999999999'): "accepted",
        append_field('"quantity": 0.004999999999999999999'): "invalid_quantity",
        append_field('"quantity": 4.999999999999999999e-3'): "invalid_quantity",
        append_field('"quantity": {"a": 1, "a": 2}, "quantity": 10'): "accepted",
        append_field(f'"quantity": 1e1, "note": {"7" * 1100}'): "accepted",
        append_field(f'"quantity": 10, "note": {"[" * 1100}{"]" * 1100}'): "accepted",
        append_field(
            r'"quantity": 10, "note": "a \"1, \\", "more": ["2", -3.5E+2]'
        ): "accepted",
        append_field('"note": 01'): "malformed",
        append_field("1: 2"): "malformed",
        body(channel=["retail"]): "invalid_channel",
        append_field('"quantity": null'): "invalid_quantity",
        append_field('"quantity": NaN'): "malformed",
        body() + " x": "malformed",
        f"[{body()}]": "malformed",
        body(customer_id="C001", sku="x"): "invalid_customer_id",
        body(sku=1042): "invalid_sku",
        body(quantity=True): "invalid_quantity",
        body(unit_price=-0.01): "invalid_unit_price",
        body(channel="Retail"): "invalid_channel",
        body(channel="export"): "invalid_channel",
        body(customer_id="C0009", sku="SKU0009"): "unknown_customer",
        body(sku="SKU0009"): "unknown_sku",
    }
    parsed_batch = Batch.hold(
        requests.parse_requests(create_request_log(spark, *expected_outcomes))
    )
    validated_df = requests.validate_requests(
        parsed_batch, requests.Offer.of(delivery(spark))
    )
    assert collect_dict(validated_df, "body", "outcome") == expected_outcomes
    assert set(
        collect_multiset(validated_df, "customer_id", "quantity", "unit_price")
    ) == {
        ("C0001", 10, 5),
        ("C0001", 2, 0),
        (None, None, None),
    }


@pytest.mark.parametrize(("limit", "count"), [(-5, 1), (3, 3), (1000, 100)])
def test_recent_orders_limit_is_clamped(spark, limit, count):
    web_orders_df = delivery(
        spark, web=[make_web_order(key, f"O{key}") for key in range(1, 121)]
    ).web_orders
    recent_orders = collect_dict(
        requests.get_recent_orders(web_orders_df, limit), "position", "app_order_key"
    )
    assert recent_orders == {
        position: 121 - position for position in range(1, count + 1)
    }
