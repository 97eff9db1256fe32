"""Tests for the streaming jobs, restarted for every batch. The malformed lines are synthetic."""

import os
import uuid
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.shop import ORDERS, collect_multiset, delivery, create_df, make_web_order
from tests.test_intake import NOON, body
from tillhouse import Warehouse
from tillhouse.plans.requests import Offer
from tillhouse.session import overridden
from tillhouse.sources.delivery import REQUEST_SCHEMA, WEB_ORDER_SCHEMA
from tillhouse.sources.order_files import watch_order_files
from tillhouse.streaming import (
    customers,
    live_sales,
    order_files,
    order_lines,
    requests,
)
from tillhouse.warehouse import tables


def drain(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


@pytest.fixture
def arrive(spark, warehouse, tmp_path):
    """Write rows to a landing directory and run the job until it has processed them."""
    landing_dir = tmp_path / "landing"

    def ingest_batch(job, schema: str, rows):
        create_df(spark, rows, schema).write.parquet(
            str(landing_dir / uuid.uuid4().hex)
        )
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        return drain(job(reader.parquet(str(landing_dir)), warehouse))

    return ingest_batch


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Simulate a crash after a batch is published but before the streaming checkpoint commit."""
    original_publish = Warehouse._publish

    def publish_and_crash(warehouse, draft):
        original_publish(warehouse, draft)
        raise ConnectionError

    def run_with_crash(ingest_fn):
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Warehouse, "_publish", publish_and_crash)
            ingest_fn()

    return run_with_crash


def test_order_lines_are_staged_exactly_once_after_crash(
    warehouse, arrive, crash_after_publishing
):
    ingest_lines = partial(arrive, order_lines.stage_order_lines, shop.ORDER_SCHEMA)
    reformatted = (*ORDERS[0][1:4], "2.0", *ORDERS[0][5:])
    invalid = (None,) * 7
    ingest_lines([ORDERS[0], (10, *invalid)])
    crash_after_publishing(lambda: ingest_lines([ORDERS[1], (11, *ORDERS[0][1:])]))
    query = ingest_lines([(12, *ORDERS[1][1:]), (13, *reformatted), (14, *invalid)])

    assert collect_multiset(warehouse.read(tables.STREAMING_ORDER_LINES), "sku") == {
        ("SKU0001",): 2,
        ("SKU0002",): 1,
    }
    rejected = collect_multiset(
        warehouse.read(tables.STREAMING_QUARANTINE), "source_position", "reject_reason"
    )
    assert rejected == {(10, "missing_keys"): 1}
    assert "rocksdb" in str(query.recentProgress)


def test_customer_upsert_uses_top_ranked_record_regardless_of_arrival_order(
    warehouse, arrive
):
    def upsert_and_collect(*rows):
        arrive(customers.upsert_customers, shop.CUSTOMER_SCHEMA, rows)
        return set(
            collect_multiset(
                warehouse.read(tables.DIM_CUSTOMER), "customer_key", "customer_name"
            )
        )

    def make_customer(line_no, customer_id, name, created=None):
        return (line_no, customer_id, name, None, None, created)

    assert upsert_and_collect(
        make_customer(5, "C1", "Ann"), make_customer(6, "C2", "Bo")
    ) == {(1, "Ann"), (2, "Bo")}
    top_ranked_without_name = make_customer(7, "C2", None, "2020-01-01")
    assert upsert_and_collect(
        make_customer(1, "c1", "Anna"), top_ranked_without_name
    ) == {(1, "Anna")}
    assert upsert_and_collect(
        make_customer(9, "C1", "Late"), make_customer(2, "C2", "Undated")
    ) == {(1, "Anna")}
    assert upsert_and_collect(make_customer(8, "C2", "Back", "2019-01-01")) == {
        (1, "Anna"),
        (3, "Back"),
    }


def test_files_of_any_age_land_once_and_split_only_on_line_feeds(
    spark, warehouse, tmp_path
):
    (landing_dir := tmp_path / "dropped").mkdir()
    for name, record, age_seconds in (
        ("new", "O1,S1", 0),
        ("old", 'O3,"S\r3"', 365 * 86_400),
    ):
        (path := landing_dir / f"{name}.csv").write_bytes(
            f"order_id,sku\r\n{record}\r\n".encode()
        )
        os.utime(path, (0, path.stat().st_mtime - age_seconds))
        drain(
            order_files.land_order_files(
                watch_order_files(spark, str(landing_dir)), warehouse
            )
        )
    landed = collect_multiset(warehouse.read(tables.RAW_ORDER_FILES), "order_id", "sku")
    assert landed == {("O1", "S1"): 1, ("O3", "S\r3"): 1}


def test_web_orders_retract_superseded_lines(
    spark, warehouse, arrive, crash_after_publishing
):
    def get_retail_sales():
        summary_df = warehouse.read(tables.LIVE_MONTHLY_SALES).filter(
            "channel = 'retail'"
        )
        return set(collect_multiset(summary_df, "month", "line_count", "total_sales"))

    ingest_orders = partial(arrive, live_sales.follow_web_orders, WEB_ORDER_SCHEMA)
    live_sales.seed_live_sales(delivery(spark), warehouse)
    assert get_retail_sales() == {("2024-01", 2, 23)}
    crash_after_publishing(lambda: ingest_orders([make_web_order(5, "O000001", "7")]))
    assert get_retail_sales() == {("2024-01", 2, 73)}
    ingest_orders(
        [
            make_web_order(9, "O000001", "100"),
            make_web_order(6, "O000008", "1", "2023-05-05"),
        ]
    )
    assert get_retail_sales() == {("2024-01", 2, 73), ("2023-05", 1, 10)}
    ingest_orders([make_web_order(2, "O000001", "4")])
    assert get_retail_sales() == {("2024-01", 2, 43), ("2023-05", 1, 10)}


def test_requests_are_counted_once_by_event_time_hour(
    spark, warehouse, arrive, crash_after_publishing
):
    job = partial(requests.monitor_intake, offer=Offer.of(delivery(spark)))
    ingest_requests = partial(arrive, job, REQUEST_SCHEMA)
    crash_after_publishing(
        lambda: ingest_requests([(1, NOON, body()), (1, NOON, body()), (2, NOON, None)])
    )
    ingest_requests(
        [
            (1, NOON, body()),
            (3, NOON, body(quantity=-1)),
            (4, datetime(2020, 1, 1, 5, 59), body()),
        ]
    )
    assert set(collect_multiset(warehouse.read(tables.HOURLY_INTAKE))) == {
        (datetime(2025, 7, 1, 12), "accepted", 2, 5),
        (datetime(2025, 7, 1, 12), "malformed", 1, 0),
        (datetime(2020, 1, 1, 5), "accepted", 1, 10),
    }


def test_order_files_are_landed_and_validated_once_even_when_split(
    spark, warehouse, tmp_path
):
    landing_dir = Path(tmp_path, "drop")
    landing_dir.mkdir()

    def ingest_file(name: str, *lines: str) -> None:
        (landing_dir / name).write_text("\r\n".join(lines), newline="")
        jobs = (order_files.land_order_files, order_files.check_order_files)
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
            for query in [
                job(watch_order_files(spark, str(landing_dir)), warehouse)
                for job in jobs
            ]:
                drain(query)

    ingest_file(
        "first drop+1.csv",
        "\N{BYTE ORDER MARK}sku,order_id",
        *["SKU0001,o1"] * 200,
        "",
        '"open',
    )
    ingest_file("second.csv", '"order_id",sku', "O1, sku0001", "O000002")

    landed = collect_multiset(
        warehouse.read(tables.RAW_ORDER_FILES), "order_id", "sku", "source_occurrence"
    )
    assert landed == {
        ("O000002", None, 1): 1,
        **{("O1", "SKU0001", n): 1 for n in range(1, 202)},
    }
    assert collect_multiset(warehouse.read(tables.MALFORMED_LINES)) == {
        (203, "first drop+1.csv", '"open'): 1
    }
    id_rule_df = warehouse.read(tables.FILE_QUALITY).filter(
        "rule = 'order_id matches O######'"
    )
    failures = collect_multiset(id_rule_df, "file_name", "unexpected_count")
    assert failures == {("first drop+1.csv", 200): 1, ("second.csv", 1): 1}
