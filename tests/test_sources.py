"""Tests for reading source folders. The edge-case field values are synthetic."""

import csv
import json

import pytest

from tests.shop import (
    ORDER_SCHEMA,
    ORDERS,
    collect_multiset,
    delivery,
    create_df,
    make_web_order,
)
from tillhouse.model import CUSTOMER_FIELDS, ORDER_FIELDS
from tillhouse.plans.landing import land_web_orders
from tillhouse.session import overridden
from tillhouse.sources import delivery as sources
from tillhouse.sources.csv_files import MalformedSnapshot

NAMES = [
    *("Lee, Ann", 'The "Best"', "two\nlines", "a\rb", "c\r\nd"),
    *("back\\", ' "', "#1", "é😀", " x "),
]


def write_csv(path, header, rows, encoding="utf-8", **dialect) -> None:
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([header, *rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_values_round_trip(spark, tmp_path, line_end, encoding, quoting):
    rows = [(7 * n, f"C{n}", name, None, "N/A", name) for n, name in enumerate(NAMES)]
    dialect = {"lineterminator": line_end, "quoting": quoting}
    header = ("line_no", *CUSTOMER_FIELDS)
    write_csv(tmp_path / "customers_file.csv", header, rows, encoding, **dialect)
    assert (
        sorted(map(tuple, sources.read_customers(spark, str(tmp_path)).collect()))
        == rows
    )


def test_single_line_csv_records_are_split_and_numbered_in_file_order(spark, tmp_path):
    rows = [
        (f"O{n}", "C1", "SKU1", 'a "b", c', "1", "2024-01-01", "retail")
        for n in range(500)
    ]
    reordered = [("x", *reversed(row)) for row in rows]
    write_csv(tmp_path / "orders.csv", ("extra", *reversed(ORDER_FIELDS)), reordered)
    numbered = [(n, *row) for n, row in enumerate(rows, 1)]
    write_csv(tmp_path / "orders_prior.csv", ("line_no", *ORDER_FIELDS), numbered)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert (
            sorted(map(tuple, sources.read_orders(spark, str(tmp_path)).collect()))
            == numbered
        )
        prior_df = sources.read_orders(spark, str(tmp_path), sources.PRIOR)
        assert len(collect_multiset(prior_df, "spark_partition_id()")) > 5


def test_multiline_csv_is_read_in_multiple_splits(spark, tmp_path):
    names = [*NAMES, "\n", '"\n"', 'a\n\n,"b",\nc', "tall\n" * 400]
    rows = [(f"C{n}", names[n % 14], None, names[n % 11], "x") for n in range(150)]
    write_csv(tmp_path / "customers.csv", CUSTOMER_FIELDS, rows)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert (
            spark.read.text(str(tmp_path / "customers.csv")).rdd.getNumPartitions() > 10
        )
        actual_rows = sources.read_customers(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual_rows)) == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    "faults",
    [
        {3: 'S,"open,1,True'},
        {3: 'S,"open,1,True', 40: 'S,"again,1,True'},
        {3: "S,Pots,1,200,True"},
    ],
    ids=["open quote", "two open quotes", "extra field"],
)
def test_malformed_snapshot_error_reports_file_and_line(spark, tmp_path, faults):
    lines = {1: "sku,category,cost,active", **faults}
    text = "\n".join(lines.get(n, f'SKU{n},5" pots,1,True') for n in range(1, 100))
    (tmp_path / "products.csv").write_text(text)
    with pytest.raises(MalformedSnapshot) as exc_info:
        sources.read_products(spark, str(tmp_path))
    [(file, line_no, excerpt)] = exc_info.value.records
    assert (
        file.endswith("products.csv") and line_no == 3 and excerpt.startswith(faults[3])
    )


def test_errors_name_missing_snapshots_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="products.csv"):
        sources.read_products(spark, str(tmp_path))
    write_csv(tmp_path / "products.csv", ("sku", "category"), [])
    with pytest.raises(ValueError, match="no column cost, active"):
        sources.read_products(spark, str(tmp_path))


def test_web_order_source_is_optional_and_supports_json_and_csv(spark, tmp_path):
    expected_df = delivery(spark, web=[make_web_order(3, "O000007", "1.5")]).web_orders
    empty_df = sources.read_web_orders(spark, str(tmp_path))
    assert empty_df.isEmpty() and empty_df.dtypes == expected_df.dtypes
    write_csv(tmp_path / "web_orders.csv", expected_df.columns, expected_df.collect())
    assert collect_multiset(
        sources.read_web_orders(spark, str(tmp_path))
    ) == collect_multiset(expected_df)
    (tmp_path / "web_orders.json").write_text(
        json.dumps(expected_df.first().asDict(), default=float)
    )
    assert collect_multiset(
        sources.read_web_orders(spark, str(tmp_path))
    ) == collect_multiset(expected_df)


def test_pending_orders_land_after_stored_orders(spark):
    pending_df = create_df(spark, ORDERS[:1], ORDER_SCHEMA).drop("line_no")
    base_delivery = delivery(spark, web=[make_web_order(8, "O000001", "2")])
    web_orders_df = base_delivery.with_pending_orders(pending_df).web_orders
    landed = collect_multiset(
        land_web_orders(web_orders_df),
        "app_order_key",
        "unit_price",
        "source_occurrence",
    )
    assert set(landed) == {(8, "10", 1), (9, "10", 2)}
