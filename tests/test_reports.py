"""Tests for the reports written by the data quality and profiling jobs."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.shop import ORDERS, collect_multiset, delivery, create_df, collect_dict
from tillhouse import Warehouse
from tillhouse.operators.rules import foreign_key
from tillhouse.plans.suites import build_suites
from tillhouse.warehouse import tables
from tillhouse.warehouse.layout import Table

# Synthetic orders with unparseable prices.
INVALID_PRICE_ORDERS = [
    (
        100 - n,
        f"O1000{n:02}",
        "C0001",
        "SKU0001",
        "-1",
        f"ask {n}",
        "2024-01-01",
        "retail",
    )
    for n in range(25)
]


def documents(warehouse: Warehouse, table: Table) -> dict[str, list[dict]]:
    file_uris = collect_dict(warehouse.read(table), "document", "_metadata.file_path")
    return {
        name: [
            json.loads(line)
            for line in Path(urlparse(uri).path).read_text().splitlines()
        ]
        for name, uri in file_uris.items()
    }


def test_suites_cover_all_core_tables_with_79_rules():
    suites = build_suites(date.today())
    assert suites.keys() == tables.CORE_TABLES.keys()
    assert sum(map(len, suites.values())) == 79
