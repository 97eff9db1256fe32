"""Generate small source tables in which nearly every row is an edge case.

All names, ids, requests and corrupted values are synthetic. Values are sampled from small pools,
so key collisions, ties and duplicates are far more common than in real data, and a third of the
order lines are duplicates of one line.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.model import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS, SEGMENTS

_MISSING_VALUES = [None, "", "  ", "N/A", "NULL", " n/a ", "\N{IDEOGRAPHIC SPACE}"]
_NBSP = "\N{NO-BREAK SPACE}"
# Per field: typical values, and edge cases that appear in roughly one row in five.
_VALUE_POOLS = {
    "customer_id": (
        [f"C{n:04}" for n in range(1, 25)],
        [
            "c0001",
            "\tC0002",
            f"C0003{_NBSP}",
            "C-0042",
            "C０００４",
            "C99999",
            "7",
            "7.0",
            "+07",
        ],
    ),
    "name": (
        ["Ann Lee", "Bo, Ltd.", 'The "Best"'],
        ["two\nlines", "a\r\nb", "é😀", "x" * 3000],
    ),
    "country": (["Avrenia", "Belmarro", "Corvath"], ["avrenia", "Unknown", " Avrenia"]),
    "segment": (list(SEGMENTS), ["retail", "Unknown", "Other"]),
    "created_at": (
        ["2020-01-01", "2020-01-01 00:00:00", "2021-05-06T07:08:09"],
        [
            "2025-07-01",
            "2025-07-01 00:00:01",
            "2021-02-30",
            "2020-01-01 ",
            "0001-01-01",
            "soon",
        ],
    ),
    "sku": (
        [f"SKU{n:04}" for n in range(1, 13)],
        ["sku0001", " SKU0002", "SKU-3", "SKU77777"],
    ),
    "category": (
        ["Bouquets", "Foliage", "Pots"],
        ["bouquets", "Unknown", "Cut Stems "],
    ),
    "cost": (
        ["4.5", "4.50", "-4.5", "7.125"],
        ["-0.004", "tbd", "12,50", "9999999999.99", " 0"],
    ),
    "active": (["True", "False"], ["TRUE", " false", "Y", "no", "1", "paused"]),
    "order_id": (
        [f"O{n:06}" for n in range(1, 6)],
        [
            "o000001",
            " O000002",
            "O1",
            "O0999999",
            " o1000000",
            "O" + "9" * 19,
            "0",
            "0.0",
        ],
    ),
    "quantity": (
        ["1", "3", "3.0", "-2", "0.5"],
        [
            "0",
            "0.004",
            "0.005",
            "+5",
            "1E1",
            ".5",
            "5.",
            "1,200",
            "inf",
            "9999999999",
            "1e10",
        ],
    ),
    "unit_price": (
        ["9.50", "9.5", "10.005", "11"],
        [
            "0",
            "-1",
            "-0.004",
            "$9.50",
            "950",
            "9999999999.99",
            "9999999999.995",
            "9.5000001",
        ],
    ),
    "order_date": (
        # 02:30 on 2024-03-10 falls in New York's daylight saving time gap.
        [
            "2024-03-10 02:30:00",
            "2024-03-10T02:30:00",
            "2024-12-20",
            "2024-12-20 00:00:00",
        ],
        [
            *(
                "2024-02-09 23:59:59",
                "2024-02-10",
                "2024-12-20 23:59:59",
                "2024-12-21",
                "2024",
            ),
            *(
                "2023-02-29",
                "2024-02-29",
                "2024-01-01 24:00:00",
                "2024-01-01T10:00:00Z",
            ),
        ],
    ),
    "channel": (
        ["retail", "wholesale", "retail", "ecommerce"],
        ["Retail", " export", "b2b_portal", "pop-up_store", "TÉLÉVENTE", "1042"],
    ),
}
_DUPLICATE_ORDER_LINE = (
    "O000001",
    "C0001",
    "SKU0001",
    "3",
    "9.50",
    "2024-12-20",
    "retail",
)
_TIME = pa.timestamp("us")
_AMOUNT = pa.decimal128(12, 2)


def _build_source_schema(
    position_col: str, fields: tuple[str, ...], **column_types: pa.DataType
) -> pa.Schema:
    return pa.schema(
        {position_col: pa.int64(), **dict.fromkeys(fields, pa.string()), **column_types}
    )


SCHEMAS = {
    "customers_file": _build_source_schema("line_no", CUSTOMER_FIELDS),
    "customers_prior": _build_source_schema("line_no", CUSTOMER_FIELDS),
    "products_file": _build_source_schema("line_no", PRODUCT_FIELDS),
    "products_prior": _build_source_schema("line_no", PRODUCT_FIELDS),
    "orders_file": _build_source_schema("line_no", ORDER_FIELDS),
    "orders_prior": _build_source_schema("line_no", ORDER_FIELDS),
    "web_orders": _build_source_schema(
        "app_order_key",
        ORDER_FIELDS,
        quantity=_AMOUNT,
        unit_price=_AMOUNT,
        created_at=pa.string(),
    ),
    "web_orders_legacy": _build_source_schema(
        "row_no", ORDER_FIELDS, created_at=_TIME, ingested_at=_TIME
    ),
    "order_requests": _build_source_schema(
        "request_id", (), received_at=_TIME, body=pa.string()
    ),
    "order_csv_lines": _build_source_schema("line_no", ("file_name", "line_text")),
    "customer_keys": _build_source_schema("customer_key", ("customer_id",)),
}
SCHEMAS |= {
    f"{name}_next": SCHEMAS[f"{name}_file"]
    for name in ("customers", "products", "orders")
}
SCHEMAS["web_orders_next"] = SCHEMAS["web_orders"]


def write_sources(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all source tables to ``folder``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the source table rows, keyed by table name."""
    rng = random.Random(seed)
    lines = _generate_records(rng, ORDER_FIELDS, 700)
    lines += [_mutate_record(rng, ORDER_FIELDS, line) for line in lines[:300]] + [
        _DUPLICATE_ORDER_LINE
    ] * 500
    tables = {}
    for entity, fields, records in (
        ("customers", CUSTOMER_FIELDS, _generate_records(rng, CUSTOMER_FIELDS, 60)),
        ("products", PRODUCT_FIELDS, _generate_records(rng, PRODUCT_FIELDS, 30)),
        ("orders", ORDER_FIELDS, lines),
    ):
        records += records[:5] + [(None,) * len(fields)] * 3
        n_replaced = len(records) // 10
        prior_records = [
            _mutate_record(rng, fields, r) if rng.random() < 0.2 else r
            for r in records[n_replaced:]
        ]
        tables[f"{entity}_file"] = _assign_random_positions(rng, records)
        tables[f"{entity}_prior"] = _assign_random_positions(
            rng, prior_records + _generate_records(rng, fields, n_replaced)
        )
    tables["customers_prior"].append((0, "C0500", "Gone", None, None, None))
    tables["products_prior"].append((0, "SKU0500", "Pots", "1", "True"))
    deleted_order = ("O000009", "C0500", "SKU0500", "2", "3", "2022-01-01", "retail")
    tables["orders_prior"].append((0, *deleted_order))

    timestamps = [None, None, datetime(2023, 1, 1), datetime(2023, 1, 1, 0, 0, 0, 1)]
    timestamps.append(datetime(2026, 1, 1))
    legacy_orders = [
        (*line, rng.choice(timestamps), rng.choice(timestamps))
        for line in rng.sample(lines, 200)
    ]
    customer_ids = [
        (customer_id,) for customer_id in ("C0001", "C0005", "c0002", " C0003", "C0777")
    ]
    return tables | {
        "web_orders": _assign_random_positions(
            rng, [_make_web_order(rng, line) for line in rng.sample(lines, 150)]
        ),
        "web_orders_legacy": _assign_random_positions(rng, legacy_orders),
        "order_requests": _generate_requests(rng, 300),
        "order_csv_lines": _generate_csv_lines(rng, lines),
        "customer_keys": _assign_random_positions(rng, customer_ids),
    }


def _generate_value(rng: random.Random, field: str) -> str | None:
    typical_values, edge_cases = _VALUE_POOLS[field]
    return rng.choice(
        rng.choices([typical_values, edge_cases, _MISSING_VALUES], [80, 15, 5])[0]
    )


def _generate_records(
    rng: random.Random, fields: tuple[str, ...], count: int
) -> list[tuple]:
    return [
        tuple(_generate_value(rng, field) for field in fields) for _ in range(count)
    ]


def _mutate_record(rng: random.Random, fields: tuple[str, ...], record: tuple) -> tuple:
    index = rng.randrange(len(fields))
    return (*record[:index], _generate_value(rng, fields[index]), *record[index + 1 :])


def _assign_random_positions(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Prefix the records with unique, non-contiguous positions in random order."""
    positions = rng.sample(range(1, 10**12), len(records))
    return [(position, *record) for position, record in zip(positions, records)]


def _make_web_order(rng: random.Random, line: tuple) -> tuple:
    order_id, customer_id, sku, _, _, order_date, channel = (
        value or "" for value in line
    )
    quantity = Decimal(rng.choice(["3", "3", "120", "-0.5", "0", "9999999999"]))
    price = Decimal(rng.choice(["9.5", "9.5", "0", "100", "36.55"]))
    return (
        order_id,
        customer_id,
        sku,
        quantity,
        price,
        order_date,
        channel,
        order_date,
    )


def _generate_requests(rng: random.Random, count: int) -> list[tuple]:
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"sku":',
        "{} {}",
        "{'sku':1}",
        "sku=SKU0001",
    ]
    requests = []
    for request_id in range(count):
        payload = {
            field: _generate_value(rng, field)
            for field in ORDER_FIELDS
            if rng.random() < 0.98
        }
        payload[rng.choice(["quantity", "unit_price"])] = rng.choice(
            [2, 12.735, 1, 4, True, [1]]
        )
        if payload.get("channel") == "1042":
            payload["channel"] = rng.choice(["1042", 1042])
        body = rng.choice(invalid_bodies) if rng.random() < 0.1 else json.dumps(payload)
        delay = timedelta(
            minutes=20 * rng.randrange(9), microseconds=rng.choice([0, 999_999])
        )
        requests.append((request_id, datetime(2024, 3, 10, 1, 10) + delay, body))
    return requests + requests[:20] + requests[7:8] * 150


def _generate_csv_lines(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    def format_csv_line(fields, quoted: bool) -> str:
        texts = [field or "" for field in fields]
        return ",".join(
            '"' + t.replace('"', '""') + '"' if quoted else t for t in texts
        )

    headers = {
        "plain.csv": ORDER_FIELDS,
        "_reversed & quoted.csv": ORDER_FIELDS[::-1],
        "dir/extra+twice.csv": ("remark", *ORDER_FIELDS, "sku"),
        "no channel.csv": (*ORDER_FIELDS[:-1], " channel"),
    }
    rows = [("header only.csv", ",".join(ORDER_FIELDS))]
    for file_name, header in headers.items():
        quoted = "quoted" in file_name
        records = [dict(zip(ORDER_FIELDS, line)) for line in rng.sample(lines, 60)]
        csv_lines = [
            format_csv_line(map(record.get, header), quoted) for record in records
        ]
        csv_lines += [
            "",
            " ",
            "O000001,C0001",
            "," * 12,
            '"open,1',
            '"a"b,1',
            'a"b,"c""d",\\"',
            '""',
        ]
        header_line = "\N{BYTE ORDER MARK}" * quoted + format_csv_line(header, quoted)
        rows += [
            (file_name, text)
            for text in (header_line, *csv_lines, format_csv_line(header, quoted))
        ]
    numbered_rows = [(3 * index, *row) for index, row in enumerate(rows)]
    return rng.sample(numbered_rows, len(numbered_rows))
