"""Tests that loads and order registration avoid unnecessary per-row work. All data is synthetic."""

from itertools import product
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests import shop
from tests.shop import collect_multiset
from tests.test_intake import body, create_request_log
from tests.test_key_checks import CODE_KEY_CHECK, LINK_KEY_CHECK, NUMBER, PAIR
from tillhouse.functions.formats import is_simple_json
from tillhouse.operators.joins import replicate_lookup_per_task
from tillhouse.operators.key_checks import count_key_violations
from tillhouse.plans import landing, order_lines, requests
from tillhouse.runtime.scratch import COMPACT_PARQUET, materialize


def test_lookup_is_replicated_per_task_without_sorting(spark, capsys):
    df = spark.range(3000).selectExpr("string(id % 70) AS sku", "int(id % 130) AS task")
    lookup_df = spark.range(1, 80).selectExpr("string(id) AS sku", "id AS cost")
    replicated_df = replicate_lookup_per_task(df, lookup_df, "sku", "task", 130)
    replicated_df.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    assert collect_multiset(replicated_df) == collect_multiset(
        lookup_df.join(df.distinct(), "sku")
    )


def test_quarantine_parses_only_potentially_invalid_lines(spark):
    amounts = [
        "1",
        "-2.5",
        "0",
        "0.004",
        "01",
        "999999999.999",
        "9999999999.999",
        "1;1",
        "٣",
        None,
    ]
    dates = [
        "2024-02-28",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2024-13-01",
        "2024-01-00",
    ]
    timestamps = [
        *dates,
        "2024-01-05T23:59:59",
        "2024-01-05 24:00:00",
        "2024-01-05 10:60:00",
        None,
    ]
    valid_row = shop.ORDERS[0][1:]
    rows = [
        (*valid_row[:3], *values, "retail")
        for values in product(amounts, amounts, timestamps)
    ]
    rows += [
        valid_row,
        valid_row,
        (None, *valid_row[1:]),
        (*valid_row[:-1], "phone"),
        (*valid_row[:-1], None),
    ]
    lines_df = shop.create_df(
        spark, [(n, *row) for n, row in enumerate(rows)], shop.ORDER_SCHEMA
    )
    landed_df = materialize(
        order_lines.file_lines(landing.land_orders(lines_df, sift=True))
    )

    with patch.object(
        order_lines, "judged_lines", wraps=order_lines.judged_lines
    ) as validate_spy:
        rejected_df = order_lines.get_rejected_lines(landed_df)
    expected_df = order_lines.judged_lines(landed_df).filter(
        "reject_reason IS NOT NULL"
    )
    assert collect_multiset(rejected_df) == collect_multiset(
        expected_df, *rejected_df.columns
    )
    assert (
        collect_multiset(rejected_df, "reject_reason")[(order_lines.DUPLICATE_REASON,)]
        == 1
    )
    assert validate_spy.call_args.args[0].count() == len(rows) - 3 * 5 * 2 - 1


def test_simple_json_fast_path_matches_full_parser(spark):
    simple_values = [
        '""',
        '" a "',
        "\"'b'\"",
        '"sku"',
        '"{"',
        "-0",
        "1E1",
        "0.004999999999999999999",
    ]
    fallback_values = [
        '"a,b"',
        '"a:"',
        '"a}"',
        r'"\n"',
        '"é"',
        '"\t"',
        "01",
        "1.",
        "null",
        "[1]",
        "",
    ]
    field_names = [*requests.ORDER_FIELDS, "SKU", "old_sku", "_unparsed"]

    def make_bodies(values: list[str]) -> list[str]:
        fields = [f'"{name}":{value}' for name, value in product(field_names, values)]
        return [
            prefix + field + "}"
            for prefix in ("{", f"{body()[:-1]}, ")
            for field in fields
        ]

    simple_bodies = [body(), *make_bodies(simple_values)]
    log_df = create_request_log(
        spark,
        *simple_bodies,
        *make_bodies(fallback_values),
        body() * 2,
        body() + "\n",
        "{}",
        "",
        None,
    )
    assert set(collect_multiset(log_df.filter(is_simple_json("body")), "body")) == {
        (text,) for text in simple_bodies
    }
    with patch.object(requests, "is_simple_json", lambda text: lit(False)):
        expected_df = requests.parse_requests(log_df)
    assert collect_multiset(requests.parse_requests(log_df)) == collect_multiset(
        expected_df
    )


@pytest.mark.parametrize(
    ("extra", "expected"),
    [
        ("(NULL, NULL, 0), (NULL, '0', NULL)", {}),
        (
            "(0, '1', 2), (NULL, 'x', 3)",
            {NUMBER: 2, PAIR: 2, LINK_KEY_CHECK: 1, CODE_KEY_CHECK: 1},
        ),
    ],
)
def test_large_tables_use_per_key_checks(spark, extra, expected):
    dimension_df = spark.range(200).selectExpr(
        "id AS number", "string(id) AS code", "2 * id AS link"
    )
    tables = {
        "members": dimension_df,
        "lines": dimension_df.union(spark.sql(f"VALUES {extra}")),
    }
    assert (
        count_key_violations(
            [NUMBER, PAIR, LINK_KEY_CHECK, CODE_KEY_CHECK], tables.get, large=tables
        )
        == expected
    )


def test_large_compact_parquet_file_is_splittable(spark, tmp_path):
    df = spark.range(0, 2_500_000, 1, 1).selectExpr("xxhash64(id) AS value")
    df.write.options(**COMPACT_PARQUET).parquet(str(tmp_path / "rows"))
    (file,) = (tmp_path / "rows").glob("*.parquet")
    assert pq.read_metadata(file).num_row_groups > 1
