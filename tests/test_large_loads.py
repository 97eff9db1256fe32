"""Tests that large-table merges move less data and produce the same rows as small-table merges."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.shop import collect_multiset, create_df, collect_dict
from tillhouse.operators import joins
from tillhouse.operators.diff import diff
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from tillhouse.plans import landing, order_lines, star
from tillhouse.plans.views import Views
from tillhouse.session import overridden
from tillhouse.warehouse import merge, tables
from tillhouse.warehouse.layout import Table
from tillhouse.warehouse.merge import Changes, merge_snapshot

NOTES = Table(
    "staging.notes",
    {
        "id": "bigint",
        "line_no": "bigint",
        "code": "string",
        "size": "int",
        "at": "timestamp_ntz",
    },
    key=("code",),
    position="line_no",
    surrogate="id",
    load_time="at",
)


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(merge, "LARGE_TABLE_ROWS", 1)


def merge_notes(warehouse, rows) -> Changes:
    with warehouse.publication() as draft:
        return merge_snapshot(
            draft, NOTES, create_df(draft.spark, rows, NOTES.input_schema)
        )


def test_unchanged_snapshot_skips_diff(warehouse):
    rows = [(1, "a", 1), (2, "a", 1), (3, None, None)]
    merge_notes(warehouse, rows)
    content_id = warehouse.state().content_id(NOTES)
    with patch.object(merge, "diff", wraps=diff) as diff_spy:
        assert merge_notes(warehouse, rows) == Changes()
    assert not diff_spy.called and warehouse.state().content_id(NOTES) == content_id
    assert merge_notes(warehouse, [*rows, (10**6, "b", 1)]) == Changes(inserted=1)
    assert len(warehouse.state().tables[NOTES.name].folders) == 2


def test_shifted_rows_skip_delta_and_preserve_generated_columns(warehouse):
    merge_notes(warehouse, [(1, "a", 1), (2, "a", 2), (3, None, 3), (4, "gone", 4)])
    before = collect_dict(warehouse.read(NOTES), "line_no", "struct(id, at)")
    rows = [(1, "new", 5), (2, "a", 2), (3, "a", 1), (4, None, 3)]
    with patch.object(joins.Batch, "hold", wraps=joins.Batch.hold) as hold_spy:
        assert merge_notes(warehouse, rows) == Changes(inserted=1, updated=2, deleted=1)
    after = collect_dict(warehouse.read(NOTES), "line_no", "struct(id, at)")
    assert not hold_spy.called
    assert collect_multiset(warehouse.read(NOTES), *NOTES.supplied) == dict.fromkeys(
        rows, 1
    )
    assert (after[2].id, after[3].id, after[4]) == (
        before[1].id,
        before[2].id,
        before[3],
    )
    assert after[2].at > before[1].at and after[1].id > max(
        row.id for row in before.values()
    )


def test_customer_shuffle_deduplicates_events_with_hot_keys(spark):
    orders = [(n, f"O{n % 3:06}", *shop.ORDERS[n % 2][2:]) for n in range(60)]
    views = Views(
        shop.delivery(
            spark, orders=orders, web=[shop.make_web_order(1, "O000001", "7")]
        )
    )
    lines_df = order_lines.get_valid_lines(views.orders.lines)
    settings = {
        HOT_KEY_ROWS_SETTING: "21",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        hot_keys = find_hot_keys(lines_df, ["order_id", "customer_id", "sku"])
        assert len(hot_keys.hashes["order_id"]) == 1 and "customer_id" in hot_keys
        deduplicated_df = star.deduplicate_and_join(
            lines_df, views.customers, views.products, hot_keys
        )
        assert collect_multiset(deduplicated_df, *lines_df.columns) == collect_multiset(
            star.one_per_event(lines_df)
        )


def test_batch_prefilters_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LISTED_HASHES", 100)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 200)
    batch = joins.Batch.hold(spark.range(1000))
    table_df = spark.range(20_000)
    candidates = collect_multiset(batch.near(table_df, ["id"]))
    unmatched = collect_multiset(batch.far(table_df, ["id"]))
    assert candidates + unmatched == collect_multiset(table_df)
    assert collect_multiset(batch.rows) <= candidates and candidates.total() < 2000
