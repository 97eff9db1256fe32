"""Tests for warehouse table commits, constraints, surrogate keys and schema upgrades."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from tests.shop import collect_multiset, create_df, collect_dict
from tillhouse import Warehouse
from tillhouse.operators.rules import foreign_key, non_negative, unique
from tillhouse.runtime import scratch
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.warehouse import store, tables
from tillhouse.warehouse.catalog import register_views
from tillhouse.warehouse.layout import Partition, Table
from tillhouse.warehouse.merge import Changes, insert_missing_members, merge_snapshot
from tillhouse.warehouse.upgrade import import_table, upgrade_tables, backfill_columns

ITEM_COLUMNS = {"item_key": "bigint not null", "code": "string not null", "size": "int"}
ITEMS = Table(
    "mart.items",
    {**ITEM_COLUMNS, "loaded_at": "timestamp_ntz not null"},
    key=("code",),
    surrogate="item_key",
    load_time="loaded_at",
    rules=(unique("item_key"), unique("code"), non_negative("size")),
)
ITEM_REFERENCES = Table(
    "mart.uses", {"code": "string"}, rules=(foreign_key("code", ITEMS.name, "code"),)
)


def merge(warehouse, rows, table=ITEMS, **options) -> Changes:
    with warehouse.publication() as draft:
        return merge_snapshot(
            draft,
            table,
            create_df(draft.spark, rows, "code string, size int"),
            **options,
        )


def write_item_reference(warehouse, code: str, write_fn=store.Draft.append) -> None:
    with warehouse.publication() as draft:
        write_fn(
            draft, ITEM_REFERENCES, create_df(draft.spark, [(code,)], "code string")
        )


@pytest.mark.parametrize("consecutive", [False, True])
def test_surrogate_keys_are_stable_across_updates_and_never_reused(
    warehouse, consecutive
):
    table = replace(ITEMS, consecutive_keys=consecutive)
    assert merge(warehouse, [("a", 1), ("b", 1), ("c", 1)], table) == Changes(3, 0, 0)
    initial_df = warehouse.read(table)
    assert merge(warehouse, [("a", 1), ("b", None)], table) == Changes(0, 1, 1)
    assert merge(warehouse, [("a", 1), ("b", None), ("c", 1)], table) == Changes(
        1, 0, 0
    )
    final_df = warehouse.read(table)

    before, after = (
        collect_dict(df, "code", "item_key") for df in (initial_df, final_df)
    )
    assert (after["a"], after["b"]) == (before["a"], before["b"])
    assert after["c"] > max(before.values()) and min(before.values()) > 0
    assert not consecutive or after == {"a": 1, "b": 2, "c": 4}
    before, after = (
        collect_dict(df, "code", "loaded_at") for df in (initial_df, final_df)
    )
    assert after["a"] == before["a"] and after["b"] > before["b"]


def test_upsert_keeps_rows_missing_from_snapshot_and_is_idempotent(warehouse):
    merge(warehouse, [("a", 1), ("b", 1)])
    assert merge(warehouse, [("b", 2), ("c", 3)], delete_missing=False) == Changes(
        1, 1, 0
    )
    assert merge(warehouse, [("b", 2), ("c", 3)], delete_missing=False) == Changes()
    assert collect_dict(warehouse.read(ITEMS), "code", "size") == {
        "a": 1,
        "b": 2,
        "c": 3,
    }


def test_task_retries_do_not_duplicate_keys_or_double_count(spark, warehouse):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    items_df = spark.range(90_000, numPartitions=3).selectExpr(
        "string(id) AS code", "1 AS size"
    )
    with warehouse.publication() as draft:
        changes = merge_snapshot(
            draft, ITEMS, items_df.mapInArrow(fail_on_first_attempt, items_df.schema)
        )
    assert changes == Changes(inserted=90_000)
    assert collect_multiset(
        warehouse.read(ITEMS), "count(*)", "count(DISTINCT item_key)"
    ) == {(90_000,) * 2: 1}


def test_insert_missing_members_is_idempotent(spark, warehouse):
    table = tables.CUSTOMER_KEY_MAP
    ids_df = create_df(spark, [("C1",), ("C2",)], "customer_id string")
    with warehouse.publication() as draft:
        existing_df = create_df(
            spark, [(4, "C1"), (90, "gone")], "customer_key bigint, customer_id string"
        )
        draft.replace(table, existing_df)
        assert insert_missing_members(draft, table, ids_df) == Changes(inserted=1)
        assert insert_missing_members(draft, table, ids_df) == Changes()
    assert collect_multiset(warehouse.read(table)) == {
        (4, "C1"): 1,
        (90, "gone"): 1,
        (91, "C2"): 1,
    }


@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        ([(None, 1)], {"code is not null": 1}),
        ([("a", -1)], {"size is non-negative": 1}),
        ([("a", 1), ("a", 2)], {"code is unique": 2}),
    ],
)
def test_constraint_violation_prevents_publication(warehouse, rows, violations):
    with pytest.raises(store.ConstraintViolation) as exc_info:
        merge(warehouse, rows)
    assert exc_info.value.violations == violations
    assert warehouse.state().number == 0


def test_foreign_key_is_enforced_on_parent_and_child_writes(warehouse):
    merge(warehouse, [("a", 1), ("b", 1)])
    with pytest.raises(store.ConstraintViolation, match="mart.uses"):
        write_item_reference(warehouse, "z", store.Draft.replace)
    write_item_reference(warehouse, "a", store.Draft.replace)
    with pytest.raises(store.ConstraintViolation, match="mart.uses"):
        merge(warehouse, [("b", 1)])
    assert merge(warehouse, [("a", 1)]) == Changes(deleted=1)


@pytest.mark.parametrize(
    ("rows", "violations"),
    [
        ([(None, "c", 1), (None, "c", 2)], {"code is unique": 2}),
        ([(None, "a", 1)], {"code is unique": 2}),
        ([(1, "c", 1)], {"item_key is unique": 2}),
    ],
)
def test_append_rejects_duplicate_keys(spark, warehouse, rows, violations):
    merge(warehouse, [("a", 1)])
    with pytest.raises(
        store.ConstraintViolation
    ) as exc_info, warehouse.publication() as draft:
        draft.append(
            ITEMS, create_df(spark, rows, "item_key bigint, code string, size int")
        )
    assert exc_info.value.violations == violations and warehouse.state().number == 1


def test_append_rejects_orphan_rows(warehouse):
    merge(warehouse, [("a", 1)])
    with pytest.raises(store.ConstraintViolation, match="is in mart.items"):
        write_item_reference(warehouse, "z")


def test_merge_writes_only_changed_partitions(spark, warehouse):
    table = replace(ITEMS, partition=Partition("letter", "left(code, 1)", "code"))

    def merge_and_get_files(**sizes) -> dict[str, str]:
        merge(warehouse, sizes.items(), table)
        assert warehouse.state().row_count(table) == len(sizes)
        assert collect_multiset(warehouse.read(table), "code", "size") == dict.fromkeys(
            sizes.items(), 1
        )
        return collect_dict(warehouse.read(table), "code", "_metadata.file_path")

    initial_files = merge_and_get_files(a1=1, a2=1, b1=1, c1=1)
    assert merge_and_get_files(a1=1, a2=1, b1=1, c1=1) == initial_files
    assert (
        merge_and_get_files(a1=1, a2=1, a3=1, b1=1, c1=1).items()
        > initial_files.items()
    )
    final_files = merge_and_get_files(a1=2, a2=1, a3=1, b1=1)
    assert [
        code for code in final_files if final_files[code] == initial_files.get(code)
    ] == ["b1"]

    unused = warehouse.unused_folders(kept_publications=1)
    assert len(unused) == 3 and not any(
        path.startswith(tuple(unused)) for path in final_files.values()
    )
    register_views(warehouse.state())
    assert collect_multiset(spark.table(table.name)) == collect_multiset(
        warehouse.read(table)
    )


def test_concurrent_report_and_job_are_both_published(spark, warehouse):
    notes_table = Table("reports.notes", {"note": "string"})
    with warehouse.publication() as job_draft:
        merge_snapshot(
            job_draft, ITEMS, create_df(spark, [("a", 1)], "code string, size int")
        )
        with warehouse.publication(take_turns=False) as report_draft:
            report_draft.append(
                notes_table, create_df(spark, [("before",)], "note string")
            )
    with warehouse.publication(take_turns=False) as report_draft:
        report_draft.append(notes_table, create_df(spark, [("after",)], "note string"))
        run_concurrently(spark, [lambda: merge(warehouse, [("a", 1), ("b", 2)])])
    state = warehouse.state()
    assert (state.number, state.row_count(ITEMS), state.row_count(notes_table)) == (
        4,
        2,
        2,
    )


def test_draft_based_on_stale_state_is_rejected(warehouse):
    with pytest.raises(store.ConcurrentPublication), warehouse.publication() as draft:
        draft.clear(ITEMS)
        merge(warehouse, [("a", 1)])
    assert warehouse.state().row_count(ITEMS) == 1


def test_concurrent_appends_are_serialized_and_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_TABLE", 3)
    merge(warehouse, [(code, 1) for code in "abcdefg"])
    run_concurrently(
        spark,
        [lambda code=code: write_item_reference(warehouse, code) for code in "abcdefg"],
    )
    assert len(warehouse.state().tables[ITEM_REFERENCES.name].folders) <= 3
    assert collect_multiset(warehouse.read(ITEM_REFERENCES)) == {
        (code,): 1 for code in "abcdefg"
    }


def test_old_versions_stay_readable_and_are_listed_as_unused_past_retention(warehouse):
    merge(warehouse, [("a", 1)])
    old_state = warehouse.state()
    merge(warehouse, [("a", 2)])
    assert collect_dict(old_state.read(ITEMS), "code", "size") == {"a": 1}
    assert warehouse.unused_folders(kept_publications=2) == []
    [unused] = warehouse.unused_folders(kept_publications=1)
    assert unused.endswith(*old_state.tables[ITEMS.name].folders)


@pytest.mark.parametrize("name", ["with blank", "a=b", "trailing/"])
def test_warehouse_path_supports_special_characters(spark, tmp_path, name):
    warehouse = Warehouse(spark, f"{tmp_path}/{name}")
    merge(warehouse, [("a", 1)])
    assert merge(warehouse, [("a", 2)]) == Changes(updated=1)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        [scoped_file] = run_concurrently(
            spark, [lambda: get_first_file(scratch.materialize(spark.range(3)))]
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_file.is_relative_to(urlparse(checkpoint_dir).path)


def test_schema_upgrade_is_idempotent(spark, data_dir, warehouse):
    legacy_df = spark.read.parquet(
        str(data_dir / "sf0.001" / "web_orders_legacy.parquet")
    )
    import_table(warehouse, tables.RAW_WEB_ORDERS, legacy_df)
    with warehouse.publication() as draft:
        assert upgrade_tables(draft) == [tables.RAW_WEB_ORDERS.name]
        assert upgrade_tables(draft) == []
    upgraded_df = warehouse.read(tables.RAW_WEB_ORDERS)
    backfilled_df = backfill_columns(
        upgraded_df, tables.RAW_WEB_ORDERS, datetime(2030, 1, 1)
    )
    assert collect_multiset(backfilled_df) == collect_multiset(upgraded_df)
