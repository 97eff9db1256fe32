"""Tests that raw rows skip the diff when only their position has changed."""

from unittest.mock import patch

from tests.shop import collect_multiset, create_df, collect_dict
from tillhouse.operators.diff import diff
from tillhouse.warehouse import merge
from tillhouse.warehouse.layout import Table
from tillhouse.warehouse.merge import Changes, merge_snapshot

NOTES = Table(
    "raw.notes",
    {"line_no": "bigint", "code": "string", "size": "string", "at": "timestamp_ntz"},
    key=("code",),
    position="line_no",
    load_time="at",
)


def test_moved_rows_skip_diff_and_preserve_load_time(spark, warehouse, monkeypatch):
    monkeypatch.setattr(merge, "LARGE_TABLE_ROWS", 1)

    def load_snapshot(records, first_line_no):
        rows = [(line_no, *row) for line_no, row in enumerate(records, first_line_no)]
        with warehouse.publication() as draft:
            changes = merge_snapshot(
                draft, NOTES, create_df(spark, rows, NOTES.input_schema)
            )
        assert collect_multiset(draft.read(NOTES), *NOTES.supplied) == dict.fromkeys(
            rows, 1
        )
        load_times = collect_dict(draft.read(NOTES), "line_no", "at")
        return changes, [load_times[line_no] for line_no in sorted(load_times)]

    unchanged = [(None, None), *((f"n{n}", "1") for n in range(200))]
    old_snapshot = [
        ("gone", "1"),
        ("a", "1"),
        ("a", "2"),
        ("7", "x"),
        ("8", "5"),
        *unchanged,
    ]
    # Key "7.0" normalizes to "7" and appears first, so it is matched to the existing row.
    new_snapshot = [
        ("a", "2"),
        ("a", "1"),
        ("7.0", "y"),
        ("7", "x"),
        ("8.0", "5.00"),
        *unchanged,
    ]
    _, [initial_load_time, *_] = load_snapshot(old_snapshot, 1)
    with patch.object(merge, "diff", wraps=diff) as diff_spy:
        changes, load_times = load_snapshot(new_snapshot, 2)
    assert changes == Changes(inserted=1, updated=3, deleted=1)
    assert min(load_times[:4]) > initial_load_time and set(load_times[4:]) == {
        initial_load_time
    }
    assert max(df.count() for df in diff_spy.call_args.args[:2]) < 30
    assert load_snapshot(new_snapshot, 3) == (Changes(), load_times)
