"""Merge snapshots and batches into warehouse tables while preserving surrogate keys."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, xxhash64

from tillhouse.functions.parsing import standard_spelling
from tillhouse.operators.diff import diff, latest_value_exprs
from tillhouse.operators.fingerprints import (
    count_rows_in_changed_blocks,
    find_changed_key_hashes,
)
from tillhouse.operators.joins import Batch, Sieve
from tillhouse.operators.numbering import add_global_row_number
from tillhouse.operators.skew import HotKeys
from tillhouse.warehouse.layout import Table
from tillhouse.warehouse.store import Draft, State

logger = logging.getLogger(__name__)

# Row count at which avoiding a shuffle is worth extra passes over the data.
LARGE_TABLE_ROWS = 50_000
# Sorting this many target rows and their matching source rows fits in a few hundred MB.
_ROWS_PER_TASK = 300_000
_CHANGE_COUNT_EXPRS = {
    "inserted": "count(if(operation = 'insert', 1, NULL))",
    "updated": "count(if(operation = 'update', 1, NULL))",
    "deleted": "count(if(operation = 'delete', 1, NULL))",
}
# Uniquely identifies stored rows, including exact duplicates, in tables without a surrogate key.
_ROW_ID_EXPR = (
    "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS index)"
)


@dataclass(frozen=True)
class Changes:
    """Counts of the rows inserted, updated and deleted by a merge."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @property
    def total(self) -> int:
        """Total number of changed rows."""
        return self.inserted + self.updated + self.deleted

    def __add__(self, other: "Changes") -> "Changes":
        return Changes(
            self.inserted + other.inserted,
            self.updated + other.updated,
            self.deleted + other.deleted,
        )

    def __str__(self) -> str:
        return (
            f"{self.inserted} inserted, {self.updated} updated, {self.deleted} deleted"
        )


def diff_table(
    table: Table,
    before: DataFrame,
    after: DataFrame,
    hot: HotKeys | None = None,
    order: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Diff two snapshots of ``table`` by key, ignoring formatting differences in raw tables."""
    return diff(
        before,
        after,
        table.key,
        table.compared,
        order=order or table.position,
        ignore_spelling=table.layer == "raw",
        hot=hot,
        tasks=tasks,
    )


def diff_publications(table: Table, old_state: State, new_state: State) -> DataFrame:
    """Return the diff of ``table`` between two publications."""
    order = _tie_break_column(old_state, table) or _tie_break_column(new_state, table)
    return diff_table(table, old_state.read(table), new_state.read(table), order=order)


def is_large(state: State, table: Table | str) -> bool:
    """Return whether ``table`` is large enough for shuffle cost to outweigh per-stage overhead."""
    return state.row_count(table) >= LARGE_TABLE_ROWS


def estimate_diff_tasks(state: State, table: Table) -> int:
    """Estimate how many tasks a diff needs to sort ``table`` and a snapshot without spilling."""
    parallelism = state.spark.sparkContext.defaultParallelism
    return max(parallelism, state.row_count(table) // _ROWS_PER_TASK)


def merge_snapshot(
    draft: Draft,
    table: Table,
    source_df: DataFrame,
    *,
    delete_missing: bool = True,
    hot: HotKeys | None = None,
    among: Sieve | None = None,
    on_changes: Callable[[DataFrame], None] | None = None,
) -> Changes:
    """Merge a full snapshot into ``table``, writing only what the changes require.

    An unchanged table keeps its folders, insert-only changes are appended, and other changes
    rewrite the affected partitions. Rows missing from the snapshot are deleted unless
    ``delete_missing`` is false. If a non-empty table changes, ``on_changes`` receives the diff.

    If changes are limited to keys passing the filter ``among``, ``source_df`` must contain only
    those keys.
    """
    if not draft.row_count(table):
        return _initial_load(draft, table, source_df)
    can_overwrite = delete_missing and not (among or on_changes or table.partition)
    if table.position and can_overwrite and is_large(draft, table):
        target_df = draft.read(table)
        old_count, new_count = count_rows_in_changed_blocks(
            target_df, source_df, table.supplied, table.position
        )
        if not old_count and not new_count:
            draft.declare(table)
            return Changes()
        if 2 * old_count > draft.row_count(table):
            tasks = estimate_diff_tasks(draft, table)
            target_df, source_df, moved_df = _split_moved_rows(draft, table, source_df)
            return _overwrite_table(
                draft,
                table,
                _diff_against_stored(draft, table, target_df, source_df, hot, tasks),
                moved_df,
            )
    target_df = _read_with_row_id(draft, table)
    diff_df = _diff_against_stored(
        draft, table, among.near(target_df) if among else target_df, source_df, hot
    )
    if not delete_missing:
        diff_df = diff_df.filter("after IS NOT NULL")
    changes = _apply_changes(draft, table, diff_df, on_changes)
    draft.declare(table)
    return changes


def upsert(
    draft: Draft, table: Table, batch: Batch, delete_where: str = "false"
) -> Changes:
    """Upsert a batch with one row per key, treating rows matching ``delete_where`` as deletes.

    If ``batch.tallies`` includes ``partitions``, only those partitions are read.
    """
    key_cols = list(table.key)
    source_df = batch.rows.filter(f"NOT ({delete_where})")
    if not draft.row_count(table):
        return _initial_load(draft, table, source_df)
    target_df = batch.near(
        _read_with_row_id(draft, table, batch.tallies.get("partitions")), key_cols
    )
    return _apply_changes(
        draft,
        table,
        _diff_against_stored(
            draft, table, target_df.join(batch.rows, key_cols, "semi"), source_df
        ),
    )


def delete_matching(
    draft: Draft, table: Table, batch: Batch, columns: Sequence[str]
) -> Changes:
    """Delete the rows of ``table`` that match a batch row on ``columns``."""
    if not draft.row_count(table):
        return Changes()
    matched_df = batch.near(_read_with_row_id(draft, table), columns).join(
        batch.rows, list(columns), "semi"
    )
    return _apply_changes(
        draft,
        table,
        _diff_against_stored(
            draft, table, matched_df, draft.read(table).filter("false")
        ),
    )


def insert_missing_members(draft: Draft, table: Table, members: DataFrame) -> Changes:
    """Append the ``members`` whose key is not yet in ``table``. The input must be deduplicated."""
    inserts_df = members.select(table.supplied).join(
        draft.read(table), list(table.key), "left_anti"
    )
    if inserts_df.isEmpty():
        return Changes()
    return Changes(
        inserted=draft.append(table, _assign_surrogate_keys(draft, table, inserts_df))[
            "rows"
        ]
    )


def add_to_totals(
    draft: Draft, table: Table, deltas_df: DataFrame, totals_df: DataFrame | None = None
) -> None:
    """Apply signed deltas to an aggregate table whose first non-key column is a row count.

    Groups whose count reaches zero are dropped. If given, ``totals_df`` is used as the baseline
    instead of the draft's current totals.
    """
    measures = table.compared
    base_df = draft.read(table) if totals_df is None else totals_df
    combined_df = base_df.unionByName(deltas_df.select(table.supplied))
    aggregated_df = combined_df.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    draft.replace(table, aggregated_df.filter(f"{measures[0]} != 0"))


def _initial_load(draft: Draft, table: Table, source_df: DataFrame) -> Changes:
    output_df = _assign_surrogate_keys(draft, table, source_df.select(table.supplied))
    return Changes(inserted=draft.replace(table, output_df)["rows"])


def _read_with_row_id(
    state: State, table: Table, partitions: Sequence | None = None
) -> DataFrame:
    """Read ``table`` with a unique row ID in the ``_row`` column."""
    return state.read(table, partitions).selectExpr(
        "*", f"{table.surrogate or _ROW_ID_EXPR} AS _row"
    )


def _diff_against_stored(
    draft: Draft,
    table: Table,
    target_df: DataFrame,
    source_df: DataFrame,
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    dtypes = dict(target_df.dtypes)
    generated_cols = [name for name in (*table.issued, "_row") if name in dtypes]
    null_exprs = (f"cast(NULL AS {dtypes[name]}) AS {name}" for name in generated_cols)
    source_df = source_df.selectExpr(*table.supplied, *null_exprs)
    order = _tie_break_column(draft, table)
    return diff_table(
        table, target_df.select(source_df.columns), source_df, hot, order, tasks
    )


def _split_moved_rows(
    state: State, table: Table, source_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the target rows to diff, the source rows to diff, and any rows that skip the diff.

    Without a surrogate key, a row that changed only in position needs just the load time from its
    matching target row. For rows with the most common load time, comparing hashes is enough to
    detect this case.
    """
    target_df = state.read(table)
    load_time_col = table.load_time
    if table.surrogate or not load_time_col:
        return target_df, source_df, None
    load_counts_df = target_df.groupBy(load_time_col).count().orderBy(desc("count"))
    most_common_time, count = load_counts_df.selectExpr(
        f"string({load_time_col})", "count"
    ).first()
    if 2 * count <= state.row_count(table):
        return target_df, source_df, None

    cols_to_normalize = [
        name
        for name in table.key
        if table.layer == "raw" and table.types[name] == "string"
    ]
    key_hash = xxhash64(
        *(
            standard_spelling(name) if name in cols_to_normalize else name
            for name in table.key
        )
    )
    timestamped_df = source_df.select(
        *table.supplied,
        lit(most_common_time).cast(table.types[load_time_col]).alias(load_time_col),
    )
    old_df = target_df.withColumn("_key", key_hash)
    new_df = timestamped_df.withColumn("_key", key_hash)
    compare_cols = [name for name in timestamped_df.columns if name != table.position]
    changed_keys = Sieve.hold(
        find_changed_key_hashes(old_df, new_df, ["_key"], compare_cols), ["_key"]
    )
    return (
        changed_keys.near(old_df),
        changed_keys.near(new_df),
        changed_keys.far(new_df).drop("_key"),
    )


def _overwrite_table(
    draft: Draft, table: Table, diff_df: DataFrame, moved_df: DataFrame | None
) -> Changes:
    """Overwrite the table from the diff and ``moved_df`` when a delta would contain most rows."""
    previous_count = draft.row_count(table)
    retained_df = diff_df.filter("after IS NOT NULL")
    output_df = retained_df.selectExpr(
        *_supplied_column_exprs(table), *_generated_column_exprs(table), "operation"
    )
    if moved_df is not None:
        output_df = output_df.unionByName(moved_df.withColumn("operation", lit("none")))
    metrics = draft.replace(table, output_df, **_CHANGE_COUNT_EXPRS)
    deleted_count = previous_count + metrics["inserted"] - metrics["rows"]
    changes = Changes(metrics["inserted"], metrics["updated"], deleted_count)
    logger.info("%s: %s", table.name, changes)
    return changes


def _supplied_column_exprs(table: Table) -> list[str]:
    """Return expressions that select the source-supplied columns from a diff row."""
    return [
        *table.key,
        *latest_value_exprs([name for name in table.supplied if name not in table.key]),
    ]


def _generated_column_exprs(table: Table) -> list[str]:
    """Return expressions for a diff row's generated columns, null where they need regenerating."""
    exprs = [f"before.{table.surrogate}"] if table.surrogate else []
    if load_time_col := table.load_time:
        exprs.append(
            f"if(operation = 'update', NULL, before.{load_time_col}) AS {load_time_col}"
        )
    return exprs


def _apply_changes(
    draft: Draft,
    table: Table,
    diff_df: DataFrame,
    on_changes: Callable[[DataFrame], None] | None = None,
) -> Changes:
    delta = _compute_delta(draft, table, diff_df)
    changes = Changes(
        *(delta.tallies[name] for name in ("inserted", "updated", "deleted"))
    )
    logger.info("%s: %s", table.name, changes)
    if not delta.count:
        return changes

    supplied_exprs = _supplied_column_exprs(table)
    inserts_df = delta.rows.filter("operation = 'insert'").selectExpr(*supplied_exprs)
    if changes.inserted:
        inserts_df = _assign_surrogate_keys(draft, table, inserts_df)
    if changes.inserted == delta.count:
        draft.append(table, inserts_df)
    else:
        _rewrite_partitions(draft, table, delta, supplied_exprs, inserts_df)
    if on_changes:
        on_changes(delta.rows.filter("operation != 'none'"))
    return changes


def _compute_delta(draft: Draft, table: Table, diff_df: DataFrame) -> Batch:
    """Return the diff rows to write: changes, plus rows with a new position, foreign key or format."""
    generated_cols = {*table.issued, "_row"}
    fields = diff_df.schema["before"].dataType.names
    unchanged_condition = " AND ".join(
        f"before.{name} <=> after.{name}"
        for name in fields
        if name not in generated_cols
    )
    # For rows that only moved, the before image needs just the generated columns.
    before_exprs = (
        f"if({name in generated_cols} OR operation != 'none', before.{name}, NULL) AS {name}"
        for name in fields
    )
    return Batch.hold(
        diff_df.filter(
            f"operation != 'none' OR NOT ({unchanged_condition or 'true'})"
        ).withColumn(
            "before",
            expr(f"if(before IS NULL, NULL, struct({', '.join(before_exprs)}))"),
        ),
        draft.spark,
        **_CHANGE_COUNT_EXPRS,
        **({"partitions": table.partition.values_present} if table.partition else {}),
    )


def _rewrite_partitions(
    draft: Draft,
    table: Table,
    delta: Batch,
    supplied_exprs: list[str],
    inserts_df: DataFrame,
) -> None:
    """Rewrite the partitions affected by ``delta``, projecting its rows with ``supplied_exprs``."""

    def filter_delta(condition: str, count: int, *columns: str) -> Batch:
        return Batch(delta.rows.filter(condition).selectExpr(*columns), count, {})

    inserted_count = delta.tallies["inserted"]
    deleted_count = delta.tallies["deleted"]
    partitions = delta.tallies.get("partitions")
    generated_exprs = _generated_column_exprs(table)
    removed = filter_delta(
        "operation = 'delete'", deleted_count, *supplied_exprs, *generated_exprs
    )
    updates_df = delta.rows.filter("operation IN ('update', 'none')").selectExpr(
        *supplied_exprs, *generated_exprs
    )

    target_df = _read_with_row_id(draft, table, partitions)
    stale_row_ids = filter_delta(
        "operation != 'insert'", delta.count - inserted_count, "before._row"
    )
    unmatched_df = stale_row_ids.near(target_df, ["_row"]).join(
        stale_row_ids.rows, "_row", "left_anti"
    )
    passthrough_df = stale_row_ids.far(target_df, ["_row"]).select(updates_df.columns)
    output_df = unmatched_df.select(updates_df.columns).unionByName(updates_df)
    output_df = output_df.unionByName(inserts_df, allowMissingColumns=True)
    added = filter_delta(
        "operation != 'delete'", delta.count - deleted_count, *supplied_exprs
    )
    if is_large(draft, table):
        draft.rewrite(
            table, output_df, partitions, added, removed, carried=passthrough_df
        )
    else:
        draft.rewrite(
            table, passthrough_df.unionByName(output_df), partitions, added, removed
        )


def _assign_surrogate_keys(draft: Draft, table: Table, df: DataFrame) -> DataFrame:
    if not table.consecutive_keys:
        return df
    return add_global_row_number(
        df, table.key, table.surrogate, after=draft.highest_key(table)
    )


def _tie_break_column(state: State, table: Table) -> str | None:
    """Return the column that orders rows with duplicate keys, unless the key is known to be unique."""
    entry = state.tables.get(table.name)
    if table.position or entry is None or list(table.key) in entry.unique_keys:
        return table.position
    return table.surrogate
