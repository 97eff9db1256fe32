"""Change data capture (CDC): derive the inserts, updates and deletes between two snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, nullif, when

from tillhouse.functions.parsing import standard_spelling, normalize_values
from tillhouse.functions.sql import literal
from tillhouse.operators.numbering import add_running_totals
from tillhouse.operators.skew import HotKeys

_SIDES = ("before", "after")


def diff(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
    *,
    order: str | None = None,
    ignore_spelling: bool = False,
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compare two snapshots with the same columns by key, shuffling each only once.

    Each result row has the ``keys``, the structs ``before`` and ``after`` with the other columns
    (null for a missing side) and an ``operation``: ``insert``, ``delete``, ``update`` if any
    ``compared`` column differs, or ``none``.

    Args:
        order: Sort column used to pair rows with the same key by row number. If set, keys may be
            duplicated or null; otherwise they must be unique and non-null.
        ignore_spelling: Treat raw string keys and values as equal if they represent the same
            number or timestamp. Output keys keep the formatting of the newer side.
        hot: Hot values of the first key, if known; see ``add_running_totals``.
        tasks: Number of tasks used to pair rows when ``order`` is set; see ``add_running_totals``.
    """
    cols_to_normalize = {
        name for name, dtype in after.dtypes if ignore_spelling and dtype == "string"
    }
    keys_to_normalize = [key for key in keys if key in cols_to_normalize]
    before_df = _side(before, "before", keys, keys_to_normalize)
    after_df = _side(after, "after", keys, keys_to_normalize)
    if order:
        paired_df = _pair_rows_by_key(before_df, after_df, keys, order, hot, tasks)
    else:
        paired_df = before_df.join(after_df, list(keys), "full")
    if keys_to_normalize:
        original_key_exprs = {
            key: f"coalesce({_latest_value_sql(f'_spelled_{key}')}, {key})"
            for key in keys_to_normalize
        }
        paired_df = paired_df.withColumns(
            {key: expr(sql) for key, sql in original_key_exprs.items()}
        )

    normalized_cols = [name for name in compared if name in cols_to_normalize]
    exact_cols = [name for name in compared if name not in cols_to_normalize]
    has_changed = (
        _columns_differ(exact_cols) | _normalised_columns_differ(normalized_cols)
        if normalized_cols
        else _columns_differ(exact_cols)
    )
    operation = (
        when(isnull("before"), "insert")
        .when(isnull("after"), "delete")
        .when(has_changed, "update")
        .otherwise("none")
    )
    return paired_df.withColumn("operation", operation)


def latest_value_exprs(columns: Sequence[str]) -> list[str]:
    """Build expressions selecting each column's new value from a diff (old value for deletes)."""
    return [f"{_latest_value_sql(name)} AS {name}" for name in columns]


def before_after_exprs(column: str, alias: str | None = None) -> list[str]:
    """Build expressions selecting a diff column as ``<alias>_before`` and ``<alias>_after``."""
    return [f"{side}.{column} AS {alias or column}_{side}" for side in _SIDES]


def changed_columns(compared: Sequence[str]) -> str:
    """Build a select expression listing the columns changed by each update in a diff."""
    name_exprs = ", ".join(
        f"if(operation != 'update' OR before.{name} <=> after.{name}, NULL, {literal(name)})"
        for name in compared
    )
    return f"array_compact(array({name_exprs})) AS changed_columns"


def _latest_value_sql(column: str) -> str:
    return f"if(after IS NULL, before.{column}, after.{column})"


def _side(
    df: DataFrame, side: str, keys: Sequence[str], keys_to_normalize: Sequence[str]
) -> DataFrame:
    """Select the normalised keys and pack the remaining columns into a struct.

    A key's original value is carried through the shuffle only if normalisation changes it.
    """
    if keys_to_normalize:
        original_keys = {f"_spelled_{key}": col(key) for key in keys_to_normalize}
        normalized_keys = {key: standard_spelling(key) for key in keys_to_normalize}
        nonstandard_keys = {
            f"_spelled_{key}": nullif(f"_spelled_{key}", key)
            for key in keys_to_normalize
        }
        df = df.withColumns(original_keys | normalized_keys).withColumns(
            nonstandard_keys
        )
    value_cols = [column for column in df.columns if column not in keys]
    return df.selectExpr(*keys, f"struct({', '.join(value_cols)}) AS {side}")


def _pair_rows_by_key(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    order: str,
    hot: HotKeys | None,
    tasks: int | None,
) -> DataFrame:
    """Number the rows within each key and side, then merge those with the same key and row number.

    Both steps share the same partitioning by key. Joining on key and row number would shuffle both
    snapshots a second time.
    """
    union_df = before_df.unionByName(after_df, allowMissingColumns=True).selectExpr(
        "*",
        "int(before IS NULL) AS _is_new",
        f"coalesce(before.{order}, after.{order}) AS _order",
    )
    row_number_increments = {"_old_turn": "1 - _is_new", "_new_turn": "_is_new"}

    def merge_pairs(df: DataFrame) -> DataFrame:
        row_number = expr("if(_is_new = 1, _new_turn, _old_turn) AS _turn")
        side_aggs = (expr(f"first({side}, true) AS {side}") for side in _SIDES)
        return df.groupBy(*keys, row_number).agg(*side_aggs).drop("_turn")

    return add_running_totals(
        union_df,
        keys,
        ["_is_new", "_order"],
        row_number_increments,
        hot,
        then=merge_pairs,
        tasks=tasks,
    )


def _columns_differ(columns: Sequence[str]) -> Column:
    all_equal_sql = " AND ".join(f"before.{name} <=> after.{name}" for name in columns)
    return expr(f"NOT ({all_equal_sql or 'true'})")


def _normalised_columns_differ(columns: Sequence[str]) -> Column:
    """Compare normalised values, normalising only the few pairs whose raw strings differ."""
    before_values, after_values = (
        f"array({', '.join(f'{side}.{name}' for name in columns)})" for side in _SIDES
    )
    return _columns_differ(columns) & (
        normalize_values(before_values) != normalize_values(after_values)
    )
