"""Import tables from a legacy warehouse and migrate them to the current schema."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from tillhouse.functions.sql import literal
from tillhouse.model import FILE, ORDER_FIELDS
from tillhouse.operators.diff import diff, latest_value_exprs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_group_row_number
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.warehouse import tables
from tillhouse.warehouse.layout import Table, strip_not_null
from tillhouse.warehouse.merge import estimate_diff_tasks
from tillhouse.warehouse.store import Draft, State, Warehouse
from tillhouse.warehouse.tables import (
    CORE_TABLES,
    FACT,
    REFRESHED_FACT,
    FACT_WITHOUT_ORDER_TIME,
)

logger = logging.getLogger(__name__)

# SQL expressions that backfill each column in rows written before it was added.
_BACKFILL_EXPRESSIONS = {
    "source_system_code": literal(FILE),
    "is_return": "quantity < 0",
    "country_imputed": "false",
    "segment_imputed": "false",
    "category_imputed": "false",
    "cost_sign_corrected": "false",
}
_LEGACY_POSITION_COLUMN = "row_no"
_LEGACY_LOAD_TIME_COLUMN = "created_at"


def import_table(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Import a single legacy table. See :func:`import_tables`."""
    import_tables(warehouse, {table.name: df})


def import_tables(warehouse: Warehouse, legacy_tables: Mapping[str, DataFrame]) -> None:
    """Write DataFrames as-is to the named core tables, regardless of their schemas.

    The next load upgrades the tables and preserves the surrogate keys of the rows it retains.
    """

    def write_table(draft: Draft, name: str, df: DataFrame) -> None:
        key = CORE_TABLES[name].surrogate
        table = Table(
            name, dict(df.dtypes), surrogate=key if key in df.columns else None
        )
        draft.replace(table, df)

    with warehouse.publication() as draft:
        run_concurrently(
            draft.spark,
            [partial(write_table, draft, *item) for item in legacy_tables.items()],
        )


def upgrade_tables(draft: Draft, run_time: datetime | None = None) -> list[str]:
    """Rewrite core tables with an outdated schema or layout and return their names.

    Legacy tables that violate a key constraint are rejected here, before a merge can mask it.
    """
    outdated = [
        name
        for name, table in CORE_TABLES.items()
        if (stored := draft.tables.get(name))
        and not (stored.columns == table.columns and stored.has_layout_of(table))
    ]
    writes = []
    for name in outdated:
        logger.info(
            "Upgrading %s from %s", name, strip_not_null(draft.tables[name].columns)
        )
        table, df = CORE_TABLES[name], draft.read(name)
        if table is FACT:
            table = (
                REFRESHED_FACT
                if "order_date" in df.columns
                else FACT_WITHOUT_ORDER_TIME
            )
            df = with_natural_keys(draft)
        df = backfill_columns(df, table, run_time or draft.time)
        writes.append(partial(draft.replace, table, df))
    if writes:
        run_concurrently(draft.spark, writes)
        draft.check_keys()
    return outdated


def with_natural_keys(state: State) -> DataFrame:
    """Return the fact table with any missing natural key columns joined from its dimensions.

    The added columns are null for orphaned rows.
    """
    dimensions = {
        "customer_id": (tables.DIM_CUSTOMER, "customer_key"),
        "sku": (tables.DIM_PRODUCT, "product_key"),
        "channel": (tables.DIM_CHANNEL, "channel_key"),
    }
    fact_df = state.read(FACT)
    fact_df = fact_df.withColumns(
        {key: col(key).cast("long") for _, key in dimensions.values()}
    )
    hot_keys = find_hot_keys(fact_df, [key for _, key in dimensions.values()])
    for natural_key, (dimension, join_key) in dimensions.items():
        if natural_key not in fact_df.columns:
            columns = (
                f"bigint({join_key}) AS {join_key}",
                f"{dimension.key[0]} AS {natural_key}",
            )
            lookup_df = state.read(dimension).selectExpr(*columns)
            fact_df = lookup_join(
                fact_df,
                lookup_df,
                [join_key],
                hot_keys,
                ["order_id", "order_date_key"],
                "left",
            )
    return fact_df


def backfill_legacy_line_timestamps(
    draft: Draft, source_df: DataFrame, hot_keys: HotKeys | None = None
) -> None:
    """Backfill order timestamps from ``source_df`` if the stored fact table has only date keys.

    Lines with the same order, customer, SKU, channel and date are matched by rank, with stored
    lines sorted by surrogate key and source lines by timestamp. Unmatched stored lines default
    to midnight and are deleted by the subsequent merge.

    If ``hot_keys`` is omitted, ``source_df`` is evaluated an extra time to detect skewed orders.
    """
    if "order_date" in draft.read(FACT).columns:
        return
    key = FACT_WITHOUT_ORDER_TIME.key
    sort_key = struct(FACT.surrogate, "order_date")
    stored_df = draft.read(FACT).withColumn(
        "order_date", lit(None).cast("timestamp_ntz")
    )
    timestamps_df = stored_df.filter("false").unionByName(
        source_df.select(*key, "order_date"), True
    )
    diff_inputs = (df.withColumn("turn", sort_key) for df in (stored_df, timestamps_df))
    diff_df = diff(
        *diff_inputs,
        key,
        [],
        order="turn",
        hot=hot_keys,
        tasks=estimate_diff_tasks(draft, FACT),
    )
    midnight_expr = "to_timestamp_ntz(lpad(string(order_date_key), 8, '0'), 'yyyyMMdd')"
    backfilled_df = diff_df.filter("before IS NOT NULL").selectExpr(
        *key,
        *(
            f"before.{name}"
            for name in FACT_WITHOUT_ORDER_TIME.columns
            if name not in key
        ),
        f"coalesce(after.order_date, {midnight_expr}) AS order_date",
    )
    draft.replace(REFRESHED_FACT, backfilled_df)


def reconcile_legacy_lines(legacy_state: State, loaded_state: State) -> DataFrame:
    """Return the outcome of a load for each legacy fact row, plus the rows it inserted."""
    key = FACT.surrogate
    measures = ("quantity", "unit_price", "unit_cost")
    output_columns = ("order_date", "total_price", "total_cost")
    after_df = loaded_state.read(FACT).select(
        key, *FACT_WITHOUT_ORDER_TIME.key, *measures, *output_columns
    )
    before_df = with_natural_keys(legacy_state).select(
        key, *FACT_WITHOUT_ORDER_TIME.key, *measures
    )
    return diff(
        after_df.filter("false").unionByName(before_df, True), after_df, [key], measures
    ).selectExpr(
        *latest_value_exprs(FACT_WITHOUT_ORDER_TIME.key),
        "operation",
        *(
            f"if({side} IS NULL, NULL, {key}) AS key_{side}"
            for side in ("before", "after")
        ),
        *(f"after.{name}" for name in output_columns),
    )


def backfill_columns(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Add the columns of ``table`` that ``df`` lacks and fill nulls where a default is defined.

    A missing load time falls back to the legacy ``created_at``, then to ``run_time``. Duplicate
    order lines are numbered by load time and position. The operation is idempotent.
    """
    df = _with_position(df, table)
    types = table.types
    missing_columns = [name for name in types if name not in df.columns]
    df = df.selectExpr(
        "*", *(f"cast(NULL AS {types[name]}) AS {name}" for name in missing_columns)
    )

    defaults = {
        name: expr for name, expr in _BACKFILL_EXPRESSIONS.items() if name in types
    }
    if table.load_time:
        defaults[table.load_time] = f"timestamp_ntz'{run_time.isoformat()}'"
        if (
            _LEGACY_LOAD_TIME_COLUMN in df.columns
            and _LEGACY_LOAD_TIME_COLUMN not in types
        ):
            defaults[table.load_time] = (
                f"coalesce({_LEGACY_LOAD_TIME_COLUMN}, {defaults[table.load_time]})"
            )
    df = df.withColumns(
        {name: F.expr(f"coalesce({name}, {expr})") for name, expr in defaults.items()}
    )

    if "source_occurrence" in types:
        order_by = [table.load_time, table.position]
        df = add_group_row_number(df, ORDER_FIELDS, order_by, "source_occurrence")
    return df.select(list(types))


def _with_position(df: DataFrame, table: Table) -> DataFrame:
    if table.position is None or table.position in df.columns:
        return df
    for fallback_column in (_LEGACY_POSITION_COLUMN, table.surrogate):
        if fallback_column in df.columns:
            return df.withColumn(table.position, col(fallback_column))
    return materialize(df.withColumn(table.position, monotonically_increasing_id()))
