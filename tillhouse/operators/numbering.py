"""Exact row numbers and running totals that never process a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id, struct

from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.runtime.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``, ascending by the unique key ``order_by``.

    The rows are range-partitioned, sorted and materialized once. Each partition is then offset by
    the row count of the preceding ones, so only one count per partition is collected to the
    driver, and losing an executor cannot change the numbering.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*", "spark_partition_id() AS _range", f"{ROW_INDEX_IN_PARTITION} AS _index"
        ),
        compact=True,
    )
    offset_sql = "0"
    if len(partitioned_df.inputFiles()) > 1:
        row_counts = dict(partitioned_df.groupBy("_range").count().collect())
        preceding_counts = (
            row_counts.get(index, 0) for index in range(max(row_counts, default=0))
        )
        offset_sql = f"array({', '.join(f'{n}L' for n in accumulate(preceding_counts, initial=0))})[_range]"
    numbered_df = partitioned_df.withColumn(
        output_col, F.expr(f"{after + 1}L + {offset_sql} + _index")
    )
    return numbered_df.drop("_range", "_index")


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order_by``. See :func:`add_running_totals`."""
    return add_running_totals(df, keys, order_by, {output_col: "1"}, hot_keys)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    hot_keys: HotKeys | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
    tasks: int | None = None,
) -> DataFrame:
    """Add running totals, including the current row, per group of ``keys`` (null-safe).

    ``totals`` maps each output column to the SQL expression it sums, which must not be null.
    ``order_by`` is sorted ascending and must be unique within a group.

    Non-skewed groups use one shuffle and a regular window. Rows with a hot value in the first key
    column are instead split into range partitions on ``order_by``, each offset by the total of the
    preceding ones. If ``hot_keys`` is omitted, the first key column of ``df`` is sampled for them.

    ``then`` is an additional per-group transformation. It runs before the union of hot and
    non-skewed rows, while the latter are still partitioned by their keys.

    If ``tasks`` is set, non-skewed rows are repartitioned into that many partitions by the first
    key only. This colocates related rows, which improves shuffle compression.
    """
    first_key = keys[0]
    if hot_keys is None:
        hot_keys = find_hot_keys(df, [first_key])
    non_skewed_df = (
        df.filter(~hot_keys.test(first_key)) if first_key in hot_keys else df
    )
    if tasks:
        non_skewed_df = non_skewed_df.repartition(tasks, first_key)
    non_skewed_df = _window_running_totals(non_skewed_df, keys, order_by, totals)
    if first_key not in hot_keys:
        return then(non_skewed_df)
    # Materialize the hot rows first so that sampling range bounds does not rescan the full input.
    skewed_df = _distributed_running_totals(
        materialize(df.filter(hot_keys.test(first_key))), keys, order_by, totals
    )
    return then(non_skewed_df).unionByName(then(skewed_df))


def _window_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.expr(f"sum({expr})").over(window) for name, expr in totals.items()}
    )


def _distributed_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    # Range bounds are sampled, so materialize the partitions to keep both reads consistent.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    chunks_df = materialize(partitioned_df).withColumn("_group", struct(*keys))
    chunk_keys = ["_group", "_range"]

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in totals
    ]
    offsets_df = (
        chunks_df.groupBy(*chunk_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .select(*chunk_keys, struct(*offset_cols).alias("_carried"))
    )
    return (
        _window_running_totals(chunks_df, chunk_keys, order_by, totals)
        .join(offsets_df, chunk_keys)
        .withColumns({name: F.expr(f"{name} + _carried.{name}") for name in totals})
        .drop(*chunk_keys, "_carried")
    )
