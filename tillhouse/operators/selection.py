"""Row selection: filters on expensive expressions, top-N per group and global top-N."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lit

Ordering = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def keep(df: DataFrame, condition: str, parsed_cols: Sequence[str]) -> DataFrame:
    """Filter on ``parsed_cols`` without re-evaluating their parsing expressions.

    Predicate pushdown inlines projected expressions into the filter, once per reference. For
    cleaned and parsed strings, this saves nothing at the scan and takes four times as long. To
    prevent it, the columns pass through a generator that emits zero or one row, which also blocks
    pushdown of later filters on them.
    """
    generator_sql = f"inline(CASE WHEN {condition} THEN array(struct({', '.join(parsed_cols)})) END)"
    other_cols = [name for name in df.columns if name not in parsed_cols]
    return df.selectExpr(*other_cols, generator_sql).selectExpr(*df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies a rank limit of up to 1,000 both before and after the shuffle, so a group
    of any size shuffles at most ``limit`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row per group by ``order_by``, with a map-side limit before the shuffle."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def first_per_colocated_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Like :func:`first_per_group`, but skip the map-side limit for input that needs no shuffle."""
    has_previous = lag(lit(True)).over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_follows", has_previous)
        .filter("_follows IS NULL")
        .drop("_follows")
    )


def top(df: DataFrame, order_by: Ordering, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with ``position`` as the first column."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")
