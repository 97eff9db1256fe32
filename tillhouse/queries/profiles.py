"""Data profiling queries for raw string columns, staged timestamps and fact measures."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import LINE_TOTAL_TYPE
from tillhouse.functions.sql import literal
from tillhouse.operators import profiling
from tillhouse.operators.selection import union_all
from tillhouse.plans import landing
from tillhouse.queries.common import (
    current_orders,
    current_views,
    read_raw_snapshots,
    staged_customers,
)
from tillhouse.sources import delivery as sources
from tillhouse.warehouse import tables

MEASURES = ("quantity", "unit_price", "unit_cost", "total_price", "total_cost")


def profile_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the columns of each raw table by missing value count."""
    return _profile_raw_string_columns(spark, folder, profiling.missing_values)


def profile_top_values(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the most frequent values in each raw column."""

    def get_top_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return profiling.top_values(profiling.value_counts(df, columns), limit)

    return _profile_raw_string_columns(spark, folder, get_top_values)


def profile_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Profile string lengths in each raw column to help detect truncated or oversized values."""
    return _profile_raw_string_columns(spark, folder, profiling.text_lengths)


def profile_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct count of each raw column."""
    return _profile_raw_string_columns(spark, folder, profiling.distinct_estimates)


def profile_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range and date coverage of staged customer and order timestamps."""
    customer_range = profiling.time_range(
        staged_customers(spark, folder), "customer_created_at"
    )
    order_range = profiling.time_range(
        current_orders(spark, folder).staged, "order_date"
    )
    return union_all(
        [
            _with_table_name(tables.CLEAN_CUSTOMERS.name, customer_range),
            _with_table_name(tables.CLEAN_ORDERS.name, order_range),
        ]
    )


def profile_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts, range, mean, standard deviation, skewness and kurtosis per fact measure."""
    return profiling.describe(
        current_views(spark, folder).fact_lines, MEASURES
    ).selectExpr(
        *(
            "column_name",
            "value_count",
            "missing_count",
            "zero_count",
            "negative_count",
        ),
        f"cast(min_value AS {LINE_TOTAL_TYPE}) AS min_value",
        f"cast(max_value AS {LINE_TOTAL_TYPE}) AS max_value",
        *("mean", "std_dev", "skewness", "kurtosis"),
    )


def profile_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five approximate percentiles for each fact measure."""
    return profiling.quantiles(current_views(spark, folder).fact_lines, MEASURES)


def profile_histograms(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram for each fact measure."""
    histograms = profiling.histograms(
        current_views(spark, folder).fact_lines, MEASURES, bins
    )
    edges = ("lower_edge", "upper_edge")
    return histograms.withColumns(
        {edge: histograms[edge].cast("decimal(16,4)") for edge in edges}
    )


def profile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag constant, unique, high-cardinality, sparse or skewed raw columns and fact measures."""
    measure_alerts = profiling.column_alerts(
        current_views(spark, folder).fact_lines, MEASURES
    )
    raw_alerts = _profile_raw_string_columns(spark, folder, profiling.column_alerts)
    return raw_alerts.unionByName(_with_table_name(tables.FACT.name, measure_alerts))


def _profile_raw_string_columns(
    spark: SparkSession,
    folder: str,
    profile_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    web_orders = landing.normalise_web_orders(sources.read_web_orders(spark, folder))
    raw_dfs = read_raw_snapshots(spark, folder) | {
        tables.RAW_WEB_ORDERS.name: web_orders
    }
    return union_all(
        _with_table_name(
            name,
            profile_fn(
                df, [column for column, dtype in df.dtypes if dtype == "string"]
            ),
        )
        for name, df in raw_dfs.items()
    )


def _with_table_name(table_name: str, profile_df: DataFrame) -> DataFrame:
    return profile_df.selectExpr(f"{literal(table_name)} AS table_name", "*")
