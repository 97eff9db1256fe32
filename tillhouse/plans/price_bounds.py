"""Price outlier detection using per-product bounds derived from observed sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.money import LINE_TOTAL_TYPE
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_running_totals
from tillhouse.operators.skew import HotKeys, find_hot_keys
from tillhouse.runtime.scratch import materialize


def compute_price_bounds(
    staged_df: DataFrame, min_lines: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Compute interquartile range (IQR) price bounds for products with at least ``min_lines`` lines.

    The bounds lie ``iqr_multiplier`` IQRs below Q1 and above Q3. The quartiles are exact and come
    from the cumulative line count per distinct price, so no task holds all of a product's prices.
    """
    price_counts_df = materialize(
        staged_df.groupBy("sku", "unit_price").agg(expr("count(*) AS lines"))
    )
    hot_keys = find_hot_keys(price_counts_df, ["sku"])
    sku_counts_df = (
        price_counts_df.groupBy("sku")
        .agg(expr("sum(lines) AS size"))
        .filter(f"size >= {min_lines}")
    )
    cumulative_df = add_running_totals(
        price_counts_df, ["sku"], ["unit_price"], {"so_far": "lines"}, hot_keys
    )
    return (
        lookup_join(cumulative_df, sku_counts_df, ["sku"], hot_keys, ["unit_price"])
        .groupBy("sku")
        .agg(
            expr("min(if(4 * so_far >= size, unit_price, NULL)) AS q1"),
            expr("min(if(4 * so_far >= 3 * size, unit_price, NULL)) AS q3"),
        )
        .selectExpr(
            "sku",
            f"cast(q1 - {iqr_multiplier} * (q3 - q1) AS {LINE_TOTAL_TYPE}) AS lower_bound",
            f"cast(q3 + {iqr_multiplier} * (q3 - q1) AS {LINE_TOTAL_TYPE}) AS upper_bound",
        )
    )


def find_price_outliers(
    staged_df: DataFrame, bounds_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the lines priced outside their product's bounds, skipping products without bounds."""
    return (
        lookup_join(staged_df, bounds_df, ["sku"], hot_keys, ["source_position"])
        .filter("unit_price < lower_bound OR unit_price > upper_bound")
        .select(
            "source_system_code",
            "source_position",
            "sku",
            "unit_price",
            *bounds_df.columns[1:],
        )
    )
