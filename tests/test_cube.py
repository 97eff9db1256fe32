"""Tests that each distinct set of cube cells is expanded once, however many orders share it."""

from unittest.mock import patch

from pyspark.sql.functions import count, count_distinct, lit

from tests.shop import collect_multiset
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tillhouse.plans import sales
from tillhouse.session import overridden


def test_cube_deduplicates_cell_sets_and_counts_all_orders(spark):
    lines_df = spark.range(3300).selectExpr(
        "CASE WHEN id >= 3000 THEN 'hot' WHEN id >= 3 THEN string(id div 3) END AS order_id",
        "timestamp_ntz'2024-01-05 10:00:00' AS order_date",
        "string(id div 3 % 2) AS channel",
        "string(if(id >= 3000, id, id % 4)) AS category",
        "string(id % 2) AS country",
        "2.5 AS total_price",
        "1.0 AS total_cost",
    )
    with (
        overridden(spark, {HOT_KEY_ROWS_SETTING: "100"}),
        patch.object(
            sales, "cells_of_orders", wraps=sales.cells_of_orders
        ) as expand_spy,
    ):
        cube_df = sales.cube(lines_df)
    assert expand_spy.call_args.args[0].count() < 400
    reference_cube = lines_df.withColumn("month", lit("2024-01")).cube(
        *sales.CUBE_ATTRIBUTES
    )
    expected_df = reference_cube.agg(count("*"), count_distinct("order_id"))
    assert collect_multiset(
        cube_df, *sales.CUBE_ATTRIBUTES, "line_count", "order_count"
    ) == collect_multiset(expected_df)
