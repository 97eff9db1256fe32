"""Tests that the initial load of a large fact table shuffles the order lines only once."""

from pyspark.sql.functions import spark_partition_id
from tests.shop import collect_multiset
from tillhouse.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, find_hot_keys
from tillhouse.plans import star
from tillhouse.runtime.scratch import materialize
from tillhouse.session import overridden
from tillhouse.warehouse import merge, tables


def test_lines_are_shuffled_once_and_balanced_despite_month_customer_and_event_skew(
    spark, capsys
):
    events_df = spark.range(6000).selectExpr("id", "if(id < 2000, 0, id) AS n")
    lines_df = materialize(
        events_df.selectExpr(
            *(
                "'FILE' AS source_system_code",
                "id AS source_position",
                "string(n) AS order_id",
            ),
            *(
                "string(if(n % 2 = 0, 0, n % 500)) AS customer_id",
                "string(n % 50) AS sku",
            ),
            "make_timestamp_ntz(2024, if(n % 3 = 0, 1 + n % 12, 2), 1, 0, 0, 0) AS order_date",
            *("'retail' AS channel", "2.0 AS quantity", "3.0 AS unit_price"),
        )
    )
    customers_df = spark.range(490).selectExpr(
        "string(id) AS customer_id", "id AS customer_key"
    )
    products_df = spark.range(49).selectExpr("string(id) AS sku", "id AS unit_cost")
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        hot_keys = find_hot_keys(lines_df, ["order_id", "customer_id"])
    assert "order_id" in hot_keys and "customer_id" in hot_keys

    joined_df = star.deduplicate_and_join_by_month(
        lines_df, customers_df, products_df, hot_keys
    )
    expected_df = star.join_dimensions(
        star.one_per_event(lines_df), customers_df, products_df, HotKeys()
    )
    partitioned_df = materialize(joined_df.withColumn("task", spark_partition_id()))
    assert collect_multiset(partitioned_df, *expected_df.columns) == collect_multiset(
        expected_df
    )
    partition_sizes = [
        row["count"] for row in partitioned_df.groupBy("task").count().collect()
    ]
    assert (
        max(partition_sizes)
        < 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )

    star.deduplicate_and_join_by_month(
        lines_df, customers_df, products_df, HotKeys()
    ).explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert sum("order_id" in node for node in shuffles) == 1
