"""Tests for the query plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, spark_partition_id

from tests import shop
from tillhouse import read_delivery
from tillhouse.operators.diff import diff
from tillhouse.operators.joins import Batch, lookup_join
from tillhouse.operators.numbering import add_group_row_number
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import sales
from tillhouse.plans.views import Views
from tillhouse.queries import catalogue
from tillhouse.session import overridden
from tillhouse.warehouse import merge, tables
from tillhouse.warehouse.layout import Partition, Table

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_LIMIT = 8000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def views(spark, data_dir) -> Views:
    return Views(read_delivery(spark, str(data_dir / "sf0.001")))


@pytest.fixture
def third_on_one_key(spark):
    return spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")


def max_partition_share(df) -> float:
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def test_group_row_number_distributes_hot_key(third_on_one_key):
    assert (
        max_partition_share(
            add_group_row_number(third_on_one_key, ["key"], ["id"], "turn")
        )
        < 0.2
    )


def test_diff_distributes_hot_key(third_on_one_key):
    diff_df = diff(third_on_one_key, third_on_one_key, ["key"], [], order="id")
    assert max_partition_share(diff_df) < 0.2


def test_lookup_join_distributes_hot_key(spark, third_on_one_key):
    lookup_df = spark.range(-1, 300_000).toDF("key")
    hot_keys = find_hot_keys(third_on_one_key, ["key"])
    assert max_partition_share(third_on_one_key.join(lookup_df, "key")) > 1 / 3
    assert (
        max_partition_share(
            lookup_join(third_on_one_key, lookup_df, ["key"], hot_keys, ["id"])
        )
        < 0.2
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    columns = {"id": "bigint", "month": "int"}
    table = Table(
        "mart.lines",
        columns,
        partition=Partition("month", "if(id % 3 = 0, 0, id % 20)"),
    )
    aqe_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    }
    with overridden(spark, aqe_settings), warehouse.publication() as draft:
        draft.replace(table, spark.range(300_000, numPartitions=8))
    rows_per_file = shop.collect_multiset(
        draft.read(table).groupBy(input_file_name()).count(), "count"
    )
    assert max(rows_per_file)[0] < 0.2 * 300_000


def test_diff_with_duplicate_keys_shuffles_once(spark, explain):
    before_df, after_df = (
        spark.range(n).selectExpr("id div 2 AS key", "id") for n in (10, 12)
    )
    assert (
        explain(diff(before_df, after_df, ["key"], [], order="id")).count("Exchange")
        == 1
    )


def test_deduplication_windows_apply_partial_group_limit_before_shuffle(views, explain):
    plan = explain(views.fact_lines)
    assert (
        plan.count("Window [")
        == len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == 3
    )


def test_unbounded_dimensions_are_not_forced_to_broadcast(views, explain):
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition", explain(views.fact_lines)
    )


def test_values_are_cleaned_once_per_source(views, explain):
    assert explain(views.fact_lines).count("CASE WHEN customer_id") == 3


def test_cube_expands_orders_without_extra_shuffle(views, explain):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)\)", explain(sales.cube(views.fact_lines))
    )
    [order_shuffle_keys] = (keys for keys in shuffle_keys if "order_id" in keys)
    assert re.fullmatch(r"order_id#\d+, \d+", order_shuffle_keys)


def test_cube_distributes_cells_of_hot_order(spark):
    attributes = (
        f"string(id div {10**n} % 10) AS {a}"
        for n, a in enumerate(sales.CUBE_ATTRIBUTES)
    )
    base_df = spark.range(3000).selectExpr(
        "if(id % 30 = 0, id, -1) AS order_id", *attributes
    )
    with overridden(spark, {"spark.tillhouse.hotKeyRows": "100"}):
        cells_df = sales.cells_of_orders(base_df)
    expected_df = (
        base_df.cube(*base_df.columns)
        .count()
        .filter("order_id IS NOT NULL")
        .drop("count")
    )
    assert shop.collect_multiset(cells_df) == shop.collect_multiset(expected_df)
    assert max_partition_share(cells_df) < 0.2


def test_batch_deduplicates_hashes_before_broadcast(spark, explain):
    batch = Batch.hold(spark.range(1000).selectExpr("id % 2 AS key"))
    candidates_df = batch.near(spark.range(10).toDF("key"), ["key"])
    assert re.search(
        r"BroadcastExchange.*\n.*HashAggregate\(keys=\[_hash", explain(candidates_df)
    )
    assert shop.collect_multiset(candidates_df) == {(0,): 1, (1,): 1}
