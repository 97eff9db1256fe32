"""Sales reports over fact lines, persisted or not. Returns are negative, so every sum is net.

Lines are aggregated by key before joining a dimension, so a high-volume customer or product
cannot skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    expr,
    hll_sketch_agg,
    lit,
    sort_array,
    struct,
)

from tillhouse.functions.dates import month_label, month_name
from tillhouse.functions.money import GRAND_TOTAL_TYPE, ratio, total
from tillhouse.operators.profiling import SKETCH_BITS
from tillhouse.operators.selection import top
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans.star import channel_name
from tillhouse.runtime.scratch import materialize

CUBE_ATTRIBUTES = ("month", "channel", "category", "country")


def total_sales() -> Column:
    """Return the aggregate expression for net sales."""
    return total("total_price").alias("total_sales")


def total_margin() -> Column:
    """Return the aggregate expression for sales minus cost, ignoring lines where either is null."""
    return total("total_price - total_cost").alias("total_margin")


def compute_kpis(lines: DataFrame) -> DataFrame:
    """Return one row with sales, margin, lines without cost, distinct orders and average ticket."""
    totals = lines.agg(
        total_sales(), total_margin(), _missing_cost_count(), _order_count()
    )
    return totals.withColumn("average_ticket", ratio("total_sales", "order_count"))


def aggregate_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate sales and distinct orders by calendar month, omitting months with no lines."""
    return (
        lines.groupBy(
            expr("year(order_date) AS year"), expr("month(order_date) AS month")
        )
        .agg(total_sales(), _order_count())
        .withColumn("month_text", month_name("month"))
        .select("year", "month", "month_text", "total_sales", "order_count")
    )


def aggregate_by_channel(lines: DataFrame) -> DataFrame:
    """Aggregate sales, distinct orders and average ticket by channel."""
    return (
        lines.groupBy("channel")
        .agg(total_sales(), _order_count())
        .select(
            expr("channel AS channel_code"),
            channel_name("channel").alias("channel_name"),
            "total_sales",
            "order_count",
            ratio("total_sales", "order_count").alias("average_ticket"),
        )
    )


def aggregate_by_month_and_channel(lines: DataFrame, sign: str = "1") -> DataFrame:
    """Aggregate lines, sales and margin by month and channel. A ``sign`` of -1 retracts a line."""
    return lines.groupBy(month_label("order_date").alias("month"), "channel").agg(
        expr(f"sum({sign}) AS line_count"),
        total(f"{sign} * total_price").alias("total_sales"),
        total(f"{sign} * (total_price - total_cost)").alias("total_margin"),
    )


def margin_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and margin by product category. Margin excludes lines without a cost."""
    sku_totals = lines.groupBy("sku").agg(
        total_sales(), total_margin(), _missing_cost_count()
    )
    return (
        sku_totals.join(products, "sku")
        .groupBy("category")
        .agg(
            total("total_sales").alias("total_sales"),
            total("total_margin").alias("total_margin"),
            expr("sum(lines_without_cost) AS lines_without_cost"),
        )
    )


def top_customers(lines: DataFrame, customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue, breaking ties by customer id."""
    customer_totals = lines.groupBy("customer_id").agg(
        total("total_price").alias("revenue")
    )
    top_n = top(customer_totals, [desc("revenue"), "customer_id"], limit)
    enriched = customers.join(broadcast(top_n), "customer_id")
    return enriched.select(
        "position", "customer_id", "customer_name", "country", "revenue"
    )


def top_products(lines: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by units sold, breaking ties by SKU."""
    sku_totals = lines.groupBy("sku").agg(
        total("quantity").alias("units"), total("total_price").alias("revenue")
    )
    top_n = top(sku_totals, [desc("units"), "sku"], limit)
    enriched = products.join(broadcast(top_n), "sku")
    return enriched.select("position", "sku", "category", "units", "revenue")


def cube(lines: DataFrame) -> DataFrame:
    """Aggregate lines, sales, margin and exact distinct orders for every grouping set of the cube.

    ``lines`` must include ``category`` and ``country``. A null attribute means all values.

    ``CUBE`` with a distinct count would shuffle every order sixteen times. Instead, lines are
    pre-aggregated to one row per order and cell, and sums roll up from the base cells. Orders are
    counted via :func:`cells_of_orders`, expanding those with identical base cells only once.
    """
    sum_exprs = [
        expr("sum(line_count) AS line_count"),
        *(total(name).alias(name) for name in ("total_sales", "total_margin")),
    ]
    order_cells = materialize(
        lines.withColumn("month", month_label("order_date"))
        .groupBy("order_id", *CUBE_ATTRIBUTES)
        .agg(expr("count(*) AS line_count"), total_sales(), total_margin())
    )
    amounts = _expand_grouping_sets(
        order_cells.groupBy(*CUBE_ATTRIBUTES).agg(*sum_exprs)
    )
    order_counts = (
        cells_of_orders(materialize(_collapse_equivalent_orders(order_cells)))
        .groupBy(*CUBE_ATTRIBUTES)
        .agg(expr("sum(orders) AS order_count"))
    )
    return (
        amounts.unionByName(order_counts, allowMissingColumns=True)
        .groupBy(*CUBE_ATTRIBUTES)
        .agg(*sum_exprs, expr("sum(order_count) AS order_count"))
    )


def cells_of_orders(finest: DataFrame) -> DataFrame:
    """Expand the base cells in ``finest`` to one row per ``order_id`` and enclosing cube cell.

    Orders usually have few rows, so repartitioning by order keeps the 16x expansion and its
    deduplication within one task. Hot orders are instead distributed across tasks by cell.
    """
    hot_keys = find_hot_keys(finest, ["order_id"])
    is_hot = hot_keys.test("order_id") if "order_id" in hot_keys else lit(False)
    colocated = _expand_grouping_sets(
        finest.filter(~is_hot).repartition("order_id")
    ).distinct()
    return colocated.unionByName(
        _expand_grouping_sets(finest.filter(is_hot)).distinct()
    )


def aggregate_returns(lines: DataFrame) -> DataFrame:
    """Aggregate sold and returned units and value, and the unit return rate, by SKU and channel."""
    totals = lines.groupBy("sku", "channel").agg(
        expr("count(*) AS line_count"),
        expr("count_if(is_return) AS return_lines"),
        total("if(is_return, NULL, quantity)").alias("sold_units"),
        total("if(is_return, -quantity, NULL)").alias("returned_units"),
        total("if(is_return, NULL, total_price)").alias("sold_value"),
        total("if(is_return, -total_price, NULL)").alias("returned_value"),
    )
    return totals.withColumn("return_rate", ratio("returned_units", "sold_units"))


def build_daily_calendar(lines: DataFrame) -> DataFrame:
    """Return daily and month-to-date sales for every date from the first order to the last."""
    daily_totals = materialize(
        lines.groupBy(expr("date(order_date) AS full_date")).agg(
            expr("count(*) AS line_count"), total_sales()
        )
    )
    date_spine = (
        daily_totals.selectExpr("unix_date(full_date) AS day")
        .selectExpr("min(day) AS low", "max(day) AS high")
        .selectExpr("explode(sequence(low, high)) AS day")
        .selectExpr("date_from_unix_date(day) AS full_date")
    )
    mtd_window = "PARTITION BY year(full_date), month(full_date) ORDER BY full_date"
    return date_spine.join(daily_totals, "full_date", "left").selectExpr(
        "full_date",
        "coalesce(line_count, 0) AS line_count",
        f"cast(coalesce(total_sales, 0) AS {GRAND_TOTAL_TYPE}) AS total_sales",
        f"cast(coalesce(sum(total_sales) OVER ({mtd_window}), 0) AS {GRAND_TOTAL_TYPE})"
        " AS month_to_date_sales",
    )


def aggregate_sliding_windows(lines: DataFrame, days: int = 30) -> DataFrame:
    """Compute exact sales and approximate distinct orders and customers over trailing ``days``.

    A window ends on each date that has lines. HyperLogLog sketches are built once per day, so only
    the daily aggregates are replicated across windows.
    """
    daily_sketches = lines.groupBy(expr("date(order_date) AS day")).agg(
        total_sales(),
        hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )
    return (
        daily_sketches.withColumn("age", expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(expr("date_add(day, age) AS range_end"))
        .agg(
            total("total_sales").alias("total_sales"),
            expr("hll_sketch_estimate(hll_union_agg(orders)) AS order_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS customer_estimate"),
            expr("min(age) = 0 AS ends_on_busy_day"),
        )
        .filter("ends_on_busy_day")
        .drop("ends_on_busy_day")
    )


def _collapse_equivalent_orders(finest: DataFrame) -> DataFrame:
    """Collapse orders with identical base cells into one synthetic order with an ``orders`` count.

    Hot orders are not collapsed, as they may have too many cells to collect into one row.
    """
    hot_keys = find_hot_keys(finest, ["order_id"])
    is_hot = hot_keys.test("order_id") if "order_id" in hot_keys else lit(False)
    collapsed_orders = (
        finest.filter(~is_hot)
        .repartition("order_id")
        .groupBy("order_id")
        .agg(sort_array(collect_list(struct(*CUBE_ATTRIBUTES))).alias("cells"))
        .groupBy("cells")
        .agg(expr("count(order_id) AS orders"))
        .withColumn("order_id", expr("'set ' || monotonically_increasing_id()"))
        .selectExpr("order_id", "orders", "inline(cells)")
    )
    hot_orders = finest.filter(is_hot).selectExpr(
        "'order ' || order_id AS order_id",
        "int(order_id IS NOT NULL) AS orders",
        *CUBE_ATTRIBUTES,
    )
    return collapsed_orders.unionByName(hot_orders)


def _expand_grouping_sets(cells: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, nulling the cube attributes outside that set."""
    bitmasks = expr(f"explode(sequence(0, {2 ** len(CUBE_ATTRIBUTES) - 1}))")
    masked_cols = {
        name: expr(f"if(getbit(subset, {bit}) = 1, {name}, NULL)")
        for bit, name in enumerate(CUBE_ATTRIBUTES)
    }
    return cells.withColumn("subset", bitmasks).withColumns(masked_cols).drop("subset")


def _order_count() -> Column:
    return expr("count(DISTINCT order_id) AS order_count")


def _missing_cost_count() -> Column:
    return expr("count_if(total_cost IS NULL) AS lines_without_cost")
