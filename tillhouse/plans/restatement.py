"""A load's impact on historical data: restated months and deleted dimension members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import GRAND_TOTAL_TYPE, total
from tillhouse.operators.joins import Batch


def compute_monthly_deltas(fact_diff: DataFrame) -> DataFrame:
    """Compute change counts and net deltas for each month and channel with a changed line."""

    def sum_delta(name: str, template: str) -> Column:
        return (
            total(template.format("after")) - total(template.format("before"))
        ).alias(name)

    return (
        fact_diff.filter("operation != 'none'")
        .groupBy(month_label("order_date").alias("month"), "channel")
        .agg(
            expr("count_if(operation = 'insert') AS inserted"),
            expr("count_if(operation = 'update') AS updated"),
            expr("count_if(operation = 'delete') AS deleted"),
            sum_delta("total_sales", "{0}.total_price"),
            sum_delta("total_margin", "{0}.total_price - {0}.total_cost"),
        )
        .withColumn("line_count", expr("inserted - deleted"))
    )


def build_restated_months(
    deltas: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Join each month and channel in ``deltas`` to its summary totals before and after the load."""
    join_keys = ["month", "channel"]
    report = deltas.select(*join_keys, "inserted", "updated", "deleted")
    measure_exprs = [
        f"cast(coalesce({side}.total_{name}, 0) AS {GRAND_TOTAL_TYPE}) AS {name}_{side}"
        for name in ("sales", "margin")
        for side in ("before", "after")
    ]
    return (
        report.join(before.alias("before"), join_keys, "left")
        .join(after.alias("after"), join_keys, "left")
        .selectExpr(*report.columns, *measure_exprs)
    )


def find_deleted_members(
    before: DataFrame,
    after: DataFrame,
    old_fact: DataFrame,
    *,
    natural: str,
    key: str,
    link: str,
) -> DataFrame:
    """Return deleted dimension members with their previous fact line counts and sales.

    ``natural`` is the natural key. ``key`` is the column referenced by the foreign key ``link``.
    """
    members = before.select(*dict.fromkeys((natural, key)))
    deleted = Batch.hold(members.join(after, natural, "left_anti"))
    lines = deleted.renamed([key], [link]).near(old_fact, [link])
    member_totals = lines.groupBy(col(link).alias("_key")).agg(
        expr("count(*) AS lines"), expr("sum(total_price) AS sales")
    )
    return deleted.rows.join(member_totals, expr(f"{key} = _key"), "left").selectExpr(
        f"string({natural}) AS natural_key",
        "coalesce(lines, 0) AS removed_fact_lines",
        f"cast(coalesce(sales, 0) AS {GRAND_TOTAL_TYPE}) AS removed_sales",
    )
