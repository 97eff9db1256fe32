"""Data quality rules for the twelve warehouse tables, and metrics derived from their results."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from tillhouse.functions.parsing import number_sql, time_sql
from tillhouse.functions.sql import literal
from tillhouse.model import (
    CHANNELS,
    FILE,
    ID_FORMATS,
    ORDER_FIELDS,
    SEGMENTS,
    UNKNOWN,
    WEB,
)
from tillhouse.operators.rules import (
    Rule,
    between,
    evaluate,
    foreign_key,
    satisfies,
    matches_id,
    non_negative,
    not_null,
    one_of,
    primary_key,
    parseable,
    unique,
    unique_together,
    value_rule,
)
from tillhouse.operators.selection import union_all
from tillhouse.plans.landing import parse_order_values
from tillhouse.warehouse import tables

Suites = Mapping[str, Sequence[Rule]]


def _id_format_rule(column: str) -> Rule:
    return matches_id(column, *ID_FORMATS[column])


def _parse_boolean_sql(text: str) -> str:
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _total_matches(total_col: str, unit_col: str, exempt: str = "false") -> Rule:
    condition = f"{exempt} OR {total_col} = round(quantity * {unit_col}, 2)"
    return satisfies(
        f"{total_col} matches quantity * {unit_col}",
        ("quantity", unit_col, total_col),
        condition,
    )


_RETURN_FLAG_CONSISTENT = satisfies(
    "return flag is consistent",
    ("quantity", "is_return"),
    "(is_return AND quantity < 0) OR (NOT is_return AND quantity > 0)",
)
_COUNTRY_PRESENT = not_null("country")
_COST_NON_NEGATIVE = non_negative("cost", number_sql)
_PRICE_READABLE = parseable("unit_price", "is numeric", number_sql)
_ORDER_DATE_READABLE = parseable("order_date", "is valid datetime", time_sql)
_ORDER_ID_UNIQUE = unique("order_id")
_QUANTITY_POSITIVE = value_rule("quantity", "is greater than zero", "> 0", number_sql)

ORDER_CELL_RULES = (
    not_null("order_id"),
    *map(_id_format_rule, ID_FORMATS),
    parseable("quantity", "is numeric", number_sql),
    _PRICE_READABLE,
    _ORDER_DATE_READABLE,
    one_of("channel", CHANNELS),
)

# Used only for metrics: valid data fails these rules because of multi-line orders and returns.
ADVISORY_RULES: Suites = {
    tables.RAW_ORDERS.name: (_ORDER_ID_UNIQUE, _QUANTITY_POSITIVE)
}

# Maps each source metric reported by a load to the table and rule whose failures it counts.
SOURCE_METRIC_RULES = {
    "customer_country_nulls": (tables.RAW_CUSTOMERS.name, _COUNTRY_PRESENT),
    "product_negative_costs": (tables.RAW_PRODUCTS.name, _COST_NON_NEGATIVE),
    "order_duplicate_ids": (tables.RAW_ORDERS.name, _ORDER_ID_UNIQUE),
    "order_missing_unit_price": (tables.RAW_ORDERS.name, _PRICE_READABLE),
    "order_invalid_date": (tables.RAW_ORDERS.name, _ORDER_DATE_READABLE),
    "order_negative_quantity": (tables.RAW_ORDERS.name, _QUANTITY_POSITIVE),
}


def build_suites(run_date: date) -> Suites:
    """Build the 79 rules, keyed by table name.

    Timestamps later than 00:00 on ``run_date`` are treated as future values.
    """
    return {**_raw_suites(run_date), **_staging_suites(), **_mart_suites()}


def check_table(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one result per rule, labelled with ``table_name``, or no rows for an empty table."""
    results = evaluate(df, rules).filter("element_count > 0")
    return results.selectExpr(f"{literal(table_name)} AS table_name", "*")


def check_tables(table_dfs: Mapping[str, DataFrame], suites: Suites) -> DataFrame:
    """Validate each table against its suite and union the results."""
    return union_all(
        check_table(name, df, suites[name]) for name, df in table_dfs.items()
    )


def compute_source_metrics(results: DataFrame) -> DataFrame:
    """Return the six source metrics as one row, defaulting to 0 for rules with no result."""
    metric_exprs = (
        f"""coalesce(max(unexpected_count) FILTER (
            WHERE table_name = {literal(table_name)} AND rule = {literal(rule.name)}
        ), 0) AS {metric}"""
        for metric, (table_name, rule) in SOURCE_METRIC_RULES.items()
    )
    return results.selectExpr(*metric_exprs)


def compute_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the results of two runs and report the trend in each rule's failure rate.

    Rates are compared by cross-multiplying their counts, so rounding cannot hide a change.
    """

    def select_metrics(results: DataFrame, suffix: str) -> DataFrame:
        return results.selectExpr(
            "table_name",
            "rule",
            f"unexpected_count AS unexpected_{suffix}",
            f"unexpected_percent AS percent_{suffix}",
            f"cast(nullif(element_count - missing_count, 0) AS decimal(18,0)) AS judged_{suffix}",
        )

    joined = select_metrics(before, "before").join(
        select_metrics(after, "after"), ["table_name", "rule"], "full"
    )
    return joined.selectExpr(
        "table_name",
        "rule",
        *("unexpected_before", "unexpected_after", "percent_before", "percent_after"),
        """CASE sign(unexpected_after * judged_before - unexpected_before * judged_after)
            WHEN 1 THEN 'worse' WHEN -1 THEN 'better' WHEN 0 THEN 'same' ELSE 'unknown'
        END AS trend""",
    )


def count_constraint_violations(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the raw rows that would violate each warehouse constraint if loaded uncleaned."""
    customers = customers.withColumn("customer_id", upper("customer_id"))
    products = products.withColumn("sku", upper("sku"))
    any_null = " OR ".join(f"{column} IS NULL" for column in ORDER_FIELDS)
    order_constraints = {
        "order_not_null": Rule("all values are present", ORDER_FIELDS, fails=any_null),
        "order_quantity_check": value_rule("quantity", "is non-zero", "!= 0"),
        "order_price_check": non_negative("unit_price"),
        "order_customer_foreign_key": foreign_key(
            "customer_id", "customers", "customer_id"
        ),
        "order_product_foreign_key": foreign_key("sku", "products", "sku"),
    }

    def check_constraints(df: DataFrame, constraints: Mapping[str, Rule]) -> DataFrame:
        rules = [replace(rule, name=name) for name, rule in constraints.items()]
        return evaluate(
            df, rules, parents={"customers": customers, "products": products}
        )

    results = [
        check_constraints(
            customers, {"customer_primary_key": primary_key("customer_id")}
        ),
        check_constraints(products, {"product_primary_key": primary_key("sku")}),
        check_constraints(parse_order_values(orders), order_constraints),
    ]
    return union_all(results).selectExpr(
        "rule AS constraint_name",
        "element_count AS checked_rows",
        "unexpected_count AS violations",
        "success AS satisfied",
    )


def _raw_suites(run_date: date) -> Suites:
    not_in_future = f"<= timestamp_ntz'{run_date.isoformat()}'"
    row_key_rule = unique_together(
        "source row key is unique", (*ORDER_FIELDS, "source_occurrence")
    )
    return {
        tables.RAW_CUSTOMERS.name: (
            not_null("customer_id"),
            _id_format_rule("customer_id"),
            not_null("name"),
            _COUNTRY_PRESENT,
            one_of("segment", SEGMENTS),
            parseable("created_at", "is valid datetime", time_sql),
            value_rule("created_at", "is not in the future", not_in_future, time_sql),
        ),
        tables.RAW_PRODUCTS.name: (
            not_null("sku"),
            _id_format_rule("sku"),
            not_null("category"),
            parseable("cost", "is numeric", number_sql),
            _COST_NON_NEGATIVE,
            parseable("active", "contains booleans", _parse_boolean_sql),
        ),
        tables.RAW_ORDERS.name: (*ORDER_CELL_RULES, row_key_rule),
        tables.RAW_WEB_ORDERS.name: (*ORDER_CELL_RULES, row_key_rule),
    }


def _staging_suites() -> Suites:
    return {
        tables.CLEAN_CUSTOMERS.name: (
            unique("customer_id"),
            _id_format_rule("customer_id"),
            *map(not_null, ("customer_name", "country", "segment")),
            one_of("segment", (*SEGMENTS, UNKNOWN)),
        ),
        tables.CLEAN_PRODUCTS.name: (
            unique("sku"),
            _id_format_rule("sku"),
            not_null("category"),
            non_negative("unit_cost"),
        ),
        tables.CLEAN_ORDERS.name: (
            *map(_id_format_rule, ID_FORMATS),
            value_rule("quantity", "is non-zero", "!= 0"),
            non_negative("unit_price"),
            one_of("channel", CHANNELS),
            one_of("source_system_code", (FILE, WEB)),
            _RETURN_FLAG_CONSISTENT,
            unique_together("business key is unique", tables.CLEAN_ORDERS.key),
        ),
    }


def _mart_suites() -> Suites:
    dimension_keys = ("customer_key", "channel_key", "product_key", "order_date_key")
    return {
        tables.DIM_CUSTOMER.name: (
            *map(unique, ("customer_key", "customer_id")),
            not_null("customer_name"),
            _id_format_rule("customer_id"),
        ),
        tables.DIM_PRODUCT.name: (
            *map(unique, ("product_key", "sku")),
            _id_format_rule("sku"),
        ),
        tables.DIM_CHANNEL.name: (
            *map(unique, ("channel_key", "channel_code")),
            one_of("channel_code", CHANNELS),
            not_null("channel_name"),
        ),
        tables.DIM_DATE.name: (
            *map(unique, ("date_key", "full_date")),
            not_null("full_date"),
            between("quarter", 1, 4),
            between("month", 1, 12),
            between("day", 1, 31),
        ),
        tables.FACT.name: (
            unique("order_line_key"),
            _id_format_rule("order_id"),
            *map(not_null, dimension_keys),
            *map(non_negative, ("unit_price", "unit_cost")),
            _RETURN_FLAG_CONSISTENT,
            _total_matches("total_price", "unit_price"),
            _total_matches("total_cost", "unit_cost", exempt="unit_cost IS NULL"),
            unique_together("business key is unique", ("order_id", *dimension_keys)),
        ),
    }
