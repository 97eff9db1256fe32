"""Customer and product staging: deduplicate by ID and flag imputed or corrected values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit, upper

from tillhouse.functions.parsing import read_flag, read_number, read_time
from tillhouse.functions.text import as_delivered, tidy
from tillhouse.model import UNKNOWN
from tillhouse.operators.selection import first_per_group, keep
from tillhouse.warehouse.tables import CLEAN_CUSTOMERS, CLEAN_PRODUCTS

# Records must satisfy these conditions to be staged. They are applied after deduplication, so a
# customer is dropped if its highest-priority record has no name.
VALID_CUSTOMER_CONDITION = "customer_id IS NOT NULL AND customer_name IS NOT NULL"
VALID_PRODUCT_CONDITION = "sku IS NOT NULL"


def customer_records(landed: DataFrame) -> DataFrame:
    """Clean landed customer records and add their deduplication priority as ``merit``."""
    cleaned_df = landed.withColumns(
        {
            "customer_id": upper("customer_id"),
            "customer_name": col("name"),
            "customer_created_at": read_time("created_at"),
            **_imputed("country"),
            **_imputed("segment"),
        }
    )
    return cleaned_df.withColumn(
        "merit", _dedup_priority("customer_created_at", "customer_name")
    )


def customer_rank() -> Column:
    """Return the priority of a cleaned or stored customer, without the line number tiebreaker."""
    return expr(f"struct({_rank_terms('customer_created_at', 'customer_name')})")


def product_records(landed: DataFrame) -> DataFrame:
    """Clean landed product records and add their deduplication priority as ``merit``.

    A negative cost is treated as a sign error and replaced with its absolute value.
    """
    cleaned_df = landed.withColumn("cost", read_number("cost")).withColumns(
        {
            "sku": upper("sku"),
            "unit_cost": F.abs("cost"),
            "cost_sign_corrected": expr("coalesce(cost < 0, false)"),
            "is_active": read_flag("active"),
            **_imputed("category"),
        }
    )
    return cleaned_df.withColumn("merit", _dedup_priority("unit_cost", "is_active"))


def stage_customers(landed: DataFrame) -> DataFrame:
    """Deduplicate customers by completeness, then latest creation time, then earliest line."""
    deduped_df = first_per_group(
        customer_records(landed), ["customer_id"], [desc("merit")]
    )
    return keep(deduped_df, VALID_CUSTOMER_CONDITION, ["customer_id"]).select(
        CLEAN_CUSTOMERS.supplied
    )


def stage_products(landed: DataFrame) -> DataFrame:
    """Deduplicate products by completeness, then highest cost, then earliest line."""
    deduped_df = first_per_group(product_records(landed), ["sku"], [desc("merit")])
    return keep(deduped_df, VALID_PRODUCT_CONDITION, ["sku"]).select(
        CLEAN_PRODUCTS.supplied
    )


def compute_cleaning_counts(
    customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return reconciliation counts for both snapshots as (entity, metric, row_count)."""
    customer_counts_df = _compute_entity_counts(
        _collapse_duplicates(
            customers_df, "customer_id", ("name", "country", "segment"), ("created_at",)
        ),
        customer_records,
        "customer_id",
        VALID_CUSTOMER_CONDITION,
        ("country_imputed", "segment_imputed"),
    )
    product_counts_df = _compute_entity_counts(
        _collapse_duplicates(products_df, "sku", ("category",), ("cost", "active")),
        product_records,
        "sku",
        VALID_PRODUCT_CONDITION,
        ("category_imputed", "cost_sign_corrected"),
    )
    return customer_counts_df.selectExpr("'customers' AS entity", "*").unionByName(
        product_counts_df.selectExpr("'products' AS entity", "*")
    )


def _imputed(column: str) -> dict[str, Column]:
    return {f"{column}_imputed": isnull(column), column: coalesce(column, lit(UNKNOWN))}


def _dedup_priority(sort_col: str, other_col: str) -> Column:
    """Build a priority (higher is better): non-null count, then ``sort_col``, then earliest line."""
    return expr(f"struct({_rank_terms(sort_col, other_col)}, ~line_no AS earliness)")


def _rank_terms(sort_col: str, other_col: str) -> str:
    non_null_count_sql = f"int({sort_col} IS NOT NULL) + int({other_col} IS NOT NULL)"
    return f"{non_null_count_sql} AS filled, {sort_col} AS deciding"


def _collapse_duplicates(
    snapshot: DataFrame,
    key: str,
    text_cols: Sequence[str],
    cols_to_parse: Sequence[str],
) -> DataFrame:
    """Collapse exact duplicates into one landed row, with the row count in ``copies``.

    Columns in ``cols_to_parse`` are compared on their raw values, including padding.
    """
    group_cols = [
        upper(tidy(key)).alias(key),
        *(tidy(name).alias(name) for name in text_cols),
        *(as_delivered(name).alias(name) for name in cols_to_parse),
    ]
    deduped_df = snapshot.groupBy(*group_cols).agg(
        expr("min(line_no) AS line_no"), expr("count(*) AS copies")
    )
    return deduped_df.withColumns({name: tidy(name) for name in cols_to_parse})


def _compute_entity_counts(
    distinct_df: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    key: str,
    valid_condition: str,
    flag_cols: Sequence[str],
) -> DataFrame:
    per_id_df = (
        clean(distinct_df)
        .groupBy(key)
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS variants"),
            expr(
                f"max_by(struct({valid_condition} AS staged, {', '.join(flag_cols)}), merit) AS winner"
            ),
        )
    )
    metrics = {
        "rows_in": "sum(copies)",
        "exact_duplicates_removed": "sum(copies - variants)",
        "duplicate_ids_removed": "sum(variants - 1)",
        "dropped_missing_required": "count_if(NOT winner.staged)",
        "rows_out": "count_if(winner.staged)",
        **{flag: f"count_if(winner.staged AND winner.{flag})" for flag in flag_cols},
    }
    totals_df = per_id_df.selectExpr(
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in metrics.items())
    )
    return totals_df.unpivot([], list(metrics), "metric", "row_count")
