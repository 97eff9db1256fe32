"""Append rows to the mart without merging, rejecting those that violate a constraint."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.model import ORDER_FIELDS
from tillhouse.operators.fingerprints import find_changed_key_hashes
from tillhouse.operators.joins import Sieve, lookup_join, flag_matched_keys
from tillhouse.operators.numbering import add_global_row_number, add_group_row_number
from tillhouse.operators.selection import union_all
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans import landing, masters, star
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.delivery import Delivery
from tillhouse.warehouse import tables
from tillhouse.warehouse.layout import Table
from tillhouse.warehouse.merge import insert_missing_members, is_large
from tillhouse.warehouse.store import ConstraintViolation, Draft, Warehouse

APPENDED = "appended"


def append_to_mart(
    offer: Delivery, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Insert incoming customers, products and order lines, and publish them atomically.

    Existing rows are never modified. Returns, per ``table_name`` and ``line_no``, the new
    ``surrogate_key`` and the first applicable ``outcome``: ``not_null``, ``check``,
    ``foreign_key``, ``stored_key``, ``repeated_key`` (duplicates an earlier input row's key) or
    ``appended``. Rejected rows go to an audit table; if ``strict``, any rejection fails the job.
    """
    customers = masters.customer_records(landing.build_raw_customers(offer.customers))
    raw_products = landing.build_raw_products(offer.products)
    products = masters.product_records(raw_products)
    with warehouse.publication() as draft:
        dimension_tasks = [
            partial(
                _validate_and_append,
                draft,
                tables.DIM_CUSTOMER,
                customers,
                ["customer_id", "name"],
            ),
            partial(_validate_and_append, draft, tables.DIM_PRODUCT, products, ["sku"]),
        ]
        dimension_results = run_concurrently(draft.spark, dimension_tasks)
        rejection_rules = {
            "check": "unit_price < 0",
            "foreign_key": "customer_key IS NULL OR product_key IS NULL OR channel_key IS NULL",
        }
        resolved = _resolve_order_lines(
            draft, offer.orders, masters.stage_products(raw_products)
        )
        lines = _validate_and_append(
            draft, tables.FACT, resolved, ORDER_FIELDS, rejection_rules
        )
        insert_missing_members(
            draft, tables.DIM_DATE, star.build_date_members(lines.filter("NOT refused"))
        )

        columns = ("table_name", "line_no", "outcome", "surrogate_key", "offered_row")
        outcomes = union_all(df.select(*columns) for df in (*dimension_results, lines))
        rejected = outcomes.filter(col("outcome") != APPENDED)
        if strict:
            _raise_if_rejected(rejected)
        draft.append(tables.REJECTED_ROWS, rejected)
    return outcomes.drop("offered_row")


def _raise_if_rejected(rejected: DataFrame) -> None:
    if counts := sorted(rejected.groupBy("table_name", "outcome").count().collect()):
        table = counts[0].table_name
        raise ConstraintViolation(
            table, {reason: n for name, reason, n in counts if name == table}
        )


def _resolve_order_lines(
    draft: Draft, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Parse order lines, left join the draft's dimension keys and add line totals."""
    lines = landing.normalise_orders(orders)
    hot_keys = find_hot_keys(lines, ["customer_id", "sku", "channel"])
    product_keys = draft.read(tables.DIM_PRODUCT).select("sku", "product_key")
    lookups = {
        "customer_id": draft.read(tables.DIM_CUSTOMER).select(
            "customer_id", "customer_key"
        ),
        "sku": product_keys.join(products.select("sku", "unit_cost"), "sku", "left"),
        "channel": draft.read(tables.DIM_CHANNEL).selectExpr(
            "channel_code AS channel", "channel_key"
        ),
    }
    lines = materialize(landing.parse_order_values(lines), compact=True)
    for join_key, lookup in lookups.items():
        lines = lookup_join(lines, lookup, [join_key], hot_keys, ["line_no"], "left")
    return star.add_line_totals(lines).withColumn("is_return", expr("quantity < 0"))


def _validate_and_append(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    required: Sequence[str],
    faults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate ``rows``, append the valid ones, and return every row with its outcome."""
    rules = {
        "not_null": " OR ".join(f"{name} IS NULL" for name in required),
        **(faults or {}),
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    incoming = materialize(
        rows.selectExpr("line_no", *table.supplied, f"CASE {cases} END AS fault"),
        compact=True,
    )
    existing = draft.read(table)
    matched = incoming.filter("false")
    if is_large(draft, table):
        # Keys that occur exactly once on each side need no deduplication or new surrogate key.
        key_filter = Sieve.hold(
            find_changed_key_hashes(existing, incoming, table.key), table.key
        )
        matched = key_filter.far(incoming)
        existing = key_filter.near(existing)
        incoming = key_filter.near(incoming)

    key_expr = f"struct({', '.join(table.key)}) AS business_key"
    incoming = incoming.selectExpr("*", key_expr)
    hot_keys = find_hot_keys(incoming, ["business_key"])
    ranked = add_group_row_number(
        incoming, ["business_key", "fault"], ["line_no"], "turn", hot_keys
    )
    existing = existing.selectExpr(key_expr).distinct()
    key_conflict = (
        "CASE WHEN stored THEN 'stored_key' WHEN turn > 1 THEN 'repeated_key' END"
    )
    outcome = f"coalesce(fault, {key_conflict}, '{APPENDED}')"
    validated = flag_matched_keys(
        ranked, existing, "business_key", "stored", hot_keys, ["line_no"]
    ).selectExpr(
        "line_no",
        *table.supplied,
        f"{outcome} AS outcome",
        f"{outcome} != '{APPENDED}' AS refused",
    )
    numbered = add_global_row_number(
        validated, ["refused", "line_no"], table.surrogate, draft.highest_key(table)
    )
    draft.append(table, numbered.filter("NOT refused"))
    matched = matched.selectExpr(
        "line_no",
        *table.supplied,
        "coalesce(fault, 'stored_key') AS outcome",
        "true AS refused",
    )
    return numbered.unionByName(matched, allowMissingColumns=True).selectExpr(
        "*",
        f"'{table.name}' AS table_name",
        f"if(refused, NULL, {table.surrogate}) AS surrogate_key",
        f"to_json(struct({', '.join(table.supplied)})) AS offered_row",
    )
