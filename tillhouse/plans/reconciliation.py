"""Reconciliation of staged lines with the fact table: conflicts, dropped rows and cost fixes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.dates import month_label
from tillhouse.functions.money import GRAND_TOTAL_TYPE, line_total, total
from tillhouse.functions.sql import literals
from tillhouse.model import BUSINESS_EVENT_KEY, CHANNELS, FILE, WEB
from tillhouse.operators.joins import lookup_join, flag_matched_keys
from tillhouse.operators.numbering import add_group_row_number
from tillhouse.operators.selection import first_per_group, top_per_group, union_all
from tillhouse.operators.skew import HotKeys
from tillhouse.runtime.scratch import materialize

MAX_KEYS_IN_ERROR = 5


class UnresolvedReferences(Exception):
    """Raised in strict mode for unknown dimension keys. ``keys`` holds the first few."""

    def __init__(self, keys: Mapping[str, Sequence[str | None]]):
        self.keys = dict(keys)
        details = "; ".join(
            f"{dimension}: {list(values)}" for dimension, values in keys.items()
        )
        super().__init__(f"Order lines name unknown members. {details}")


def find_conflicting_lines(staged: DataFrame) -> DataFrame:
    """Find business events duplicated within a source, with their quantity and price ranges."""
    measures = ("quantity", "unit_price")
    min_max = [
        expr(f"{f}({name}) AS {f}_{name}") for name in measures for f in ("min", "max")
    ]
    values_differ = " OR ".join(f"min_{name} != max_{name}" for name in measures)
    return (
        staged.groupBy(*BUSINESS_EVENT_KEY, "source_system_code")
        .agg(
            expr("count(*) AS line_count"),
            expr("min(source_position) AS first_position"),
            *min_max,
        )
        .filter("line_count > 1")
        .withColumn("values_differ", expr(values_differ))
    )


def compare_web_to_file(
    web: DataFrame, file: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compare each staged web line with the valid file lines.

    The status is ``same`` or ``different`` if the file has the business event, ``id_reused`` if
    it only has the order id, and ``web_only`` otherwise.
    """
    deduped_file = first_per_group(
        file, BUSINESS_EVENT_KEY, ["source_position"]
    ).selectExpr(
        *BUSINESS_EVENT_KEY,
        "source_position AS file_line_no",
        "quantity AS file_quantity",
        "unit_price AS file_unit_price",
    )
    salt = ["source_position"]
    joined = lookup_join(web, deduped_file, BUSINESS_EVENT_KEY, hot_keys, salt, "left")
    file_ids = file.select("order_id").distinct()
    return flag_matched_keys(
        joined, file_ids, "order_id", "id_in_file", hot_keys, salt
    ).selectExpr(
        "source_position AS app_order_key",
        "order_id",
        """CASE
            WHEN quantity = file_quantity AND unit_price = file_unit_price THEN 'same'
            WHEN file_line_no IS NOT NULL THEN 'different'
            WHEN id_in_file THEN 'id_reused'
            ELSE 'web_only'
        END AS status""",
        "quantity AS web_quantity",
        "unit_price AS web_unit_price",
        "file_line_no",
        "file_quantity",
        "file_unit_price",
    )


def compute_conformance_counts(
    staged: DataFrame, customers: DataFrame, products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return one row counting staged lines, distinct business events and dimension matches."""
    events = staged.groupBy(*BUSINESS_EVENT_KEY).agg(expr("count(*) AS lines"))
    flagged = _flag_dimension_matches(events, customers, products, hot_keys).selectExpr(
        "*", f"channel IN ({literals(CHANNELS)}) AS known_channel"
    )
    is_resolved = "known_customer AND known_product AND known_channel"
    return flagged.selectExpr(
        "coalesce(sum(lines), 0) AS staged_rows",
        "count(*) AS candidate_rows",
        "count_if(NOT known_customer) AS missing_customer_refs",
        "count_if(NOT known_product) AS missing_product_refs",
        "count_if(NOT known_channel) AS missing_channel_refs",
        f"count_if(NOT ({is_resolved})) AS dropped_rows",
        f"count_if({is_resolved}) AS fact_rows",
    )


def compare_staging_to_mart(
    staged: DataFrame, customers: DataFrame, products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Aggregate lines and sales by month, source and outcome (loaded, unresolved or superseded).

    Each business event is aggregated per source, keeping the amount of its first line. Subtracting
    the line that survives deduplication gives the superseded totals without ranking every line.
    """

    def build_source_totals(source: str) -> str:
        is_source = f"source_system_code = '{source}'"
        has_precedence = (
            "true" if source == WEB else f"count_if(source_system_code = '{WEB}') = 0"
        )
        return f"""struct(
            '{source}' AS source_system_code,
            count_if({is_source}) AS lines,
            coalesce(sum(if({is_source}, amount, NULL)), 0) AS amount,
            {has_precedence} AS wins,
            coalesce(min_by(amount, if({is_source}, source_position, NULL)), 0) AS first_amount)"""

    events = (
        staged.withColumn("amount", line_total("quantity", "unit_price"))
        .groupBy(*BUSINESS_EVENT_KEY)
        .agg(
            expr(
                f"array({build_source_totals(FILE)}, {build_source_totals(WEB)}) AS shares"
            )
        )
    )
    outcomes_sql = """stack(2,
        if(resolved, 'loaded', 'unresolved'), bigint(wins), cast(won AS decimal(30,2)),
        'superseded', lines - bigint(wins), cast(amount - won AS decimal(30,2))
    ) AS (outcome, line_count, amount)"""
    return (
        _flag_dimension_matches(events, customers, products, hot_keys)
        .withColumn("month", month_label("order_date"))
        .selectExpr(
            "month", "known_customer AND known_product AS resolved", "inline(shares)"
        )
        .filter("lines > 0")
        .withColumn("won", expr("if(wins, first_amount, 0)"))
        .selectExpr("month", "source_system_code", outcomes_sql)
        .filter("line_count > 0")
        .groupBy("month", "source_system_code", "outcome")
        .agg(expr("sum(line_count) AS line_count"), total("amount").alias("amount"))
    )


def unresolved_keys(
    staged: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return customer ids and SKUs with no dimension match, with line counts and date ranges."""

    def find_unmatched(dimension: str, key: str, members: DataFrame) -> DataFrame:
        key_stats = staged.groupBy(key).agg(
            expr("count(*) AS line_count"),
            expr("min(order_date) AS first_order_date"),
            expr("max(order_date) AS last_order_date"),
        )
        unmatched = key_stats.join(members, key, "left_anti").withColumnRenamed(
            key, "natural_key"
        )
        return unmatched.selectExpr(f"'{dimension}' AS dimension", "*")

    return union_all(
        [
            find_unmatched("customer", "customer_id", customers),
            find_unmatched("product", "sku", products),
        ]
    )


def rank_unresolved_keys(unresolved: DataFrame, strict: bool = False) -> DataFrame:
    """Rank unresolved keys per dimension in code-point order. If ``strict``, raise if any exist."""
    keys = materialize(unresolved)
    if strict:
        raise_if_unresolved(keys)
    ranked = add_group_row_number(keys, ["dimension"], ["natural_key"], "key_rank")
    return ranked.select("dimension", "natural_key", "key_rank", *keys.columns[2:])


def raise_if_unresolved(unresolved: DataFrame) -> None:
    """Raise :class:`UnresolvedReferences` if there are any (dimension, natural_key) rows."""
    sample = top_per_group(
        unresolved, ["dimension"], ["natural_key"], MAX_KEYS_IN_ERROR, "rank"
    )
    keys: dict[str, list[str | None]] = {}
    for row in sorted(sample.collect(), key=lambda row: (row.dimension, row.rank)):
        keys.setdefault(row.dimension, []).append(row.natural_key)
    if keys:
        raise UnresolvedReferences(keys)


def summarise_sign_corrected_costs(
    fact_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the fact line count, units and total cost per product with a sign-corrected cost."""
    sku_totals = fact_lines.groupBy("sku").agg(
        expr("count(*) AS fact_lines"),
        expr("sum(quantity) AS units"),
        expr("sum(total_cost) AS total_cost"),
    )
    return (
        products.filter("cost_sign_corrected")
        .join(sku_totals, "sku", "left")
        .selectExpr(
            "sku",
            "unit_cost",
            "coalesce(fact_lines, 0) AS fact_lines",
            f"cast(coalesce(units, 0) AS {GRAND_TOTAL_TYPE}) AS units",
            f"cast(coalesce(total_cost, 0) AS {GRAND_TOTAL_TYPE}) AS total_cost",
        )
    )


def _flag_dimension_matches(
    events: DataFrame, customers: DataFrame, products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    flagged = flag_matched_keys(
        events, customers, "customer_id", "known_customer", hot_keys, BUSINESS_EVENT_KEY
    )
    return flag_matched_keys(
        flagged, products, "sku", "known_product", hot_keys, BUSINESS_EVENT_KEY
    )
