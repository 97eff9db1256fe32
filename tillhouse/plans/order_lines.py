"""Order line staging: union both sources, parse and validate values, and reconcile row counts.

"Lines" here are rows of normalised strings with a ``source_system_code`` and a ``source_position``.
"Landed lines" also have a ``source_occurrence``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillhouse.functions.parsing import SAFE_AMOUNT_PATTERN, SAFE_TIMESTAMP_PATTERN
from tillhouse.functions.sql import literal, literals
from tillhouse.model import CHANNELS, FILE, ORDER_FIELDS, WEB
from tillhouse.operators.selection import keep
from tillhouse.plans.landing import parse_order_values
from tillhouse.warehouse.tables import CLEAN_ORDERS, QUARANTINE

DUPLICATE_REASON = "exact_duplicate"
# Reject reasons for parsed lines. Only the first matching reason is reported.
REJECT_CONDITIONS = {
    "missing_keys": "order_id IS NULL OR customer_id IS NULL OR sku IS NULL OR channel IS NULL",
    "invalid_channel": f"channel NOT IN ({literals(CHANNELS)})",
    "invalid_quantity": "quantity IS NULL OR quantity = 0",
    "invalid_unit_price": "unit_price IS NULL OR unit_price < 0",
    "invalid_order_date": "order_date IS NULL",
}
_FAST_PATH_PATTERN = literal(
    rf"^-?+(?!0){SAFE_AMOUNT_PATTERN};{SAFE_AMOUNT_PATTERN};{SAFE_TIMESTAMP_PATTERN}\z"
)
# Matches most valid landed lines, and never an invalid one, without parsing any values.
_FAST_PATH_CONDITION = f"""source_occurrence = 1
    AND NOT ({REJECT_CONDITIONS["missing_keys"]} OR {REJECT_CONDITIONS["invalid_channel"]})
    AND concat(quantity, ';', unit_price, ';', order_date) RLIKE {_FAST_PATH_PATTERN}"""


def file_lines(rows: DataFrame) -> DataFrame:
    """Tag normalised or landed rows of the order file with their source."""
    return _tag_source(rows, FILE, "line_no")


def web_lines(rows: DataFrame) -> DataFrame:
    """Tag normalised or landed web orders with their source."""
    return _tag_source(rows, WEB, "app_order_key")


def union_order_sources(file_df: DataFrame, web_df: DataFrame) -> DataFrame:
    """Union the lines from the order file and the web order store."""
    return file_lines(file_df).unionByName(web_lines(web_df))


def collapse_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate lines per source, keeping the first occurrence and the count in ``copies``."""
    return lines.groupBy(*ORDER_FIELDS, "source_system_code").agg(
        F.expr("min(source_position) AS source_position"),
        F.expr("1 AS source_occurrence"),
        F.expr("count(*) AS copies"),
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with values parsed and returns flagged. Duplicates are kept."""
    valid_df = keep(
        parse_order_values(lines),
        f"{_first_reason_sql(REJECT_CONDITIONS)} IS NULL",
        ORDER_FIELDS,
    )
    return valid_df.withColumn("is_return", F.expr("quantity < 0")).select(
        CLEAN_ORDERS.supplied
    )


def stage_orders(landed: DataFrame) -> DataFrame:
    """Return the valid lines, removing exact duplicates within each source but not across sources."""
    return get_valid_lines(landed.filter("source_occurrence = 1"))


def judged_lines(landed: DataFrame) -> DataFrame:
    """Add ``is_return`` and ``reject_reason`` (null if valid), keeping order fields as strings."""
    reason_sql = _first_reason_sql(
        {DUPLICATE_REASON: "source_occurrence > 1", **REJECT_CONDITIONS}
    )
    other_cols = [name for name in landed.columns if name not in ORDER_FIELDS]
    return parse_order_values(
        landed.withColumn("_text", struct(*ORDER_FIELDS))
    ).selectExpr(
        *other_cols,
        "_text.*",
        "quantity < 0 AS is_return",
        f"{reason_sql} AS reject_reason",
    )


def get_rejected_lines(landed: DataFrame) -> DataFrame:
    """Return exactly the landed lines that :func:`stage_orders` drops, with their reject reasons."""
    candidates_df = landed.filter(f"({_FAST_PATH_CONDITION}) IS NOT TRUE")
    validated_df = judged_lines(candidates_df).select(QUARANTINE.supplied)
    return keep(validated_df, "reject_reason IS NOT NULL", ["reject_reason"])


def cleaning_counts(validated_df: DataFrame) -> DataFrame:
    """Return one row of input, dropped and output counts per source, even if a source is empty.

    Each input row represents ``copies`` lines, all but one of which count as duplicates.
    """
    metrics = {
        "rows_in": "copies",
        "exact_duplicates_removed": f"copies - 1 + int(reject_reason <=> '{DUPLICATE_REASON}')",
        **{
            f"dropped_{reason}": f"int(reject_reason = '{reason}')"
            for reason in REJECT_CONDITIONS
        },
        "rows_out": "int(reject_reason IS NULL)",
        "return_rows": "int(reject_reason IS NULL AND is_return)",
    }

    def build_counts_struct(source: str) -> str:
        counts_sql = ", ".join(
            f"coalesce(sum(if(source_system_code = '{source}', {expr}, 0)), 0) AS {name}"
            for name, expr in metrics.items()
        )
        return f"struct('{source}' AS source_system_code, {counts_sql})"

    counts_df = validated_df.agg(
        F.expr(
            f"array({build_counts_struct(FILE)}, {build_counts_struct(WEB)}) AS sources"
        )
    )
    return counts_df.selectExpr("inline(sources)")


def _tag_source(rows: DataFrame, source: str, position: str) -> DataFrame:
    renamed_df = rows.withColumnRenamed(position, "source_position")
    return renamed_df.withColumn("source_system_code", lit(source))


def _first_reason_sql(reasons: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in reasons.items()
    )
    return f"CASE {branches} END"
