"""Warehouse table definitions.

The twelve core tables in the raw, staging and mart layers hold the business data. The audit,
intake, live and reports layers hold the supporting records that the jobs write.
"""

from dataclasses import replace

from tillhouse.functions.parsing import time_sql
from tillhouse.model import (
    BUSINESS_EVENT_KEY,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
)
from tillhouse.operators.rules import (
    foreign_key,
    non_negative,
    unique,
    unique_together,
    value_rule,
)
from tillhouse.warehouse.layout import Partition, Table

LAYERS = ("raw", "staging", "mart")


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def _month_partition(time_expr: str) -> Partition:
    """Partition by order month as a ``yyyyMM`` integer, or 0 if the timestamp is null."""
    month_expr = f"coalesce(year({time_expr}) * 100 + month({time_expr}), 0)"
    return Partition("order_month", month_expr, "order_date")


# Number of hash partitions. Updating a customer rewrites only one of them.
CUSTOMER_BUCKETS = 16
_CUSTOMER_PARTITION = Partition(
    "bucket", f"pmod(hash(customer_id), {CUSTOMER_BUCKETS})", "customer_id"
)


def _raw_table(
    name: str, position: str, columns: dict[str, str], key: tuple[str, ...]
) -> Table:
    schema = {
        position: "bigint not null",
        **columns,
        "ingested_at": "timestamp_ntz not null",
    }
    return Table(
        f"raw.{name}", schema, key=key, position=position, load_time="ingested_at"
    )


_ORDER_STRING_COLUMNS = _columns_of_type("string", *ORDER_FIELDS)
_RAW_ORDER_COLUMNS = {**_ORDER_STRING_COLUMNS, "source_occurrence": "int not null"}
_RAW_ORDER_KEY = (*BUSINESS_EVENT_KEY, "source_occurrence")

RAW_CUSTOMERS = _raw_table(
    "customers_raw",
    "line_no",
    _columns_of_type("string", *CUSTOMER_FIELDS),
    ("customer_id",),
)
RAW_PRODUCTS = _raw_table(
    "products_raw", "line_no", _columns_of_type("string", *PRODUCT_FIELDS), ("sku",)
)
RAW_ORDERS = _raw_table("orders_raw", "line_no", _RAW_ORDER_COLUMNS, _RAW_ORDER_KEY)
RAW_WEB_ORDERS = _raw_table(
    "orders_app_raw", "app_order_key", _RAW_ORDER_COLUMNS, _RAW_ORDER_KEY
)

CLEAN_CUSTOMERS = Table(
    "staging.customers_clean",
    {
        **_columns_of_type(
            "string not null", "customer_id", "customer_name", "country", "segment"
        ),
        "customer_created_at": "timestamp_ntz",
        **_columns_of_type("boolean not null", "country_imputed", "segment_imputed"),
        "staged_at": "timestamp_ntz not null",
    },
    key=("customer_id",),
    load_time="staged_at",
    rules=(unique("customer_id"),),
    partition=_CUSTOMER_PARTITION,
)

CLEAN_PRODUCTS = Table(
    "staging.products_clean",
    {
        **_columns_of_type("string not null", "sku", "category"),
        "unit_cost": "decimal(12,2)",
        "is_active": "boolean",
        **_columns_of_type(
            "boolean not null", "category_imputed", "cost_sign_corrected"
        ),
        "staged_at": "timestamp_ntz not null",
    },
    key=("sku",),
    load_time="staged_at",
    rules=(unique("sku"),),
)

_LINEAGE_COLUMNS = {
    "source_system_code": "string not null",
    "source_position": "bigint not null",
}
_TYPED_LINE_COLUMNS = {
    **_columns_of_type("string not null", "order_id", "customer_id", "sku"),
    "quantity": "decimal(12,2) not null",
    "is_return": "boolean not null",
    "unit_price": "decimal(12,2) not null",
    "order_date": "timestamp_ntz not null",
    "channel": "string not null",
}
_LINE_RANGE_RULES = (
    value_rule("quantity", "is non-zero", "!= 0"),
    non_negative("unit_price"),
)

CLEAN_ORDERS = Table(
    "staging.orders_clean",
    {
        "staging_order_line_id": "bigint not null",
        **_LINEAGE_COLUMNS,
        **_TYPED_LINE_COLUMNS,
        "staged_at": "timestamp_ntz not null",
    },
    key=(*BUSINESS_EVENT_KEY, "source_system_code"),
    position="source_position",
    surrogate="staging_order_line_id",
    load_time="staged_at",
    rules=(*_LINE_RANGE_RULES, unique("staging_order_line_id")),
)


def _dimension_table(
    name: str,
    surrogate_key: str,
    natural_key: str,
    attributes: dict[str, str],
    partition: Partition | None = None,
) -> Table:
    return Table(
        f"mart.{name}",
        {
            surrogate_key: "bigint not null",
            natural_key: "string not null",
            **attributes,
        },
        key=(natural_key,),
        surrogate=surrogate_key,
        consecutive_keys=True,
        rules=(unique(surrogate_key), unique(natural_key)),
        partition=partition,
    )


DIM_CUSTOMER = _dimension_table(
    "dim_customer",
    "customer_key",
    "customer_id",
    {
        "customer_name": "string not null",
        **_columns_of_type("string", "country", "segment"),
        "customer_created_at": "timestamp_ntz",
    },
    _CUSTOMER_PARTITION,
)
DIM_PRODUCT = _dimension_table(
    "dim_product", "product_key", "sku", {"category": "string", "is_active": "boolean"}
)
DIM_CHANNEL = _dimension_table(
    "dim_channel", "channel_key", "channel_code", {"channel_name": "string not null"}
)
DIM_DATE = Table(
    "mart.dim_date",
    {
        "date_key": "int not null",
        "full_date": "date not null",
        **_columns_of_type("int not null", "year", "quarter", "month"),
        "month_text": "string not null",
        "day": "int not null",
        "day_text": "string not null",
        "is_weekend": "boolean not null",
    },
    key=("date_key",),
    rules=(unique("date_key"), unique("full_date")),
)

_FACT_RULES = (
    non_negative("unit_price"),
    non_negative("unit_cost"),
    unique("order_line_key"),
    foreign_key("customer_key", DIM_CUSTOMER.name, "customer_key"),
    foreign_key("product_key", DIM_PRODUCT.name, "product_key"),
    foreign_key("channel_key", DIM_CHANNEL.name, "channel_key"),
    foreign_key("order_date_key", DIM_DATE.name, "date_key"),
)
FACT = Table(
    "mart.fact_order_line",
    {
        "order_line_key": "bigint not null",
        **{name: _TYPED_LINE_COLUMNS[name] for name in BUSINESS_EVENT_KEY},
        **_columns_of_type(
            "bigint not null", "customer_key", "product_key", "channel_key"
        ),
        "order_date_key": "int not null",
        **{
            name: _TYPED_LINE_COLUMNS[name]
            for name in ("quantity", "is_return", "unit_price")
        },
        "unit_cost": "decimal(12,2)",
        **_columns_of_type("decimal(14,2)", "total_price", "total_cost"),
        "order_month": "int not null",
    },
    key=BUSINESS_EVENT_KEY,
    surrogate="order_line_key",
    rules=(
        *_FACT_RULES,
        unique_together("business event is unique", BUSINESS_EVENT_KEY),
    ),
    partition=_month_partition("order_date"),
)
# The full refresh applies less cleaning, so it can load multiple lines per business event.
REFRESHED_FACT = replace(FACT, rules=_FACT_RULES)
# An imported legacy fact table that has only date keys until a load backfills the timestamps.
FACT_WITHOUT_ORDER_TIME = replace(
    REFRESHED_FACT,
    columns={
        c: dtype
        for c, dtype in FACT.columns.items()
        if c not in ("order_date", "order_month")
    },
    key=("order_id", "customer_id", "sku", "channel", "order_date_key"),
    partition=None,
)

CORE_TABLES = {
    table.name: table
    for table in (
        *(RAW_CUSTOMERS, RAW_PRODUCTS, RAW_ORDERS, RAW_WEB_ORDERS),
        *(CLEAN_CUSTOMERS, CLEAN_PRODUCTS, CLEAN_ORDERS),
        *(DIM_CUSTOMER, DIM_PRODUCT, DIM_CHANNEL, DIM_DATE, FACT),
    )
}

QUARANTINE = Table(
    "audit.rejected_order_lines",
    {**_LINEAGE_COLUMNS, "reject_reason": "string not null", **_ORDER_STRING_COLUMNS},
)
MALFORMED_LINES = Table(
    "audit.malformed_file_lines",
    {
        "line_no": "bigint not null",
        **_columns_of_type("string not null", "file_name", "line_text"),
    },
)
UNRESOLVED_KEYS = Table(
    "audit.unresolved_keys",
    {
        **_columns_of_type("string not null", "dimension", "natural_key"),
        "line_count": "bigint not null",
        **_columns_of_type(
            "timestamp_ntz not null", "first_order_date", "last_order_date"
        ),
    },
)
LOAD_LOG = Table(
    "audit.load_log",
    {
        "publication": "bigint not null",
        "table_name": "string not null",
        **_columns_of_type(
            "bigint not null", "inserted", "updated", "deleted", "row_count"
        ),
        "load_type": "string not null",
        "loaded_at": "timestamp_ntz not null",
    },
    load_time="loaded_at",
)
RECOVERY_DRILL = Table(
    "audit.recovery_drill",
    {
        **_columns_of_type("string not null", "phase", "table_name"),
        **_columns_of_type("bigint not null", "row_count", "changed_rows"),
    },
)
CUSTOMER_KEY_MAP = replace(
    DIM_CUSTOMER,
    name="audit.customer_keys",
    columns={"customer_key": "bigint not null", "customer_id": "string not null"},
    rules=(unique("customer_key"),),
    partition=None,
)
LINE_AMOUNTS = ("quantity", "unit_price", "unit_cost", "total_price", "total_cost")
_LINE_IMAGE_FIELDS = ",".join(
    f"{name}:{FACT.types[name]}" for name in (FACT.surrogate, *LINE_AMOUNTS)
)
# Row-level changes from the latest merge that modified the fact table.
FACT_CHANGES = Table(
    "audit.fact_changes",
    {
        **{name: _TYPED_LINE_COLUMNS[name] for name in BUSINESS_EVENT_KEY},
        "operation": "string not null",
        **_columns_of_type(f"struct<{_LINE_IMAGE_FIELDS}>", "before", "after"),
    },
)
REJECTED_ROWS = Table(
    "audit.refused_rows",
    {
        "table_name": "string not null",
        "line_no": "bigint not null",
        **_columns_of_type("string not null", "outcome", "offered_row"),
        "refused_at": "timestamp_ntz not null",
    },
    load_time="refused_at",
)

WEB_ORDERS = Table(
    "intake.web_orders",
    {
        "app_order_key": "bigint not null",
        **_ORDER_STRING_COLUMNS,
        **_columns_of_type("decimal(12,2)", "quantity", "unit_price"),
        "created_at": "string",
        "request_id": "bigint",
    },
    surrogate="app_order_key",
    rules=(unique("app_order_key"),),
)
WEB_ORDER_COLLISIONS = Table(
    "audit.web_order_collisions",
    {
        **{
            name: dtype
            for name, dtype in WEB_ORDERS.columns.items()
            if name != "request_id"
        },
        "reason": "string not null",
    },
    key=("order_id",),
    position="app_order_key",
)
REQUEST_LOG = Table(
    "intake.requests",
    {
        "request_id": "bigint not null",
        "received_at": "timestamp_ntz not null",
        "outcome": "string not null",
        "rejected_body": "string",
    },
)
OFFERED_CHANNELS = Table("intake.offered_channels", {"channel": "string not null"})

RAW_ORDER_FILES = Table(
    "raw.order_files_raw",
    {
        "file_name": "string not null",
        "line_no": "bigint not null",
        **_RAW_ORDER_COLUMNS,
        "ingested_at": "timestamp_ntz not null",
        "order_month": "int not null",
    },
    position="line_no",
    load_time="ingested_at",
    partition=_month_partition(time_sql("order_date")),
)
STREAMING_ORDER_LINES = Table(
    "live.orders_clean",
    {**_TYPED_LINE_COLUMNS, "staged_at": "timestamp_ntz not null"},
    load_time="staged_at",
    rules=_LINE_RANGE_RULES,
)
STREAMING_QUARANTINE = replace(QUARANTINE, name="live.rejected_order_lines")
STREAMING_CUSTOMER_SURVIVORS = Table(
    "live.customer_winners",
    {
        "customer_id": "string not null",
        "rank": "struct<filled:int,deciding:timestamp_ntz>",
    },
    partition=_CUSTOMER_PARTITION,
)
SALES_CANDIDATES = Table(
    "live.sales_candidates",
    {
        **{name: _TYPED_LINE_COLUMNS[name] for name in BUSINESS_EVENT_KEY},
        **_LINEAGE_COLUMNS,
        **_columns_of_type("decimal(14,2)", "total_price", "total_cost"),
        "order_month": "int not null",
    },
    partition=_month_partition("order_date"),
)

MONTHLY_SALES = Table(
    "reports.monthly_sales",
    {
        **_columns_of_type("string not null", "month", "channel"),
        "line_count": "bigint not null",
        **_columns_of_type("decimal(24,2) not null", "total_sales", "total_margin"),
    },
    key=("month", "channel"),
)
LIVE_MONTHLY_SALES = replace(MONTHLY_SALES, name="live.monthly_sales")
HOURLY_INTAKE = Table(
    "live.hourly_intake",
    {
        "hour_start": "timestamp_ntz not null",
        "outcome": "string not null",
        "request_count": "bigint not null",
        "order_value": "decimal(24,2) not null",
    },
    key=("hour_start", "outcome"),
)

RULE_RESULT_COLUMNS = {
    "rule": "string not null",
    "success": "boolean not null",
    **_columns_of_type(
        "bigint not null", "element_count", "missing_count", "unexpected_count"
    ),
    "unexpected_percent": "double",
}
FILE_QUALITY = Table(
    "live.file_quality",
    {
        "file_name": "string not null",
        **RULE_RESULT_COLUMNS,
        "checked_at": "timestamp_ntz not null",
    },
    load_time="checked_at",
)

_TABLE_NAME_PARTITION = Partition(
    "document", "replace(table_name, '.', '_')", "table_name"
)
QUALITY_RESULTS = Table(
    "reports.quality_results",
    {
        "table_name": "string not null",
        **RULE_RESULT_COLUMNS,
        "advisory": "boolean not null",
        "failing_values": "array<struct<position:bigint,value:string>>",
        "checked_at": "timestamp_ntz not null",
        "document": "string not null",
    },
    load_time="checked_at",
    partition=_TABLE_NAME_PARTITION,
    format="json",
)

PROFILE_COLUMNS = {
    **_columns_of_type("string", "column_name", "data_type"),
    **_columns_of_type("bigint", "missing_count", "distinct_count", "singleton_count"),
    **_columns_of_type("string", "min_value", "max_value"),
    **_columns_of_type("bigint", "zero_count", "negative_count"),
    **_columns_of_type("double", "mean", "std_dev", "skewness", "kurtosis"),
    "top_values": "array<struct<value_rank:int,value:string,frequency:bigint>>",
    "alerts": "array<struct<alert:string,metric:double>>",
    **_columns_of_type("int", "min_length", "median_length", "max_length"),
    "mean_length": "double",
    "quantiles": "array<struct<percentile:int,value:double>>",
    "histogram": "array<struct<lower_edge:double,upper_edge:double,frequency:bigint>>",
}
PROFILES = Table(
    "reports.profiles",
    {
        "table_name": "string not null",
        "row_count": "bigint not null",
        "column_count": "int not null",
        **_columns_of_type("bigint not null", "duplicate_rows", "missing_cells"),
        "missing_percent": "double not null",
        "columns": f"array<struct<{','.join(map(':'.join, PROFILE_COLUMNS.items()))}>>",
        "profiled_at": "timestamp_ntz not null",
        "document": "string not null",
    },
    load_time="profiled_at",
    partition=_TABLE_NAME_PARTITION,
    format="json",
)

# One set of tiles per filter combination. Filters are stored as JSON, where '{}' means unfiltered.
DASHBOARD_TILES = Table(
    "reports.dashboard_tiles",
    {
        "tile": "string not null",
        "label": "string",
        "value": "double",
        **_columns_of_type("string not null", "filters", "selection"),
    },
    partition=Partition(
        "selection", "if(filters = '{}', 'all', 'f' || md5(filters))", "filters"
    ),
)
CYCLE_LOG = Table(
    "reports.cycles",
    {
        **_columns_of_type("string not null", "cycle", "load_type"),
        **_columns_of_type(
            "bigint not null",
            "changed_rows",
            "fact_rows",
            "rules_checked",
            "rules_failed",
        ),
        "missing_cells": "bigint not null",
        "total_sales": "decimal(24,2) not null",
        "order_count": "bigint not null",
        "finished_at": "timestamp_ntz not null",
    },
    load_time="finished_at",
)
PRICE_BOUNDS = Table(
    "reports.price_bounds",
    {
        "sku": "string not null",
        **_columns_of_type("decimal(14,2) not null", "lower_bound", "upper_bound"),
    },
)
SEGMENT_SUGGESTIONS = Table(
    "reports.segment_suggestions",
    {
        "customer_id": "string not null",
        **_columns_of_type("string", "known_segment", "suggested_segment"),
    },
)
