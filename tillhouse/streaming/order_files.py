"""Ingestion and data quality jobs for order CSV files. Both take a ``watch_order_files`` stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import ORDER_FIELDS
from tillhouse.operators.joins import Batch, lookup_join
from tillhouse.operators.numbering import add_group_row_number
from tillhouse.operators.rules import evaluate
from tillhouse.operators.selection import keep
from tillhouse.operators.skew import find_hot_keys
from tillhouse.plans.landing import normalise_orders
from tillhouse.plans.suites import ORDER_CELL_RULES
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.sources.order_files import number_file_lines, parse_order_files
from tillhouse.streaming.batches import publish_batches
from tillhouse.warehouse import tables
from tillhouse.warehouse.store import Draft, Warehouse

_MONTH_PARTITION = tables.RAW_ORDER_FILES.partition


def land_order_files(file_lines: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Append each file's records to a raw table, and its malformed lines to an audit table.

    Occurrence numbers of duplicate records continue across files and micro-batches.
    """
    return publish_batches(file_lines, warehouse, "land_order_files", _ingest_batch)


def check_order_files(file_lines: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Evaluate the data quality rules for order fields per file and append the results."""
    return publish_batches(
        file_lines, warehouse, "check_order_files", _check_batch_quality
    )


def _parse_batch(draft: Draft, batch: DataFrame) -> DataFrame:
    return normalise_orders(
        parse_order_files(number_file_lines(batch, draft.spark), "file_path")
    )


def _ingest_batch(draft: Draft, batch: DataFrame) -> None:
    text_if_malformed = expr("if(malformed, line_text, NULL)")
    parsed = _parse_batch(draft, batch).withColumn("line_text", text_if_malformed)
    records = Batch.hold(parsed, months=_MONTH_PARTITION.values_present)
    run_concurrently(
        draft.spark,
        [
            lambda: draft.append(
                tables.RAW_ORDER_FILES, _continue_occurrence_numbers(draft, records)
            ),
            lambda: draft.append(
                tables.MALFORMED_LINES, records.rows.filter("malformed")
            ),
        ],
    )


def _continue_occurrence_numbers(draft: Draft, records: Batch) -> DataFrame:
    # A struct join key is null-safe: null fields compare as equal.
    join_key = struct(*ORDER_FIELDS).alias("cells")
    pruned = _MONTH_PARTITION.only(
        draft.read(tables.RAW_ORDER_FILES), records.tallies["months"]
    )
    existing = records.near(pruned, ORDER_FIELDS)
    existing_counts = existing.groupBy(join_key).agg(expr("count(*) AS landed_before"))
    well_formed = records.rows.filter("NOT malformed").select("*", join_key)
    hot_keys = find_hot_keys(well_formed, ["cells"])
    numbered = add_group_row_number(
        well_formed, ["cells"], ["file_path", "line_no"], "turn", hot_keys
    )
    return lookup_join(
        numbered, existing_counts, ["cells"], hot_keys, ["turn"], "left"
    ).withColumn("source_occurrence", expr("coalesce(landed_before, 0) + turn"))


def _check_batch_quality(draft: Draft, batch: DataFrame) -> None:
    well_formed = keep(_parse_batch(draft, batch), "NOT malformed", ["malformed"])
    results = evaluate(well_formed, ORDER_CELL_RULES, by=["file_path", "file_name"])
    draft.append(tables.FILE_QUALITY, results)
