"""Continuous staging of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import ORDER_FIELDS
from tillhouse.plans import landing, order_lines
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.streaming.batches import deduplicate_stream, publish_batches
from tillhouse.warehouse import tables
from tillhouse.warehouse.store import Draft, Warehouse


def stage_order_lines(order_rows: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Deduplicate a stream of order rows and append each line to staging or quarantine.

    Duplicates are dropped however late they arrive, and no line is discarded as late data.
    """
    min_line_no = expr("min(line_no) AS line_no")
    deduplicated = deduplicate_stream(
        landing.normalise_orders(order_rows), ORDER_FIELDS, min_line_no
    )
    return publish_batches(deduplicated, warehouse, "stage_order_lines", _stage_batch)


def _stage_batch(draft: Draft, arrivals: DataFrame) -> None:
    new_rows = materialize(arrivals.filter("is_new"), draft.spark)
    lines = order_lines.file_lines(new_rows).withColumn("source_occurrence", lit(1))
    run_concurrently(
        draft.spark,
        [
            lambda: draft.append(
                tables.STREAMING_ORDER_LINES, order_lines.get_valid_lines(lines)
            ),
            lambda: draft.append(
                tables.STREAMING_QUARANTINE, order_lines.get_rejected_lines(lines)
            ),
        ],
    )
