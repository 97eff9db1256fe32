"""Streaming upserts of customer records into the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import Batch
from tillhouse.plans.landing import build_raw_customers
from tillhouse.plans.masters import (
    VALID_CUSTOMER_CONDITION,
    customer_rank,
    customer_records,
)
from tillhouse.runtime.parallel import run_concurrently
from tillhouse.streaming.batches import publish_batches
from tillhouse.warehouse.merge import delete_matching, upsert
from tillhouse.warehouse.store import Draft, Warehouse
from tillhouse.warehouse.tables import (
    CLEAN_CUSTOMERS,
    DIM_CUSTOMER,
    FACT,
    STREAMING_CUSTOMER_SURVIVORS,
)
from tillhouse.warehouse.upgrade import upgrade_tables

_BUCKETS = DIM_CUSTOMER.partition.values_present
_INVALID_CUSTOMER_CONDITION = f"NOT ({VALID_CUSTOMER_CONDITION})"


def upsert_customers(customer_rows: DataFrame, warehouse: Warehouse) -> StreamingQuery:
    """Upsert each customer's highest-ranked record into the dimension, regardless of arrival order.

    The streaming state keeps the surviving record for every ID, even if it has no name. A survivor
    without a name deletes the dimension row and its fact rows, and prevents lower-ranked records
    from restoring it. Rows written by a batch load are ranked too, and win ties because they were
    stored first. The staged customers table, if it exists, is kept in sync with the dimension.

    A micro-batch reads and rewrites only the buckets containing its customers, and reads the fact
    table only if it deletes a dimension row.
    """
    records = customer_records(build_raw_customers(customer_rows)).filter(
        "customer_id IS NOT NULL"
    )
    best_record = max_by(struct(*CLEAN_CUSTOMERS.compared), "merit").alias("best")
    survivors = (
        records.groupBy("customer_id").agg(best_record).select("customer_id", "best.*")
    )
    return publish_batches(
        survivors, warehouse, "upsert_customers", _merge_customer_batch
    )


def _merge_customer_batch(draft: Draft, best_streamed: DataFrame) -> None:
    upgrade_tables(draft)
    ranked = best_streamed.withColumn("rank", customer_rank())
    survivors = Batch.hold(ranked, draft.spark, partitions=_BUCKETS)
    if draft.row_count(DIM_CUSTOMER):
        survivors = Batch.hold(
            _filter_outranking_stored(draft, survivors), partitions=_BUCKETS
        )
    writes = [
        lambda: upsert(
            draft, DIM_CUSTOMER, survivors, delete_where=_INVALID_CUSTOMER_CONDITION
        ),
        lambda: draft.append(STREAMING_CUSTOMER_SURVIVORS, survivors.rows),
    ]
    if CLEAN_CUSTOMERS.name in draft.tables:
        writes.append(
            lambda: upsert(
                draft,
                CLEAN_CUSTOMERS,
                survivors,
                delete_where=_INVALID_CUSTOMER_CONDITION,
            )
        )
    changes, *_ = run_concurrently(draft.spark, writes)
    if changes.deleted:
        deletes = Batch(
            survivors.rows.filter(_INVALID_CUSTOMER_CONDITION), survivors.count, {}
        )
        delete_matching(draft, FACT, deletes, ["customer_id"])


def _filter_outranking_stored(draft: Draft, incoming: Batch) -> DataFrame:
    """Drop incoming records that do not outrank the customer's batch-loaded dimension row.

    Ties with rows written by the stream itself are already resolved by the streaming state.
    """
    dim_customers, stream_survivors = (
        incoming.near(
            draft.read(table, incoming.tallies["partitions"]), ["customer_id"]
        )
        for table in (DIM_CUSTOMER, STREAMING_CUSTOMER_SURVIVORS)
    )
    loaded_ranks = (
        dim_customers.select("customer_id", customer_rank().alias("rank"))
        .join(stream_survivors, ["customer_id", "rank"], "left_anti")
        .withColumnRenamed("rank", "loaded_rank")
    )
    joined = incoming.rows.join(loaded_ranks, "customer_id", "left")
    return joined.filter("loaded_rank IS NULL OR rank > loaded_rank").drop(
        "loaded_rank"
    )
