"""Star schema transformations for the channel and date dimensions and the order-line fact table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    day,
    lit,
    month,
    pmod,
    quarter,
    struct,
    translate,
    when,
    xxhash64,
    year,
)

from tillhouse.functions.dates import date_key, day_name, month_name
from tillhouse.functions.money import line_total
from tillhouse.functions.sql import literal
from tillhouse.functions.text import title_case
from tillhouse.model import BUSINESS_EVENT_KEY, CHANNELS, WEB
from tillhouse.operators.fingerprints import find_changed_key_hashes
from tillhouse.operators.joins import (
    Batch,
    Sieve,
    lookup_join,
    replicate_lookup_per_task,
)
from tillhouse.operators.selection import (
    first_per_colocated_group,
    first_per_group,
    union_all,
)
from tillhouse.operators.skew import HotKeys

# Ascending sort order for deduplicating a business event: web first, then lowest source position.
SOURCE_PRECEDENCE = (f"source_system_code != '{WEB}'", "source_position")
# Sized so a task can sort its lines and hold their dimension rows in about 150 MB.
LINES_PER_TASK = 250_000


def channel_name(code: str) -> Column:
    """Return a channel's display name. An unknown code such as ``b2b_portal`` is title-cased."""
    cases = " ".join(
        f"WHEN {literal(c)} THEN {literal(name)}" for c, name in CHANNELS.items()
    )
    return coalesce(
        F.expr(f"CASE {code} {cases} END"), title_case(translate(code, "_", " "))
    )


def build_channel_members(lines: DataFrame) -> DataFrame:
    """Return the distinct channels in ``lines`` with their display names."""
    codes = lines.selectExpr("channel AS channel_code").distinct().dropna()
    return codes.withColumn("channel_name", channel_name("channel_code"))


def build_date_members(lines: DataFrame) -> DataFrame:
    """Return the distinct order dates in ``lines`` with their calendar attributes."""
    dates = lines.selectExpr("date(order_date) AS full_date").distinct()
    return dates.withColumns(
        {
            "date_key": date_key("full_date"),
            "year": year("full_date"),
            "quarter": quarter("full_date"),
            "month": month("full_date"),
            "month_text": month_name("month(full_date)"),
            "day": day("full_date"),
            "day_text": day_name("full_date"),
            "is_weekend": F.expr("weekday(full_date) >= 5"),
        }
    )


def one_per_event(lines: DataFrame, salt: Sequence[str] = ()) -> DataFrame:
    """Keep one line per business event by source precedence. This also removes exact duplicates.

    ``salt`` lists extra partition columns, which must be functionally dependent on the event key.
    """
    return first_per_group(
        lines,
        [*BUSINESS_EVENT_KEY, *salt],
        [F.expr(term) for term in SOURCE_PRECEDENCE],
    )


def join_dimensions(
    lines: DataFrame, customers: DataFrame, products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Inner join lines to the customer and product dimensions and add the line totals.

    ``customers`` and ``products`` must have one row per id; ``products`` provides ``unit_cost``.
    """
    with_customer = lookup_join(
        lines, customers, ["customer_id"], hot_keys, ["source_position"]
    )
    return add_line_totals(
        lookup_join(with_customer, products, ["sku"], hot_keys, ["source_position"])
    )


def deduplicate_and_join(
    lines: DataFrame, customers: DataFrame, products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join as in :func:`join_dimensions`, reusing the customer shuffle to deduplicate events."""
    lines = _pre_deduplicate_if_skewed(lines, hot_keys)
    deduped = lookup_join(
        lines,
        customers,
        ["customer_id"],
        hot_keys,
        BUSINESS_EVENT_KEY,
        then=one_per_event,
    )
    return add_line_totals(
        lookup_join(deduped, products, ["sku"], hot_keys, ["source_position"])
    )


def deduplicate_and_join_by_month(
    lines: DataFrame, customers: DataFrame, products: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the :func:`deduplicate_and_join` result clustered by month, shuffling lines once.

    Lines are range-partitioned by month into equal-sized partitions, so a large month spans several
    and small months share one. Dimension rows are replicated to the partitions that need them.
    ``lines`` is scanned several times and should be materialized.
    """
    # Keep the join key non-nullable, or the join below would evaluate it again for a null check.
    with_month = lines.withColumn(
        "_month", F.expr("coalesce(unix_date(trunc(order_date, 'MM')), 0)")
    )
    month_sizes = with_month.groupBy("_month").agg(F.expr("count(*) AS _size"))
    months = Batch.hold(
        month_sizes.selectExpr(
            "*", "sum(_size) OVER (ORDER BY _month) - _size AS _start"
        ),
        lines="coalesce(sum(_size), 0)",
    )
    num_lines = months.tallies["lines"]
    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(cores, math.ceil(num_lines / LINES_PER_TASK))

    key_hash = xxhash64("customer_id")
    if "customer_id" in hot_keys:
        key_hash = when(
            hot_keys.test("customer_id"), xxhash64(*BUSINESS_EVENT_KEY)
        ).otherwise(key_hash)
    offset = col("_start") + pmod(key_hash, col("_size"))
    with_task = with_month.join(broadcast(months.rows), "_month").select(
        *lines.columns,
        (offset / (num_lines // num_tasks + 1)).cast("int").alias("_task"),
    )
    partitioned = _pre_deduplicate_if_skewed(with_task, hot_keys).repartitionById(
        num_tasks, "_task"
    )
    deduped = first_per_colocated_group(
        partitioned, [*BUSINESS_EVENT_KEY, "_task"], [*map(F.expr, SOURCE_PRECEDENCE)]
    )
    for key, members in (("customer_id", customers), ("sku", products)):
        deduped = deduped.join(
            replicate_lookup_per_task(with_task, members, key, "_task", num_tasks),
            ["_task", key],
        )
    return add_line_totals(deduped.drop("_task"))


def build_changed_event_filter(
    fact: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    channels: DataFrame,
) -> Sieve:
    """Build a filter for events whose ``fact`` row may change when staged ``lines`` are loaded.

    Every other event has exactly one line on each side with equal amounts, and its stored row has
    correct totals and up-to-date dimension keys and unit cost.
    """
    derived_cols = ("order_date_key", "total_price", "total_cost")
    recomputed = add_line_totals(fact.withColumn("_stored", struct(*derived_cols)))
    is_consistent = " AND ".join(f"{name} <=> _stored.{name}" for name in derived_cols)
    changed_hashes = find_changed_key_hashes(
        recomputed.withColumn("sound", F.expr(is_consistent)),
        lines.withColumn("sound", lit(True)),
        BUSINESS_EVENT_KEY,
        ["quantity", "is_return", "unit_price", "sound"],
    )

    ref_cols = ("dimension", "id", "key", "cost")
    dimensions = {
        "1, customer_id, customer_key, NULL": customers,
        "2, sku, product_key, unit_cost": products,
        "3, channel, channel_key, NULL": channels,
    }

    def unpivot_refs(*row_exprs: str) -> Column:
        return F.expr(f"stack({len(row_exprs)}, {', '.join(row_exprs)})").alias(
            *ref_cols
        )

    fact_refs = fact.select(
        xxhash64(*BUSINESS_EVENT_KEY).alias("event"), unpivot_refs(*dimensions)
    )
    current_refs = union_all(
        df.select(unpivot_refs(expr)) for expr, df in dimensions.items()
    )
    stale_refs = fact_refs.select(*ref_cols).distinct().exceptAll(current_refs)
    stale_events = Sieve.hold(
        stale_refs.select(xxhash64(*ref_cols).alias("_hash")), ref_cols
    ).near(fact_refs)
    return Sieve.hold(
        changed_hashes.union(stale_events.select("event")), BUSINESS_EVENT_KEY
    )


def add_line_totals(lines: DataFrame) -> DataFrame:
    """Add the date key and the signed price and cost totals to each line."""
    return lines.withColumns(
        {
            "order_date_key": date_key("order_date"),
            "total_price": line_total("quantity", "unit_price"),
            "total_cost": line_total("quantity", "unit_cost"),
        }
    )


def _pre_deduplicate_if_skewed(lines: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate hot orders early, since all duplicates of an event are shuffled to one task."""
    if "order_id" not in hot_keys:
        return lines
    is_hot = hot_keys.test("order_id")
    return lines.filter(~is_hot).unionByName(one_per_event(lines.filter(is_hot)))
