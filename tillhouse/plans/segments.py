"""Segment prediction for unlabelled customers, based on the purchases of labelled customers.

The features are a customer's most used channel and the size class of their typical quantity. The
model estimates each segment's probability from its frequency among customers with the same
features, smoothed towards the channel estimate, which is in turn smoothed towards the global one.
Because the model is count-based, a customer's own label can be subtracted before scoring, so the
reported accuracy is that of leave-one-out cross-validation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.sql import literal, literals
from tillhouse.model import CHANNELS, SEGMENTS
from tillhouse.runtime.scratch import materialize


def compute_purchase_features(fact_lines: DataFrame) -> DataFrame:
    """Compute ``main_channel`` and ``size_class`` (log2 quantity bucket) for each buyer."""
    channels = sorted(CHANNELS)
    channel_counts = ", ".join(
        f"count_if(channel = {literal(channel)})" for channel in channels
    )
    features = fact_lines.groupBy("customer_id").agg(
        expr(f"array({channel_counts}) AS uses"),
        expr("floor(avg(floor(log2(abs(quantity))))) AS size_class"),
    )
    main_channel = (
        f"elt(int(array_position(uses, array_max(uses))), {literals(channels)})"
    )
    return features.selectExpr(
        "customer_id", f"{main_channel} AS main_channel", "size_class"
    )


def suggest_segments(
    fact_lines: DataFrame, customers: DataFrame, smoothing: int = 50
) -> DataFrame:
    """Predict a ``suggested_segment`` for each buyer whose segment is known or was imputed.

    ``smoothing`` is the pseudo-count, in customers, given to the coarser estimate at each level.
    """
    label_sql = f"if(segment IN ({literals(SEGMENTS)}), segment, NULL) AS known_segment"
    eligible = customers.selectExpr("customer_id", "segment_imputed", label_sql).filter(
        "segment_imputed OR known_segment IS NOT NULL"
    )
    features = materialize(
        compute_purchase_features(fact_lines).join(eligible, "customer_id")
    )

    def build_segment_counts(segment: str) -> str:
        count_sql = f"count_if(known_segment = {literal(segment)})"
        return f"""struct(
            {literal(segment)} AS segment,
            {count_sql} AS in_habit,
            sum({count_sql}) OVER (PARTITION BY main_channel) AS in_channel,
            sum({count_sql}) OVER () AS overall)"""

    # Small enough to broadcast: at most 4 channels x the 41 size classes the quantity type allows.
    model = features.groupBy("main_channel", "size_class").agg(
        expr(f"array({', '.join(map(build_segment_counts, SEGMENTS))}) AS counts")
    )

    prob = "0"
    for level in ("overall", "in_channel", "in_habit"):
        n_segment = f"c.{level} - int(c.segment <=> known_segment)"
        n_total = f"aggregate(counts, 0L, (n, d) -> n + d.{level}) - int(known_segment IS NOT NULL)"
        prob = f"({n_segment} + {smoothing} * {prob}) / ({n_total} + {smoothing})"
    argmax = f"array_max(transform(counts, c -> struct({prob} AS share, c.segment AS segment)))"
    return (
        features.join(broadcast(model), ["main_channel", "size_class"])
        .withColumn("best", expr(argmax))
        .selectExpr(
            "customer_id",
            "known_segment",
            "if(best.share > 0, best.segment, NULL) AS suggested_segment",
        )
    )


def compute_holdout_accuracy(suggestions: DataFrame) -> float | None:
    """Return the fraction of labelled customers predicted correctly, or None without any labels."""
    labelled = suggestions.filter("known_segment IS NOT NULL")
    return labelled.selectExpr("avg(int(suggested_segment <=> known_segment))").first()[
        0
    ]
