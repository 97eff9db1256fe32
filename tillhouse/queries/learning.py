"""Data-driven outlier detection and missing value imputation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import price_bounds, segments
from tillhouse.queries.common import (
    current_orders,
    current_views,
    prior_orders,
    publish_and_read_back,
)
from tillhouse.warehouse import tables

logger = logging.getLogger(__name__)


def learned_price_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find current order lines priced outside per-product bounds from the prior snapshot."""
    computed_bounds = price_bounds.compute_price_bounds(
        prior_orders(spark, folder).staged
    )
    bounds = publish_and_read_back(tables.PRICE_BOUNDS, computed_bounds)
    orders = current_orders(spark, folder)
    return price_bounds.find_price_outliers(orders.staged, bounds, orders.hot)


def suggest_missing_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Predict segments for unlabelled buyers, and for labelled buyers as validation."""
    views = current_views(spark, folder)
    predictions = segments.suggest_segments(views.fact_lines, views.customers)
    suggestions = publish_and_read_back(tables.SEGMENT_SUGGESTIONS, predictions)
    logger.info(
        "Accuracy on held-out customers: %s",
        segments.compute_holdout_accuracy(suggestions),
    )
    return suggestions
