"""Tillhouse: a retail order warehouse on Apache Spark.

It ingests and cleans customer, product and order snapshots, merges them into a star schema,
validates and profiles every table, and serves the queries behind a sales dashboard.
"""

from tillhouse.session import build_session
from tillhouse.sources.delivery import Delivery, read_delivery
from tillhouse.warehouse.store import Warehouse

__all__ = [
    "Delivery",
    "Warehouse",
    "build_session",
    "read_delivery",
]
