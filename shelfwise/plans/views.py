"""SQL access: the shop's views and report tables as Spark temporary views.

After ``register_views(spark, store)``, SQL users can query the catalog,
low-stock and order-history views by name, alongside the tables
registered by :func:`shelfwise.sources.tables.load_tables`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.operators import catalog, orders
from shelfwise.sources.tables import Store

VIEWS = {
    "books_full_details": catalog.book_details,
    "low_stock_books": catalog.low_stock_books,
    "customer_order_history": orders.order_history,
}


def register_views(spark: SparkSession, store: Store) -> list[str]:
    """Register each view over ``store``; returns the view names."""
    for name, build in VIEWS.items():
        build(store).createOrReplaceTempView(name)
    return sorted(VIEWS)
