"""Deleting old rows together with the rows that hang on them.

A delete takes along the rows that cascade from it and is refused while
another row still needs what it would delete. Deletes run one table after
the other, each on what the earlier ones left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import saved
from shelfwise.sources.tables import Store

# Key of each table, and the columns of other tables whose rows go with it.
CASCADES = {
    "customer_orders": ("order_id", {"order_items": "order_id"}),
    "customers": ("customer_id", {"customer_addresses": "customer_id", "payment_methods": "customer_id",
                                  "shopping_cart_items": "cart_id"}),
    "authors": ("author_id", {"book_authors": "author_id"}),
    "publishers": ("publisher_id", {}),
}


def _needed(store: Store, table: str) -> DataFrame | None:
    """Ids of rows that orders or books refer to, themselves or through a row that would go with them."""
    if table == "publishers":
        return store.books.select(F.col("publisher_id").alias("id"))
    if table != "customers":
        return None
    orders = store.customer_orders
    cards = store.payment_methods.select("payment_id", F.col("customer_id").alias("id"))
    addresses = store.customer_addresses.select(F.col("address_id").alias("shipping_address_id"), F.col("customer_id").alias("id"))
    return orders.select(F.col("customer_id").alias("id")).union(
        orders.select("payment_id").distinct().join(cards, "payment_id").select("id")).union(
        orders.select("shipping_address_id").distinct().join(addresses, "shipping_address_id").select("id"))


def delete_rows(store: Store, table: str, requests: DataFrame) -> tuple[DataFrame, Store, dict[str, DataFrame]]:
    """Delete the rows of ``table`` whose ``id`` is in ``requests``.

    Returns one row per request (``table_name, id, outcome, removed_rows``,
    the latter counting rows of other tables), the store afterwards and the
    deleted rows of every table.
    """
    key, children = CASCADES[table]
    requests, needed = requests.select("id").distinct(), _needed(store, table)
    # Every table below is compared with these ids, so they are worked out only once.
    gone = saved(requests if needed is None else requests.join(needed, "id", "left_anti"), f"gone-{table}")
    left, deleted, removed = {}, {}, []
    for name, column in {table: key, **children}.items():
        rows, ids = store[name], gone.withColumnRenamed("id", column)
        left[name] = rows.join(ids, column, "left_anti").select(*rows.columns)
        deleted[name] = rows.join(ids, column, "left_semi").select(*rows.columns)
        if name != table:
            removed.append(deleted[name].groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n")))
    outcome = requests.join(gone.withColumn("_gone", F.lit(True)), "id", "left")
    if removed:
        outcome = outcome.join(reduce(DataFrame.union, removed).groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
    else:
        outcome = outcome.withColumn("n", F.lit(0))
    return outcome.select(
        F.lit(table).alias("table_name"), "id", F.when(F.col("_gone"), "deleted").otherwise("refused").alias("outcome"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("removed_rows")), store.replace(**left), deleted


def purge_old_rows(store: Store, orders_before: str, accounts_before: str, catalog_before: str) -> dict[str, DataFrame]:
    """Delete old orders, then accounts, authors and publishers, with everything that hangs on them.

    Returns ``outcome``, the changed tables, and the deleted rows of each as ``deleted_<table>``.
    """
    limits = {"customer_orders": ("order_date", orders_before), "customers": ("created_at", accounts_before),
              "authors": ("created_at", catalog_before), "publishers": ("created_at", catalog_before)}
    outcomes, result = [], {}
    for table, (column, day) in limits.items():
        old = store[table].where(F.col(column) < F.lit(day).cast("date").cast("timestamp_ntz"))
        outcome, store, deleted = delete_rows(store, table, old.select(F.col(CASCADES[table][0]).alias("id")))
        outcomes.append(outcome)
        for name, rows in deleted.items():
            result |= {name: store[name], f"deleted_{name}": rows}
    return {"outcome": reduce(DataFrame.union, outcomes), **result}


PURGE_OLD_ROWS_SQL = """
WITH o AS (SELECT * FROM customer_orders WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00'),
used AS (SELECT customer_id FROM o
         UNION SELECT p.customer_id FROM o JOIN payment_methods p ON p.payment_id = o.payment_id
         UNION SELECT a.customer_id FROM o JOIN customer_addresses a ON a.address_id = o.shipping_address_id),
hang AS (SELECT customer_id AS id FROM customer_addresses UNION ALL SELECT customer_id FROM payment_methods
         UNION ALL SELECT cart_id FROM shopping_cart_items),
n AS (SELECT id, COUNT(*) AS n FROM hang GROUP BY id),
i AS (SELECT order_id AS id, COUNT(*) AS n FROM order_items GROUP BY 1),
l AS (SELECT author_id AS id, COUNT(*) AS n FROM book_authors GROUP BY 1)
SELECT 'customer_orders' AS table_name, order_id AS id, 'deleted' AS outcome, COALESCE(i.n, 0) AS removed_rows
FROM customer_orders LEFT JOIN i ON i.id = order_id WHERE order_date < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL
SELECT 'customers', c.customer_id, CASE WHEN u.customer_id IS NULL THEN 'deleted' ELSE 'refused' END,
       CASE WHEN u.customer_id IS NULL THEN COALESCE(n.n, 0) ELSE 0 END
FROM customers c LEFT JOIN used u ON u.customer_id = c.customer_id LEFT JOIN n ON n.id = c.customer_id
WHERE c.created_at < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL
SELECT 'authors', author_id, 'deleted', COALESCE(l.n, 0)
FROM authors LEFT JOIN l ON l.id = author_id WHERE created_at < TIMESTAMP '2020-01-01 00:00:00'
UNION ALL
SELECT 'publishers', publisher_id, CASE WHEN publisher_id IN (SELECT publisher_id FROM books) THEN 'refused' ELSE 'deleted' END, 0
FROM publishers WHERE created_at < TIMESTAMP '2020-01-01 00:00:00'
"""
