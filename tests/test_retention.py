"""Purging old rows: outcomes against SQL, and nothing left that refers to a deleted row."""

import pytest

from shelfwise.operators.integrity import orphans
from shelfwise.operators.retention import PURGE_OLD_ROWS_SQL, purge_old_rows
from shelfwise.plans import suites
from shelfwise.sources.tables import load_store
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_purge_matches_sql(spark, request, which):
    path = request.getfixturevalue(which)
    assert_same(suites.purge_old_rows(spark, path), duck(path), PURGE_OLD_ROWS_SQL)


def test_no_row_is_lost_and_none_refers_to_a_deleted_one(spark, sf001):
    store = load_store(spark, sf001)
    result = purge_old_rows(store, "2024-01-01", "2024-01-01", "2020-01-01")
    for name in ("customer_orders", "order_items", "customers", "customer_addresses", "shopping_cart_items", "book_authors"):
        assert result[name].count() + result[f"deleted_{name}"].count() == store[name].count()
    left = store.replace(**{n: t for n, t in result.items() if n in store})
    for child, column, parent, key in (("order_items", "order_id", "customer_orders", "order_id"),
                                       ("customer_orders", "customer_id", "customers", "customer_id"),
                                       ("book_authors", "author_id", "authors", "author_id")):
        gone = result[f"deleted_{parent}"].select(key).withColumnRenamed(key, column)
        assert not orphans(left, child, column, parent, key).join(gone, column, "left_semi").count()


def test_orders_are_not_searched_again_for_each_table(spark, sf001):
    result = purge_old_rows(load_store(spark, sf001), "2024-01-01", "2024-01-01", "2020-01-01")
    for name in ("customers", "customer_addresses", "deleted_payment_methods"):
        assert not any("customer_orders.parquet" in f for f in result[name].inputFiles())
