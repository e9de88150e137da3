"""Stock rules and checkout against reference SQL and a serial model."""

import decimal

import pytest

from shelfwise.operators import checkout, inventory
from shelfwise.plans import jobs
from tests import serial_models as model
from tests.oracle import assert_same, duck

SQL_CASES = {
    "fill_subtotals": (jobs.fill_subtotals, inventory.FILL_SUBTOTALS_SQL),
    "apply_sales": (jobs.apply_sales, inventory.APPLY_SALES_SQL),
    "guard_stock": (jobs.guard_stock, inventory.GUARD_STOCK_SQL),
    "detect_reorders": (jobs.detect_reorders, inventory.DETECT_REORDERS_SQL),
    "confirm_restocks": (jobs.confirm_restocks, inventory.CONFIRM_RESTOCKS_SQL),
    "cancel_restocks": (jobs.cancel_restocks, inventory.CANCEL_RESTOCKS_SQL),
    "receive_restocks": (jobs.receive_restocks, inventory.RECEIVE_RESTOCKS_SQL),
    "stock_ledger": (jobs.stock_ledger, inventory.STOCK_LEDGER_SQL),
    "stock_ledger_daily": (jobs.stock_ledger_daily, inventory.STOCK_LEDGER_DAILY_SQL),
    "verify_payments": (jobs.verify_payments, checkout.VERIFY_PAYMENTS_SQL),
    "resolve_addresses": (jobs.resolve_addresses, checkout.RESOLVE_ADDRESSES_SQL),
    "ingest_cards": (jobs.ingest_cards, checkout.INGEST_CARDS_SQL),
    "check_stock": (jobs.check_stock, checkout.CHECK_STOCK_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    path = request.getfixturevalue(which)
    job, sql = SQL_CASES[name]
    assert_same(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_place_orders_matches_serial_checkout(spark, request, which):
    path = request.getfixturevalue(which)
    want = model.place_orders(path)
    got = {r.customer_id: (r.status, r.reason, r.total_amount, r.line_count)
           for r in jobs.place_orders(spark, path).collect()}
    assert set(got) == set(want)
    for c, (status, reason, total, n) in want.items():
        g = got[c]
        assert (g[0], g[1], g[3]) == (status, reason, n), c
        assert (g[2] is None) == (total is None) and (total is None or decimal.Decimal(g[2]) == total), c


def test_competing_orders_follow_arrival(spark):
    from shelfwise.operators.checkout import _allocate

    # Stock A 5, B 0; orders (4 A, 1 B), (3 A), (3 A), (2 A): rejected, accepted, rejected, accepted.
    lines = spark.createDataFrame(
        [(1, "A", 4, 5), (1, "B", 1, 0), (2, "A", 3, 5), (3, "A", 3, 5), (4, "A", 2, 5)],
        "seq long, isbn string, quantity int, stock int")
    got = {r.seq: r.accepted for r in _allocate(lines, block=2).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True}


def test_place_orders_deltas_are_consistent(spark, sf001):
    from shelfwise.sources.tables import load_store

    store = load_store(spark, sf001)
    result = checkout.place_orders(store, "2025-12-27")
    accepted = result["outcome"].where("status = 'accepted'")
    assert result["new_orders"].count() == accepted.count()
    buyers = {r.customer_id for r in accepted.collect()}
    left = {r.cart_item_id for r in result["shopping_cart_items"].collect()}
    assert left == {r.cart_item_id for r in store.shopping_cart_items.collect() if r.cart_id not in buyers}
    totals = {r.customer_id: r.total_amount for r in accepted.collect()}
    assert {r.customer_id: r.total_amount for r in result["new_orders"].collect()} == totals
    lines = result["new_order_items"]
    assert lines.select("order_item_id").distinct().count() == lines.count()
    before = {r.isbn: r.quantity_in_stock or 0 for r in store.books.collect()}
    taken = {r.isbn: r.n for r in lines.groupBy("isbn").agg({"quantity": "sum"}).withColumnRenamed(
        "sum(quantity)", "n").collect()}
    after = {r.isbn: r.quantity_in_stock or 0 for r in result["books"].collect()}
    assert after == {i: n - taken.get(i, 0) for i, n in before.items()}
    assert all(after[i] >= 0 for i in taken)
