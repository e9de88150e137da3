"""Golden results on the shop's seed data: six books, three customers, seven
Completed orders, four Confirmed restocks and two cart lines. Customer
names, emails and card numbers are made up for the test."""

import datetime as dt

import pytest

from shelfwise.operators import books_admin, carts, catalog, integrity, orders, reports
from tests.build import D, book, customer, line, order, store

A, B, C, Dd, E, F_ = ("9780132350884", "9780134685991", "9780307474278", "9780345539434", "9780393319293",
                      "9780553380163")
TITLES = {A: ("Clean Code", "Science", "49.99", 45), B: ("Effective Java", "Science", "54.99", 68),
          C: ("The Da Vinci Code", "Religion", "14.99", 59), Dd: ("The Demon-Haunted World", "Science", "16.99", 49),
          E: ("Sapiens", "History", "24.99", 39), F_: ("A Brief History of Time", "Science", "18.99", 50)}
AUTHORS = {A: (1, "Robert C. Martin"), B: (2, "Joshua Bloch"), C: (3, "Dan Brown"), Dd: (5, "Carl Sagan"),
           E: (6, "Yuval Noah Harari"), F_: (7, "Stephen Hawking")}
PRICE = {i: D(v[2]) for i, v in TITLES.items()}
AS_OF = "2025-12-27"


@pytest.fixture(scope="module")
def seed(spark):
    t = dt.datetime
    when = {1: t(2025, 12, 21, 19, 9, 39), 2: t(2025, 12, 23, 19, 9, 39), 3: t(2025, 12, 25, 19, 9, 39),
            4: t(2025, 12, 26, 19, 9, 39), 5: t(2025, 12, 26, 19, 10, 36), 6: t(2025, 12, 26, 19, 34, 25),
            7: t(2025, 12, 26, 21, 1, 31)}
    heads = {1: (1, "104.98"), 2: (2, "24.99"), 3: (1, "67.98"), 4: (3, "49.99"), 5: (1, "104.98"),
             6: (1, "49.99"), 7: (1, "49.99")}
    bought = {1: [A, B], 2: [E], 3: [F_, Dd, C], 4: [A], 5: [A, B], 6: [A], 7: [A]}
    lines, n = [], 0
    for oid, isbns in bought.items():
        for isbn in isbns:
            n += 1
            qty = 2 if isbn == F_ else 1
            lines.append(line(n, oid, isbn, qty, str(PRICE[isbn]), str(PRICE[isbn] * qty)))
    cards = [(1, 1, False, t(2025, 1, 1)), (2, 1, True, t(2025, 2, 1)), (3, 2, True, t(2025, 1, 1)),
             (4, 3, True, t(2025, 1, 1))]
    addresses = [(1, 1, True), (2, 1, False), (3, 2, True), (4, 3, True)]
    restocks = [(1, A, 50, None), (2, B, 40, t(2025, 12, 20)), (3, Dd, 30, t(2025, 12, 19)), (4, F_, 50, t(2025, 12, 22))]
    return store(
        spark,
        publishers=[{"publisher_id": p, "publisher_name": f"Publisher {p}", "address": "Cairo", "telephone": "0",
                     "created_at": t(2025, 1, 1)} for p in (1, 2, 3, 4)],
        books=[book(i, stock=v[3], price=v[2], title=v[0], category=v[1], publisher_id=k % 4 + 1)
               for k, (i, v) in enumerate(TITLES.items())],
        authors=[{"author_id": a, "author_name": name, "created_at": t(2025, 1, 1)} for a, name in AUTHORS.values()]
        + [{"author_id": a, "author_name": f"Writer {a}", "created_at": t(2025, 1, 1)} for a in (4, 8, 9)],
        book_authors=[{"isbn": i, "author_id": a} for i, (a, _) in AUTHORS.items()],
        customers=[customer(1), customer(2), customer(3)],
        customer_addresses=[{"address_id": a, "customer_id": c, "address_line1": "Street", "city": "Cairo",
                             "country": "Egypt", "address_type": "Home", "is_default": d} for a, c, d in addresses],
        payment_methods=[{"payment_id": p, "customer_id": c, "card_number": f"4000000000000{p:03d}",
                          "card_holder_name": "Holder", "expiry_date": dt.date(2028, 1, 28), "card_type": "Visa",
                          "is_default": d, "created_at": ts} for p, c, d, ts in cards],
        customer_orders=[order(o, c, when[o], total, payment_id={1: 2, 2: 3, 3: 4}[c],
                               address_id={1: 1, 2: 3, 3: 4}[c]) for o, (c, total) in heads.items()],
        order_items=lines,
        publisher_orders=[{"order_id": o, "isbn": i, "quantity_ordered": q, "order_date": t(2025, 12, 1),
                           "order_status": "Confirmed", "confirmed_date": cd} for o, i, q, cd in restocks],
        shopping_cart_items=[{"cart_item_id": 1, "cart_id": 2, "isbn": A, "quantity": 1, "added_at": t(2025, 12, 26)},
                             {"cart_item_id": 2, "cart_id": 3, "isbn": E, "quantity": 2, "added_at": t(2025, 12, 26)}],
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_reports(seed):
    got = rows(reports.sales_previous_month(seed, AS_OF))
    assert [(d.isoformat()[5:], n, s) for d, n, s in got] == [
        ("12-26", 4, D("254.95")), ("12-25", 1, D("69.96")), ("12-23", 1, D("24.99")), ("12-21", 1, D("104.98"))]
    assert [(r[0], r[2], r[3]) for r in rows(reports.sales_for_date(seed, "2025-12-26"))] == [
        (A, 4, D("199.96")), (B, 1, D("54.99"))]
    assert [(r[0], r[3], r[4]) for r in rows(reports.top_customers(seed, AS_OF))] == [
        (1, 5, D("377.92")), (3, 1, D("49.99")), (2, 1, D("24.99"))]
    want = [(A, 5, D("249.95")), (B, 2, D("109.98")), (F_, 2, D("37.98")), (C, 1, D("14.99")), (Dd, 1, D("16.99")),
            (E, 1, D("24.99"))]
    for fanout in (False, True):
        got = rows(reports.top_selling_books(seed, AS_OF, author_fanout=fanout))
        assert [(r[0], r[3], r[4]) for r in got] == want
    assert {r[0]: (r[2], r[3]) for r in rows(reports.book_order_count(seed))} == {
        A: (1, 50), B: (1, 40), C: (0, None), Dd: (1, 30), E: (0, None), F_: (1, 50)}
    assert sorted(rows(reports.report_total(seed, AS_OF, "2025-12-26"))) == [
        ("sales_for_date", D("254.95")), ("sales_previous_month", D("454.88"))]
    assert rows(reports.dashboard_kpis(seed, AS_OF)) == [(6, 3, 7, D("452.90"), 0, 0, 0)]
    assert rows(reports.dashboard_kpis(seed, "2025-12-26"))[0][4] == 4


def test_catalog_queries(seed):
    assert [r[0] for r in rows(catalog.search_books(seed, search="code"))] == [A, C]
    assert [r[0] for r in rows(catalog.search_books(seed, category="Science"))] == [F_, A, B, Dd]
    assert [r[0] for r in rows(catalog.search_books(seed, author="sagan"))] == [Dd]
    assert catalog.low_stock_books(seed).count() == 0 and catalog.low_stock_alert(seed).count() == 0


def test_order_views(seed):
    assert orders.order_history(seed).count() == 11
    assert [r[0] for r in rows(orders.recent_orders(seed))] == [7, 6, 5, 4, 3]
    assert [(r.order_id, r.item_count) for r in orders.order_summaries(seed).collect()] == [
        (7, 1), (6, 1), (5, 2), (4, 1), (3, 3), (2, 1), (1, 2)]
    assert orders.pending_restocks(seed).count() == 0
    assert [r.order_id for r in orders.confirmed_restocks(seed).collect()] == [4, 2, 3, 1]
    opts = orders.checkout_options(seed, customer_id=1).orderBy("kind", "rank").collect()
    assert [(r.kind, r.id) for r in opts] == [("address", 1), ("address", 2), ("card", 2), ("card", 1)]


def test_carts_deletes_and_checks(seed):
    totals = {r.cart_id: (r.cart_count, r.cart_total) for r in carts.cart_totals(seed).collect()}
    assert totals == {1: (0, D("0.00")), 2: (1, D("49.99")), 3: (2, D("49.98"))}
    out = books_admin.delete_books(seed, seed.books.select("isbn"))["outcome"]
    got = {r.isbn: (r.outcome, r.order_lines) for r in out.collect()}
    assert all(o == "refused" for o, _ in got.values()) and got[A] == ("refused", 5)
    assert integrity.check_domains(seed).count() == 0
    assert integrity.check_unique(seed).count() == 0
    assert integrity.check_foreign_keys(seed).count() == 0
    assert rows(integrity.reconcile_order_totals(seed)) == [(3, D("67.98"), D("69.96"), D("-1.98"))]
