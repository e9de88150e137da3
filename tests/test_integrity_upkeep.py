"""Integrity checks and catalog/customer upkeep against brute force and SQL."""

import collections

import pytest

from shelfwise.functions.text import _fold_text
from shelfwise.operators import books_admin, customers, integrity
from shelfwise.plans import jobs
from tests import serial_models as model
from tests.oracle import assert_same, duck

SQL_CASES = {
    "check_foreign_keys": (jobs.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "reconcile_order_totals": (jobs.reconcile_order_totals, integrity.RECONCILE_ORDER_TOTALS_SQL),
    "cascade_delete": (jobs.cascade_delete, integrity.CASCADE_DELETE_SQL),
    "normalize_card_numbers": (jobs.normalize_card_numbers, customers.NORMALIZE_CARD_NUMBERS_SQL),
    "delete_books": (jobs.delete_books, books_admin.DELETE_BOOKS_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    path = request.getfixturevalue(which)
    job, sql = SQL_CASES[name]
    assert_same(job(spark, path), duck(path), sql)


def _first(table):
    return next(iter(table[0])) if table else None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_check_domains_brute_force(spark, request, which):
    path = request.getfixturevalue(which)
    length = {"books": {"isbn": 13, "title": 300, "image_url": 255}, "authors": {"author_name": 200},
              "publishers": {"publisher_name": 200, "telephone": 20},
              "customers": {"username": 50, "first_name": 100, "last_name": 100, "email": 150},
              "customer_addresses": {"address_line1": 200, "address_line2": 200, "city": 100, "state": 100,
                                     "country": 100, "postal_code": 20},
              "payment_methods": {"card_number": 16, "card_holder_name": 200}}
    ranges = {"books": {"publication_year": lambda v: 1000 <= v <= 2100, "selling_price": lambda v: v > 0,
                        "quantity_in_stock": lambda v: v >= 0, "minimum_threshold": lambda v: v >= 0},
              "customer_orders": {"total_amount": lambda v: v >= 0},
              "order_items": {"quantity": lambda v: v > 0, "unit_price": lambda v: v >= 0,
                              "subtotal": lambda v: v >= 0},
              "publisher_orders": {"quantity_ordered": lambda v: v > 0},
              "shopping_cart_items": {"quantity": lambda v: v > 0}}
    enums = {"books": {"category": {"Science", "Art", "Religion", "History", "Geography"}},
             "customer_addresses": {"address_type": {"Home", "Work", "Billing", "Shipping"}},
             "customer_orders": {"order_status": {"Completed", "Cancelled", "Refunded"}},
             "payment_methods": {"card_type": {"Visa", "MasterCard", "AmEx", "Other"}},
             "publisher_orders": {"order_status": {"Pending", "Confirmed", "Cancelled"}}}
    want = collections.Counter()
    for t in ("books", "authors", "publishers", "customers", "customer_addresses", "payment_methods",
              "customer_orders", "order_items", "publisher_orders", "shopping_cart_items"):
        for row in model.table(path, t):
            key = str(next(iter(row.values())))
            for c, n in length.get(t, {}).items():
                if row[c] is not None and len(row[c]) > n:
                    want[(t, key, c, "length")] += 1
            for c, ok in ranges.get(t, {}).items():
                if row[c] is not None and not ok(row[c]):
                    want[(t, key, c, "range")] += 1
            for c, vals in enums.get(t, {}).items():
                if row[c] is not None and row[c] not in vals:
                    want[(t, key, c, "enum")] += 1
    got = collections.Counter(tuple(r) for r in jobs.check_domains(spark, path).collect())
    assert got == want


def _shop_fold(s):
    return _fold_text(s.rstrip(" "))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_check_unique_brute_force(spark, request, which):
    path = request.getfixturevalue(which)
    keys = {"publishers": [("publisher_id",), ("publisher_name",)], "authors": [("author_id",), ("author_name",)],
            "books": [("isbn",)], "book_authors": [("isbn", "author_id")],
            "customers": [("customer_id",), ("username",), ("email",)], "customer_addresses": [("address_id",)],
            "payment_methods": [("payment_id",)], "customer_orders": [("order_id",)],
            "order_items": [("order_item_id",)], "publisher_orders": [("order_id",)],
            "shopping_cart_items": [("cart_item_id",), ("cart_id", "isbn")]}
    want = set()
    for t, ks in keys.items():
        rows = model.table(path, t)
        for cols in ks:
            groups = collections.defaultdict(list)
            for r in rows:
                vals = [r[c] for c in cols]
                if any(v is None for v in vals):
                    continue
                groups[tuple(_shop_fold(v) if isinstance(v, str) else v for v in vals)].append(tuple(vals))
            for members in groups.values():
                if len(members) > 1:
                    want.add((t, ",".join(cols), "|".join(str(v) for v in min(members)), len(members)))
    got = {tuple(r) for r in jobs.check_unique(spark, path).collect()}
    assert got == want


def _ws_fold(s):
    return _fold_text(s.strip(" \t\n\r\x0b\x0c"))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_resolve_and_link_authors(spark, request, which):
    path = request.getfixturevalue(which)
    authors = [a for a in model.table(path, "authors") if a["author_name"] and a["author_name"].strip(" \t\n\r\x0b\x0c")]
    canon = {}
    for a in authors:
        k = _ws_fold(a["author_name"])
        canon[k] = min(canon.get(k, a["author_id"]), a["author_id"])
    want = {a["author_id"]: canon[_ws_fold(a["author_name"])] for a in authors}
    got = {r.author_id: r.canonical_author_id for r in jobs.resolve_authors(spark, path).collect()}
    assert got == want
    links = {(l["isbn"], want[l["author_id"]]) for l in model.table(path, "book_authors") if l["author_id"] in want}
    assert {tuple(r) for r in jobs.link_authors(spark, path).collect()} == links


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dedupe_customers(spark, request, which):
    path = request.getfixturevalue(which)
    rows = sorted(model.table(path, "customers"), key=lambda r: r["customer_id"])
    first_u, first_e, want = {}, {}, {}
    for r in rows:
        u, e = _ws_fold(r["username"]), _ws_fold(r["email"])
        hits = []
        field = None
        if u in first_u:
            hits.append(first_u[u])
            field = "username"
        if e in first_e:
            hits.append(first_e[e])
            field = field or "email"
        if hits:
            want[r["customer_id"]] = (min(hits), field)
        first_u.setdefault(u, r["customer_id"])
        first_e.setdefault(e, r["customer_id"])
    got = {r.customer_id: (r.first_customer_id, r.field) for r in jobs.dedupe_customers(spark, path).collect()}
    assert got == want
