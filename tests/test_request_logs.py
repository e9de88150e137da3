"""The catalog and account request jobs against models that apply one request at a time."""

import datetime as dt
import random

import pytest

from shelfwise.functions.claims import hold_in_order
from shelfwise.operators.account_requests import apply_account_requests
from shelfwise.operators.catalog_requests import apply_catalog_requests
from shelfwise.plans import suites
from shelfwise.session import output_root
from shelfwise.sources.tables import load_store
from tests import serial_requests
from tests.build import book, rows, store
from tests.conftest import data_root


def plain(df):
    return [r.asDict() for r in df.collect()]


def model_catalog(s, requests):
    sold = {r["isbn"] for r in plain(s.order_items.select("isbn").distinct())}
    return serial_requests.catalog(plain(s.books), plain(s.book_authors), plain(s.authors), plain(s.publishers), sold,
                                   plain(requests))


def model_accounts(s, requests):
    return serial_requests.accounts(plain(s.customers), plain(s.customer_addresses), plain(s.payment_methods),
                                    plain(s.customer_orders), plain(requests))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_requests_match_the_serial_model(spark, folder):
    s = load_store(spark, f"{data_root()}/{folder}")
    got = {r[0]: tuple(r[1:]) for r in apply_catalog_requests(s, s.catalog_requests, "2025-12-27")["summary"].collect()}
    assert got == model_catalog(s, s.catalog_requests)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_requests_match_the_serial_model(spark, folder):
    s = load_store(spark, f"{data_root()}/{folder}")
    got = {r[0]: tuple(r[1:]) for r in apply_account_requests(s, s.account_requests)["summary"].collect()}
    assert got == model_accounts(s, s.account_requests)


def test_a_few_books_with_many_requests(spark):
    """Random made-up requests that add, delete and restock the same three books again and again."""
    rng = random.Random(5)
    start = dt.datetime(2025, 12, 27)
    requests = [{"request_id": i, "requested_at": start + dt.timedelta(seconds=i // 3),
                 "action": rng.choice(["add", "add", "edit", "stock", "delete"]), "isbn": rng.choice(["1", "2 ", "3"]),
                 "title": rng.choice(["A", " B ", ""]), "publisher_id": rng.choice([1, 1, 1, 9]), "category": "Art",
                 "quantity_in_stock": rng.choice([None, -1, 3, 12, 30]), "minimum_threshold": rng.choice([None, 5, 20]),
                 "authors": rng.choice([["Ann"], ["ann ", "Bo", " "], [None], ["ÁNN", "Cy"]])} for i in range(300)]
    s = store(spark, books=[book("1"), book("2", stock=None)], publishers=[{"publisher_id": 1}],
              authors=[{"author_id": 4, "author_name": "Ann"}], book_authors=[{"isbn": "1", "author_id": 4}],
              order_items=[{"order_item_id": 1, "order_id": 1, "isbn": "2"}],
              shopping_cart_items=[{"cart_item_id": 1, "cart_id": 1, "isbn": "1", "quantity": 1}])
    log = rows(spark, "catalog_requests", requests)
    result = apply_catalog_requests(s, log, "2025-12-27", block=16)
    assert {r[0]: tuple(r[1:]) for r in result["summary"].collect()} == model_catalog(s, log)
    assert result["shopping_cart_items"].count() == 0
    names = sorted(r["author_name"] for r in result["authors"].collect())
    assert names == ["Ann", "Bo", "Cy"]
    raised = {r["isbn"]: r["count"] for r in result["publisher_orders"].groupBy("isbn").count().collect()}
    assert raised == {r["isbn"]: r["reorders"] for r in result["summary"].where("reorders > 0").collect()}


@pytest.mark.parametrize("seed", range(3))
def test_keys_change_hands_in_order(spark, seed):
    rng = random.Random(seed)
    held = {owner: rng.choice("abcd") for owner in range(8)}
    requests = [(seq, rng.randrange(10), rng.choice("abcdef")) for seq in range(1, 81)]
    holding, expected = dict(held), {}
    for seq, owner, key in requests:
        expected[seq] = all(k != key or o == owner for o, k in holding.items())
        if expected[seq]:
            holding[owner] = key
    got = hold_in_order(spark.createDataFrame(requests, "seq int, owner long, key string"),
                        spark.createDataFrame(list(held.items()), "owner long, key string"), block=8)
    assert {r["seq"]: r["accepted"] for r in got.collect()} == expected


def test_a_rerun_replaces_the_published_tables(spark, sf001):
    counts = []
    for _ in range(2):
        suites.account_maintenance(spark, sf001)
        folder = f"{output_root(spark)}/account_maintenance/as_of=2025-12-27"
        counts.append([spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("customers", "refused")])
    assert counts[0] == counts[1]
    assert counts[0][0] == load_store(spark, sf001).customers.count()
    suites.catalog_maintenance(spark, sf001)
    changed = load_store(spark, f"{output_root(spark)}/catalog_maintenance/as_of=2025-12-27")
    assert changed.books.count() > 0 and changed.publisher_orders.count() > 0
