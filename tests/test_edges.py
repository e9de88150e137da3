"""Edge cases of the shop's rules on small tables built here."""

import datetime as dt

from shelfwise.operators import (books_admin, carts, catalog, checkout, customers, inventory, orders,
                                 reports)
from tests.build import D, book, customer, event, line, order, store


def test_reorder_fires_on_crossing_only(spark):
    before = spark.createDataFrame([("A", 11, 10), ("B", 10, 10), ("C", 9, 10), ("D", 15, 10)],
                                   "isbn string, quantity_in_stock int, minimum_threshold int")
    after = spark.createDataFrame([("A", 10, 10), ("B", 9, 10), ("C", 8, 10), ("D", 15, 20)],
                                  "isbn string, quantity_in_stock int, minimum_threshold int")
    got = {r.isbn for r in inventory.detect_reorders(before, after, "2025-12-27").collect()}
    assert got == {"B", "D"}  # 10 -> 9 crosses; 9 -> 8 was already low; a raised threshold fires


def test_trigger_chain_sell_then_confirm(spark):
    s = store(spark, books=[book("A", stock=20, threshold=10)],
              customer_orders=[order(1, 1, dt.datetime(2025, 12, 26, 10))],
              order_items=[line(1, 1, "A", 15)],
              publisher_orders=[{"order_id": 1, "isbn": "A", "quantity_ordered": 50,
                                 "order_date": dt.datetime(2025, 12, 1), "order_status": "Pending"}])
    sold = inventory.apply_sales(s, "2025-12-26").collect()
    assert [(r.stock_before, r.sold, r.stock_after) for r in sold] == [(20, 15, 5)]
    reorders = inventory.reorders_after_sales(s, "2025-12-26", "2025-12-27").collect()
    assert [(r.isbn, r.quantity_ordered, r.order_status) for r in reorders] == [("A", 50, "Pending")]
    after_sale = s.replace(books=inventory.apply_stock(s.books, spark.createDataFrame([("A", 5)], "isbn string, new_stock long")))
    received = inventory.receive_restocks(after_sale, inventory.confirm_restocks(after_sale, "2025-12-20", "2025-12-27"))
    assert [(r.stock_before, r.received, r.stock_after) for r in received.collect()] == [(5, 50, 55)]


def test_restock_transitions_add_stock_once(spark):
    s = store(spark, books=[book("A", stock=0)], publisher_orders=[
        {"order_id": 1, "isbn": "A", "quantity_ordered": 50, "order_date": dt.datetime(2025, 1, 1),
         "order_status": "Confirmed", "confirmed_date": dt.datetime(2025, 1, 5)},
        {"order_id": 2, "isbn": "A", "quantity_ordered": 30, "order_date": dt.datetime(2025, 1, 1),
         "order_status": "Cancelled"}])
    confirmed = inventory.confirm_restocks(s, "2025-12-20", "2025-12-27")
    assert {r.order_id: r.stock_added for r in confirmed.collect()} == {1: 0, 2: 0}
    assert inventory.receive_restocks(s, confirmed).count() == 0


def test_negative_stock_is_refused_then_zero_accepted(spark):
    s = store(spark, books=[book("A", stock=5, threshold=3)])
    reqs = spark.createDataFrame([(1, "A", -1), (2, "A", 0)], "seq long, isbn string, new_quantity int")
    out = inventory.set_stock(s, reqs, "2025-12-27")
    got = {r.seq: (r.accepted, r.reorder) for r in out["outcomes"].collect()}
    assert got == {1: (False, False), 2: (True, True)}
    assert [r.quantity_in_stock for r in out["books"].collect()] == [0]


def _sales_store(spark, links):
    return store(
        spark, books=[book("A"), book("B")], authors=[{"author_id": 1, "author_name": "Ann", "created_at": dt.datetime(2020, 1, 1)},
                                                      {"author_id": 2, "author_name": "Bob", "created_at": dt.datetime(2020, 1, 1)}],
        book_authors=links, customer_orders=[order(1, 1, dt.datetime(2025, 12, 1))],
        order_items=[line(1, 1, "A", 3, "10.00"), line(2, 1, "B", 1, "10.00")])


def test_author_fanout_multiplies_only_in_fanout_mode(spark):
    s = _sales_store(spark, [{"isbn": "A", "author_id": 1}, {"isbn": "A", "author_id": 2}])
    true = {r.isbn: (r.copies_sold, r.total_revenue, r.authors) for r in reports.top_selling_books(s, "2025-12-27").collect()}
    fan = {r.isbn: (r.copies_sold, r.total_revenue) for r in
           reports.top_selling_books(s, "2025-12-27", author_fanout=True).collect()}
    assert true["A"] == (3, D("30.00"), "Ann, Bob") and fan["A"] == (6, D("60.00"))
    assert true["B"] == (1, D("10.00"), None) and fan["B"] == (1, D("10.00"))


def test_window_edges_and_statuses(spark):
    s = store(spark, books=[book("A")], customers=[customer(1)], customer_orders=[
        order(1, 1, dt.datetime(2025, 2, 27, 23, 59, 59)), order(2, 1, dt.datetime(2025, 2, 28)),
        order(3, 1, dt.datetime(2025, 4, 2)), order(4, 1, dt.datetime(2025, 3, 5), status="Cancelled"),
        order(5, 1, dt.datetime(2025, 3, 6), status="completed  "), order(6, 1, dt.datetime(2025, 3, 7))],
        order_items=[line(i, i, "A", 1) for i in range(1, 6)])
    days = [r.sale_date for r in reports.sales_previous_month(s, "2025-03-31").collect()]
    assert days == [dt.date(2025, 4, 2), dt.date(2025, 3, 6), dt.date(2025, 2, 28)]
    top = reports.top_customers(s, "2025-03-31", months=1).collect()
    assert top[0].total_orders == 4  # order 6 has no lines but counts by header


def test_given_subtotal_stays(spark):
    s = store(spark, order_items=[line(1, 1, "A", 2, "10.00", subtotal="15.00"), line(2, 1, "A", 2, "10.00")])
    assert {r.order_item_id: r.subtotal for r in inventory.fill_subtotals(s).collect()} == {1: D("15.00"), 2: D("20.00")}


def test_cart_cap_and_update_rules(spark):
    s = store(spark, books=[book("A", stock=5)], cart_events=[
        event(1, 1, "add", "A", 3), event(2, 1, "add", "A", 3), event(3, 1, "add", "A", 6),
        event(4, 2, "add", "A", 2), event(5, 2, "update", "A", 9), event(6, 2, "update", "A", 0),
        event(7, 2, "update", "B", 2), event(8, 3, "ADD ", " A ", None), event(9, 3, "clear"),
        event(10, 3, "add", "", 1), event(11, 3, "add", "A", -1)])
    lines, rejected = carts.apply_cart_log(s, carts.clean_events(s.cart_events))
    assert {(r.customer_id, r.isbn): r.quantity for r in lines.collect()} == {(1, "A"): 5, (2, "A"): 5}
    assert {r.event_id: r.reason for r in rejected.collect()} == {
        3: "insufficient_stock", 6: "bad_quantity", 10: "blank_isbn", 11: "bad_quantity"}


def test_ownership_checks(spark):
    s = store(spark, customer_orders=[order(1, 1, dt.datetime(2025, 1, 1), payment_id=2, address_id=9)],
              payment_methods=[{"payment_id": 2, "customer_id": 2, "card_number": "4111111111111", "card_holder_name": "X",
                                "expiry_date": dt.date(2030, 1, 28), "created_at": dt.datetime(2020, 1, 1)}])
    assert [r.reason for r in checkout.verify_payments(s).collect()] == ["foreign_card"]
    assert [r.reason for r in checkout.resolve_addresses(s).collect()] == ["unknown_address"]


def test_card_lengths_and_expiry(spark):
    def card(pid, number, expiry=dt.date(2026, 5, 3), holder="Jo"):
        return {"payment_id": pid, "customer_id": 1, "card_number": number, "card_holder_name": holder,
                "expiry_date": expiry, "created_at": dt.datetime(2020, 1, 1)}
    s = store(spark, payment_methods=[card(1, "4" * 12), card(2, "4" * 13), card(3, "4444 4444 4444 4444"),
                                      card(4, "4" * 17), card(5, "4" * 16, dt.date(2025, 12, 28)),
                                      card(6, "4" * 16, holder=" \t")])
    got = {r.payment_id: r.reason for r in checkout.ingest_cards(s, "2025-12-27").collect()}
    assert got == {1: "bad_length", 2: None, 3: None, 4: "bad_length", 5: "expired", 6: "no_holder"}


def test_author_reuse_and_duplicate_isbn(spark):
    s = store(spark, books=[book("A")], publishers=[{"publisher_id": 1, "publisher_name": "P", "address": "x",
                                                     "telephone": "1", "created_at": dt.datetime(2020, 1, 1)}],
              authors=[{"author_id": 5, "author_name": "Carl Sagan", "created_at": dt.datetime(2020, 1, 1)}])
    reqs = spark.createDataFrame(
        [(1, "A", "Again", 1, None, None, "Science", None, None, [], [" carl SAGAN "], None, None),
         (2, "B", "Cosmos", 1, 1980, None, "Science", 3, None, [], [" carl SAGAN ", "New One"], "c.png", "image/png"),
         (3, "B", "Cosmos 2", 1, None, None, "Science", None, None, [5], [], None, None),
         (4, "C", "Lonely", 1, None, None, "Science", None, None, [], ["  "], None, None)],
        "seq long, isbn string, title string, publisher_id long, publication_year int, selling_price decimal(10,2), "
        "category string, quantity_in_stock int, minimum_threshold int, existing_authors array<bigint>, "
        "new_authors array<string>, image_name string, image_type string")
    out = books_admin.add_books(s, reqs, "2025-12-27")
    assert {r.seq: r.reason for r in out["outcome"].collect()} == {
        1: "duplicate_isbn", 2: None, 3: "duplicate_isbn", 4: "no_author"}
    links = {(r.isbn, r.author_id) for r in out["book_authors"].collect()}
    assert ("B", 5) in links and len(links) == 2
    new_book = out["books"].where("isbn = 'B'").first()
    assert new_book.image_url.startswith("cosmos_") and new_book.image_url.endswith(".png")
    assert new_book.publication_year == 1980 and new_book.minimum_threshold == 10


def test_delete_unsold_book_removes_dependents(spark):
    s = store(spark, books=[book("A", price=None), book("B", price=None)], order_items=[line(1, 1, "B", 1)],
              shopping_cart_items=[{"cart_item_id": 1, "cart_id": 1, "isbn": "A", "quantity": 1, "added_at": dt.datetime(2025, 1, 1)}],
              publisher_orders=[{"order_id": 1, "isbn": "A", "quantity_ordered": 5, "order_date": dt.datetime(2025, 1, 1)}],
              book_authors=[{"isbn": "A", "author_id": 1}],
              authors=[{"author_id": 1, "author_name": "Ann", "created_at": dt.datetime(2020, 1, 1)}])
    out = books_admin.delete_books(s, s.books.select("isbn"))
    got = {r.isbn: tuple(r)[1:] for r in out["outcome"].collect()}
    assert got == {"A": (0, "deleted", 1, 1, 1), "B": (1, "refused", 0, 0, 0)}
    assert out["book_authors"].count() == 0 and out["books"].count() == 1


def test_foreign_default_leaves_none(spark):
    addr = [{"address_id": 1, "customer_id": 1, "address_line1": "a", "city": "c", "is_default": True},
            {"address_id": 2, "customer_id": 2, "address_line1": "b", "city": "c", "is_default": True}]
    s = store(spark, customer_addresses=addr)
    reqs = spark.createDataFrame([(1, 1, 2)], "seq long, customer_id long, id long")
    out = customers.set_default(s, "address", reqs)["customer_addresses"]
    assert {r.address_id: r.is_default for r in out.collect()} == {1: False, 2: True}


def test_register_claims_are_first_come(spark):
    s = store(spark)
    reqs = spark.createDataFrame(
        [(1, "ann", "A", "B", "ann@x.io"), (2, "ANN", "A", "B", "other@x.io"), (3, "bob", "A", "B", "Ann@X.io"),
         (4, "Bób", "A", "B", "bob@x.io"), (5, "bob ", "A", "B", "bad-email"), (6, "cy", "", "B", "c@x.io"),
         (7, "dé", "A", "B", "d@x.io")],
        "seq long, username string, first_name string, last_name string, email string")
    out = customers.register_customers(s, reqs, "2025-12-27")["outcome"]
    got = {r.seq: r.reason for r in out.collect()}
    assert got == {1: None, 2: "taken", 3: "taken", 4: None, 5: "bad_email", 6: "missing_field", 7: None}


def test_search_ignores_case_accents_and_supports_wildcards(spark):
    s = store(spark, books=[book("1", title="Le Jardin Été", category="History "), book("2", title="Garden 50%"),
                            book("3", title="Gardens", category="history")],
              book_authors=[{"isbn": "1", "author_id": 1}, {"isbn": "3", "author_id": 2}],
              authors=[{"author_id": 1, "author_name": "Zoë Ven", "created_at": dt.datetime(2020, 1, 1)},
                       {"author_id": 2, "author_name": "Ben", "created_at": dt.datetime(2020, 1, 1)}])
    assert [r.isbn for r in catalog.search_books(s, search="ete").collect()] == ["1"]
    assert [r.isbn for r in catalog.search_books(s, search="g_rden%").collect()] == ["2", "3"]
    assert [r.isbn for r in catalog.search_books(s, category=" HISTORY").collect()] == ["3", "1"]
    assert [r.isbn for r in catalog.search_books(s, author="zoe").collect()] == ["1"]
    assert catalog.search_books(s, search="50\\%").count() == 0


def test_profiles_nest_default_first(spark):
    s = store(spark, customers=[customer(1), customer(2)], customer_addresses=[
        {"address_id": 1, "customer_id": 1, "address_line1": "a", "city": "c", "is_default": False},
        {"address_id": 2, "customer_id": 1, "address_line1": "b", "city": "c", "is_default": True}],
        payment_methods=[{"payment_id": 7, "customer_id": 1, "card_number": "4111111111111111", "card_holder_name": "X",
                          "expiry_date": dt.date(2030, 1, 28), "created_at": dt.datetime(2020, 1, 1)}],
        shopping_cart_items=[{"cart_item_id": 1, "cart_id": 1, "isbn": "A", "quantity": None, "added_at": dt.datetime(2025, 1, 1)},
                             {"cart_item_id": 2, "cart_id": 1, "isbn": "B", "quantity": 2, "added_at": dt.datetime(2025, 1, 1)}])
    rows = {r.customer_id: r for r in orders.customer_profiles(s).collect()}
    assert [a.address_id for a in rows[1].addresses] == [2, 1]
    assert rows[1].payments[0].last4 == "1111" and rows[1].cart_count == 2
    assert rows[2].addresses == [] and rows[2].payments == [] and rows[2].cart_count == 0


def test_cover_fallback(spark):
    s = store(spark, books=[book("A", image_url="a.png"), book("B", image_url="b.png"), book("C")])
    listing = spark.createDataFrame([("a.png",)], "name string")
    got = {r.isbn: r.image for r in catalog.resolve_covers(s, listing).collect()}
    assert got == {"A": "a.png", "B": "default.png", "C": "default.png"}


def test_report_format(spark):
    df = spark.createDataFrame([(D("1234.5"), dt.date(2025, 12, 6), None)], "total_sales decimal(10,2), sale_date date, title string")
    row = reports.format_report(df).first()
    assert tuple(row) == ("$1,234.50", "Dec 06, 2025", "N/A")
    assert reports.format_report(df).columns == ["Total Sales", "Sale Date", "Title"]


def test_append_rows_fills_defaults_and_ids(spark):
    from shelfwise.sources.rows import append_rows

    s = store(spark, customer_addresses=[{"address_id": 7, "customer_id": 1, "address_line1": "a", "city": "c"}])
    new = spark.createDataFrame([(1, 2, "b", "Cairo")], "seq long, customer_id long, address_line1 string, city string")
    out = {r.address_id: r for r in append_rows(s.customer_addresses, "customer_addresses", new, "2025-12-27").collect()}
    assert out[8].country == "Egypt" and out[8].address_type == "Home" and out[8].is_default is False


def test_phone_and_card_masks(spark):
    phones = spark.createDataFrame([(1, "20 (10) 555-12"), (2, "+44 7700"), (3, "")], "phone_id long, phone_number string")
    got = {r.phone_id: r.phone_number for r in customers.normalize_phones(phones).collect()}
    assert got == {1: "+201055512", 2: "+447700", 3: "+"}


def test_phone_delete_and_primary(spark):
    from shelfwise.sources.schemas import PHONE_SCHEMA
    from shelfwise.sources.tables import Store

    phones = spark.createDataFrame([(1, 1, "+20", "Mobile", True), (2, 1, "+21", "Home", False), (3, 2, "+22", "Work", True)],
                                   PHONE_SCHEMA)
    s = Store.of(spark, customer_phones=phones)
    reqs = spark.createDataFrame([(1, 1, 2), (2, 1, 3)], "seq long, customer_id long, id long")
    out = customers.delete_owned(s, "phone", reqs)
    assert {r.id: r.reason for r in out["outcome"].collect()} == {2: None, 3: "not_owned"}
    prim = customers.set_default(s, "phone", reqs.where("seq = 1"))["customer_phones"]
    assert {r.phone_id: r.is_primary for r in prim.collect()} == {1: False, 2: True, 3: True}


def test_stock_overwrites_chain_across_chunks(spark):
    s = store(spark, books=[book("A", stock=15, threshold=10)])
    reqs = spark.createDataFrame([(1, "A", 12), (2, "A", -1), (3, "A", 9), (4, "A", 8), (5, "A", 20), (6, "A", 5)],
                                 "seq long, isbn string, new_quantity int")
    out = inventory.set_stock(s, reqs, "2025-12-27", block=2)
    got = {r.seq: (r.accepted, r.old_quantity, r.reorder) for r in out["outcomes"].collect()}
    assert got == {1: (True, 15, False), 2: (False, None, False), 3: (True, 12, True), 4: (True, 9, False),
                   5: (True, 8, False), 6: (True, 20, True)}
    assert [r.quantity_in_stock for r in out["books"].collect()] == [5]
    assert out["reorders"].count() == 2
