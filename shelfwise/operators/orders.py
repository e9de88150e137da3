"""Order, restock and customer views for the admin and customer pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import status_is
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import Store


def customer_name() -> F.Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def order_history(store: Store) -> DataFrame:
    """Every order line with its order, customer, book title and shipping address."""
    customers = store.customers.select(
        "customer_id", customer_name().alias("customer_name"), F.col("email").alias("customer_email"))
    addresses = store.customer_addresses.select(
        F.col("address_id").alias("shipping_address_id"), "address_line1", "city", "country")
    orders = store.customer_orders.join(customers, "customer_id").join(addresses, "shipping_address_id", "left")
    books = store.books.select("isbn", F.col("title").alias("book_title"))
    lines = store.order_items.join(books, "isbn")
    return lines.join(orders, "order_id").select(
        "order_id", "customer_id", "customer_name", "customer_email", "order_date", "total_amount",
        "order_status", "isbn", "book_title", "quantity", "unit_price", "subtotal", "address_line1", "city",
        "country", "order_item_id")


ORDER_HISTORY_SQL = """
SELECT o.order_id, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email AS customer_email,
       o.order_date, o.total_amount, o.order_status, i.isbn, b.title AS book_title, i.quantity, i.unit_price,
       i.subtotal, a.address_line1, a.city, a.country, i.order_item_id
FROM order_items i JOIN customer_orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
JOIN books b ON b.isbn = i.isbn LEFT JOIN customer_addresses a ON a.address_id = o.shipping_address_id
"""


def _newest_orders_with_customer(store: Store, k: int) -> DataFrame:
    """The k newest orders whose customer exists.

    Only the newest orders are matched with customers, ten times as many
    whenever too few of them have one.
    """
    checkpoint_root(store.spark)
    newest_first = [F.desc("order_date"), F.desc("order_id")]
    customers = store.customers.select("customer_id", customer_name().alias("customer_name"), "email")
    looked_at = k
    while True:
        newest = store.customer_orders.orderBy(*newest_first).limit(looked_at).checkpoint()
        found = newest.join(customers, "customer_id").orderBy(*newest_first).limit(k).checkpoint()
        if found.count() == k or newest.count() < looked_at:
            return found
        looked_at *= 10


def recent_orders(store: Store, k: int = 5) -> DataFrame:
    """The k newest orders of any status, with the customer's name."""
    return _newest_orders_with_customer(store, k).select(
        "order_id", "order_date", "total_amount", "order_status", "customer_name"
    ).orderBy(F.desc("order_date"), F.desc("order_id"))


RECENT_ORDERS_SQL = """
SELECT o.order_id, o.order_date, o.total_amount, o.order_status, c.first_name || ' ' || c.last_name AS customer_name
FROM customer_orders o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.order_date DESC, o.order_id DESC LIMIT 5
"""


def order_summaries(store: Store, k: int = 20) -> DataFrame:
    """The k newest orders with customer and their number of lines (0 if none)."""
    top = _newest_orders_with_customer(store, k)
    counts = store.order_items.join(top.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"))
    return top.join(counts, "order_id", "left").select(
        "order_id", "customer_id", "payment_id", "shipping_address_id", "order_date", "total_amount",
        "order_status", "customer_name", "email",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
    ).orderBy(F.desc("order_date"), F.desc("order_id"))


ORDER_SUMMARIES_SQL = """
WITH top AS (
  SELECT o.*, c.first_name || ' ' || c.last_name AS customer_name, c.email
  FROM customer_orders o JOIN customers c ON c.customer_id = o.customer_id
  ORDER BY o.order_date DESC, o.order_id DESC LIMIT 20)
SELECT t.order_id, t.customer_id, t.payment_id, t.shipping_address_id, t.order_date, t.total_amount,
       t.order_status, t.customer_name, t.email, COUNT(i.order_item_id) AS item_count
FROM top t LEFT JOIN order_items i ON i.order_id = t.order_id
GROUP BY ALL ORDER BY t.order_date DESC, t.order_id DESC
"""


def orders_with_address(store: Store, customer_id: int | None = None) -> DataFrame:
    """Each customer's orders with the shipping address, newest first."""
    orders = store.customer_orders
    if customer_id is not None:
        orders = orders.where(F.col("customer_id") == customer_id)
    addresses = store.customer_addresses.select(
        F.col("address_id").alias("shipping_address_id"), "address_line1", "city", "country")
    return orders.join(addresses, "shipping_address_id", "left").select(
        "order_id", "customer_id", "order_date", "total_amount", "order_status", "address_line1", "city",
        "country").orderBy("customer_id", F.desc("order_date"), F.desc("order_id"))


ORDERS_WITH_ADDRESS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.order_status, a.address_line1, a.city, a.country
FROM customer_orders o LEFT JOIN customer_addresses a ON a.address_id = o.shipping_address_id
ORDER BY o.customer_id, o.order_date DESC, o.order_id DESC
"""


def order_lines(store: Store, order_id: int | None = None) -> DataFrame:
    """Lines of every order with the book title; unknown ISBNs are left out."""
    lines = store.order_items
    if order_id is not None:
        lines = lines.where(F.col("order_id") == order_id)
    return lines.join(store.books.select("isbn", "title"), "isbn").select(
        "order_item_id", "order_id", "isbn", "quantity", "unit_price", "subtotal", "title")


ORDER_LINES_SQL = """
SELECT i.order_item_id, i.order_id, i.isbn, i.quantity, i.unit_price, i.subtotal, b.title
FROM order_items i JOIN books b ON b.isbn = i.isbn
"""

RESTOCK_COLUMNS = ("order_id", "isbn", "quantity_ordered", "order_date", "order_status", "confirmed_date",
                   "title", "publisher_name")


def _restocks_with_book(store: Store, status: str) -> DataFrame:
    books = store.books.select("isbn", "title", "publisher_id").join(
        store.publishers.select("publisher_id", "publisher_name"), "publisher_id")
    return store.publisher_orders.where(status_is("order_status", status)).join(books, "isbn").select(
        *RESTOCK_COLUMNS)


def pending_restocks(store: Store) -> DataFrame:
    """All Pending restocks with book title and publisher, newest first."""
    return _restocks_with_book(store, "Pending").orderBy(F.desc("order_date"), F.desc("order_id"))


PENDING_RESTOCKS_SQL = """
SELECT p.*, b.title, s.publisher_name FROM publisher_orders p JOIN books b ON b.isbn = p.isbn
JOIN publishers s ON s.publisher_id = b.publisher_id
WHERE lower(rtrim(p.order_status)) = 'pending' ORDER BY p.order_date DESC, p.order_id DESC
"""


def reorder_backlog(store: Store, as_of: str, days: int = 7) -> DataFrame:
    """Pending restocks older than ``days`` per publisher, with the copies and days waited for.

    Restocks are summed per book before they meet books and publishers.
    """
    before = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")
    per_book = store.publisher_orders.where(
        status_is("order_status", "Pending") & (F.col("order_date") < before)).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity_ordered").alias("copies"), F.min("order_date").alias("oldest"))
    per_publisher = per_book.join(store.books.select("isbn", "publisher_id"), "isbn").groupBy("publisher_id").agg(
        F.sum("n").alias("overdue_orders"), F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("overdue_copies"),
        F.min("oldest").alias("oldest_order"))
    return per_publisher.join(store.publishers.select("publisher_id", "publisher_name"), "publisher_id").select(
        "publisher_id", "publisher_name", "overdue_orders", "overdue_copies", "oldest_order",
        F.date_diff(F.lit(as_of).cast("date"), F.to_date("oldest_order")).alias("days_waiting"))


REORDER_BACKLOG_SQL = """
SELECT s.publisher_id, s.publisher_name, COUNT(*) AS overdue_orders,
       CAST(COALESCE(SUM(p.quantity_ordered), 0) AS BIGINT) AS overdue_copies, MIN(p.order_date) AS oldest_order,
       CAST(DATE '2025-12-27' - CAST(MIN(p.order_date) AS DATE) AS INTEGER) AS days_waiting
FROM publisher_orders p JOIN books b ON b.isbn = p.isbn JOIN publishers s ON s.publisher_id = b.publisher_id
WHERE lower(rtrim(p.order_status)) = 'pending' AND p.order_date < TIMESTAMP '2025-12-20 00:00:00'
GROUP BY s.publisher_id, s.publisher_name
"""


def confirmed_restocks(store: Store, k: int = 10) -> DataFrame:
    """The k most recently confirmed restocks (NULL dates last)."""
    return _restocks_with_book(store, "Confirmed").orderBy(
        F.desc_nulls_last("confirmed_date"), F.desc("order_id")).limit(k)


CONFIRMED_RESTOCKS_SQL = """
SELECT p.*, b.title, s.publisher_name FROM publisher_orders p JOIN books b ON b.isbn = p.isbn
JOIN publishers s ON s.publisher_id = b.publisher_id
WHERE lower(rtrim(p.order_status)) = 'confirmed' ORDER BY p.confirmed_date DESC NULLS LAST, p.order_id DESC LIMIT 10
"""

EPOCH = "1970-01-01 00:00:00"
ADDRESS_FIELDS = ("address_id", "address_line1", "address_line2", "city", "state", "country", "postal_code",
                  "address_type", "is_default")
PAYMENT_FIELDS = ("payment_id", "card_type", "last4", "expiry_date", "is_default")


def _default_first() -> F.Column:
    return F.when(F.coalesce(F.col("is_default"), F.lit(False)), 0).otherwise(1)


def _sorted_list(df: DataFrame, key: str, sort_cols: list[F.Column], fields: tuple[str, ...], out: str) -> DataFrame:
    item = F.struct(*sort_cols, F.struct(*fields).alias("v"))
    return df.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]).alias(out))


def customer_profiles(store: Store, customer_id: int | None = None) -> DataFrame:
    """Each customer with addresses and cards (default first) and cart copies."""
    customers = store.customers
    addresses = store.customer_addresses
    cards = store.payment_methods.withColumn("last4", F.right("card_number", F.lit(4)))
    items = store.shopping_cart_items
    if customer_id is not None:
        customers = customers.where(F.col("customer_id") == customer_id)
        addresses = addresses.where(F.col("customer_id") == customer_id)
        cards = cards.where(F.col("customer_id") == customer_id)
        items = items.where(F.col("cart_id") == customer_id)
    addr_lists = _sorted_list(
        addresses, "customer_id", [_default_first().alias("d"), F.col("address_id").alias("k")],
        ADDRESS_FIELDS, "addresses")
    card_lists = _sorted_list(
        cards, "customer_id",
        [_default_first().alias("d"), (-F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("created_at"))).alias("t"),
         (-F.col("payment_id")).alias("k")],
        PAYMENT_FIELDS, "payments")
    counts = items.groupBy(F.col("cart_id").alias("customer_id")).agg(F.sum("quantity").alias("cart_count"))
    out = customers.join(addr_lists, "customer_id", "left").join(card_lists, "customer_id", "left").join(
        counts, "customer_id", "left")
    addr_type = out.schema["addresses"].dataType.simpleString()
    card_type = out.schema["payments"].dataType.simpleString()
    return out.select(
        *customers.columns,
        F.coalesce("addresses", F.array().cast(addr_type)).alias("addresses"),
        F.coalesce("payments", F.array().cast(card_type)).alias("payments"),
        F.coalesce("cart_count", F.lit(0)).cast("bigint").alias("cart_count"))


def checkout_options(store: Store, customer_id: int | None = None) -> DataFrame:
    """Saved cards and addresses per customer, ranked as checkout offers them."""
    cards = store.payment_methods
    addresses = store.customer_addresses
    if customer_id is not None:
        cards = cards.where(F.col("customer_id") == customer_id)
        addresses = addresses.where(F.col("customer_id") == customer_id)
    card_rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(
        _default_first(), F.desc("created_at"), F.desc("payment_id")))
    addr_rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(_default_first(), "address_id"))
    ranked_cards = cards.select("customer_id", F.lit("card").alias("kind"), F.col("payment_id").alias("id"),
                                card_rank.cast("int").alias("rank"))
    ranked_addresses = addresses.select("customer_id", F.lit("address").alias("kind"),
                                        F.col("address_id").alias("id"), addr_rank.cast("int").alias("rank"))
    return ranked_cards.unionByName(ranked_addresses)


CHECKOUT_OPTIONS_SQL = """
SELECT customer_id, 'card' AS kind, payment_id AS id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY COALESCE(is_default, false) DESC, created_at DESC,
                               payment_id DESC) AS INTEGER) AS rank
FROM payment_methods
UNION ALL
SELECT customer_id, 'address', address_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY COALESCE(is_default, false) DESC, address_id) AS INTEGER)
FROM customer_addresses
"""


def preselected_options(store: Store) -> tuple[DataFrame, DataFrame]:
    """Each customer's rank-1 card and address, as checkout preselects them.

    The same order as :func:`checkout_options`, taken with an aggregate
    (``min_by`` on the sort key) rather than a ranking window.
    """
    newest_first = -F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("created_at"))
    card_key = F.struct(_default_first(), newest_first, -F.col("payment_id"))
    cards = store.payment_methods.groupBy("customer_id").agg(
        F.min_by("payment_id", card_key).alias("payment_id"))
    addr_key = F.struct(_default_first(), F.col("address_id"))
    addresses = store.customer_addresses.groupBy("customer_id").agg(
        F.min_by("address_id", addr_key).alias("shipping_address_id"))
    return cards, addresses


def masked_payments(store: Store) -> DataFrame:
    """Cards reduced to their last four characters and a MM/yyyy expiry."""
    return store.payment_methods.select(
        "payment_id", "customer_id", "card_type", F.right("card_number", F.lit(4)).alias("last4"),
        F.date_format("expiry_date", "MM/yyyy").alias("expires"), "is_default")


MASKED_PAYMENTS_SQL = """
SELECT payment_id, customer_id, card_type, right(card_number, 4) AS last4, strftime(expiry_date, '%m/%Y') AS expires,
       is_default FROM payment_methods
"""
