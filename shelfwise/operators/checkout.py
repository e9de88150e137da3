"""Checkout: payment and address checks, stock checks and bulk order placement.

``place_orders`` decides a whole batch of checkouts with the outcome that
serial checkout (one customer after another, each taking stock from the
next) would give, without a serial loop over orders. It works in rounds;
each round is a few joins and a chunked running sum per ISBN:

* an order is accepted when every line fits even if all earlier orders not
  yet rejected take their copies;
* an order is rejected when some line does not fit even if only the
  earlier accepted orders take theirs.

Both rules are safe, and the earliest undecided order always meets one of
them, so every round decides at least one order and the rounds end with
exactly the serial result. Each round's state is checkpointed to cut the
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import trim_ws
from shelfwise.functions.windows import global_position, running_aggregate
from shelfwise.operators.inventory import REORDER_QUANTITY, apply_stock, detect_reorders
from shelfwise.operators.orders import preselected_options
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import Store

CHECKOUT_REASONS = ("empty_cart", "no_payment", "no_address", "insufficient_stock")


def verify_payments(store: Store) -> DataFrame:
    """Orders paid with a card that is unknown or belongs to another customer."""
    cards = store.payment_methods.select("payment_id", F.col("customer_id").alias("_owner"))
    return store.customer_orders.join(cards, "payment_id", "left").where(
        F.col("_owner").isNull() | (F.col("_owner") != F.col("customer_id"))).select(
        "order_id", "customer_id", "payment_id",
        F.when(F.col("_owner").isNull(), "unknown_card").otherwise("foreign_card").alias("reason"))


VERIFY_PAYMENTS_SQL = """
SELECT o.order_id, o.customer_id, o.payment_id,
       CASE WHEN p.payment_id IS NULL THEN 'unknown_card' ELSE 'foreign_card' END AS reason
FROM customer_orders o LEFT JOIN payment_methods p ON p.payment_id = o.payment_id
WHERE p.payment_id IS NULL OR p.customer_id <> o.customer_id
"""


def resolve_addresses(store: Store) -> DataFrame:
    """Orders shipped to an address that is unknown or belongs to another customer."""
    addresses = store.customer_addresses.select(
        F.col("address_id").alias("shipping_address_id"), F.col("customer_id").alias("_owner"))
    return store.customer_orders.join(addresses, "shipping_address_id", "left").where(
        F.col("_owner").isNull() | (F.col("_owner") != F.col("customer_id"))).select(
        "order_id", "customer_id", "shipping_address_id",
        F.when(F.col("_owner").isNull(), "unknown_address").otherwise("foreign_address").alias("reason"))


RESOLVE_ADDRESSES_SQL = """
SELECT o.order_id, o.customer_id, o.shipping_address_id,
       CASE WHEN a.address_id IS NULL THEN 'unknown_address' ELSE 'foreign_address' END AS reason
FROM customer_orders o LEFT JOIN customer_addresses a ON a.address_id = o.shipping_address_id
WHERE a.address_id IS NULL OR a.customer_id <> o.customer_id
"""


def ingest_cards(store: Store, as_of: str, cards: DataFrame | None = None) -> DataFrame:
    """Validate cards as checkout does for a newly entered card.

    The number loses all white space (dashes stay) and must have 13 to 16
    characters; the holder must not be blank; the expiry month must be
    later than as_of's month. The type defaults to Visa and the expiry is
    stored as day 28 of its month. There is no digit or checksum test.
    """
    cards = store.payment_methods if cards is None else cards
    number = F.regexp_replace("card_number", r"\s", "")
    expiry_month = F.trunc("expiry_date", "month")
    reason = (F.when((F.length(number) < 13) | (F.length(number) > 16), "bad_length")
              .when(F.coalesce(F.length(trim_ws("card_holder_name")) == 0, F.lit(True)), "no_holder")
              .when(expiry_month <= F.trunc(F.lit(as_of).cast("date"), "month"), "expired"))
    return cards.select(
        "payment_id", "customer_id", number.alias("card_number"),
        F.coalesce("card_type", F.lit("Visa")).alias("card_type"),
        F.make_date(F.year("expiry_date"), F.month("expiry_date"), F.lit(28)).alias("expiry_date"),
        reason.isNull().alias("accepted"), reason.alias("reason"))


INGEST_CARDS_SQL = """
SELECT payment_id, customer_id, n AS card_number, COALESCE(card_type, 'Visa') AS card_type,
       make_date(year(expiry_date), month(expiry_date), 28) AS expiry_date, r IS NULL AS accepted, r AS reason
FROM (SELECT *, CASE WHEN length(n) < 13 OR length(n) > 16 THEN 'bad_length'
                     WHEN card_holder_name IS NULL OR length(trim(card_holder_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 0 THEN 'no_holder'
                     WHEN date_trunc('month', expiry_date) <= DATE '2025-12-01' THEN 'expired' END AS r
      FROM (SELECT *, regexp_replace(card_number, '[ \\t\\n\\r\\x0B\\f]', '', 'g') AS n FROM payment_methods))
"""


def checkout_lines(store: Store) -> DataFrame:
    """Each customer's checkout lines from the cart.

    One row per (cart, ISBN), taken from the row with the smallest id; lines
    of unknown books, without a price, or with a quantity NULL or below 1
    are dropped. ``customer_id, isbn, quantity, price, stock, cart_item_id``.
    """
    first = F.min_by(F.struct("cart_item_id", "quantity"), F.col("cart_item_id"))
    per_isbn = store.shopping_cart_items.groupBy(F.col("cart_id").alias("customer_id"), "isbn").agg(
        first.alias("r")).select("customer_id", "isbn", F.col("r.cart_item_id").alias("cart_item_id"),
                                 F.col("r.quantity").alias("quantity"))
    books = store.books.where(F.col("selling_price").isNotNull()).select(
        "isbn", F.col("selling_price").alias("price"),
        F.coalesce("quantity_in_stock", F.lit(0)).alias("stock"))
    return per_isbn.where(F.col("quantity") >= 1).join(books, "isbn").select(
        "customer_id", "isbn", "quantity", "price", "stock", "cart_item_id")


def check_stock(store: Store) -> DataFrame:
    """Checkout lines asking for more copies than the book has (each alone)."""
    return checkout_lines(store).where(F.col("quantity") > F.col("stock")).select(
        "customer_id", "isbn", F.col("quantity").alias("requested"), F.col("stock").cast("int").alias("available"))


CHECK_STOCK_SQL = """
WITH first AS (
  SELECT cart_id AS customer_id, isbn, arg_min(quantity, cart_item_id) AS quantity
  FROM shopping_cart_items GROUP BY cart_id, isbn)
SELECT f.customer_id, f.isbn, f.quantity AS requested, CAST(COALESCE(b.quantity_in_stock, 0) AS INTEGER) AS available
FROM first f JOIN books b ON b.isbn = f.isbn
WHERE b.selling_price IS NOT NULL AND f.quantity >= 1 AND f.quantity > COALESCE(b.quantity_in_stock, 0)
"""


def _decide(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One decision step: accept or reject open orders where the bounds agree."""
    live = lines.join(orders.where(F.col("state") != "rejected"), "seq")
    # hi: copies taken before an order by every earlier accepted or open order;
    # lo: copies taken before it by earlier accepted orders only.
    live = live.withColumn("_acc_q", F.when(F.col("state") == "accepted", F.col("quantity")).otherwise(0))
    both = running_aggregate(live, ["isbn"], "_block", ["seq"], ["quantity", "_acc_q"], ["_hi", "_lo"],
                             include_current=False)
    verdict = both.where(F.col("state") == "open").groupBy("seq").agg(
        F.bool_and(F.col("_hi") + F.col("quantity") <= F.col("stock")).alias("fits"),
        F.bool_or(F.col("_lo") + F.col("quantity") > F.col("stock")).alias("fails"))
    return orders.join(verdict, "seq", "left").select(
        "seq", F.when((F.col("state") == "open") & F.col("fits"), "accepted")
        .when((F.col("state") == "open") & F.col("fails"), "rejected")
        .otherwise(F.col("state")).alias("state"))


def _allocate(lines: DataFrame, block: int, steps_per_round: int = 1) -> DataFrame:
    """Serial first-come allocation of stock to orders, decided in rounds.

    ``lines``: ``seq, isbn, quantity, stock`` for each candidate order's
    lines. Returns ``seq, accepted`` for every candidate order. Each round
    runs ``steps_per_round`` decision steps and checkpoints the result; one
    step per round is fastest, as a step reads the previous state twice.
    """
    checkpoint_root(lines.sparkSession)
    # Only books whose total demand exceeds their stock can refuse a line;
    # orders without such lines are accepted outright and the rounds see
    # only the contended lines.
    demand = lines.groupBy("isbn").agg(F.sum("quantity").alias("_demand"), F.min("stock").alias("_stock"))
    contended = demand.where(F.col("_demand") > F.col("_stock")).select("isbn")
    hot = lines.join(contended, "isbn", "left_semi").withColumn(
        "_block", (F.col("seq") / block).cast("bigint")).checkpoint()
    everyone = lines.select("seq").distinct()
    orders = hot.select("seq").distinct().withColumn("state", F.lit("open")).checkpoint()
    while orders.where(F.col("state") == "open").limit(1).count() > 0:
        for _ in range(steps_per_round):
            orders = _decide(hot, orders)
        orders = orders.checkpoint()
    return everyone.join(orders, "seq", "left").select(
        "seq", F.coalesce(F.col("state") == "accepted", F.lit(True)).alias("accepted"))


def place_orders(store: Store, as_of: str, block: int = 4096) -> dict[str, DataFrame]:
    """Check out every customer's cart at once, in customer id order.

    Each checkout uses the customer's preselected card and address. Reasons
    checked in order: ``empty_cart``, ``no_payment``, ``no_address``,
    ``insufficient_stock``. Accepted orders take stock in sequence; a
    rejected one takes nothing. Returns ``outcome`` (one row per customer)
    and the changes: ``new_orders``, ``new_order_items`` and
    ``new_restocks`` (Pending reorders for books crossing below their
    threshold) to append, ``books`` and ``shopping_cart_items`` as they are
    afterwards, and ``rejected`` checkouts with reasons.
    """
    lines = checkout_lines(store)
    card, address = preselected_options(store)
    counts = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.col("quantity") * F.col("price")).alias("_total"))
    checkouts = store.customers.select("customer_id").join(counts, "customer_id", "left").join(card, "customer_id", "left").join(
        address, "customer_id", "left").withColumn(
        "pre_reason", F.when(F.col("line_count").isNull(), "empty_cart")
        .when(F.col("payment_id").isNull(), "no_payment")
        .when(F.col("shipping_address_id").isNull(), "no_address"))
    candidates = checkouts.where(F.col("pre_reason").isNull()).select("customer_id")
    alloc = _allocate(
        lines.join(candidates, "customer_id", "left_semi").select(
            F.col("customer_id").alias("seq"), "isbn", "quantity", "stock"), block)
    decided = checkouts.join(alloc.withColumnRenamed("seq", "customer_id"), "customer_id", "left")
    reason = F.coalesce(F.col("pre_reason"), F.when(~F.col("accepted"), F.lit("insufficient_stock")))
    outcome = decided.select(
        "customer_id", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("_total")).cast("decimal(31,2)").alias("total_amount"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "payment_id", "shipping_address_id").checkpoint()
    return {"outcome": outcome.drop("payment_id", "shipping_address_id"),
            **_apply_checkouts(store, outcome, lines, as_of)}


def _apply_checkouts(store: Store, outcome: DataFrame, lines: DataFrame, as_of: str) -> dict[str, DataFrame]:
    day = F.lit(as_of).cast("date").cast("timestamp_ntz")
    accepted = outcome.where(F.col("status") == "accepted")
    order_top = F.coalesce(store.customer_orders.select(F.max("order_id")).scalar(), F.lit(0))
    item_top = F.coalesce(store.order_items.select(F.max("order_item_id")).scalar(), F.lit(0))
    # One checkout per customer, so "top id + customer id" numbers new orders
    # uniquely; each order line comes from a distinct cart line.
    new_orders = accepted.select(
        (order_top + F.col("customer_id")).alias("order_id"), "customer_id", "payment_id", "shipping_address_id",
        day.alias("order_date"), F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
        F.lit("Completed").alias("order_status"))
    sold = lines.join(accepted.select("customer_id"), "customer_id", "left_semi")
    new_items = sold.select(
        (item_top + F.col("cart_item_id")).alias("order_item_id"),
        (order_top + F.col("customer_id")).alias("order_id"), "isbn", "quantity",
        F.col("price").alias("unit_price"), (F.col("quantity") * F.col("price")).cast("decimal(10,2)").alias("subtotal"))
    taken = sold.groupBy("isbn").agg(F.sum("quantity").alias("_taken"))
    touched = store.books.join(taken, "isbn").select(
        "isbn", (F.coalesce("quantity_in_stock", F.lit(0)) - F.col("_taken")).alias("new_stock"))
    books_after = apply_stock(store.books, touched)
    crossings = detect_reorders(store.books.join(taken, "isbn", "left_semi"), books_after.join(
        taken, "isbn", "left_semi"), as_of, REORDER_QUANTITY)
    restock_top = F.coalesce(store.publisher_orders.select(F.max("order_id")).scalar(), F.lit(0))
    numbered = global_position(crossings, [F.col("isbn")], "_n")
    new_restocks = numbered.select(
        (restock_top + F.col("_n")).alias("order_id"), "isbn", "quantity_ordered", "order_date", "order_status",
        F.lit(None).cast("timestamp_ntz").alias("confirmed_date"))
    rejected = outcome.where(F.col("status") == "rejected").select("customer_id", "reason")
    return {
        "new_orders": new_orders,
        "new_order_items": new_items,
        "books": books_after,
        "new_restocks": new_restocks,
        "shopping_cart_items": store.shopping_cart_items.join(
            accepted.select(F.col("customer_id").alias("cart_id")), "cart_id", "left_anti").select(
            *store.shopping_cart_items.columns),
        "rejected": rejected,
    }
