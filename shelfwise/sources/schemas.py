"""Declared schemas of the shop tables.

Identifiers are 64-bit, money is decimal(10,2), timestamps carry no time
zone and hold UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "publishers": _struct(
        ("publisher_id", L), ("publisher_name", S), ("address", S), ("telephone", S), ("created_at", TS)
    ),
    "authors": _struct(("author_id", L), ("author_name", S), ("created_at", TS)),
    "books": _struct(
        ("isbn", S), ("title", S), ("publisher_id", L), ("publication_year", I), ("selling_price", MONEY),
        ("category", S), ("image_url", S), ("quantity_in_stock", I), ("minimum_threshold", I),
        ("created_at", TS), ("updated_at", TS),
    ),
    "book_authors": _struct(("isbn", S), ("author_id", L)),
    "customers": _struct(
        ("customer_id", L), ("username", S), ("first_name", S), ("last_name", S), ("email", S),
        ("created_at", TS), ("last_login", TS),
    ),
    "customer_addresses": _struct(
        ("address_id", L), ("customer_id", L), ("address_line1", S), ("address_line2", S), ("city", S),
        ("state", S), ("country", S), ("postal_code", S), ("address_type", S), ("is_default", B),
    ),
    "payment_methods": _struct(
        ("payment_id", L), ("customer_id", L), ("card_number", S), ("card_holder_name", S),
        ("expiry_date", D), ("card_type", S), ("is_default", B), ("created_at", TS),
    ),
    "customer_orders": _struct(
        ("order_id", L), ("customer_id", L), ("payment_id", L), ("shipping_address_id", L),
        ("order_date", TS), ("total_amount", MONEY), ("order_status", S),
    ),
    "order_items": _struct(
        ("order_item_id", L), ("order_id", L), ("isbn", S), ("quantity", I), ("unit_price", MONEY),
        ("subtotal", MONEY),
    ),
    "publisher_orders": _struct(
        ("order_id", L), ("isbn", S), ("quantity_ordered", I), ("order_date", TS), ("order_status", S),
        ("confirmed_date", TS),
    ),
    "shopping_cart_items": _struct(
        ("cart_item_id", L), ("cart_id", L), ("isbn", S), ("quantity", I), ("added_at", TS)
    ),
    "cart_events": _struct(
        ("event_id", L), ("customer_id", L), ("action", S), ("isbn", S), ("quantity", I),
        ("event_ts", TS), ("received_at", TS),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Logs of requests that wait to be applied to the tables above.
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "catalog_requests": _struct(
        ("request_id", L), ("requested_at", TS), ("action", S), ("isbn", S), ("title", S), ("publisher_id", L),
        ("publication_year", I), ("selling_price", MONEY), ("category", S), ("quantity_in_stock", I),
        ("minimum_threshold", I), ("authors", T.ArrayType(S)),
    ),
    "account_requests": _struct(
        ("request_id", L), ("requested_at", TS), ("customer_id", L), ("action", S), ("first_name", S),
        ("last_name", S), ("email", S), ("phone_number", S), ("phone_type", S), ("address_id", L), ("payment_id", L),
    ),
}

# Partition columns a stored table may carry besides its declared columns;
# they are kept on load so that filters on them prune whole folders.
PARTITION_COLUMNS = {"customer_orders": ("order_month",)}

# Enumerated domains of the source schema, in declaration order.
BOOK_CATEGORIES = ("Science", "Art", "Religion", "History", "Geography")
ADDRESS_TYPES = ("Home", "Work", "Billing", "Shipping")
ORDER_STATUSES = ("Completed", "Cancelled", "Refunded")
CARD_TYPES = ("Visa", "MasterCard", "AmEx", "Other")
RESTOCK_STATUSES = ("Pending", "Confirmed", "Cancelled")
PHONE_TYPES = ("Mobile", "Home", "Work")

# Schemas of tables that requests create (not stored in the snapshot).
PHONE_SCHEMA = _struct(
    ("phone_id", L), ("customer_id", L), ("phone_number", S), ("phone_type", S), ("is_primary", B)
)
