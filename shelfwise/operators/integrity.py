"""Data-quality checks: the database's constraints re-run over whole tables.

Each check is one scan per table (domain rules are evaluated together into
an array of failures and exploded), a grouped count (keys) or an anti-join
(references); none collects a table or compares rows pairwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import line_revenue
from shelfwise.functions.text import shop_key
from shelfwise.sources.schemas import (ADDRESS_TYPES, BOOK_CATEGORIES, CARD_TYPES, ORDER_STATUSES,
                                       RESTOCK_STATUSES, SCHEMAS)
from shelfwise.sources.tables import Store

# Character limits of text columns in the source schema.
LENGTH_LIMITS = {
    "books": {"isbn": 13, "title": 300, "image_url": 255},
    "authors": {"author_name": 200},
    "publishers": {"publisher_name": 200, "telephone": 20},
    "customers": {"username": 50, "first_name": 100, "last_name": 100, "email": 150},
    "customer_addresses": {"address_line1": 200, "address_line2": 200, "city": 100, "state": 100,
                           "country": 100, "postal_code": 20},
    "payment_methods": {"card_number": 16, "card_holder_name": 200},
}

# Value rules (CHECK constraints) as (column, SQL condition that must hold).
RANGE_RULES = {
    "books": [("publication_year", "publication_year BETWEEN 1000 AND 2100"),
              ("selling_price", "selling_price > 0"),
              ("quantity_in_stock", "quantity_in_stock >= 0"),
              ("minimum_threshold", "minimum_threshold >= 0")],
    "customer_orders": [("total_amount", "total_amount >= 0")],
    "order_items": [("quantity", "quantity > 0"), ("unit_price", "unit_price >= 0"), ("subtotal", "subtotal >= 0")],
    "publisher_orders": [("quantity_ordered", "quantity_ordered > 0")],
    "shopping_cart_items": [("quantity", "quantity > 0")],
}

ENUM_RULES = {
    "books": {"category": BOOK_CATEGORIES},
    "customer_addresses": {"address_type": ADDRESS_TYPES},
    "customer_orders": {"order_status": ORDER_STATUSES},
    "payment_methods": {"card_type": CARD_TYPES},
    "publisher_orders": {"order_status": RESTOCK_STATUSES},
}

DOMAIN_TABLES = ("books", "authors", "publishers", "customers", "customer_addresses", "payment_methods",
                 "customer_orders", "order_items", "publisher_orders", "shopping_cart_items")


def _first_key(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def broken_rules(table: str) -> Column:
    """The column ``c`` and kind ``r`` of every rule of ``table`` that a row breaks (NULL passes)."""
    failures = []
    for column, limit in LENGTH_LIMITS.get(table, {}).items():
        failures.append(F.when(F.length(column) > limit, F.struct(F.lit(column).alias("c"), F.lit("length").alias("r"))))
    for column, ok in RANGE_RULES.get(table, []):
        failures.append(F.when(~F.expr(ok), F.struct(F.lit(column).alias("c"), F.lit("range").alias("r"))))
    for column, values in ENUM_RULES.get(table, {}).items():
        failures.append(F.when(~F.col(column).isin(*values),
                               F.struct(F.lit(column).alias("c"), F.lit("enum").alias("r"))))
    return F.array_compact(F.array(*failures))


def check_domains(store: Store) -> DataFrame:
    """Every stored value breaking a length, range or enum rule (NULL passes)."""
    frames = []
    for table in DOMAIN_TABLES:
        key = F.col(_first_key(table)).cast("string").alias("key")
        frames.append(store[table].select(key, F.explode(broken_rules(table)).alias("f")).select(
            F.lit(table).alias("table_name"), "key", F.col("f.c").alias("column_name"), F.col("f.r").alias("rule")))
    return reduce(DataFrame.unionByName, frames)


# Primary and unique keys checked for repeats, per table.
KEYS = {
    "publishers": [("publisher_id",), ("publisher_name",)],
    "authors": [("author_id",), ("author_name",)],
    "books": [("isbn",)],
    "book_authors": [("isbn", "author_id")],
    "customers": [("customer_id",), ("username",), ("email",)],
    "customer_addresses": [("address_id",)],
    "payment_methods": [("payment_id",)],
    "customer_orders": [("order_id",)],
    "order_items": [("order_item_id",)],
    "publisher_orders": [("order_id",)],
    "shopping_cart_items": [("cart_item_id",), ("cart_id", "isbn")],
}


def check_unique(store: Store) -> DataFrame:
    """Key values held by two or more rows, comparing text as the shop's collation does.

    Each table is scanned once: every key of a row is emitted as one
    (rule, key parts) entry and all of a table's keys are counted in a
    single grouped aggregate. Text parts compare under the collation and
    numeric parts as numbers.
    """
    frames = []
    for table, keys in KEYS.items():
        df = store[table]
        text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
        width = max(len(cols) for cols in keys)
        no_text = shop_key(F.lit(None).cast("string"))
        entries = []
        for cols in keys:
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            padded = list(cols) + [None] * (width - len(cols))
            # Text parts compare under the collation, numbers as numbers.
            slots = []
            for i, c in enumerate(padded):
                slots.append((shop_key(c) if c in text else no_text).alias(f"t{i}"))
                slots.append((F.col(c).cast("bigint") if c and c not in text else F.lit(None).cast("bigint"))
                             .alias(f"n{i}"))
            stored = [F.col(c).cast("string") if c else F.lit("") for c in padded]
            entries.append(F.when(present, F.struct(
                F.lit(",".join(cols)).alias("rule"), *slots,
                F.struct(*[p.alias(f"v{i}") for i, p in enumerate(stored)]).alias("stored"))))
        exploded = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")
        group = [f"{kind}{i}" for i in range(width) for kind in ("t", "n")]
        counted = exploded.groupBy("rule", *group).agg(
            F.count(F.lit(1)).alias("n"), F.min("stored").alias("_min")).where(F.col("n") > 1)
        key = F.concat_ws("|", *[F.col(f"_min.v{i}") for i in range(width)])
        if width > 1:
            # Single-part keys carry empty filler parts; drop their separators.
            key = F.when(F.col("rule").contains(","), key).otherwise(F.col("_min.v0"))
        frames.append(counted.select(F.lit(table).alias("table_name"), "rule", key.alias("key"), "n"))
    return reduce(DataFrame.unionByName, frames)


# References as (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("books", "publisher_id", "publishers", "publisher_id"),
    ("book_authors", "isbn", "books", "isbn"),
    ("book_authors", "author_id", "authors", "author_id"),
    ("customer_addresses", "customer_id", "customers", "customer_id"),
    ("payment_methods", "customer_id", "customers", "customer_id"),
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("shopping_cart_items", "cart_id", "customers", "customer_id"),
    ("shopping_cart_items", "isbn", "books", "isbn"),
    ("order_items", "isbn", "books", "isbn"),
    ("publisher_orders", "isbn", "books", "isbn"),
    ("customer_orders", "payment_id", "payment_methods", "payment_id"),
    ("customer_orders", "shipping_address_id", "customer_addresses", "address_id"),
    ("order_items", "order_id", "customer_orders", "order_id"),
)


def _row_key(table: str) -> F.Column:
    if table == "book_authors":
        return F.concat_ws("|", F.col("isbn"), F.col("author_id").cast("string"))
    return F.col(_first_key(table)).cast("string")


def orphans(store: Store, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    parents = store[parent].select(F.col(parent_column).alias(column))
    return store[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def check_foreign_keys(store: Store) -> DataFrame:
    """Rows whose reference points to no parent row (NULL references pass)."""
    frames = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        frames.append(orphans(store, child, column, parent, parent_column).select(
            F.lit(child).alias("table_name"), F.lit(f"{column}->{parent}.{parent_column}").alias("rule"),
            _row_key(child).alias("key")))
    return reduce(DataFrame.unionByName, frames).distinct()


def reconcile_order_totals(store: Store) -> DataFrame:
    """Orders whose header total differs from the sum of their lines."""
    lines = store.order_items.groupBy("order_id").agg(F.sum(line_revenue()).alias("line_total"))
    joined = store.customer_orders.select("order_id", "total_amount").join(lines, "order_id", "left")
    return joined.where(~F.col("total_amount").eqNullSafe(F.col("line_total"))).select(
        "order_id", "total_amount", F.col("line_total").cast("decimal(31,2)").alias("line_total"),
        (F.col("total_amount") - F.col("line_total")).cast("decimal(32,2)").alias("difference"))


RECONCILE_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, SUM(COALESCE(subtotal, quantity * unit_price)) AS line_total FROM order_items GROUP BY 1)
SELECT o.order_id, o.total_amount, CAST(l.line_total AS DECIMAL(31,2)) AS line_total,
       CAST(o.total_amount - l.line_total AS DECIMAL(32,2)) AS difference
FROM customer_orders o LEFT JOIN l ON l.order_id = o.order_id
WHERE o.total_amount IS DISTINCT FROM l.line_total
"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{c}' AS table_name, '{col}->{p}.{pc}' AS rule, "
    + ("isbn || '|' || CAST(author_id AS VARCHAR)" if c == "book_authors"
       else f"CAST({SCHEMAS[c].fields[0].name} AS VARCHAR)")
    + f" AS key FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, col, p, pc in FOREIGN_KEYS)


def cascade_delete(store: Store, requests: DataFrame) -> dict[str, DataFrame]:
    """Delete accounts with their addresses, cards and cart lines.

    An account referenced by any order (as its customer, or through one of
    its cards or addresses) is refused: those references do not cascade.
    Returns ``outcome`` and the four tables without the deleted rows.
    """
    wanted = requests.select("customer_id").distinct()
    orders = store.customer_orders
    cards = store.payment_methods
    addresses = store.customer_addresses
    items = store.shopping_cart_items
    referenced = orders.select("customer_id").unionByName(
        orders.select("payment_id").join(cards.select("payment_id", "customer_id"), "payment_id").select(
            "customer_id")).unionByName(
        orders.select(F.col("shipping_address_id").alias("address_id")).join(
            addresses.select("address_id", "customer_id"), "address_id").select("customer_id"))
    refused = wanted.join(referenced, "customer_id", "left_semi").withColumn("outcome", F.lit("refused"))
    deleted = wanted.join(referenced, "customer_id", "left_anti").withColumn("outcome", F.lit("deleted"))
    gone = deleted.select("customer_id")
    n_addr = addresses.join(gone, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("removed_addresses"))
    n_card = cards.join(gone, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("removed_cards"))
    cart_gone = gone.select(F.col("customer_id").alias("cart_id"))
    n_lines = items.join(cart_gone, "cart_id", "left_semi").groupBy(F.col("cart_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("removed_cart_lines"))
    outcome = refused.unionByName(deleted).join(n_addr, "customer_id", "left").join(
        n_card, "customer_id", "left").join(n_lines, "customer_id", "left").select(
        "customer_id", "outcome",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("removed_addresses", "removed_cards", "removed_cart_lines")])
    return {
        "outcome": outcome,
        "customers": store.customers.join(gone, "customer_id", "left_anti"),
        "customer_addresses": addresses.join(gone, "customer_id", "left_anti").select(*addresses.columns),
        "payment_methods": cards.join(gone, "customer_id", "left_anti").select(*cards.columns),
        "shopping_cart_items": items.join(cart_gone, "cart_id", "left_anti").select(*items.columns),
    }


CASCADE_DELETE_SQL = """
WITH req AS (SELECT customer_id FROM customers WHERE created_at < TIMESTAMP '2021-01-01 00:00:00'),
ref AS (SELECT customer_id FROM customer_orders
        UNION SELECT p.customer_id FROM customer_orders o JOIN payment_methods p ON p.payment_id = o.payment_id
        UNION SELECT a.customer_id FROM customer_orders o JOIN customer_addresses a ON a.address_id = o.shipping_address_id)
SELECT r.customer_id, CASE WHEN f.customer_id IS NULL THEN 'deleted' ELSE 'refused' END AS outcome,
       CASE WHEN f.customer_id IS NULL THEN (SELECT COUNT(*) FROM customer_addresses a WHERE a.customer_id = r.customer_id) ELSE 0 END AS removed_addresses,
       CASE WHEN f.customer_id IS NULL THEN (SELECT COUNT(*) FROM payment_methods p WHERE p.customer_id = r.customer_id) ELSE 0 END AS removed_cards,
       CASE WHEN f.customer_id IS NULL THEN (SELECT COUNT(*) FROM shopping_cart_items i WHERE i.cart_id = r.customer_id) ELSE 0 END AS removed_cart_lines
FROM req r LEFT JOIN (SELECT DISTINCT customer_id FROM ref) f ON f.customer_id = r.customer_id
"""
