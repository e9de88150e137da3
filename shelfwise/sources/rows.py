"""Inserting rows with the shop's column defaults and generated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import PHONE_SCHEMA, SCHEMAS

# Column defaults of the source schema, per table ("as_of" marks a creation time).
DEFAULTS = {
    "books": {"quantity_in_stock": 0, "minimum_threshold": 10, "created_at": "as_of", "updated_at": "as_of"},
    "customer_addresses": {"country": "Egypt", "address_type": "Home", "is_default": False},
    "customer_phones": {"phone_type": "Mobile", "is_primary": False},
    "payment_methods": {"card_type": "Visa", "is_default": False, "created_at": "as_of"},
    "customer_orders": {"order_status": "Completed"},
    "publisher_orders": {"order_status": "Pending"},
    "publishers": {"created_at": "as_of"},
    "authors": {"created_at": "as_of"},
    "customers": {"created_at": "as_of"},
    "shopping_cart_items": {"added_at": "as_of"},
}

ID_COLUMNS = {name: schema.fields[0].name for name, schema in SCHEMAS.items() if name != "book_authors"}
ID_COLUMNS["customer_phones"] = "phone_id"


def append_rows(table: DataFrame, name: str, rows: DataFrame, as_of: str) -> DataFrame:
    """``table`` with ``rows`` (carrying a unique ``seq``) appended.

    Omitted or NULL columns take the schema's default; creation times take
    midnight of ``as_of``; the id is ``current max id + seq`` unless given.
    """
    schema = PHONE_SCHEMA if name == "customer_phones" else SCHEMAS[name]
    defaults = DEFAULTS.get(name, {})
    stamp = F.lit(as_of).cast("date").cast("timestamp_ntz")
    id_col = ID_COLUMNS.get(name)
    top = F.coalesce(table.select(F.max(id_col)).scalar(), F.lit(0)) if id_col else None
    cols = []
    for field in schema.fields:
        given = F.col(field.name) if field.name in rows.columns else F.lit(None)
        if field.name == id_col:
            value = F.coalesce(given.cast(field.dataType), top + F.col("seq"))
        elif field.name in defaults:
            d = defaults[field.name]
            value = F.coalesce(given.cast(field.dataType), stamp if d == "as_of" else F.lit(d))
        else:
            value = given
        cols.append(value.cast(field.dataType).alias(field.name))
    return table.unionByName(rows.select(*cols))
