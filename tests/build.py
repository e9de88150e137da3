"""Small shop tables built in tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import decimal

from shelfwise.sources.schemas import REQUEST_SCHEMAS, SCHEMAS
from shelfwise.sources.tables import Store

D = decimal.Decimal
T0 = dt.datetime(2025, 1, 1)


def rows(spark, table: str, records: list[dict]):
    schema = (SCHEMAS | REQUEST_SCHEMAS)[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def store(spark, **tables: list[dict]) -> Store:
    frames = {name: rows(spark, name, recs) for name, recs in tables.items()}
    for name in SCHEMAS:
        frames.setdefault(name, rows(spark, name, []))
    return Store.of(spark, **frames)


def book(isbn, stock=10, threshold=10, price="10.00", title=None, publisher_id=1, category="Science", **kw):
    return {"isbn": isbn, "title": title or f"Book {isbn}", "publisher_id": publisher_id, "publication_year": 2000,
            "selling_price": None if price is None else D(price), "category": category, "image_url": None,
            "quantity_in_stock": stock, "minimum_threshold": threshold, "created_at": T0, "updated_at": T0, **kw}


def customer(cid, username=None, email=None, **kw):
    return {"customer_id": cid, "username": username or f"user{cid}", "first_name": "First", "last_name": f"L{cid}",
            "email": email or f"user{cid}@example.com", "created_at": T0, "last_login": None, **kw}


def order(oid, cid, when, total="10.00", status="Completed", payment_id=None, address_id=None):
    return {"order_id": oid, "customer_id": cid, "payment_id": payment_id or cid, "shipping_address_id": address_id or cid,
            "order_date": when, "total_amount": None if total is None else D(total), "order_status": status}


def line(lid, oid, isbn, qty, price="10.00", subtotal=None):
    return {"order_item_id": lid, "order_id": oid, "isbn": isbn, "quantity": qty, "unit_price": D(price),
            "subtotal": None if subtotal is None else D(subtotal)}


def event(eid, cid, action, isbn=None, qty=None, when=None):
    when = when or T0 + dt.timedelta(minutes=eid)
    return {"event_id": eid, "customer_id": cid, "action": action, "isbn": isbn, "quantity": qty, "event_ts": when,
            "received_at": when}
