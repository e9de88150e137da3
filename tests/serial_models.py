"""Plain-Python serial models of order-dependent jobs, used as test oracles.

They apply one action at a time exactly as the shop's pages would, which
makes them slow but obviously right on small tables.
"""

from __future__ import annotations

import pyarrow.parquet as pq

WS = " \t\n\r\x0b\x0c"


def table(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


def stock_of(path):
    return {b["isbn"]: (b["quantity_in_stock"] or 0) for b in table(path, "books")}


def clean_events(path, actions=("add", "update", "remove", "clear")):
    seen, out = set(), []
    for e in table(path, "cart_events"):
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        action = (e["action"] or "").strip(WS).lower()
        if action not in actions:
            continue
        isbn = (e["isbn"] or "").strip(WS) or None
        out.append({**e, "action": action, "isbn": isbn})
    out.sort(key=lambda e: (e["customer_id"], e["event_ts"], e["event_id"]))
    return out


def starting_lines(path):
    best = {}
    for r in table(path, "shopping_cart_items"):
        key = (r["cart_id"], r["isbn"])
        if key not in best or r["cart_item_id"] < best[key]["cart_item_id"]:
            best[key] = r
    return {k: (v["quantity"] or 0) for k, v in best.items()}


def replay(path, actions=("add", "update", "remove", "clear"), start=None):
    stock = stock_of(path)
    lines = dict(start or {})
    rejected = []
    for e in clean_events(path, actions):
        c, isbn, q = e["customer_id"], e["isbn"], e["quantity"]
        key = (c, isbn)
        if e["action"] == "clear":
            for k in [k for k in lines if k[0] == c]:
                del lines[k]
        elif e["action"] == "remove":
            if isbn is not None:
                lines.pop(key, None)
        elif e["action"] == "add":
            q = 1 if q is None else q
            if isbn is None or isbn not in stock or q > stock[isbn]:
                rejected.append(e["event_id"])
                continue
            new = min(lines[key] + q, stock[isbn]) if key in lines else q
            if new <= 0:
                rejected.append(e["event_id"])
                continue
            lines[key] = new
        elif e["action"] == "update":
            if isbn is None or q is None or q < 1:
                rejected.append(e["event_id"])
                continue
            if key not in lines:
                continue
            new = min(q, stock.get(isbn, 0))
            if new <= 0:
                rejected.append(e["event_id"])
                continue
            lines[key] = new
    return lines, rejected


def place_orders(path):
    """Serial checkout, one customer after another; a customer without a cart has nothing to check out."""
    books = {b["isbn"]: b for b in table(path, "books")}
    customers = {c["customer_id"] for c in table(path, "customers")}
    first = {}
    for r in table(path, "shopping_cart_items"):
        key = (r["cart_id"], r["isbn"])
        if key not in first or r["cart_item_id"] < first[key]["cart_item_id"]:
            first[key] = r
    lines = {}
    for (cid, isbn), r in first.items():
        b = books.get(isbn)
        if b is None or b["selling_price"] is None or r["quantity"] is None or r["quantity"] < 1:
            continue
        lines.setdefault(cid, []).append((isbn, r["quantity"], b["selling_price"]))
    cards, addresses = {}, {}
    for p in table(path, "payment_methods"):
        k = (0 if p["is_default"] else 1, -p["created_at"].timestamp(), -p["payment_id"])
        if p["customer_id"] not in cards or k < cards[p["customer_id"]]:
            cards[p["customer_id"]] = k
    for a in table(path, "customer_addresses"):
        k = (0 if a["is_default"] else 1, a["address_id"])
        if a["customer_id"] not in addresses or k < addresses[a["customer_id"]]:
            addresses[a["customer_id"]] = k
    stock = {i: (b["quantity_in_stock"] or 0) for i, b in books.items()}
    out = {}
    for c in sorted(customers):
        ls = lines.get(c, [])
        if not ls:
            out[c] = ("rejected", "empty_cart", None, 0)
        elif c not in cards:
            out[c] = ("rejected", "no_payment", None, len(ls))
        elif c not in addresses:
            out[c] = ("rejected", "no_address", None, len(ls))
        elif any(q > stock[i] for i, q, _ in ls):
            out[c] = ("rejected", "insufficient_stock", None, len(ls))
        else:
            for i, q, _ in ls:
                stock[i] -= q
            out[c] = ("accepted", None, sum(q * p for _, q, p in ls), len(ls))
    return out
