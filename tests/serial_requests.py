"""One-request-at-a-time models of the catalog and account request jobs, on plain dictionaries."""

from __future__ import annotations

import unicodedata

WHITE = " \t\n\r\x0b\x0c"
CATEGORIES = {"Science", "Art", "Religion", "History", "Geography"}


def fold(text: str) -> str:
    """Case and accents removed (enough for the letters in the test tables)."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()


def by_time(requests: list[dict]) -> list[dict]:
    return sorted(requests, key=lambda r: (r["requested_at"], r["request_id"]))


def _writable(r: dict, names: list[str], publishers: set[int]) -> bool:
    def within(value, low, high=float("inf")):
        return value is None or low <= value <= high

    title = (r["title"] or "").strip(WHITE)
    return (0 < len(title) <= 300 and len(r["isbn"].strip(WHITE)) <= 13 and r["category"] in CATEGORIES and bool(names)
            and all(len(n) <= 200 for n in names) and r["publisher_id"] in publishers
            and within(r["publication_year"], 1000, 2100) and (r["selling_price"] is None or r["selling_price"] > 0)
            and within(r["quantity_in_stock"], 0) and within(r["minimum_threshold"], 0))


def catalog(books, book_authors, authors, publishers, sold, requests) -> dict[str, tuple]:
    """Final ``isbn: (title, publisher, year, price, category, stock, threshold, authors, reorders)``."""
    columns = ("title", "publisher_id", "publication_year", "selling_price", "category", "quantity_in_stock",
               "minimum_threshold")
    shelf = {b["isbn"]: {**{c: b[c] for c in columns}, "authors": set(), "reorders": 0} for b in books}
    known = {a["author_id"]: fold(a["author_name"].strip(WHITE)) for a in authors}
    for link in book_authors:
        if link["isbn"] in shelf:
            shelf[link["isbn"]]["authors"].add(link["author_id"])
    publisher_ids = {p["publisher_id"] for p in publishers}
    ids = {}
    for author_id, name in known.items():
        ids.setdefault(name, author_id)
    for r in by_time(requests):
        isbn, action = (r["isbn"] or "").strip(WHITE), r["action"]
        book = shelf.get(isbn)
        if not isbn or (action == "add") != (book is None):
            continue
        if action == "delete":
            if isbn not in sold:
                del shelf[isbn]
            continue
        if action == "stock":
            new = {"quantity_in_stock": r["quantity_in_stock"] or 0}
            if new["quantity_in_stock"] < 0:
                continue
        else:
            names = [n.strip(WHITE) for n in r["authors"] or [] if n and n.strip(WHITE)]
            if not _writable(r, names, publisher_ids):
                continue
            new = {c: r[c] for c in columns} | {"title": r["title"].strip(WHITE),
                                                "authors": {ids.setdefault(fold(n), fold(n)) for n in names}}
            for column, default in (("publication_year", 2025), ("selling_price", 0), ("quantity_in_stock", 0),
                                    ("minimum_threshold", 10)):
                new[column] = default if new[column] is None else new[column]
        before = book or {"reorders": 0}
        after = before | new
        if action != "add":
            levels = (before["quantity_in_stock"], before["minimum_threshold"], after["minimum_threshold"])
            if None not in levels and levels[0] >= levels[1] and after["quantity_in_stock"] < levels[2]:
                after["reorders"] += 1
        shelf[isbn] = after
    return {isbn: (*[b[c] for c in columns], len(b["authors"]), b["reorders"]) for isbn, b in shelf.items()}


def accounts(customers, addresses, cards, orders, requests) -> dict[int, tuple]:
    """Final ``customer: (first, last, email, default addresses, default cards, addresses, cards, phones)``."""
    people = {c["customer_id"]: {"name": (c["first_name"], c["last_name"], c["email"]), "phones": []} for c in customers}
    owned = {"address": {a["address_id"]: [a["customer_id"], bool(a["is_default"])] for a in addresses},
             "card": {p["payment_id"]: [p["customer_id"], bool(p["is_default"])] for p in cards}}
    used = {"address": {o["shipping_address_id"] for o in orders}, "card": {o["payment_id"] for o in orders}}

    def key(email):
        return None if email is None else fold(email.rstrip(" "))

    holders: dict[str, set[int]] = {}
    for cid, person in people.items():
        holders.setdefault(key(person["name"][2]), set()).add(cid)
    for r in by_time(requests):
        cid, action = r["customer_id"], r["action"]
        if cid not in people:
            continue
        if action == "profile":
            name = tuple((r[c] or "").strip(WHITE) for c in ("first_name", "last_name", "email"))
            if all(name) and not holders.get(key(name[2]), set()) - {cid}:
                holders[key(people[cid]["name"][2])].discard(cid)
                holders.setdefault(key(name[2]), set()).add(cid)
                people[cid]["name"] = name
        elif action == "add_phone":
            kept = "".join(c for c in r["phone_number"] or "" if c in "0123456789+")
            if kept.strip("+"):
                people[cid]["phones"].append(kept if kept.startswith("+") else "+" + kept)
        else:
            verb, kind = action.split("_")
            rows, chosen = owned[kind], r["address_id" if kind == "address" else "payment_id"]
            mine = chosen in rows and rows[chosen][0] == cid
            if verb == "default":
                for row in rows.values():
                    row[1] = row[1] and row[0] != cid
                if mine:
                    rows[chosen][1] = True
            elif mine and chosen not in used[kind]:
                del rows[chosen]
    have = {kind: {cid: ([], []) for cid in people} for kind in owned}
    for kind, rows in owned.items():
        for row_id, (cid, default) in sorted(rows.items()):
            if cid in people:
                have[kind][cid][0].append(row_id)
                if default:
                    have[kind][cid][1].append(row_id)
    return {cid: (*p["name"], have["address"][cid][1], have["card"][cid][1], len(have["address"][cid][0]),
                  len(have["card"][cid][0]), p["phones"]) for cid, p in people.items()}
