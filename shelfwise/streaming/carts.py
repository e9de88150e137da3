"""Live carts from the cart log, kept in streaming state.

Events can arrive days after the customer acted, but a cart must reflect
the actions in the order they were taken. Each customer's state holds the
cart as of a cut-off time plus the events newer than the cut-off; when the
event-time watermark moves past buffered events they are folded into the
cart. Every update publishes the cart with all known events applied in
(event time, event id) order, so the latest published value equals a
batch replay of the log. Re-delivered copies of an event are applied once:
a buffered event id is kept once, and an event older than the cut-off has
already been applied.

Spark calls the state function once per key and batch, which costs far more
than a cart's few events. So customers share keys: a key's state holds the
carts of all its customers, and one call serves those that have new events.
"""

from __future__ import annotations

import decimal
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.functions.text import norm_action, trim_ws, utc_instant
from shelfwise.streaming.keys import STATE_KEYS, shared_key
from shelfwise.streaming.shipping import ship_by_value

OUTPUT_SCHEMA = "customer_id long, cart_count long, cart_total decimal(31,2)"
STATE_SCHEMA = "carts string"
EVENT_COLUMNS = ("customer", "ts_us", "event_id", "action", "isbn", "quantity", "stock", "known", "price")
NEW_CART = (-(2 ** 62), {}, [])


def apply_action(lines: dict, action: str, isbn, qty, stock: int, known: bool, price) -> None:
    """Apply one cart action to ``lines`` (isbn -> [quantity, price]) in place."""
    if action == "clear":
        lines.clear()
    elif action == "remove":
        if isbn is not None:
            lines.pop(isbn, None)
    elif action == "add":
        q = 1 if qty is None else qty
        if isbn is None or not known or q > stock:
            return
        new = min(lines[isbn][0] + q, stock) if isbn in lines else q
        if new > 0:
            lines[isbn] = [new, price]
    elif action == "update":
        if isbn is None or qty is None or qty < 1 or isbn not in lines:
            return
        new = min(qty, stock)
        if new > 0:
            lines[isbn] = [new, price]


def _totals(lines: dict) -> tuple[int, decimal.Decimal]:
    count = sum(q for q, _ in lines.values())
    total = sum((decimal.Decimal(p) * q for q, p in lines.values() if p is not None), decimal.Decimal("0.00"))
    return count, total.quantize(decimal.Decimal("0.01"))


def _replay(lines: dict, events: list) -> dict:
    out = {k: list(v) for k, v in lines.items()}
    for e in sorted(events, key=lambda e: (e[0], e[1])):
        apply_action(out, e[2], e[3], e[4], e[5], e[6], e[7])
    return out


def _events_by_customer(batches: Iterator[pd.DataFrame]) -> dict[str | None, list]:
    events: dict[str | None, list] = {}
    for pdf in batches:
        columns = (pdf[c].astype(object).where(pdf[c].notna(), None) for c in EVENT_COLUMNS)
        for customer, *event in zip(*columns):
            events.setdefault(customer, []).append(event)
    return events


def _updated(cart: tuple, events: list, watermark: int) -> tuple[tuple, tuple[int, decimal.Decimal]]:
    """A customer's ``(cut, lines, buffer)`` after new ``events``, and the copies and value of the cart."""
    cut, lines, buffer = cart
    buffer = list(buffer)
    seen = {e[1] for e in buffer}
    for ts, event_id, action, isbn, qty, stock, known, price in events:
        if ts >= cut and event_id not in seen:
            seen.add(event_id)
            buffer.append((ts, event_id, action, isbn, None if qty is None else int(qty), stock, known, price))
    if watermark > cut:
        lines = _replay(lines, [e for e in buffer if e[0] < watermark])
        buffer = [e for e in buffer if e[0] >= watermark]
        cut = watermark
    return (cut, lines, buffer), _totals(_replay(lines, buffer))


def update_carts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply a batch's events to the carts of the customers that share a key."""
    carts = json.loads(state.get[0]) if state.exists else {}
    watermark = state.getCurrentWatermarkMs() * 1000
    out = []
    for customer, events in _events_by_customer(batches).items():
        name = customer or ""
        carts[name], totals = _updated(carts.get(name, NEW_CART), events, watermark)
        out.append((int(customer) if customer else None, *totals))
    state.update((json.dumps(carts),))
    yield pd.DataFrame(out, columns=["customer_id", "cart_count", "cart_total"])


def live_carts(events: DataFrame, books: DataFrame, lateness: str = "4 days", keys: int = STATE_KEYS) -> DataFrame:
    """Per-customer cart copies and value from a stream of raw cart events.

    ``events`` is a stream of ``cart_events`` rows; ``books`` the static
    catalog (stream-static join for stock, price and existence). ``keys`` is
    the number of keys that customers share; a checkpoint stays with its number.
    """
    catalog = books.select("isbn", F.coalesce("quantity_in_stock", F.lit(0)).alias("stock"),
                           F.lit(True).alias("known"), F.col("selling_price").alias("price"))
    isbn = trim_ws("isbn")
    cleaned = events.select(
        "event_id", "customer_id", norm_action("action").alias("action"),
        F.when(F.length(isbn) > 0, isbn).alias("isbn"), "quantity",
        utc_instant("event_ts").alias("_ts")).where(
        F.col("action").isin("add", "update", "remove", "clear"))
    enriched = cleaned.withWatermark("_ts", lateness).join(catalog, "isbn", "left").select(
        shared_key("customer_id", keys), F.col("customer_id").cast("string").alias("customer"), "_ts", "event_id", "action", "isbn", "quantity",
        F.unix_micros("_ts").alias("ts_us"),
        F.coalesce("stock", F.lit(0)).alias("stock"), F.coalesce("known", F.lit(False)).alias("known"),
        F.col("price").cast("string").alias("price"))
    return enriched.groupBy("state_key").applyInPandasWithState(
        update_carts, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


ship_by_value(__name__)
