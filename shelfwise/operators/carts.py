"""Carts: current lines, totals, and bulk application of the cart log.

Each customer owns one cart whose ``cart_id`` equals the ``customer_id``.
The cart log (``cart_events``) holds add, update, remove and clear actions
with the time the customer acted (``event_ts``) and when the row arrived.

Replaying the log is order dependent (adds are capped at stock, rejected
actions change nothing), but every action touches one (customer, ISBN)
line, except clear, which empties the whole cart. So the replay numbers each
customer's clears, combines each line's actions day by day, and puts the days
in order. Few lines hold actions that don't combine; those are folded one
action at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import cart_actions
from shelfwise.functions.text import norm_action, trim_ws
from shelfwise.functions.windows import running_aggregate
from shelfwise.operators.catalog import author_names
from shelfwise.session import checkpoint_root, saved
from shelfwise.sources.tables import Store
from shelfwise.streaming.shipping import ship_by_value

ACTIONS = ("add", "update", "remove", "clear")


def cart_lines(store: Store) -> DataFrame:
    """Cart lines priced at today's book prices."""
    books = store.books.select("isbn", "title", "selling_price", "quantity_in_stock")
    return store.shopping_cart_items.join(books, "isbn").select(
        "cart_item_id", "cart_id", "isbn", "quantity", "title", "selling_price", "quantity_in_stock",
        (F.col("quantity") * F.col("selling_price")).alias("line_total"))


CART_LINES_SQL = """
SELECT i.cart_item_id, i.cart_id, i.isbn, i.quantity, b.title, b.selling_price, b.quantity_in_stock,
       i.quantity * b.selling_price AS line_total
FROM shopping_cart_items i JOIN books b ON b.isbn = i.isbn
"""


def cart_details(store: Store) -> DataFrame:
    """Cart lines with cover and sorted author names, as the cart page shows them."""
    items = store.shopping_cart_items
    books = store.books.select("isbn", "title", "selling_price", "quantity_in_stock", "image_url")
    names = author_names(store, isbns=items.select("isbn"))
    return items.join(books, "isbn").join(names, "isbn", "left").select(
        "cart_id", "cart_item_id", "isbn", "quantity", "title", "selling_price", "quantity_in_stock",
        "image_url", "authors")


CART_DETAILS_SQL = """
WITH names AS (
  SELECT isbn, string_agg(author_name, ', ' ORDER BY author_name) AS authors
  FROM (SELECT DISTINCT l.isbn, l.author_id, a.author_name FROM book_authors l JOIN authors a ON a.author_id = l.author_id)
  GROUP BY isbn)
SELECT i.cart_id, i.cart_item_id, i.isbn, i.quantity, b.title, b.selling_price, b.quantity_in_stock, b.image_url,
       n.authors
FROM shopping_cart_items i JOIN books b ON b.isbn = i.isbn LEFT JOIN names n ON n.isbn = i.isbn
"""


def cart_totals(store: Store) -> DataFrame:
    """Copies and value of every customer's cart; an empty cart gives zeros."""
    priced = store.shopping_cart_items.join(store.books.select("isbn", "selling_price"), "isbn")
    per_cart = priced.groupBy("cart_id").agg(
        F.sum("quantity").alias("n"), F.sum(F.col("quantity") * F.col("selling_price")).alias("v"))
    carts = store.customers.select(F.col("customer_id").alias("cart_id"))
    return carts.join(per_cart, "cart_id", "left").select(
        "cart_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("cart_count"),
        F.coalesce("v", F.lit(0)).cast("decimal(31,2)").alias("cart_total"))


CART_TOTALS_SQL = """
WITH t AS (SELECT i.cart_id, SUM(i.quantity) AS n, SUM(i.quantity * b.selling_price) AS v
           FROM shopping_cart_items i JOIN books b ON b.isbn = i.isbn GROUP BY i.cart_id)
SELECT c.customer_id AS cart_id, CAST(COALESCE(t.n, 0) AS BIGINT) AS cart_count,
       CAST(COALESCE(t.v, 0) AS DECIMAL(31,2)) AS cart_total
FROM customers c LEFT JOIN t ON t.cart_id = c.customer_id
"""


def cart_totals_json(store: Store) -> DataFrame:
    """``cart_id, doc``: each cart's copies and value as a JSON object, the value as the cart page shows it."""
    shown = F.format_number("cart_total", 2).alias("cart_total")
    return cart_totals(store).select("cart_id", F.to_json(F.struct("cart_id", "cart_count", shown)).alias("doc"))


CART_TOTALS_JSON_SQL = f"""
SELECT cart_id, '{{"cart_id":' || cart_id || ',"cart_count":' || cart_count || ',"cart_total":"'
                || format('{{:,}}', CAST(trunc(cart_total) AS BIGINT)) || '.'
                || lpad(CAST(CAST((cart_total - trunc(cart_total)) * 100 AS INTEGER) AS VARCHAR), 2, '0') || '"}}' AS doc
FROM ({CART_TOTALS_SQL})
"""


def cart_counts(store: Store) -> DataFrame:
    """Copies in each customer's cart, whatever the book; 0 without lines."""
    per_cart = store.shopping_cart_items.groupBy(F.col("cart_id").alias("customer_id")).agg(
        F.sum("quantity").alias("n"))
    return store.customers.select("customer_id").join(per_cart, "customer_id", "left").select(
        "customer_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("cart_count"))


CART_COUNTS_SQL = """
SELECT c.customer_id, CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS cart_count
FROM customers c LEFT JOIN shopping_cart_items i ON i.cart_id = c.customer_id GROUP BY c.customer_id
"""


def ensure_carts(store: Store, requests: DataFrame, as_of: str) -> DataFrame:
    """Get or create one cart per requesting customer.

    A customer's cart exists when it already holds lines; otherwise a new,
    empty cart numbered with the customer's id is created at ``as_of``.
    Requests of unknown customers get no cart.
    """
    wanted = requests.select("customer_id").distinct().join(
        store.customers.select("customer_id"), "customer_id", "left_semi")
    existing = store.shopping_cart_items.groupBy(F.col("cart_id").alias("customer_id")).agg(
        F.min("added_at").alias("created_at"))
    stamp = F.lit(as_of).cast("date").cast("timestamp_ntz")
    return wanted.join(existing, "customer_id", "left").select(
        F.col("customer_id").alias("cart_id"), "customer_id",
        F.coalesce("created_at", stamp).alias("created_at"),
        F.col("created_at").isNull().alias("is_new"))


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event id, with normalised action and trimmed ISBN."""
    isbn = trim_ws("isbn")
    return events.dropDuplicates(["event_id"]).select(
        "event_id", "customer_id", norm_action("action").alias("action"),
        F.when(F.length(isbn) > 0, isbn).alias("isbn"), "quantity", "event_ts", "received_at",
    ).where(F.col("action").isin(*ACTIONS))


def dedupe_cart_events(store: Store) -> DataFrame:
    """The cart log with re-delivered copies removed: one row per event id."""
    return store.cart_events.dropDuplicates(["event_id"])


DEDUPE_CART_EVENTS_SQL = "SELECT DISTINCT * FROM cart_events"


def _stock(store: Store) -> DataFrame:
    return store.books.select("isbn", F.coalesce("quantity_in_stock", F.lit(0)).alias("stock"),
                              F.lit(True).alias("known"))


def starting_lines(store: Store) -> DataFrame:
    """Current cart lines as ``customer_id, isbn, quantity, cart_item_id, added_at``.

    For a repeated (cart, ISBN) pair only the row with the smallest id
    counts; a NULL quantity counts as 0.
    """
    first = F.min_by(F.struct("cart_item_id", "quantity", "added_at"), F.col("cart_item_id"))
    return store.shopping_cart_items.groupBy(F.col("cart_id").alias("customer_id"), "isbn").agg(
        first.alias("r")).select(
        "customer_id", "isbn", F.coalesce("r.quantity", F.lit(0)).alias("quantity"),
        F.col("r.cart_item_id").alias("cart_item_id"), F.col("r.added_at").alias("added_at"))


FOLD_SCHEMA = ("row_kind string, customer_id bigint, isbn string, quantity int, cart_item_id bigint, "
               "added_at timestamp_ntz, made_by bigint, made_at timestamp_ntz, event_id bigint, action string, "
               "reason string")
NO_ID = -(1 << 63)
_FOLD_COLUMNS = [f.split(" ")[0] for f in FOLD_SCHEMA.split(", ")]


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def _fold_rows(rows):
    # Columns of objects: pandas would turn whole numbers beside nulls into floats and lose digits.
    return pd.DataFrame(rows, columns=_FOLD_COLUMNS, dtype=object)


def fold_lines(batches):
    """Fold each cart line's actions, streaming over rows sorted by line and order.

    Rows arrive sorted by (customer, ISBN, event time with the start row first,
    event id); only the current line's state is held, so a line with a
    long history never has to fit in memory. ``clear_seq`` on each row
    numbers the customer's clears up to that action: when it changes the
    cart was emptied in between, and a line whose customer cleared after
    its last action (``final_clear_seq``) ends empty. Emits one ``line``
    row per line that exists at the end and one ``rejected`` row per
    refused action.
    """
    key = None
    q = made_by = made_at = item = added = None
    seen_clear = final_clear = 0
    out = []

    def flush():
        if key is not None and q is not None and final_clear == seen_clear:
            new = made_by is not None
            out.append(("line", key[0], key[1], q, None if new else item, None if new else added, made_by, made_at,
                        None, None, None))

    for pdf in batches:
        for r in pdf.itertuples(index=False):
            k = (r.customer_id, r.isbn)
            if k != key:
                flush()
                key, q, made_by, made_at, item, added = k, None, None, None, None, None
                seen_clear, final_clear = 0, int(r.final_clear_seq)
            clear_seq = int(r.clear_seq)
            if clear_seq != seen_clear:
                q, made_by, made_at, item, added = None, None, None, None, None
                seen_clear = clear_seq
            action = r.action
            if action == "start":
                q, item, added = int(r.quantity), None if r.cart_item_id == NO_ID else int(r.cart_item_id), _none(r.added_at)
                continue
            qty = _none(r.quantity)
            stock, known = int(r.stock), bool(r.known)
            reason = None
            if action == "remove":
                q, made_by, made_at = None, None, None
            elif action == "add":
                x = 1 if qty is None else int(qty)
                if not known:
                    reason = "unknown_book"
                elif x > stock:
                    reason = "insufficient_stock"
                elif q is None:
                    if x <= 0:
                        reason = "bad_quantity"
                    else:
                        q, made_by, made_at = x, int(r.event_id), r.event_ts
                else:
                    new = min(q + x, stock)
                    if new <= 0:
                        reason = "bad_quantity"
                    else:
                        q = new
            elif action == "update":
                if qty is None or qty < 1:
                    reason = "bad_quantity"
                elif q is not None:
                    new = min(int(qty), stock)
                    if new <= 0:
                        reason = "insufficient_stock"
                    else:
                        q = new
            if reason is not None:
                out.append(("rejected", key[0], key[1], None, None, None, None, None, int(r.event_id), action, reason))
        if out:
            yield _fold_rows(out)
            out = []
    flush()
    if out:
        yield _fold_rows(out)


def apply_cart_log(store: Store, events: DataFrame, start: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply cleaned cart actions, in (event_ts, event_id) order per customer.

    ``start`` holds the lines before the log (``customer_id, isbn,
    quantity``, optionally ``cart_item_id, added_at``); ``None`` starts
    from empty carts. Returns ``(lines, rejected)``: the lines afterwards
    (``customer_id, isbn, quantity, cart_item_id, added_at, made_by,
    made_at``; the last two name the add that created a new line) and the
    rejected actions (``event_id, customer_id, isbn, action, reason``).
    Rules: an add defaults to 1 copy and is refused for a blank or unknown
    ISBN or more copies than in stock; it sets a new line or adds to an
    existing one, capped at stock, and a result of 0 or less is refused.
    An update needs a quantity of at least 1, sets an existing line to at
    most the stock (refused if that is 0 or less) and leaves a missing line
    missing. Remove deletes the line; clear empties the cart.

    Clears touch every line of a customer. Instead of copying each clear
    to each line, every action carries the number of its customer's clears
    so far (a running count per customer, chunked by day so a busy
    customer is spread over many tasks); a line is gone whenever that
    number changes.

    A line's actions are combined day by day, so that a long history is
    spread over many tasks, and the days are then put in order.
    """
    spark = store.spark
    if start is None:
        start = spark.createDataFrame([], "customer_id bigint, isbn string, quantity int")
    for c, t in (("cart_item_id", "bigint"), ("added_at", "timestamp_ntz")):
        if c not in start.columns:
            start = start.withColumn(c, F.lit(None).cast(t))

    marked = events.withColumn("_is_clear", (F.col("action") == "clear").cast("int")).withColumn(
        "_day", F.to_date("event_ts"))
    counted = running_aggregate(marked, ["customer_id"], "_day", ["event_ts", "event_id"], "_is_clear",
                                "clear_seq", total_out="final_clear_seq")
    adds = F.col("action") == "add"
    quantity = F.when(adds, F.coalesce("quantity", F.lit(1))).otherwise(F.col("quantity"))
    # Actions without an ISBN match no book; keys of their own keep them from meeting in one task.
    key = F.coalesce("isbn", F.concat(F.lit("-"), F.col("event_id")))
    stock = _stock(store).withColumnRenamed("isbn", "_key")
    judged = saved(counted.withColumn("_key", key).join(stock, "_key", "left").select(
        "event_id", "customer_id", "isbn", "action", quantity.cast("bigint").alias("quantity"), "event_ts", "_day", "clear_seq",
        "final_clear_seq", F.coalesce("stock", F.lit(0)).alias("stock"),
        F.when(~F.col("action").isin("add", "update"), None)
        .when(F.col("isbn").isNull(), "blank_isbn")
        .when(adds & F.col("known").isNull(), "unknown_book")
        .when(adds & (quantity > F.coalesce("stock", F.lit(0))), "insufficient_stock")
        .when((F.col("action") == "update") & (quantity.isNull() | (quantity < 1)), "bad_quantity").alias("reason")), "cart-actions")
    actions = judged.where(F.col("isbn").isNotNull() & F.col("reason").isNull())
    finals = judged.groupBy("customer_id").agg(F.max("final_clear_seq").alias("final_clear_seq"))
    starts = start.join(finals, "customer_id", "left").select(
        "customer_id", "isbn", F.coalesce("final_clear_seq", F.lit(0)).cast("bigint").alias("final_clear_seq"),
        F.struct(F.col("quantity").cast("bigint").alias("quantity"), "cart_item_id", "added_at").alias("start"))

    lines = saved(_combined_lines(actions, starts), "cart-lines")
    odd = lines.where("odd").select("customer_id", "isbn")
    folded = saved(_folded_lines(actions, starts, odd), "cart-lines")
    even = lines.where("not odd")
    refused = even.select("customer_id", "isbn", F.explode("asked").alias("a")).select(
        "customer_id", "isbn", F.explode(cart_actions.refused(F.col("a.actions"), F.col("a.stock"), F.col("a.q"))).alias("r"))
    columns = ["customer_id", "isbn", "quantity", "cart_item_id", "added_at", "made_by", "made_at"]
    final = even.where(F.col("quantity").isNotNull()).select(*columns).union(
        folded.where(F.col("row_kind") == "line").select(*columns))
    columns = ["event_id", "customer_id", "isbn", "action", "reason"]
    rejected = judged.where(F.col("reason").isNotNull()).select(*columns).union(
        refused.select("r.event_id", "customer_id", "isbn", "r.action", "r.reason")).union(
        folded.where(F.col("row_kind") == "rejected").select(*columns))
    return final, rejected


def _combined_lines(actions: DataFrame, starts: DataFrame) -> DataFrame:
    """Every line after its actions: ``quantity`` (NULL: no line), where it comes from and ``asked``.

    ``asked`` holds the days, with the quantity before them, on which an
    action may have been refused. Lines that can't be combined are ``odd``.
    """
    action, quantity, stock = F.col("action"), F.col("quantity"), F.col("stock")
    line = ["customer_id", "isbn"]
    days = actions.groupBy(*line, "clear_seq", "_day").agg(
        F.sort_array(F.collect_list(F.struct("event_ts", "event_id", "action", "quantity"))).alias("actions"),
        F.max("stock").alias("stock"), F.max("final_clear_seq").alias("final_clear_seq"),
        F.bool_or(cart_actions.may_be_refused(action, quantity, stock)).alias("asks"),
        F.bool_or(~cart_actions.has_simple_form(action, quantity)).alias("odd"))
    day = F.struct(F.col("clear_seq").cast("bigint").alias("clear_seq"), "_day", "stock", cart_actions.combined(
        F.col("actions"), stock).alias("f"), F.when(F.col("asks"), F.col("actions")).alias("actions"))
    both = days.select(*line, day.alias("day"), F.col("final_clear_seq").cast("bigint").alias("final_clear_seq"), "odd").unionByName(
        starts.withColumn("odd", F.col("start.quantity") <= 0), allowMissingColumns=True)
    grouped = both.groupBy(*line).agg(
        F.array_sort(F.collect_list("day"), lambda a, b: F.when(
            (a["clear_seq"] < b["clear_seq"]) | ((a["clear_seq"] == b["clear_seq"]) & (a["_day"] < b["_day"])), -1).otherwise(1)).alias("days"),
        F.max("start").alias("start"), F.max("final_clear_seq").alias("final_clear_seq"), F.bool_or("odd").alias("odd"))
    asked = f"array<struct<q: bigint, stock: int, actions: array<{cart_actions.ACTION}>>>"
    state = (f"struct<clear_seq: bigint, q: bigint, made_by: bigint, made_at: timestamp_ntz, kept: boolean, asked: {asked}>")

    def then(s: Column, d: Column) -> Column:
        f, same = d["f"], s["clear_seq"] == d["clear_seq"]
        before = F.when(same, s["q"])
        stays = cart_actions.stays(before, f)
        return F.struct(
            d["clear_seq"], cart_actions.outcome(before, f), F.when(stays, s["made_by"]).otherwise(f["made_by"]),
            F.when(stays, s["made_at"]).otherwise(f["made_at"]), s["kept"] & stays,
            F.when(d["actions"].isNotNull(), F.concat(s["asked"], F.array(F.struct(before, d["stock"], d["actions"])).cast(
                asked))).otherwise(s["asked"])).cast(state)

    first = F.struct(F.lit(0), F.col("start.quantity"), F.lit(None), F.lit(None), F.col("start").isNotNull(), F.array()).cast(state)
    ended = grouped.withColumn("s", F.aggregate("days", first, then))
    kept = F.col("s.kept")
    return ended.select(
        *line, F.when(F.col("s.clear_seq") == F.col("final_clear_seq"), F.col("s.q")).cast("int").alias("quantity"),
        F.when(kept, F.col("start.cart_item_id")).alias("cart_item_id"), F.when(kept, F.col("start.added_at")).alias("added_at"),
        "s.made_by", "s.made_at", "s.asked", "odd")


def _folded_lines(actions: DataFrame, starts: DataFrame, odd: DataFrame) -> DataFrame:
    """The rare lines whose actions can't be combined: sorted and folded one action at a time."""
    rows = starts.select(
        "customer_id", "isbn", F.lit("start").alias("action"), "start.*", "final_clear_seq",
        F.lit(0).cast("bigint").alias("clear_seq")).unionByName(actions.select(
            "customer_id", "isbn", "action", "quantity", "event_ts", "event_id", "stock",
            F.lit(True).alias("known"), *(F.col(c).cast("bigint") for c in ("clear_seq", "final_clear_seq"))), allowMissingColumns=True)
    rows = rows.fillna({"cart_item_id": NO_ID, "event_id": NO_ID}).join(odd, ["customer_id", "isbn"], "left_semi")
    # By a hash of the line: Spark would leave out a repartition by its columns, which both parts of the union seem to have
    # already, and then merge small partitions in each part by itself. The start has no time, so it comes first.
    ordered = rows.repartition(F.xxhash64("customer_id", "isbn")).sortWithinPartitions("customer_id", "isbn", "event_ts", "event_id")
    return ordered.mapInPandas(fold_lines, FOLD_SCHEMA)


def replay_cart_events(store: Store) -> DataFrame:
    """Final cart contents from the whole log, applied in time order from empty carts."""
    lines, _ = apply_cart_log(store, clean_events(store.cart_events))
    return lines.select("customer_id", "isbn", "quantity")


def cart_add(store: Store) -> tuple[DataFrame, DataFrame]:
    """Apply the log's add requests to the current cart lines; returns (lines, rejected)."""
    events = clean_events(store.cart_events).where(F.col("action") == "add")
    lines, rejected = apply_cart_log(store, events, starting_lines(store))
    return lines.select("customer_id", "isbn", "quantity"), rejected


def cart_update(store: Store) -> tuple[DataFrame, DataFrame]:
    """Apply the log's update requests to the current cart lines; returns (lines, rejected)."""
    events = clean_events(store.cart_events).where(F.col("action") == "update")
    lines, rejected = apply_cart_log(store, events, starting_lines(store))
    return lines.select("customer_id", "isbn", "quantity"), rejected


def cart_remove(store: Store) -> DataFrame:
    """Delete the lines named by the log's remove requests (repeated rows included)."""
    removes = clean_events(store.cart_events).where(
        (F.col("action") == "remove") & F.col("isbn").isNotNull()).select(
        F.col("customer_id").alias("cart_id"), F.col("isbn").alias("_isbn")).distinct()
    items = store.shopping_cart_items.withColumn("_isbn", trim_ws("isbn"))
    return items.join(removes, ["cart_id", "_isbn"], "left_anti").select(*store.shopping_cart_items.columns)


CART_REMOVE_SQL = """
SELECT i.* FROM shopping_cart_items i
WHERE NOT EXISTS (SELECT 1 FROM cart_events e
                  WHERE lower(trim(e.action)) = 'remove' AND e.customer_id = i.cart_id
                    AND trim(e.isbn) = trim(i.isbn))
"""


def cart_clear(store: Store, extra_customers: DataFrame | None = None) -> DataFrame:
    """Empty the carts of customers who cleared them (and of ``extra_customers``,
    for example those who just checked out); the carts themselves remain."""
    clearing = clean_events(store.cart_events).where(F.col("action") == "clear").select("customer_id")
    if extra_customers is not None:
        clearing = clearing.unionByName(extra_customers.select("customer_id"))
    items = store.shopping_cart_items
    return items.join(
        clearing.select(F.col("customer_id").alias("cart_id")).distinct(), "cart_id", "left_anti").select(*items.columns)


CART_CLEAR_SQL = """
SELECT i.* FROM shopping_cart_items i
WHERE i.cart_id NOT IN (SELECT customer_id FROM cart_events WHERE lower(trim(action)) = 'clear')
"""


def cart_event_merge(store: Store) -> DataFrame:
    """Upsert the replayed log into the stored cart lines, one line per cart and ISBN.

    Existing lines keep their id and time; new lines get the id ``max
    stored id + id of the add event that created them`` (unique, since an
    event creates at most one line) and that event's time.
    """
    lines, _ = apply_cart_log(store, clean_events(store.cart_events), starting_lines(store))
    top = F.coalesce(store.shopping_cart_items.select(F.max("cart_item_id")).scalar(), F.lit(0))
    return lines.select(
        F.coalesce(F.col("cart_item_id"), top + F.col("made_by")).alias("cart_item_id"),
        F.col("customer_id").alias("cart_id"), "isbn", "quantity",
        F.coalesce("added_at", "made_at").alias("added_at"))


def late_cart_events(store: Store, lateness_seconds: int = 3600) -> DataFrame:
    """Events behind a watermark of (largest event time seen so far - lateness).

    Arrival order is (received_at, event_id). The running maximum is
    computed per hour of arrival and carried across hours, so no single
    task sees the whole log.
    """
    checkpoint_root(store.spark)
    events = store.cart_events.dropDuplicates(["event_id"]).select(
        "event_id", "customer_id", "event_ts", "received_at",
        F.date_trunc("hour", "received_at").alias("_hour")).checkpoint()
    with_max = _running_max_before(events)
    wm = F.col("_seen") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    behind = F.timestamp_diff("MICROSECOND", F.col("event_ts"), wm)
    return with_max.where(F.col("event_ts") < wm).select(
        "event_id", "customer_id", "event_ts", "received_at",
        F.floor(behind / 1_000_000).cast("bigint").alias("behind_seconds"))


LATE_CART_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, customer_id, event_ts, received_at FROM cart_events),
w AS (SELECT *, MAX(event_ts) OVER (ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 1 HOUR AS wm FROM e)
SELECT event_id, customer_id, event_ts, received_at, date_diff('microsecond', event_ts, wm) // 1000000 AS behind_seconds
FROM w WHERE event_ts < wm
"""


def _running_max_before(events: DataFrame) -> DataFrame:
    return running_aggregate(events, [], "_hour", ["received_at", "event_id"], "event_ts", "_seen",
                             how="max", include_current=False)


ship_by_value(__name__)
