"""Stock rules: subtotals, sales, stock guards, reorders, restocks and ledgers.

These are the shop's triggers recast as set operations: a rule that fired
per row on a change becomes a join of the table before and after the
change, and a chain of changes becomes a running balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import status_is
from shelfwise.functions.windows import global_position, running_aggregate
from shelfwise.operators.catalog import low_stock_with_restocks
from shelfwise.operators.reports import orders_since
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import Store

REORDER_QUANTITY = 50


def _midnight(day: str):
    return F.lit(day).cast("date").cast("timestamp_ntz")


def fill_subtotals(store: Store) -> DataFrame:
    """Fill missing line subtotals with quantity times unit price."""
    product = (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)")
    return store.order_items.select("order_item_id", F.coalesce("subtotal", product).alias("subtotal"))


FILL_SUBTOTALS_SQL = """
SELECT order_item_id, COALESCE(subtotal, CAST(quantity * unit_price AS DECIMAL(10,2))) AS subtotal FROM order_items
"""


def apply_sales(store: Store, day: str) -> DataFrame:
    """Lower stock by the lines of orders placed on ``day``, whatever their status."""
    start, end = _midnight(day), F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    orders = orders_since(store.customer_orders, start).where(F.col("order_date") < end).select("order_id")
    sold = store.order_items.join(orders, "order_id").groupBy("isbn").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("sold"))
    return store.books.select("isbn", F.col("quantity_in_stock").alias("stock_before")).join(sold, "isbn").select(
        "isbn", "stock_before", F.col("sold").cast("bigint").alias("sold"),
        (F.col("stock_before").cast("bigint") - F.col("sold")).alias("stock_after"))


APPLY_SALES_SQL = """
SELECT b.isbn, b.quantity_in_stock AS stock_before, CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS sold,
       b.quantity_in_stock - COALESCE(SUM(i.quantity), 0) AS stock_after
FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id JOIN books b ON b.isbn = i.isbn
WHERE CAST(o.order_date AS DATE) = DATE '2025-12-26' GROUP BY b.isbn, b.quantity_in_stock
"""


def guard_stock(updates: DataFrame, new_col: str = "stock_after") -> DataFrame:
    """Judge stock updates: one leaving a book below zero is refused."""
    new = F.col(new_col).cast("bigint")
    return updates.select("isbn", new.alias("new_stock"), F.coalesce(new >= 0, F.lit(True)).alias("accepted"))


GUARD_STOCK_SQL = """
SELECT b.isbn, b.quantity_in_stock - COALESCE(SUM(i.quantity), 0) AS new_stock,
       COALESCE(b.quantity_in_stock - COALESCE(SUM(i.quantity), 0) >= 0, true) AS accepted
FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id JOIN books b ON b.isbn = i.isbn
WHERE CAST(o.order_date AS DATE) = DATE '2025-12-26' GROUP BY b.isbn, b.quantity_in_stock
"""


def detect_reorders(before: DataFrame, after: DataFrame, as_of: str, quantity: int = REORDER_QUANTITY) -> DataFrame:
    """Pending restocks for books whose stock crosses below the threshold.

    ``before`` and ``after`` carry ``isbn, quantity_in_stock,
    minimum_threshold``. Only the crossing fires: a book already low, or
    with restocks pending, follows the same rule.
    """
    b = before.select("isbn", F.col("quantity_in_stock").alias("b_q"), F.col("minimum_threshold").alias("b_t"))
    a = after.select("isbn", F.col("quantity_in_stock").alias("a_q"), F.col("minimum_threshold").alias("a_t"))
    crossed = b.join(a, "isbn").where((F.col("b_q") >= F.col("b_t")) & (F.col("a_q") < F.col("a_t")))
    return crossed.select("isbn", F.lit(quantity).cast("int").alias("quantity_ordered"),
                          _midnight(as_of).alias("order_date"), F.lit("Pending").alias("order_status"))


def apply_stock(books: DataFrame, accepted: DataFrame, new_col: str = "new_stock") -> DataFrame:
    """Books with accepted new stock values swapped in (thresholds unchanged)."""
    upd = accepted.select("isbn", F.col(new_col).alias("_new"))
    return books.join(upd, "isbn", "left").withColumn(
        "quantity_in_stock", F.when(F.col("_new").isNotNull(), F.col("_new").cast("int")).otherwise(
            F.col("quantity_in_stock"))).select(*books.columns)


def reorders_after_sales(store: Store, day: str, as_of: str) -> DataFrame:
    """Reorders raised by one day's sales, after the stock guard."""
    judged = guard_stock(apply_sales(store, day))
    accepted = judged.where("accepted")
    touched = store.books.join(accepted.select("isbn"), "isbn", "left_semi")
    return detect_reorders(touched, apply_stock(touched, accepted), as_of)


DETECT_REORDERS_SQL = """
WITH s AS (
  SELECT b.isbn, b.quantity_in_stock AS q, b.minimum_threshold AS t, b.quantity_in_stock - COALESCE(SUM(i.quantity), 0) AS n
  FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id JOIN books b ON b.isbn = i.isbn
  WHERE CAST(o.order_date AS DATE) = DATE '2025-12-26' GROUP BY b.isbn, b.quantity_in_stock, b.minimum_threshold)
SELECT isbn, 50 AS quantity_ordered, TIMESTAMP '2025-12-27 00:00:00' AS order_date, 'Pending' AS order_status
FROM s WHERE COALESCE(n >= 0, true) AND q >= t AND n < t
"""


def confirm_restocks(store: Store, cutoff: str, as_of: str) -> DataFrame:
    """Confirm every Pending restock placed before ``cutoff``, stamped at as_of.

    Returns the whole restock table afterwards, with ``stock_added`` and
    ``received`` (true for the rows confirmed now).
    """
    requested = F.coalesce(
        status_is("order_status", "Pending") & (F.col("order_date") < _midnight(cutoff)), F.lit(False))
    return store.publisher_orders.withColumns({
        "received": requested,
        "order_status": F.when(requested, F.lit("Confirmed")).otherwise(F.col("order_status")),
        "confirmed_date": F.when(requested, _midnight(as_of)).otherwise(F.col("confirmed_date")),
        "stock_added": F.when(requested, F.coalesce("quantity_ordered", F.lit(0))).otherwise(F.lit(0)).cast("int")})


CONFIRM_RESTOCKS_SQL = """
SELECT order_id,
       CASE WHEN r THEN 'Confirmed' ELSE order_status END AS order_status,
       CASE WHEN r THEN TIMESTAMP '2025-12-27 00:00:00' ELSE confirmed_date END AS confirmed_date,
       CAST(CASE WHEN r THEN COALESCE(quantity_ordered, 0) ELSE 0 END AS INTEGER) AS stock_added
FROM (SELECT *, lower(rtrim(order_status)) = 'pending' AND order_date < TIMESTAMP '2025-12-20 00:00:00' AS r
      FROM publisher_orders)
"""


def cancel_restocks(store: Store, cutoff: str) -> DataFrame:
    """Cancel restocks still Pending that were placed before ``cutoff``; stock is untouched."""
    requested = status_is("order_status", "Pending") & (F.col("order_date") < _midnight(cutoff))
    return store.publisher_orders.select(
        "order_id", F.when(requested, F.lit("Cancelled")).otherwise(F.col("order_status")).alias("order_status"),
        "confirmed_date")


CANCEL_RESTOCKS_SQL = """
SELECT order_id,
       CASE WHEN lower(rtrim(order_status)) = 'pending' AND order_date < TIMESTAMP '2025-06-27 00:00:00'
            THEN 'Cancelled' ELSE order_status END AS order_status, confirmed_date
FROM publisher_orders
"""


def receive_restocks(store: Store, confirmed: DataFrame) -> DataFrame:
    """Stock added by the restocks that :func:`confirm_restocks` moved from Pending to Confirmed."""
    received = confirmed.where("received").groupBy("isbn").agg(F.sum("stock_added").alias("received"))
    return store.books.select("isbn", F.col("quantity_in_stock").alias("stock_before")).join(received, "isbn").select(
        "isbn", "stock_before", F.col("received").cast("bigint").alias("received"),
        (F.col("stock_before").cast("bigint") + F.col("received")).alias("stock_after"))


RECEIVE_RESTOCKS_SQL = """
SELECT b.isbn, b.quantity_in_stock AS stock_before, CAST(COALESCE(SUM(p.quantity_ordered), 0) AS BIGINT) AS received,
       b.quantity_in_stock + COALESCE(SUM(p.quantity_ordered), 0) AS stock_after
FROM publisher_orders p JOIN books b ON b.isbn = p.isbn
WHERE lower(rtrim(p.order_status)) = 'pending' AND p.order_date < TIMESTAMP '2025-12-20 00:00:00'
GROUP BY b.isbn, b.quantity_in_stock
"""


def set_stock(store: Store, requests: DataFrame, as_of: str, block: int = 4096) -> dict[str, DataFrame]:
    """Overwrite book stock from admin requests (``seq, isbn, new_quantity``).

    Requests apply in ``seq`` order per book. A negative quantity is refused
    and changes nothing; an accepted overwrite that crosses below the
    threshold raises a Pending restock. Returns ``outcomes`` (one row per
    request), ``books`` (the table afterwards) and ``reorders``.
    """
    books = store.books
    req = requests.select("seq", "isbn", F.col("new_quantity").cast("int").alias("new_quantity"))
    known = books.select("isbn", F.lit(True).alias("_known"))
    judged = req.join(known, "isbn", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_book"))
        .when(F.col("new_quantity").isNull(), F.lit("missing_quantity"))
        .when(F.col("new_quantity") < 0, F.lit("negative_stock"))).drop("_known")
    accepted = judged.where(F.col("reason").isNull()).join(
        books.select("isbn", "quantity_in_stock", "minimum_threshold"), "isbn")
    # The previous accepted overwrite of the same book is the running maximum
    # of (seq, quantity) before each request, chunked by blocks of seq so a
    # book with many requests is spread over many tasks.
    marked = accepted.withColumn("_last", F.struct("seq", "new_quantity")).withColumn(
        "_block", F.floor(F.col("seq") / block))
    chain = running_aggregate(marked, ["isbn"], "_block", ["seq"], "_last", "_prev", how="max",
                              include_current=False).withColumn(
        "old_quantity", F.coalesce(F.col("_prev.new_quantity"), F.col("quantity_in_stock"))).withColumn(
        "reorder", F.coalesce((F.col("old_quantity") >= F.col("minimum_threshold"))
                              & (F.col("new_quantity") < F.col("minimum_threshold")), F.lit(False)))
    outcomes = judged.join(chain.select("seq", "old_quantity", "reorder"), "seq", "left").select(
        "seq", "isbn", "new_quantity", "old_quantity", F.col("reason").isNull().alias("accepted"), "reason",
        F.coalesce("reorder", F.lit(False)).alias("reorder"))
    final = chain.groupBy("isbn").agg(F.max_by("new_quantity", "seq").alias("new_stock"))
    reorders = chain.where("reorder").select(
        "isbn", F.lit(REORDER_QUANTITY).cast("int").alias("quantity_ordered"), _midnight(as_of).alias("order_date"),
        F.lit("Pending").alias("order_status"))
    return {"outcomes": outcomes, "books": apply_stock(books, final), "reorders": reorders}


def stock_movements(store: Store, since: str | None = None) -> DataFrame:
    """Sales and received restocks per known book with stock and threshold.

    ``isbn, kind, id, ts, delta, rank``: a sale is an order line with a
    positive quantity of a known order, at the order date; a receipt is a
    Confirmed restock with date and quantity, at its confirmation date.
    ``rank`` puts receipts before sales at equal times.
    """
    orders = store.customer_orders.select("order_id", F.col("order_date").alias("ts"))
    sales = store.order_items.where(F.col("quantity") > 0).join(orders, "order_id").select(
        "isbn", F.lit("sale").alias("kind"), F.col("order_item_id").alias("id"), "ts",
        (-F.col("quantity").cast("bigint")).alias("delta"), F.lit(1).alias("rank"))
    receipts = store.publisher_orders.where(
        status_is("order_status", "Confirmed") & F.col("confirmed_date").isNotNull()
        & F.col("quantity_ordered").isNotNull()).select(
        "isbn", F.lit("receipt").alias("kind"), F.col("order_id").alias("id"), F.col("confirmed_date").alias("ts"),
        F.col("quantity_ordered").cast("bigint").alias("delta"), F.lit(0).alias("rank"))
    moves = sales.unionByName(receipts)
    if since is not None:
        moves = moves.where(F.col("ts") >= _midnight(since))
    books = store.books.where(F.col("quantity_in_stock").isNotNull() & F.col("minimum_threshold").isNotNull())
    return moves.join(books.select("isbn"), "isbn", "left_semi")


def stock_ledger(store: Store) -> DataFrame:
    """Balance around every sale and received restock, ending at today's stock.

    Balances run backwards from the current stock: a movement's
    ``stock_after`` is today's stock minus every later movement. The
    running sums are chunked by day, so a hot ISBN is spread over many
    tasks (see :mod:`shelfwise.functions.windows`).
    """
    checkpoint_root(store.spark)
    # Movements feed both the row-level and the chunk-level windows; they are
    # written once rather than recomputed from the order tables.
    moves = stock_movements(store).withColumn("_day", F.to_date("ts")).checkpoint()
    prefix = running_aggregate(moves, ["isbn"], "_day", ["ts", "rank", "id"], "delta", "_upto", total_out="_all")
    books = store.books.select("isbn", F.col("quantity_in_stock").cast("bigint").alias("_stock"),
                               "minimum_threshold")
    ledger = prefix.join(books, "isbn").withColumn(
        "stock_after", F.col("_stock") - (F.col("_all") - F.col("_upto"))).withColumn(
        "stock_before", F.col("stock_after") - F.col("delta"))
    return ledger.select(
        "isbn", "kind", "id", "ts", "delta", "stock_before", "stock_after",
        ((F.col("stock_before") >= F.col("minimum_threshold")) & (F.col("stock_after") < F.col("minimum_threshold")))
        .alias("reorder"))


STOCK_LEDGER_SQL = """
WITH m AS (
  SELECT i.isbn, 'sale' AS kind, i.order_item_id AS id, o.order_date AS ts, -CAST(i.quantity AS BIGINT) AS delta, 1 AS r
  FROM order_items i JOIN customer_orders o ON o.order_id = i.order_id WHERE i.quantity > 0
  UNION ALL
  SELECT isbn, 'receipt', order_id, confirmed_date, CAST(quantity_ordered AS BIGINT), 0 FROM publisher_orders
  WHERE lower(rtrim(order_status)) = 'confirmed' AND confirmed_date IS NOT NULL AND quantity_ordered IS NOT NULL),
l AS (
  SELECT m.*, b.quantity_in_stock AS q, b.minimum_threshold AS t,
         COALESCE(SUM(delta) OVER (PARTITION BY m.isbn ORDER BY ts, r, id
                                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS later
  FROM m JOIN books b ON b.isbn = m.isbn WHERE b.quantity_in_stock IS NOT NULL AND b.minimum_threshold IS NOT NULL)
SELECT isbn, kind, id, ts, delta, q - later - delta AS stock_before, q - later AS stock_after,
       (q - later - delta) >= t AND (q - later) < t AS reorder
FROM l
"""


def stock_ledger_daily(store: Store) -> DataFrame:
    """Copies sold and received and the closing stock of every book on each day it moved.

    Movements are summed per book and day first. A day closes at today's
    stock less what moved on later days.
    """
    daily = stock_movements(store).groupBy("isbn", F.to_date("ts").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "sale", -F.col("delta"))), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("kind") == "receipt", F.col("delta"))), F.lit(0)).alias("received"))
    later = Window.partitionBy("isbn").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    moved_later = F.coalesce(F.sum(F.col("received") - F.col("sold")).over(later), F.lit(0))
    closing = daily.withColumn("_later", moved_later).join(
        store.books.select("isbn", F.col("quantity_in_stock").cast("bigint").alias("_stock")), "isbn")
    return closing.select("isbn", "day", "sold", "received", (F.col("_stock") - F.col("_later")).alias("stock_end"))


STOCK_LEDGER_DAILY_SQL = f"""
WITH ledger AS ({STOCK_LEDGER_SQL})
SELECT isbn, CAST(ts AS DATE) AS day,
       CAST(COALESCE(SUM(-delta) FILTER (WHERE kind = 'sale'), 0) AS BIGINT) AS sold,
       CAST(COALESCE(SUM(delta) FILTER (WHERE kind = 'receipt'), 0) AS BIGINT) AS received,
       CAST(arg_max(stock_after, (ts, kind = 'sale', id)) AS BIGINT) AS stock_end
FROM ledger GROUP BY 1, 2
"""


def missing_restocks(store: Store, as_of: str, quantity: int = REORDER_QUANTITY) -> DataFrame:
    """A Pending restock for each low book whose open restocks don't cover its shortfall.

    New ids follow the largest stored one, in ISBN order.
    """
    top = F.coalesce(store.publisher_orders.select(F.max("order_id")).scalar(), F.lit(0))
    uncovered = low_stock_with_restocks(store).where(~F.col("covered")).select("isbn")
    return global_position(uncovered, [F.col("isbn")], "_n").select(
        (top + F.col("_n")).alias("order_id"), "isbn", F.lit(quantity).cast("int").alias("quantity_ordered"),
        F.lit(as_of).cast("date").cast("timestamp_ntz").alias("order_date"), F.lit("Pending").alias("order_status"),
        F.lit(None).cast("timestamp_ntz").alias("confirmed_date"))


MISSING_RESTOCKS_SQL = """
SELECT b.isbn, 50 AS quantity_ordered, TIMESTAMP '2025-12-27 00:00:00' AS order_date, 'Pending' AS order_status
FROM books b LEFT JOIN (SELECT isbn, SUM(quantity_ordered) AS q FROM publisher_orders
                        WHERE lower(rtrim(order_status)) = 'pending' GROUP BY isbn) p ON p.isbn = b.isbn
WHERE b.quantity_in_stock < b.minimum_threshold
  AND COALESCE(p.q, 0) < CAST(b.minimum_threshold AS BIGINT) - b.quantity_in_stock
"""
