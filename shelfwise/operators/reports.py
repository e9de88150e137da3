"""Sales reports and dashboard figures.

Revenue has two definitions in the shop: line revenue (a line's subtotal,
or quantity times unit price where the subtotal is missing) and the order
header's ``total_amount``. Daily and per-book reports use lines; customer
rankings and the dashboard use headers. Only orders whose status is
Completed (ignoring case and trailing spaces) count as sales.

Every report aggregates before it joins: lines are reduced per order or per
book first, so a join never multiplies rows and the largest table is
reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import line_revenue
from shelfwise.functions.text import status_is
from shelfwise.functions.windows import global_position
from shelfwise.operators.catalog import author_names
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import Store


def _date(d: str):
    return F.lit(d).cast("date")


def _window_start(as_of: str, months: int):
    """Midnight of as_of minus whole calendar months (clamped to month end)."""
    return F.add_months(_date(as_of), -months).cast("timestamp_ntz")


def completed_orders(store: Store) -> DataFrame:
    return store.customer_orders.where(status_is("order_status", "Completed"))


def orders_since(orders: DataFrame, start) -> DataFrame:
    """Orders dated at or after ``start``; on a month-partitioned table the
    same bound on ``order_month`` skips the older folders entirely."""
    orders = orders.where(F.col("order_date") >= start)
    if "order_month" in orders.columns:
        orders = orders.where(F.col("order_month") >= F.date_format(start, "yyyy-MM"))
    return orders


def sales_previous_month(store: Store, as_of: str) -> DataFrame:
    """Completed orders and line revenue per day since one month before as_of.

    The window has no upper bound. Orders without lines contribute nothing.
    """
    orders = orders_since(completed_orders(store), _window_start(as_of, 1)).select(
        "order_id", F.to_date("order_date").alias("sale_date"))
    lines = store.order_items.select("order_id", line_revenue().alias("revenue"))
    per_order = lines.join(orders, "order_id").groupBy("sale_date", "order_id").agg(
        F.sum("revenue").alias("revenue"))
    return per_order.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_sales"),
    ).orderBy(F.desc("sale_date"))


SALES_PREVIOUS_MONTH_SQL = """
SELECT CAST(o.order_date AS DATE) AS sale_date,
       COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)) AS DECIMAL(20,2)) AS total_sales
FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id
WHERE lower(rtrim(o.order_status)) = 'completed'
  AND o.order_date >= CAST(DATE '2025-12-27' - INTERVAL 1 MONTH AS TIMESTAMP)
GROUP BY 1 ORDER BY 1 DESC
"""


def sales_for_date(store: Store, day: str) -> DataFrame:
    """One day's Completed sales per book, by revenue descending."""
    start = _date(day).cast("timestamp_ntz")
    end = F.date_add(_date(day), 1).cast("timestamp_ntz")
    orders = orders_since(completed_orders(store), start).where(F.col("order_date") < end).select("order_id")
    per_book = store.order_items.join(orders, "order_id").groupBy("isbn").agg(
        F.sum("quantity").cast("bigint").alias("copies_sold"),
        F.sum(line_revenue()).cast("decimal(20,2)").alias("total_revenue"),
    )
    books = store.books.select("isbn", "title")
    return per_book.join(books, "isbn").select(
        "isbn", "title", "copies_sold", "total_revenue"
    ).orderBy(F.desc("total_revenue"), F.asc("isbn"))


SALES_FOR_DATE_SQL = """
SELECT b.isbn, b.title, CAST(SUM(i.quantity) AS BIGINT) AS copies_sold,
       CAST(SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)) AS DECIMAL(20,2)) AS total_revenue
FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id JOIN books b ON b.isbn = i.isbn
WHERE lower(rtrim(o.order_status)) = 'completed' AND CAST(o.order_date AS DATE) = DATE '2025-12-26'
GROUP BY b.isbn, b.title ORDER BY total_revenue DESC, b.isbn
"""


def top_customers(store: Store, as_of: str, months: int = 3, k: int = 5) -> DataFrame:
    """The k customers with the largest Completed header totals in the window."""
    orders = orders_since(completed_orders(store), _window_start(as_of, months))
    per_customer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_spent"),
    )
    customers = store.customers.select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"), "email")
    return per_customer.join(customers, "customer_id").select(
        "customer_id", "customer_name", "email", "total_orders", "total_spent"
    ).orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")).limit(k)


TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       COUNT(DISTINCT o.order_id) AS total_orders, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM customer_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE lower(rtrim(o.order_status)) = 'completed'
  AND o.order_date >= CAST(DATE '2025-12-27' - INTERVAL 3 MONTH AS TIMESTAMP)
GROUP BY 1, 2, 3 ORDER BY total_spent DESC NULLS LAST, c.customer_id LIMIT 5
"""


def _book_sales_since(store: Store, as_of: str, months: int) -> DataFrame:
    orders = orders_since(completed_orders(store), _window_start(as_of, months)).select("order_id")
    return store.order_items.join(orders, "order_id").groupBy("isbn").agg(
        F.sum("quantity").alias("copies"), F.sum(line_revenue()).alias("revenue"))


def top_selling_books(store: Store, as_of: str, months: int = 3, k: int = 10,
                      author_fanout: bool = False) -> DataFrame:
    """Best sellers by copies in Completed orders since as_of minus months.

    By default each sale counts once. With ``author_fanout`` a book's sales
    are multiplied by its number of author link rows whose author exists
    (repeated link rows count again; no usable link counts once), which is
    how the shop's stored procedure computes the report.
    """
    sales = _book_sales_since(store, as_of, months).join(store.books.select("isbn", "title"), "isbn")
    if author_fanout:
        links = store.book_authors.join(store.authors.select("author_id"), "author_id").groupBy(
            "isbn").agg(F.count(F.lit(1)).alias("_links"))
        factor = F.coalesce(F.col("_links"), F.lit(1))
        sales = sales.join(links, "isbn", "left").select(
            "isbn", "title", (F.col("copies") * factor).alias("copies"),
            (F.col("revenue") * factor).alias("revenue"))
    top = sales.select(
        "isbn", "title", F.col("copies").cast("bigint").alias("copies_sold"),
        F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
    ).orderBy(F.desc_nulls_last("copies_sold"), F.asc("isbn")).limit(k)
    # The k winners are materialised once (k rows) so that the author lookup
    # below, restricted to them, does not re-run the sales aggregation.
    checkpoint_root(store.spark)
    top = top.checkpoint()
    names = author_names(store, isbns=top.select("isbn"), distinct_names=True)
    return top.join(names, "isbn", "left").select(
        "isbn", "title", "authors", "copies_sold", "total_revenue"
    ).orderBy(F.desc_nulls_last("copies_sold"), F.asc("isbn"))


_AUTHORS_DISTINCT_CTE = """
names AS (
  SELECT isbn, string_agg(author_name, ', ' ORDER BY author_name) AS authors
  FROM (SELECT DISTINCT l.isbn, a.author_name FROM book_authors l JOIN authors a ON a.author_id = l.author_id)
  GROUP BY isbn)
"""

TOP_SELLING_BOOKS_SQL = """
WITH sales AS (
  SELECT i.isbn, SUM(i.quantity) AS copies, SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)) AS revenue
  FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE lower(rtrim(o.order_status)) = 'completed'
    AND o.order_date >= CAST(DATE '2025-12-27' - INTERVAL 3 MONTH AS TIMESTAMP)
  GROUP BY i.isbn),
""" + _AUTHORS_DISTINCT_CTE + """
SELECT b.isbn, b.title, n.authors, CAST(s.copies AS BIGINT) AS copies_sold,
       CAST(s.revenue AS DECIMAL(20,2)) AS total_revenue
FROM sales s JOIN books b ON b.isbn = s.isbn LEFT JOIN names n ON n.isbn = b.isbn
ORDER BY copies_sold DESC NULLS LAST, b.isbn LIMIT 10
"""

TOP_SELLING_BOOKS_FANOUT_SQL = """
WITH sales AS (
  SELECT i.isbn, SUM(i.quantity) AS copies, SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)) AS revenue
  FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE lower(rtrim(o.order_status)) = 'completed'
    AND o.order_date >= CAST(DATE '2025-12-27' - INTERVAL 3 MONTH AS TIMESTAMP)
  GROUP BY i.isbn),
links AS (SELECT l.isbn, COUNT(*) AS n FROM book_authors l JOIN authors a ON a.author_id = l.author_id
          GROUP BY l.isbn),
""" + _AUTHORS_DISTINCT_CTE + """
SELECT b.isbn, b.title, n.authors, CAST(s.copies * COALESCE(k.n, 1) AS BIGINT) AS copies_sold,
       CAST(s.revenue * COALESCE(k.n, 1) AS DECIMAL(20,2)) AS total_revenue
FROM sales s JOIN books b ON b.isbn = s.isbn LEFT JOIN names n ON n.isbn = b.isbn
LEFT JOIN links k ON k.isbn = b.isbn
ORDER BY copies_sold DESC NULLS LAST, b.isbn LIMIT 10
"""


def book_order_count(store: Store, isbn: str | None = None) -> DataFrame:
    """Restock orders (any status) and copies asked per book."""
    books = store.books.select("isbn", "title")
    restocks = store.publisher_orders
    if isbn is not None:
        books = books.where(F.col("isbn") == isbn)
        restocks = restocks.where(F.col("isbn") == isbn)
    per_book = restocks.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity_ordered").alias("q"))
    return books.join(per_book, "isbn", "left").select(
        "isbn", "title", F.coalesce("n", F.lit(0)).cast("bigint").alias("times_ordered"),
        F.col("q").cast("bigint").alias("total_quantity_ordered"))


BOOK_ORDER_COUNT_SQL = """
SELECT b.isbn, b.title, COUNT(p.order_id) AS times_ordered,
       CAST(SUM(p.quantity_ordered) AS BIGINT) AS total_quantity_ordered
FROM books b LEFT JOIN publisher_orders p ON p.isbn = b.isbn GROUP BY b.isbn, b.title
"""


def report_total(store: Store, as_of: str, day: str) -> DataFrame:
    """Grand totals under the two sales reports; zero or empty totals drop out."""
    prev = sales_previous_month(store, as_of).agg(F.sum("total_sales").alias("total")).select(
        F.lit("sales_previous_month").alias("report"), "total")
    one_day = sales_for_date(store, day).agg(F.sum("total_revenue").alias("total")).select(
        F.lit("sales_for_date").alias("report"), "total")
    out = prev.unionByName(one_day).select("report", F.col("total").cast("decimal(30,2)").alias("total"))
    return out.where(F.col("total").isNotNull() & (F.col("total") != 0))


REPORT_TOTAL_SQL = """
SELECT * FROM (
  SELECT 'sales_previous_month' AS report, CAST(SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)) AS DECIMAL(30,2)) AS total
  FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE lower(rtrim(o.order_status)) = 'completed'
    AND o.order_date >= CAST(DATE '2025-12-27' - INTERVAL 1 MONTH AS TIMESTAMP)
  UNION ALL
  SELECT 'sales_for_date', CAST(SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)) AS DECIMAL(30,2))
  FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id JOIN books b ON b.isbn = i.isbn
  WHERE lower(rtrim(o.order_status)) = 'completed' AND CAST(o.order_date AS DATE) = DATE '2025-12-26'
) WHERE total IS NOT NULL AND total <> 0
"""


KPI_COLUMNS = ("total_books", "total_customers", "total_orders", "total_revenue", "today_orders",
               "pending_publisher_orders", "low_stock_books")


def combine_rows(*rows: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row.

    The rows are stacked (missing columns as NULL) and reduced by one
    aggregate, so no join between them is planned.
    """
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    names = [c for r in rows for c in r.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def dashboard_kpis(store: Store, as_of: str) -> DataFrame:
    """The seven dashboard figures as one row; one aggregate per table."""
    day = _date(as_of)
    books = store.books.agg(
        F.count(F.lit(1)).alias("total_books"),
        F.count_if(F.col("quantity_in_stock") < F.col("minimum_threshold")).alias("low_stock_books"))
    customers = store.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    orders = store.customer_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum(F.when(status_is("order_status", "Completed"), F.col("total_amount"))),
                   F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.count_if((F.col("order_date") >= day.cast("timestamp_ntz"))
                   & (F.col("order_date") < F.date_add(day, 1).cast("timestamp_ntz"))).alias("today_orders"),
    )
    restocks = store.publisher_orders.agg(
        F.count_if(status_is("order_status", "Pending")).alias("pending_publisher_orders"))
    row = combine_rows(books, customers, orders, restocks)
    return row.select(*[F.col(c).cast("decimal(20,2)" if c == "total_revenue" else "bigint").alias(c)
                        for c in KPI_COLUMNS])


DASHBOARD_KPIS_SQL = """
SELECT (SELECT COUNT(*) FROM books) AS total_books,
       (SELECT COUNT(*) FROM customers) AS total_customers,
       (SELECT COUNT(*) FROM customer_orders) AS total_orders,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) FROM customer_orders
         WHERE lower(rtrim(order_status)) = 'completed') AS total_revenue,
       (SELECT COUNT(*) FROM customer_orders WHERE CAST(order_date AS DATE) = DATE '2025-12-27') AS today_orders,
       (SELECT COUNT(*) FROM publisher_orders WHERE lower(rtrim(order_status)) = 'pending') AS pending_publisher_orders,
       (SELECT COUNT(*) FROM books WHERE quantity_in_stock < minimum_threshold) AS low_stock_books
"""


def customer_spend_summary(store: Store) -> DataFrame:
    """Whole-history order counts and Completed spend for every customer."""
    completed = status_is("order_status", "Completed")
    per_customer = store.customer_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(completed).alias("completed_orders"),
        F.sum(F.when(completed, F.col("total_amount"))).alias("completed_spent"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return store.customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce("completed_spent", F.lit(0)).cast("decimal(20,2)").alias("completed_spent"),
        "first_order", "last_order")


CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT c.customer_id, COUNT(o.order_id) AS orders,
       COUNT(o.order_id) FILTER (WHERE lower(rtrim(o.order_status)) = 'completed') AS completed_orders,
       CAST(COALESCE(SUM(o.total_amount) FILTER (WHERE lower(rtrim(o.order_status)) = 'completed'), 0)
            AS DECIMAL(20,2)) AS completed_spent,
       MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM customers c LEFT JOIN customer_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id
"""


def book_sales_summary(store: Store) -> DataFrame:
    """Whole-history Completed sales and Confirmed restock copies per book."""
    orders = completed_orders(store).select("order_id")
    sold = store.order_items.join(orders, "order_id").groupBy("isbn").agg(
        F.sum("quantity").alias("copies"), F.sum(line_revenue()).alias("rev"))
    restocked = store.publisher_orders.where(status_is("order_status", "Confirmed")).groupBy("isbn").agg(
        F.sum("quantity_ordered").alias("rq"))
    return store.books.select("isbn").join(sold, "isbn", "left").join(restocked, "isbn", "left").select(
        "isbn",
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies_sold"),
        F.coalesce("rev", F.lit(0)).cast("decimal(31,2)").alias("revenue"),
        F.coalesce("rq", F.lit(0)).cast("bigint").alias("restocked"))


BOOK_SALES_SUMMARY_SQL = """
WITH sold AS (
  SELECT i.isbn, SUM(i.quantity) AS copies, SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)) AS rev
  FROM order_items i JOIN customer_orders o ON o.order_id = i.order_id
  WHERE lower(rtrim(o.order_status)) = 'completed' GROUP BY i.isbn),
re AS (SELECT isbn, SUM(quantity_ordered) AS rq FROM publisher_orders
       WHERE lower(rtrim(order_status)) = 'confirmed' GROUP BY isbn)
SELECT b.isbn, CAST(COALESCE(s.copies, 0) AS BIGINT) AS copies_sold,
       CAST(COALESCE(s.rev, 0) AS DECIMAL(31,2)) AS revenue, CAST(COALESCE(r.rq, 0) AS BIGINT) AS restocked
FROM books b LEFT JOIN sold s ON s.isbn = b.isbn LEFT JOIN re r ON r.isbn = b.isbn
"""


def monthly_sales(store: Store) -> DataFrame:
    """Completed orders, header revenue and line revenue per calendar month."""
    orders = completed_orders(store).select(
        "order_id", "total_amount", F.trunc("order_date", "month").alias("month"))
    per_order_lines = store.order_items.groupBy("order_id").agg(F.sum(line_revenue()).alias("lines"))
    return orders.join(per_order_lines, "order_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("header_revenue"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("decimal(31,2)").alias("line_revenue"),
    ).orderBy("month")


MONTHLY_SALES_SQL = """
WITH l AS (SELECT order_id, SUM(COALESCE(subtotal, quantity * unit_price)) AS lines FROM order_items GROUP BY 1)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, COUNT(*) AS orders,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS header_revenue,
       CAST(COALESCE(SUM(l.lines), 0) AS DECIMAL(31,2)) AS line_revenue
FROM customer_orders o LEFT JOIN l ON l.order_id = o.order_id
WHERE lower(rtrim(o.order_status)) = 'completed' GROUP BY 1 ORDER BY 1
"""


MONEY_WORDS = ("amount", "spent", "revenue", "sales")


def _header(name: str) -> str:
    return name.replace("_", " ").title()


def _shown(name: str) -> Column:
    """Display text of a report column: money as $1,234.50, dates as Dec 06, 2025, other values as stored.

    Columns whose names mention an amount, spending, revenue or sales are
    money, where NULL shows as $0.00. Other NULLs show as N/A.
    """
    if any(word in name for word in MONEY_WORDS):
        return F.concat(F.lit("$"), F.format_number(F.round(F.coalesce(name, F.lit(0)), 2), 2))
    if "date" in name:
        return F.coalesce(F.date_format(name, "MMM dd, yyyy"), F.lit("N/A"))
    return F.coalesce(F.col(name).cast("string"), F.lit("N/A"))


def format_report(df: DataFrame) -> DataFrame:
    """Display form of a report: every value as text under title-cased headers."""
    return df.select(*[_shown(name).alias(_header(name)) for name in df.columns])


def report_cells(name: str, df: DataFrame, *order: Column) -> DataFrame:
    """Display form of a report as one row per cell, numbered along ``order`` and the columns."""
    cells = [F.struct(F.lit(i).alias("column_no"), F.lit(_header(c)).alias("header"), _shown(c).alias("text"))
             for i, c in enumerate(df.columns, start=1)]
    return global_position(df, order, "row_no").select(F.lit(name).alias("report"), "row_no", F.inline(F.array(*cells)))
