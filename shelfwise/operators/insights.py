"""Buying behaviour: books bought together, carts that turn into orders, returning customers, and sales by every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.money import line_revenue
from shelfwise.functions.text import norm_action, status_is, trim_ws
from shelfwise.operators.reports import completed_orders
from shelfwise.sources.tables import Store


LINES_PER_TASK = 200_000


def _dealt_by_order(lines: DataFrame, store: Store) -> DataFrame:
    """``lines`` with each order's in one task, and so many tasks that their size doesn't grow with the table.

    What follows makes many rows of each line, which Spark doesn't foresee
    when it merges small partitions; it leaves a given number as it is.
    """
    tasks = max(store.spark.sparkContext.defaultParallelism, store.order_items.count() // LINES_PER_TASK + 1)
    return lines.repartition(tasks, "order_id")


def _lines_bought(store: Store, *columns: str) -> DataFrame:
    """Completed order lines of known books with at least one copy: ``isbn`` and the order's ``columns``."""
    lines = store.order_items.where(F.col("quantity") > 0).select("order_id", "isbn").join(
        store.books.select("isbn"), "isbn", "left_semi")
    return lines.join(completed_orders(store).select("order_id", *columns), "order_id")


def bought_together(store: Store, k: int = 5) -> DataFrame:
    """For each book, the ``k`` other books in most of the Completed orders that hold it.

    Each pair is counted once, in ISBN order, and turned round afterwards.
    The lines are laid out by order once, which serves the removal of
    repeated lines and both sides of the pairing.
    """
    held = _dealt_by_order(_lines_bought(store), store).dropDuplicates(["order_id", "isbn"])
    other = held.select("order_id", F.col("isbn").alias("other_isbn"))
    pairs = held.join(other, "order_id").where(F.col("isbn") < F.col("other_isbn")).groupBy(
        "isbn", "other_isbn").agg(F.count(F.lit(1)).alias("shared_orders"))
    sides = F.array(F.struct("isbn", "other_isbn"),
                    F.struct(F.col("other_isbn").alias("isbn"), F.col("isbn").alias("other_isbn")))
    both = pairs.select("shared_orders", F.inline(sides))
    place = F.row_number().over(Window.partitionBy("isbn").orderBy(F.desc("shared_orders"), "other_isbn"))
    return both.withColumn("rank", place).where(F.col("rank") <= k).select("isbn", "other_isbn", "shared_orders", "rank")


BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT i.order_id, i.isbn
  FROM order_items i JOIN customer_orders o ON o.order_id = i.order_id JOIN books b ON b.isbn = i.isbn
  WHERE lower(rtrim(o.order_status)) = 'completed' AND i.quantity > 0),
pairs AS (SELECT a.isbn, b.isbn AS other_isbn, COUNT(*) AS shared_orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.isbn <> b.isbn GROUP BY 1, 2)
SELECT isbn, other_isbn, shared_orders,
       CAST(row_number() OVER (PARTITION BY isbn ORDER BY shared_orders DESC, other_isbn) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 5
"""


def cart_conversion(store: Store) -> DataFrame:
    """Per book, the customers who added it to their cart and how many of them bought it afterwards.

    A purchase counts from the moment of the customer's first add. Both logs
    shrink to one row per customer and book before they meet.
    """
    adds = store.cart_events.where(norm_action("action") == "add").groupBy(
        "customer_id", trim_ws("isbn").alias("isbn")).agg(F.min("event_ts").alias("added"))
    adds = adds.join(store.books.select("isbn"), "isbn", "left_semi")
    bought = _lines_bought(store, "customer_id", "order_date").groupBy("customer_id", "isbn").agg(
        F.max("order_date").alias("last_bought"))
    return adds.join(bought, ["customer_id", "isbn"], "left").groupBy("isbn").agg(
        F.count(F.lit(1)).alias("customers_added"),
        F.count_if(F.col("last_bought") >= F.col("added")).alias("customers_bought"))


CART_CONVERSION_SQL = """
WITH adds AS (
  SELECT e.customer_id, b.isbn, MIN(e.event_ts) AS added
  FROM cart_events e JOIN books b ON b.isbn = trim(e.isbn, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))
  WHERE lower(trim(e.action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = 'add' GROUP BY 1, 2)
SELECT a.isbn, COUNT(*) AS customers_added,
       COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id
         WHERE o.customer_id = a.customer_id AND i.isbn = a.isbn AND i.quantity > 0 AND o.order_date >= a.added
           AND lower(rtrim(o.order_status)) = 'completed')) AS customers_bought
FROM adds a GROUP BY a.isbn
"""


def customer_cohorts(store: Store) -> DataFrame:
    """How many customers who first bought in the same month come back in later months, and what they spend."""
    month = F.trunc("order_date", "month")
    # One row per customer and month first: a customer with very many orders is no bottleneck.
    bought = store.customer_orders.where(status_is("order_status", "Completed")).groupBy(
        "customer_id", month.alias("month")).agg(F.sum("total_amount").alias("spent"))
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = bought.join(first, "customer_id").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return active.join(sizes, "cohort").select("cohort", later.alias("months_since"), "cohort_size", "active_customers", "revenue")


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, total_amount FROM customer_orders
           WHERE lower(rtrim(order_status)) = 'completed'),
f AS (SELECT customer_id, MIN(m) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS n FROM f GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, o.m) AS INTEGER) AS months_since, ANY_VALUE(s.n) AS cohort_size,
       COUNT(DISTINCT o.customer_id) AS active_customers, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM o JOIN f USING (customer_id) JOIN s ON s.cohort = f.cohort GROUP BY f.cohort, o.m
"""


CATEGORIES = ("Science", "Art", "Religion", "History", "Geography")


def sales_cube(store: Store) -> DataFrame:
    """Sales by month, category and publisher with every subtotal; null stands for all values of a column."""
    name = F.initcap(trim_ws("category"))
    books = store.books.select("isbn", "publisher_id", F.when(name.isin(*CATEGORIES), name).otherwise("Other").alias("category"))
    orders = store.customer_orders.where(status_is("order_status", "Completed")).select(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("month"))
    lines = store.order_items.select("order_id", "isbn", F.col("quantity").cast("bigint").alias("copies"), line_revenue().alias("revenue"))
    # Lines of one order and group are added up before each of them counts for eight subtotals.
    sold = _dealt_by_order(lines.join(books, "isbn"), store).join(orders, "order_id").groupBy(
        "month", "category", "publisher_id", "order_id", "customer_id").agg(
            F.sum("copies").alias("copies"), F.sum("revenue").alias("revenue"))
    return sold.cube("month", "category", "publisher_id").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("copies"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(31,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"))


SALES_CUBE_SQL = """
WITH b AS (SELECT isbn, publisher_id, CASE lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
                  WHEN 'science' THEN 'Science' WHEN 'art' THEN 'Art' WHEN 'religion' THEN 'Religion'
                  WHEN 'history' THEN 'History' WHEN 'geography' THEN 'Geography' ELSE 'Other' END AS category FROM books)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, b.category, b.publisher_id,
       CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS copies,
       CAST(COALESCE(SUM(COALESCE(i.subtotal, i.quantity * i.unit_price)), 0) AS DECIMAL(31,2)) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT o.customer_id) AS customers
FROM order_items i JOIN b ON b.isbn = i.isbn JOIN customer_orders o ON o.order_id = i.order_id
WHERE lower(rtrim(o.order_status)) = 'completed'
GROUP BY CUBE (CAST(date_trunc('month', o.order_date) AS DATE), b.category, b.publisher_id) HAVING COUNT(*) > 0
"""
